"""Spark session defaults and the shared folder for written tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "auditorium", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    On a cluster ``master`` is left to spark-submit; pass ``local[N]`` for a
    single machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it. When the session names
    no such folder and runs in local mode, a fresh local folder is created
    and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="auditorium-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Default output folder of one job below the shared folder.

    Each input folder gets its own subfolder, so the standing tables, outbox
    and stream checkpoint built from one set of tables are never mixed with
    those of another.
    """
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return "/".join([shared_dir(spark), "auditorium", job, key])


def run_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A new output folder for one run of a job that writes its results whole.

    What an earlier run returned may still be read, so its files stay.
    """
    return f"{job_dir(spark, job, tables_dir)}/{uuid.uuid4().hex}"


_SHIPPED: set[int] = set()
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in local-mode Python workers.

    On a cluster the package is deployed with ``--py-files`` (or installed on
    every node); in local mode a zip of it is added once per context.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # remote sessions ship code with their own artifact API
        return
    if not sc.master.startswith("local") or id(sc) in _SHIPPED:
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="auditorium-pyfiles-")
    archive = shutil.make_archive(os.path.join(target, "auditorium"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and return the written table.

    Used where a costly intermediate result (parsed pages, a cohort's links)
    feeds several outputs: it is computed once, lineage stops at the
    written files, and a lost executor does not repeat the work. Each call
    writes to its own folder, so a table still being read is never replaced.
    Shuffle files of the write are removed when it ends.
    """
    spark = df.sparkSession
    path = "/".join([shared_dir(spark), "auditorium", "materialized", f"{name}-{uuid.uuid4().hex}"])
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
