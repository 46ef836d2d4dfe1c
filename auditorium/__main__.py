"""Command line: run one job or report over a folder of stored tables.

    python -m auditorium audience.top_cities /data/tables
    python -m auditorium reviews.review_sentiment_scoring /data/tables --save /data/out/scored

The result is printed (first rows) or, with ``--save``, written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from .session import build_session

MODULES = ("audience", "chat", "friends", "history", "media", "reviews")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m auditorium")
    parser.add_argument("name", help="module.function, e.g. audience.top_cities")
    parser.add_argument("tables_dir", help="folder holding one {table}.parquet per stored table")
    parser.add_argument("--save", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.name.partition(".")
    if module_name not in MODULES or not function_name:
        parser.error(f"name must be one of {', '.join(MODULES)} followed by .function")
    job = getattr(importlib.import_module(f".plans.{module_name}", __package__), function_name, None)
    if not callable(job):
        parser.error(f"no job named {args.name}")
    spark = build_session("auditorium", args.master)
    result = job(spark, args.tables_dir)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
