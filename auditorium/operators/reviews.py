"""Review tables, sentence scores and review statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.paging import page_count
from ..functions.sentiment import CLASSES, class_columns, sentiment_label, softmax
from ..functions.text import after_first_colon, clean_text, sentences, strip_space
from .quantiles import quantiles

PAGE_KEY = ["film_id", "page_no", "fetched_at"]


def review_mark(good_styled: Column, bad_styled: Column) -> Column:
    """1 when the good vote is styled, else -1 when the bad one is, else 0."""
    return (F.when(F.coalesce(good_styled, F.lit(False)), F.lit(1))
            .when(F.coalesce(bad_styled, F.lit(False)), F.lit(-1))
            .otherwise(F.lit(0)))


def declared_total(counter_text: Column) -> Column:
    """The integer after the first ':' of the counter text, trimmed of white space."""
    return strip_space(after_first_colon(counter_text)).try_cast("bigint")


def page_totals(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.select(*PAGE_KEY, declared_total(F.col("counter_text")).alias("declared_total"))


def latest_totals(parsed_pages: DataFrame) -> DataFrame:
    """Per film, the declared total of its latest page that has one."""
    return (page_totals(parsed_pages).filter(F.col("declared_total").isNotNull())
            .groupBy("film_id").agg(F.max_by("declared_total", "fetched_at").alias("n")))


def review_page_plan(totals: DataFrame, films: DataFrame, page_size: int = 200,
                     rule: str = "floor_plus_one") -> DataFrame:
    pages = totals.withColumn("pages", page_count(F.col("n"), page_size, rule))
    return (pages.filter(F.col("pages") > 0)
            .withColumn("page_no", F.explode(F.sequence(F.lit(1), F.col("pages"))))
            .join(films.select("film_id", "url"), "film_id")
            .select("film_id", F.col("page_no").cast("int"),
                    F.concat(F.col("url"), F.lit("page/"), F.col("page_no").cast("string"), F.lit("/"))
                    .alias("url")))


def page_rejects(parsed_pages: DataFrame) -> DataFrame:
    """Stored pages without any review block; refetched when a later fetch of
    the same page holds blocks."""
    holds = F.col("holds_blocks")
    good_at = F.max(F.when(holds, F.col("fetched_at"))).over(Window.partitionBy("film_id", "page_no"))
    return (parsed_pages.select(*PAGE_KEY, "has_counter", (F.size("blocks") > 0).alias("holds_blocks"))
            .withColumn("good_at", good_at).filter(~holds)
            .select(*PAGE_KEY, "has_counter",
                    F.coalesce(F.col("good_at") > F.col("fetched_at"), F.lit(False)).alias("refetched")))


def latest_pages(parsed_pages: DataFrame) -> DataFrame:
    """Per film and page number, the latest fetch that holds review blocks."""
    newest = F.rank().over(Window.partitionBy("film_id", "page_no").orderBy(F.desc("fetched_at")))
    return (parsed_pages.filter(F.size("blocks") > 0).withColumn("newest", newest)
            .filter(F.col("newest") == 1).drop("newest"))


def clean_reviews(blocks: DataFrame, films: DataFrame) -> DataFrame:
    """One row per review id from the blocks of the latest pages: blocks
    without an id are set aside, and each id keeps its occurrence with the
    smallest (page_no, pos)."""
    first = F.min_by(F.struct("film_id", "page_no", "pos", "title", "text", "good_styled", "bad_styled"),
                     F.struct("page_no", "pos"))
    reviews = (blocks.filter(F.col("review_id").isNotNull()).groupBy("review_id").agg(first.alias("r"))
               .select("review_id", "r.*"))
    return (reviews.join(films.select("film_id", F.col("title").alias("film_title")), "film_id", "left")
            .select("review_id", "film_id", "film_title", F.col("page_no").cast("int"),
                    F.col("pos").cast("int"), "title", clean_text(F.col("text")).alias("text"),
                    review_mark(F.col("good_styled"), F.col("bad_styled")).alias("mark")))


def review_sentences(reviews: DataFrame) -> DataFrame:
    return (reviews.select("review_id", F.posexplode(sentences(F.col("text"))).alias("i", "sentence"))
            .select("review_id", (F.col("i") + 1).cast("int").alias("sentence_pos"), "sentence"))


def sentence_probabilities(scored: DataFrame, label_order: tuple[str, ...] = CLASSES) -> DataFrame:
    """Softmax of each sentence's ``logits`` named by class."""
    return scored.select("review_id", "sentence_pos",
                         *class_columns(softmax(F.col("logits")), label_order))


def review_scores(reviews: DataFrame, scorer: Callable[[DataFrame], DataFrame], keep: Sequence[str] = (),
                  split: Callable[[Column], Column] = sentences) -> DataFrame:
    """Per review, its number of sentences, the median of each class over them
    (even count: mean of the middle two) and the label of the largest.

    Reviews without sentences keep NULL scores. The columns in ``keep`` travel
    with the sentences, so the reviews are read once and nothing is joined back.
    """
    rows = (reviews.select("review_id", *keep, F.posexplode_outer(split(F.col("text"))).alias("i", "sentence"))
            .withColumn("sentence_pos", (F.col("i") + 1).cast("int")).drop("i"))
    known = F.when(F.col("sentence").isNotNull(), F.col("logits"))
    scored = scorer(rows).select("review_id", *keep, "sentence", *class_columns(softmax(known), CLASSES))
    medians = scored.groupBy("review_id", *keep).agg(
        F.count("sentence").cast("int").alias("n_sentences"), *[F.median(c).alias(c) for c in CLASSES])
    return medians.withColumn("result", sentiment_label(*[F.col(c) for c in CLASSES]))


def count_by(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def describe(df: DataFrame, col: str, few_values: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of one column.

    ``percentile`` reads ``df`` once but keeps a counter for each distinct
    value. Without ``few_values`` the quartiles are found in two more passes
    that hold no table of all values.
    """
    x = F.col(col).cast("double")
    n = F.count(x)
    quartiles = [F.percentile(x, F.lit(q)).alias(f"q{i}") for i, q in enumerate((0.25, 0.5, 0.75))] if few_values else []
    summary = df.agg(n.cast("bigint").alias("count"), F.avg(x).alias("mean"), F.when(n >= 2, F.stddev_samp(x)).alias("std"),
                     F.min(x).alias("min"), F.max(x).alias("max"), *quartiles)
    if not few_values:
        summary = summary.crossJoin(F.broadcast(quantiles(df, col)))  # one row each
    return summary.select("count", "mean", "std", "min", F.col("q0").alias("q25"), F.col("q1").alias("q50"),
                          F.col("q2").alias("q75"), "max")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair, over rows where both are non-NULL.

    ``regr_*`` aggregates skip incomplete pairs; the division is NULL when a
    variable is constant or fewer than two pairs exist. One pass computes
    all pairs; the matrix is then unpivoted to (x, y, r).
    """
    exprs, names = [], []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            cx, cy = F.col(x).cast("double"), F.col(y).cast("double")
            r = F.try_divide(F.regr_sxy(cy, cx), F.sqrt(F.regr_sxx(cy, cx) * F.regr_syy(cy, cx)))
            name = f"{x}__{y}"
            exprs.append(F.when(F.regr_count(cy, cx) >= 2, r).alias(name))
            names.append((x, y, name))
    wide = df.agg(*exprs)
    pairs = []
    for x, y, name in names:
        pairs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(name).alias("r")))
        if x != y:
            pairs.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), F.col(name).alias("r")))
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.x", "p.y", "p.r")


def mark_result_confusion(scored: DataFrame) -> DataFrame:
    counts = count_by(scored, ["mark", "result"], "reviews")
    total = F.sum("reviews").over(Window.partitionBy())
    return counts.select("mark", "result", "reviews", (F.col("reviews") / total).alias("share"))
