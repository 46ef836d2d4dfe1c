"""Review scraping, sentiment scoring and review reports."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sentiment import CLASSES
from ..functions.text import clean_text, split_sentences
from ..operators import reviews as rv
from ..operators.scoring import Scorer, TrainedScorer, punctuation_scorer
from ..session import job_dir, run_dir
from ..sources import review_html as src
from ..sources.csv_files import read_csv, write_csv
from ..tables import read_table, spread


def parse_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored pages parsed on executors (lazy; nothing is written)."""
    return src.parse_review_pages(spread(read_table(spark, tables_dir, "review_pages")))


def films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "films")


def review_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.review_blocks(parse_pages(spark, tables_dir))


def review_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_extract(spark, tables_dir).select(
        *rv.PAGE_KEY, "pos", rv.review_mark(F.col("good_styled"), F.col("bad_styled")).alias("mark"))


def review_text_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (review_extract(spark, tables_dir).filter(F.col("text").isNotNull())
            .select(*rv.PAGE_KEY, "pos", clean_text(F.col("text")).alias("clean_text")))


def review_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.page_totals(parse_pages(spark, tables_dir))


def review_page_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.review_page_plan(rv.latest_totals(parse_pages(spark, tables_dir)), films(spark, tables_dir))


def review_pages_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.page_rejects(parse_pages(spark, tables_dir))


def reviews_of(pages: DataFrame, film_rows: DataFrame) -> DataFrame:
    return rv.clean_reviews(src.review_blocks(rv.latest_pages(pages)), film_rows)


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews_of(parse_pages(spark, tables_dir), films(spark, tables_dir))


def extract_reviews(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Parse every stored page once, then write the review table and the
    quarantined pages and blocks. All outputs are overwritten, so a re-run on
    the same input leaves them unchanged; a later fetch of a page replaces
    the older one."""
    paths = {"pages": f"{out_dir}/parsed_pages", "reviews": f"{out_dir}/reviews",
             "rejected_pages": f"{out_dir}/rejected_pages",
             "rejected_blocks": f"{out_dir}/rejected_blocks"}
    parse_pages(spark, tables_dir).write.mode("overwrite").parquet(paths["pages"])
    pages = spark.read.parquet(paths["pages"])
    reviews_of(pages, films(spark, tables_dir)).write.mode("overwrite").parquet(paths["reviews"])
    rv.page_rejects(pages).write.mode("overwrite").parquet(paths["rejected_pages"])
    src.review_blocks(pages).filter(F.col("review_id").isNull()).write.mode("overwrite").parquet(paths["rejected_blocks"])
    return paths


def review_pages_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    paths = extract_reviews(spark, tables_dir, out_dir or run_dir(spark, "review_extract", tables_dir))
    return spark.read.parquet(paths["reviews"])


def review_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = parse_pages(spark, tables_dir)
    totals = rv.latest_totals(pages)
    extracted = (reviews_of(pages, films(spark, tables_dir))
                 .groupBy("film_id").agg(F.count_distinct("review_id").alias("extracted")))
    return (totals.join(extracted, "film_id", "full")
            .select("film_id", F.col("n").cast("bigint").alias("declared"),
                    F.coalesce("extracted", F.lit(0)).cast("bigint").alias("extracted"),
                    (F.col("n") - F.coalesce("extracted", F.lit(0))).cast("bigint").alias("missing")))


def review_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.review_sentences(load_reviews(spark, tables_dir))


def marks_by_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.count_by(load_reviews(spark, tables_dir), ["film_id", "mark"], "reviews")


def review_mark_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.describe(load_reviews(spark, tables_dir), "mark")


def labelled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_texts")


def trained_scorer(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> TrainedScorer:
    """The scorer saved in ``model_dir``, by default the one last trained for these tables.

    Where none is saved yet it is fitted on the labelled training texts and
    saved. No review is among those texts, so every review is scored by a
    model that never saw its mark. After new labels arrive, run
    ``sentiment_model_holdout`` to train anew.
    """
    if model_dir:
        return TrainedScorer.load(model_dir)
    saved = saved_model(spark, tables_dir)
    try:
        return TrainedScorer.load(saved)
    except AnalysisException:
        scorer = fit_scorer(spark, tables_dir)
        scorer.save(saved)
        return scorer


def saved_model(spark: SparkSession, tables_dir: str) -> str:
    return f"{job_dir(spark, 'sentiment_model', tables_dir)}/model"


def fit_scorer(spark: SparkSession, tables_dir: str) -> TrainedScorer:
    return TrainedScorer.fit(labelled_texts(spark, tables_dir).filter("split = 'train'"))


def sentiment_model_holdout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training job: fit the sentence model on the training texts, save it for the
    scoring job (to ``out_dir/model`` if given), and return the scores of the held-out texts.

    ``out_dir/accuracy`` gets the share of labelled held-out texts that the
    model gets right, beside that of always guessing the commonest training label.
    """
    texts = labelled_texts(spark, tables_dir)
    scorer = fit_scorer(spark, tables_dir)
    scorer.save(f"{out_dir}/model" if out_dir else saved_model(spark, tables_dir))
    out_dir = out_dir or run_dir(spark, "sentiment_holdout", tables_dir)
    held_out = texts.filter("split = 'test'").withColumnRenamed("text_id", "review_id")
    scores = rv.review_scores(held_out, scorer, ["label"], split_sentences)
    scores.select(F.col("review_id").alias("text_id"), F.col("label").cast("int"), *CLASSES, "result") \
        .write.mode("overwrite").parquet(f"{out_dir}/held_out")
    rows = spark.read.parquet(f"{out_dir}/held_out")
    commonest = (texts.filter("split = 'train' and label is not null").groupBy("label").count()
                 .agg(F.max_by("label", F.struct("count", "label")).alias("commonest")))
    right = F.coalesce(F.col("result") == F.col("label"), F.lit(False))
    (rows.filter("label is not null").join(F.broadcast(commonest))
     .agg(F.count("*").alias("texts"), F.avg(right.cast("int")).alias("accuracy"),
          F.avg((F.col("label") == F.col("commonest")).cast("int")).alias("commonest_label_accuracy"))
     .write.mode("overwrite").parquet(f"{out_dir}/accuracy"))
    return rows


def sentence_split_abbreviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of reviews and labelled texts, not broken after abbreviations and initials."""
    texts = (load_reviews(spark, tables_dir).select(F.lit("review").alias("source"), F.col("review_id").alias("id"), "text")
             .unionByName(labelled_texts(spark, tables_dir)
                          .select(F.lit("labelled").alias("source"), F.col("text_id").alias("id"), "text")))
    return (texts.select("source", "id", F.posexplode(split_sentences(F.col("text"))).alias("i", "sentence"))
            .select("source", "id", (F.col("i") + 1).cast("int").alias("sentence_pos"), "sentence"))


def score_sentences(spark: SparkSession, tables_dir: str, scorer: Scorer | None = None) -> DataFrame:
    """Logits of every review sentence, from the model trained on the labelled texts unless ``scorer`` is given."""
    return (scorer or trained_scorer(spark, tables_dir))(review_sentences(spark, tables_dir))


def class_probabilities(spark: SparkSession, tables_dir: str, scorer: Scorer = punctuation_scorer) -> DataFrame:
    return rv.sentence_probabilities(score_sentences(spark, tables_dir, scorer))


def review_sentence_medians(spark: SparkSession, tables_dir: str, scorer: Scorer = punctuation_scorer) -> DataFrame:
    return rv.review_scores(load_reviews(spark, tables_dir), scorer).drop("result")


def sentiment_label(spark: SparkSession, tables_dir: str, scorer: Scorer = punctuation_scorer) -> DataFrame:
    return rv.review_scores(load_reviews(spark, tables_dir), scorer).drop("n_sentences")


def results_by_film(spark: SparkSession, tables_dir: str, scorer: Scorer = punctuation_scorer) -> DataFrame:
    return rv.count_by(rv.review_scores(load_reviews(spark, tables_dir), scorer, ["film_id"]),
                       ["film_id", "result"], "reviews")


def mark_result_confusion(spark: SparkSession, tables_dir: str, scorer: Scorer = punctuation_scorer) -> DataFrame:
    return rv.mark_result_confusion(rv.review_scores(load_reviews(spark, tables_dir), scorer, ["mark"]))


REPORT_COLUMNS = ["mark", *CLASSES, "result"]


def sentiment_correlation(spark: SparkSession, tables_dir: str, scorer: Scorer = punctuation_scorer) -> DataFrame:
    return rv.correlation_matrix(rv.review_scores(load_reviews(spark, tables_dir), scorer, ["mark"]), REPORT_COLUMNS)


SCORED_COLUMNS = ["review_id", "film_title", "title", "text", "mark", *CLASSES, "result"]
SCORED_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("film_title", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("mark", T.IntegerType()), T.StructField("positive", T.DoubleType()),
    T.StructField("neutral", T.DoubleType()), T.StructField("negative", T.DoubleType()),
    T.StructField("result", T.IntegerType())])


def score_reviews(spark: SparkSession, reviews_path: str, out_dir: str, scorer: Scorer) -> str:
    """Scoring job body: sentences of the written reviews through the scorer,
    medians per review, label, and the scored table written to ``out_dir/scored``."""
    reviews = spark.read.parquet(reviews_path)
    path = f"{out_dir}/scored"
    scores = rv.review_scores(reviews, scorer).drop("n_sentences")
    reviews.join(scores, "review_id", "left").write.mode("overwrite").parquet(path)
    return path


def review_sentiment_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             scorer: Scorer | None = None) -> DataFrame:
    """Scoring job: extract the reviews, score them (by the model trained on the
    labelled texts unless ``scorer`` is given) and return the written table."""
    out_dir = out_dir or run_dir(spark, "review_sentiment", tables_dir)
    paths = extract_reviews(spark, tables_dir, f"{out_dir}/extract")
    scorer = scorer or trained_scorer(spark, tables_dir)
    return spark.read.parquet(score_reviews(spark, paths["reviews"], out_dir, scorer))


def review_sentiment_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report job over the scored table: writes the correlation matrix, counts
    by film and mark, by film and label, and the mark-label cross count, and
    returns the summary statistics of the five report columns."""
    out_dir = out_dir or run_dir(spark, "review_report", tables_dir)
    scored = review_sentiment_scoring(spark, tables_dir, f"{out_dir}/scoring")
    rv.correlation_matrix(scored, REPORT_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/correlation")
    rv.count_by(scored, ["film_id", "mark"], "reviews").write.mode("overwrite").parquet(f"{out_dir}/marks_by_film")
    rv.count_by(scored, ["film_id", "result"], "reviews").write.mode("overwrite").parquet(f"{out_dir}/results_by_film")
    rv.mark_result_confusion(scored).write.mode("overwrite").parquet(f"{out_dir}/confusion")
    summary = None
    for col in REPORT_COLUMNS:
        one = rv.describe(scored, col, few_values=col not in CLASSES).select(F.lit(col).alias("column"), "*")
        summary = one if summary is None else summary.unionByName(one)
    summary.write.mode("overwrite").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def reviews_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the scored reviews as CSV (header, no index) and read them back."""
    out_dir = out_dir or run_dir(spark, "reviews_csv", tables_dir)
    path = f"{out_dir}/reviews_csv"
    scored = review_sentiment_scoring(spark, tables_dir, f"{out_dir}/scoring", punctuation_scorer)
    write_csv(scored.select(*SCORED_COLUMNS), path)
    return read_csv(spark, path, SCORED_SCHEMA)
