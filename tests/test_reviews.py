import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from auditorium.functions.sentiment import sentiment_label, softmax
from auditorium.functions.text import clean_text, sentences
from auditorium.operators import reviews as rv
from auditorium.plans import reviews as review_plans
from auditorium.sources.review_html import parse_review_page, parse_review_pages, review_blocks

# A made-up review page: nested divs, entities, <br>, a missing title, both votes styled.
PAGE = (
    '<ul><li class="all">Все рецензии:&nbsp;1 000</li></ul>'
    '<div class="reviewItem userReview" data-id="11"><div><div class="inner">x</div></div>'
    '<p class="sub_title">Title &amp; more</p><table><tr><td>A.  B!<br>C?\tD…\xa0E</td></tr></table>'
    '<ul><li id="li_good_11_a" style="color:red">+</li><li id="li_bad_11_a" style="">-</li></ul></div>'
    '<div class="reviewItem" data-id="12"><table><tr><td></td></tr></table>'
    '<ul><li id="li_good_12_a">+</li><li id="li_bad_12_a" style="">-</li></ul></div>'
    '<div class="reviewItem" data-id="x13"><p class="sub_title"></p></div>'
)


def test_parser_blocks():
    has_counter, counter, blocks = parse_review_page(PAGE)
    assert has_counter and counter == "Все рецензии:\xa01 000"
    assert [(b["pos"], b["data_id"], b["title"], b["text"], b["good_styled"], b["bad_styled"]) for b in blocks] == [
        (1, "11", "Title & more", "A.  B!C?\tD…\xa0E", True, True),
        (2, "12", None, "", False, True),
        (3, "x13", "", None, False, False)]


def test_page_frames(spark):
    t = dt.datetime(2022, 11, 1)
    pages = spark.createDataFrame([(1, 1, t, PAGE), (1, 1, t + dt.timedelta(hours=1), "<html>blocked</html>"),
                                   (2, 1, t, '<li class="all">Total: 37</li><div class="reviewItem" data-id="5">'
                                             '</div>')],
                                  "film_id long, page_no int, fetched_at timestamp_ntz, html string")
    parsed = parse_review_pages(pages)
    blocks = review_blocks(parsed).orderBy("film_id", "pos").collect()
    assert [(b["review_id"], b["pos"]) for b in blocks] == [(11, 1), (12, 2), (None, 3), (5, 1)]
    marks = [r[0] for r in review_blocks(parsed).orderBy("film_id", "pos")
             .select(rv.review_mark(F.col("good_styled"), F.col("bad_styled"))).collect()]
    assert marks == [1, -1, 0, 0]
    totals = {(r["film_id"], r["fetched_at"]): r["declared_total"] for r in rv.page_totals(parsed).collect()}
    assert totals[(2, t)] == 37 and totals[(1, t)] is None
    rejects = rv.page_rejects(parsed).collect()
    assert [(r["film_id"], r["has_counter"], r["refetched"]) for r in rejects] == [(1, False, False)]
    films = spark.createDataFrame([(1, "F1", 2000, "u1/"), (2, "F2", 2001, "u2/")],
                                  "film_id long, title string, year int, url string")
    reviews = rv.clean_reviews(review_blocks(rv.latest_pages(parsed)), films).orderBy("review_id").collect()
    assert [(r["review_id"], r["film_title"], r["text"], r["mark"]) for r in reviews] == [
        (5, "F2", None, 0), (11, "F1", "A.  B!C? D… E", 1), (12, "F1", "", -1)]


def test_pages_are_parsed_once_and_in_small_batches(spark):
    pages = spark.createDataFrame([(1, 1, dt.datetime(2022, 11, 1), PAGE)],
                                  "film_id long, page_no int, fetched_at timestamp_ntz, html string")
    plan = review_blocks(rv.latest_pages(parse_review_pages(pages)))._jdf.queryExecution().executedPlan().toString()
    # Few rows at a time; Arrow would bring up to 64 MB of pages.
    assert re.findall(r"\w*(?:Pandas|Arrow|Python)\w*", plan) == ["BatchEvalPython"]


@pytest.mark.parametrize("report", [
    review_plans.review_total_check,
    review_plans.review_sentences,
    review_plans.marks_by_film,
    review_plans.score_sentences,
    review_plans.review_pages_rejects,
    review_plans.mark_result_confusion,
])
def test_reports_read_few_pages_at_a_time(spark, tables_dir, report):
    plan = report(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"\w*(?:Pandas|Arrow|Python)\w*", plan)) == {"BatchEvalPython"}


def test_text_functions(spark):
    df = spark.createDataFrame([("a\n\tb\xa0c\r",), ("  One. Two!  Three?Four…  five  ",), ("   ",), (None,)],
                               "t string")
    got = df.select(clean_text(F.col("t")).alias("c"), sentences(F.col("t")).alias("s")).collect()
    assert got[0]["c"] == "a  b c\r"
    assert got[1]["s"] == ["One.", "Two!", "Three?Four…", "five"]
    assert got[2]["s"] == [] and got[3]["s"] is None


def test_medians_labels_and_stats(spark):
    probs = {"a.": (0.7, 0.2, 0.1), "b.": (0.1, 0.3, 0.6), "c.": (0.4, 0.4, 0.2)}

    def scorer(rows):  # made up for the test: a fixed score for each sentence
        table = F.create_map(*[x for k, v in probs.items() for x in (F.lit(k), F.array(*[F.lit(math.log(p)) for p in v]))])
        return rows.withColumn("logits", table[F.col("sentence")])

    reviews = spark.createDataFrame([(1, 7, "a. b. c."), (2, None, " "), (3, 8, None)], "review_id long, mark int, text string")
    med = {r["review_id"]: r for r in rv.review_scores(reviews, scorer, ["mark"]).collect()}
    assert [round(med[1][c], 9) for c in ("positive", "neutral", "negative")] == [0.4, 0.3, 0.2]
    assert (med[1]["n_sentences"], med[1]["mark"], med[1]["result"]) == (3, 7, 1)
    assert all(med[i]["positive"] is None and med[i]["n_sentences"] == 0 and med[i]["result"] is None for i in (2, 3))
    labels = spark.createDataFrame([(0.4, 0.3, 0.2), (0.1, 0.45, 0.45), (0.2, 0.3, 0.5), (None, None, None)],
                                   "p double, n double, q double")
    assert [r[0] for r in labels.select(sentiment_label(F.col("p"), F.col("n"), F.col("q"))).collect()] == [1, 0, -1, None]
    marks = spark.createDataFrame([(1,), (2,), (3,), (10,)], "mark int")
    d = rv.describe(marks, "mark").collect()[0]
    assert (d["count"], d["mean"], d["q25"], d["q50"], d["q75"]) == (4, 4.0, 1.75, 2.5, 4.75)
    one = rv.describe(marks.limit(1), "mark").collect()[0]
    assert one["std"] is None


def test_correlation_matrix(spark):
    import numpy as np
    rows = [(1, 2.0, 5, None), (2, 4.5, 5, 1.0), (3, 5.0, 5, 0.0), (4, 9.0, 5, 3.0)]
    df = spark.createDataFrame(rows, "a int, b double, c int, d double")
    r = {(x["x"], x["y"]): x["r"] for x in rv.correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    assert len(r) == 16
    assert abs(r[("a", "b")] - np.corrcoef([1, 2, 3, 4], [2.0, 4.5, 5.0, 9.0])[0, 1]) < 1e-12
    assert r[("a", "b")] == r[("b", "a")]
    assert r[("a", "c")] is None and r[("c", "c")] is None
    assert abs(r[("a", "d")] - np.corrcoef([2, 3, 4], [1.0, 0.0, 3.0])[0, 1]) < 1e-12


def test_softmax_law(spark):
    df = spark.createDataFrame([([0.0, 0.0, 0.0],), ([2.0, 1.0, 800.0],)], "l array<double>")
    for row in df.select(softmax(F.col("l")).alias("p")).collect():
        assert abs(sum(row["p"]) - 1.0) < 1e-12 and all(0 <= v <= 1 for v in row["p"])


def test_report_job_writes_tables(spark, tables_dir, scratch_dir):
    from auditorium.plans import reviews as review_plans
    summary = {r["column"]: r for r in review_plans.review_sentiment_report(spark, tables_dir, scratch_dir).collect()}
    assert set(summary) == {"mark", "positive", "neutral", "negative", "result"}
    corr = spark.read.parquet(f"{scratch_dir}/correlation")
    assert corr.count() == 25
    scored = spark.read.parquet(f"{scratch_dir}/scoring/scored")
    assert summary["mark"]["count"] == scored.filter(F.col("mark").isNotNull()).count()


def test_model_scorer_averages_windows_over_whole_sentence(spark):
    from auditorium.operators.scoring import ModelScorer, windows

    assert windows(list(range(5)), 4, 100, 101) == [[100, 0, 1, 101], [100, 2, 3, 101], [100, 4, 101]]

    def load():
        # A toy model made up for the test: logits count the 7s and 9s per window.
        import numpy as np

        def encode(text):
            return [int(t) for t in text.split()]

        def predict(ids, mask):
            return np.stack([(ids == 7).sum(1), (ids == 9).sum(1), np.zeros(len(ids))], axis=1).astype(float)
        return encode, predict, 0, 1

    text = " ".join(["7"] * 3 + ["5"] * 1200 + ["9"] * 2)
    df = spark.createDataFrame([(1, 1, text), (1, 2, "")], "review_id long, sentence_pos int, sentence string")
    got = {r["sentence_pos"]: r["logits"] for r in ModelScorer(load, max_length=512)(df).collect()}
    n_windows = math.ceil(1205 / 510)
    assert got[1] == [3 / n_windows, 2 / n_windows, 0.0]
    assert got[2] == [0.0, 0.0, 0.0]


def test_nested_and_unclosed_markup():
    # Made-up markup: a block inside another, and a title paragraph that is never closed.
    html = ('<div class="reviewItem" data-id="1"><div><p class="sub_title">One</div><table><td>Body</td></table>'
            '<div class="reviewItem" data-id="2"><p class="sub_title">Two</p><table>Inner<br></table></div></div>tail')
    _, _, blocks = parse_review_page(html)
    assert [(b["pos"], b["data_id"], b["title"], b["text"]) for b in blocks] == [
        (1, "1", "One", "Body"), (2, "2", "Two", "Inner")]


def test_sentences_do_not_break_after_abbreviations(spark):
    from auditorium.functions.text import split_sentences
    cases = {
        "Это т.е. то. Да": ["Это т.е. то.", "Да"],
        "Снято в 1999 г. на плёнку и т.д. Потом": ["Снято в 1999 г. на плёнку и т.д.", "Потом"],
        "Режиссёр (А. С. Иванов) рад! Т. е.  да": ["Режиссёр (А. С. Иванов) рад!", "Т. е.  да"],
        "Кот. Пёс \ue000. Вид\ue0000 т.": ["Кот.", "Пёс \ue000.", "Вид\ue0000 т."],
        " ": [], None: None}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", split_sentences(F.col("t")).alias("s"))
    assert {r["t"]: r["s"] for r in rows.collect()} == cases


def test_trained_scorer_on_held_out_texts(spark, tables_dir, scratch_dir):
    from auditorium.plans import reviews as review_plans
    rows = review_plans.sentiment_model_holdout(spark, tables_dir, scratch_dir)
    assert rows.count() == review_plans.labelled_texts(spark, tables_dir).filter("split = 'test'").count()
    accuracy = spark.read.parquet(f"{scratch_dir}/accuracy").first()
    assert accuracy["accuracy"] >= 0.7 > accuracy["commonest_label_accuracy"]
    loaded = review_plans.trained_scorer(spark, tables_dir, f"{scratch_dir}/model")
    again = review_plans.score_sentences(spark, tables_dir, loaded)
    assert again.columns == ["review_id", "sentence_pos", "sentence", "logits"] and again.first()["logits"] is not None


def test_reports_write_nothing(spark, tables_dir):
    import os

    from auditorium.plans import friends, reviews as review_plans
    from auditorium.session import shared_dir

    def files():
        return {os.path.join(folder, name) for folder, _, names in os.walk(shared_dir(spark)) for name in names}
    before = files()
    for report in (review_plans.marks_by_film, review_plans.sentiment_correlation, review_plans.review_total_check,
                   friends.graph_adjacency, friends.isolated_members):
        report(spark, tables_dir).collect()
    assert files() == before


def test_unclosed_title_ends_at_the_next_paragraph_or_table():
    for rest in ("<p>Other</p><table><td>Body</td></table>", "<table><td>Body</td></table>", "<p>Other<table>Body</table>"):
        _, _, blocks = parse_review_page(f'<div class="reviewItem"><p class="sub_title">One <b>two</b>{rest}</div>')
        assert [(b["title"], b["text"]) for b in blocks] == [("One two", "Body")]


def test_scoring_reuses_the_trained_model_and_keeps_earlier_results(spark, tables_dir, monkeypatch):
    from auditorium.operators.scoring import TrainedScorer
    from auditorium.plans import reviews as review_plans
    first = review_plans.review_sentiment_scoring(spark, tables_dir)
    monkeypatch.setattr(TrainedScorer, "fit", None)  # a second fit would fail
    second = review_plans.review_sentiment_scoring(spark, tables_dir)
    assert set(first.inputFiles()).isdisjoint(second.inputFiles())
    assert sorted(first.select("review_id", "result").collect()) == sorted(second.select("review_id", "result").collect())
