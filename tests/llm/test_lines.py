"""Line removal and edit distances against the full distance table and all pairs of lines."""

import random

import pytest

from auditorium.llm import lines

SCHEMA = "doc_id long, text string, line string"


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_edits_within_matches_the_full_table():
    rng = random.Random(6)
    for _ in range(4000):
        a, b = ("".join(rng.choices("abé", k=rng.randrange(0, 9))) for _ in range(2))
        for limit in (0, 1, 2, 4):
            assert lines.edits_within(a, b, limit) == (_distance(a, b) <= limit), (a, b, limit)


@pytest.mark.parametrize("edits, unit", [(1, 2_000), (2, 2_000), (1, 7)])
def test_matches_all_pairs(spark, monkeypatch, edits, unit):
    monkeypatch.setattr(lines, "UNIT_LINES", unit)
    rng = random.Random(edits)
    bases = ["".join(rng.choices("abc é", k=n)) for n in (8, 9, 12, 13, 30)]

    def line():
        text = list(rng.choice(bases))
        for _ in range(rng.randrange(0, 4)):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(0, 2)] = rng.choice(["", "x", "é"])
        return "".join(text)

    docs = [(i, "\n".join(line() for _ in range(rng.randrange(0, 5)))) for i in range(60)]
    seen, expected = [], {}
    for i, text in docs:
        kept = []
        for x in text.split("\n"):
            if not x or not any(_distance(x, y) <= edits * (min(len(x), len(y)) >= 8) for y in seen):
                kept.append(x)
            seen.append(x)
        expected[i] = "\n".join(kept)
    rows = spark.createDataFrame([(*d, "x") for d in docs], SCHEMA)
    got = lines.drop_repeated_lines(rows, edits=edits, min_chars=8).collect()
    assert {r.doc_id: r.text for r in got} == expected and {r.line for r in got} == {"x"}


def test_odd_rows(spark):
    assert lines.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
    long = "word " * 50_000
    rows = [(1, None, None), (2, "", None), (3, long, None), (3, long, None), (4, long + "\nshort", None), (None, "short", None)]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id or 0, r.text, r.n_removed) for r in got), key=str) == sorted(
        [(1, None, 0), (2, "", 0), (3, long, 0), (3, long, 0), (4, "", 2), (0, "short", 0)], key=str)


def test_copies_leave_no_short_lines(spark):
    text = "Short.\n\n \t\nA line that is longer than the others.\nEnd."
    docs = spark.createDataFrame([(1, text, "x"), (2, text, "x"), (3, "End.\nNew.", "x")], SCHEMA)
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()} == {1: text, 2: "\n \t", 3: "New."}


def test_pipeline_stage_drops_documents_left_blank(spark):
    import corpus_pipeline
    text = "Short.\n\n\u00a0\t\nA line that is longer than the others."
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i in (1, 2)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert [r.doc_id for r in corpus_pipeline.drop_lines(spark, docs, "").collect()] == [1]
