"""Section token counts against a token-by-token walk over the text."""

import base64

import pytest

from auditorium.llm.tokens import line_sections, section_token_counts

MERGES = [b"ab", b"abc", b"\n\n", b" a", "é".encode(), b"..", b"...", b".\n"]


@pytest.fixture()
def vocabulary(scratch_dir):
    tokens = [bytes([i]) for i in range(256)] + MERGES
    path = f"{scratch_dir}/ranks"
    with open(path, "wb") as file:
        file.write(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    return path


def _counts(spark, texts, vocabulary, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as section")
    return sorted(tuple(r) for r in section_token_counts(docs, vocabulary_path=vocabulary, **options).collect())


def test_lines_cover_the_text():
    for text in ("", "a", "a\n", "\n\na\n\n", "é\nb"):
        assert "".join(text[s:e] for _, s, e in line_sections(text)) == text


def test_counts_by_line(spark, vocabulary):
    got = _counts(spark, ["abc a\nabab", None, "", "中文", "abc a\nabab"], vocabulary)
    first = [("0", 0, 6, 3), ("1", 6, 10, 2)]
    assert got == [(0, *x) for x in first] + [(3, "0", 0, 2, 6)] + [(4, *x) for x in first]


def test_tokens_across_borders(spark, vocabulary):
    def cut(text):
        return [("head", 0, 1), ("tail", 1, len(text) - 1)]

    text = "abc..."  # two tokens: the first covers head and tail, the second ends outside both
    assert _counts(spark, [text], vocabulary, sections=cut) == [(0, "head", 0, 1, 1), (0, "tail", 1, 5, 1)]
    assert _counts(spark, [text], vocabulary, sections=cut, rule="most") == [(0, "head", 0, 1, 0), (0, "tail", 1, 5, 2)]


def test_empty_table_and_long_text(spark, vocabulary):
    assert _counts(spark, [], vocabulary) == []
    assert sum(r[-1] for r in _counts(spark, ["ab " * 100_000], vocabulary)) == 200_000
