"""Corpus jobs over the stored tables: one row per document where promised."""

import pytest

from auditorium.llm import queries
from auditorium.tables import read_table


@pytest.mark.parametrize("job", [
    queries.contaminated_documents, queries.document_quality, queries.document_secrets])
def test_one_row_per_document(spark, tables_dir, job):
    got, docs = job(spark, tables_dir), read_table(spark, tables_dir, "documents")
    assert sorted(r.doc_id for r in got.select("doc_id").collect()) == sorted(
        r.doc_id for r in docs.select("doc_id").collect())


def test_secret_counts_match_spans(spark, tables_dir):
    for r in queries.document_secrets(spark, tables_dir).collect():
        kinds = [s.split(":")[0] for s in r.spans.split(",")]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(kinds.count, ("assign", "access", "hex")))


def test_pages_survive_the_archive(spark, tables_dir):
    import base64
    import hashlib
    pages = read_table(spark, tables_dir, "pages").collect()
    last = {}
    for p in pages:
        last[p.html or ""] = max(last.get(p.html or "", -1), p.page_id)
    expected = []
    for p in pages:
        raw, kept = (p.html or "").encode(), last[p.html or ""]
        expected.append((p.page_id, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
                         "response" if kept == p.page_id else "revisit", None if kept == p.page_id else kept))
    assert sorted(map(tuple, queries.page_archives(spark, tables_dir).collect())) == sorted(expected)


def test_mix_reads_every_weighted_branch(spark, tables_dir):
    mix = queries.training_mix(spark, tables_dir)
    assert {r.domain for r in mix.select("domain").distinct().collect()} == {"crawl", "curated"}
