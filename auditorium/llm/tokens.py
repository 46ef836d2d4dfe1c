"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections apart from each other would cut tokens at their borders and
count more than training sees. Here each token keeps the characters it covers
and is given to the section they lie in.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditorium.llm.text import byte_rows
from auditorium.session import ship_package

# How byte-level vocabularies of this kind cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
RULES = ("first", "most")
BATCH_ROWS = 5_000

Span = tuple[str, int, int]


def line_sections(text: str) -> list[Span]:
    """Each line with its line break, named by its number from 0."""
    spans, start = [], 0
    for number, line in enumerate(text.split("\n")):
        end = min(start + len(line) + 1, len(text))
        if end > start:
            spans.append((str(number), start, end))
        start = end
    return spans


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes, pattern: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), lengths


def token_spans(text: str, raw: bytes, vocabulary: bytes, pattern: str = SPLIT_PATTERN
                ) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token and the one after its last.

    A character cut into several tokens lies in all of them.
    """
    encoding, lengths = _encoder(vocabulary, pattern)
    ends = np.cumsum(lengths[np.array(encoding.encode_ordinary(text), np.int64)])
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    character = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80) - 1
    return character[starts], character[ends - 1] + 1


def attribute(starts: np.ndarray, ends: np.ndarray, sections: list[Span], n_chars: int, rule: str) -> np.ndarray:
    """Number of the section that each token counts for; -1 outside all sections.

    ``first``: the section of the token's first character. ``most``: the one
    with most of its characters, the earlier one of equals. Where sections
    overlap, a character belongs to the later one in the list.
    """
    owner = np.full(n_chars, -1, np.int64)
    for number, (_, start, end) in enumerate(sections):
        owner[start:end] = number
    given = owner[starts]
    if rule == "most":
        for i in np.flatnonzero(ends - starts > 1):
            inside = owner[starts[i]:ends[i]].tolist()
            given[i] = Counter(inside).most_common(1)[0][0]
    return given


def section_token_counts(docs: DataFrame, *, sections: Callable[[str], list[Span]] = line_sections,
                         rule: str = "first", vocabulary_path: str | None = None,
                         pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokens in each section of every document of ``docs`` (doc_id, text).

    Returns one row per section: doc_id, section, start_char, end_char,
    n_tokens. Their sum over a document is the length of its encoding; tokens
    outside every section are counted in a row without name and limits.
    ``vocabulary_path`` names a rank file the driver can open; by default
    ``byte_bpe_50k.tiktoken`` in the folder given by TOKENIZER_DIR.

    Null and empty texts have no sections and give no rows. Repeated rows are
    counted one by one, and other columns are left out.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ship_package(docs.sparkSession)
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        vocabulary = file.read()
    names = ["doc_id", "section", "start_char", "end_char", "n_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, id_type, rows = batch.column("doc_id"), batch.column("doc_id").type, []
            for i, raw in enumerate(byte_rows(batch, "text")):
                if not raw:
                    continue
                text = raw.decode("utf-8")
                starts, ends = token_spans(text, raw, vocabulary, pattern)
                spans = sections(text)
                found = np.bincount(attribute(starts, ends, spans, len(text), rule) + 1, minlength=len(spans) + 1)
                doc = ids[i].as_py()
                rows += [(doc, *span, int(n)) for span, n in zip(spans, found[1:], strict=True)]
                if found[0]:
                    rows.append((doc, None, None, None, int(found[0])))
                if len(rows) >= BATCH_ROWS:
                    yield _batch(rows, names, id_type)
                    rows = []
            if rows:
                yield _batch(rows, names, id_type)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, f"doc_id {id_type}, section string, start_char long, end_char long, n_tokens long")


def _batch(rows: list[tuple], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.string(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      names=names)
