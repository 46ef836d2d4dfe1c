"""Aligning two tokenizers over a corpus: which tokens of one go with which of the other.

Both encode the same bytes. A token of the first and one of the second are
linked where their byte ranges overlap. Links are kept inverted: documents are
numbered within blocks, and a block holds, for each pair of token ids, bitmaps
of the documents that link it. Plane ``k`` of them marks the documents whose
number of such links has bit ``k`` set. Bitmaps are stored as their words of
64 documents that aren't zero. Counting bits gives the corpus-wide counts of
each pair without sending texts or links anywhere, and the same bitmaps carry
these counts back to the documents.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditorium.llm.text import byte_rows
from auditorium.llm.tokens import SPLIT_PATTERN, VOCABULARY
from auditorium.session import materialize, ship_package

PIECES = "piece_bpe_32k.model"
ID_BITS = 20  # of a token id, and of a document's number within its block
CHUNK_BYTES = 1_000_000  # texts are encoded together up to this size
BLOCK_LINKS = 2_000_000  # a block ends once it holds this many links
BLOCK_DOCS = 50_000  # or documents
_LOW = (1 << ID_BITS) - 1
_SLICE = 100_000  # bitmap words opened at once
_WIDTH = 8  # digits of an id and a separator
_PLANES = {"pair": np.uint32, "word": np.uint16, "plane": np.uint8, "bits": np.uint64}
DOC_FIELDS = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}


class Tokens:
    """The bytes of every token id, and how ids are written where another follows and at the end of a row."""

    def __init__(self, values: list[bytes], end: str):
        self.values = values
        self.lengths = np.array([len(v) for v in values], np.int64)
        written = "".join(f"{i}{mark}".ljust(_WIDTH, "\0") for mark in (",", end) for i in range(len(values)))
        self.written = np.frombuffer(written.encode(), np.uint8).reshape(-1, _WIDTH)

    def spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.values.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_vocabulary(ranks: bytes, pattern: str) -> tuple[tiktoken.Encoding, Tokens]:
    """A byte-level vocabulary from lines of a base64 token and its id; missing ids stand for nothing."""
    ids = {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}
    values = [b""] * (max(ids.values()) + 1)
    for value, number in ids.items():
        values[number] = value
    return tiktoken.Encoding("aligned", pat_str=pattern, mergeable_ranks=ids, special_tokens={}), Tokens(values, "|")


@lru_cache(maxsize=2)
def piece_vocabulary(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, Tokens]:
    """A piece model; its mark for spaces stands for a space, and its byte pieces for their byte."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = map(pieces.id_to_piece, range(len(pieces)))
    return pieces, Tokens([bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
                           for i, name in enumerate(names)], ";")


def align(a: Tokens, a_ids: np.ndarray, b: Tokens, b_ids: np.ndarray, sizes: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Links between the tokens of texts that stand one after the other, ``sizes`` bytes long each.

    Returns the pair of ids of each link, the numbers of groups and of links
    of each text, and the hash of its groups as written out.
    """
    a_ends, b_ends = (np.zeros(int(sizes.sum()), bool) for _ in range(2))
    a_ends[np.cumsum(a.lengths[a_ids]) - 1] = True
    b_ends[np.cumsum(b.lengths[b_ids]) - 1] = True
    a_before, b_before = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
    # Between two neighbouring token ends lies exactly one pair of overlapping tokens.
    links, groups = np.flatnonzero(a_ends | b_ends), np.flatnonzero(a_ends & b_ends)
    pairs = (a_ids[a_before[links]] << ID_BITS) | b_ids[b_before[links]]

    a_last, b_last = a_before[groups], b_before[groups]
    a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    written = np.empty((len(a_ids) + len(b_ids), _WIDTH), np.uint8)
    for tokens, ids, last, place in (
            (a, a_ids, a_last, np.repeat(b_last + 1 - b_sizes, a_sizes)), (b, b_ids, b_last, np.repeat(a_last + 1, b_sizes))):
        rows = ids.copy()
        rows[last] += len(tokens.values)
        written[np.arange(len(ids)) + place] = tokens.written[rows]
    used = written != 0
    text_ends = np.cumsum(sizes) - 1
    last_rows = a_before[text_ends] + b_before[text_ends] + 1
    cuts = [0, *np.cumsum(used.sum(axis=1))[last_rows].tolist()]
    letters = written[used]
    hashes = [hashlib.sha256(letters[start:end - 1]).hexdigest() for start, end in zip(cuts, cuts[1:], strict=False)]
    n_groups, n_links = (np.diff(np.searchsorted(found, text_ends, "right"), prepend=0) for found in (groups, links))
    return pairs, n_groups, n_links, hashes


def pair_planes(links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Bitmaps of a block's links, each given as its pair and, in the low bits, its document.

    Returns the pairs in order, in how many documents and how often each is
    linked, and the planes' words that aren't zero.
    """
    found, times = np.unique(links, return_counts=True)
    pairs, pair_of = np.unique(found >> ID_BITS, return_inverse=True)
    word_of, bits = found >> 6, np.uint64(1) << (found & 63).astype(np.uint64)

    def merged(chosen: np.ndarray) -> dict[str, np.ndarray]:
        starts = np.flatnonzero(np.diff(word_of[chosen], prepend=-1))
        first = np.flatnonzero(chosen)[starts]
        return {"pair": pair_of[first], "word": (found[first] & _LOW) >> 6,
                "bits": np.bitwise_or.reduceat(bits[chosen], starts) if len(starts) else bits[:0]}

    def ones(words: dict[str, np.ndarray]) -> np.ndarray:
        return np.bincount(words["pair"], np.bitwise_count(words["bits"]), len(pairs)).astype(np.int64)

    planes = [merged((times >> k) & 1 == 1) for k in range(int(times.max(initial=0)).bit_length())]
    stored = {name: np.concatenate([np.full(len(p["pair"]), k) if name == "plane" else p[name] for k, p in enumerate(planes)]
                                   or [np.empty(0)]).astype(kind) for name, kind in _PLANES.items()}
    n_links = sum((ones(p) << k for k, p in enumerate(planes)), np.zeros(len(pairs), np.int64))
    return pairs, ones(merged(times > 0)), n_links, stored


class Block:
    """Documents numbered from 0, their own counts, and the links between their tokens."""

    def __init__(self, a: Tokens, b: Tokens):
        self.a, self.b = a, b
        self.docs: list[tuple] = []
        self.links: list[np.ndarray] = []
        self.n_links = 0
        self.waiting: list[tuple] = []  # encoded texts, aligned together
        self.waiting_bytes = 0

    def add(self, size: int, a_ids: list[int], b_ids: list[int]) -> None:
        """Add a document of which ``size`` bytes are encoded; without any it has no tokens."""
        if size:
            self.waiting.append((len(self.docs), size, a_ids, b_ids))
            self.waiting_bytes += size
        self.docs.append((0, 0, 0, 0, ""))
        if self.waiting_bytes >= CHUNK_BYTES:
            self.align()

    def align(self) -> None:
        if not self.waiting:
            return
        places, sizes, a_ids, b_ids = zip(*self.waiting, strict=True)
        pairs, n_groups, n_links, hashes = align(self.a, np.concatenate([np.array(i, np.int64) for i in a_ids]),
                                                 self.b, np.concatenate([np.array(i, np.int64) for i in b_ids]), np.array(sizes))
        self.links.append((pairs << ID_BITS) | np.repeat(places, n_links))
        self.n_links += len(pairs)
        for place, *counts in zip(places, map(len, a_ids), map(len, b_ids), n_groups.tolist(), n_links.tolist(), hashes, strict=True):
            self.docs[place] = tuple(counts)
        self.waiting, self.waiting_bytes = [], 0

    def row(self, number: int, doc_ids: pa.Array) -> pa.RecordBatch:
        self.align()
        pairs, n_docs, n_links, planes = pair_planes(np.concatenate([np.empty(0, np.int64), *self.links]))
        fields = [pa.array(column) for column in zip(*self.docs, strict=True)]
        docs = pa.StructArray.from_arrays([doc_ids, *fields], ["doc_id", *DOC_FIELDS])
        lists = [pa.ListArray.from_arrays([0, len(values)], values) for values in (docs, *map(pa.array, (pairs, n_docs, n_links)))]
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), *lists, *(pa.array([words.tobytes()]) for words in planes.values())],
            names=["block", "docs", "pairs", "n_docs", "n_links", *planes])


def token_links(docs: DataFrame, ranks: bytes, pattern: str, model: bytes) -> DataFrame:
    """Blocks of documents with their own counts and the bitmaps of the pairs linked in them."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encoding, a), (pieces, b) = byte_vocabulary(ranks, pattern), piece_vocabulary(model)
        number, block, doc_ids = TaskContext.get().partitionId() << 32, Block(a, b), []
        for batch in batches:
            start = 0
            for i, raw in enumerate(byte_rows(batch, "text")):
                text = (raw or b"").decode()
                a_ids, b_ids = encoding.encode_ordinary(" " + text), pieces.encode(text)
                whole = text and a.spell(a_ids) == b.spell(b_ids) == b" " + raw
                block.add(len(raw) + 1 if whole else 0, a_ids, b_ids)
                if block.n_links >= BLOCK_LINKS or len(block.docs) >= BLOCK_DOCS:
                    yield block.row(number, pa.concat_arrays([*doc_ids, batch.column("doc_id")[start:i + 1]]))
                    number, block, doc_ids, start = number + 1, Block(a, b), [], i + 1
            doc_ids.append(batch.column("doc_id")[start:])
        if block.docs:
            yield block.row(number, pa.concat_arrays(doc_ids))

    fields = {"doc_id": docs.schema["doc_id"].dataType.simpleString()} | DOC_FIELDS
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        encode, f"block long, docs array<struct<{','.join(f'{k}:{v}' for k, v in fields.items())}>>, "
        "pairs array<long>, n_docs array<long>, n_links array<long>, " + ", ".join(f"{k} binary" for k in _PLANES))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """In how many documents each pair of ids is linked, how often, and whether that is the most for its first id.

    Columns: pair, a_id, b_id, n_docs, n_links, is_best. A first id has no more
    partners than the second vocabulary has ids.
    """
    counted = blocks.select(F.explode(F.arrays_zip("pairs", "n_docs", "n_links")).alias("p")).groupBy(
        F.col("p.pairs").alias("pair")).agg(F.sum("p.n_docs").alias("n_docs"), F.sum("p.n_links").alias("n_links"))
    a_id = F.shiftright("pair", ID_BITS)
    return counted.select("pair", a_id.alias("a_id"), F.col("pair").bitwiseAND(_LOW).alias("b_id"), "n_docs", "n_links",
                          (F.col("n_docs") == F.max("n_docs").over(Window.partitionBy(a_id))).alias("is_best"))


def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up, for every document of a block, the counts of its links and how many of them are the best of their id."""
    docs, counts = pa.table(block["docs"].combine_chunks().flatten().flatten(), names=["doc_id", *DOC_FIELDS]), counts.sort_by("pair")
    planes = {name: np.frombuffer(block[name][0].as_py(), kind) for name, kind in _PLANES.items()}
    times = np.int64(1) << planes["plane"].astype(np.int64)
    worth = {name: counts[name].to_numpy().astype(np.int64)[planes["pair"]] * times for name in ("is_best", "n_docs")}
    sums = {name: np.zeros(len(docs), np.int64) for name in worth}
    for start in range(0, len(times), _SLICE):
        part = slice(start, start + _SLICE)
        ones = np.flatnonzero(np.unpackbits(planes["bits"][part].view(np.uint8), bitorder="little"))
        word, doc = ones >> 6, ones & 63
        doc += planes["word"][part].astype(np.int64)[word] << 6
        for name, values in worth.items():
            np.add.at(sums[name], doc, values[part][word])
    return docs.append_column("n_best", pa.array(sums["is_best"])).append_column("count_sum", pa.array(sums["n_docs"]))


def align_tokenizers(docs: DataFrame, *, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN,
                     model_path: str | None = None) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) with two tokenizers and align their tokens.

    The first is a byte-level vocabulary given as a rank file and reads a space
    and the text; the second is a piece model, which puts that space in front
    by itself. Without paths, both come from the folder given by TOKENIZER_DIR.
    Markers such as ``<s>`` in a text are plain text.

    Returns per document: doc_id, n_a and n_b (tokens), n_groups (the text is
    cut wherever tokens of both end), n_links (pairs of overlapping tokens),
    groups_sha256 (hash of the ids of all groups, as in ``1,2|3;4|5,6``),
    n_best (links to the partner that the first token has in most documents,
    equals included) and count_sum (documents with the same pair, summed over
    all links).

    Texts that are null, empty or not given back whole by the tokens of both
    have no tokens: counts are 0 and the hash is empty. Repeated rows are
    documents of their own, other columns are left out, and an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = []
    for path, name in ((ranks_path, VOCABULARY), (model_path, PIECES)):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    blocks = materialize(token_links(docs, files[0], pattern, files[1]), "token-links")
    counts = blocks.select(F.col("block").alias("holder"), F.explode("pairs").alias("pair")).join(
        pair_counts(blocks).select("pair", "n_docs", "is_best"), "pair")
    fields = {"doc_id": docs.schema["doc_id"].dataType.simpleString()} | DOC_FIELDS | {"n_best": "long", "count_sum": "long"}
    return blocks.drop("pairs", "n_docs", "n_links").groupBy("block").cogroup(counts.groupBy("holder")).applyInArrow(
        score_block, ", ".join(f"{k} {v}" for k, v in fields.items()))
