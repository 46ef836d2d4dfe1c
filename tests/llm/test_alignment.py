"""Tokenizer alignment against loops over tokens and bytes."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
import tokenizers

from auditorium.llm import alignment
from auditorium.tables import read_table

ZEROS = (0, 0, 0, 0, "", 0, 0)


def _byte_letters():
    """Letters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from U+0100."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def _encoded(texts):
    """Ids and bytes of the tokens of each text, from the two vocabularies' own libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECES}")
    letters = _byte_letters()
    for text in texts:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        whole = text and b"".join(v for _, v in a) == b"".join(v for _, v in b) == (" " + text).encode()
        yield (a, b) if whole else ([], [])


def _expected(texts):
    linked, cuts = [], []
    for a, b in _encoded(texts):
        spans = []
        for tokens in (a, b):
            ends = [0]
            for _, value in tokens:
                ends.append(ends[-1] + len(value))
            spans.append([(i, s, e) for (i, _), s, e in zip(tokens, ends, ends[1:], strict=False)])
        linked.append([(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e])
        shared = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans)
                  for start, end in zip([0, *shared], shared, strict=False)]
        cuts.append((len(a), len(b), len(groups), groups))
    n_docs = Counter(pair for links in linked for pair in set(links))
    most = defaultdict(int)
    for (i, _), n in n_docs.items():
        most[i] = max(most[i], n)
    return [(n_a, n_b, n_groups, len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
             sum(n_docs[p] == most[p[0]] for p in links), sum(n_docs[p] for p in links))
            for links, (n_a, n_b, n_groups, groups) in zip(linked, cuts, strict=True)]


def _found(spark, texts, slices=3):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(slices).selectExpr(
        "*", "1 as block", "2 as pair")
    return [tuple(r)[1:] for r in sorted(alignment.align_tokenizers(docs).collect())]


def test_odd_texts(spark):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "the ", "Überraschung", "é", "中文", "😀", "<s>", "</s>", "<|endoftext|>", "<0x41>", "\x00",
             "tion", "ing.", "1234567", "don't", " ", "　", "ab" * 30]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "a", "a mark ▁ that stands for a space", texts[0], texts[0], "word " * 500]
    found = _found(spark, texts)
    assert found == _expected(texts)
    assert found[150] == found[151] == found[154] == ZEROS


def test_counts_go_across_blocks(spark, tables_dir):
    """The same results whether documents share a block or not."""
    texts = [r.text for r in read_table(spark, tables_dir, "documents").orderBy("doc_id").limit(20).collect()]
    assert _found(spark, texts, slices=1) == _found(spark, texts, slices=13) == _expected(texts)


def test_bitmaps_hold_every_link():
    import numpy as np
    rng = random.Random(5)
    links = [(rng.randrange(9), rng.randrange(300)) for _ in range(4000)]
    pairs, n_docs, n_links, planes = alignment.pair_planes(np.array([p << alignment.ID_BITS | d for p, d in links]))
    again = Counter()
    for pair, word, plane, bits in zip(*(planes[k].tolist() for k in ("pair", "word", "plane", "bits")), strict=True):
        again.update({(int(pairs[pair]), word * 64 + i): 1 << plane for i in range(64) if bits >> i & 1})
    assert again == Counter(links)
    assert n_docs.tolist() == [len({d for p, d in links if p == pair}) for pair in pairs]
    assert n_links.tolist() == [sum(p == pair for p, _ in links) for pair in pairs]


def test_empty_table(spark):
    assert _found(spark, []) == []
