"""Quality rules against plain-Python counts."""

import math
import random
from collections import Counter

import numpy as np

from auditorium.llm.quality import js_distance, language_references, quality_rules, repeated_words

SCHEMA = "doc_id long, text string, lang string, n_words string"


def _slow_repeats(words, window=8):
    runs = [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
    return len({i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(window)})


def test_repeated_words_match_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(0, 40))]
        assert repeated_words(words) == _slow_repeats(words)


def test_distance_bounds():
    a, b = np.array([3, 0]), np.array([0, 9])
    assert js_distance(a, a * 7) == 0
    assert abs(js_distance(a, b) - 1) < 1e-12
    assert js_distance(a, np.zeros(2)) == 0


def test_rules_on_odd_rows(spark):
    plain = " ".join(["the cat of the house and a dog in to it was", "on this day"] * 1)
    rng = random.Random(1)
    prose = [" ".join(rng.choice("the of and to a in is cat dog tree house walks".split()) for _ in range(120))
             for _ in range(30)]
    shouting = " ".join(w.upper() + "!!" for w in prose[0].split())
    rows = [(i, p, "en", "x") for i, p in enumerate(prose)]
    rows += [(100, None, "en", None), (101, "", None, None), (102, plain, "en", None), (103, shouting, "en", None),
             (104, "é#\n é#\n\n\né#\n b", None, None), (104, "é#\n é#\n\n\né#\n b", None, None),
             (None, prose[1], "xx", None), (105, "one two three four five six seven eight " * 9, "en", None)]
    got = quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    by = {r.doc_id: r for r in got}
    assert all(by[i].kept for i in range(30)) and by[None].kept
    assert not by[103].kept and not by[103].base_failed
    assert (by[100].n_words, by[100].word_chars, by[100].base_failed, by[100].kept) == (0, 0, True, False)
    assert (by[104].n_words, by[104].word_chars, by[104].n_symbols, by[104].n_dup_lines) == (4, 7, 3, 1)
    assert by[105].n_repeat_words == 72 and by[105].base_failed


VOCABULARY = {  # made-up texts use these words, the first ones most
    "en": "the of and to in is it that was for tree river stone house garden window morning letter bridge market".split(),
    "ru": "и в не на что он с как это по дерево река камень дом сад окно утро письмо мост рынок".split(),
    "zh": ["".join(pair) for pair in zip("的一是不了在人有我他这中大来上国个到说们", "树河石屋园窗晨信桥市山水火木金土日月星云", strict=True)],
}


def _texts(lang, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(VOCABULARY[lang], weights=range(20, 0, -1), k=rng.randrange(100, 300))) for _ in range(n)]


def test_each_language_is_judged_by_its_own_texts(spark):
    rng = random.Random(12)
    rows = [(lang, text, True) for lang, n in (("en", 90), ("ru", 10), ("zh", 8)) for text in _texts(lang, n, 1)]
    rows += [(None, text, True) for lang in VOCABULARY for text in _texts(lang, 2, 2)]  # near one of the languages
    rows += [(lang, " ".join(rng.choice(["§§§§", "|||", "@@@", "1234"]) + str(i) for i in range(150)), False) for lang in ("en", "ru", None)]
    rows += [("ru", _texts("en", 1, 3)[0], False)]  # labelled as another language
    docs = [(i, text, lang, None) for i, (lang, text, _) in enumerate(rows)]
    found = {r.doc_id: r.kept for r in quality_rules(spark.createDataFrame(docs, SCHEMA).repartition(5)).collect()}
    assert found == {i: good for i, (_, _, good) in enumerate(rows)}


def _slow_distance(a, b):
    total = 0.0
    for x, y in zip(a, b, strict=True):
        p, q = x / sum(a), y / sum(b)
        total += sum(v * math.log2(v / ((p + q) / 2)) for v in (p, q) if v) / 2
    return math.sqrt(max(total, 0.0))


def test_word_distances_match_brute_force(spark):
    texts = {lang: _texts(lang, 12, 5) for lang in ("en", "ru")}
    docs = [(f"{lang}{i}", text, lang) for lang, group in texts.items() for i, text in enumerate(group)]
    frame = spark.createDataFrame(docs, "doc_id string, text string, lang string").repartition(4)
    found = {r.doc_id: r.word_distance for r in quality_rules(frame).collect()}
    for lang, group in texts.items():
        counts = Counter(" ".join(group).encode().split())
        common = sorted(counts, key=lambda w: (-counts[w], w))[:20]
        assert language_references(frame)[lang].common == common
        for i, text in enumerate(group):
            own = Counter(text.encode().split())
            assert abs(found[f"{lang}{i}"] - _slow_distance([own[w] for w in common] + [0], [counts[w] for w in common] + [0])) < 1e-9


def test_empty_table(spark):
    assert quality_rules(spark.createDataFrame([], SCHEMA)).collect() == []
