"""Address filter: parts and rules against plain string code, models on words they haven't seen."""

import random
from math import exp

from auditorium.llm.key_samples import WORDS
from auditorium.llm.url_filter import default_models, filter_urls, split_sample
from auditorium.llm.url_samples import UNWANTED, labelled_addresses

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def _expected(url):
    """Host, path and longest fitting rule."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", "", None
    rest = rest.split("#")[0].split("?")[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    rng = random.Random(2)
    parts = ["http", "://", "/", "?", "#", "www.", "example", ".com", ".net", "/en/", "/es/", "EXAMPLE", "É", "\n", ".", ":80", " ", "notexample"]
    urls = ["http://" * rng.randrange(2) + "".join(rng.choices(parts, k=rng.randrange(10))) for _ in range(2000)]
    urls += [None, "", "://", "http://www.example.com/en/", "http://com/", "http://example.com", urls[0], "http://a.net/es/" + "x" * 50_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' as host", "1 as rule")
    found = {r.page_id: r for r in filter_urls(pages, RULES).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in found.items()} == {i: _expected(u) for i, u in enumerate(urls)}
    for r in found.values():
        assert r.verdict == (RULES[r.rule] if r.rule else "block" if r.likeness > default_models().limit else "allow")


def test_models_judge_words_they_have_not_seen():
    learnt, rest = ([w for i, w in enumerate(UNWANTED) if (i % 5 == 0) == held_out] for held_out in (False, True))
    models = split_sample(WORDS[::2], learnt)
    unseen = list(labelled_addresses(1000, 3, rest, WORDS[1::2]))
    blocked = [likeness > models.limit for likeness in models.likeness(text for text, _ in unseen)]
    caught = sum(b for b, (_, accepted) in zip(blocked, unseen, strict=True) if not accepted)
    wrong = sum(b for b, (_, accepted) in zip(blocked, unseen, strict=True) if accepted)
    assert caught > 500 and wrong < 20, (caught, wrong)


def test_probabilities_sum_to_one():
    model = default_models().accepted
    for context in ("", "www", "exam", "zzqx"):
        assert abs(sum(exp(model.log_p(context + chr(c))) for c in range(256)) - 1) < 1e-6


def test_empty_table_and_no_rules(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert filter_urls(pages, RULES).collect() == []
    assert filter_urls(spark.createDataFrame([(1, None)], "page_id long, url string"), {}).first().verdict == "allow"
