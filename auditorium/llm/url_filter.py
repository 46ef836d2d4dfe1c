"""Filtering pages by address: rules first, then likeness to unwanted addresses.

Two character Markov models, one of accepted and one of rejected addresses,
read an address letter by letter. Each predicts the next letter from the
longest context it has seen and blends in shorter ones. The mean difference of
their log-likelihoods doesn't grow with the length of the address; the limit
is set where few accepted addresses that the models haven't seen pass it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditorium.llm.key_samples import WORDS
from auditorium.llm.url_samples import UNWANTED, labelled_addresses
from auditorium.session import ship_package

ALLOW, BLOCK = "allow", "block"
ORDER = 4  # letters of context at most
_LETTERS = 256  # an unseen letter is as likely as one of this many


class LetterModel:
    """How likely each letter is after up to ``order`` others, smoothed by Witten and Bell's rule."""

    def __init__(self, texts: Iterable[str], order: int = ORDER):
        counts = Counter(text[start:end] for text in texts for end in range(1, len(text) + 1)
                         for start in range(max(0, end - 1 - order), end))
        seen, kinds = Counter(), Counter()
        for run, n in counts.items():
            seen[run[:-1]] += n
            kinds[run[:-1]] += 1
        self.order = order
        self.unseen = {context: kinds[context] / (seen[context] + kinds[context]) for context in seen}
        self.known: dict[str, float] = {}
        for run in sorted(counts, key=len):
            context, shorter = run[:-1], self.known.get(run[1:], 1 / _LETTERS)
            self.known[run] = counts[run] / (seen[context] + kinds[context]) + self.unseen[context] * shorter

    def log_p(self, run: str) -> float:
        """Log-likelihood of the last letter of ``run`` after the others."""
        weight = 1.0
        while run:
            if run in self.known:
                return math.log(weight * self.known[run])
            weight *= self.unseen.get(run[:-1], 1.0)
            run = run[1:]
        return math.log(weight / _LETTERS)


@dataclass
class AddressModels:
    """Models of accepted and rejected addresses, and the likeness from which an address is rejected."""

    accepted: LetterModel
    rejected: LetterModel
    limit: float = 0.0

    def likeness(self, addresses: Iterable[str]) -> list[float]:
        """Mean log-likelihood difference a letter; above 0 for what looks like a rejected address."""
        @cache
        def gain(run: str) -> float:
            return self.rejected.log_p(run) - self.accepted.log_p(run)

        order = self.accepted.order
        return [sum(gain(text[max(0, i - order):i + 1]) for i in range(len(text))) / max(len(text), 1) for text in addresses]


def fit_models(samples: Iterable[tuple[str, bool]], unseen: Iterable[str], *, max_wrong: float = 0.005) -> AddressModels:
    """Models from labelled addresses (host and path in lower case, accepted).

    The limit is the likeness that at most a share of ``max_wrong`` of the
    ``unseen`` addresses exceeds, and 0 at least. These are accepted ones made
    of words that the samples don't hold.
    """
    samples = list(samples)
    models = AddressModels(*(LetterModel(text for text, accepted in samples if accepted == kind) for kind in (True, False)))
    good = sorted(models.likeness(unseen), reverse=True)
    models.limit = max(0.0, good[int(len(good) * max_wrong)]) if good else 0.0
    return models


def split_sample(words: list[str], unwanted: list[str]) -> AddressModels:
    """Models from made-up addresses; every fifth of the ordinary ``words`` only sets the limit."""
    learnt = [word for i, word in enumerate(words) if i % 5]
    return fit_models(labelled_addresses(unwanted=unwanted, ordinary=learnt), (
        text for text, accepted in labelled_addresses(4_000, 2, unwanted, words[::5]) if accepted))


@cache
def default_models() -> AddressModels:
    """Models of the built-in word lists, fitted once a process."""
    return split_sample(WORDS, UNWANTED)


def host(url: Column) -> Column:
    """Host with A-Z in lower case; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest of ``rules`` (a host and the start of a path, like ``example.com/en/``) that fits, else null.

    A rule fits its host and all subdomains. Rules become part of the query,
    so this suits some hundreds of them.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(F.endswith(F.concat(F.lit("."), host), F.lit("." + domain))
                           & F.startswith(path, F.lit(slash + start)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def filter_urls(pages: DataFrame, rules: dict[str, str], *, models: AddressModels | None = None) -> DataFrame:
    """Judge the address of every row of ``pages`` (page_id, url).

    ``rules`` maps rules, as in ``matching_rule``, to ``allow`` or ``block``.
    Where none fits, ``likeness`` tells how much more the host and path look
    like rejected addresses than like accepted ones, and the address is
    blocked above the limit of ``models``. By default these come from a
    built-in sample of fixed size.

    Returns page_id, host, path, rule, likeness (null where a rule decides)
    and verdict. A url that is null or has no ``://`` has an empty host and
    path, which fit no rule and are allowed. Repeated rows are judged one by
    one, other columns are left out, and an empty table gives no rows.
    """
    ship_package(pages.sparkSession)
    models = models or default_models()

    @F.pandas_udf("double")
    def likeness(addresses: pd.Series) -> pd.Series:
        texts = addresses.dropna()
        return pd.Series(models.likeness(texts.str.lower()), texts.index, float).reindex(addresses.index)

    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    judged = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "likeness", likeness(F.when(F.col("rule").isNull(), F.concat("host", "path"))))
    decided = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()),
                         F.when(F.col("likeness") > models.limit, F.lit(BLOCK)), F.lit(ALLOW))
    return judged.withColumn("verdict", decided)
