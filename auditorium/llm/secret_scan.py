"""Finding credentials in texts: fixed patterns, and strings that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers, score every long string by the log-likelihood ratio of its
character pairs. Everything runs as column expressions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditorium.llm.columns import let, running
from auditorium.llm.key_samples import labelled_sample

# kind: pattern, group whose length is judged, least length
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),  # the same matches as runs of any length, judged afterwards
}
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
UUID = r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"  # random, but a name and no secret

_LOW, _WIDTH = 32, 96  # printable ASCII, which holds every candidate character
_LEAN = 10.0  # pseudo-pairs after each first character
_FAR = 1 << 40  # behind the end of every text
_SPAN = "array<struct<start:long,rank:int,kind:string,end:long,value:string>>"


def pattern_spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Matches of a pattern, leftmost first and not overlapping, whose judged group is long enough.

    Start and end count characters. A match ends where the gaps and matches
    up to it come to.
    """
    def place(found: Column) -> Column:
        lengths = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda gap, m: F.length(gap) + F.length(m))
        pieces = F.arrays_zip(running(lengths, lambda a, b: a + b).alias("end"), found.alias("match"),
                              F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("judged"))
        spans = F.transform(F.filter(pieces, lambda p: F.length(p["judged"]) >= least), lambda p: F.struct(
            (p["end"] - F.length(p["match"])).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            p["end"].alias("end"), p["judged"].alias("value")))
        return F.when(F.size(found) > 0, spans.cast(_SPAN)).otherwise(F.array().cast(_SPAN))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def base_spans(text: Column) -> Column:
    """Spans of all fixed patterns, by start and then in the order of ``PATTERNS``."""
    return F.array_sort(F.concat(*(pattern_spans(text, kind, rank, *rule)
                                   for rank, (kind, rule) in enumerate(PATTERNS.items()))))


def clear_of(base: Column, candidates: Column) -> Column:
    """Candidates that overlap no base span.

    Among all spans in order of start, such a candidate starts at or after
    the furthest end of the base spans before it, and ends at or before the
    start of the next one.
    """
    def sweep(spans: Column) -> Column:
        def bounds(ordered: Column, edge: str, other: int, join: Callable[..., Column]) -> Column:
            return running(F.transform(ordered, lambda s: F.when(s["rank"] < len(PATTERNS), s[edge]).otherwise(other)), join)

        placed = F.arrays_zip(spans.alias("span"), bounds(spans, "end", 0, F.greatest).alias("from"),
                              F.reverse(bounds(F.reverse(spans), "start", _FAR, F.least)).alias("to"))
        clear = F.filter(placed, lambda p: (p["span"]["rank"] == len(PATTERNS)) & (p["from"] <= p["span"]["start"])
                         & (p["to"] >= p["span"]["end"]))
        return F.transform(clear, lambda p: p["span"])

    return F.when((F.size(base) > 0) & (F.size(candidates) > 0), let(F.array_sort(F.concat(base, candidates)), sweep)).otherwise(candidates)


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Samples for models of one's own from every text: value, is_random.

    They suit texts whose keys mostly follow the fixed patterns. What the fixed patterns find is taken as random; other long strings are
    ordinary identifiers.
    """
    found = docs.select(F.coalesce("text", F.lit("")).alias("text")).select(
        "text", base_spans(F.col("text"))["value"].alias("secrets"))
    ordinary = F.filter(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)),
                        lambda c: ~F.exists("secrets", lambda s: F.contains(s, c) | F.contains(c, s)))
    both = F.concat(F.transform("secrets", lambda s: F.struct(s.alias("value"), F.lit(True).alias("is_random"))),
                    F.transform(ordinary, lambda s: F.struct(s.alias("value"), F.lit(False).alias("is_random"))))
    return found.select(F.inline(both))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character following another, from samples (value, is_random).

    Entry ``96 * first + second`` is positive where the pair is likelier in
    random strings; characters count from the space. Rare pairs lean on how
    often their second character occurs at all, and without samples every ratio
    is 0. Only the pair counts, at most two per entry, leave the cluster.
    """
    pairs = samples.select("is_random", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("value"), F.lit(1))),
        lambda i: F.substring("value", i, 2))).alias("pair")).filter(r"pair rlike '^[\\x20-\\x7e]{2}$'")
    counts = {True: Counter(), False: Counter()}
    for row in pairs.groupBy("is_random", "pair").count().filter("is_random is not null").collect():
        counts[row["is_random"]][tuple(ord(c) - _LOW for c in row["pair"])] = row["count"]
    return _ratios(counts)


@cache
def default_ratios() -> list[float]:
    """Ratios as from ``train_ratios``, for keys in all usual alphabets against ordinary identifiers."""
    counts = {True: Counter(), False: Counter()}
    for value, is_random in labelled_sample():
        codes = [ord(c) - _LOW for c in value]
        counts[is_random].update(zip(codes, codes[1:], strict=False))
    return _ratios(counts)


def _ratios(counts: dict[bool, Counter]) -> list[float]:
    firsts, seconds = ({label: Counter() for label in counts} for _ in range(2))
    for label, found in counts.items():
        for (first, second), n in found.items():
            firsts[label][first] += n
            seconds[label][second] += n

    def log_p(label: bool, first: int, second: int) -> float:
        alone = (seconds[label][second] + 1) / (seconds[label].total() + _WIDTH)
        return math.log((counts[label][first, second] + _LEAN * alone) / (firsts[label][first] + _LEAN))

    return [log_p(True, a, b) - log_p(False, a, b) for a in range(_WIDTH) for b in range(_WIDTH)]


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """Sum of the pair ratios of a string of printable ASCII characters."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - _LOW)
    return F.aggregate(codes, F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last")), lambda state, code: F.struct(
        (state["sum"] + F.when((state["last"] >= 0) & (code >= 0), F.get(table, state["last"] * _WIDTH + code))
         .otherwise(0.0)).alias("sum"), code.alias("last")), lambda state: state["sum"])


def find_secrets(docs: DataFrame, *, min_log_ratio: float = 8.0, min_per_char: float = 0.6,
                 ratios: list[float] | None = None) -> DataFrame:
    """Spans of credentials in every text of ``docs`` (doc_id, text).

    Returns doc_id and ``spans``, an array of (start, rank, kind, end, value)
    in order of start. Kinds ``assign``, ``access`` and ``hex`` come from fixed
    patterns; ``random`` marks other strings of 16 or more characters whose
    log-likelihood ratio, UUIDs in them left out, reaches ``min_log_ratio``
    and ``min_per_char`` for each character, as long paths hold some unusual
    pairs. Without ``ratios`` those
    of ``default_ratios`` hold, so findings don't depend on the other texts.

    A null text counts as empty and has no spans. Repeated rows are scanned
    one by one, other columns are left out, and an empty table gives no rows.
    """
    ratios = ratios or default_ratios()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def add(base: Column) -> Column:
        candidates = pattern_spans(F.col("text"), RANDOM, len(PATTERNS), CANDIDATE, 0, 1)
        new = let(candidates, lambda c: F.filter(clear_of(base, c), lambda s: let(
            F.regexp_replace(s["value"], UUID, ""),
            lambda v: log_ratio(v, ratios) >= F.greatest(F.lit(min_log_ratio), min_per_char * F.length(v)))))
        return F.array_sort(F.concat(base, new))

    return texts.select("doc_id", let(base_spans(F.col("text")), add).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
