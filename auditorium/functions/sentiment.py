"""Class scores and labels for three-class sentiment (positive, neutral, negative)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import char_count

CLASSES = ("positive", "neutral", "negative")
LABELS = (1, 0, -1)


def punctuation_logits(sentence: Column) -> Column:
    """Stand-in scorer, not a sentiment model: logits are the counts of '!',
    ',' and '?' in the whole sentence. It lets the scoring job run end to end
    where no trained model is supplied."""
    return F.array(*[char_count(sentence, ch).cast("double") for ch in ("!", ",", "?")])


def softmax(logits: Column) -> Column:
    """Numerically stable softmax over an array of logits."""
    top = F.array_max(logits)
    exps = F.transform(logits, lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total)


def class_columns(probs: Column, label_order: tuple[str, ...] = CLASSES) -> list[Column]:
    """Name the probabilities by position; ``label_order`` says which class each position is."""
    return [F.element_at(probs, i + 1).alias(name) for i, name in enumerate(label_order)]


def sentiment_label(positive: Column, neutral: Column, negative: Column, digits: int = 9) -> Column:
    """1, 0 or -1 for the largest score after rounding; ties go to the earlier
    class (positive, then neutral); NULL scores give NULL."""
    p, n, q = (F.round(c, digits) for c in (positive, neutral, negative))
    return (F.when(p.isNull() | n.isNull() | q.isNull(), F.lit(None).cast("int"))
            .when((p >= n) & (p >= q), F.lit(1))
            .when(n >= q, F.lit(0))
            .otherwise(F.lit(-1)))
