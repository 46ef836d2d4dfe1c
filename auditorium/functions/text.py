"""Text cleaning and sentence splitting as native expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"
SENTENCE_BREAK = r"(?U)(?<=[.!?…])\s+"
EDGE_SPACE = r"(?U)^\s+|\s+$"
# Abbreviations whose dot never ends a sentence, and those whose dot does before an upper-case letter.
ABBREVIATIONS = ("т.е.", "т.к.", "т.", "е.", "к.", "им.", "см.", "напр.")
CLOSING_ABBREVIATIONS = ("т.д.", "т.п.", "д.", "п.", "др.", "г.")
_MARK = "\ue000"


def clean_text(text: Column) -> Column:
    """Each no-break space, newline and tab becomes one plain space; nothing else changes."""
    return F.translate(text, NBSP + "\n\t", "   ")


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, EDGE_SPACE, "")


def sentences(text: Column) -> Column:
    """Array of sentences: split at every white-space run that follows '.',
    '!', '?' or '…', each piece stripped, empty pieces dropped."""
    pieces = F.split(text, SENTENCE_BREAK, -1)
    stripped = F.transform(pieces, strip_space)
    return F.filter(stripped, lambda s: F.length(s) > 0)


def split_sentences(text: Column, abbreviations: tuple[str, ...] = ABBREVIATIONS,
                    closing: tuple[str, ...] = CLOSING_ABBREVIATIONS) -> Column:
    """Like ``sentences``, but without breaks after abbreviations and initials.

    A dot makes no break when it ends one of ``abbreviations``, one of
    ``closing`` that no upper-case letter follows, or initials such as "А. С.".
    Leading quotes and brackets don't belong to a word.
    """
    plain, closes = ("|".join(map(re.escape, words)) or "(?!)" for words in (abbreviations, closing))
    unbroken = (rf"(?U)(?<!\S)[^\p{{L}}\p{{N}}\s]*+(?:(?iu:{plain})|(?iu:{closes})(?=\s++(?!\p{{Lu}}))"
                r"|(?:[\p{IsCyrillic}&&\p{Lu}]\.)+)(?=\s)")
    # A mark behind the dot keeps the break away; a mark that the text itself holds is written as another pair.
    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit(_MARK + "1")), unbroken, "$0" + _MARK + "0")
    return F.transform(sentences(marked), lambda s: F.replace(
        F.replace(s, F.lit(_MARK + "0"), F.lit("")), F.lit(_MARK + "1"), F.lit(_MARK)))


def char_count(text: Column, ch: str) -> Column:
    """Occurrences of one character in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def after_first_colon(text: Column) -> Column:
    """Everything after the first ':'; NULL when there is none."""
    pos = F.instr(text, ":")
    return F.when(pos > 0, text.substr(pos + 1, F.length(text)))
