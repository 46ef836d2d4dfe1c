"""Validity tests shared by every JSON-body reader."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_single(body: Column) -> Column:
    """True unless other text or a second value follows the first JSON value."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def is_json(body: Column) -> Column:
    """True when ``body`` is complete, well-formed JSON of any kind."""
    return F.try_parse_json(body).isNotNull() & _is_single(body)


def is_object(body: Column) -> Column:
    """True when ``body`` is one complete JSON object.

    ``from_json`` alone keeps the fields it read before a cut-off, so the
    readers also require the whole text to parse as an object.
    """
    return F.json_object_keys(body).isNotNull() & _is_single(body)
