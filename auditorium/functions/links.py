"""Album links and local file paths of photos."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALBUM_SEGMENT = r"^album(-?[0-9]+)_(-?[0-9]+)\z"


def album_segment(url: Column) -> Column:
    """Last path segment of a link: trimmed, query dropped, trailing '/' dropped."""
    trimmed = F.regexp_replace(url, r"(?U)^\s+|\s+$", "")
    no_query = F.substring_index(trimmed, "?", 1)
    no_slash = F.regexp_replace(no_query, "/+$", "")
    return F.substring_index(no_slash, "/", -1)


def album_ref(url: Column) -> Column:
    """Struct of ``owner_id``, ``album_id`` and ``valid`` parsed from an album link.

    The segment must be ``album{owner}_{album}`` with optionally negative
    integers that fit in 64 bits; the owner keeps its sign.
    """
    seg = album_segment(url)
    owner = F.regexp_extract(seg, ALBUM_SEGMENT, 1).try_cast("bigint")
    album = F.regexp_extract(seg, ALBUM_SEGMENT, 2).try_cast("bigint")
    ok = seg.rlike(ALBUM_SEGMENT) & owner.isNotNull() & album.isNotNull()
    return F.struct(F.when(ok, owner).alias("owner_id"), F.when(ok, album).alias("album_id"),
                    F.coalesce(ok, F.lit(False)).alias("valid"))


def file_name(url: Column, strip_query: bool = True) -> Column:
    """Part of the link after its last '/', cut before the first '?' unless kept."""
    name = F.substring_index(url, "/", -1)
    return F.substring_index(name, "?", 1) if strip_query else name


def photo_path(owner_id: Column, album_id: Column, url: Column, strip_query: bool = True) -> Column:
    """``saved/album{owner}_{album}/{file name}``; the owner keeps its minus sign."""
    return F.concat(F.lit("saved/album"), owner_id.cast("string"), F.lit("_"),
                    album_id.cast("string"), F.lit("/"), file_name(url, strip_query))
