"""Text and nested-value helpers used by staging."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\u0000"
REPLACEMENT = "\ufffd"


def scrub_nul(c: Column | str) -> Column:
    """Replace every U+0000 with U+FFFD, leaving all other characters alone.

    Downstream stores (and many text tools) reject NUL inside strings.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, NUL, REPLACEMENT)


def sorted_map(c: Column | str) -> Column:
    """A map with entries in key order, so its JSON text is canonical."""
    col = F.col(c) if isinstance(c, str) else c
    return F.map_from_entries(F.array_sort(F.map_entries(col)))


def json_text(c: Column | str, sort_keys: bool = False) -> Column:
    """Render an array, map or struct as JSON text; null stays null.

    With ``sort_keys`` a map is rendered in key order, so two maps with the
    same content give the same text whatever order their keys arrived in.
    """
    col = F.col(c) if isinstance(c, str) else c
    if sort_keys:
        col = sorted_map(col)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.to_json(col, {"ignoreNullFields": "false"}))


def first_category(categories: Column | str) -> Column:
    """First item of the first category path; null for ``[]`` or ``[[]]``."""
    col = F.col(categories) if isinstance(categories, str) else categories
    return F.get(F.get(col, 0), 0)


def null_or_nan(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)
