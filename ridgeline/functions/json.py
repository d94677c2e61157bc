"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK = "␞nothing follows"


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Spark copies a projected expression into every expression that reads it,
    but never one that comes out of a generator.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_whole_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the one JSON value that column ``text`` holds, as VARIANT; null if anything but white space follows it.

    Spark's parser stops after the first value. Here the text is the first
    entry of a list that must go on with a known mark and then end, which text
    behind the value would prevent.
    """
    both = F.col("__list")
    alone = (F.try_variant_get(both, "$[1]", "string") == _MARK) & F.try_variant_get(both, "$[2]", "variant").isNull()
    parsed = with_once(df, "__list", F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(f',"{_MARK}"]'))))
    return with_once(parsed, name, F.when(alone, F.try_variant_get(both, "$[0]", "variant"))).drop("__list")
