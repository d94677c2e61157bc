"""Decoding and checking trade messages.

A trade message value is UTF-8 JSON text of one object. It can be stored
when ``trade_seq`` and ``timestamp`` (epoch milliseconds, years 1 to 9999) are integers,
``price`` and ``amount`` are numbers and ``instrument_name`` is a non-empty
string. Everything is parsed once into Spark's VARIANT type; field checks
look at the JSON type of each value, so ``"12"`` (a string) is not an
integer and ``true`` is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.json import with_whole_json

TRADE_COLUMNS = ["trade_seq", "trade_id", "trade_time", "instrument_name", "price", "amount", "direction",
                 "mark_price", "index_price"]


def json_type(v: Column, field: str) -> Column:
    """The JSON type name of ``v.field``: BIGINT, DOUBLE, DECIMAL(p,s), STRING,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>; null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def is_integer(v: Column, field: str) -> Column:
    return json_type(v, field) == "BIGINT"


def is_number(v: Column, field: str) -> Column:
    t = json_type(v, field)
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def is_string(v: Column, field: str) -> Column:
    return json_type(v, field) == "STRING"


def typed_int(v: Column, field: str) -> Column:
    return F.when(is_integer(v, field), F.try_variant_get(v, f"$.{field}", "bigint"))


def typed_double(v: Column, field: str) -> Column:
    return F.when(is_number(v, field), F.try_variant_get(v, f"$.{field}", "double"))


def typed_string(v: Column, field: str) -> Column:
    return F.when(is_string(v, field), F.try_variant_get(v, f"$.{field}", "string"))


def in_calendar(v: Column) -> Column:
    """Whether the trade's time lies in the years 1 to 9999."""
    return typed_int(v, "timestamp").between(-62_135_596_800_000, 253_402_300_799_999)


def trade_fields(v: Column) -> list[Column]:
    """Typed trade columns from a parsed trade object (null where absent,
    null or of another JSON type)."""
    return [
        typed_int(v, "trade_seq").alias("trade_seq"),
        typed_string(v, "trade_id").alias("trade_id"),
        F.timestamp_millis(F.when(in_calendar(v), typed_int(v, "timestamp"))).alias("trade_time"),
        typed_string(v, "instrument_name").alias("instrument_name"),
        typed_double(v, "price").alias("price"),
        typed_double(v, "amount").alias("amount"),
        typed_string(v, "direction").alias("direction"),
        typed_double(v, "mark_price").alias("mark_price"),
        typed_double(v, "index_price").alias("index_price"),
    ]


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def decode_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``text`` (the value as UTF-8 text), ``v`` (parsed JSON) and
    ``reason`` (null for a storable message, else ``null_value``,
    ``not_json`` or ``bad_fields``)."""
    raw = F.col(value).cast("string")
    d = messages.withColumn("text", F.when(F.is_valid_utf8(raw), raw))
    d = with_whole_json(d, "text", "v")
    v = F.col("v")
    fields_ok = (is_integer(v, "trade_seq") & is_integer(v, "timestamp") & in_calendar(v) & is_number(v, "price")
                 & is_number(v, "amount") & is_string(v, "instrument_name")
                 & (F.length(F.try_variant_get(v, "$.instrument_name", "string")) > 0))
    reason = (F.when(F.col(value).isNull(), "null_value")
              .when(F.col("text").isNull() | F.col("v").isNull() | ~is_object(v), "not_json")
              .when(~F.coalesce(fields_ok, F.lit(False)), "bad_fields"))
    return d.withColumn("reason", reason)


def stored_trades(decoded: DataFrame, keep: list[str]) -> DataFrame:
    """Valid messages as typed trade rows, with ``raw`` JSON text."""
    return decoded.where(F.col("reason").isNull()).select(*keep, *trade_fields(F.col("v")),
                                                          F.col("text").alias("raw"))


def quarantined(decoded: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """Messages that cannot be stored, with the reason and the value as text
    (invalid UTF-8 bytes replaced with U+FFFD)."""
    return decoded.where(F.col("reason").isNotNull()).select(
        *keep, "reason", F.make_valid_utf8(F.col(value).cast("string")).alias("value_text"))
