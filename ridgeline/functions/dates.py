"""Date keys and epoch conversions that never depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
OPEN_END = dt.date(2100, 1, 1)       # end_date of a version that is still valid
FIRST_START = dt.date(1900, 1, 1)    # start_date of a key's first version


def epoch_seconds_to_ntz(c: Column | str) -> Column:
    """Epoch seconds to a timestamp without zone holding the UTC wall time; null outside the years 1 to 9999."""
    col = (F.col(c) if isinstance(c, str) else c).cast("bigint")
    return F.timestamp_add("SECOND", F.when(col.between(-62_135_596_800, 253_402_300_799), col), F.expr(EPOCH_NTZ))


def date_key(c: Column | str) -> Column:
    """``yyyyMMdd`` of a date or timestamp without zone, as an int."""
    col = F.col(c) if isinstance(c, str) else c
    d = F.to_date(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def midnight_ntz(d: dt.date | str) -> Column:
    """Timestamp without zone at 00:00 of a date."""
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.expr(f"TIMESTAMP_NTZ'{d.isoformat()} 00:00:00'")


def date_lit(d: dt.date | str) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.expr(f"DATE'{d.isoformat()}'")
