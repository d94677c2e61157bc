"""Join of values with the ranges that hold them, for many ranges that may overlap."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bins are at least this many times (as a power of two) smaller than the largest limit.
FINEST = 50


def range_join(values: DataFrame, ranges: DataFrame, value: str, low: str, high: str, on: Sequence[str] = ()) -> DataFrame:
    """All columns of both sides for each value with ``low <= value <= high``; the columns ``on`` must be equal, null with null.

    A range goes to bins about as wide as itself, of which it touches two at
    most, and a value to its bin of every width in use. They meet by equal bins,
    so Spark joins by hash or sort instead of trying every range for every
    value, be the ranges narrow, wide or mixed. Ranges with a null or NaN limit
    hold nothing. Columns of the two sides other than ``on`` have different names.
    """
    sound = ranges.where((F.col(low) <= F.col(high)) & ~F.isnan(high) & (F.abs(low) < float("inf")) & (F.abs(high) < float("inf")))
    limit = sound.agg(F.max(F.greatest(F.abs(low), F.abs(high)))).first()[0]
    coarsest = math.ceil(math.log2(limit)) if limit else 0
    width = F.col(high).cast("double") - F.col(low).cast("double")
    level = F.when(width > 0, F.greatest(F.ceil(F.log2(width)), F.lit(coarsest - FINEST))).otherwise(coarsest - FINEST).cast("int")
    binned = sound.withColumn("__level", level)
    # At most FINEST + 2 different numbers, however many ranges there are.
    levels = [r[0] for r in binned.select("__level").distinct().collect()]

    def bin_of(column: str, size) -> F.Column:
        return F.floor(F.col(column).cast("double") / F.pow(F.lit(2.0), size))

    bins = F.array_distinct(F.array(bin_of(low, F.col("__level")), bin_of(high, F.col("__level"))))
    binned = binned.select("*", F.explode(bins).alias("__bin")).withColumnsRenamed({c: f"__on_{c}" for c in on})
    near = values.where(F.abs(value) <= (limit or 0.0))
    placed = near.select("*", F.explode(F.array(*[F.lit(n) for n in levels]).cast("array<int>")).alias("__size"))
    placed = placed.withColumn("__place", bin_of(value, F.col("__size")))
    same = (F.col("__size") == F.col("__level")) & (F.col("__place") == F.col("__bin")) & F.col(value).between(F.col(low), F.col(high))
    for c in on:
        same = same & F.col(c).eqNullSafe(F.col(f"__on_{c}"))
    return placed.join(binned, same).drop("__size", "__place", "__level", "__bin", *[f"__on_{c}" for c in on])
