"""Gaps in ordered integer sequences, without one task per sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the value ranges that split one long sequence across tasks.
DEFAULT_BUCKET = 1 << 16


def ordered_gaps(df: DataFrame, group: str, value: str, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Missing runs between consecutive distinct values of ``value`` per ``group``.

    For consecutive values a < b with b - a > 1 the output row is
    ``(group, gap_start=a+1, gap_end=b-1, missing=b-a-1)``.

    A window partitioned only by ``group`` would put a dominant group (one
    instrument with most trades) into a single task. Values are therefore
    cut into fixed-width ranges: the predecessor is found inside each
    (group, range) partition, and the first value of a range takes the
    largest value of the nearest earlier non-empty range from a small
    per-range summary table.
    """
    d = (df.select(F.col(group).alias("g"), F.col(value).alias("x")).where(F.col("x").isNotNull()).distinct()
         .withColumn("b", F.floor(F.col("x") / bucket)))
    prev_in = F.lag("x").over(Window.partitionBy("g", "b").orderBy("x"))
    d = d.withColumn("prev", prev_in)
    summary = d.groupBy("g", "b").agg(F.max("x").alias("bmax"))
    summary = summary.withColumn("prev_bmax", F.lag("bmax").over(Window.partitionBy("g").orderBy("b")))
    firsts = d.where(F.col("prev").isNull()).join(summary.select("g", "b", "prev_bmax"), ["g", "b"])
    rest = d.where(F.col("prev").isNotNull())
    pairs = rest.select("g", "prev", "x").union(firsts.select("g", F.col("prev_bmax").alias("prev"), "x"))
    gaps = pairs.where(F.col("prev").isNotNull() & (F.col("x") - F.col("prev") > 1))
    return gaps.select(F.col("g").alias(group), (F.col("prev") + 1).alias("gap_start"),
                       (F.col("x") - 1).alias("gap_end"), (F.col("x") - F.col("prev") - 1).alias("missing"))
