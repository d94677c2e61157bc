"""Dense surrogate keys without a single-task global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.sources.tables import materialize


def with_dense_ids(df: DataFrame, path: str, id_col: str, start_after: int = 0) -> DataFrame:
    """Number the rows of ``df`` ``start_after + 1 .. start_after + N``, in no fixed order.

    ``df`` is first written to ``path`` so that re-reading it yields the same
    partitions in the same order. Each row's position inside its partition
    is read off ``monotonically_increasing_id`` (partition index in the upper
    bits, row index in the lower 33), and each partition's offset comes from
    a count per partition: a table with one row per partition, broadcast
    back. No step moves all rows into one task.
    """
    m = materialize(df, path)
    pid, mid = F.spark_partition_id(), F.monotonically_increasing_id()
    tagged = m.select("*", pid.alias("__pid"), mid.alias("__mid"))
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid", (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "__pid")
            .select(*[F.col(c) for c in m.columns],
                    (F.lit(start_after) + F.coalesce("__off", F.lit(0)) + local + 1).cast("bigint").alias(id_col)))
