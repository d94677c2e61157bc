"""Relational databases through Spark's JDBC data source.

Reports and staging tables can live in a database instead of Parquet: a
query runs in the database and comes back as a DataFrame, tables are
appended in batches, and a streaming query can append each micro-batch to a
database table. Appends from a stream carry the micro-batch id, and a
replayed batch first deletes its earlier rows through the same connection
properties, so each batch is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int | None = None) -> DataFrame:
    """Run ``query`` in the database and return its rows.

    With a numeric ``partition_column`` and bounds the read is split into
    ``partitions`` parallel range queries.
    """
    r = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column:
        r = (r.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
             .option("lowerBound", lower).option("upperBound", upper).option("numPartitions", partitions))
    else:
        r = r.option("query", query)
    return r.load()


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 10000) -> None:
    """Append rows to ``table``, creating it when absent; an empty frame writes nothing."""
    (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**(properties or {})).save())


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Drop and rewrite ``table`` (for staging tables reloaded on every run)."""
    (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
     .options(**(properties or {})).save())


def _delete_batch(spark: SparkSession, url: str, table: str, batch_id: int, properties: dict) -> None:
    # A DELETE needs a plain JDBC statement; Spark's JDBC writer only inserts.
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        meta = conn.getMetaData()
        found = meta.getTables(None, None, table.upper(), None).next() or \
            meta.getTables(None, None, table, None).next()
        if found:
            stmt = conn.createStatement()
            stmt.executeUpdate(f"DELETE FROM {table} WHERE \"batch_id\" = {int(batch_id)}")
            stmt.close()
    finally:
        conn.close()


def batch_appender(url: str, table: str, properties: dict | None = None):
    """A ``foreachBatch`` function appending each micro-batch to ``table`` once.

    Rows carry ``batch_id``; a batch replayed after a failure removes its own
    earlier rows before appending again.
    """
    props = dict(properties or {})

    def write(batch_df: DataFrame, batch_id: int) -> None:
        _delete_batch(batch_df.sparkSession, url, table, batch_id, props)
        append_table(batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), url, table, props)

    return write
