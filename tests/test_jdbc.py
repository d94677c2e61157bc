"""JDBC reads and writes against an in-memory embedded database (no server)."""

import uuid

from pyspark.sql import functions as F

from ridgeline.sources import jdbc


def test_append_read_and_stream_batches(spark, tmp_path):
    url = f"jdbc:derby:memory:rl{uuid.uuid4().hex[:8]};create=true"
    df = spark.createDataFrame([(1.0, 3), (5.0, 2)], "review_rating double, review_cnt int")
    jdbc.append_table(df, url, "rating_hist")
    jdbc.append_table(df.limit(0), url, "rating_hist")
    got = jdbc.read_query(spark, url, 'SELECT "review_rating", SUM("review_cnt") AS n FROM rating_hist GROUP BY "review_rating"')
    assert sorted((r[0], r[1]) for r in got.collect()) == [(1.0, 3), (5.0, 2)]
    write = jdbc.batch_appender(url, "trades_sink")
    batch = spark.createDataFrame([(i,) for i in range(5)], "trade_seq bigint")
    write(batch, 0)
    write(batch, 0)              # the same batch replayed
    write(batch.where(F.col("trade_seq") > 2), 1)
    stored = jdbc.read_query(spark, url, "SELECT COUNT(*) AS n FROM trades_sink").first()[0]
    assert stored == 7
    jdbc.replace_table(df.limit(1), url, "rating_hist")
    assert jdbc.read_query(spark, url, "SELECT COUNT(*) AS n FROM rating_hist").first()[0] == 1


def test_read_source_prunes_columns(spark, sf001):
    from ridgeline.sources.tables import read_source
    df = read_source(spark, f"{sf001}/stations.parquet", "parquet", ["id", "latitude", "longitude"])
    assert df.columns == ["id", "latitude", "longitude"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,latitude:double,longitude:double>" in plan
