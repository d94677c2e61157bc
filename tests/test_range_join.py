"""Values joined with overlapping ranges, and the rivals within a brand's price range."""

import random

from pyspark.sql import functions as F

from ridgeline.operators.range_join import range_join
from ridgeline.plans import catalog
from tests.conftest import assert_same_rows


def test_range_join_equals_all_pairs(spark):
    rng = random.Random(6)
    groups = ["a", "b", None]
    ranges = []
    for i in range(150):
        low = rng.choice([0.0, -3.5, 100.0, rng.uniform(-1000, 1000)])
        ranges.append((i, rng.choice(groups), low, low + rng.choice([0.0, 0.01, 3.0, 256.0, 5000.0])))
    values = [(i, rng.choice(groups), rng.choice([0.0, -3.5, 100.0, 356.0, rng.uniform(-1500, 6000)])) for i in range(200)]
    want = sorted((v[0], r[0]) for v in values for r in ranges if v[1] == r[1] and r[2] <= v[2] <= r[3])
    broken = [(900, "a", None, 5.0), (901, "a", 5.0, 1.0), (902, "a", 0.0, float("nan"))]
    left = spark.createDataFrame([*values, (900, "a", None), (901, "a", float("nan"))], "v int, g string, x double")
    right = spark.createDataFrame([*ranges, *broken], "r int, g string, low double, high double")
    found = range_join(left, right, "x", "low", "high", ["g"])
    assert found.columns == ["v", "g", "x", "r", "low", "high"]
    assert sorted((r.v, r.r) for r in found.collect()) == want
    assert range_join(left, right.limit(0), "x", "low", "high", ["g"]).count() == 0


def test_many_overlapping_ranges_join_by_bins(spark):
    bands = spark.range(100_000).select(F.col("id").alias("band"), (F.col("id") / 100).alias("low"), (F.col("id") / 100 + 0.05).alias("high"))
    prices = spark.range(2_000).select((F.col("id") / 2 + 0.003).alias("price"))
    found = range_join(prices, bands, "price", "low", "high")
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.groupBy("price").count().select(F.min("count"), F.max("count")).first()[1] == 5


def test_brand_price_competition_equals_sql(spark, sf001):
    assert_same_rows(catalog.brand_price_competition_job(spark, sf001), catalog.BRAND_PRICE_COMPETITION_SQL, sf001, ["product_feed"])
