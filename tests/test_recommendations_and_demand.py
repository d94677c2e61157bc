"""Products reviewed by the same people, and the forecast of ride starts."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from ridgeline.plans import catalog, models
from tests.conftest import assert_same_rows


def test_co_reviewed_products_equal_sql(spark, sf001):
    assert_same_rows(catalog.co_reviewed_products_job(spark, sf001), catalog.CO_REVIEWED_PRODUCTS_SQL, sf001, ["review_feed"])


def test_a_very_active_reviewer_is_split_and_counted(spark):
    rng = random.Random(1)
    products = [f"P{i:03}" for i in range(120)]
    seen = {"busy": set(products), "idle": {"P001"}} | {f"R{i}": set(rng.sample(products, 4)) for i in range(60)}
    reviews = spark.createDataFrame([(r, a) for r, own in seen.items() for a in own for _ in range(2)] + [("r60", "Q")], "reviewer_id string, asin string")
    shared = Counter(pair for own in seen.values() for pair in combinations(sorted(own), 2))
    pairs = catalog.shared_reviewers(reviews, block=16)
    assert {(r.a, r.b): r.shared_reviewers for r in pairs.collect()} == shared
    found = catalog.co_reviewed_products(reviews, top=3, block=16)
    want = set()
    for a in products:
        partners = sorted((-n, x if y == a else y) for (x, y), n in shared.items() if a in (x, y))
        want |= {(a, i + 1, other, -n) for i, (n, other) in enumerate(partners[:3])}
    assert {tuple(r) for r in found.collect()} == want
    # The rank limit applies before the partners of a product meet.
    assert "WindowGroupLimit" in found._jdf.queryExecution().sparkPlan().toString()


def test_pairs_of_busy_reviewers_are_ranked_without_counting_them_all(spark):
    rng = random.Random(3)
    products = [f"P{i:03}" for i in range(150)]
    seen = {f"busy{i}": {*rng.sample(products, 30 + 5 * i), "P007", "P140"} for i in range(12)} | {f"R{i}": set(rng.sample(products, 3)) for i in range(80)}
    reviews = spark.createDataFrame([(r, a) for r, own in seen.items() for a in own], "reviewer_id string, asin string")
    shared = Counter(pair for own in seen.values() for pair in combinations(sorted(own), 2))
    want = set()
    for a in products:
        partners = sorted((-n, x if y == a else y) for (x, y), n in shared.items() if a in (x, y))
        want |= {(a, i + 1, other, -n) for i, (n, other) in enumerate(partners[:4])}
    assert {tuple(r) for r in catalog.co_reviewed_products(reviews, top=4, block=16).collect()} == want
    # One reviewer of 400 products makes 79,800 pairs, none of which is needed.
    alone = spark.range(400).selectExpr("'busy' reviewer_id", "concat('P', 1000 + id) asin")
    assert catalog.counted_pairs(alone, *catalog.busy_reviewers_of(alone, 16)).isEmpty()


def test_forecast_beats_last_week(spark, data_root):
    rides = spark.read.parquet(f"{data_root}/sf0.01/rides.parquet")
    first = dt.date(2025, 8, 25)
    forecast = models.forecast_station_demand(rides, first).cache()
    day = F.to_date("start_date")
    stations = rides.where((day < F.lit(first)) & F.col("start_station_id").isNotNull()).select("start_station_id").distinct().count()
    assert forecast.count() == 7 * stations == forecast.dropDuplicates(["station_id", "ride_date"]).count()
    assert forecast.where("predicted_rides is null or isnan(predicted_rides) or predicted_rides < 0").isEmpty()
    actual = {(r[0], r[1]): r[2] for r in rides.groupBy("start_station_id", day).count().collect()}
    errors = [((r.predicted_rides - actual.get((r.station_id, r.ride_date), 0)) ** 2,
               (actual.get((r.station_id, r.ride_date - dt.timedelta(days=7)), 0) - actual.get((r.station_id, r.ride_date), 0)) ** 2)
              for r in forecast.collect()]
    assert sum(a for a, _ in errors) <= 0.75 * sum(b for _, b in errors)
    # Rides of the forecast week play no part.
    again = models.forecast_station_demand(rides.where(day < F.lit(first)), first)
    assert again.exceptAll(forecast).isEmpty()


def test_forecast_from_a_short_history_or_none(spark):
    schema = "start_station_id bigint, start_date timestamp"
    rides = spark.createDataFrame([(1, dt.datetime(2025, 1, d)) for d in (1, 1, 2, 10)] + [(None, dt.datetime(2025, 1, 3))], schema)
    found = models.forecast_station_demand(rides, "2025-01-11").collect()
    assert len(found) == 7 and all(r.station_id == 1 and r.predicted_rides >= 0 for r in found)
    assert models.forecast_station_demand(rides.limit(0), "2025-01-11").count() == 0
