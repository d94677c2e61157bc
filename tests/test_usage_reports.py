"""Reports on small hand-worked rows, and over the stored warehouse."""

import datetime as dt

import pytest

from ridgeline.plans import refresh, routes, warehouse as W
from ridgeline.sources import store as store_files


def day(n, hour=0):
    return dt.datetime(2026, 1, n, hour)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bike_relocations(spark):
    rides = spark.createDataFrame([
        (1, 7, day(1), day(1, 1), 10, 20), (1, 7, day(1), day(1, 1), 10, None),   # a copy without its end
        (2, 7, day(2), None, 30, 40),        # found at 30 instead of 20
        (3, 7, day(3), day(3, 1), 40, None),  # where it was left
        (4, 7, day(4), day(4, 1), 50, 50),   # unknown where it was left before
        (5, None, day(5), day(5, 1), 60, 60), (6, 8, day(6), day(6, 1), 70, 70),
    ], "rental_id bigint, bike_id bigint, start_date timestamp, end_date timestamp, start_station_id bigint, end_station_id bigint")
    assert rows(routes.bike_relocations(rides)) == [(2, 7, 20, 30, day(1, 1), day(2))]
    assert (4, 7) not in {r[:2] for r in rows(routes.bike_relocations(rides))}
    assert rows(routes.station_pair_usage_by_hour(rides)) == [(10, 20, 0, 1), (30, 40, 0, 1), (50, 50, 0, 1), (60, 60, 0, 1),
                                                              (70, 70, 0, 1)]


FACTS = ("reviewer_id string, asin string, helpful string, review_text string, summary string, review_rating double, "
         "raw_review_time timestamp_ntz, ins_ts timestamp_ntz")


def test_bursts_and_category_ratings(spark):
    facts = spark.createDataFrame([
        ("r", "a", None, "x", "s", 5.0, day(1), day(20)), ("r", "a", None, "x", "s", 5.0, day(1), day(21)),  # sent twice
        ("r", "a", None, None, "s", 4.0, day(1), day(20)), ("r", "a", None, "", "s", 4.0, day(1), day(20)),  # null is not empty
        ("r", "b", None, "x", "s", 1.0, day(2), day(20)), ("q", "b", None, "x", "s", 3.0, day(2), day(20)),
    ], FACTS)
    assert rows(W.reviewer_activity_sessions(facts)) == [("r", dt.date(2026, 1, 1), 3, 1, pytest.approx(13 / 3))]
    dim = spark.createDataFrame([
        ("a", "Toys", 1, dt.date(1900, 1, 1), dt.date(2026, 1, 1)), ("a", "Games", 2, dt.date(2026, 1, 1), dt.date(2100, 1, 1)),
    ], "asin string, category string, price_bucket_id int, start_date date, end_date date")
    assert rows(W.category_rating_report(facts, dim)) == [("Games", 2, 2026, 3, 1, 1, pytest.approx(13 / 3)),
                                                          (None, None, 2026, 2, 1, 2, 2.0)]


def test_bikes_and_docks_needed_at_midnight(spark):
    def at(hour, minute=0):
        return dt.datetime(2026, 1, 1, hour, minute)

    rides = spark.createDataFrame([
        (1, 1, at(8), at(8, 30), 10, 20), (2, 2, at(8, 5), at(9), 10, 20), (3, 3, at(7), at(8, 10), 30, 10),
        (4, 4, at(9), None, 20, 30),   # leaves station 20 as another bike comes in
    ], "rental_id bigint, bike_id bigint, start_date timestamp, end_date timestamp, start_station_id bigint, end_station_id bigint")
    today = dt.date(2026, 1, 1)
    assert rows(routes.bikes_needed_per_station(rides)) == [(10, today, 2, 1, 2, 0), (20, today, 1, 2, 0, 1), (30, today, 1, 0, 1, 0)]


def test_complaint_words(spark):
    # Made-up reviews.
    facts = spark.createDataFrame([
        ("p", "a", None, "It broke. Broke!", "ÉTÉ", 1.0, day(1), day(20)), ("p", "a", None, "It broke. Broke!", "ÉTÉ", 1.0, day(1), day(21)),
        ("q", "a", None, "it's loud", None, 2.0, day(1), day(20)), ("r", "a", None, "It works", "", 5.0, day(1), day(20)),
        ("s", "a", None, "broke", "", 3.0, day(1), day(20)), ("t", "gone", None, "late", None, 1.0, day(1), day(20)),
        ("u", "fine", None, "good", None, 5.0, day(1), day(20)),
    ], FACTS)
    dim = spark.createDataFrame([("a", "Old", dt.date(2026, 1, 1)), ("a", "Toys", dt.date(2100, 1, 1)), ("fine", "Food", dt.date(2100, 1, 1))],
                                "asin string, category string, end_date date")
    assert rows(W.complaint_words(facts, dim)) == [
        ("Toys", 1, "broke", 1, 0, 0.5), ("Toys", 2, "loud", 1, 0, 0.5), ("Toys", 3, "s", 1, 0, 0.5), ("Toys", 4, "été", 1, 0, 0.5),
        (None, 1, "late", 1, 0, 1.0)]
    assert [r[2] for r in rows(W.complaint_words(facts, dim, k=1))] == ["broke", "late"]


def test_a_run_stopped_midway_leaves_the_previous_tables(spark, data_root, tmp_path, monkeypatch):
    small = f"{data_root}/sf0.001"
    products, reviews = (spark.read.parquet(f"{small}/{t}_feed.parquet") for t in ("product", "review"))
    store = str(tmp_path / "store")
    refresh.create_warehouse(spark, store)
    first, second = sorted(r[0] for r in products.select("dump_date").distinct().collect())[:2]
    refresh.refresh_warehouse(spark, products, reviews, store, first)
    before = rows(refresh.warehouse_reports(spark, store))
    facts = refresh.read_current(spark, store, "fact_product_reviews").count()
    assert sum(r[3] for r in before if r[0] == "ratings") == facts

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store_files, "create_marker", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh_warehouse(spark, products, reviews, store, second)
    assert rows(refresh.warehouse_reports(spark, store)) == before
    refresh.refresh_warehouse(spark, products, reviews, store, second)
    assert refresh.read_current(spark, store, "fact_product_reviews").count() > facts
