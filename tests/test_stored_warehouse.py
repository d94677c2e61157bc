"""Loads of the stored warehouse in any order, compared with loads in date order."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ridgeline.operators.scd2 import scd2_backfill, scd2_replace_load
from ridgeline.plans import refresh
from ridgeline.plans import warehouse as W
from tests.conftest import assert_same_rows

DAYS = [dt.date(2024, 1, d) for d in range(1, 6)]
PRODUCT_FEED = ("dump_date date, asin string, title string, price double, imurl string, related map<string,array<string>>, "
                "salesrank map<string,bigint>, categories array<array<string>>, brand string, description string")
REVIEW_FEED = ("dump_date date, reviewerid string, asin string, reviewername string, helpful array<int>, "
               "reviewtext string, overall double, summary string, unixreviewtime bigint")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def product(day, asin, price, brand=None):
    return (day, asin, "t", price, None, None, None, [["A"]], brand, None)


def review(day, reviewer, name="Ann", text="good"):
    return (day, reviewer, "P1", name, [1, 2], text, 5.0, "s", 1388534400)


def test_a_load_put_anywhere_gives_what_loads_in_order_give(spark, tmp_path):
    rng = random.Random(4)
    columns = "load_date date, k string, a int, b string"
    for turn in range(3):
        # Few values, so that keys often come again unchanged or return to earlier values; some are missing on some days.
        loads = {d: [(d, f"K{i}", rng.choice([1, 2, None]), rng.choice(["x", None])) for i in range(40) if rng.random() < 0.7] for d in DAYS}
        day = DAYS[(0, 2, 4)[turn]]
        old = [(day, f"K{i}", rng.choice([1, 2, None]), "x") for i in range(40) if rng.random() < 0.5]
        for replaced, new in (([], loads[day]), (old, loads[day]), (loads[day], [])):
            before = spark.createDataFrame([r for d in DAYS if d != day for r in loads[d]] + replaced, columns)
            after = spark.createDataFrame([r for d in DAYS if d != day for r in loads[d]] + new, columns)
            dim = scd2_backfill(before, "k", ["a", "b"])
            load = spark.createDataFrame(new, columns).select("k", "a", "b")
            path = str(tmp_path / f"{turn}-{len(replaced)}-{len(new)}")
            found = scd2_replace_load(dim, before.select("k", "load_date"), load, "k", ["a", "b"], day, path)
            assert rows(found) == rows(scd2_backfill(after, "k", ["a", "b"]))


def test_late_corrected_and_withdrawn_dumps(spark, tmp_path):
    products = spark.createDataFrame([
        product(DAYS[0], "P1", 5.0), product(DAYS[1], "P1", 150.0), product(DAYS[2], "P1", 5.0), product(DAYS[3], "P1", 7.0),
        product(DAYS[1], "P2", 1.0), product(DAYS[2], "P2", 1.0, "new"), product(DAYS[1], "P3", 3.0), product(DAYS[3], "P4", 4.0)], PRODUCT_FEED)
    # The first review dump comes a day after the first product dump.
    reviews = spark.createDataFrame([review(DAYS[1], "R1"), review(DAYS[1], "R2", "Bo"), review(DAYS[2], "R1", "Anne"), review(DAYS[3], "R1", "Anne")],
                                    REVIEW_FEED)
    store = str(tmp_path / "store")

    def check(*days, feed=products, voices=reviews):
        def only(d):
            return d.where(F.col("dump_date").isin(list(days)))

        no_id = [c for c in W.FACT_COLUMNS if c != "product_review_id"]
        assert rows(refresh.read_current(spark, store, "dim_product")) == rows(W.replay_dim_product(spark, only(feed)))
        assert rows(refresh.read_current(spark, store, "dim_reviewer")) == rows(W.replay_dim_reviewer(spark, only(voices)))
        facts = refresh.read_current(spark, store, "fact_product_reviews")
        assert rows(facts.select(no_id)) == rows(W.all_fact_rows(W.stage_reviews(only(voices))).select(no_id))
        assert facts.select("product_review_id").distinct().count() == facts.count()

    for day in (DAYS[0], DAYS[2], DAYS[3]):
        refresh.refresh_warehouse(spark, products, reviews, store, day)
    check(DAYS[0], DAYS[2], DAYS[3])
    for _ in range(2):
        refresh.refresh_warehouse(spark, products, reviews, store, DAYS[1])
        check(*DAYS)
    for _ in range(2):
        refresh.withdraw_dumps(spark, store, DAYS[2])
        check(DAYS[0], DAYS[1], DAYS[3])
    # The corrected dump has other products and no reviews at all.
    corrected = products.where(F.col("dump_date") != DAYS[2]).union(spark.createDataFrame([product(DAYS[2], "P9", 9.0)], PRODUCT_FEED))
    silent = reviews.where(F.col("dump_date") != DAYS[2])
    refresh.refresh_warehouse(spark, corrected, silent, store, DAYS[2])
    check(*DAYS, feed=corrected, voices=silent)


def test_conflicting_rows_stop_a_late_load_and_leave_the_tables(spark, tmp_path):
    products = spark.createDataFrame([product(DAYS[0], "P1", 5.0), product(DAYS[2], "P1", 6.0), product(DAYS[1], "P1", 1.0), product(DAYS[1], "P1", 2.0)],
                                     PRODUCT_FEED)
    store = str(tmp_path / "store")
    with pytest.raises(ValueError, match="no warehouse"):
        refresh.read_current(spark, store, "dim_product")
    refresh.load_history(spark, products.where(F.col("dump_date") != DAYS[1]), None, store)
    before = rows(refresh.read_current(spark, store, "dim_product"))
    with pytest.raises(Exception, match="several different rows"):
        refresh.refresh_warehouse(spark, products, None, store, DAYS[1])
    assert rows(refresh.read_current(spark, store, "dim_product")) == before and len(before) == 2
    assert refresh.read_current(spark, store, "fact_product_reviews").count() == 0
    with pytest.raises(ValueError, match="already holds loads"):
        refresh.load_history(spark, products, None, store)


def test_a_run_that_another_one_overtook_is_refused(spark, tmp_path):
    from ridgeline.sources.store import publish_state, read_state

    store = str(tmp_path / "store")
    first, second = read_state(spark, store), read_state(spark, store)
    publish_state(spark, store, first | {"tables": {"a": {"all": "x"}}})
    with pytest.raises(RuntimeError, match="another run"):
        publish_state(spark, store, second)
    state = read_state(spark, store)
    assert state["tables"] == {"a": {"all": "x"}}
    publish_state(spark, store, state)
    assert read_state(spark, store)["number"] > state["number"]


def test_fact_partition_is_replaced_by_an_empty_load(spark, tmp_path):
    staged = W.stage_reviews(spark.createDataFrame([review(DAYS[0], "R1"), review(DAYS[1], "R1")], REVIEW_FEED))
    facts = str(tmp_path / "facts")
    for day in DAYS[:2]:
        W.append_review_facts(spark, staged.where(F.col("dump_date") == day), day, facts, str(tmp_path / day.isoformat()))
    W.append_review_facts(spark, staged.limit(0), DAYS[1], facts, str(tmp_path / "again"))
    assert [str(r.load_date) for r in spark.read.parquet(facts).collect()] == ["2024-01-01"]


def test_backfill_and_withdrawal_equal_sql(spark, sf001):
    feeds = ["product_feed", "review_feed"]
    assert_same_rows(refresh.backfill_product_dump_job(spark, sf001), refresh.BACKFILL_PRODUCT_DUMP_SQL, sf001, feeds)
    assert_same_rows(refresh.withdraw_dump_day_job(spark, sf001), refresh.WITHDRAW_DUMP_DAY_SQL, sf001, feeds)
