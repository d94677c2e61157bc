import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridgeline.operators.keys import with_dense_ids
from ridgeline.operators.scd2 import DuplicateVersionError, assert_unique_versions, scd2_merge, version_continuity
from ridgeline.plans import warehouse as W

OPEN, FIRST = dt.date(2100, 1, 1), dt.date(1900, 1, 1)
RUN1, RUN2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)


def load(spark, pairs):
    return spark.createDataFrame(pairs, "reviewer_id string, reviewer_name string")


def merge(spark, dim, pairs, day):
    out = scd2_merge(dim, load(spark, pairs), "reviewer_id", ["reviewer_name"], day).select(*W.DIM_REVIEWER_COLUMNS)
    return spark.createDataFrame(out.collect(), out.schema)


def as_rows(dim):
    return sorted((r["reviewer_id"], r["reviewer_name"], r["start_date"], r["end_date"], r["ins_ts"], r["upd_ts"])
                  for r in dim.collect())


@pytest.fixture()
def two_loads(spark):
    d1 = merge(spark, W.empty_dim_reviewer(spark), [("R1", "Ann"), ("R2", "Bo"), ("R3", "Cy")], "2024-01-01")
    return merge(spark, d1, [("R1", "Ann"), ("R2", "Bob"), ("R4", "Di")], "2024-01-02")


def test_two_snapshots(two_loads):
    assert as_rows(two_loads) == [
        ("R1", "Ann", FIRST, OPEN, RUN1, RUN1),
        ("R2", "Bo", FIRST, dt.date(2024, 1, 2), RUN1, RUN2),
        ("R2", "Bob", dt.date(2024, 1, 2), OPEN, RUN2, RUN2),
        ("R3", "Cy", FIRST, OPEN, RUN1, RUN1),
        ("R4", "Di", FIRST, OPEN, RUN2, RUN2),
    ]


def test_same_snapshot_again_changes_nothing(spark, two_loads):
    again = merge(spark, two_loads, [("R1", "Ann"), ("R2", "Bob"), ("R4", "Di")], "2024-01-02")
    assert as_rows(again) == as_rows(two_loads)


def test_second_change_on_one_date_is_refused(spark, two_loads):
    bad = merge(spark, two_loads, [("R2", "Rob")], "2024-01-02")
    with pytest.raises(DuplicateVersionError):
        assert_unique_versions(bad, "reviewer_id")


def test_two_names_in_one_load_are_refused(spark):
    bad = merge(spark, W.empty_dim_reviewer(spark), [("R5", "amy"), ("R5", "Zed")], "2024-01-01")
    with pytest.raises(DuplicateVersionError):
        assert_unique_versions(bad, "reviewer_id")


def test_reviewer_load_rows_pick_smallest_name(spark):
    staged = spark.createDataFrame([("R5", "amy"), ("R5", "Zed"), ("R5", "AMY")], "reviewer_id string, reviewer_name string")
    assert W.reviewer_load_rows(staged).collect()[0]["reviewer_name"] == "AMY"


def test_null_to_value_is_a_change(spark):
    schema = "asin string, brand string"
    dim0 = spark.createDataFrame([], "asin string, end_date date, brand string, start_date date, ins_ts timestamp_ntz, upd_ts timestamp_ntz")
    d1 = scd2_merge(dim0, spark.createDataFrame([("P1", None)], schema), "asin", ["brand"], "2024-01-01")
    d2 = scd2_merge(d1, spark.createDataFrame([("P1", "X")], schema), "asin", ["brand"], "2024-01-02")
    d3 = scd2_merge(d2, spark.createDataFrame([("P1", None)], schema), "asin", ["brand"], "2024-01-03")
    assert d3.count() == 3
    cont = version_continuity(d3, "asin", "t").first()
    assert (cont["keys"], cont["versions"], cont["open_versions"], cont["broken_keys"]) == (1, 3, 1, 0)


def test_continuity_flags_gaps(spark):
    dim = spark.createDataFrame([
        ("K", dt.date(1900, 1, 1), dt.date(2024, 1, 2)), ("K", dt.date(2024, 1, 3), OPEN),
        ("J", dt.date(1900, 1, 1), OPEN)], "k string, start_date date, end_date date")
    r = version_continuity(dim, "k", "t").first()
    assert (r["keys"], r["broken_keys"]) == (2, 1)


@pytest.mark.parametrize("price,band", [(-0.01, None), (1200.0, None), (0.0, 1), (99.99, 1), (100.0, 2),
                                        (1000.0, 11), (1099.99, 11), (1100.0, 12), (1199.99, 12),
                                        (float("nan"), None)])
def test_price_bands(spark, price, band):
    df = spark.createDataFrame([(price,)], "price double")
    assert W.with_price_bucket(df, W.build_price_buckets(spark)).first()["price_bucket_id"] == band


def test_calendar(spark):
    cal = W.build_dim_date(spark)
    assert cal.count() == 47483
    r = cal.where(F.col("date_id") == 20240229).first()
    assert (r["day"], r["month"], r["year"]) == (29, 2, 2024)


def test_dense_ids_are_one_to_n(spark, tmp_path):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") % 13).alias("k"))
    ids = [r[0] for r in with_dense_ids(df, str(tmp_path / "x"), "rid", 100).select("rid").collect()]
    assert sorted(ids) == list(range(101, 5101))


REVIEW_FEED = ("dump_date date, reviewerid string, asin string, reviewername string, helpful array<int>, "
               "reviewtext string, overall double, summary string, unixreviewtime bigint")


def review(day, rid="R1", name="Ann", text="good", asin="P1"):
    return (day, rid, asin, name, [1, 2], text, 5.0, "s", 1388534400)


def test_fact_loads_append_replace_and_continue_ids(spark, tmp_path):
    from ridgeline.plans.staging import stage_reviews
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    feed = spark.createDataFrame([review(d1), review(d1, name="ANN"), review(d1, text="bad"),
                                  review(d2), review(d2, rid="R2", asin="P404")], REVIEW_FEED)
    staged = stage_reviews(feed)
    facts = str(tmp_path / "facts")
    W.append_review_facts(spark, staged.where(F.col("dump_date") == d1), d1, facts, str(tmp_path / "s1"))
    assert spark.read.parquet(facts).count() == 2      # names play no part
    W.append_review_facts(spark, staged.where(F.col("dump_date") == d2), d2, facts, str(tmp_path / "s2"))
    W.append_review_facts(spark, staged.where(F.col("dump_date") == d2), d2, facts, str(tmp_path / "s3"))
    t = spark.read.parquet(facts)
    assert t.count() == 4                               # the reload replaced its own load
    ids = sorted(r[0] for r in t.select("product_review_id").collect())
    assert ids == [1, 2, 3, 4]
    assert t.where(F.col("asin") == "P404").count() == 1   # unknown products are kept
    assert {r["review_date_id"] for r in t.collect()} == {20140101}


def test_replay_matches_versions(spark, sf001):
    dim = W.load_dim_product_job(spark, sf001)
    assert_unique_versions(dim, "asin")
    r = version_continuity(dim, "asin", "dim_product").first()
    assert r["broken_keys"] == 0 and r["open_versions"] == r["keys"]
    changes = W.product_changes_job(spark, sf001)
    per = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    opened = dim.where(F.col("start_date") > dt.date(1900, 1, 1)).count()
    assert per["changed"] == opened
    assert per["new"] == r["keys"]


def test_products_are_absent_from_a_dump_without_valid_records(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/product_feed.parquet")
    day = F.col("dump_date")
    spoilt = feed.withColumn("title", F.when(~day.isin(dt.date(2026, 2, 3), dt.date(2026, 2, 6)), F.col("title")))
    _, changes = W.replay_dim_product(spark, spoilt, with_changes=True)
    _, stepwise = W.replay_dim_product(spark, spoilt, dim=W.empty_dim_product(spark), with_changes=True)
    assert _rows(changes, changes.columns) == _rows(stepwise, changes.columns)
    lost = changes.where(day.isin(dt.date(2026, 2, 3), dt.date(2026, 2, 6))).groupBy("dump_date", "change").count().collect()
    assert len(lost) == 2 and {r.change for r in lost} == {"absent"}


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple(map(repr, t)))


def test_one_pass_backfill_equals_dump_by_dump_merges(spark, sf001):
    feed_p = spark.read.parquet(f"{sf001}/product_feed.parquet")
    feed_r = spark.read.parquet(f"{sf001}/review_feed.parquet")
    one = W.replay_dim_product(spark, feed_p)
    inc = W.replay_dim_product(spark, feed_p, dim=W.empty_dim_product(spark))
    assert _rows(one, W.DIM_PRODUCT_COLUMNS) == _rows(inc, W.DIM_PRODUCT_COLUMNS)
    _, ch1 = W.replay_dim_product(spark, feed_p, with_changes=True)
    _, ch2 = W.replay_dim_product(spark, feed_p, dim=W.empty_dim_product(spark), with_changes=True)
    assert _rows(ch1, ["dump_date", "asin", "change"]) == _rows(ch2, ["dump_date", "asin", "change"])
    r1 = W.replay_dim_reviewer(spark, feed_r)
    r2 = W.replay_dim_reviewer(spark, feed_r, dim=W.empty_dim_reviewer(spark))
    assert _rows(r1, W.DIM_REVIEWER_COLUMNS) == _rows(r2, W.DIM_REVIEWER_COLUMNS)
    no_ids = [c for c in W.FACT_COLUMNS if c != "product_review_id"]
    f1 = W.replay_review_facts(spark, feed_r)
    f2 = W.replay_review_facts(spark, feed_r, incremental=True)
    assert _rows(f1, no_ids) == _rows(f2, no_ids)
    n = f1.count()
    assert sorted(r[0] for r in f1.select("product_review_id").collect()) == list(range(1, n + 1))
    assert sorted(r[0] for r in f2.select("product_review_id").collect()) == list(range(1, n + 1))


def test_backfill_refuses_two_rows_for_one_key_and_date(spark):
    loads = spark.createDataFrame([(dt.date(2024, 1, 1), "R5", "amy"), (dt.date(2024, 1, 1), "R5", "Zed")],
                                  "dump_date date, reviewer_id string, reviewer_name string")
    from ridgeline.operators.scd2 import scd2_backfill
    with pytest.raises(Exception, match="several different rows"):
        scd2_backfill(loads, "reviewer_id", ["reviewer_name"], "dump_date").collect()


def test_conflicting_rows_in_one_dump_refuse_both_load_paths(spark, odd_dir):
    # The odd-rows copy sends one product twice in a dump with different values.
    feed = spark.read.parquet(f"{odd_dir}/product_feed.parquet")
    with pytest.raises(Exception, match="several different rows|repeats"):
        W.replay_dim_product(spark, feed)
    with pytest.raises(DuplicateVersionError):
        W.replay_dim_product(spark, feed, dim=W.empty_dim_product(spark))
    # Reviewers choose one name per dump, so their dimension still loads.
    r = version_continuity(W.replay_dim_reviewer(spark, spark.read.parquet(f"{odd_dir}/review_feed.parquet")),
                           "reviewer_id", "dim_reviewer").first()
    assert r["broken_keys"] == 0


def test_load_counts_agree_with_the_dimensions(spark, sf001):
    counts = {r["dump_date"]: r for r in W.warehouse_load_counts_job(spark, sf001).collect()}
    dim = W.load_dim_product_job(spark, sf001)
    opened = {r[0]: r[1] for r in dim.where(F.col("start_date") > dt.date(1900, 1, 1))
              .groupBy("start_date").count().collect()}
    first = dim.where(F.col("start_date") == dt.date(1900, 1, 1)).groupBy(F.to_date("ins_ts")).count().collect()
    for d, r in counts.items():
        assert r["product_versions_closed"] == opened.get(d, 0)
    assert sum(r["product_versions_opened"] for r in counts.values()) == dim.count()
    assert sum(x[1] for x in first) == dim.select("asin").distinct().count()
    facts = W.append_review_facts_job(spark, sf001)
    assert sum(r["facts_appended"] for r in counts.values()) == facts.count()
    rev = W.load_dim_reviewer_job(spark, sf001)
    assert sum(r["reviewer_versions_opened"] for r in counts.values()) == rev.count()


def test_dump_line_rejects(spark, sf001):
    from ridgeline.plans.dumps import dump_line_rejects_job, parse_dump_lines_job
    rejects = dump_line_rejects_job(spark, sf001)
    unparsed = parse_dump_lines_job(spark, sf001).where(~F.col("parsed"))
    assert sorted((r[0], r[1]) for r in rejects.select("file_name", "line_no").collect()) == \
        sorted((r[0], r[1]) for r in unparsed.select("file_name", "line_no").collect())


def test_category_counts_all_versions_and_current_ones(spark):
    from ridgeline.plans.staging import stage_products
    feed = spark.createDataFrame([
        (dt.date(2024, 1, 1), "P1", "t", 5.0, None, None, None, [["A"]], None, None),
        (dt.date(2024, 1, 2), "P1", "t", 6.0, None, None, None, [["A"]], None, None),   # price change: 2 versions
        (dt.date(2024, 1, 1), "P2", "u", 5.0, None, None, None, [["B"]], None, None),
    ], "dump_date date, asin string, title string, price double, imurl string, related map<string,array<string>>, "
       "salesrank map<string,bigint>, categories array<array<string>>, brand string, description string")
    dim = W.replay_dim_product(spark, feed)
    all_versions = {r["category"]: r["count"] for r in W.products_per_category(dim).collect()}
    current = {r["category"]: r["count"] for r in W.products_per_category(dim, current_only=True).collect()}
    assert all_versions == {"A": 2, "B": 1} and current == {"A": 1, "B": 1}
    hist = {(r["asin"], r["change_date"]): (r["old_price"], r["new_price"])
            for r in W.version_changes(dim, "asin", "price", "old_price", "new_price").collect()}
    assert hist == {("P1", dt.date(2024, 1, 2)): (5.0, 6.0)}
    assert stage_products(feed).count() == 3
