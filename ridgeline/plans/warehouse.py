"""The product-review warehouse: dimensions, facts and reports.

Tables (all Parquet, typed):

* ``dim_product``   one row per product version (type 2, key ``asin``);
* ``dim_reviewer``  one row per reviewer-name version (type 2, key ``reviewer_id``);
* ``fact_product_reviews``  distinct reviews per load, partitioned by load date,
  with dense surrogate ids continuing across loads;
* ``dim_date``      one row per day 1970-01-01 .. 2100-01-01;
* ``dim_price_bucket``  twelve 100-dollar price bands.

Loads replay dumps in date order; each load's run timestamp is the dump
date at midnight, so a replay is repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.dates import OPEN_END, date_key, date_lit, midnight_ntz
from ridgeline.operators.joins import bounded_broadcast
from ridgeline.operators.keys import with_dense_ids
from ridgeline.operators.scd2 import (assert_unique_versions, classify_load, scd2_backfill, scd2_merge,
                                       version_continuity)
from ridgeline.plans.staging import STAGED_PRODUCTS_SQL, STAGED_REVIEWS_SQL, stage_products, stage_reviews
from ridgeline.session import scratch_path
from ridgeline.sources.tables import materialize, read_table

PRODUCT_TRACKED = ["title", "description", "category", "raw_categories", "price", "price_bucket_id",
                   "sales_rank", "imageurl", "brand", "related"]
REVIEWER_TRACKED = ["reviewer_name"]
DIM_PRODUCT_COLUMNS = ["asin", "end_date", *PRODUCT_TRACKED, "start_date", "ins_ts", "upd_ts"]
DIM_REVIEWER_COLUMNS = ["reviewer_id", "end_date", "reviewer_name", "start_date", "ins_ts", "upd_ts"]
REVIEW_IDENTITY = ["reviewer_id", "asin", "helpful", "review_text", "summary", "review_rating", "review_time"]
FACT_COLUMNS = ["product_review_id", "reviewer_id", "asin", "helpful", "review_text", "summary", "review_rating",
                "review_date_id", "raw_review_time", "ins_ts"]
DIM_PRODUCT_SCHEMA = (
    "asin string, end_date date, title string, description string, category string, raw_categories string, "
    "price double, price_bucket_id int, sales_rank string, imageurl string, brand string, related string, "
    "start_date date, ins_ts timestamp_ntz, upd_ts timestamp_ntz")
DIM_REVIEWER_SCHEMA = ("reviewer_id string, end_date date, reviewer_name string, start_date date, "
                       "ins_ts timestamp_ntz, upd_ts timestamp_ntz")
FACT_SCHEMA = ("product_review_id bigint, reviewer_id string, asin string, helpful string, review_text string, summary string, "
               "review_rating double, review_date_id int, raw_review_time timestamp_ntz, ins_ts timestamp_ntz")

# Price bands: label, lower limit (inclusive), upper limit (exclusive), in dollars.
# The last band starts at 1100, as its label says, so bands never overlap.
PRICE_BANDS = [
    ("[0-100)$", 0.0, 100.0),
    ("[100-200)$", 100.0, 200.0),
    ("[200-300)$", 200.0, 300.0),
    ("[300-400)$", 300.0, 400.0),
    ("[400-500)$", 400.0, 500.0),
    ("[500-600)$", 500.0, 600.0),
    ("[600-700)$", 600.0, 700.0),
    ("[700-800)$", 700.0, 800.0),
    ("[800-900)$", 800.0, 900.0),
    ("[900-1000)$", 900.0, 1000.0),
    ("[1000-1100)$", 1000.0, 1100.0),
    ("[1100-1200)$", 1100.0, 1200.0),
]


def build_price_buckets(spark: SparkSession, bands=PRICE_BANDS) -> DataFrame:
    """The price band table, ids 1..12 in band order."""
    rows = [(i + 1, label, upper, lower) for i, (label, lower, upper) in enumerate(bands)]
    return spark.createDataFrame(
        rows, "price_bucket_id int, price_bucket string, upper_limit double, lower_limit double")


def build_dim_date(spark: SparkSession, start: str = "1970-01-01", end: str = "2100-01-01") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias("date"))
    return days.select(date_key("date").alias("date_id"), "date", F.dayofmonth("date").alias("day"),
                       F.month("date").alias("month"), F.year("date").alias("year"))


def with_price_bucket(df: DataFrame, buckets: DataFrame, price: str = "price") -> DataFrame:
    """Attach the id of the band with ``lower_limit <= price < upper_limit`` (null if none).

    The band table is a fixed dozen rows, so it is broadcast and the range
    condition is evaluated map-side.
    """
    b = F.broadcast(buckets.select(F.col("price_bucket_id").alias("__bid"), F.col("lower_limit").alias("__lo"),
                                   F.col("upper_limit").alias("__hi")))
    j = df.join(b, (F.col(price) >= F.col("__lo")) & (F.col(price) < F.col("__hi")), "left")
    return j.select(*[F.col(c) for c in df.columns], F.col("__bid").alias("price_bucket_id"))


def empty_dim_product(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DIM_PRODUCT_SCHEMA)


def empty_dim_reviewer(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DIM_REVIEWER_SCHEMA)


def product_load_rows(staged_dump: DataFrame, buckets: DataFrame) -> DataFrame:
    """Distinct staged product rows of one dump, with their price band."""
    rows = staged_dump.select("asin", *[c for c in PRODUCT_TRACKED if c != "price_bucket_id"]).distinct()
    return with_price_bucket(rows, buckets).select("asin", *PRODUCT_TRACKED)


def reviewer_load_rows(staged_dump: DataFrame) -> DataFrame:
    """One name per reviewer in a dump: the smallest in code-point order."""
    return staged_dump.groupBy("reviewer_id").agg(F.min("reviewer_name").alias("reviewer_name"))


def _dump_dates(records: DataFrame) -> list[dt.date]:
    # One row per dump: a tiny distinct list that drives the replay loop.
    return [r[0] for r in records.select("dump_date").distinct().orderBy("dump_date").collect()]


def load_dimension(dim: DataFrame, load: DataFrame, key: str, tracked, run_date, path: str,
                   columns) -> DataFrame:
    """Merge one load, validate, and publish the result as a new snapshot.

    The merged dimension is written to a fresh folder and checked there;
    a repeated (key, end_date) raises before the snapshot is returned, so
    callers only ever read dimensions that passed the check.
    """
    merged = scd2_merge(dim, load, key, tracked, run_date).select(*columns)
    snap = materialize(merged, path)
    assert_unique_versions(snap, key)
    return snap


def all_product_loads(staged: DataFrame, buckets: DataFrame) -> DataFrame:
    """Load rows of every dump at once: distinct staged rows per dump, banded."""
    rows = staged.select("dump_date", "asin", *[c for c in PRODUCT_TRACKED if c != "price_bucket_id"]).distinct()
    return with_price_bucket(rows, buckets).select("dump_date", "asin", *PRODUCT_TRACKED)


def all_reviewer_loads(staged: DataFrame) -> DataFrame:
    """One name per reviewer and dump (the smallest in code-point order)."""
    return staged.groupBy("dump_date", "reviewer_id").agg(F.min("reviewer_name").alias("reviewer_name"))


def absent_keys(loads: DataFrame, key: str, dates: list[dt.date]) -> DataFrame:
    """(dump_date, key) for each of ``dates``, in order, on which a key loaded before is missing.

    These are the dates between two successive loads of a key and those after its last.
    """
    every = F.array(*[date_lit(d) for d in dates]).cast("array<date>")
    place = F.array_position(every, F.col("dump_date")).cast("int")
    following = F.coalesce(F.lead(place).over(Window.partitionBy(key).orderBy("dump_date")), F.lit(len(dates) + 1))
    gaps = loads.select(key, "dump_date", place.alias("place"), following.alias("following"))
    return gaps.select(F.explode(F.slice(every, F.col("place") + 1, F.col("following") - F.col("place") - 1)).alias("dump_date"), key)


def replay_dim_product(spark: SparkSession, product_feed: DataFrame, dim: DataFrame | None = None,
                       with_changes: bool = False):
    """Load every dump of ``product_feed`` in date order into the product dimension.

    Starting from an empty dimension, all dumps are versioned in one pass
    (:func:`scd2_backfill`); starting from an existing one, dumps are merged
    one at a time (:func:`scd2_merge`). Both give the same versions.
    """
    staged = stage_products(product_feed)
    buckets = build_price_buckets(spark)
    base = scratch_path(spark, "dim_product")
    if dim is None:
        loads = all_product_loads(staged, buckets)
        built = scd2_backfill(loads, "asin", PRODUCT_TRACKED, "dump_date", with_changes=with_changes)
        out, marks = (built if with_changes else (built, None))
        out = materialize(out.select(*DIM_PRODUCT_COLUMNS), f"{base}/dim")
        assert_unique_versions(out, "asin")
        if not with_changes:
            return out
        changes = marks.union(absent_keys(loads, "asin", _dump_dates(product_feed)).select("dump_date", "asin", F.lit("absent").alias("change")))
        return out, changes
    changes = []
    for i, d in enumerate(_dump_dates(product_feed)):
        load = materialize(product_load_rows(staged.where(F.col("dump_date") == date_lit(d)), buckets),
                           f"{base}/load-{i}")
        if with_changes:
            changes.append(materialize(classify_load(dim, load, "asin", PRODUCT_TRACKED)
                                       .select(date_lit(d).alias("dump_date"), "asin", "change"),
                                       f"{base}/changes-{i}"))
        dim = load_dimension(dim, load, "asin", PRODUCT_TRACKED, d, f"{base}/snapshot-{i}", DIM_PRODUCT_COLUMNS)
    if with_changes:
        out = changes[0] if changes else spark.createDataFrame([], "dump_date date, asin string, change string")
        for c in changes[1:]:
            out = out.union(c)
        return dim, out
    return dim


def replay_dim_reviewer(spark: SparkSession, review_feed: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Load every dump of ``review_feed`` in date order into the reviewer dimension."""
    staged = stage_reviews(review_feed)
    base = scratch_path(spark, "dim_reviewer")
    if dim is None:
        out = scd2_backfill(all_reviewer_loads(staged), "reviewer_id", REVIEWER_TRACKED, "dump_date")
        out = materialize(out.select(*DIM_REVIEWER_COLUMNS), f"{base}/dim")
        assert_unique_versions(out, "reviewer_id")
        return out
    for i, d in enumerate(_dump_dates(staged)):
        load = reviewer_load_rows(staged.where(F.col("dump_date") == date_lit(d)))
        dim = load_dimension(dim, load, "reviewer_id", REVIEWER_TRACKED, d, f"{base}/snapshot-{i}",
                             DIM_REVIEWER_COLUMNS)
    return dim


def bootstrap_dim_reviewer(spark: SparkSession, review_feed: DataFrame, first_dump: str | None = None) -> DataFrame:
    """First load of the reviewer dimension from the earliest dump (or ``first_dump``)."""
    staged = stage_reviews(review_feed)
    d = dt.date.fromisoformat(first_dump) if first_dump else _dump_dates(staged)[0]
    load = reviewer_load_rows(staged.where(F.col("dump_date") == date_lit(d)))
    return scd2_merge(empty_dim_reviewer(spark), load, "reviewer_id", REVIEWER_TRACKED, d).select(
        *DIM_REVIEWER_COLUMNS)


def fact_rows(staged_dump: DataFrame, run_date) -> DataFrame:
    """Distinct reviews of one dump shaped as fact rows (without ids).

    The reviewer's display name plays no part: two records differing only
    in the name are one review.
    """
    rows = staged_dump.select(*REVIEW_IDENTITY).distinct()
    return rows.select(
        "reviewer_id", "asin", "helpful", "review_text", "summary", "review_rating",
        date_key("review_time").alias("review_date_id"), F.col("review_time").alias("raw_review_time"),
        midnight_ntz(run_date).alias("ins_ts"))


def append_review_facts(spark: SparkSession, staged_dump: DataFrame, run_date, fact_dir: str,
                        scratch: str) -> None:
    """Append (or replace) one load of the fact table.

    The load is stored as its own partition ``load_date=<run date>``;
    running the same load again overwrites that partition, also if no review
    is left. Ids continue
    above the largest id held by the other loads.
    """
    run_date = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    start_after = 0
    try:
        existing = spark.read.parquet(fact_dir)
        start_after = (existing.where(F.col("load_date") != date_lit(run_date))
                       .agg(F.coalesce(F.max("product_review_id"), F.lit(0))).first()[0])
    except Exception as exc:  # no load stored yet
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    rows = fact_rows(staged_dump, run_date)
    with_ids = with_dense_ids(rows, scratch, "product_review_id", start_after)
    with_ids.select(*FACT_COLUMNS).write.mode("overwrite").parquet(f"{fact_dir}/load_date={run_date.isoformat()}")


def all_fact_rows(staged: DataFrame) -> DataFrame:
    """Fact rows of every dump at once (distinct reviews per dump), without ids.

    Reports that only count or aggregate facts read this directly, so they
    need no id assignment and no materialised fact table.
    """
    rows = staged.select("dump_date", *REVIEW_IDENTITY).distinct()
    return rows.select(
        "reviewer_id", "asin", "helpful", "review_text", "summary", "review_rating",
        date_key("review_time").alias("review_date_id"), F.col("review_time").alias("raw_review_time"),
        F.col("dump_date").cast("timestamp_ntz").alias("ins_ts"))


def review_content(df: DataFrame) -> F.Column:
    """Digest of a review's votes and texts, so that no shuffle carries the texts; null and empty text differ."""
    if "content" in df.columns:
        return F.col("content")
    return F.sha2(F.to_json(F.struct("helpful", "review_text", "summary")), 256).alias("content")


def report_fact_rows(staged: DataFrame) -> DataFrame:
    """The rows of :func:`all_fact_rows` for reports, with a digest in place of the texts."""
    rows = staged.select("dump_date", "reviewer_id", "asin", "review_rating", "review_time",
                         review_content(staged)).distinct()
    return rows.select("reviewer_id", "asin", "review_rating", "content", date_key("review_time").alias("review_date_id"),
                       F.col("review_time").alias("raw_review_time"), F.col("dump_date").cast("timestamp_ntz").alias("ins_ts"))


def replay_review_facts(spark: SparkSession, review_feed: DataFrame, fact_dir: str | None = None,
                        incremental: bool = False) -> DataFrame:
    """Build the fact table from every dump of ``review_feed``.

    By default all loads are numbered in one pass (ids 1..N) and written as
    one partition per load date; with ``incremental`` each dump is appended
    in date order with :func:`append_review_facts`, as a daily run does.
    """
    staged = stage_reviews(review_feed)
    base = scratch_path(spark, "fact_product_reviews")
    fact_dir = fact_dir or f"{base}/table"
    if incremental:
        for i, d in enumerate(_dump_dates(staged)):
            append_review_facts(spark, staged.where(F.col("dump_date") == date_lit(d)), d, fact_dir,
                                f"{base}/rows-{i}")
    else:
        rows = all_fact_rows(staged)
        with_ids = with_dense_ids(rows, f"{base}/rows", "product_review_id")
        (with_ids.select(*FACT_COLUMNS, F.to_date("ins_ts").alias("load_date"))
         .write.mode("overwrite").partitionBy("load_date").parquet(fact_dir))
    return spark.read.parquet(fact_dir).select(*FACT_COLUMNS)


# Reports over the warehouse -------------------------------------------------------

def rating_histogram(facts: DataFrame) -> DataFrame:
    return facts.groupBy("review_rating").agg(F.count(F.lit(1)).alias("review_cnt"))


def products_per_price_bucket(dim_product: DataFrame, buckets: DataFrame) -> DataFrame:
    b = F.broadcast(buckets.select("price_bucket_id", "price_bucket"))
    return (dim_product.select("price_bucket_id").join(b, "price_bucket_id", "left")
            .groupBy("price_bucket").agg(F.count(F.lit(1)).alias("product_cnt")))


def products_per_category(dim_product: DataFrame, current_only: bool = False) -> DataFrame:
    d = dim_product.where(F.col("end_date") == date_lit(OPEN_END)) if current_only else dim_product
    return d.groupBy("category").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "category")


def dim_product_as_of(dim_product: DataFrame, as_of: str) -> DataFrame:
    d = date_lit(as_of)
    return dim_product.where((F.col("start_date") <= d) & (d < F.col("end_date")))


def fact_reviewer_as_of(facts: DataFrame, dim_reviewer: DataFrame) -> DataFrame:
    """Each fact with the reviewer name valid on its load date."""
    f = facts.select("product_review_id", "reviewer_id", "review_text", "raw_review_time",
                     F.to_date("ins_ts").alias("load_date"))
    r = dim_reviewer.select(F.col("reviewer_id").alias("__rid"), "reviewer_name", "start_date", "end_date")
    j = f.join(r, (F.col("reviewer_id") == F.col("__rid")) & (F.col("start_date") <= F.col("load_date"))
               & (F.col("load_date") < F.col("end_date")), "left")
    return j.select("product_review_id", "reviewer_id", "reviewer_name", "review_text", "raw_review_time",
                    "load_date")


def reviews_per_month(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    # dim_date is a fixed calendar (about 47 thousand rows), safe to broadcast.
    d = F.broadcast(dim_date.select(F.col("date_id").alias("review_date_id"), "year", "month"))
    return facts.select("review_date_id").join(d, "review_date_id").groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("reviews"))


def distinct_reviews(facts: DataFrame) -> DataFrame:
    """Reviews as distinct content, whatever load appended them."""
    return facts.select("reviewer_id", "asin", "review_rating", "raw_review_time", review_content(facts)).distinct()


def product_rating_summary(facts: DataFrame) -> DataFrame:
    return distinct_reviews(facts).groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_rating").alias("avg_rating"),
        F.min("review_rating").alias("min_rating"), F.max("review_rating").alias("max_rating"))


def top_reviewers(facts: DataFrame, k: int = 10) -> DataFrame:
    counts = distinct_reviews(facts).groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("reviews"))
    order = [F.desc("reviews"), F.asc("reviewer_id")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "reviewer_id", "reviews")


def repeated_reviews_across_loads(facts: DataFrame) -> DataFrame:
    g = facts.groupBy("reviewer_id", "asin", "review_rating", "raw_review_time", review_content(facts)).agg(F.countDistinct("ins_ts").alias("loads"), F.min("ins_ts").alias("first_load"),
                                 F.max("ins_ts").alias("last_load"))
    return g.where(F.col("loads") > 1).select("reviewer_id", "asin", "raw_review_time", "review_rating", "loads",
                                              "first_load", "last_load")


def reviewer_activity_sessions(facts: DataFrame) -> DataFrame:
    """Days on which a reviewer wrote two or more different reviews, whatever loads brought them."""
    days = distinct_reviews(facts).groupBy("reviewer_id", F.to_date("raw_review_time").alias("review_date")).agg(
        F.count(F.lit(1)).alias("reviews"), F.countDistinct("asin").alias("products"),
        F.avg("review_rating").alias("avg_rating"))
    return days.where(F.col("reviews") > 1)


def category_rating_report(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Distinct reviews by year and by the category and price band their product had on the day of the review.

    Reviews of products without a version on that day count under null category and band.
    """
    versions = dim_product.select(F.col("asin").alias("__asin"), "category", "price_bucket_id", "start_date", "end_date")
    day = F.to_date("raw_review_time")
    placed = distinct_reviews(facts).join(
        versions, (F.col("asin") == F.col("__asin")) & (F.col("start_date") <= day) & (day < F.col("end_date")), "left")
    return placed.groupBy("category", "price_bucket_id", F.year("raw_review_time").alias("year")).agg(
        F.count(F.lit(1)).alias("reviews"), F.countDistinct("asin").alias("products"),
        F.countDistinct("reviewer_id").alias("reviewers"), F.avg("review_rating").alias("avg_rating"))


def complaint_words(facts: DataFrame, dim_product: DataFrame, k: int = 20) -> DataFrame:
    """Per product category, the ``k`` words that bad reviews use more often than good ones.

    Reviews with up to two stars are bad, those with four or more good. A word
    counts once per review, in text and summary together; its score is the share
    of the category's bad reviews that hold it less that of the good ones.
    Products without a current version count under the null category.
    """
    bad, good = F.col("review_rating") <= 2, F.col("review_rating") >= 4
    rated = facts.where(bad | good).select("reviewer_id", "asin", "review_rating", "raw_review_time", review_content(facts), "summary", "review_text")
    once = rated.dropDuplicates(["reviewer_id", "asin", "review_rating", "raw_review_time", "content"])
    current = dim_product.where(F.col("end_date") == date_lit(OPEN_END)).select("asin", "category")
    text = F.concat_ws(" ", "summary", "review_text")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}]+)"), F.lit(1)), F.lower))
    # The empty word stands for the review itself, so its counts are those of all reviews.
    held = once.join(current, "asin", "left").select("category", bad.alias("bad"), F.explode(F.array_append(words, F.lit(""))).alias("word"))
    counts = held.groupBy("category", "word").agg(F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews"))
    counts = materialize(counts, scratch_path(facts.sparkSession, "review-words"))
    totals = counts.where("word = ''").select(F.col("category").alias("of"), F.greatest("bad_reviews", F.lit(1)).alias("all_bad"),
                                              F.greatest("good_reviews", F.lit(1)).alias("all_good"))
    scored = counts.where("word != ''").join(bounded_broadcast(totals), F.col("category").eqNullSafe(F.col("of")))

    def product(a: str, b: str) -> F.Column:
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")

    # Within a category the scores compare like these whole numbers, without rounding.
    scored = scored.withColumn("lead", product("bad_reviews", "all_good") - product("good_reviews", "all_bad")).where("lead > 0")
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("lead"), "word"))
    score = F.col("bad_reviews") / F.col("all_bad") - F.col("good_reviews") / F.col("all_good")
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "category", "rank", "word", "bad_reviews", "good_reviews", score.alias("score"))


def orphan_reviews(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Reviewed products no dimension version describes.

    Facts are aggregated per product first, so the anti join sees one row per
    product however many reviews a popular product has.
    """
    per_asin = facts.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"),
                                         F.countDistinct("reviewer_id").alias("reviewers"))
    known = dim_product.select("asin").distinct()
    return per_asin.join(known, "asin", "left_anti")


def version_changes(dim: DataFrame, key: str, value: str, old: str, new: str,
                    only_differences: bool = True) -> DataFrame:
    """Consecutive versions of each key whose ``value`` differs (null-safe)."""
    w = Window.partitionBy(key).orderBy("start_date")
    x = dim.select(key, "start_date", F.col(value).alias("__v"), F.lag(value).over(w).alias("__old"),
                   F.lag("start_date").over(w).alias("__prev_start"))
    x = x.where(F.col("__prev_start").isNotNull())
    if only_differences:
        x = x.where(~F.col("__v").eqNullSafe(F.col("__old")))
    return x.select(key, F.col("start_date").alias("change_date"), F.col("__old").alias(old),
                    F.col("__v").alias(new))


# Jobs over a folder of tables -------------------------------------------------

def _fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_fact_rows(stage_reviews(read_table(spark, data_dir, "review_feed")))


def _product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension as a lazy plan (no snapshot written), for reports."""
    staged = stage_products(read_table(spark, data_dir, "product_feed"))
    return scd2_backfill(all_product_loads(staged, build_price_buckets(spark)), "asin", PRODUCT_TRACKED,
                         "dump_date").select(*DIM_PRODUCT_COLUMNS)


def warehouse_load_counts(staged_products: DataFrame, staged_reviews: DataFrame, buckets: DataFrame) -> DataFrame:
    """Per dump date: product load rows, product versions opened (new or
    changed) and closed (changed), reviewer versions opened and closed, and
    review facts appended. Every count comes from one grouped aggregate per
    table, joined on the date."""
    loads = all_product_loads(staged_products, buckets)
    _, marks = scd2_backfill(loads, "asin", PRODUCT_TRACKED, "dump_date", with_changes=True)
    p = marks.groupBy("dump_date").agg(
        F.count(F.lit(1)).alias("products_loaded"),
        F.count(F.when(F.col("change") != "unchanged", 1)).alias("product_versions_opened"),
        F.count(F.when(F.col("change") == "changed", 1)).alias("product_versions_closed"))
    _, rmarks = scd2_backfill(all_reviewer_loads(staged_reviews), "reviewer_id", REVIEWER_TRACKED, "dump_date",
                              with_changes=True)
    r = rmarks.groupBy("dump_date").agg(
        F.count(F.when(F.col("change") != "unchanged", 1)).alias("reviewer_versions_opened"),
        F.count(F.when(F.col("change") == "changed", 1)).alias("reviewer_versions_closed"))
    f = (all_fact_rows(staged_reviews).groupBy(F.to_date("ins_ts").alias("dump_date"))
         .agg(F.count(F.lit(1)).alias("facts_appended")))
    out = p.join(r, "dump_date", "full").join(f, "dump_date", "full")
    counts = [c for c in out.columns if c != "dump_date"]
    return out.select("dump_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def warehouse_load_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_load_counts(stage_products(read_table(spark, data_dir, "product_feed")),
                                 stage_reviews(read_table(spark, data_dir, "review_feed")),
                                 build_price_buckets(spark))


def load_dim_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_dim_product(spark, read_table(spark, data_dir, "product_feed"))


def product_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, changes = replay_dim_product(spark, read_table(spark, data_dir, "product_feed"), with_changes=True)
    return changes


def load_dim_reviewer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_dim_reviewer(spark, read_table(spark, data_dir, "review_feed"))


def bootstrap_dim_reviewer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_dim_reviewer(spark, read_table(spark, data_dir, "review_feed"))


def append_review_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_review_facts(spark, read_table(spark, data_dir, "review_feed"))


def check_version_continuity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = version_continuity(load_dim_product_job(spark, data_dir), "asin", "dim_product")
    r = version_continuity(load_dim_reviewer_job(spark, data_dir), "reviewer_id", "dim_reviewer")
    return p.union(r)


def rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram(_fact_rows(spark, data_dir))


def products_per_price_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_per_price_bucket(_product_versions(spark, data_dir), build_price_buckets(spark))


def products_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_per_category(_product_versions(spark, data_dir))


def current_products_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_per_category(_product_versions(spark, data_dir), current_only=True)


def dim_product_as_of_job(spark: SparkSession, data_dir: str, as_of: str = "2026-02-04") -> DataFrame:
    return dim_product_as_of(load_dim_product_job(spark, data_dir), as_of)


def fact_reviewer_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reviewer_as_of(append_review_facts_job(spark, data_dir), load_dim_reviewer_job(spark, data_dir))


def reviews_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews_per_month(_fact_rows(spark, data_dir), build_dim_date(spark))


def product_rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_rating_summary(_fact_rows(spark, data_dir))


def top_reviewers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_reviewers(_fact_rows(spark, data_dir))


def repeated_reviews_across_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_reviews_across_loads(_fact_rows(spark, data_dir))


def reviewer_activity_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_activity_sessions(_fact_rows(spark, data_dir))


def category_rating_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rating_report(_fact_rows(spark, data_dir), load_dim_product_job(spark, data_dir))


def complaint_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaint_words(all_fact_rows(stage_reviews(read_table(spark, data_dir, "review_feed"))), load_dim_product_job(spark, data_dir))


def orphan_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_reviews(_fact_rows(spark, data_dir), _product_versions(spark, data_dir))


def product_price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return version_changes(load_dim_product_job(spark, data_dir), "asin", "price", "old_price", "new_price")


def price_band_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return version_changes(load_dim_product_job(spark, data_dir), "asin", "price_bucket_id", "old_bucket_id",
                           "new_bucket_id")


def reviewer_name_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return version_changes(load_dim_reviewer_job(spark, data_dir), "reviewer_id", "reviewer_name", "old_name",
                           "new_name", only_differences=False)


# Expected-result SQL (DuckDB, over tables registered as views under their names) ----
# The type-2 replay is restated with window functions: a key's loaded values
# per dump, a new version wherever they differ from the key's previous load.

LOAD_DIM_REVIEWER_SQL = f"""
WITH loads AS (
  SELECT dump_date, reviewer_id, min(reviewer_name) AS name FROM ({STAGED_REVIEWS_SQL}) s GROUP BY 1, 2),
seq AS (
  SELECT *, lag(name) OVER (PARTITION BY reviewer_id ORDER BY dump_date) AS prev,
            row_number() OVER (PARTITION BY reviewer_id ORDER BY dump_date) AS k FROM loads),
starts AS (SELECT reviewer_id, dump_date, name, k = 1 AS is_first FROM seq WHERE k = 1 OR prev <> name),
v AS (
  SELECT *, lead(dump_date) OVER (PARTITION BY reviewer_id ORDER BY dump_date) AS next_date FROM starts)
SELECT reviewer_id, coalesce(next_date, DATE '2100-01-01') AS end_date, name AS reviewer_name,
       CASE WHEN is_first THEN DATE '1900-01-01' ELSE dump_date END AS start_date,
       CAST(dump_date AS TIMESTAMP) AS ins_ts, CAST(coalesce(next_date, dump_date) AS TIMESTAMP) AS upd_ts
FROM v"""

REVIEWER_NAME_CHANGES_SQL = f"""
WITH d AS ({LOAD_DIM_REVIEWER_SQL}),
x AS (SELECT reviewer_id, start_date, reviewer_name,
             lag(reviewer_name) OVER (PARTITION BY reviewer_id ORDER BY start_date) AS old_name,
             lag(start_date) OVER (PARTITION BY reviewer_id ORDER BY start_date) AS prev_start FROM d)
SELECT reviewer_id, start_date AS change_date, old_name, reviewer_name AS new_name FROM x
WHERE prev_start IS NOT NULL"""

BOOTSTRAP_DIM_REVIEWER_SQL = f"""
WITH s AS ({STAGED_REVIEWS_SQL})
SELECT reviewer_id, DATE '2100-01-01' AS end_date, min(reviewer_name) AS reviewer_name,
       DATE '1900-01-01' AS start_date, CAST(min(dump_date) AS TIMESTAMP) AS ins_ts,
       CAST(min(dump_date) AS TIMESTAMP) AS upd_ts
FROM s WHERE dump_date = (SELECT min(dump_date) FROM s) GROUP BY reviewer_id"""

# Fact rows without ids: distinct reviews per dump.
FACT_ROWS_SQL = f"""
SELECT DISTINCT dump_date, reviewer_id, asin, helpful, review_text, summary, review_rating, review_time
FROM ({STAGED_REVIEWS_SQL}) s"""

RATING_HISTOGRAM_SQL = f"""
SELECT review_rating, count(*) AS review_cnt FROM ({FACT_ROWS_SQL}) f GROUP BY 1"""

REVIEWS_PER_MONTH_SQL = f"""
SELECT CAST(year(review_time) AS INTEGER) AS year, CAST(month(review_time) AS INTEGER) AS month,
       count(*) AS reviews
FROM ({FACT_ROWS_SQL}) f GROUP BY 1, 2"""

PRODUCT_RATING_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT reviewer_id, asin, helpful, review_text, summary, review_rating, review_time
           FROM ({FACT_ROWS_SQL}) f)
SELECT asin, count(*) AS reviews, avg(review_rating) AS avg_rating, min(review_rating) AS min_rating,
       max(review_rating) AS max_rating
FROM r GROUP BY asin"""

TOP_REVIEWERS_SQL = f"""
WITH r AS (SELECT DISTINCT reviewer_id, asin, helpful, review_text, summary, review_rating, review_time
           FROM ({FACT_ROWS_SQL}) f),
c AS (SELECT reviewer_id, count(*) AS reviews FROM r GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, reviewer_id) AS INTEGER) AS rank, reviewer_id, reviews
FROM c ORDER BY reviews DESC, reviewer_id LIMIT 10"""

REPEATED_REVIEWS_ACROSS_LOADS_SQL = f"""
SELECT reviewer_id, asin, review_time AS raw_review_time, review_rating, count(DISTINCT dump_date) AS loads,
       CAST(min(dump_date) AS TIMESTAMP) AS first_load, CAST(max(dump_date) AS TIMESTAMP) AS last_load
FROM ({FACT_ROWS_SQL}) f
GROUP BY reviewer_id, asin, helpful, review_text, summary, review_rating, review_time
HAVING count(DISTINCT dump_date) > 1"""


_BANDS_SQL = "VALUES " + ", ".join(f"({i + 1}, '{label}', {lo}, {hi})" for i, (label, lo, hi) in enumerate(PRICE_BANDS))
_TRACKED_DIFF_SQL = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in PRODUCT_TRACKED)

PRODUCT_LOADS_SQL = f"""
SELECT l.*, b.price_bucket_id FROM (
  SELECT DISTINCT dump_date, asin, title, description, category, raw_categories, price, sales_rank, imageurl,
         brand, related FROM ({STAGED_PRODUCTS_SQL}) s) l
LEFT JOIN ({_BANDS_SQL}) b(price_bucket_id, price_bucket, lower_limit, upper_limit)
  ON l.price >= b.lower_limit AND l.price < b.upper_limit"""

PRODUCT_MARKS_SQL = f"""
SELECT *, row_number() OVER w = 1 AS is_first, ({_TRACKED_DIFF_SQL}) AS is_diff
FROM ({PRODUCT_LOADS_SQL}) l
WINDOW w AS (PARTITION BY asin ORDER BY dump_date)"""

LOAD_DIM_PRODUCT_SQL = f"""
SELECT asin, coalesce(next_date, DATE '2100-01-01') AS end_date, title, description, category, raw_categories,
       price, price_bucket_id, sales_rank, imageurl, brand, related,
       CASE WHEN is_first THEN DATE '1900-01-01' ELSE dump_date END AS start_date,
       CAST(dump_date AS TIMESTAMP) AS ins_ts, CAST(coalesce(next_date, dump_date) AS TIMESTAMP) AS upd_ts
FROM (SELECT *, lead(dump_date) OVER (PARTITION BY asin ORDER BY dump_date) AS next_date
      FROM ({PRODUCT_MARKS_SQL}) m WHERE is_first OR is_diff) v"""

PRODUCT_CHANGES_SQL = f"""
WITH m AS ({PRODUCT_MARKS_SQL}),
dumps AS (SELECT DISTINCT dump_date FROM product_feed),
firsts AS (SELECT asin, min(dump_date) AS first_date FROM m GROUP BY asin)
SELECT dump_date, asin, CASE WHEN is_first THEN 'new' WHEN is_diff THEN 'changed' ELSE 'unchanged' END AS change
FROM m
UNION ALL
SELECT d.dump_date, f.asin, 'absent' FROM firsts f JOIN dumps d ON d.dump_date > f.first_date
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.asin = f.asin AND m.dump_date = d.dump_date)"""

PRODUCT_PRICE_HISTORY_SQL = f"""
SELECT asin, start_date AS change_date, old_price, price AS new_price
FROM (SELECT *, lag(price) OVER w AS old_price, lag(start_date) OVER w AS prev_start
      FROM ({LOAD_DIM_PRODUCT_SQL}) d WINDOW w AS (PARTITION BY asin ORDER BY start_date)) x
WHERE prev_start IS NOT NULL AND price IS DISTINCT FROM old_price"""

PRICE_BAND_CHANGES_SQL = f"""
SELECT asin, start_date AS change_date, old_bucket_id, price_bucket_id AS new_bucket_id
FROM (SELECT *, lag(price_bucket_id) OVER w AS old_bucket_id, lag(start_date) OVER w AS prev_start
      FROM ({LOAD_DIM_PRODUCT_SQL}) d WINDOW w AS (PARTITION BY asin ORDER BY start_date)) x
WHERE prev_start IS NOT NULL AND price_bucket_id IS DISTINCT FROM old_bucket_id"""

PRODUCTS_PER_PRICE_BUCKET_SQL = f"""
SELECT b.price_bucket, count(*) AS product_cnt
FROM ({LOAD_DIM_PRODUCT_SQL}) d
LEFT JOIN ({_BANDS_SQL}) b(price_bucket_id, price_bucket, lower_limit, upper_limit)
  ON d.price_bucket_id = b.price_bucket_id
GROUP BY 1"""

PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, count(*) AS count FROM ({LOAD_DIM_PRODUCT_SQL}) d GROUP BY 1 ORDER BY 2 DESC"""

CURRENT_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, count(*) AS count FROM ({LOAD_DIM_PRODUCT_SQL}) d WHERE end_date = DATE '2100-01-01'
GROUP BY 1 ORDER BY 2 DESC"""

DIM_PRODUCT_AS_OF_SQL = f"""
SELECT * FROM ({LOAD_DIM_PRODUCT_SQL}) d WHERE start_date <= DATE '2026-02-04' AND DATE '2026-02-04' < end_date"""

ORPHAN_REVIEWS_SQL = f"""
SELECT asin, count(*) AS reviews, count(DISTINCT reviewer_id) AS reviewers
FROM ({FACT_ROWS_SQL}) f
WHERE asin NOT IN (SELECT asin FROM ({PRODUCT_LOADS_SQL}) l)
GROUP BY asin"""


def _continuity_sql(dim_sql: str, key: str, name: str) -> str:
    return f"""
SELECT '{name}' AS table_name, count(DISTINCT {key}) AS keys, count(*) AS versions,
       count(*) FILTER (WHERE end_date = DATE '2100-01-01') AS open_versions,
       count(DISTINCT {key}) FILTER (WHERE bad) AS broken_keys
FROM (SELECT {key}, end_date,
             (row_number() OVER w = 1 AND start_date <> DATE '1900-01-01')
             OR (row_number() OVER w > 1 AND start_date <> lag(end_date) OVER w)
             OR (lead(start_date) OVER w IS NULL AND end_date <> DATE '2100-01-01') AS bad
      FROM ({dim_sql}) d WINDOW w AS (PARTITION BY {key} ORDER BY start_date)) x"""


CHECK_VERSION_CONTINUITY_SQL = (_continuity_sql(LOAD_DIM_PRODUCT_SQL, "asin", "dim_product") + "\nUNION ALL\n"
                                + _continuity_sql(LOAD_DIM_REVIEWER_SQL, "reviewer_id", "dim_reviewer"))

_REVIEWER_MARKS_SQL = f"""
SELECT *, row_number() OVER w = 1 AS is_first, name IS DISTINCT FROM lag(name) OVER w AS is_diff
FROM (SELECT dump_date, reviewer_id, min(reviewer_name) AS name FROM ({STAGED_REVIEWS_SQL}) s GROUP BY 1, 2) l
WINDOW w AS (PARTITION BY reviewer_id ORDER BY dump_date)"""

WAREHOUSE_LOAD_COUNTS_SQL = f"""
WITH p AS (SELECT dump_date, count(*) AS products_loaded,
                  count(*) FILTER (WHERE is_first OR is_diff) AS product_versions_opened,
                  count(*) FILTER (WHERE NOT is_first AND is_diff) AS product_versions_closed
           FROM ({PRODUCT_MARKS_SQL}) m GROUP BY 1),
r AS (SELECT dump_date, count(*) FILTER (WHERE is_first OR is_diff) AS reviewer_versions_opened,
             count(*) FILTER (WHERE NOT is_first AND is_diff) AS reviewer_versions_closed
      FROM ({_REVIEWER_MARKS_SQL}) m GROUP BY 1),
f AS (SELECT dump_date, count(*) AS facts_appended FROM ({FACT_ROWS_SQL}) x GROUP BY 1)
SELECT coalesce(p.dump_date, r.dump_date, f.dump_date) AS dump_date,
       coalesce(products_loaded, 0) AS products_loaded, coalesce(product_versions_opened, 0) AS product_versions_opened,
       coalesce(product_versions_closed, 0) AS product_versions_closed,
       coalesce(reviewer_versions_opened, 0) AS reviewer_versions_opened,
       coalesce(reviewer_versions_closed, 0) AS reviewer_versions_closed, coalesce(facts_appended, 0) AS facts_appended
FROM p FULL JOIN r ON p.dump_date = r.dump_date
FULL JOIN f ON coalesce(p.dump_date, r.dump_date) = f.dump_date"""
