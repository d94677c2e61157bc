"""The stored review warehouse: daily loads, late and corrected dumps, withdrawn ones, and its standing reports.

A warehouse folder is a store (:mod:`ridgeline.sources.store`) of these tables:

* ``dim_product``, ``dim_reviewer``   versioned dimensions; closed versions stay
  in the folder of the run that closed them, open ones are written by every run;
* ``product_loads``, ``reviewer_loads``   which key came with which load;
* ``fact_product_reviews``   one folder per load;
* ``dim_date``, ``dim_price_bucket``   written once.

Loads may arrive in any order and any number of times. A load that is newer than
all others merges into the open versions. Any other one, and a withdrawal, makes
the tables what they would be if that day's load had been so from the start. Each
run changes all tables together or none.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.dates import OPEN_END, date_lit
from ridgeline.operators.keys import with_dense_ids
from ridgeline.operators.scd2 import assert_unique_versions, scd2_backfill, scd2_merge, scd2_replace_load
from ridgeline.plans import warehouse as W
from ridgeline.plans.staging import stage_products, stage_reviews
from ridgeline.session import scratch_path
from ridgeline.sources.store import publish_state, read_state
from ridgeline.sources.tables import materialize, path_exists, read_table

#: Folders of closed versions that a dimension may have before they are merged into one.
MAX_FOLDERS = 60


class Dimension(NamedTuple):
    """A versioned table of the warehouse and the table of its load rows."""
    table: str
    loads: str
    key: str
    tracked: list[str]
    schema: str

    @property
    def columns(self) -> list[str]:
        return [self.key, "end_date", *self.tracked, "start_date", "ins_ts", "upd_ts"]


PRODUCTS = Dimension("dim_product", "product_loads", "asin", W.PRODUCT_TRACKED, W.DIM_PRODUCT_SCHEMA)
REVIEWERS = Dimension("dim_reviewer", "reviewer_loads", "reviewer_id", W.REVIEWER_TRACKED, W.DIM_REVIEWER_SCHEMA)
FACTS = "fact_product_reviews"
SCHEMAS = {
    PRODUCTS.table: PRODUCTS.schema,
    REVIEWERS.table: REVIEWERS.schema,
    PRODUCTS.loads: "asin string, load_date date",
    REVIEWERS.loads: "reviewer_id string, load_date date",
    FACTS: W.FACT_SCHEMA,
    "dim_date": "date_id int, date date, day int, month int, year int",
    "dim_price_bucket": "price_bucket_id int, price_bucket string, upper_limit double, lower_limit double",
}


def _table(spark: SparkSession, warehouse_dir: str, state: dict, table: str, parts: str = "") -> DataFrame:
    """A table of a state, or those of its parts whose names start with ``parts``."""
    folders = [f"{warehouse_dir}/{folder}" for name, folder in sorted(state["tables"][table].items()) if name.startswith(parts)]
    if not folders:
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(*folders)


def read_current(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """A stored table (``dim_product``, ``fact_product_reviews``, ...) as the latest finished run left it."""
    state = read_state(spark, warehouse_dir)
    if not state["number"]:
        raise ValueError(f"no warehouse in {warehouse_dir}")
    return _table(spark, warehouse_dir, state, table)


def _folder(table: str) -> str:
    return f"{table}/{uuid.uuid4().hex}"


def create_warehouse(spark: SparkSession, warehouse_dir: str) -> None:
    """Create all tables, the calendar and the price bands with their rows; an existing warehouse stays as it is."""
    state = read_state(spark, warehouse_dir)
    if state["number"]:
        return
    tables = {table: {} for table in SCHEMAS}
    for table, rows in (("dim_date", W.build_dim_date(spark)), ("dim_price_bucket", W.build_price_buckets(spark))):
        tables[table] = {"all": _folder(table)}
        rows.write.parquet(f"{warehouse_dir}/{tables[table]['all']}")
    publish_state(spark, warehouse_dir, state | {"tables": tables, "last_review_id": 0})


def _write_versions(spark: SparkSession, warehouse_dir: str, dimension: Dimension, versions: DataFrame, name: str) -> dict:
    """Write versions, open and closed apart, and return the new parts; refuses repeated versions."""
    folder = _folder(dimension.table)
    state = F.when(F.col("end_date") == date_lit(OPEN_END), "open").otherwise("closed")
    versions.select(*dimension.columns, state.alias("state")).write.partitionBy("state").parquet(f"{warehouse_dir}/{folder}")
    parts = {part: f"{folder}/state={value}" for part, value in (("open", "open"), (f"closed {name}", "closed"))
             if path_exists(spark, f"{warehouse_dir}/{folder}/state={value}")}
    if parts:
        written = spark.read.schema(dimension.schema).parquet(*[f"{warehouse_dir}/{part}" for part in parts.values()])
        assert_unique_versions(written, dimension.key)
    return parts


def _load_dimension(spark: SparkSession, warehouse_dir: str, state: dict, dimension: Dimension, load: DataFrame,
                    day: dt.date, work: str) -> None:
    """Put the load rows of ``day`` into a dimension of ``state``, whatever loads came before or after it."""
    tables, name = state["tables"], day.isoformat()
    load = materialize(load.select(dimension.key, *dimension.tracked), f"{work}/{dimension.loads}")
    if name > max(tables[dimension.loads], default=""):
        old = tables[dimension.table]
        if len(old) > MAX_FOLDERS:
            merged = _folder(dimension.table)
            _table(spark, warehouse_dir, state, dimension.table, "closed").write.parquet(f"{warehouse_dir}/{merged}")
            old = {"open": old["open"], "closed": merged}
        current = _table(spark, warehouse_dir, state, dimension.table, "open")
        merged = scd2_merge(current, load, dimension.key, dimension.tracked, day)
        tables[dimension.table] = old | _write_versions(spark, warehouse_dir, dimension, merged, name)
    else:
        every = _table(spark, warehouse_dir, state, dimension.table)
        seen = _table(spark, warehouse_dir, state, dimension.loads)
        rebuilt = scd2_replace_load(every, seen, load, dimension.key, dimension.tracked, day, f"{work}/{dimension.table}")
        tables[dimension.table] = _write_versions(spark, warehouse_dir, dimension, rebuilt, name)
    folder = _folder(dimension.loads)
    load.select(dimension.key, date_lit(day).alias("load_date")).write.parquet(f"{warehouse_dir}/{folder}")
    tables[dimension.loads][name] = folder


def _load_facts(spark: SparkSession, warehouse_dir: str, state: dict, reviews: DataFrame, day: dt.date, work: str) -> None:
    """Store the facts of one load in place of those it had before; ids go on above all that were ever given."""
    folder = _folder(FACTS)
    numbered = with_dense_ids(W.fact_rows(reviews, day), f"{work}/facts", "product_review_id", state["last_review_id"])
    numbered.select(*W.FACT_COLUMNS).write.parquet(f"{warehouse_dir}/{folder}")
    state["tables"][FACTS][day.isoformat()] = folder
    state["last_review_id"] += spark.read.parquet(f"{warehouse_dir}/{folder}").count()


def refresh_warehouse(spark: SparkSession, product_feed: DataFrame | None, review_feed: DataFrame | None, warehouse_dir: str,
                      run_date: dt.date | str) -> None:
    """Load the dumps of ``run_date`` under the run timestamp ``run_date`` 00:00.

    The date may lie before others that are loaded already, and may have been
    loaded before: its earlier load is then replaced. A feed without records for
    that date counts as an empty dump; the tables of a feed given as None stay.
    """
    create_warehouse(spark, warehouse_dir)
    day = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    work, state = scratch_path(spark, f"refresh-{day.isoformat()}"), read_state(spark, warehouse_dir)
    is_day = F.col("dump_date") == date_lit(day)
    if product_feed is not None:
        bands = _table(spark, warehouse_dir, state, "dim_price_bucket")
        load = W.product_load_rows(stage_products(product_feed.where(is_day)), bands)
        _load_dimension(spark, warehouse_dir, state, PRODUCTS, load, day, work)
    if review_feed is not None:
        reviews = stage_reviews(review_feed.where(is_day)).persist()
        _load_dimension(spark, warehouse_dir, state, REVIEWERS, W.reviewer_load_rows(reviews), day, work)
        _load_facts(spark, warehouse_dir, state, reviews, day, work)
        reviews.unpersist()
    publish_state(spark, warehouse_dir, state)


def withdraw_dumps(spark: SparkSession, warehouse_dir: str, run_date: dt.date | str) -> None:
    """Take the dumps of ``run_date`` out of all tables, as if they had never been loaded.

    Does nothing if there are none. Corrected dumps of that date can be loaded afterwards.
    """
    day = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    work, state = scratch_path(spark, f"withdraw-{day.isoformat()}"), read_state(spark, warehouse_dir)
    name, tables = day.isoformat(), state["tables"]
    if not any(name in tables[t] for t in (PRODUCTS.loads, REVIEWERS.loads, FACTS)):
        return
    for dimension in (PRODUCTS, REVIEWERS):
        if name in tables[dimension.loads]:
            nothing = spark.createDataFrame([], dimension.schema)
            _load_dimension(spark, warehouse_dir, state, dimension, nothing, day, work)
            del tables[dimension.loads][name]
    tables[FACTS].pop(name, None)
    publish_state(spark, warehouse_dir, state)


def load_history(spark: SparkSession, product_feed: DataFrame | None, review_feed: DataFrame | None, warehouse_dir: str) -> None:
    """Fill an empty warehouse from the dumps of all dates in one pass, as if they had been loaded one by one."""
    create_warehouse(spark, warehouse_dir)
    work, state = scratch_path(spark, "history"), read_state(spark, warehouse_dir)
    tables = state["tables"]
    if any(tables[t] for t in (PRODUCTS.loads, REVIEWERS.loads, FACTS)):
        raise ValueError(f"{warehouse_dir} already holds loads")

    def fill(dimension: Dimension, loads: DataFrame, dates: DataFrame) -> None:
        loads = materialize(loads, f"{work}/{dimension.loads}")
        versions = scd2_backfill(loads, dimension.key, dimension.tracked, "dump_date")
        tables[dimension.table] = _write_versions(spark, warehouse_dir, dimension, versions, "history")
        tables[dimension.loads] = by_date(dimension.loads, loads.select(dimension.key, F.col("dump_date").alias("load_date")), dates)

    def by_date(table: str, rows: DataFrame, dates: DataFrame) -> dict:
        folder = _folder(table)
        rows.withColumn("part", F.col("load_date")).write.partitionBy("part").parquet(f"{warehouse_dir}/{folder}")
        found = {d.isoformat(): f"{folder}/part={d.isoformat()}" for d, in dates.collect()}
        return {d: part for d, part in found.items() if path_exists(spark, f"{warehouse_dir}/{part}")}

    if product_feed is not None:
        bands = _table(spark, warehouse_dir, state, "dim_price_bucket")
        fill(PRODUCTS, W.all_product_loads(stage_products(product_feed), bands), product_feed.select("dump_date").distinct())
    if review_feed is not None:
        reviews, dates = stage_reviews(review_feed), review_feed.select("dump_date").distinct()
        fill(REVIEWERS, W.all_reviewer_loads(reviews), dates)
        facts = with_dense_ids(W.all_fact_rows(reviews), f"{work}/facts", "product_review_id")
        tables[FACTS] = by_date(FACTS, facts.select(*W.FACT_COLUMNS, F.to_date("ins_ts").alias("load_date")), dates)
        state["last_review_id"] = _table(spark, warehouse_dir, state, FACTS).count()
    publish_state(spark, warehouse_dir, state)


def dump_dates(*feeds: DataFrame) -> list[dt.date]:
    """The dates on which any of the feeds has a dump, in order."""
    return sorted({r[0] for feed in feeds for r in feed.select("dump_date").distinct().collect()})


def warehouse_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rows and keys of the current dimensions and of the fact table."""
    def summary(name: str, key: str) -> DataFrame:
        return read_current(spark, warehouse_dir, name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("keys"))
    return (summary("dim_product", "asin").union(summary("dim_reviewer", "reviewer_id"))
            .union(summary("fact_product_reviews", "product_review_id")))


def warehouse_reports(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Row counts of the stored tables: facts by rating, product versions by price band and by category."""
    facts = read_current(spark, warehouse_dir, "fact_product_reviews")
    products = read_current(spark, warehouse_dir, "dim_product")
    bands = W.products_per_price_bucket(products, read_current(spark, warehouse_dir, "dim_price_bucket"))
    no_label, no_rating = F.lit(None).cast("string"), F.lit(None).cast("double")
    ratings = W.rating_histogram(facts).select(
        F.lit("ratings").alias("report"), no_label.alias("label"), "review_rating", F.col("review_cnt").alias("count"))
    return (ratings.union(bands.select(F.lit("price_buckets"), "price_bucket", no_rating, "product_cnt"))
            .union(products.groupBy("category").count().select(F.lit("categories"), "category", no_rating, "count")))


def changed_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Product versions that only one of two dimensions holds, compared by key, validity and all product values."""
    def sides(dim: DataFrame, side: int) -> DataFrame:
        values = F.sha2(F.to_json(F.struct(*W.PRODUCT_TRACKED)), 256).alias("values")
        return dim.select("asin", "start_date", "end_date", values, "title", "price", F.lit(side).alias("side"))

    both = sides(before, -1).union(sides(after, 1)).groupBy("asin", "start_date", "end_date", "values").agg(
        F.sum("side").alias("side"), F.first("title").alias("title"), F.first("price").alias("price"))
    change = F.when(F.col("side") > 0, "added").otherwise("removed").alias("change")
    return both.where("side != 0").select("asin", "end_date", change, "start_date", "title", "price")


def load_date_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and open versions per table and load date."""
    found = None
    for name, rows in tables.items():
        still_open = F.count_if(F.col("end_date") == date_lit(OPEN_END)) if "end_date" in rows.columns else F.lit(None).cast("bigint")
        counts = rows.groupBy(F.to_date("ins_ts").alias("load_date")).agg(F.count("*").alias("rows"), still_open.alias("open"))
        counts = counts.select(F.lit(name).alias("table_name"), "*")
        found = counts if found is None else found.union(counts)
    return found


# Jobs over a folder of tables -------------------------------------------------

def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "product_feed"), read_table(spark, data_dir, "review_feed")


def refresh_warehouse_job(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Replay every dump date through the daily refresh and summarise the result."""
    warehouse_dir = warehouse_dir or scratch_path(spark, "warehouse")
    products, reviews = _feeds(spark, data_dir)
    for day in dump_dates(products, reviews):
        refresh_warehouse(spark, products, reviews, warehouse_dir, day)
    return warehouse_summary(spark, warehouse_dir)


def warehouse_reports_job(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the stored warehouse from all dumps and run its standing reports on it."""
    warehouse_dir = warehouse_dir or scratch_path(spark, "warehouse")
    load_history(spark, *_feeds(spark, data_dir), warehouse_dir)
    return warehouse_reports(spark, warehouse_dir)


def backfill_product_dump_job(spark: SparkSession, data_dir: str, late: str = "2026-02-03") -> DataFrame:
    """Load the product dump of the date ``late`` after all others and list the versions that this changes."""
    warehouse_dir = scratch_path(spark, "warehouse")
    products = read_table(spark, data_dir, "product_feed")
    load_history(spark, products.where(F.col("dump_date") != date_lit(late)), None, warehouse_dir)
    before = read_current(spark, warehouse_dir, "dim_product")
    refresh_warehouse(spark, products, None, warehouse_dir, late)
    return changed_versions(before, read_current(spark, warehouse_dir, "dim_product"))


def withdraw_dump_day_job(spark: SparkSession, data_dir: str, faulty: str = "2026-02-03") -> DataFrame:
    """Withdraw the dumps of the date ``faulty`` and count the rows of every load date before and after."""
    warehouse_dir, tables = scratch_path(spark, "warehouse"), (PRODUCTS.table, REVIEWERS.table, FACTS)
    load_history(spark, *_feeds(spark, data_dir), warehouse_dir)
    before = load_date_counts(spark, {t: read_current(spark, warehouse_dir, t) for t in tables})
    withdraw_dumps(spark, warehouse_dir, faulty)
    after = load_date_counts(spark, {t: read_current(spark, warehouse_dir, t) for t in tables})
    counts = (before.withColumnsRenamed({"rows": "rows_before", "open": "open_before"})
              .join(after.withColumnsRenamed({"rows": "rows_after", "open": "open_after"}), ["table_name", "load_date"], "full"))

    def filled(column: str) -> F.Column:
        return F.when((F.col("table_name") != FACTS) | F.lit(column.startswith("rows")), F.coalesce(column, F.lit(0))).alias(column)

    return counts.select("table_name", "load_date", *[filled(c) for c in ("rows_before", "rows_after", "open_before", "open_after")])


# SQL that states what these jobs return -----------------------------------------

def _without_day(sql: str, day: str = "2026-02-03") -> str:
    """A query over the feeds as if they had no dumps of ``day``."""
    for feed in ("product_feed", "review_feed"):
        sql = sql.replace(f"FROM {feed}", f"FROM (SELECT * FROM {feed} WHERE dump_date <> DATE '{day}') {feed}")
    return sql


_VERSIONS_SQL = f"SELECT asin, start_date, end_date, {', '.join(W.PRODUCT_TRACKED)} FROM "
BACKFILL_PRODUCT_DUMP_SQL = f"""
WITH late AS ({_VERSIONS_SQL} ({W.LOAD_DIM_PRODUCT_SQL}) d), early AS ({_VERSIONS_SQL} ({_without_day(W.LOAD_DIM_PRODUCT_SQL)}) d)
SELECT asin, end_date, 'removed' AS change, start_date, title, price FROM (SELECT * FROM early EXCEPT SELECT * FROM late)
UNION ALL
SELECT asin, end_date, 'added', start_date, title, price FROM (SELECT * FROM late EXCEPT SELECT * FROM early)"""


def _load_dates_sql(change) -> str:
    counts = "count(*) AS n, count(*) FILTER (end_date = DATE '2100-01-01') AS still_open"
    return f"""
SELECT 'dim_product' AS table_name, CAST(ins_ts AS DATE) AS load_date, {counts} FROM ({change(W.LOAD_DIM_PRODUCT_SQL)}) d GROUP BY 2
UNION ALL
SELECT 'dim_reviewer', CAST(ins_ts AS DATE), {counts} FROM ({change(W.LOAD_DIM_REVIEWER_SQL)}) d GROUP BY 2
UNION ALL
SELECT 'fact_product_reviews', dump_date, count(*), NULL FROM ({change(W.FACT_ROWS_SQL)}) f GROUP BY 2"""


WITHDRAW_DUMP_DAY_SQL = f"""
WITH before AS ({_load_dates_sql(str)}), after AS ({_load_dates_sql(_without_day)})
SELECT table_name, load_date, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
       CASE WHEN table_name <> 'fact_product_reviews' THEN coalesce(b.still_open, 0) END AS open_before,
       CASE WHEN table_name <> 'fact_product_reviews' THEN coalesce(a.still_open, 0) END AS open_after
FROM before b FULL JOIN after a USING (table_name, load_date)"""
