"""Staging of delivered product and review records.

Staging keeps one row per delivered record that has every required field,
scrubs NUL characters from text, derives the first category and renders
nested values as canonical JSON text (map keys sorted), so that the same
content always gives the same text and versioned dimensions do not see
false changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.dates import epoch_seconds_to_ntz
from ridgeline.functions.text import first_category, json_text, null_or_nan, scrub_nul
from ridgeline.sources.tables import read_table

# Fields a product or review record must carry to be staged.
PRODUCT_REQUIRED = ["asin", "title", "categories", "price"]
REVIEW_REQUIRED = ["asin", "reviewerid", "reviewername", "reviewtext", "summary", "overall", "unixreviewtime"]

STAGED_PRODUCT_COLUMNS = ["dump_date", "asin", "title", "description", "category", "raw_categories", "price",
                          "sales_rank", "imageurl", "brand", "related"]
STAGED_REVIEW_COLUMNS = ["dump_date", "reviewer_id", "asin", "reviewer_name", "helpful", "review_text", "summary",
                         "review_rating", "review_time"]


def product_reject_reason() -> F.Column:
    """First failing check of a product record, or null when it passes."""
    return (F.when(F.col("asin").isNull(), "asin")
            .when(F.col("title").isNull(), "title")
            .when(F.col("categories").isNull(), "categories")
            .when(null_or_nan("price"), "price"))


def review_reject_reason() -> F.Column:
    """First failing check of a review record, or null when it passes."""
    reason = None
    for c in REVIEW_REQUIRED:
        cond = null_or_nan(c) if c == "overall" else F.col(c).isNull()
        reason = F.when(cond, c) if reason is None else reason.when(cond, c)
    return reason


def stage_products(feed: DataFrame) -> DataFrame:
    """Clean product records into staging rows (copies kept)."""
    ok = feed.where(product_reject_reason().isNull())
    return ok.select(
        "dump_date", "asin",
        scrub_nul("title").alias("title"),
        scrub_nul("description").alias("description"),
        first_category("categories").alias("category"),
        json_text("categories").alias("raw_categories"),
        F.col("price").cast("double").alias("price"),
        json_text("salesrank", sort_keys=True).alias("sales_rank"),
        scrub_nul("imurl").alias("imageurl"),
        scrub_nul("brand").alias("brand"),
        json_text("related", sort_keys=True).alias("related"),
    )


def stage_reviews(feed: DataFrame) -> DataFrame:
    """Clean review records into staging rows (copies kept)."""
    ok = feed.where(review_reject_reason().isNull())
    return ok.select(
        "dump_date",
        F.col("reviewerid").alias("reviewer_id"),
        "asin",
        scrub_nul("reviewername").alias("reviewer_name"),
        json_text("helpful").alias("helpful"),
        scrub_nul("reviewtext").alias("review_text"),
        scrub_nul("summary").alias("summary"),
        F.col("overall").cast("double").alias("review_rating"),
        epoch_seconds_to_ntz("unixreviewtime").alias("review_time"),
    )


def validate_feed(feed: DataFrame, reason: F.Column) -> DataFrame:
    """Rejected records per dump and first failing check."""
    return (feed.select("dump_date", reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("dump_date", "reason").agg(F.count(F.lit(1)).alias("rows")))


def check_dimension_keys(staged_products: DataFrame, staged_reviews: DataFrame) -> DataFrame:
    """Keys that arrive with several different values within one dump.

    A versioned-dimension load needs one row per key and dump; these keys
    would make it fail (products) or need a rule to choose (reviewers).
    """
    prod = (staged_products.distinct().groupBy("dump_date", "asin").agg(F.count(F.lit(1)).alias("variants"))
            .where(F.col("variants") > 1)
            .select(F.lit("product").alias("entity"), "dump_date", F.col("asin").alias("key"), "variants"))
    rev = (staged_reviews.select("dump_date", "reviewer_id", "reviewer_name").distinct()
           .groupBy("dump_date", "reviewer_id").agg(F.count(F.lit(1)).alias("variants"))
           .where(F.col("variants") > 1)
           .select(F.lit("reviewer").alias("entity"), "dump_date", F.col("reviewer_id").alias("key"), "variants"))
    return prod.union(rev)


# Jobs over a folder of tables -------------------------------------------------

def stage_product_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_products(read_table(spark, data_dir, "product_feed"))


def stage_review_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_reviews(read_table(spark, data_dir, "review_feed"))


def validate_product_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "product_feed")
    return validate_feed(feed, product_reject_reason())


def validate_review_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "review_feed")
    return validate_feed(feed, review_reject_reason())


def check_dimension_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_dimension_keys(stage_product_feed_job(spark, data_dir), stage_review_feed_job(spark, data_dir))


def approx_reviewers_per_product(staged_reviews: DataFrame, log_size: int = 14) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per product over all dumps.

    Sketches merge map-side, so a product with a large share of all reviews
    costs no more than any other.
    """
    return staged_reviews.groupBy("asin").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("reviewer_id", log_size)).cast("double").alias("approx_reviewers"))


def approx_reviewers_per_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_reviewers_per_product(stage_review_feed_job(spark, data_dir))


# Expected-result SQL (DuckDB, over tables registered as views under their names) ----

VALIDATE_PRODUCT_FEED_SQL = """
SELECT dump_date, reason, count(*) AS rows FROM (
  SELECT dump_date,
         CASE WHEN asin IS NULL THEN 'asin' WHEN title IS NULL THEN 'title'
              WHEN categories IS NULL THEN 'categories'
              WHEN price IS NULL OR isnan(price) THEN 'price' END AS reason
  FROM product_feed) r
WHERE reason IS NOT NULL GROUP BY 1, 2"""

VALIDATE_REVIEW_FEED_SQL = """
SELECT dump_date, reason, count(*) AS rows FROM (
  SELECT dump_date,
         CASE WHEN asin IS NULL THEN 'asin' WHEN reviewerid IS NULL THEN 'reviewerid'
              WHEN reviewername IS NULL THEN 'reviewername' WHEN reviewtext IS NULL THEN 'reviewtext'
              WHEN summary IS NULL THEN 'summary' WHEN overall IS NULL OR isnan(overall) THEN 'overall'
              WHEN unixreviewtime IS NULL THEN 'unixreviewtime' END AS reason
  FROM review_feed) r
WHERE reason IS NOT NULL GROUP BY 1, 2"""

# Staged reviews as DuckDB rows (text scrubbed of NUL, epoch seconds as UTC time).
STAGED_REVIEWS_SQL = """
SELECT dump_date, reviewerid AS reviewer_id, asin,
       replace(reviewername, chr(0), chr(65533)) AS reviewer_name, helpful,
       replace(reviewtext, chr(0), chr(65533)) AS review_text,
       replace(summary, chr(0), chr(65533)) AS summary, overall AS review_rating,
       make_timestamp(unixreviewtime * 1000000) AS review_time
FROM review_feed
WHERE asin IS NOT NULL AND reviewerid IS NOT NULL AND reviewername IS NOT NULL AND reviewtext IS NOT NULL
  AND summary IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall) AND unixreviewtime IS NOT NULL"""

APPROX_REVIEWERS_EXACT_SQL = f"""
SELECT asin, count(DISTINCT reviewer_id)::DOUBLE AS approx_reviewers
FROM ({STAGED_REVIEWS_SQL}) s GROUP BY asin"""

STAGED_PRODUCTS_SQL = """
SELECT dump_date, asin, replace(title, chr(0), chr(65533)) AS title,
       replace(description, chr(0), chr(65533)) AS description, categories[1][1] AS category,
       to_json(categories) AS raw_categories, price,
       CASE WHEN salesrank IS NOT NULL THEN to_json(map_from_entries(list_sort(map_entries(salesrank)))) END
         AS sales_rank,
       replace(imurl, chr(0), chr(65533)) AS imageurl, replace(brand, chr(0), chr(65533)) AS brand,
       CASE WHEN related IS NOT NULL THEN to_json(map_from_entries(list_sort(map_entries(related)))) END AS related
FROM product_feed
WHERE asin IS NOT NULL AND title IS NOT NULL AND categories IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)"""

STAGE_PRODUCT_FEED_SQL = STAGED_PRODUCTS_SQL

STAGE_REVIEW_FEED_SQL = f"""
SELECT dump_date, reviewer_id, asin, reviewer_name, CASE WHEN helpful IS NOT NULL THEN to_json(helpful) END AS helpful,
       review_text, summary, review_rating, review_time
FROM ({STAGED_REVIEWS_SQL}) s"""

CHECK_DIMENSION_KEYS_SQL = f"""
SELECT 'product' AS entity, dump_date, asin AS key, count(*) AS variants
FROM (SELECT DISTINCT * FROM ({STAGED_PRODUCTS_SQL}) p) d GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'reviewer', dump_date, reviewer_id, count(DISTINCT reviewer_name)
FROM ({STAGED_REVIEWS_SQL}) r GROUP BY 1, 2, 3 HAVING count(DISTINCT reviewer_name) > 1"""
