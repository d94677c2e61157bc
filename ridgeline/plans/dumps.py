"""Jobs over raw dump lines: parse, infer the schema, slice, and stage.

Staging from raw lines follows the same rules as staging from delivered
records: required fields, NUL scrubbing, first category, nested values as
JSON text. Keys are matched case-insensitively (``imUrl`` is ``imurl``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.dates import epoch_seconds_to_ntz
from ridgeline.functions.text import first_category, scrub_nul
from ridgeline.plans.staging import PRODUCT_REQUIRED, REVIEW_REQUIRED
from ridgeline.session import scratch_path
from ridgeline.sources.dumps import field, parse_dump_lines, record_map
from ridgeline.sources.tables import read_table

PRODUCT_PREFIX = "products-"
REVIEW_PREFIX = "reviews-"


def dump_kind(file_col: str = "file_name") -> F.Column:
    return (F.when(F.col(file_col).startswith(PRODUCT_PREFIX), "products")
            .when(F.col(file_col).startswith(REVIEW_PREFIX), "reviews"))


def product_rows(parsed: DataFrame) -> DataFrame:
    """Product columns of parsed lines, with ``kept`` = the record is a
    product with every required field."""
    m = record_map("record")
    d = parsed.select("file_name", "line_no", "parsed", m.alias("m"))
    m = F.col("m")
    raw_categories = field(m, "categories")
    cats = F.from_json(raw_categories, "array<array<string>>")
    text = {c: scrub_nul(field(m, c)) for c in ["asin", "title", "imurl", "brand", "description"]}
    out = d.select(
        "file_name", "line_no",
        text["asin"].alias("asin"), text["title"].alias("title"),
        field(m, "price").try_cast("double").alias("price"),
        text["imurl"].alias("imurl"),
        scrub_nul(field(m, "related")).alias("related"),
        scrub_nul(field(m, "salesrank")).alias("salesrank"),
        scrub_nul(raw_categories).alias("raw_categories"),
        scrub_nul(first_category(cats)).alias("category"),
        text["brand"].alias("brand"), text["description"].alias("description"),
        (F.col("parsed") & F.coalesce(
            F.col("m").isNotNull() & F.lit(True), F.lit(False))).alias("__parsed"),
        *[field(m, c).isNotNull().alias(f"__has_{c}") for c in PRODUCT_REQUIRED])
    kept = F.col("__parsed")
    for c in PRODUCT_REQUIRED:
        kept = kept & F.col(f"__has_{c}")
    return out.withColumn("kept", F.coalesce(kept, F.lit(False))).drop(
        "__parsed", *[f"__has_{c}" for c in PRODUCT_REQUIRED])


def review_rows(parsed: DataFrame) -> DataFrame:
    """Review columns of parsed lines, with ``kept`` = every required field present."""
    m = record_map("record")
    d = parsed.select("file_name", "line_no", "parsed", m.alias("m"))
    m = F.col("m")
    text = {c: scrub_nul(field(m, c)) for c in ["reviewerid", "asin", "reviewername", "reviewtext", "summary",
                                                "reviewtime"]}
    secs = field(m, "unixreviewtime").try_cast("double").try_cast("bigint")
    out = d.select(
        "file_name", "line_no",
        text["reviewerid"].alias("reviewerid"), text["asin"].alias("asin"),
        text["reviewername"].alias("reviewername"),
        scrub_nul(field(m, "helpful")).alias("helpful"),
        text["reviewtext"].alias("reviewtext"),
        field(m, "overall").try_cast("double").alias("overall"),
        text["summary"].alias("summary"),
        epoch_seconds_to_ntz(secs).alias("unixreviewtime"),
        text["reviewtime"].alias("reviewtime"),
        F.col("parsed").alias("__parsed"),
        *[field(m, c).isNotNull().alias(f"__has_{c}") for c in REVIEW_REQUIRED])
    kept = F.col("__parsed")
    for c in REVIEW_REQUIRED:
        kept = kept & F.col(f"__has_{c}")
    return out.withColumn("kept", F.coalesce(kept, F.lit(False))).drop(
        "__parsed", *[f"__has_{c}" for c in REVIEW_REQUIRED])


def reject_reasons(parsed: DataFrame) -> DataFrame:
    """Lines that are not records, with the reason."""
    reason = F.when(F.trim(F.col("line")) == "", "blank_line").otherwise("not_a_record")
    return parsed.where(~F.col("parsed")).select("file_name", "line_no", reason.alias("reason"), "line")


def ingest_dump(lines: DataFrame, kind: str, staging_path: str | None = None,
                quarantine_path: str | None = None) -> DataFrame:
    """Stage the records of one dump kind (``products`` or ``reviews``).

    With paths given, the staging table and the quarantine of rejected
    lines are overwritten, so a rerun produces the same tables; the staged
    rows are returned.
    """
    prefix = PRODUCT_PREFIX if kind == "products" else REVIEW_PREFIX
    parsed = parse_dump_lines(lines.where(F.col("file_name").startswith(prefix)))
    rows = product_rows(parsed) if kind == "products" else review_rows(parsed)
    staged = rows.where("kept").drop("kept")
    if staging_path:
        if quarantine_path:
            parsed = parsed.persist()
        staged.write.mode("overwrite").parquet(staging_path)
        if quarantine_path:
            reject_reasons(parsed).write.mode("overwrite").parquet(quarantine_path)
            parsed.unpersist()
        return staged.sparkSession.read.parquet(staging_path)
    return staged


def infer_dump_schema(lines: DataFrame) -> DataFrame:
    """Union of record keys per dump kind, with the JSON kinds of their values."""
    parsed = parse_dump_lines(lines).where("parsed").select(
        dump_kind().alias("kind"), "file_name", "line_no", F.parse_json("record").alias("v"))
    spark = lines.sparkSession
    exploded = spark.sql(
        "SELECT t.kind, t.file_name, t.line_no, lower(e.key) AS column_name, "
        "schema_of_variant(e.value) AS vtype FROM {t} AS t, LATERAL variant_explode(t.v) AS e", t=parsed)
    vt = F.col("vtype")
    kind = (F.when(vt.startswith("ARRAY"), "array").when(vt == "BOOLEAN", "boolean").when(vt == "VOID", "null")
            .when(vt.startswith("OBJECT"), "object").when(vt == "STRING", "string").otherwise("number"))
    return exploded.where(F.col("kind").isNotNull()).groupBy("kind", "column_name").agg(
        F.count_distinct("file_name", "line_no").alias("lines"),
        F.array_sort(F.collect_set(kind)).alias("kinds"))


def slice_lines(lines: DataFrame, offset: int, limit: int) -> DataFrame:
    """Lines with ``offset < line_no <= offset + limit`` of every file
    (all lines after ``offset`` when ``limit <= 0``); positions count every
    line, before any parsing or dropping. The bounds reach the Parquet scan
    as pushed filters."""
    cond = F.col("line_no") > offset
    if limit > 0:
        cond = cond & (F.col("line_no") <= offset + limit)
    return lines.where(cond)


def slice_dump_lines(lines: DataFrame, offset: int = 100, limit: int = 500) -> DataFrame:
    """For each line of each file's slice: its asin and whether staging keeps it."""
    parsed = parse_dump_lines(slice_lines(lines, offset, limit))
    prod = product_rows(parsed.where(F.col("file_name").startswith(PRODUCT_PREFIX)))
    rev = review_rows(parsed.where(F.col("file_name").startswith(REVIEW_PREFIX)))
    other = parsed.where(~F.col("file_name").startswith(PRODUCT_PREFIX)
                         & ~F.col("file_name").startswith(REVIEW_PREFIX)).select(
        "file_name", "line_no", field(record_map("record"), "asin").alias("asin"), F.lit(False).alias("kept"))
    return (prod.select("file_name", "line_no", "asin", "kept")
            .union(rev.select("file_name", "line_no", "asin", "kept")).union(other))


# Jobs over a folder of tables -------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_lines")


def dump_line_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every dump file that are not records, with the reason: what
    the staging loads quarantine."""
    return reject_reasons(parse_dump_lines(_lines(spark, data_dir)))


def parse_dump_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_dump_lines(_lines(spark, data_dir)).select("file_name", "line_no", "parsed", "record")


def ingest_product_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "staging-products")
    return ingest_dump(_lines(spark, data_dir), "products", f"{base}/products", f"{base}/rejects")


def ingest_review_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "staging-reviews")
    return ingest_dump(_lines(spark, data_dir), "reviews", f"{base}/reviews", f"{base}/rejects")


def infer_dump_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return infer_dump_schema(_lines(spark, data_dir))


def slice_dump_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return slice_dump_lines(_lines(spark, data_dir), 100, 500)
