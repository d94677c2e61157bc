"""Exact removal of repeated texts by merging runs of digests in a tree.

Every row belongs to one of ``fan_in ** levels`` runs. In each round ``fan_in``
neighbouring runs exchange their (digest, smallest id, rows) entries and become
one run, until one run is left. A text that fills a third of the corpus is
thus reduced inside many runs first, and no task ever gathers its rows. The
winners then travel back to the runs, so the decision for each row is a lookup
in its own run. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import scratch_path

SPACE_RUN = "[\\x20\\x09-\\x0D]+"


def normalised_text(text):
    """The text with each run of white space as one space; null as an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     fan_in: int = 8, levels: int = 3) -> DataFrame:
    """One row for each row of ``docs``: which row of its group of equal texts stays.

    (id, keep_id, group_size, kept, text_sha256). Texts are equal when their
    SHA-256 and length agree after white-space runs became single spaces; null
    equals empty. The smallest id stays; null ids come last. Of rows that repeat
    both id and text exactly one is kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = normalised_text(F.col(text_col).cast("string"))
    digests = scratch_path(spark, "text-digests")
    # Written once: the row numbers that break ties must not change when a task runs again.
    (docs.select(F.col(id_col).alias("id"), text.alias("text"))
     .select("id", F.unhex(F.sha2(F.col("text"), 256)).alias("digest"), F.octet_length("text").alias("size"),
             F.monotonically_increasing_id().alias("row"))
     .write.parquet(digests))
    rows = spark.read.parquet(digests).withColumn("run", F.pmod(F.xxhash64("row"), F.lit(fan_in ** levels)))

    entry = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    merged = rows.groupBy("digest", "size", "run").agg(F.min(entry).alias("first"), F.count("*").alias("rows"))
    runs = merged
    for _ in range(levels):
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in))
                  .groupBy("digest", "size", "run").agg(F.min("first").alias("first"), F.sum("rows").alias("rows")))

    groups = merged.where("rows > 1").select("digest", "size", "first", F.col("rows").alias("group_size"))
    in_runs = runs.select("digest", "size", "run").join(groups, ["digest", "size"])
    won = rows.join(in_runs, ["digest", "size", "run"], "left")
    return won.select(F.col("id").alias(id_col),
                      F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
                      F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                      (F.col("first").isNull() | (F.col("first.row") == F.col("row"))).alias("kept"),
                      F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows whose id occurs once are looked up by id. Rows that share their id are
    looked up by id and text, and each such pair comes out once.
    """
    spark = docs.sparkSession
    decided, by_id = scratch_path(spark, "decisions"), scratch_path(spark, "decisions-by-id")
    # Names that no column of the documents has.
    prefix = "_" * (1 + max(len(c) - len(c.lstrip("_")) for c in docs.columns))
    own_id, own_digest, shared_id = f"{prefix}id", f"{prefix}sha256", f"{prefix}shared_id"
    (exact_duplicates(docs, id_col, text_col)
     .select(F.col(id_col).alias(own_id), F.col("text_sha256").alias(own_digest), "kept").write.parquet(decided))
    decisions = spark.read.parquet(decided)
    (decisions.groupBy(own_id).agg((F.count("*") > 1).alias("shared"), F.bool_or("kept").alias("stays"))
     .where("shared or not stays").write.parquet(by_id))
    special = spark.read.parquet(by_id)
    same_id = docs[id_col].eqNullSafe(F.col(own_id))
    single = docs.join(special, same_id, "left_anti")
    shared = special.where("shared").select(own_id)
    if shared.isEmpty():
        return single
    pairs = decisions.where("kept").join(shared.withColumnRenamed(own_id, shared_id),
                                         F.col(own_id).eqNullSafe(F.col(shared_id)), "left_semi").drop("kept")
    digest = F.sha2(normalised_text(F.col(text_col).cast("string")), 256)
    several = (docs.join(pairs, same_id & (digest == F.col(own_digest)))
               .dropDuplicates([own_id, own_digest]).select(*[docs[c] for c in docs.columns]))
    return single.unionByName(several)
