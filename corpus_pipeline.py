"""Preparation of a training corpus: good documents, once each, without benchmark passages, as token ids.

Each stage takes (spark, docs, sf_dir), works on all rows that the one before
it kept, and returns a DataFrame. ``run`` writes every stage's result below the
session's checkpoint folder and gives the stored rows to the next stage, so a
lost executor never repeats a finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import byte_bpe, decontaminate, exact_dedup, jaccard_join, quality
from ridgeline.llm.batches import labelled_texts
from ridgeline.session import scratch_path
from ridgeline.sources.tables import materialize, read_table

#: A document stays if its probability of good quality is at least this.
MIN_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the stored labels."""
    labels = read_table(spark, sf_dir, "labels")
    model = quality.train_quality(labelled_texts(docs, labels, "quality", quality.MAX_TRAINING_ROWS))
    return docs.where(quality.quality_score(F.col("text"), model) >= MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose texts differ in white space at most."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by four fifths of their five-word shingles."""
    return jaccard_join.drop_near_duplicates(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    ranks = byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_texts(docs, ranks)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs, base = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{base}/{number}")
    return docs
