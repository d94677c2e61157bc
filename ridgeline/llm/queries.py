"""The corpus jobs over stored tables: each takes (spark, data_dir) and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import (backoff_lm, byte_bpe, decontaminate, exact_dedup, fill_in_middle, jaccard_join, language_mixture, page_template, quality, simhash,
                           token_counts, toxicity, whitening)
from ridgeline.llm.batches import labelled_texts
from ridgeline.sources.tables import read_table


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str, folds: int, fold: int):
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    ranks = byte_bpe.read_rank_file(_tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.round_trip_digests(read_table(spark, data_dir, "documents"), ranks)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, one row for each document and item."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the row of its group of equal texts that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fold."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held = held_out("doc_id", 5, 0)
    model = quality.train_quality(labelled_texts(docs, labels.where(~held), "quality", quality.MAX_TRAINING_ROWS))
    return (docs.select("doc_id", held.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, learnt from the documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    held = held_out("doc_id", 3, 1)
    model = language_mixture.train_languages(docs.where(~held))
    return (language_mixture.identify_languages(docs, model)
            .select("doc_id", held.alias("held_out"), "lang_pred", "score", "languages"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels outside the held-out fold."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held = held_out("doc_id", 3, 1)
    model = toxicity.train_toxicity(labelled_texts(docs, labels.where(~held), "toxic", toxicity.MAX_TRAINING_ROWS))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, one row for each document."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the documents outside the held-out fold."""
    held = held_out("doc_id", 10, 0)
    return (backoff_lm.score_texts(read_table(spark, data_dir, "documents"), ~held)
            .select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return page_template.extract_text(read_table(spark, data_dir, "pages"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), _tokenizer_file("byte_bpe_50k.json"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened values of every stored vector along its 32 main components, one row for each."""
    vectors = whitening.usable_vectors(read_table(spark, data_dir, "embeddings"))
    model = whitening.fit_whitening(vectors)
    if model is None:
        return vectors.select(F.col("id").alias("vec_id"), *[F.lit(0).cast(t).alias(c) for c, t in (
            ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double"))])
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return (whitening.whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                    explained[F.col("at")].alias("explained"), F.lit(whitening.identity_error(vectors, model)).alias("identity_error")))


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text restored from it."""
    examples = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored, 256).alias("restored_sha256"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))
