"""Finding benchmark passages in documents, with some words replaced or not.

Spaced seeds: each mask hashes a few words of a short window and ignores the
ones between them, so a replaced word spoils only the windows that look at it.
Hashes of all document windows meet those of the benchmark items in a join. A
hit fixes how document and item are aligned; the words around it are then
compared one by one. Everything is DataFrame operations on whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import scratch_path

#: Word positions that each mask looks at.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 5, 6), (0, 2, 3, 6, 7))
#: Passages of fewer words than this have too few windows for these masks. Theirs see four of five words, each time without another one.
SHORT_PASSAGE = 8
SHORT_MASKS = tuple(tuple(k for k in range(5) if k != hidden) for hidden in range(5))
#: Benchmark windows are sent to every executor up to this many; beyond it the join shuffles hashes.
MAX_BROADCAST_WINDOWS = 2_000_000
#: The same for alignments of documents and items, three numbers each.
MAX_BROADCAST_ALIGNMENTS = 1_000_000


def words(text):
    """Lower-case words without punctuation; an empty word stands where a text starts or ends with other characters."""
    return F.split(F.lower(text.cast("string")), "[^\\p{L}\\p{N}]+")


def _windows(rows: DataFrame, key: str, tokens: str, at: str, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """(key, at, seed): for each word, the hash of what every mask sees from there on, if the text is long enough.

    Shifted copies of the word hashes are zipped, so that a row holds a whole
    window and the hashing of all windows runs as compiled code.
    """
    hashes = rows.select(key, F.transform(tokens, lambda w: F.xxhash64(w)).alias("_hashes"))
    size, span = F.size("_hashes"), 1 + max(map(max, masks))
    shifted = [F.slice("_hashes", k + 1, F.greatest(size - k, F.lit(0))).alias(f"w{k}") for k in range(span)]
    window = F.col("_window")
    seeds = F.array(*[F.when(window[f"w{mask[-1]}"].isNotNull(), F.xxhash64(F.lit((MASKS + SHORT_MASKS).index(mask)), *[window[f"w{k}"] for k in mask]))
                      for mask in masks])
    return (hashes.select(key, F.posexplode(F.arrays_zip(*shifted)).alias(at, "_window"))
            .select(key, at, F.explode(seeds).alias("seed")).where("seed is not null"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text",
               min_words: int = 20, similarity: float = 0.8) -> DataFrame:
    """(id, item, matched, compared, position): documents that hold a passage of a benchmark item.

    A passage is ``min_words`` aligned words, or the whole item if it is
    shorter, of which at least the share ``similarity`` is equal. One row for
    each document and item, with the best stretch and where in the document it
    starts (0-based word). Null and empty texts match nothing, nor do items of
    under five words, which ordinary prose repeats by chance. Repeated items and
    rows give no further rows; other columns are ignored.
    """
    item_words = F.filter(words(F.col(item_text_col)), lambda w: w != "")
    items = (benchmark.select(F.col(item_col).alias("item"), item_words.alias("item_words"))
             .where(F.size("item_words") >= len(MASKS[0])).distinct())
    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    seeds, masks = _windows(items, "item", "item_words", "item_at", MASKS), MASKS
    short = items.where(F.least(F.size("item_words"), F.lit(min_words)) < SHORT_PASSAGE)
    if not short.isEmpty():
        seeds, masks = seeds.union(_windows(short, "item", "item_words", "item_at", SHORT_MASKS)), MASKS + SHORT_MASKS
    if seeds.count() <= MAX_BROADCAST_WINDOWS:
        seeds = F.broadcast(seeds)
    alignments = scratch_path(docs.sparkSession, "benchmark-alignments")
    (_windows(texts, "id", "words", "at", masks).join(seeds, "seed")
     .select("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct().write.parquet(alignments))

    aligned = docs.sparkSession.read.parquet(alignments)
    if aligned.count() <= MAX_BROADCAST_ALIGNMENTS:
        aligned = F.broadcast(aligned)
    shift, tokens = F.col("shift"), F.col("words")
    equal = F.transform("item_words", lambda w, i: F.coalesce(
        (F.get(tokens, F.greatest(i + shift, F.lit(0))) == w) & (i + shift >= 0), F.lit(False)).cast("int"))
    length = F.least(F.size("item_words"), F.lit(min_words))
    compared = texts.join(aligned.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id"))).join(items, "item").select("id", "item", "shift", equal.alias("equal"), length.alias("compared"))
    stretches = F.transform(F.sequence(F.lit(1), F.size("equal") - F.col("compared") + 1), lambda s: F.struct(
        F.aggregate(F.slice("equal", s, F.col("compared")), F.lit(0), lambda a, x: a + x).alias("matched"),
        (-(s - 1 + F.col("shift"))).alias("back")))
    best = compared.select("id", "item", "compared", F.array_max(stretches).alias("best"))
    return (best.where(F.col("best.matched") >= similarity * F.col("compared"))
            .groupBy("id", "item").agg(F.max(F.struct("best", "compared")).alias("top"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), F.col("top.best.matched").alias("matched"),
                    F.col("top.compared").alias("compared"), (-F.col("top.best.back")).alias("position")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, whose document holds no benchmark passage."""
    # Equal texts hold the same passages, whatever their ids: several documents may share an id or have none.
    keyed = docs.withColumn("_text_key", F.xxhash64(F.col(text_col)))
    leaks = find_leaks(keyed, benchmark, "_text_key", text_col).select("_text_key").distinct()
    return keyed.join(leaks, "_text_key", "left_anti").select(*docs.columns)
