"""Log-probabilities of texts under a backoff language model of the corpus itself.

The model is an automaton that reads a text word by word. Its state is the last
word, or the start of the text. A word that was seen after it has an arc of its
own; the failure arc gives the rest of the state's mass to the state without a
context, where a known word has its discounted share of the training tokens.
What is taken off there goes to an automaton over bytes, which can spell any
word: its state is the last bytes read, seen bytes have weighted arcs, and a
failure leads to the next shorter context. Both states are carried through the
whole text, so unknown words are judged by their spelling and known ones by what
they follow.

Counts of words, word pairs and n-grams of bytes cover the whole corpus and are
never gathered in one place: texts are dealt into blocks, and each block receives
the counts and the arcs that its own texts pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.batches import SPACES, mix, slices, span_hashes, text_bytes, word_spans
from ridgeline.session import scratch_path
from ridgeline.sources.tables import materialize

#: Bytes of an n-gram, its last byte included.
ORDER = 5
#: Taken off the count of every n-gram for the next shorter context.
GRAM_DISCOUNT = 0.5
#: The failure arc of a word weighs as much as this many sightings of the word.
FAILURE_WEIGHT = 300.0
BLOCK_BYTES = 24 << 20
#: Each byte takes several numbers while it is read, so blocks are read in slices.
SLICE_BYTES = 1 << 20
#: Kinds of counts.
WORD, PAIR = 0, 1
#: Before a text, and after each word; neither byte occurs in UTF-8.
START, END = 0xFE, 0xFF
#: The end of a text counts as a word without letters. Keys of words and pairs are even numbers.
TEXT_END = -2

#: Word pairs are told apart by the upper 52 bits of their hashes.
_PAIR_BITS = ~np.int64((1 << 12) - 1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = ~np.isin(np.arange(256), list(SPACES))

_PACKED = "struct<size: int, keys: binary, counts: binary>"
_PACKED_ARROW = pa.struct({"size": pa.int32(), "keys": pa.binary(), "counts": pa.binary()})
_FOUND = pa.schema({"block": pa.int32(), "kind": pa.int32(), "shard": pa.int32(), "packed": _PACKED_ARROW, "key": pa.int64(), "n": pa.int64()})
_TOTALS = pa.schema({"block": pa.int32(), "kind": pa.int32(), "packed": _PACKED_ARROW, "tokens": pa.int64(), "words": pa.int64(),
                     "once": pa.int64(), "twice": pa.int64()})


@dataclass(frozen=True)
class Reading:
    """Tokens of some texts and the bytes that spell them, each token with an end.

    Text i has the tokens ``first[i]:first[i + 1]``, and token j the bytes
    ``begins[j]:begins[j + 1]``.
    """

    words: np.ndarray
    first: np.ndarray
    spelling: np.ndarray
    begins: np.ndarray


def read_texts(texts: pa.LargeStringArray) -> Reading:
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    words = np.insert(span_hashes(data, starts, ends).view(np.int64) & -2, first[1:], TEXT_END)
    begins = np.append(0, np.cumsum(np.insert(ends - starts, first[1:], 0) + 1))
    spelling = np.full(begins[-1], END, np.uint8)
    letters = np.ones(len(spelling), bool)
    letters[begins[1:] - 1] = False
    spelling[letters] = _LOWER[data[_IN_WORD[data]]]
    return Reading(words, first + np.arange(len(first)), spelling, begins)


def byte_grams(read: Reading) -> np.ndarray:
    """The n-gram that ends at each byte, its last byte lowest."""
    grams = read.spelling.astype(np.int64)
    for back in range(1, ORDER):
        before = np.full(len(grams), START, np.uint8)
        before[back:] = read.spelling[:-back]
        opening = (read.begins[read.first[:-1], None] + np.arange(back)).ravel()
        before[opening[opening < len(grams)]] = START
        grams |= before.astype(np.int64) << 8 * back
    return grams


def word_pairs(read: Reading) -> np.ndarray:
    """A key for each token and the one before it; the end of a text also stands before the first token."""
    before = np.roll(read.words, 1)
    before[read.first[:-1]] = TEXT_END
    return mix(before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + read.words.view(np.uint64)).view(np.int64) & _PAIR_BITS


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers; bytes of the same place stand together, as most of the upper ones are zero."""
    return pa.compress(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _packed(keys: np.ndarray, counts: np.ndarray) -> dict:
    """Counts of sorted keys as one value of a table."""
    return {"size": len(keys), "keys": _pack(np.diff(keys, prepend=0)), "counts": _pack(counts)}


def _unpacked(packed: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(_unpack(packed["keys"], packed["size"])), _unpack(packed["counts"], packed["size"])


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, and the place of each key among them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _sums(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, which = _distinct(np.concatenate([k for k, _ in parts]))
    return keys, np.bincount(which, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _training_counts(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted keys of the words and of the pairs in a block of (id, training, text), and how often its training texts hold them."""
    found = [], []
    for part in slices(iter(table.select(["id", "training", "text"]).to_batches()), column=2, limit=SLICE_BYTES):
        read = read_texts(part.column(2))
        learnt = np.repeat(part.column(1).to_numpy(zero_copy_only=False), np.diff(read.first))
        for kind, keys in ((WORD, read.words), (PAIR, word_pairs(read))):
            found[kind].append(keys | learnt)
    counts = []
    for kind in found:
        keys = np.concatenate(kind)
        kind.clear()
        keys.sort()
        starts = np.append(0, np.flatnonzero((keys[1:] ^ keys[:-1]) & -2) + 1)
        counts.append((keys[starts] & -2, np.add.reduceat(keys & 1, starts)))
    return counts


def _add_up(table: pa.Table) -> pa.Table:
    """Add up what all blocks counted for one range of keys.

    Each block gets the totals that differ from its own counts; a row without a
    block tells how many keys were seen, and how often.
    """
    blocks, kind = table.column("block").to_pylist(), table.column("kind")[0].as_py()
    counted = [_unpacked(packed) for packed in table.column("packed").to_pylist()]
    different, which = _distinct(np.concatenate([keys for keys, _ in counted]))
    own = np.concatenate([n for _, n in counted])
    totals = np.bincount(which, own, len(different)).astype(np.int64)
    rows = [{"kind": kind, "tokens": int(totals.sum()), "words": int((totals > 0).sum()),
             "once": int((totals == 1).sum()), "twice": int((totals == 2).sum())}]
    start = 0
    for block, (keys, n) in zip(blocks, counted, strict=True):
        total = totals[which[start:start + len(keys)]]
        start += len(keys)
        if (total != n).any():
            rows.append({"block": block, "kind": kind, "packed": _packed(keys[total != n], total[total != n])})
    return pa.Table.from_pylist(rows, _TOTALS)


def gram_scores(grams: DataFrame) -> DataFrame:
    """(key, value): log10 probability of each n-gram's last byte after the bytes before it.

    ``grams`` has the columns key and n, the number of times an n-gram was seen;
    n-grams with n = 0 get their probability from shorter contexts. Each
    context's probabilities sum to one: seen bytes lose ``GRAM_DISCOUNT`` each,
    which goes to the shorter context. Without any context all 256 values that
    a byte or the end can take are possible.
    """
    context = Window.partitionBy(F.shiftright("key", 8))
    shorter = None
    for length in range(1, ORDER + 1):
        counted = (grams.groupBy(F.col("key").bitwiseAND((1 << 8 * length) - 1).alias("key")).agg(F.sum("n").alias("n"))
                   .select("key", "n", F.sum("n").over(context).alias("mass"), F.count_if(F.col("n") > 0).over(context).alias("kinds")))
        if shorter is None:
            counted = counted.withColumn("rest", F.lit(1 / 256))
        else:
            suffix = F.col("key").bitwiseAND((1 << 8 * (length - 1)) - 1)
            counted = counted.withColumn("suffix", suffix).join(shorter.select(F.col("key").alias("suffix"), F.col("p").alias("rest")), "suffix")
        seen = (F.greatest(F.col("n") - GRAM_DISCOUNT, F.lit(0.0)) + GRAM_DISCOUNT * F.col("kinds") * F.col("rest")) / F.col("mass")
        shorter = counted.select("key", F.when(F.col("mass") > 0, seen).otherwise(F.col("rest")).alias("p"))
    return shorter.select("key", F.log10("p").alias("value"))


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model of the texts for which ``training`` holds.

    (id, training, n_tokens, n_known, train_tokens, base_score, score). Tokens
    are words with A-Z in lower case, then one end. ``base_score`` adds up
    log10((c + 0.1) / (N + 0.1 (V + 1))) of plain word counts, ``score`` the
    log10 probabilities of the model. Null counts as an empty text, repeated
    rows are counted and scored each; other columns are ignored.
    """
    spark = docs.sparkSession
    base = scratch_path(spark, "language-model")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(size // BLOCK_BYTES + 1)).cast("int"))
    shards = 2 * size // BLOCK_BYTES + 1
    bounds = np.array([i * 2**64 // shards - 2**63 for i in range(1, shards)], np.int64)

    def count_block(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        rows, grams = [], []
        for part in slices(iter(table.to_batches()), column=2, limit=SLICE_BYTES):
            read = read_texts(part.column(2))
            learnt = np.repeat(part.column(1).to_numpy(zero_copy_only=False), np.diff(read.first))
            grams.append(_sums([(byte_grams(read), np.repeat(learnt, np.diff(read.begins)))]))
        grams, n = _sums(grams)
        for kind, (keys, counts) in enumerate(_training_counts(table)):
            edges = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
            rows += [{"block": block, "kind": kind, "shard": shard, "packed": _packed(keys[i:j], counts[i:j])}
                     for shard, (i, j) in enumerate(pairwise(edges)) if i < j]
        gram_rows = pa.table({"block": pa.array(np.full(len(grams), block, np.int32)), "key": grams, "n": n})
        return pa.concat_tables([pa.Table.from_pylist(rows, _FOUND), gram_rows], promote_options="default").select(_FOUND.names)

    found = materialize(blocks.groupBy("block").applyInArrow(count_block, f"block int, kind int, shard int, packed {_PACKED}, key bigint, n bigint"),
                        f"{base}/found")
    totals = materialize(found.where("kind is not null").select("block", "kind", "shard", "packed").groupBy("kind", "shard").applyInArrow(
        _add_up, f"block int, kind int, packed {_PACKED}, tokens bigint, words bigint, once bigint, twice bigint"), f"{base}/totals")
    total = totals.where((F.col("kind") == WORD) & F.col("block").isNull()).agg(*(F.sum(c).alias(c) for c in ("tokens", "words", "once", "twice"))).first()
    tokens, distinct, once, twice = (n or 0 for n in total)
    discount = (once + 0.5) / (once + 2 * twice + 1)
    backoff = discount * distinct / tokens if tokens else 1.0
    smooth = np.log10(tokens + 0.1 * (distinct + 1))
    grams = found.where("kind is null").select("block", "key", "n")
    arcs = gram_scores(materialize(grams.groupBy("key").agg(F.sum("n").alias("n")), f"{base}/grams"))
    known = (grams.select("block", "key").join(arcs.select("key", F.col("value").cast("float")), "key").select("block", "key", "value")
             .unionByName(totals.where("block is not null").select("block", "kind", "packed"), allowMissingColumns=True))

    def score_block(table: pa.Table, known: pa.Table) -> pa.Table:
        counts = _training_counts(table)
        packed = known.filter(pc.is_valid(known.column("kind")))
        for kind, changed in zip(packed.column("kind").to_pylist(), packed.column("packed").to_pylist(), strict=True):
            keys, total = _unpacked(changed)
            counts[kind][1][np.searchsorted(counts[kind][0], keys)] = total
        arcs = known.filter(pc.is_null(known.column("kind"))).select(["key", "value"]).sort_by("key")
        grams = arcs.column("key").to_numpy(), arcs.column("value").to_numpy().astype(float)

        def values_of(asked: np.ndarray, held: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
            different, which = _distinct(asked)
            return held[1][np.searchsorted(held[0], different)][which]

        n_texts = values_of(np.array([TEXT_END]), counts[WORD])[0]
        parts = []
        for part in slices(iter(table.to_batches()), column=2, limit=SLICE_BYTES):
            read = read_texts(part.column(2))
            count, together = values_of(read.words, counts[WORD]), values_of(word_pairs(read), counts[PAIR])
            before = np.roll(count, 1)
            before[read.first[:-1]] = n_texts
            spelling = np.add.reduceat(values_of(byte_grams(read), grams), read.begins[:-1])
            with np.errstate(divide="ignore"):
                word = np.logaddexp(np.log(np.maximum(count - discount, 0) / max(tokens, 1)), np.log(backoff) + spelling * np.log(10))
                # The arc of a pair holds its share and what the failure arc would give the word.
                arc = np.logaddexp(np.log(together), np.log(FAILURE_WEIGHT) + word) - np.log(before + FAILURE_WEIGHT)
            n_known, base_score, score = (np.add.reduceat(x, read.first[:-1]) for x in (
                (count > 0).astype(np.int64), np.log10(count + 0.1) - smooth, arc / np.log(10)))
            parts.append(pa.table({"id": part.column(0), "training": part.column(1), "n_tokens": np.diff(read.first),
                                   "n_known": n_known, "base_score": base_score, "score": score}))
        return pa.concat_tables(parts)

    id_type = texts.schema["id"].dataType.simpleString()
    scored = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score_block, f"id {id_type}, training boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "training", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
                         "base_score", "score")
