"""Exact similarity join of documents on the Jaccard index of their word n-grams.

Two sets that are similar enough differ in few elements. Hashing the universe
into more segments than that leaves at least one segment without a difference
(pigeonhole), so documents only need to meet on whole segments:

* Sets are handled by bands of size, each with its own bound on differences.
* Large sets index every segment. Small ones would have segments of a few
  n-grams, so they get half as many segments, each indexed with all its
  one-deletion neighbours, which tolerate one difference in a segment.
* Segments with hardly any n-gram say little and are skipped. A set that skips
  more than the spare segments allow is indexed again under another hash, which
  its partners then do as well.

Documents with the same set are one node from the start, so copies never pair.
Meeting sets are linked in stars, not all with all, and every link is verified on
the whole sets. Where a star leaves sets of one bucket apart, they are tried
against its best linked member, and then across the parts that remain, so no link
is lost. Parity bitmaps, whose differing bits never outnumber the differences of
the sets, keep hopeless pairs out of these joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.batches import HOT_KEYS, looked_up, mix, slices, span_hashes, text_bytes, word_spans
from ridgeline.operators.graph import connected_components
from ridgeline.session import scratch_path
from ridgeline.sources.tables import materialize

#: Up to so many ids are sent to every executor to pick documents by; beyond it the join is a shuffle.
MAX_BROADCAST_IDS = 1_000_000
#: Bytes of texts whose sets are in memory at a time, unless one text is longer.
SLICE = 1 << 20
#: Sets that differ in at most this many n-grams use one-deletion neighbours.
FEW_DIFFERENCES = 3
_STEP = 0x9E3779B97F4A7C15
#: Hash functions that a set with many empty segments is tried under; the last one skips nothing.
HASHES = 6
#: Pairs are first compared on one in so many n-grams.
FIRST_PART = 6
#: 64-bit words of a set's parity bitmap.
BITMAP_WORDS = 16


def shingle_sets(texts: pa.LargeStringArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): distinct n-grams of text i are hashes[first[i]:first[i + 1]], sorted.

    A text with fewer words than ``words`` has its whole word sequence as its
    only element, a text without words has none.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    sizes = np.diff(first)
    grams = np.full(len(hashes), words, np.uint64)
    for k in range(words):
        following = hashes[k:]
        grams = mix(grams[:len(following)] * np.uint64(_STEP) + following)
    # Positions from which a whole n-gram fits into the text; shorter texts are one element.
    fits = np.arange(len(hashes)) + words <= np.repeat(first[1:], sizes)
    counts = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    begins = np.cumsum(counts) - counts
    found = np.empty(counts.sum(), np.uint64)
    whole = np.repeat(sizes >= words, counts)
    found[whole] = grams[np.flatnonzero(fits)]
    for i in np.flatnonzero((sizes > 0) & (sizes < words)):
        gram = np.uint64(sizes[i])
        for h in hashes[first[i]:first[i + 1]]:
            gram = mix(np.array([gram]) * np.uint64(_STEP) + h)[0]
        found[begins[i]] = gram
    for a, n in zip(begins.tolist(), counts.tolist()):
        found[a:a + n].sort()
    once = np.ones(len(found), bool)
    once[1:] = found[1:] != found[:-1]
    once[begins[counts > 0]] = True
    return found[once], np.append(0, np.cumsum(once))[np.append(begins, len(found))]


@lru_cache(maxsize=8)
def _bands(percent: int, largest: int) -> np.ndarray:
    """For each band of set sizes: smallest size, largest partner, differences, segments, spare ones, n-grams too few to count."""
    bands, low = [], 1
    while low <= largest:
        high = low * 100 // percent
        partner = high * 100 // percent
        differences = (high + partner) * (100 - percent) // (100 + percent)
        if differences <= FEW_DIFFERENCES:
            segments, spare, thin = differences // 2 + 1, 0, 1
        else:
            mean = low / (differences + 2)
            thin = int(mean > 6)
            spare = 1 + int(2 * (differences + 1) * (1 + thin * mean) * np.exp(-mean))
            segments = differences + 1 + spare
        bands.append((low, partner, differences, segments, spare, thin))
        low = high + 1
    return np.array(bands or [(1, 1, 0, 1, 0, 1)])


def set_digests(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set, zero for an empty one."""
    sums = np.add.reduceat(np.append(mix(sets), np.uint64(0)), np.minimum(first[:-1], len(sets)))
    return np.where(np.diff(first) > 0, mix(sums + np.uint64(1)), np.uint64(0))


def signatures(sets: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(signature, set number) pairs such that any two similar, but different sets share a signature."""
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    bands = _bands(percent, 1 << int(sizes.max(initial=1)).bit_length())
    own = np.searchsorted(bands[:, 0], sizes, "right") - 1
    for level in (own, own - 1):
        # A set also meets the smaller sets of the band below, under that band's segments.
        active = (sizes > 0) & (level >= 0)
        active &= (bands[level, 1] >= sizes) & (bands[level, 2] > 0)
        for attempt in range(HASHES):
            if not active.any():
                break
            members = np.flatnonzero(active)
            _, _, differences, segments, spare, thin = bands[level[members]].T
            inside = active[owner]
            place = np.searchsorted(members, owner[inside])
            base = np.cumsum(segments) - segments
            values = mix(sets[inside] + np.uint64(0xA24BAED4963EE407 * (attempt + 1) % 2**64))
            segment = base[place] + ((values >> np.uint64(32)) * segments[place].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            total = segments.sum()
            low = np.bincount(segment, (values & np.uint64(0xFFFFFFFF)).astype(float), total).astype(np.uint64)
            high = np.bincount(segment, (values >> np.uint64(32)).astype(float), total).astype(np.uint64)
            sums, held = low + (high << np.uint64(32)), np.bincount(segment, minlength=total)
            member = np.repeat(np.arange(len(members)), segments)
            salt = mix((level[members][member] * HASHES + attempt).astype(np.uint64) << np.uint64(32)
                       | (np.arange(total) - base[member]).astype(np.uint64))
            last = attempt == HASHES - 1
            few = differences <= FEW_DIFFERENCES
            used = (held > thin[member]) | last
            found.append((mix(sums[used] + salt[used]), members[member[used]]))
            near = few[place] & used[segment]
            found.append((mix(sums[segment[near]] - values[near] + salt[segment[near]]), members[place[near]]))
            skipped = np.bincount(member, ~used, len(members))
            # One-deletion neighbours can differ in size, so a set also goes on if a partner may have skipped.
            again = np.where(few, np.bincount(member, held <= 2, len(members)) > 0, skipped > spare)
            active = np.zeros(len(sizes), bool)
            active[members[again]] = True
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _described(docs: DataFrame, words: int) -> DataFrame:
    """(id, mark, size, set, bits): for every row its number of n-grams and the digest and bitmap of its set.

    Bit i of a bitmap is the parity of the n-grams that hash to i.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 64 * BITMAP_WORDS
        for part in slices(batches, column=2, limit=SLICE):
            sets, first = shingle_sets(part.column(2), words)
            sizes = np.diff(first)
            at = np.repeat(np.arange(len(sizes)) * width, sizes) + (sets % np.uint64(width)).astype(np.int64)
            parity = (np.bincount(at, minlength=len(sizes) * width) & 1).astype(np.uint8)
            bits = np.packbits(parity).view(np.int64)
            yield pa.record_batch([part.column(0), part.column(1), pa.array(sizes), pa.array(set_digests(sets, first).view(np.int64), mask=sizes == 0),
                                   pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * BITMAP_WORDS, pa.int32()), pa.array(bits))],
                                  names=["id", "mark", "size", "set", "bits"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "mark", "text").mapInArrow(describe, f"id {id_type}, mark bigint, size bigint, set bigint, bits array<bigint>")


def _signed(docs: DataFrame, sets: DataFrame, total: int, words: int, percent: int) -> DataFrame:
    """(key, member): the signatures of every set. Of a set that many documents have, only one document is signed."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE):
            found, first = shingle_sets(part.column(1), words)
            keys, owner = signatures(found, first, percent)
            order = np.argsort(owner, kind="stable")
            ends = np.searchsorted(owner[order], np.arange(len(first)))
            # Six bytes tell signatures apart, and chance matches are verified like all others.
            short = (keys[order] >> np.uint64(16)).view(np.int64)
            yield pa.record_batch([part.column(0), pa.array(set_digests(found, first).view(np.int64)),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(short))], names=["id", "set", "keys"])

    id_type = docs.schema["id"].dataType.simpleString()
    signed = docs.where("id is not null").select("id", "text").mapInArrow(sign, f"id {id_type}, set bigint, keys array<bigint>")
    frequent = sets.where(F.col("n") > total // HOT_KEYS).select("set", F.col("id").alias("signer"))
    return (signed.join(F.broadcast(frequent), "set", "left").where("signer is null or id = signer")
            .select(F.explode("keys").alias("key"), F.col("set").alias("member")))


def _met(signed: DataFrame) -> DataFrame:
    """(key, member, hub): sets that share a signature, each with the smallest digest that has it.

    Signatures take more room than the texts, so they are never stored, and shuffled once.
    """
    hub = F.min("member").over(Window.partitionBy("key"))
    return signed.withColumn("hub", hub).where("member != hub").distinct()


def _texts_of(docs: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, text) of one document for each set that is listed in the column ``set`` of ``wanted``."""
    ids = sets.join(wanted.select("set").distinct(), "set", "left_semi").select("id")
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.select("id", "text").join(ids, "id", "left_semi")


def _may_link(percent: int):
    """Whether the bitmaps of ``left`` and ``right`` allow the similarity."""
    differing = sum((F.bit_count(F.col("left.bits")[i].bitwiseXOR(F.col("right.bits")[i])) for i in range(BITMAP_WORDS)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (F.col("left.size") + F.col("right.size"))


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose bitmaps allow the similarity."""
    left, right = (sets.select(F.col("set").alias(end), F.struct("size", "bits").alias(side)) for end, side in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").where(_may_link(percent)).select("a", "b")


def _compared(docs: DataFrame, sets: DataFrame, pairs: DataFrame, words: int, percent: int, part: int) -> DataFrame:
    """The pairs (a, b) of sets that may be similar enough by every ``part``-th value of their n-grams; one compares them all."""
    involved = _texts_of(docs, sets, pairs.select(F.explode(F.array("a", "b")).alias("set")))

    def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches, limit=SLICE):
            found, first = shingle_sets(texts.column(1), words)
            chosen = found % np.uint64(part) == 0
            ends = np.append(0, np.cumsum(chosen))[first]
            yield pa.record_batch([pa.array(set_digests(found, first).view(np.int64)), pa.array(np.diff(first)),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[chosen].view(np.int64)))], names=["set", "size", "grams"])

    grams = involved.mapInArrow(grams_of, "set bigint, size bigint, grams array<bigint>")
    both = (pairs.join(grams.select(F.col("set").alias("a"), F.col("size").alias("size_a"), F.col("grams").alias("grams_a")), "a")
            .join(grams.select(F.col("set").alias("b"), F.col("size").alias("size_b"), F.col("grams").alias("grams_b")), "b"))
    differing = F.size("grams_a") + F.size("grams_b") - 2 * F.size(F.array_intersect("grams_a", "grams_b"))
    return both.where((100 + percent) * differing <= (100 - percent) * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def _verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough, compared on all their n-grams.

    Large sets without much in common differ too much in a part of their n-grams already, and are not sent whole.
    """
    near = _compared(docs, sets, pairs, words, percent, FIRST_PART)
    return _compared(docs, sets, materialize(near, scratch_path(docs.sparkSession, "near-pairs")), words, percent, 1)


def _linked_sets(docs: DataFrame, sets: DataFrame, signed: DataFrame, words: int, percent: int, base: str) -> DataFrame:
    """(node, component) of all sets that are linked to others."""
    met = materialize(_met(signed), f"{base}/met")
    tried = materialize(met.select(F.col("hub").alias("a"), F.col("member").alias("b")).distinct(), f"{base}/pairs")
    plausible = materialize(_plausible(tried, sets, percent), f"{base}/plausible")
    links = materialize(_verified(docs, sets, plausible, words, percent), f"{base}/links")
    groups = materialize(connected_components(links), f"{base}/groups")

    # Buckets whose star left members apart may still hold links.
    failed = tried.join(links, ["a", "b"], "left_anti").select(F.col("a").alias("hub"), F.col("b").alias("member"))
    torn = met.join(failed, ["hub", "member"], "left_semi").select("key").distinct()
    members = materialize(met.join(torn, "key", "left_semi").select("key", F.explode(F.array("member", "hub")).alias("set")).distinct(),
                          f"{base}/torn")
    if members.isEmpty():
        return groups
    bitmaps = sets.select("set", "size", "bits")
    degree = links.select(F.explode(F.array("a", "b")).alias("set")).groupBy("set").agg(F.count("*").alias("links"))
    for attempt in ("best-linked", "across"):
        part = groups.select(F.col("node").alias("set"), "component")
        placed = (members.join(bitmaps, "set").join(part, "set", "left").join(degree, "set", "left")
                  .select("key", "set", "size", "bits", F.coalesce("component", "set").alias("part"), F.coalesce("links", F.lit(0)).alias("links")))
        other = placed
        if attempt == "best-linked":
            other = placed.groupBy("key").agg(F.max_by(F.struct("set", "size", "bits", "part"), F.struct("links", "set")).alias("best")).select("key", "best.*")
        left, right = placed.alias("left"), other.alias("right")
        ordered = F.col("left.set") < F.col("right.set") if attempt == "across" else F.lit(True)
        apart = (left.join(right, (F.col("left.key") == F.col("right.key")) & (F.col("left.part") != F.col("right.part")) & ordered & _may_link(percent))
                 .select(F.least("left.set", "right.set").alias("a"), F.greatest("left.set", "right.set").alias("b")).distinct()
                 .join(tried, ["a", "b"], "left_anti"))
        apart = materialize(apart, f"{base}/{attempt}")
        more = materialize(_verified(docs, sets, apart, words, percent), f"{base}/{attempt}-links")
        if not more.isEmpty():
            links, tried = links.union(more), tried.union(apart)
            groups = materialize(connected_components(links), f"{base}/{attempt}-groups")
    return groups


def similar_groups(docs: DataFrame, words: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, mark, size, component) for every row of ``docs``; ``mark`` is the XXH64 of its text.

    Two documents link when their sets of ``words``-word n-grams have at least
    ``percent`` per cent of their union in common; ``component`` is the smallest
    id that links lead to. Texts without words and rows with a null id link with
    nothing. Rows that repeat an id are compared text by text.
    """
    base = scratch_path(docs.sparkSession, "jaccard-join")
    text = F.col(text_col).cast("string")
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    rows = materialize(_described(docs, words), f"{base}/described")
    total = rows.count()
    linkable = rows.where("set is not null and id is not null")
    sets = linkable.groupBy("set").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("size").alias("size"), F.first("bits").alias("bits"))
    sets = materialize(sets, f"{base}/sets")
    signed = _signed(docs, sets, total, words, percent)
    groups = _linked_sets(docs, sets, signed, words, percent, base).select(F.col("node").alias("set"), F.col("component").alias("group"))

    grouped = materialize(sets.select("set", "id", "n").join(groups, "set", "left").withColumn("group", F.coalesce("group", "set")), f"{base}/grouped")
    names = grouped.groupBy("group").agg(F.min("id").alias("component"), F.count("*").alias("n"))
    named = looked_up(grouped.select("group", "set", F.col("n").alias("rows")), materialize(names, f"{base}/names"), "group", sets.count())
    named = materialize(named.select("set", "component", F.col("rows").alias("n")), f"{base}/named")
    alone = rows.where("set is null or id is null").select("id", "mark", "size", F.col("id").alias("component"))
    return looked_up(linkable.drop("bits"), named, "set", total).select("id", "mark", "size", "component").unionByName(alone)


def near_duplicates(docs: DataFrame, words: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row; a document without links is its own component."""
    found = similar_groups(docs, words, percent, id_col, text_col)
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, without those that link to a document with a smaller id in their group.

    Rows with a null id and texts without words stay, as do all rows with the smallest id of their group.
    """
    found = similar_groups(docs, words, percent, id_col, text_col)
    extra = found.where("id != component").select(F.col("id").alias("_copy"), F.col("mark").alias("_mark")).distinct()
    same = (docs[id_col] == F.col("_copy")) & (F.xxhash64(docs[text_col].cast("string")) == F.col("_mark"))
    return docs.join(extra, same, "left_anti")
