"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

The different fingerprints form a binary trie, which is joined with itself:
pairs of nodes go down together, every bit in which their paths differ counts
against the budget, and a pair beyond it is dropped with all that lies below.
The upper levels are DataFrame joins over nodes with many fingerprints. Once
both nodes of a pair are small, one task goes through the rest of it.

A task reports a tree of links for what it found connected instead of all
pairs, and leaves out nodes whose fingerprints are connected already. A large
group of near copies therefore costs about as much as its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import LOWER, looked_up, slices, text_bytes, word_spans
from ridgeline.operators.graph import connected_components
from ridgeline.operators.joins import bounded_broadcast
from ridgeline.session import scratch_path
from ridgeline.sources.tables import materialize

#: Nodes of at most so many fingerprints are left to one task.
CELL = 1 << 16
#: Bits by which the upper levels go down at a time.
STEP = 4
#: Up to so many cells (of half a megabyte each) are copied to every task.
MAX_BROADCAST_CELLS = 64
#: Node pairs that a task follows at a time, and fingerprint pairs of two nodes that it compares at once.
PAIRS, FEW = 1 << 19, 8
_PIECE = 1 << 16


def text_fingerprints(texts: pa.LargeStringArray, words: int) -> np.ndarray:
    """Fingerprint of each text: bit i is set if more than half of its n-grams' hashes have it set."""
    import xxhash

    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    # One space after each word: an n-gram is then a stretch of bytes.
    solid = np.zeros(len(data) + 1, np.int8)
    solid[starts] += 1
    solid[ends] -= 1
    solid = np.cumsum(solid[:-1], dtype=np.int8).astype(bool)
    kept = solid.copy()
    kept[1:] |= solid[:-1]
    joined = np.where(solid, LOWER[data], np.uint8(32))[kept].tobytes()
    place = np.cumsum(kept) - 1
    starts, ends = place[starts], place[ends - 1] + 1

    sizes = np.diff(first)
    counts = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    owner = np.repeat(np.arange(len(sizes)), counts)
    begin = np.arange(len(owner)) + np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
    last = begin + np.minimum(sizes, words)[owner] - 1
    totals = np.zeros((len(sizes), 64), np.int64)
    digest = xxhash.xxh64_intdigest
    for low in range(0, len(owner), _PIECE):
        own, spans = owner[low:low + _PIECE], zip(starts[begin[low:low + _PIECE]].tolist(), ends[last[low:low + _PIECE]].tolist())
        hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, len(own))
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        runs = np.append(0, np.flatnonzero(own[1:] != own[:-1]) + 1)
        totals[own[runs]] += np.add.reduceat(bits, runs, axis=0, dtype=np.int32)
    return np.packbits(2 * totals > counts[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, print): the fingerprint of every whole text as a signed 64-bit number.

    Letters A-Z count as a-z. N-grams have ``words`` words joined by single
    spaces and count as often as they occur; a shorter text is one n-gram, and a
    null text or one without words has fingerprint zero.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=1 << 20):
            yield pa.record_batch([part.column(0), pa.array(text_fingerprints(part.column(1), words).view(np.int64))], names=["id", "print"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(draw, f"id {narrow.schema['id'].dataType.simpleString()}, print bigint")


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give everything connected by the links (a, b) its smallest label, in place."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def linked_prints(left: np.ndarray, right: np.ndarray | None, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest of links that connects all fingerprints of the two sets with at most ``budget`` differing bits between them.

    Without ``right`` the links are those inside ``left``. Each set has no repeats.
    """
    values = np.sort(left) if right is None else np.concatenate([np.sort(left), np.sort(right)])
    n, size = len(left), len(values)
    labels, changes = np.arange(size), np.arange(size)
    ones = {}
    root = np.array([[0], [n], [0 if right is None else n], [size]], np.int32)
    stack = [(0, root, np.zeros(1, np.int8))]
    while stack:
        depth, nodes, differing = stack.pop()
        if len(differing) > PAIRS:
            half = len(differing) // 2
            stack += [(depth, nodes[:, half:], differing[half:]), (depth, nodes[:, :half], differing[:half])]
            continue
        a, a_end, b, b_end = nodes
        # Nodes whose fingerprints are all connected to each other need no further look.
        together = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (labels[a] == labels[b]) & (a_end - a + b_end - b > 2)
        pairs = (a_end - a).astype(np.int64) * (b_end - b)
        few = (pairs <= FEW) | (depth == 64)
        now = np.flatnonzero(few & ~together)
        if len(now):
            count = pairs[now]
            which = np.repeat(now, count)
            at = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            width = (b_end - b)[which]
            i, j = a[which] + at // width, b[which] + at % width
            near = (np.bitwise_count(values[i] ^ values[j]) <= budget) & (i != j)
            if near.any():
                _join_labels(labels, i[near], j[near])
                changes = np.append(0, np.cumsum(labels[1:] != labels[:-1]))
        onward = ~few & ~together
        if not onward.any():
            continue
        if depth not in ones:
            ones[depth] = np.append(0, np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int32)).astype(np.int32)
        a, a_end, b, b_end, differing = a[onward], a_end[onward], b[onward], b_end[onward], differing[onward]
        a_cut, b_cut = a_end - (ones[depth][a_end] - ones[depth][a]), b_end - (ones[depth][b_end] - ones[depth][b])
        found, spent = [], []
        for a0, a1, b0, b1, cost in ((a, a_cut, b, b_cut, 0), (a_cut, a_end, b_cut, b_end, 0), (a, a_cut, b_cut, b_end, 1), (a_cut, a_end, b, b_cut, 1)):
            fits = (a0 < a1) & (b0 < b1) & (differing + cost <= budget) & (a0 <= b0)
            found.append(np.stack([a0[fits], a1[fits], b0[fits], b1[fits]]))
            spent.append(differing[fits] + np.int8(cost))
        stack.append((depth + 1, np.concatenate(found, axis=1), np.concatenate(spent)))
    members = np.flatnonzero(labels != np.arange(size))
    return values[members], values[labels[members]]


def _prefix(value: Column, depth: Column) -> Column:
    """The first ``depth`` bits of a fingerprint, fewer than 64, the others zero."""
    ones = F.call_function("shiftleft", F.lit(-1).cast("bigint"), 63 - depth)
    return value.bitwiseAND(F.shiftleft(ones, 1))


def _trie_links(prints: DataFrame, budget: int, cell: int, base: str) -> DataFrame:
    """(a, b): links that connect all fingerprints with at most ``budget`` differing bits between them."""
    # A node of 60 bits has 16 fingerprints at most, so the upper levels end there.
    spark, cell = prints.sparkSession, max(cell, 1 << STEP)
    full = prints.count() > cell
    nodes = spark.range(1).select(F.lit(0).cast("bigint").alias("node"), F.lit(0).alias("depth"), F.lit(full).alias("full"))
    pairs = nodes.select(F.col("node").alias("a"), F.col("node").alias("b"))
    inside, cells, depth = prints.select("print"), [], 0
    if not full:
        cells.append(inside.select(F.lit(0).cast("bigint").alias("node"), "print"))
    while full:
        depth += STEP
        placed = inside.select(_prefix(F.col("print"), F.lit(depth - STEP)).alias("parent"), _prefix(F.col("print"), F.lit(depth)).alias("node"), "print")
        below = placed.groupBy("parent", "node").agg((F.count("*") > cell).alias("full"))
        below = below.select("parent", "node", F.lit(depth).alias("depth"), "full")
        small = nodes.where("not full").select(F.col("node").alias("parent"), "node", "depth", "full")
        below = materialize(below.union(small), f"{base}/nodes-{depth}")
        left, right = (below.select(*[F.col(c).alias(f"{side}_{c}") for c in below.columns]) for side in "ab")
        shared = F.least("a_depth", "b_depth")
        differing = F.bit_count(_prefix(F.col("a_node").bitwiseXOR(F.col("b_node")), shared))
        pairs = (pairs.join(left, F.col("a") == F.col("a_parent")).join(right, F.col("b") == F.col("b_parent"))
                 .where((differing <= budget) & ((F.col("a") != F.col("b")) | (F.col("a_node") <= F.col("b_node"))))
                 .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))
        pairs = materialize(pairs, f"{base}/pairs-{depth}")
        nodes = below.select("node", "depth", "full")
        done = nodes.where(F.col("depth") == depth)
        cells.append(placed.join(done.where("not full").select("node"), "node").select("node", "print"))
        inside = placed.join(done.where("full").select("node"), "node", "left_semi").select("print")
        full = not done.where("full").isEmpty()
    members = cells[0]
    for more in cells[1:]:
        members = members.union(more)
    members = materialize(members.groupBy("node").agg(F.collect_list("print").alias("prints")), f"{base}/cells")
    members = bounded_broadcast(members, MAX_BROADCAST_CELLS)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = (pairs.repartition(tasks).join(members.select(F.col("node").alias("a"), F.col("prints").alias("left")), "a")
            .join(members.select(F.col("node").alias("b"), F.col("prints").alias("right")), "b")
            .select("left", F.when(F.col("a") != F.col("b"), F.col("right")).alias("right")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                left, right = (batch.column(c)[i].values for c in range(2))
                a, b = linked_prints(*(None if x is None else x.to_numpy().view(np.uint64) for x in (left, right)), budget)
                yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return work.mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 3, budget: int = 3, id_col: str = "doc_id", text_col: str = "text",
                    cell: int = CELL) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Fingerprints, given as 16 hexadecimal digits, link when at most ``budget``
    bits differ; ``component_id`` is the smallest id that links lead to, its own
    included. Texts without words share fingerprint zero. Rows with a null id
    link others but never name a group; a group of such rows alone has a null
    name. Repeated rows come out repeated, other columns are ignored.
    """
    base = scratch_path(docs.sparkSession, "simhash")
    drawn = materialize(fingerprints(docs, words, id_col, text_col), f"{base}/drawn")
    prints = materialize(drawn.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("n")), f"{base}/prints")
    links = materialize(_trie_links(prints, budget, cell, base), f"{base}/links")
    groups = connected_components(links).select(F.col("node").alias("print"), F.col("component").alias("group"))
    grouped = materialize(prints.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print")), f"{base}/grouped")
    names = materialize(grouped.groupBy("group").agg(F.min("first").alias("component_id"), F.count("*").alias("n")), f"{base}/names")
    named = looked_up(grouped.select("group", "print", F.col("n").alias("rows")), names, "group", prints.count())
    named = materialize(named.select("print", "component_id", F.col("rows").alias("n")), f"{base}/named")
    return (looked_up(drawn, named, "print", drawn.count())
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
