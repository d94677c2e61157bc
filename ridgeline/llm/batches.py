"""Arrow batches of texts, their words and word hashes, computed array by array."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The separators of words: space and the control characters tab to carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"

_IS_SPACE = np.isin(np.arange(256), list(SPACES))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_BASE = 0x9E3779B97F4A7C15 | 1
#: Bytes of text that are hashed at a time.
_PIECE = (1 << 18) - 1
#: A key with more than this share of all rows is looked up in a copied table; there can be no more than 10,000 such keys.
HOT_KEYS = 10_000


def slices(batches: Iterator[pa.RecordBatch], column: int = 1, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold at most ``limit`` bytes, or are one text.

    Nulls of the text column come out as empty texts.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        batch = batch.set_column(column, batch.schema.names[column], texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """(data, offsets): the UTF-8 bytes of all texts in one array, text i at offsets[i]:offsets[i + 1]."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte spans of all words; text i has the words first[i]:first[i + 1]."""
    solid = ~_IS_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    starts = np.flatnonzero(solid & ~before)
    return starts, np.flatnonzero(solid & ~after) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    both = []
    for base in (_BASE, inverse):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans with A-Z taken as a-z: equal spans have equal hashes wherever they stand.

    Spans come in the order of their starts and of their ends. They are hashed
    in small pieces, since each byte takes several numbers.
    """
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + _PIECE, "right")))
        own = data[low:ends[j - 1]]
        powers, inverse = _powers(1 << max(18, len(own).bit_length()))
        sums = np.zeros(len(own) + 1, np.uint64)
        np.multiply(_BYTE_VALUES[own], powers[:len(own)], out=sums[1:])
        np.cumsum(sums, out=sums)
        hashes[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * inverse[starts[i:j] - low]
        i = j
    return mix(hashes)


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label) of about ``max_rows`` labelled documents, or of all if there are no more.

    The sample is drawn by a hash of the id from the labels, before they meet
    the texts. It is therefore small enough to be sent to every executor,
    however many labels there are, and no text is shuffled.
    """
    known = labels.select(F.col(id_col).alias("_id"), label_col).where(F.col("_id").isNotNull() & F.col(label_col).isNotNull())
    share = min(1.0, max_rows / max(known.count(), 1))
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select(F.col(id_col).alias("_id"), text_col)
    return texts.join(F.broadcast(known), "_id").select(text_col, label_col)


def looked_up(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with ``table``, whose column ``n`` tells how many of all ``total`` rows have each key.

    Rows of a frequent key stay where they are.
    """
    frequent = F.col("n") > total // HOT_KEYS
    hot = F.broadcast(table.where(frequent).drop("n"))
    return rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(table.where(~frequent).drop("n"), key))
