"""Fill-in-the-middle examples: a text cut in three, its middle moved to the end.

Cuts are drawn as character numbers, texts are stored as UTF-8. A learned index
maps one to the other: straight segments follow the byte offsets of all
characters of a slice of texts within a bounded error, and one stored byte per
character makes each prediction exact. Plain English takes one segment a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import slices, text_bytes

#: What precedes the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Largest distance between a segment and an offset; residuals are single bytes.
MAX_ERROR = 127
#: Segments start at most this long, and so many characters are fitted at a time.
PIECE = 1 << 16


class RankIndex:
    """Exact lookup of ``offsets[rank]`` from few segments and one byte per rank.

    ``knots`` are ranks at which segments should end, such as the first ranks of texts.
    """

    def __init__(self, offsets: np.ndarray, knots: np.ndarray):
        last = len(offsets) - 1
        ends = np.unique(np.concatenate([knots, np.arange(0, last, PIECE), [last]]))
        self._residuals = np.zeros(last + 1, np.int8)
        fitted, left, right = [], ends[:-1], ends[1:]
        while len(left):
            now = max(1, int(np.searchsorted(np.cumsum(right - left), PIECE, "right")))
            a, b, left, right = left[:now], right[:now], left[now:], right[now:]
            runs, rises = b - a, offsets[b] - offsets[a]
            begins = np.cumsum(runs) - runs
            steps = np.arange(runs.sum()) - np.repeat(begins, runs)
            ranks = steps + np.repeat(a, runs)
            errors = offsets[ranks] - np.repeat(offsets[a], runs) - steps * np.repeat(rises, runs) // np.repeat(runs, runs)
            fits = np.maximum.reduceat(np.abs(errors), begins) <= MAX_ERROR
            inside = np.repeat(fits, runs)
            self._residuals[ranks[inside]] = errors[inside]
            fitted.append(a[fits])
            # Segments that stray too far are halved and tried again.
            a, b = a[~fits], b[~fits]
            left, right = np.concatenate([a, (a + b) // 2, left]), np.concatenate([(a + b) // 2, b, right])
        self.knots = np.append(np.sort(np.concatenate(fitted)) if fitted else np.zeros(0, np.int64), last)
        self._at = offsets[self.knots]

    def lookup(self, ranks: np.ndarray) -> np.ndarray:
        """Offsets of the given ranks."""
        if len(self.knots) == 1:
            return np.repeat(self._at, len(ranks))
        segment = np.minimum(np.searchsorted(self.knots, ranks, "right"), len(self.knots) - 1) - 1
        run, rise = np.diff(self.knots)[segment], np.diff(self._at)[segment]
        exact = self._at[segment] + (ranks - self.knots[segment]) * rise // run + self._residuals[ranks]
        return np.where(ranks == self.knots[-1], self._at[-1], exact)


def _check_markers(markers: tuple[str, str, str]) -> None:
    """Markers must be found again in an output, so none may start inside another or itself."""
    overlap = any(a[i:].startswith(b[:len(a) - i]) for a in markers for b in markers for i in range(1, len(a)))
    if len(set(markers)) < 3 or not all(markers) or overlap or any(a != b and a.startswith(b) for a in markers for b in markers):
        raise ValueError(f"markers must be different, not empty and without overlaps: {markers}")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output): every whole text as a training example.

    Two of n + 1 cuts between characters are drawn from the SHA-256 of
    ``seed:id``, so a run can be repeated. ``form`` tells how the parts stand in
    ``output``: ``psm`` prefix, suffix, middle; ``spm`` suffix, prefix, middle,
    for ``suffix_first_percent`` of the texts cut; ``plain`` the text as it was.
    Plain are ``plain_percent`` of the texts, empty and null ones, and those
    that hold a marker; their part lengths are null. Rows that repeat an id and
    text come out alike; a null id is drawn as an empty one. Other columns are
    ignored.
    """
    _check_markers(markers)
    first_mark, second_mark, third_mark = (m.encode() for m in markers)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=1 << 20):
            data, offsets = text_bytes(part.column(1))
            # A character starts at each byte that continues none.
            edges = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            first = np.searchsorted(edges, offsets)
            n = np.diff(first)
            index = RankIndex(edges, first)
            digests = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in part.column(0).to_pylist()]
            draws = np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)
            cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
            split = index.lookup((cuts + first[:-1, None]).ravel()).reshape(-1, 2)
            raw, forms, outputs = data.tobytes(), [], []
            for start, end, (a, b), (plain, order) in zip(offsets[:-1].tolist(), offsets[1:].tolist(), split.tolist(), (draws[:, 2:] % 100).tolist()):
                text = raw[start:end]
                if not text or plain >= 100 - plain_percent or any(m in text for m in (first_mark, second_mark, third_mark)):
                    forms.append("plain")
                    outputs.append(text.decode())
                    continue
                prefix, middle, suffix = first_mark + raw[start:a], third_mark + raw[a:b], second_mark + raw[b:end]
                forms.append("spm" if order < suffix_first_percent else "psm")
                outputs.append(b"".join((suffix, prefix, middle) if forms[-1] == "spm" else (prefix, suffix, middle)).decode())
            whole = np.array([f == "plain" for f in forms])
            yield pa.record_batch([part.column(0), pa.array(n), pa.array(forms), pa.array(cuts[:, 0], mask=whole),
                                   pa.array(cuts[:, 1] - cuts[:, 0], mask=whole), pa.array(outputs, pa.string())],
                                  names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = narrow.schema["id"].dataType.simpleString()
    return (narrow.mapInArrow(cut, f"id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
            .withColumnRenamed("id", id_col))


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an example was made from."""
    _check_markers(markers)
    prefix_mark, suffix_mark, middle_mark = markers

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), start, -1)

    middle = F.substring_index(output, middle_mark, -1)
    psm = F.concat(between(prefix_mark, suffix_mark), middle, between(suffix_mark, middle_mark))
    spm = F.concat(between(prefix_mark, middle_mark), middle, between(suffix_mark, prefix_mark))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
