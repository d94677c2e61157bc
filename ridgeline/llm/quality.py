"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a few transformed statistics: shares of character kinds,
lengths of words and lines, and how much words and lines repeat. Each class is
a normal distribution over them; its covariance is shrunk towards a diagonal
so that it can always be inverted. A score is the logistic of the difference of
log densities and priors, from Mahalanobis distances with Cholesky factors that
are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import slices, span_hashes, text_bytes, word_spans

#: Labelled rows that a model is fitted on at most, in expectation; more rows are thinned by a hash of the text.
MAX_TRAINING_ROWS = 200_000

_BYTES = np.arange(256)
_KINDS = np.array([
    (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128),
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b".,;:'\"()?-")),
    np.isin(_BYTES, list(b"!#$%&*@^~")),
    np.isin(_BYTES, list(b"|<>{}[]=+_/\\`")),
    np.isin(_BYTES, list(b"\n\r")),
    np.isin(_BYTES, list(b" \t\v\f")),
], dtype=np.float64).T

#: Each text is judged as if this much ordinary prose stood beside it, so a few words are not an extreme case.
#: Bytes of each kind above, and words with their mean length.
_USUAL_BYTES = np.array([96.0, 4, 0.6, 4, 0.1, 0.1, 0.4, 15])
_USUAL_WORDS, _USUAL_LENGTH = 20, 6.0


def document_statistics(texts: pa.LargeStringArray) -> np.ndarray:
    """One row of transformed statistics for each text; an empty text counts as usual prose."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    lengths = ends - starts
    rows = []
    for i in range(len(texts)):
        text, own = data[offsets[i]:offsets[i + 1]], slice(first[i], first[i + 1])
        kinds = np.bincount(text, minlength=256) @ _KINDS + _USUAL_BYTES
        n_words = first[i + 1] - first[i] + _USUAL_WORDS
        _, counts = np.unique(words[own], return_counts=True)
        distinct = len(counts) + _USUAL_WORDS
        repeated = np.count_nonzero(words[own][1:] == words[own][:-1])
        length = (lengths[own].sum() + _USUAL_WORDS * _USUAL_LENGTH) / n_words
        spread = ((lengths[own] - length) ** 2).sum() + _USUAL_WORDS * _USUAL_LENGTH
        rows.append([
            *np.sqrt(kinds / kinds.sum()),
            np.log(length),
            np.log(spread / n_words),
            np.sqrt(repeated / n_words),
            # Distinct words against what a text of this length usually has (Heaps' law).
            np.log(distinct) - 0.8 * np.log(n_words),
            (counts * np.log(counts)).sum() / (n_words * np.log(n_words)),
            np.sqrt(counts.max(initial=1) / n_words),
        ])
    return np.array(rows)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two normal classes: mean, Cholesky factor of the precision and log weight of each."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [offset - 0.5 * (((x - mean) @ factor) ** 2).sum(1)
                   for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_discriminant(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float = 0.05) -> QuadraticDiscriminant:
    """Fit from (rows, sum, sum of outer products) of each class, 0 and 1.

    A class without rows takes the mean and covariance of both together, so one
    class or none still gives defined scores.
    """
    size = len(next(iter(moments.values()))[1]) if moments else document_statistics(pa.array([""], pa.large_string())).shape[1]
    nothing = (0.0, np.zeros(size), np.zeros((size, size)))
    classes = [moments.get(c, nothing) for c in (0, 1)]
    both = tuple(a + b for a, b in zip(*classes, strict=True))
    means, factors, offsets = [], [], []
    for n, total, outer in classes:
        rows, total, outer = (n, total, outer) if n else both
        mean = total / max(rows, 1)
        covariance = outer / max(rows, 1) - np.outer(mean, mean)
        # Small classes lean on their variances alone.
        alpha = min(1.0, shrinkage + size / (size + rows))
        variances = np.clip(np.diag(covariance), 0, None) + 1e-4
        shrunk = (1 - alpha) * covariance + np.diag(alpha * variances + 1e-4)
        lower = np.linalg.cholesky(shrunk)
        means.append(mean)
        factors.append(np.linalg.inv(lower).T)
        offsets.append(np.log((n + 1) / (both[0] + 2)) - np.log(np.diag(lower)).sum())
    return QuadraticDiscriminant(np.array(means), np.array(factors), np.array(offsets))


def train_quality(labelled: DataFrame, label_col: str = "quality", text_col: str = "text",
                  max_rows: int = MAX_TRAINING_ROWS) -> QuadraticDiscriminant:
    """Fit on rows of text and 0/1 label; rows without a label are left out, null texts count as empty.

    Only class moments reach the driver: one small row for each task and class.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("int").alias("label"),
                                                             F.col(text_col).cast("string").alias("text"))
    share = min(1.0, max_rows / max(rows.count(), 1))
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for part in slices(batches):
            x, labels = document_statistics(part.column(1)), part.column(0).to_numpy()
            for c in np.unique(labels):
                own = x[labels == c]
                n, total, outer = sums.get(int(c), (0.0, 0.0, 0.0))
                sums[int(c)] = [n + len(own), total + own.sum(0), outer + own.T @ own]
        if sums:
            yield pa.record_batch([pa.array(list(sums), pa.int32()),
                                   pa.array([[n, *total, *outer.ravel()] for n, total, outer in sums.values()])],
                                  names=["label", "moments"])

    parts = rows.mapInArrow(moments, "label int, moments array<double>")
    summed = (parts.select("label", F.posexplode("moments")).groupBy("label", "pos").agg(F.sum("col").alias("value"))
              .groupBy("label").agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("moments"))).collect()
    found = {}
    for row in summed:
        values = np.array([m.value for m in row.moments])
        size = int((np.sqrt(4 * len(values) - 3) - 1) / 2)
        found[row.label] = values[0], values[1:1 + size], values[1 + size:].reshape(size, size)
    return fit_discriminant(found)


def quality_score(text: Column, model: QuadraticDiscriminant) -> Column:
    """Probability (0 to 1) that a text is of good quality; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.record_batch([pa.array(texts, pa.string(), from_pandas=True)], names=["text"])
        parts = [model.score(document_statistics(part.column(0))) for part in slices(iter([batch]), column=0)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(text.cast("string"))
