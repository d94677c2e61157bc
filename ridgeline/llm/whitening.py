"""Principal components and whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows are multiplied in turn with a vector (``X v``) and with the
result (``X' u``); the factors form a bidiagonal matrix whose singular values and
vectors are those of the rows once the Lanczos vectors span enough. Only vectors
as long as one row leave the tasks. A left vector ``u`` is never stored: it is
the rows times a vector of the row space, so both products take one pass.

Entries are held as whole numbers on a fine grid. Their sums are exact, and so
are the mean and the results' independence of the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import scratch_path, session_conf
from ridgeline.sources.tables import materialize

#: Steps of the grid for each unit of an entry.
GRID = 64
#: Bytes of vectors that travel as one row.
BLOCK_BYTES = 1 << 22
#: A component is settled when its residual is below this share of the largest deviation.
TOLERANCE = 1e-14
#: Directions with less than this share of the largest deviation count as empty.
NO_DEVIATION = 1e-7


class Whitening(NamedTuple):
    """A fitted transformation; ``components`` has one row per component, by falling variance."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector): the rows whose vector is whole; nulls, NaN and infinite entries drop a row."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(finite & (F.size(vector) > 0)).select(F.col(id_col).alias("id"), vector.alias("vector"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    lengths = np.unique(np.diff(column.offsets.to_numpy()))
    if len(lengths) > 1:
        raise ValueError(f"vectors differ in length: {lengths.tolist()}")
    return np.floor(GRID * column.flatten().to_numpy().reshape(len(column), -1)).astype(np.int64)


def _summed(partial: DataFrame) -> np.ndarray:
    """The sum of all arrays in the column ``part``, added up on the executors."""
    rows = partial.select(F.posexplode("part").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"))
    # One short row per task and entry: nothing to plan anew at run time.
    with session_conf(partial.sparkSession, {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "4"}):
        return np.array([r.x for r in sorted(rows.collect())])


def _products(blocks: DataFrame, centre: np.ndarray, p: np.ndarray) -> tuple[float, np.ndarray]:
    """(|u|^2, X'u) for u = X p over the centred rows X."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(p) + 1)
        for batch in batches:
            for block in batch.column(0):
                rows = np.frombuffer(block.as_buffer(), np.int32).reshape(-1, len(p)) - centre
                u = rows @ p
                total += np.append(u @ u, u @ rows)
        yield pa.record_batch([pa.array([total])], names=["part"])

    found = _summed(blocks.mapInArrow(multiply, "part array<double>"))
    return found[0], found[1:]


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``v`` without its parts along ``basis``; the second time removes what rounding left."""
    for _ in range(2):
        v = v - basis.T @ (basis @ v)
    return v


def _bidiagonalise(blocks: DataFrame, centre: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """(right singular vectors as rows, singular values) of the centred rows, by falling value."""
    size, rng = len(centre), np.random.default_rng(7)
    v = rng.standard_normal(size)
    v /= np.linalg.norm(v)
    basis, alphas, betas = np.zeros((0, size)), [], []
    p, beta = np.zeros(size), 0.0
    while True:
        basis = np.vstack([basis, v])
        p = v - beta * p
        squared, back = _products(blocks, centre, p)
        alpha = np.sqrt(squared)
        alphas.append(alpha)
        largest = max(alphas + betas)
        if alpha > NO_DEVIATION * largest:
            p, back = p / alpha, back / alpha
        else:
            p, back = np.zeros(size), np.zeros(size)
        b = np.diag(alphas) + np.diag(betas, 1)
        left, values, right = np.linalg.svd(b)
        if len(basis) == size:
            break
        v = _orthogonal(back, basis)
        beta = np.linalg.norm(v)
        if np.all(beta * np.abs(left[-1, :components]) <= TOLERANCE * largest) and len(basis) >= components and beta > TOLERANCE * largest:
            break
        if beta <= TOLERANCE * largest:
            # The rows have no more to give from this start: go on in a new direction.
            v, beta = _orthogonal(rng.standard_normal(size), basis), 0.0
            v /= np.linalg.norm(v)
        else:
            v /= beta
        betas.append(beta)
    return right @ basis, values


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learn from all rows of ``usable_vectors``; None if there are none.

    Variances have divisor n. Directions in which the rows do not vary are not
    components, so there may be fewer than asked for.
    """
    spark = vectors.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0))
                if np.abs(rows).max() > np.iinfo(np.int32).max:
                    raise ValueError("entries of vectors are too large")
                step = max(1, BLOCK_BYTES // (4 * rows.shape[1]))
                for low in range(0, len(rows), step):
                    part = rows[low:low + step]
                    yield pa.record_batch([pa.array([part.astype(np.int32).tobytes()]), pa.array([len(part)]), pa.array([part.sum(0)])],
                                          names=["block", "n", "part"])

    blocks = materialize(vectors.select("vector").mapInArrow(pack, "block binary, n bigint, part array<bigint>"),
                         scratch_path(spark, "vector-blocks"))
    n = blocks.agg(F.sum("n")).first()[0]
    if not n:
        return None
    sums = _summed(blocks)
    centre = sums / n

    def deviations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for block in batch.column(0):
                total += np.square(np.frombuffer(block.as_buffer(), np.int32).reshape(-1, len(centre)) - centre).sum()
        yield pa.record_batch([pa.array([[total]])], names=["part"])

    total = _summed(blocks.select("block").mapInArrow(deviations, "part array<double>"))[0]
    if not total:
        return Whitening(n, sums, np.zeros((0, len(centre))), np.zeros(0), 0.0)
    axes, values = _bidiagonalise(blocks.select("block"), centre, components)
    used = values[:components] > NO_DEVIATION * values[0]
    return Whitening(n, sums, axes[:components][used], values[:components][used] ** 2 / n, total / n)


def _whitened(rows: np.ndarray, model: Whitening) -> np.ndarray:
    return (rows - model.sums / model.n) @ (model.components / np.sqrt(model.variances)[:, None]).T


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(id, deviation, whitened) for every row of ``usable_vectors``.

    ``whitened`` is an array with one value per component. ``deviation`` is the
    squared distance from the mean, times n squared, as an exact whole number; a
    number beyond 64 bits stops the job.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(1))
                apart = model.n * rows - model.sums
                if np.square(apart.astype(float)).sum(1).max() > 2.0 ** 63 * (1 - 1e-9):
                    raise OverflowError("squared deviations exceed 64 bits")
                values = _whitened(rows, model)
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1]
                yield pa.record_batch([batch.column(0), pa.array(np.square(apart).sum(1)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))],
                                      names=["id", "deviation", "whitened"])

    return vectors.mapInArrow(project, f"id {vectors.schema['id'].dataType.simpleString()}, deviation bigint, whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened rows' covariance minus the identity: how far whitening is off."""
    k = len(model.components)

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k + k * k)
        for batch in batches:
            if batch.num_rows:
                rows = _whitened(_matrix(batch.column(0)), model)
                total += np.append(rows.sum(0), rows.T @ rows)
        yield pa.record_batch([pa.array([total])], names=["part"])

    if not k:
        return 0.0
    total = _summed(vectors.select("vector").mapInArrow(gram, "part array<double>")) / model.n
    return float(np.abs(total[k:].reshape(k, k) - np.outer(total[:k], total[:k]) - np.eye(k)).max())
