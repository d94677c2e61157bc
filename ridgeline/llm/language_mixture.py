"""Language identification for texts that may mix languages.

Every language has a distribution over byte n-grams, learnt from labelled
texts. A document is a mixture: expectation-maximisation over its words
estimates the share of each language. Languages are added in order of their
share for as long as the likelihood gains more than a penalty, so a few foreign
words do not make a text multilingual. All documents of a batch run together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import slices, text_bytes, word_spans

#: Labelled texts that a model is fitted on at most, in expectation; more are thinned by a hash of the text.
MAX_TRAINING_ROWS = 50_000
#: N-grams share this many cells.
CELLS = 1 << 16
STEPS = 8

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def gram_cells(data: np.ndarray) -> np.ndarray:
    """The cell of the n-gram of up to four bytes that ends at each byte, cases of A-Z taken together."""
    folded = np.concatenate([np.full(3, 32, np.uint32), _FOLD[data]])
    grams = folded[3:] | folded[2:-1] << np.uint32(8) | folded[1:-2] << np.uint32(16) | folded[:-3] << np.uint32(24)
    return (grams * np.uint32(2654435761)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    """log10 probability of each n-gram cell (rows) in each language (columns)."""

    languages: list[str]
    log_cells: np.ndarray


def train_languages(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
                    max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Count n-grams of labelled texts; rows with a null language or text are left out.

    The driver receives at most ``CELLS`` counts for each language.
    """
    rows = (labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
            .where("lang is not null and text is not null"))
    share = min(1.0, max_rows / max(rows.count(), 1))
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in slices(batches):
            data, offsets = text_bytes(part.column(1))
            cells = gram_cells(data)
            for i, lang in enumerate(part.column(0).to_pylist()):
                own = counts.setdefault(lang, np.zeros(CELLS, np.int64))
                own += np.bincount(cells[offsets[i]:offsets[i + 1]], minlength=CELLS)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                                   pa.array(own[seen], pa.int64())], names=["lang", "cell", "n"])

    summed = rows.mapInArrow(count, "lang string, cell int, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    found = summed.toArrow()
    languages = sorted(found.column("lang").unique().to_pylist())
    counts = np.full((CELLS, len(languages)), 0.05)
    at = {lang: i for i, lang in enumerate(languages)}
    column = np.array([at[x] for x in found.column("lang").to_pylist()], np.int64)
    np.add.at(counts, (found.column("cell").to_numpy().astype(np.int64), column), found.column("n").to_numpy())
    return LanguageModel(languages, np.log(counts / counts.sum(0)) if languages else counts)


def _fit(likelihood: np.ndarray, owner: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation: (shares, log likelihood) of documents whose words may come from the allowed languages.

    ``likelihood`` has a row for each language and a column for each word,
    ``allowed`` (0 or 1) a column for each document; every document owns a word.
    """
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    shares = (allowed / allowed.sum(0)).astype(np.float32)
    for _ in range(STEPS):
        joint = likelihood * shares[:, owner]
        joint /= joint.sum(0)
        shares = np.add.reduceat(joint, first, axis=1) + np.float32(1e-9) * allowed
        shares /= shares.sum(0)
    return shares, np.add.reduceat(np.log((likelihood * shares[:, owner]).sum(0)), first)


def mixtures(texts: pa.LargeStringArray, model: LanguageModel, penalty: float = 3.0) -> np.ndarray:
    """Share of every language in each text, 0 for those not selected; all 0 for a text without words.

    A further language must raise the log likelihood by ``penalty * log(words + 1)``.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    size, result = len(model.languages), np.zeros((len(texts), len(model.languages)))
    n_words = np.diff(first)
    worded = np.flatnonzero(n_words)
    if not size or not len(worded):
        return result
    n_words = n_words[worded]
    owner = np.repeat(np.arange(len(worded)), n_words)
    cells, words = gram_cells(data), np.empty((size, len(starts)))
    sums = np.zeros(len(data) + 1)
    for own, logs in zip(words, model.log_cells.T, strict=True):
        np.cumsum(np.ascontiguousarray(logs)[cells], out=sums[1:])
        np.subtract(sums[ends], sums[starts], out=own)
    # Overlapping n-grams repeat each other's evidence; a floor keeps one odd word from deciding alone.
    likelihood = np.exp(np.maximum((words - words.max(0)) / 4, -12)).astype(np.float32)

    shares, most = _fit(likelihood, owner, np.ones((size, len(worded)), np.float32))
    rank = np.argsort(np.argsort(-shares, 0, kind="stable"), 0)
    chosen = (rank == 0).astype(np.float32)
    fit = np.add.reduceat(np.log((likelihood * chosen[:, owner]).sum(0)), np.flatnonzero(np.diff(owner, prepend=-1)))
    # No set of languages fits better than all of them, so most texts need no second look.
    price = penalty * np.log(n_words + 1)
    growing = np.flatnonzero(most - fit > price)
    for k in range(2, size + 1):
        if not len(growing):
            break
        inside = np.isin(owner, growing)
        more, better = _fit(likelihood[:, inside], np.searchsorted(growing, owner[inside]),
                            (rank[:, growing] < k).astype(np.float32))
        gains = better - fit[growing] > price[growing]
        growing = growing[gains]
        chosen[:, growing], fit[growing] = more[:, gains], better[gains]
    result[worded] = chosen.T
    return result


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, languages): the main language of every text, its share and the shares of all selected.

    Null, empty and letterless texts are ``und`` with score 0; so is everything
    if the model knows no language. Repeated rows are scored each; other columns
    are ignored.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            shares = mixtures(part.column(1), model)
            lettered = part.column(2).to_pylist()
            main = [int(row.argmax()) if ok and row.any() else None for row, ok in zip(shares, lettered, strict=True)]
            yield pa.record_batch([
                part.column(0),
                pa.array([model.languages[m] if m is not None else "und" for m in main], pa.string()),
                pa.array([min(1.0, float(row[m])) if m is not None else 0.0 for row, m in zip(shares, main, strict=True)],
                         pa.float64()),
                pa.array([[(model.languages[i], float(row[i])) for i in np.flatnonzero(row)] if m is not None else []
                          for row, m in zip(shares, main, strict=True)], pa.map_(pa.string(), pa.float64())),
            ], names=["id", "lang_pred", "score", "languages"])

    text = F.col(text_col).cast("string")
    narrow = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                         F.coalesce(text.rlike("\\p{L}"), F.lit(False)).alias("lettered"))
    id_type = narrow.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, lang_pred string, score double, languages map<string,double>"
    return narrow.mapInArrow(identify, columns).withColumnRenamed("id", id_col)
