"""Toxicity scores from weak supervision.

Many voters read each text: lexicons of words and word beginnings, at several
lengths and thresholds, and patterns of how densely the hits stand. A
generative model of the votes, fitted without labels, estimates how accurate
each voter is and how voters depend on each other (a tree of conditional
dependencies), and gives every text a posterior probability. A linear
classifier over the lexicon entries is trained on those posteriors, so a text
is judged by which entries it holds and not only by who voted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import slices, span_hashes, text_bytes, word_spans
from ridgeline.session import scratch_path
from ridgeline.sources.tables import materialize

#: Texts that lexicons and the classifier are fitted on at most, in expectation; more are thinned by a hash of the text.
MAX_TRAINING_ROWS = 60_000
#: Bytes of the word beginnings that lexicons list; 0 stands for whole words.
BEGINNINGS = (4, 5, 6, 7, 0)
#: A lexicon entry stands in at least so many toxic texts, and this share of all texts that hold it are toxic.
MIN_TEXTS, MIN_PRECISION = 3, 0.9


def _entries(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the words' beginnings of so many bytes, or of shorter words whole; the length is part of the hash."""
    stops = np.minimum(starts + length, ends) if length else ends
    return span_hashes(data, starts, stops) ^ np.uint64(length * 0x9E3779B97F4A7C15 % 2**64)


@dataclass(frozen=True)
class Lexicon:
    """Sorted entry hashes and the kind (index into BEGINNINGS) of each."""

    entries: np.ndarray
    kinds: np.ndarray

    def hits(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, entry, hits) for each pair with hits, and the number of words of each text as a last array."""
        data, offsets = text_bytes(texts)
        starts, ends, first = word_spans(data, offsets)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        pairs = []
        if len(self.entries):
            for length in BEGINNINGS:
                hashes = _entries(data, starts, ends, length)
                place = np.minimum(np.searchsorted(self.entries, hashes), len(self.entries) - 1)
                known = self.entries[place] == hashes
                pairs.append(owner[known] * len(self.entries) + place[known])
        found, counts = np.unique(np.concatenate(pairs or [np.zeros(0, np.int64)]), return_counts=True)
        size = max(len(self.entries), 1)
        return np.stack([found // size, found % size, counts]), np.diff(first)

    def votes(self, hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """A 0/1 vote of every voter on each text: any hit and several hits for each kind, and two on their density."""
        sums = np.zeros((len(n_words), len(BEGINNINGS)))
        if hits.shape[1]:
            np.add.at(sums, (hits[0], self.kinds[hits[1]]), hits[2])
        density = sums.max(1) / np.maximum(n_words, 1)
        return np.column_stack([sums > 0, sums > 1, density > 0.002, density > 0.01]).astype(np.int8)


def _texts_with(rows: DataFrame, among: np.ndarray | None = None) -> DataFrame:
    """(kind, entry, texts): how many texts of ``rows`` hold each entry, for all entries or those in the sorted hashes ``among``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column=0, limit=16 << 20):
            data, offsets = text_bytes(part.column(0))
            starts, ends, first = word_spans(data, offsets)
            owner = np.repeat(np.arange(part.num_rows), np.diff(first))
            for kind, length in enumerate(BEGINNINGS):
                h, o = _entries(data, starts, ends, length), owner
                if among is not None:
                    asked = np.isin(h, among)
                    h, o = h[asked], o[asked]
                order = np.lexsort((o, h))
                h, o = h[order], o[order]
                once = np.ones(len(h), bool)
                once[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
                entries, n = np.unique(h[once], return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(entries), kind, np.int32)), pa.array(entries.view(np.int64)),
                                       pa.array(n.astype(np.int64))], names=["kind", "entry", "texts"])

    return rows.mapInArrow(count, "kind int, entry bigint, texts bigint").groupBy("kind", "entry").agg(F.sum("texts").alias("texts"))


def learn_lexicon(rows: DataFrame) -> Lexicon:
    """Entries that stand almost only in toxic texts, counted over all (text, label) rows given.

    Toxic texts name the entries that are frequent enough; these are then
    counted over all texts, so that every clean text that holds one speaks
    against it. There are at most ``1 / MIN_TEXTS`` times as many entries as
    words in the toxic texts, for each length of word beginnings.
    """
    frequent = _texts_with(rows.where("label = 1")).where(F.col("texts") >= MIN_TEXTS).toArrow()
    entries = frequent.column("entry").to_numpy().view(np.uint64)
    order = np.argsort(entries)
    entries, kinds, n_toxic = entries[order], frequent.column("kind").to_numpy()[order], frequent.column("texts").to_numpy()[order]
    if not len(entries):
        return Lexicon(entries, kinds)
    counted = _texts_with(rows, entries).toArrow()
    n = np.zeros(len(entries), np.int64)
    n[np.searchsorted(entries, counted.column("entry").to_numpy().view(np.uint64))] = counted.column("texts").to_numpy()
    kept = n_toxic >= MIN_PRECISION * n
    return Lexicon(entries[kept], kinds[kept])


@dataclass(frozen=True)
class LabelModel:
    """P(vote | class, vote of the parent voter): table[voter, class, parent's vote]; parent -1 has one column."""

    prior: float
    parents: list[int]
    table: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        logs = np.tile(np.log([1 - self.prior, self.prior]), (len(votes), 1))
        for voter, parent in enumerate(self.parents):
            given = votes[:, parent] if parent >= 0 else np.zeros(len(votes), np.int64)
            p = self.table[voter][:, given].T
            logs += np.log(np.where(votes[:, [voter]] == 1, p, 1 - p))
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))


def fit_label_model(votes: np.ndarray, weights: np.ndarray, rounds: int = 50) -> LabelModel:
    """Expectation-maximisation from distinct vote patterns and how many texts cast each.

    Starting from the share of voters in favour, each round fits the voters'
    accuracies and the tree of strongest dependencies within the classes.
    """
    size = votes.shape[1]
    weights = weights.astype(float)
    belief = np.clip(votes.mean(1) * 1.5, 0.01, 0.99)
    model = LabelModel(0.5, [-1] * size, np.full((size, 2, 2), 0.5))
    for step in range(rounds):
        mass = np.stack([weights * (1 - belief), weights * belief])
        if step % 10 == 0:
            parents = _strongest_tree(votes, mass)
        table = np.empty((size, 2, 2))
        for voter, parent in enumerate(parents):
            for given in (0, 1):
                rows = votes[:, parent] == given if parent >= 0 else np.ones(len(votes), bool)
                table[voter, :, given] = (mass[:, rows] @ votes[rows, voter] + 0.1) / (mass[:, rows].sum(1) + 0.2)
        model = LabelModel(float((mass[1].sum() + 1) / (weights.sum() + 2)), parents, table)
        belief = model.posterior(votes)
    return model


def _strongest_tree(votes: np.ndarray, mass: np.ndarray) -> list[int]:
    """Parent of each voter in the tree of largest conditional mutual information (Chow and Liu)."""
    size = votes.shape[1]
    gain = np.zeros((size, size))
    for i in range(size):
        for j in range(i):
            for own in mass / max(mass.sum(), 1e-9):
                joint = np.array([[own[(votes[:, i] == a) & (votes[:, j] == b)].sum() for b in (0, 1)] for a in (0, 1)]) + 1e-12
                gain[i, j] += (joint * np.log(joint * joint.sum() / np.outer(joint.sum(1), joint.sum(0)))).sum()
            gain[j, i] = gain[i, j]
    parents, linked = [-1] * size, {0}
    while len(linked) < size:
        _, i, j = max((gain[i, j], -i, -j) for i in range(size) if i not in linked for j in linked)
        parents[-i] = -j
        linked.add(-i)
    return parents


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.LargeStringArray) -> np.ndarray:
        hits, _ = self.lexicon.hits(texts)
        return _logistic(_margins(hits, self.weights, self.bias, len(texts)))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _margins(hits: np.ndarray, weights: np.ndarray, bias: float, size: int) -> np.ndarray:
    strength = np.log1p(hits[2])
    return bias + np.bincount(hits[0], weights[hits[1]] * strength, minlength=size)


def fit_linear(hits: np.ndarray, targets: np.ndarray, size: int, steps: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by gradient steps scaled for each weight (Adagrad)."""
    weights, bias, seen, seen_bias = np.zeros(size), 0.0, np.full(size, 1e-8), 1e-8
    strength = np.log1p(hits[2])
    for _ in range(steps if len(targets) else 0):
        error = (_logistic(_margins(hits, weights, bias, len(targets))) - targets) / len(targets)
        gradient = np.bincount(hits[1], error[hits[0]] * strength, minlength=size) + penalty / len(targets) * weights
        seen, seen_bias = seen + gradient**2, seen_bias + error.sum()**2
        weights -= 0.5 * gradient / np.sqrt(seen)
        bias -= 0.5 * error.sum() / np.sqrt(seen_bias)
    return weights, bias


def train_toxicity(docs: DataFrame, label_col: str = "toxic", text_col: str = "text",
                   max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit lexicons on the 0/1 labels, the label model on all votes and the classifier on its posteriors.

    Rows with a null label or text are left out, and equal texts count once.
    The driver receives vote patterns and lexicon hits of at most ``max_rows`` texts.
    """
    rows = (docs.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label"))
            .where("text is not null and label in (0, 1)").withColumn("digest", F.xxhash64("text")))
    share = min(1.0, max_rows / max(rows.count(), 1))
    if share < 1:
        rows = rows.where(F.pmod("digest", F.lit(1 << 20)) < int(share * (1 << 20)))
    # Stored once, since it is read several times and each time would shuffle the texts again.
    rows = materialize(rows.dropDuplicates(["digest"]).select("text", "label"), scratch_path(docs.sparkSession, "toxicity-texts"))
    lexicon = learn_lexicon(rows)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column=0):
            found, n_words = lexicon.hits(part.column(0))
            bounds = np.searchsorted(found[0], np.arange(part.num_rows + 1))
            votes = lexicon.votes(found, n_words)
            yield pa.record_batch([pa.array([bytes(v) for v in votes], pa.binary()),
                                   pa.array([found[1:, a:b].ravel().tolist() for a, b in zip(bounds, bounds[1:])],
                                            pa.list_(pa.int32()))], names=["votes", "hits"])

    texts = rows.mapInArrow(hits, "votes binary, hits array<int>").toArrow()
    voters = 2 * len(BEGINNINGS) + 2
    votes = np.frombuffer(b"".join(texts.column("votes").to_pylist()), np.int8).reshape(-1, voters).astype(np.int64)
    patterns, member, weights = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    label_model = fit_label_model(patterns, weights)
    found = [np.array(h, np.int64).reshape(2, -1) for h in texts.column("hits").to_pylist()]
    triples = np.concatenate([np.vstack([np.full(h.shape[1], i), h]) for i, h in enumerate(found)]
                             or [np.zeros((3, 0), np.int64)], axis=1)
    targets = label_model.posterior(patterns)[member.ravel()] if len(votes) else np.zeros(0)
    return ToxicityModel(lexicon, label_model, *fit_linear(triples, targets, max(len(lexicon.entries), 1)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score): the probability (0 to 1) that a text is toxic.

    Null counts as empty and gets the score of a text without any hit;
    repeated rows are scored each; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.record_batch([part.column(0), pa.array(model.score(part.column(1)))], names=["id", "score"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)
