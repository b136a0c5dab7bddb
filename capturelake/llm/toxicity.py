"""Toxicity classifier: FTRL-proximal logistic regression over hashed words, word pairs and skip-pairs.

A document's features are the distinct hashes of its words, of neighbouring words and of words
one apart.  The FTRL-proximal update keeps a learning rate per coordinate and an L1 penalty, so
all but a few features end at exactly zero and the model is a short sorted list that every task
can hold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from capturelake.llm.texts import Words, free_name, lists, map_texts, mix, release_memory
from capturelake.sources.tables import read_table

#: Words are runs of letters, digits and bytes beyond ASCII.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())

#: At most about this many labelled documents are used to fit the model; beyond it, a sample by hash is taken.
TRAINING_DOCUMENTS = 10_000
#: And about this many characters of their texts, so that long documents don't fill the task that fits it.
TRAINING_CHARS = 40_000_000


@dataclass(frozen=True)
class Training:
    """Settings of the FTRL-proximal update."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 12.0
    l2: float = 1.0
    epochs: int = 6


@dataclass(frozen=True)
class Model:
    """Non-zero weights by feature hash, in ascending order of the hash."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        likely = np.zeros(1 << 16, bool)
        likely[(self.features & 0xFFFF).astype(np.int64)] = True
        total = np.full(len(texts), self.bias)
        for row, words, bounds in Words(SEPARATORS, fold_case=True).slices(texts):
            for values, at in _features(words):
                maybe = np.flatnonzero(likely[(values & np.uint64(0xFFFF)).astype(np.int64)])
                place = np.searchsorted(self.features, values[maybe])
                place[place == len(self.features)] = 0
                known = self.features[place] == values[maybe] if len(self.features) else np.zeros(0, bool)
                start = maybe[known]
                text = np.searchsorted(bounds, start, "right") - 1
                whole = start + at < bounds[text + 1]
                pairs = np.unique(text[whole] * len(self.features) + place[known][whole])
                np.add.at(total, row + pairs // max(1, len(self.features)), self.weights[pairs % max(1, len(self.features))])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _features(words: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Feature hashes by the word they start at, with the distance to their last word."""
    second = words * np.uint64(0x9E3779B97F4A7C15)
    return [(words, 0), (mix(words[:-1] ^ second[1:]), 1), (mix((words[:-2] + np.uint64(1)) ^ second[2:]), 2)]


def _feature_lists() -> Callable[[pa.Array], pa.Array]:
    hasher = Words(SEPARATORS, fold_case=True)

    def function(texts: pa.Array) -> pa.Array:
        found, sizes = [], []
        for _, words, bounds in hasher.slices(texts):
            for a, b in zip(bounds[:-1], bounds[1:]):
                found.append(np.unique(np.concatenate([v for v, _ in _features(words[a:b])])).view(np.int64))
                sizes.append(len(found[-1]))
        return lists(np.concatenate(found) if found else np.zeros(0, np.int64), np.cumsum([0, *sizes]))
    return function


def fit(features: list[np.ndarray], labels: np.ndarray, training: Training = Training()) -> Model:
    """Fit the weights on documents given as arrays of distinct feature hashes."""
    if not len(labels):
        return Model(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    names, place, count = np.unique(np.concatenate(features), return_inverse=True, return_counts=True)
    documents = np.split(place, np.cumsum([len(x) for x in features])[:-1])
    documents = [np.append(x[count[x] > 1], len(names)) for x in documents]  # one document's own features cannot generalise
    z, n = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    penalty = np.full(len(names) + 1, training.l1)
    penalty[-1] = 0  # the bias

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((training.beta + np.sqrt(n[at])) / training.alpha + training.l2)

    for _ in range(training.epochs):
        for at, label in zip(documents, labels):
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / training.alpha * w
            n[at] += error * error
    final = weights(np.arange(len(names) + 1))
    used = np.flatnonzero(final[:-1])
    return Model(names[used], final[used], float(final[-1]))


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS,
          most_chars: int = TRAINING_CHARS, training: Training = Training()) -> Model:
    """Fit a model on ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    Rows without id or label are left out, and of several labels of one id the highest counts.
    With more than ``most`` labelled documents or ``most_chars`` characters in them, those with the
    lowest hash of their id are used,
    which bounds the one task that runs the sequential update.  Without labels every score is 0.5.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    size = documents.join(F.broadcast(known), "doc_id").agg(F.sum(F.length("text"))).first()[0] or 0
    share = min(most / max(most, known.count()), most_chars / max(most_chars, size))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    features = map_texts(rows, "text", "features", ArrayType(LongType()), _feature_lists, keep=["doc_id", "toxic"])

    def run(batches):
        found, marks = [], []
        for batch in batches:
            column = batch.column(1)
            found += np.split(column.values.to_numpy().view(np.uint64)[column.offsets[0].as_py():], np.diff(column.offsets)[:-1].cumsum()) if len(column) else []
            marks.append(batch.column(0).to_numpy())
        model = fit(found, np.concatenate(marks) if marks else np.zeros(0), training)
        found = marks = batch = column = None
        release_memory()
        yield pa.RecordBatch.from_arrays([pa.array([model.features.view(np.int64)]), pa.array([model.weights]), pa.array([model.bias])], ["features", "weights", "bias"])

    row = (features.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", F.size("features")).select("toxic", "features")
           .mapInArrow(run, "features array<bigint>, weights array<double>, bias double").first())
    if row is None:
        return fit([], np.zeros(0), training)
    return Model(np.array(row["features"], np.int64).view(np.uint64), np.array(row["weights"], float), row["bias"])


def score(documents: DataFrame, model: Model, name: str = "toxicity", keep: list[str] | None = None) -> DataFrame:
    """Add the probability that each ``text`` is toxic; an empty or null text gets the score of no evidence."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(documents, "text", name, DoubleType(), lambda: lambda texts: pa.array(shared.value.scores(texts)), keep)


def held_out(doc_id: Column) -> Column:
    """Marks a fifth of all ids, which no model here learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model fitted on the labelled documents that are not held out."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = train(documents, labels.where(~held_out(F.col("doc_id"))))
    return score(documents, model, "score", keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with their columns."""
    name = free_name(documents, "toxicity")
    return score(documents, model, name).where(F.col(name) < limit).drop(name)
