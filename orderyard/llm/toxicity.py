"""Score texts for toxicity with a linear classifier on character n-grams.

A text is the set of its n-grams, lower-cased and hashed to a fixed number of
features.  Labelled texts give every feature a naive Bayes log-count ratio: how
much more often toxic texts have it than others.  Every feature that sets the
classes apart by more than chance is scaled by its ratio, and a logistic
regression is fitted on these features.  Scoring a text adds up the weights of
the features it has, wherever they are in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from orderyard.llm.stash import stash
from orderyard.llm.textbytes import RangeHash, chunks
from orderyard.session import read_table

SIZES = (4, 5, 6)
FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS

# The most labelled texts that the model is fitted on.
FIT_ROWS = 10_000

# Standard errors by which the shares of both classes must differ in a feature.
# Chance alone does that for about 60 of a million features.
APART = 4

# Strength of the pull of the weights to zero, and steps of the fit.
DECAY = 1e-2
STEPS = 400

# Bytes of text whose n-grams are held in memory at a time.
PIECE_BYTES = 256 << 10


class Features:
    """Finds the distinct features of one text after another."""

    def __init__(self):
        self.place = np.zeros(FEATURES, np.int32)

    def of(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """The features of each text of a run, in no order."""
        texts = [data[a:b].tobytes().decode("utf-8", "replace").lower()
                 for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
        sums = RangeHash(points)
        hashed = [(sums.sliding(size) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
                  for size in SIZES]
        begin = 0
        for text in texts:
            end = begin + len(text)
            found = np.concatenate([h[begin:max(end - size + 1, begin)]
                                    for h, size in zip(hashed, SIZES, strict=True)])
            # The last of equal features finds its own number.
            numbers = np.arange(len(found), dtype=np.int32)
            self.place[found] = numbers
            yield found[self.place[found] == numbers]
            begin = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label that have each feature."""
    features, counts = Features(), np.zeros((2, FEATURES), np.int32)
    for batch in batches:
        label = batch.column("label").to_numpy()
        for low, high, data, offsets in chunks(batch.column("text"), PIECE_BYTES):
            for i, own in zip(label[low:high], features.of(data, offsets), strict=True):
                counts[i, own] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen, pa.int64()), *(pa.array(c[seen], pa.int64()) for c in counts)],
        names=["feature", "clean", "toxic"])


def _labelled(used: np.ndarray):
    """The used features of every labelled text, by their place among these."""
    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, place = Features(), np.full(FEATURES, -1, np.int32)
        place[used] = np.arange(len(used))
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column("text"), PIECE_BYTES):
                found = [place[own] for own in features.of(data, offsets)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("label").slice(low, high - low),
                    pa.array([own[own >= 0].tobytes() for own in found], pa.binary())],
                    names=["label", "features"])
    return labelled


class Rows:
    """Texts as lists of features that all have the value of their feature."""

    def __init__(self, features: list[np.ndarray], size: int):
        self.features, self.size = np.concatenate(features), size
        self.text = np.repeat(np.arange(len(features)), [len(own) for own in features])
        self.count = len(features)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of each text's features."""
        return np.bincount(self.text, weights[self.features], self.count)

    def back(self, values: np.ndarray) -> np.ndarray:
        """For each feature the sum of the values of the texts that have it."""
        return np.bincount(self.features, values[self.text], self.size)


def logistic_fit(rows: Rows, scale: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, by accelerated descent.

    Every feature counts with its scale.
    """
    def forward(w: np.ndarray) -> np.ndarray:
        return rows.times(w[:-1] * scale) + w[-1]

    def backward(values: np.ndarray) -> np.ndarray:
        return np.append(rows.back(values) * scale, values.sum())

    probe = np.append(np.abs(scale), 1.0)
    for _ in range(20):  # the largest curvature sets the step
        probe = backward(forward(probe))
        top = np.linalg.norm(probe)
        probe /= top
    step = 1 / (top / 4 / len(y) + DECAY)
    decay = np.append(np.full(len(scale), DECAY), 0)
    weights = ahead = np.zeros(len(scale) + 1)
    for k in range(STEPS):
        error = 1 / (1 + np.exp(-forward(ahead).clip(-700, 700))) - y
        new = ahead - step * (backward(error) / len(y) + decay * ahead)
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights[:-1], float(weights[-1])


def fit(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Weights of all features, and the intercept, from (text, label 0 or 1).

    What the model uses of every row meets on the driver: ``sample`` bounds
    the rows.  Rows without text or label are passed over.  Without labelled texts
    of both classes every weight is 0, and the only label there is is always
    predicted; without any label no text is called toxic.
    """
    labelled = stash(labelled.filter("text is not null and label in (0, 1)")
                     .select("text", F.col("label").cast("int").alias("label"))
                     .repartition(16), "labelled")
    total = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    clean, toxic = total.get(0, 0), total.get(1, 0)
    if not toxic or not clean:
        return np.zeros(FEATURES), float(np.log((toxic + 0.5) / (clean + 1)))
    share = (F.col("clean") + F.col("toxic")) / (clean + toxic)
    apart = F.abs(F.col("toxic") / toxic - F.col("clean") / clean)
    chance = F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    used = (labelled.mapInArrow(_count, "feature bigint, clean bigint, toxic bigint")
            .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .filter(apart > APART * chance).toPandas().sort_values("feature"))
    ratios = np.log((used["toxic"] + 1) / (toxic + 2)
                    / ((used["clean"] + 1) / (clean + 2))).to_numpy()
    used = used["feature"].to_numpy()
    rows = labelled.mapInArrow(_labelled(used), "label int, features binary").collect()
    texts = Rows([np.frombuffer(row.features, np.int32) for row in rows], len(used))
    fitted, intercept = logistic_fit(texts, ratios, np.array([row.label for row in rows], float))
    weights = np.zeros(FEATURES)
    weights[used] = fitted * ratios
    return weights, intercept


def score(docs: DataFrame, weights: np.ndarray, intercept: float, name: str = "score"
          ) -> DataFrame:
    """Add the score of every text, between 0 and 1, as column ``name``.

    A null or empty text has no features and gets the score of the intercept.
    A column of that name in the input is replaced.
    """
    docs = docs.drop(name)
    schema = StructType([*docs.schema, StructField(name, DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, table = Features(), shared.value
        for batch in batches:
            total = [intercept + float(table[own].sum(dtype=np.float64))
                     for _, _, data, offsets in chunks(batch.column("text"), PIECE_BYTES)
                     for own in features.of(data, offsets)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -700, 700))))],
                names=schema.names)
    return docs.mapInArrow(scored, schema)


def held_out() -> Column:
    """Documents that no model learns from: one in five, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def sample(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """Texts and toxicity labels of documents that may be learnt from.

    At most ``rows`` are chosen, by a hash of the text, and copies of a text
    count once.  The choice is made on hashes, so that only chosen texts move.
    """
    docs = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
            .filter("text is not null"))
    labels = (labels.select("doc_id", F.col("toxic").alias("label"))
              .filter(~held_out()).filter("label in (0, 1)"))
    keys = stash(docs.select("doc_id", "text_key").join(labels, "doc_id")
                 .groupBy("text_key", "label").agg(F.min("doc_id").alias("doc_id")),
                 "labelled-keys")
    # Twice the share that is needed, so that few rows meet in the final sort.
    share = 2 * rows / max(keys.count(), 1)
    chosen = (keys.filter(F.col("text_key") / 2.0 ** 64 + 0.5 <= share)
              .orderBy("text_key", "label").limit(rows))
    return (docs.join(F.broadcast(chosen), ["doc_id", "text_key"])
            .dropDuplicates(["text_key", "label"]).select("text", "label"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model fitted on the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(sample(docs, read_table(spark, data_dir, "labels")))
    return score(docs, *model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
