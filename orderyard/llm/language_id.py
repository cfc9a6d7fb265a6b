"""Tell the language of texts with naive Bayes on character n-grams.

Every n-gram of a lower-cased text is hashed to one of a fixed number of
features.  Texts of known language give each language a multinomial
distribution over the features.  A text then gets the language under which its
n-grams are likeliest; the table of log-probabilities goes to every task once,
and a batch of texts is scored with a few array operations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from orderyard.llm.textbytes import RangeHash, chunks
from orderyard.session import read_table

SIZES = (1, 2, 3)

# Hashed features, and the most cells of the table of log-probabilities.  A
# column of over 512 languages gets fewer features for each.
FEATURE_BITS = 16
TABLE_BITS = 25

# Bytes of text whose n-grams are held in memory at a time.
PIECE_BYTES = 256 << 10

UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Known languages, in order, and for each its features' log-probabilities."""

    languages: list[str]
    prior: np.ndarray
    table: np.ndarray


def ngrams(data: np.ndarray, offsets: np.ndarray, bits: int
           ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and feature of every n-gram of a run of texts, one size at a time."""
    texts = [data[a:b].tobytes().decode("utf-8", "replace").lower()
             for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    sums = RangeHash(points)
    for size in SIZES:
        hashed = sums.sliding(size)
        inside = owner[:len(hashed)] == owner[size - 1:]
        yield (owner[:len(hashed)][inside],
               (hashed[inside] >> np.uint64(64 - bits)).astype(np.int64))


def _count(bits: int):
    """Occurrences of every feature in each language; feature -1 counts texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(1 << bits, np.int64))
        texts = defaultdict(int)
        for batch in batches:
            known = pc.dictionary_encode(batch.column("language"))
            names = known.dictionary.to_pylist()
            code = known.indices.to_numpy()
            for low, high, data, offsets in chunks(batch.column("text"), PIECE_BYTES):
                own = code[low:high]
                used, place = np.unique(own, return_inverse=True)
                for i, n in zip(used, np.bincount(place), strict=True):
                    texts[names[i]] += int(n)
                for text, feature in ngrams(data, offsets, bits):
                    found = np.bincount((place[text] << bits) + feature,
                                        minlength=len(used) << bits)
                    for i, row in zip(used, found.reshape(len(used), -1), strict=True):
                        counts[names[i]] += row
        for name, n in texts.items():
            seen = np.flatnonzero(counts[name])
            yield pa.RecordBatch.from_arrays([
                pa.array([name] * (len(seen) + 1), pa.string()),
                pa.array(np.append(-1, seen), pa.int32()),
                pa.array(np.append(n, counts[name][seen]), pa.int64())],
                names=["language", "feature", "n"])
    return count


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of (text, language) that have both.

    Without any such row the model knows no language.
    """
    docs = docs.select("text", "language").filter("text is not null and language is not null")
    kinds = docs.select("language").distinct().count()
    bits = min(FEATURE_BITS, TABLE_BITS - max(kinds - 1, 0).bit_length())
    counted = (docs.mapInArrow(_count(bits), "language string, feature int, n bigint")
               .groupBy("language", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["language"].unique(), key=str.encode)
    row = counted["language"].map({name: i for i, name in enumerate(languages)}).to_numpy(int)
    feature, n = counted["feature"].to_numpy(int), counted["n"].to_numpy(float)
    texts = feature < 0
    prior = np.zeros(len(languages))
    prior[row[texts]] = n[texts]
    table = np.ones((len(languages), 1 << bits))
    table[row[~texts], feature[~texts]] += n[~texts]
    table = np.log(table / table.sum(axis=1, keepdims=True))
    return LanguageModel(languages, np.log(prior / max(prior.sum(), 1)),
                         table.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the columns ``language`` and ``certainty`` to documents with a text.

    The certainty is the probability of that language among the known ones.  A
    text that is null or has no letter is ``und`` with certainty 0, and so is
    every text under a model that knows no language.  Among equally likely
    languages the first by name counts.  All other columns and rows, repeated
    ones too, stay; columns of the two added names are replaced.
    """
    docs = docs.drop("language", "certainty")
    schema = StructType([*docs.schema, StructField("language", StringType()),
                         StructField("certainty", DoubleType())])
    if not model.languages:
        return docs.withColumns({"language": F.lit(UNKNOWN), "certainty": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, prior, table = shared.value
        bits = table.shape[1].bit_length() - 1
        names = pa.array(languages)
        for batch in batches:
            best, certainty = [np.zeros(0, int)], [np.zeros(0)]
            for low, high, data, offsets in chunks(batch.column("text"), PIECE_BYTES):
                total = np.tile(prior[:, None], high - low)
                for text, feature in ngrams(data, offsets, bits):
                    for row, values in zip(total, table, strict=True):
                        row += np.bincount(text, values[feature], high - low)
                best.append(total.argmax(axis=0))
                certainty.append(1 / np.exp(total - total.max(axis=0)).sum(axis=0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, names.take(pa.array(np.concatenate(best))),
                 pa.array(np.concatenate(certainty))], names=schema.names)

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.mapInArrow(scored, schema).withColumns({
        "language": F.when(lettered, F.col("language")).otherwise(UNKNOWN),
        "certainty": F.when(lettered, F.col("certainty")).otherwise(0.0)})


def held_out() -> Column:
    """Documents that no model learns from: one in four, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents' own labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.filter(~held_out()).select("text", F.col("lang").alias("language")))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("certainty").alias("score"))
