"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before kept, as written Parquet:
toxic documents go, one document of each group of near copies stays, documents
that contain benchmark items go, personal data is masked, and what is left is
encoded.  A null text is kept like an empty one, and so are all columns; repeated
rows are near copies of each other, of which one stays.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.llm import (benchmark_leaks, near_duplicates, personal_data, tokens,
                           toxicity)
from orderyard.llm.stash import stash
from orderyard.session import read_table


# Bytes of rows that a Python task gets at a time.  Texts differ too much in size
# for a fixed number of rows, and both sides hold several copies of each batch.
BATCH_BYTES = 2 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Let the session hand texts to the Python tasks of ``stage`` in small batches."""
    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, sf_dir)
    return limited


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted on the labels calls toxic.

    Without labels nothing is called toxic.
    """
    model = toxicity.fit(toxicity.sample(docs, read_table(spark, sf_dir, "labels")))
    name = "toxicity"
    while name in docs.columns:
        name += "_"
    return toxicity.score(docs, *model, name).filter(F.col(name) < 0.5).drop(name)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    items = benchmark_leaks.split_items(read_table(spark, sf_dir, "benchmark"))
    return benchmark_leaks.drop_leaks(docs, items)


@in_small_batches
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and count the characters anew."""
    return personal_data.mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return tokens.encode_documents(docs, tokens.tokenizer_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
