"""The corpus pipeline on invented documents with odd rows and extra columns."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.tables import write_tables

DOCUMENTS = ("doc_id bigint, text string, lang string, source string, n_chars int,"
             " toxicity string, score int")


def made_up_rows() -> list[tuple]:
    """Made-up documents of which none is toxic."""
    random.seed(3)
    words = [a + b for a in ("ka", "lomi", "tarn", "ve") for b in ("su", "or", "pilt", "zu")]
    texts = [" ".join(random.choices(words, k=40)) for _ in range(20)]
    texts += [texts[0], texts[1] + " once", texts[2] + " the grey quay of Orrin sank", None, ""]
    rows = [(i, text, "en", None, len(text or ""), "own", 7) for i, text in enumerate(texts)]
    return [*rows, rows[5]]


@pytest.mark.parametrize("labels", [[], [(0, 1, 0), (1, 1, 0), (None, None, None)]])
def test_documents_stay_unless_a_stage_has_a_reason(spark, labels):
    folder = write_tables(spark, {
        "documents": (made_up_rows(), DOCUMENTS),
        "labels": (labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(1, "the grey quay of Orrin sank"), (2, None)],
                      "item_id bigint, text string")})
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = sorted(row.doc_id for row in rows)
    # Two copies and the repeated row go, then the document with a benchmark item.
    assert kept in ([*range(20), 23, 24], [*range(2), *range(3, 20), 23, 24])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


def test_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = spark.range(0, 2000, 1, 1).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("wort "), 1000).alias("text"),
        F.lit(0).alias("n_chars"))
    corpus_pipeline.mask_personal_data(spark, texts, "")
    largest = texts.mapInArrow(sizes, "size bigint").agg(F.max("size")).first()[0]
    assert 0 < largest < 2 * corpus_pipeline.BATCH_BYTES


def test_no_documents(spark):
    folder = write_tables(spark, {
        "documents": ([], DOCUMENTS), "labels": ([], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([], "item_id bigint, text string")})
    assert corpus_pipeline.run(spark, folder).collect() == []
