"""Written intermediate tables.

A table that several later steps read, or that ends a long lineage, is written
as Parquet to the shared folder named by ``spark.checkpoint.dir`` and read
back.  A lost executor then costs one re-read instead of a recomputation.
Whoever owns that folder decides how long the tables stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.session import new_folder


def stash(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` to a new shared folder and return it read back."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def rows_at_once(spark: SparkSession, count: int) -> Iterator[None]:
    """Within this, hand Python tasks few rows at a time: for rows of megabytes."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, count)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def lookup(df: DataFrame, rows_limit: int) -> DataFrame:
    """``df`` marked for sending to every task if it has few enough rows.

    Beyond the limit the join that uses it is an ordinary shuffled one, with
    the same result.
    """
    small = df.limit(rows_limit + 1).count() <= rows_limit
    return F.broadcast(df) if small else df
