"""Partitioned stores: loads, dynamic overwrites, compaction and metadata.

These are the generic steps of a partitioned warehouse, written against any
DataFrame and any folder.  Writes go through Spark's file sources; a store can
also be registered in the session catalog as an external table, so that
partitions can be added, dropped and moved by path with SQL.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.session import new_folder


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str],
                      fmt: str = "parquet", mode: str = "overwrite",
                      **options) -> str:
    """Write ``df`` partitioned by ``keys``; overwrite replaces only the
    partitions that receive rows (dynamic partition overwrite).

    Rows are rebalanced on the partition keys first so that each partition is
    written by few tasks into few large files; AQE splits a partition that is
    much larger than the others across several tasks instead of one.
    """
    keys = list(keys)
    balanced = df.hint("rebalance", *keys) if keys else df
    writer = (balanced.write.mode(mode).format(fmt)
              .option("partitionOverwriteMode", "dynamic"))
    for key, value in options.items():
        writer = writer.option(key, value)
    if keys:
        writer = writer.partitionBy(*keys)
    writer.save(path)
    return path


def write_many_partitions(df: DataFrame, path: str, keys: Sequence[str],
                          rows_per_file: int = 2_000_000) -> str:
    """Like :func:`write_partitioned`, for many partitions of few rows each.

    Opening files costs more than their rows there, so the partitions are spread
    over all shuffle partitions and not merged by size.  A partition with more
    than ``rows_per_file`` rows is dealt to several files.  ``df`` is read twice
    and should be a stored table; its keys hold no NULLs.
    """
    keys = list(keys)
    files = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / F.lit(rows_per_file)).alias("_files"))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.join(files, keys).withColumn(
        "_file", F.pmod(F.xxhash64(*df.columns), "_files"))
    (spread.repartition(tasks, *keys, "_file").select(*df.columns)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to a new shared folder and read back, so that later steps
    start from the files and not from the plan that made them."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(jobs: Sequence[Callable[[], object]]) -> list:
    """Run independent Spark actions as concurrent jobs and wait for all.

    Each action is submitted from its own driver thread, so the scheduler can
    run their stages side by side; the first failure is raised.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]


def holds_rows(spark: SparkSession, path: str, schema: str,
               fmt: str = "parquet") -> bool:
    """Whether a store folder already holds rows (a missing folder holds
    none).  At most one row is read."""
    try:
        return not spark.read.format(fmt).schema(schema).load(path).isEmpty()
    except AnalysisException:
        return False


def read_store(spark: SparkSession, path: str, schema: str,
               fmt: str = "parquet", **options) -> DataFrame:
    """Read a partitioned store back under its declared schema."""
    reader = spark.read.format(fmt).schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def compact_into(df: DataFrame, path: str, keys: Sequence[str],
                 max_files: int, fmt: str = "parquet") -> str:
    """Write ``df`` so that every partition has at most ``max_files`` files.

    Rows are hash-partitioned on the partition keys plus a bucket number in
    ``[0, max_files)``; each (partition, bucket) lands in exactly one task, so
    a partition is written by at most ``max_files`` tasks, one file each.
    """
    keys = list(keys)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]),
                    F.lit(max_files))
    spread = df.withColumn("_bucket", bucket).repartition(*keys, "_bucket")
    (spread.drop("_bucket").write.mode("overwrite").format(fmt)
     .partitionBy(*keys).save(path))
    return path


def partition_file_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, data files and bytes per partition of a file-based DataFrame.

    Uses the hidden ``_metadata`` column: rows are counted per file first,
    then files are summed per partition, so no data column is read.
    """
    keys = list(keys)
    per_file = df.select(*keys, F.col("_metadata.file_path").alias("f"),
                         F.col("_metadata.file_size").alias("s")) \
        .groupBy(*keys, "f").agg(F.count(F.lit(1)).alias("rows"),
                                 F.max("s").alias("bytes"))
    return per_file.groupBy(*keys).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )


def compact_partitions(spark: SparkSession, table: str, keys: Sequence[str],
                       max_files: int, out_dir: str) -> list[dict]:
    """Rewrite the partitions of a catalog table that hold more than
    ``max_files`` data files, then point each at its rewritten folder.

    File counts come from file metadata only.  The crowded partitions are
    selected with a semi join on the partition keys, which dynamic partition
    pruning turns into a scan of just those partitions; all of them are
    rewritten in one job.  Returns the partitions that were moved.
    """
    keys = list(keys)
    current = spark.table(table)
    crowded = partition_file_stats(current, keys) \
        .where(F.col("files") > F.lit(max_files)).select(*keys)
    moved = partition_values(crowded, keys)
    if not moved:
        return []
    rows = current.join(F.broadcast(spark.createDataFrame(
        [tuple(v[k] for k in keys) for v in moved],
        crowded.schema)), keys, "left_semi")
    compact_into(rows, out_dir, keys, max_files)
    for values in moved:
        relocate_partition(spark, table, values,
                           partition_folder(out_dir, values))
    spark.catalog.refreshTable(table)
    return moved


def clear_partitions(spark: SparkSession, path: str, schema: str,
                     keys: Sequence[str], partitions: Sequence[dict],
                     fmt: str = "parquet") -> None:
    """Empty the named partitions of a path-based store.

    Uses Spark's static partition overwrite (``INSERT OVERWRITE ...
    PARTITION (k=v)`` with no rows) through a temporary external table over
    the store; other partitions are untouched and the table entry is dropped
    afterwards without touching files.
    """
    if not partitions:
        return
    keys = list(keys)
    table = unique_table_name("store")
    spark.sql(f"CREATE TABLE {table} ({schema}) USING {fmt}"
              f" PARTITIONED BY ({', '.join(keys)}) LOCATION {sql_string(path)}")
    try:
        data_cols = [f for f in spark.table(table).schema.fields
                     if f.name not in keys]
        empty = unique_table_name("no_rows")
        spark.createDataFrame([], ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)) \
            .createOrReplaceTempView(empty)
        cols = ", ".join(f"`{f.name}`" for f in data_cols)
        for values in partitions:
            spark.sql(f"INSERT OVERWRITE TABLE {table}"
                      f" PARTITION ({partition_spec(values)})"
                      f" SELECT {cols} FROM {empty}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def unique_table_name(prefix: str) -> str:
    """A catalog table name not used before in this session."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def partition_spec(values: dict) -> str:
    """SQL partition spec text such as ``yyyymmdd=20240301, hour=4``.

    Values are integers or strings; strings are quoted with SQL escaping.
    """
    parts = []
    for key, value in values.items():
        if isinstance(value, (int,)) and not isinstance(value, bool):
            parts.append(f"`{key}`={int(value)}")
        else:
            text = str(value).replace("\\", "\\\\").replace("'", "\\'")
            parts.append(f"`{key}`='{text}'")
    return ", ".join(parts)


def sql_string(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_partitions(spark: SparkSession, table: str,
                        locations: Sequence[tuple[dict, str]],
                        batch: int = 200) -> None:
    """Drop-if-present then add each partition at its own location.

    Statements carry up to ``batch`` partitions each, so registering many
    partitions costs few catalog calls.  Running it twice gives the same
    partitions.
    """
    for start in range(0, len(locations), batch):
        chunk = locations[start:start + batch]
        drops = ", ".join(f"PARTITION ({partition_spec(v)})" for v, _ in chunk)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {drops}")
        adds = " ".join(f"PARTITION ({partition_spec(v)}) "
                        f"LOCATION {sql_string(p)}" for v, p in chunk)
        spark.sql(f"ALTER TABLE {table} ADD {adds}")


def relocate_partition(spark: SparkSession, table: str, values: dict,
                       location: str) -> None:
    """Point one partition at another folder; no data is copied."""
    spark.sql(f"ALTER TABLE {table} PARTITION ({partition_spec(values)}) "
              f"SET LOCATION {sql_string(location)}")


def partition_values(df: DataFrame, keys: Sequence[str]) -> list[dict]:
    """Distinct partition key values of ``df``, one dict per partition.

    Only the partition keys reach the driver: one small row per partition.
    """
    rows = df.select(*keys).distinct().orderBy(*keys).collect()
    return [row.asDict() for row in rows]


# Characters Spark escapes as %XX in partition folder names.
PATH_ESCAPED = set(chr(c) for c in range(0x01, 0x20)) | set('"#%\'*/:=?\\\x7f{[]^')


def escape_path_value(value) -> str:
    """A partition value as Spark writes it into a ``k=v`` folder name."""
    text = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
    return "".join(f"%{ord(ch):02X}" if ch in PATH_ESCAPED else ch
                   for ch in text)


def partition_folder(root: str, values: dict) -> str:
    """The ``k=v/k=v`` folder of one partition under ``root``."""
    return root.rstrip("/") + "/" + "/".join(
        f"{k}={escape_path_value(v)}" for k, v in values.items())
