"""Load landed lines of the ten-field transaction format into an Avro store.

Lines are validated field by field.  Valid ones become typed rows in Avro files
under the schema given here, one partition per day (``dt``); all others are kept
untouched in a quarantine folder.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.functions.parsing import (INTEGER_TEXT, keep_flagged,
                                         split_fields)
from orderyard.operators import warehouse as wh
from orderyard.sources.jdbc import AVRO_FORMAT

# Fields of a transaction line, in line order, with their stored types.
TXN_FIELDS = [
    ("tran_id", "bigint"), ("date_text", "string"), ("dt", "int"),
    ("ts_sec", "bigint"), ("order_id", "bigint"), ("cust_id", "int"),
    ("prod_id", "int"), ("qty", "float"), ("price", "float"),
    ("amt", "double"),
]
TXN_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in TXN_FIELDS)
AVRO_TYPES = {"bigint": "long", "string": "string", "int": "int",
              "float": "float", "double": "double"}

# What the files hold; the day is in the folder names.  Only price may be null.
TXN_AVRO_SCHEMA = json.dumps({
    "type": "record", "name": "order_transaction", "fields": [
        {"name": name, "type": ["null", AVRO_TYPES[kind]]
         if name == "price" else AVRO_TYPES[kind]}
        for name, kind in TXN_FIELDS if name != "dt"]})

REAL_TEXT = (r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
             r"|^(NaN|-?Infinity)$")


def txn_field(text: Column, kind: str) -> Column:
    """Text to a typed value, NULL when it isn't exactly one of that type."""
    if kind == "string":
        return text
    if kind in ("int", "bigint"):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(kind))
    value = text.try_cast(kind)
    too_large = F.abs(value) == float("inf")
    return F.when(text.rlike(REAL_TEXT)
                  & (~too_large | text.endswith("Infinity")), value)


def with_txn_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the ten typed fields and ``valid`` to transaction lines.

    A line is valid when it has exactly ten pipe-separated fields and each is a
    value of its type.  The price may be empty, which makes it NULL; the date
    text may be anything and stays as it is.  Nothing is trimmed.
    """
    parts = lines.withColumn("_parts", split_fields(F.col(line)))
    typed = parts.select(
        line, F.size("_parts").alias("_n"),
        (F.get("_parts", 8) == "").alias("_no_price"),
        *[txn_field(F.get("_parts", i), kind).alias(name)
          for i, (name, kind) in enumerate(TXN_FIELDS)])
    ok = F.col("_n") == len(TXN_FIELDS)
    for name, _ in TXN_FIELDS:
        filled = F.col(name).isNotNull()
        ok = ok & (filled | F.col("_no_price") if name == "price" else filled)
    return typed.select(line, *[name for name, _ in TXN_FIELDS],
                        F.coalesce(ok, F.lit(False)).alias("valid"))


def load_txn_lines(spark: SparkSession, landing_dir: str, store_dir: str,
                   quarantine_dir: str) -> DataFrame:
    """Load the landed text files; return the store's rows, read back.

    The days that get rows are replaced in the store, others stay.  Invalid
    lines are written to the quarantine folder as they landed.
    """
    lines = spark.read.option("lineSep", "\n").text(landing_dir) \
        .withColumnRenamed("value", "line")
    parsed = with_txn_fields(lines)
    wh.run_concurrently([
        lambda: wh.write_partitioned(
            keep_flagged(parsed.drop("line"), "valid"), store_dir, ["dt"],
            AVRO_FORMAT, avroSchema=TXN_AVRO_SCHEMA),
        lambda: keep_flagged(parsed.select("line", "valid"), "valid",
                             keep_flag=False)
        .write.mode("overwrite").option("lineSep", "\n").text(quarantine_dir)])
    return read_txn_store(spark, store_dir)


def read_txn_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored transactions in line order of their fields."""
    return wh.read_store(spark, store_dir, TXN_SCHEMA, AVRO_FORMAT) \
        .select(*[name for name, _ in TXN_FIELDS])
