"""The overnight batch: one landed day through all order stores.

The day's lines are loaded into the hourly store (bad ones into the quarantine),
its hours become one partition of the daily store, and the sales summary of that
day is renewed from there.  All four folders keep what they hold of other days,
and running a day again changes nothing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.operators import warehouse as wh
from orderyard.plans.orders import (PARSED_ORDER_LOG_SQL,
                                    QUARANTINE_SCHEMA, STORE_COLUMNS,
                                    STORE_SCHEMA, SUMMARY_AMT, SUMMARY_SCHEMA,
                                    load_hourly_store, order_log,
                                    product_sales_by_day, products)
from orderyard.session import configure, new_folder


class Stores(NamedTuple):
    """Folders of the order stores, which may be empty or missing at first."""

    hourly: str
    quarantine: str
    daily: str
    summary: str


def replace_days(rows: DataFrame, path: str, schema: str, key: str,
                 days: list[int]) -> None:
    """Make ``rows`` all that the store at ``path`` holds of ``days``."""
    wh.write_partitioned(rows, path, [key])
    filled = {r[0] for r in rows.select(key).distinct().collect()}
    gone = [{key: day} for day in days if day not in filled]
    if gone and wh.holds_rows(rows.sparkSession, path, schema):
        wh.clear_partitions(rows.sparkSession, path, schema, [key], gone)


def run_days(log: DataFrame, prods: DataFrame, stores: Stores) -> None:
    """Take the landing days in ``log`` through all stores.

    Each step reads what the one before has stored, of these days only.
    """
    spark = log.sparkSession
    days = [r[0] for r in log.select("yyyymmdd").distinct().collect()]
    load_hourly_store(log, stores.hourly, stores.quarantine)

    def stored(path: str) -> DataFrame:
        return wh.read_store(spark, path, STORE_SCHEMA) \
            .where(F.col("yyyymmdd").isin(days)).select(*STORE_COLUMNS)
    replace_days(stored(stores.hourly), stores.daily, STORE_SCHEMA, "yyyymmdd", days)
    replace_days(product_sales_by_day(stored(stores.daily), prods), stores.summary,
                 SUMMARY_SCHEMA, "dt", days)


def account(log: DataFrame, stores: Stores) -> DataFrame:
    """For every landing day its landed lines and what each store holds of them."""
    spark = log.sparkSession

    def counted(path: str, schema: str, name: str) -> DataFrame:
        return wh.read_store(spark, path, schema).groupBy(F.col("yyyymmdd").alias("dt")) \
            .agg(F.count("*").alias(name))
    summary = wh.read_store(spark, stores.summary, SUMMARY_SCHEMA).groupBy("dt").agg(
        F.sum("cnt").alias("summary_cnt"), F.sum("amt").cast(SUMMARY_AMT).alias("amt"))
    out = log.groupBy(F.col("yyyymmdd").alias("dt")).agg(F.count("*").alias("landed"))
    for part in (counted(stores.quarantine, QUARANTINE_SCHEMA, "rejected"),
                 counted(stores.hourly, STORE_SCHEMA, "hourly_cnt"),
                 counted(stores.daily, STORE_SCHEMA, "daily_cnt"), summary):
        out = out.join(part, "dt", "left")
    return out.na.fill(0, ["rejected", "hourly_cnt", "daily_cnt", "summary_cnt"])


def order_nightly_run(spark: SparkSession, data_dir: str, run_day: int | None = None,
                      stores: Stores | None = None) -> DataFrame:
    """Run one landing day, the latest by default, and account for every line.

    Without ``stores`` new ones are first filled with all other landing days.
    """
    configure(spark)
    log, prods = order_log(spark, data_dir), products(spark, data_dir)
    if run_day is None:
        run_day = log.agg(F.max("yyyymmdd")).first()[0]
    if stores is None:
        stores = Stores(*[new_folder(spark, f"nightly_{name}") for name in Stores._fields])
        run_days(log.where(F.col("yyyymmdd") != F.lit(run_day)), prods, stores)
    run_days(log.where(F.col("yyyymmdd") == F.lit(run_day)), prods, stores)
    return account(log, stores)


NIGHTLY_ACCOUNT_SQL = PARSED_ORDER_LOG_SQL + """
SELECT yyyymmdd AS dt, count(*) AS landed, count(*) FILTER (NOT valid) AS rejected,
       count(*) FILTER (valid) AS hourly_cnt, count(*) FILTER (valid) AS daily_cnt,
       count(*) FILTER (valid) AS summary_cnt,
       CAST(sum(amt) FILTER (valid) AS DECIMAL(28,5)) AS amt
FROM parsed GROUP BY yyyymmdd"""
