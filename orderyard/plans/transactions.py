"""Order transaction analytics (the 10-field transaction format).

Keyed aggregates over ``order_txns``: counts per day, sums, means, distinct
products and newest transaction per customer.  All are single-shuffle
aggregations with map-side partial aggregation, so a customer who places a
large share of all orders only adds partial rows per task, never a hot
shuffle partition of raw rows.  Most reports leave out one excluded customer,
``excluded_cust``; pass ``None`` to keep everyone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.session import configure, read_table

EXCLUDED_CUSTOMER = 13


def transactions(spark: SparkSession, data_dir: str,
                 excluded_cust: int | None = None) -> DataFrame:
    """The transaction table, without one customer when asked."""
    df = read_table(spark, data_dir, "order_txns")
    if excluded_cust is not None:
        df = df.where(F.col("cust_id") != F.lit(excluded_cust))
    return df


def txn_count_by_date(spark: SparkSession, data_dir: str,
                      excluded_cust: int | None = EXCLUDED_CUSTOMER
                      ) -> DataFrame:
    """Transactions per day (``dt``)."""
    configure(spark)
    return transactions(spark, data_dir, excluded_cust).groupBy("dt").agg(
        F.count(F.lit(1)).alias("cnt"))


def txn_sales_by_customer(spark: SparkSession, data_dir: str,
                          excluded_cust: int | None = EXCLUDED_CUSTOMER
                          ) -> DataFrame:
    """Total amount (as given, never recomputed) and rows per customer."""
    configure(spark)
    return transactions(spark, data_dir, excluded_cust).groupBy("cust_id") \
        .agg(F.sum("amt").alias("amt"), F.count(F.lit(1)).alias("rows"))


def txn_avg_by_customer(spark: SparkSession, data_dir: str,
                        excluded_cust: int | None = EXCLUDED_CUSTOMER
                        ) -> DataFrame:
    """Sum, count and mean amount per customer in one aggregation."""
    configure(spark)
    agg = transactions(spark, data_dir, excluded_cust).groupBy("cust_id") \
        .agg(F.sum("amt").alias("total"), F.count(F.lit(1)).alias("cnt"))
    return agg.withColumn("mean", F.col("total") / F.col("cnt"))


def distinct_products(txns: DataFrame) -> DataFrame:
    """Ascending distinct product ids per customer.

    Distinct (customer, product) pairs are formed first, so the per-customer
    list is bounded by the number of products, however many orders a
    customer places.
    """
    pairs = txns.select("cust_id", "prod_id").distinct()
    return pairs.groupBy("cust_id").agg(
        F.sort_array(F.collect_list("prod_id")).alias("products"))


def txn_distinct_products_by_customer(
        spark: SparkSession, data_dir: str,
        excluded_cust: int | None = EXCLUDED_CUSTOMER) -> DataFrame:
    """Sorted distinct products bought by each customer."""
    configure(spark)
    return distinct_products(transactions(spark, data_dir, excluded_cust))


def txn_product_path_by_customer(
        spark: SparkSession, data_dir: str,
        excluded_cust: int | None = EXCLUDED_CUSTOMER) -> DataFrame:
    """Distinct products per customer as ``/21/22/23`` (numeric order)."""
    configure(spark)
    lists = distinct_products(transactions(spark, data_dir, excluded_cust))
    return lists.select("cust_id", F.concat(
        F.lit("/"), F.array_join(F.col("products").cast("array<string>"),
                                 "/")).alias("path"))


def txn_customer_lookup(spark: SparkSession, data_dir: str,
                        cust: int = 11) -> DataFrame:
    """Every transaction id and amount of one customer (filter pushed to
    the Parquet scan)."""
    configure(spark)
    return read_table(spark, data_dir, "order_txns") \
        .where(F.col("cust_id") == F.lit(cust)).select("tran_id", "amt")


def txn_count_by_customer_date(
        spark: SparkSession, data_dir: str,
        excluded_cust: int | None = EXCLUDED_CUSTOMER) -> DataFrame:
    """Frequency of each (customer, day) pair."""
    configure(spark)
    return transactions(spark, data_dir, excluded_cust) \
        .groupBy("cust_id", "dt").agg(F.count(F.lit(1)).alias("cnt"))


def txn_total_amount(spark: SparkSession, data_dir: str,
                     excluded_cust: int | None = EXCLUDED_CUSTOMER
                     ) -> DataFrame:
    """Global amount and row count."""
    configure(spark)
    return transactions(spark, data_dir, excluded_cust).agg(
        F.sum("amt").alias("amt"), F.count(F.lit(1)).alias("cnt"))


def txn_latest_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest transaction of each customer (greatest ``ts_sec``, then
    greatest ``tran_id``), picked with ``max_by`` in one aggregation."""
    configure(spark)
    txns = read_table(spark, data_dir, "order_txns")
    latest = txns.groupBy("cust_id").agg(F.max_by(
        F.struct("tran_id", "ts_sec", "order_id", "prod_id", "amt"),
        F.struct("ts_sec", "tran_id")).alias("t"))
    return latest.select("cust_id", "t.tran_id", "t.ts_sec", "t.order_id",
                         "t.prod_id", "t.amt")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above, with the default
# excluded customer 13 and looked-up customer 11.

_KEPT = "(SELECT * FROM order_txns WHERE cust_id <> 13)"

TXN_COUNT_BY_DATE_SQL = f"""
SELECT dt, count(*) AS cnt FROM {_KEPT} GROUP BY dt"""

TXN_SALES_BY_CUSTOMER_SQL = f"""
SELECT cust_id, sum(amt) AS amt, count(*) AS rows FROM {_KEPT}
GROUP BY cust_id"""

TXN_AVG_BY_CUSTOMER_SQL = f"""
SELECT cust_id, sum(amt) AS total, count(*) AS cnt,
       sum(amt) / count(*) AS mean
FROM {_KEPT} GROUP BY cust_id"""

TXN_DISTINCT_PRODUCTS_SQL = f"""
SELECT cust_id, list_sort(list(DISTINCT prod_id)) AS products FROM {_KEPT}
GROUP BY cust_id"""

TXN_PRODUCT_PATH_SQL = f"""
SELECT cust_id,
       '/' || array_to_string(list_sort(list(DISTINCT prod_id)), '/') AS path
FROM {_KEPT} GROUP BY cust_id"""

TXN_CUSTOMER_LOOKUP_SQL = """
SELECT tran_id, amt FROM order_txns WHERE cust_id = 11"""

TXN_COUNT_BY_CUSTOMER_DATE_SQL = f"""
SELECT cust_id, dt, count(*) AS cnt FROM {_KEPT} GROUP BY cust_id, dt"""

TXN_TOTAL_AMOUNT_SQL = f"""
SELECT sum(amt) AS amt, count(*) AS cnt FROM {_KEPT}"""

TXN_LATEST_PER_CUSTOMER_SQL = """
SELECT cust_id, tran_id, ts_sec, order_id, prod_id, amt FROM (
  SELECT *, row_number() OVER (PARTITION BY cust_id
                               ORDER BY ts_sec DESC, tran_id DESC) AS rn
  FROM order_txns) WHERE rn = 1"""
