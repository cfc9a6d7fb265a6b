"""How customers come back and what they are worth, from order transactions.

A transaction id that comes again is the same row again and counts once.  Rows
are reduced to one per customer and day, or customer and order, before anything
is gathered by customer, so a very frequent customer is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderyard.operators.warehouse import written
from orderyard.plans.transactions import transactions
from orderyard.session import configure

SCORES = {"recency": "last_dt", "frequency": "orders", "money": "amt"}


def retention(txns: DataFrame) -> DataFrame:
    """Customers who order on ``dt``, by the day ``first_dt`` of their first order.

    ``share`` is their part of all customers who started on that day and ``amt``
    what they spent.  Days on which none of them came back have no row.
    """
    days = txns.select("tran_id", "cust_id", "dt", "amt").distinct() \
        .groupBy("cust_id", "dt").agg(F.sum("amt").alias("amt"))
    first = days.groupBy("cust_id").agg(F.min("dt").alias("first_dt"))
    back = days.join(first, "cust_id").groupBy("first_dt", "dt").agg(
        F.count("*").alias("customers"), F.sum("amt").alias("amt"))
    # Everyone who started on a day has an order on it.
    started = Window.partitionBy("first_dt")
    size = F.max(F.when(F.col("dt") == F.col("first_dt"), F.col("customers"))).over(started)
    return back.select("first_dt", "dt", "customers",
                       (F.col("customers") / size).alias("share"), "amt")


def txn_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning customers and their spending by day of first order."""
    configure(spark)
    return retention(transactions(spark, data_dir))


def cut_values(values: DataFrame, parts: int) -> dict[str, list[float]]:
    """Where to cut each measure of ``values (measure, value)`` into ``parts``.

    Cut k is the smallest value that, with all smaller ones, covers k/parts of
    the measure's rows; just the values above it have that many rows below.
    Values are counted first and then sorted over many tasks, each of which adds
    up its own range, so no task holds a whole measure.
    """
    counted = values.groupBy("measure", "value").agg(F.count("*").alias("n"))
    ranged = written(counted.repartitionByRange("measure", "value")
                     .withColumn("part", F.spark_partition_id()), "value_counts")
    ordered = Window.partitionBy("measure").orderBy("part")
    before = ranged.groupBy("measure", "part").agg(F.sum("n").alias("held")).select(
        "measure", "part", F.sum("held").over(Window.partitionBy("measure")).alias("total"),
        (F.sum("held").over(ordered) - F.col("held")).alias("before"))
    inside = Window.partitionBy("measure", "part").orderBy("value")
    reached = ranged.withColumn("inside", F.sum("n").over(inside)) \
        .join(before, ["measure", "part"]) \
        .withColumn("covered", (F.col("before") + F.col("inside")) * parts)
    cuts = reached.groupBy("measure").agg(*[
        F.min(F.when(F.col("covered") >= F.col("total") * k, F.col("value"))).alias(f"cut{k}")
        for k in range(1, parts)]).collect()
    return {row[0]: list(row[1:]) for row in cuts}


def segments(txns: DataFrame, parts: int = 5) -> DataFrame:
    """Last day, orders and spending of every customer, each with a score.

    A score is 1 plus the whole part of ``parts`` times the share of customers
    with a smaller value.  Equal values score alike, and greater never lower.
    """
    orders = txns.select("tran_id", "cust_id", "order_id", "dt", "amt").distinct() \
        .groupBy("cust_id", "order_id").agg(F.max("dt").alias("dt"), F.sum("amt").alias("amt"))
    customers = written(orders.groupBy("cust_id").agg(
        F.max("dt").alias("last_dt"), F.count("*").alias("orders"),
        F.round(F.sum("amt"), 2).alias("amt")), "customer_values")
    cuts = cut_values(customers.select(F.inline(F.array(*[
        F.struct(F.lit(measure).alias("measure"), F.col(measure).cast("double").alias("value"))
        for measure in SCORES.values()]))), parts)

    def score(measure: str):
        return sum((F.when(F.col(measure) > cut, 1).otherwise(0)
                    for cut in cuts.get(measure, [])), F.lit(1))
    return customers.select("*", *[score(measure).alias(name)
                                   for name, measure in SCORES.items()])


def txn_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 by recency, frequency and money."""
    configure(spark)
    return segments(transactions(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.

CUSTOMER_RETENTION_SQL = """
WITH t AS (SELECT DISTINCT * FROM order_txns),
f AS (SELECT cust_id, min(dt) AS first_dt FROM t GROUP BY cust_id),
n AS (SELECT first_dt, count(*) AS n FROM f GROUP BY first_dt)
SELECT first_dt, dt, count(DISTINCT cust_id) AS customers,
       count(DISTINCT cust_id) / any_value(n) AS share, sum(amt) AS amt
FROM t JOIN f USING (cust_id) JOIN n USING (first_dt) GROUP BY first_dt, dt"""

CUSTOMER_SEGMENTS_SQL = """
WITH c AS (SELECT cust_id, max(dt) AS last_dt, count(DISTINCT order_id) AS orders,
                  round(sum(amt), 2) AS amt
           FROM (SELECT DISTINCT * FROM order_txns) GROUP BY cust_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_dt) - 1) // count(*) OVER () AS recency,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency,
       1 + 5 * (rank() OVER (ORDER BY amt) - 1) // count(*) OVER () AS money
FROM c"""
