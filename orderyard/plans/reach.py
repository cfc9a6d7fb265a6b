"""How many different customers each product reached over the last days.

For every landing day and product one small sketch of its customers is stored.
Sketches merge, so any range of days is answered from them without reading an
order again, and a new day only adds its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderyard.functions.parsing import valid_orders
from orderyard.operators import warehouse as wh
from orderyard.session import configure, new_folder, read_table

# 2^14 registers: at most 16 KB for each sketch, however many customers it has
# seen, and a standard error of 0.8%, so that 5% is over six of them.
SKETCH_SIZE = 14

REACH_SCHEMA = "dt int, productid int, customers binary"


def store_daily_reach(log: DataFrame, store_dir: str) -> str:
    """Store the customer sketches of the landing days in ``log``.

    Only these days' partitions are replaced.  A day also gets one row without
    a product, so that a day on which no line is valid still counts as a day.
    """
    orders = valid_orders(log, keep=["yyyymmdd"])
    sketches = orders.groupBy(F.col("yyyymmdd").alias("dt"), "productid").agg(
        F.hll_sketch_agg("customerid", F.lit(SKETCH_SIZE)).alias("customers"))
    days = log.select(F.col("yyyymmdd").alias("dt")).distinct() \
        .withColumns({"productid": F.lit(None).cast("int"),
                      "customers": F.lit(None).cast("binary")})
    return wh.write_partitioned(sketches.unionByName(days), store_dir, ["dt"])


def reach_over_days(store: DataFrame, days: int = 7) -> DataFrame:
    """Distinct customers of each product over the ``days`` latest landing days
    up to each stored day, estimated from the stored sketches."""
    order = Window.orderBy("dt")
    later = [F.lead("dt", i).over(order) for i in range(days)]
    periods = store.filter("productid is null").select(
        "dt", F.array_compact(F.array(*later)).alias("ends"))
    return store.filter("productid is not null").join(periods, "dt") \
        .select(F.explode("ends").alias("dt"), "productid", "customers") \
        .groupBy("dt", "productid").agg(F.hll_sketch_estimate(
            F.hll_union_agg("customers")).cast("double").alias("customers"))


def order_product_reach(spark: SparkSession, data_dir: str, days: int = 7,
                        store_dir: str | None = None) -> DataFrame:
    """Customers reached by each product in the ``days`` landing days up to each
    day, after adding all landed days to the sketches at ``store_dir``."""
    configure(spark)
    store_dir = store_dir or new_folder(spark, "product_reach")
    store_daily_reach(read_table(spark, data_dir, "order_log"), store_dir)
    return reach_over_days(wh.read_store(spark, store_dir, REACH_SCHEMA), days)
