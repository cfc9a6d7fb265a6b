"""Flag orders far above what their customer has spent per order until then.

The stream keeps, for each customer, the number of orders so far and their
total.  Amounts are decimals, so sums and comparisons are exact however the
input is cut into batches.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderyard.functions.parsing import valid_orders
from orderyard.session import configure
from orderyard.streaming.orders import per_batch_sink, read_batches, run_to_end

LANDED_FILES_SCHEMA = "value string, yyyymmdd int, hour int, file_name string"
POSITION = ["yyyymmdd", "hour", "file_name", "line_no"]
AMT_UNITS = 100_000  # whole units in which means are worked out

FLAGGED_SCHEMA = ("file_name string, line_no int, customerid int,"
                  " amt decimal(18,5), earlier bigint, mean_amt double")
TOTALS_SCHEMA = "customerid int, cnt bigint, total decimal(28,5)"
# Every so many batches the totals of all customers are written, otherwise only
# what the batch adds to them.
BATCHES_PER_SNAPSHOT = 10


def landed_order_stream(spark: SparkSession, landing_dir: str,
                        files_per_batch: int) -> DataFrame:
    """Stream of valid orders with the place of their line.

    Files are read whole, as they roll after a fixed number of lines, because
    only a whole file tells the number of each line.
    """
    files = spark.readStream.schema(LANDED_FILES_SCHEMA) \
        .option("maxFilesPerTrigger", files_per_batch) \
        .text(landing_dir, wholetext=True)
    lines = files.select(*POSITION[:3], F.posexplode(
        F.split("value", "\n")).alias("line_no", "line")) \
        .withColumn("line_no", F.col("line_no") + 1)
    return valid_orders(lines, keep=POSITION)


def add_totals(totals: DataFrame) -> DataFrame:
    """One row per customer from several."""
    return totals.groupBy("customerid").agg(
        F.sum("cnt").alias("cnt"), F.sum("total").cast("decimal(28,5)").alias("total"))


def totals_before(spark: SparkSession, totals_dir: str, batch_id: int) -> DataFrame:
    """Orders and their total per customer in all batches before ``batch_id``."""
    if batch_id == 0:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    snapshot = (batch_id - 1) // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT
    return add_totals(spark.read.schema(TOTALS_SCHEMA).parquet(
        *[f"{totals_dir}/batch_id={n}" for n in range(snapshot, batch_id)]))


def flag_orders(orders: DataFrame, before: DataFrame, factor: float,
                min_earlier: int) -> DataFrame:
    """Orders greater than ``factor`` times the mean of their customer's earlier
    ones, which are those ``before`` counts and those placed earlier in ``orders``."""
    earlier = Window.partitionBy("customerid").orderBy(*POSITION) \
        .rowsBetween(Window.unboundedPreceding, -1)
    known = orders.select(
        *POSITION[2:], "customerid", "amt", F.count("amt").over(earlier).alias("_cnt"),
        F.sum("amt").over(earlier).alias("_total")).join(before, "customerid", "left")
    zero = F.lit(0)
    judged = known.select(
        *POSITION[2:], "customerid", "amt",
        (F.col("_cnt") + F.coalesce("cnt", zero)).alias("earlier"),
        (F.coalesce("_total", zero) + F.coalesce("total", zero))
        .cast("decimal(28,5)").alias("total"))
    return judged.where(
        (F.col("earlier") >= min_earlier)
        & (F.col("amt") * F.col("earlier").cast("decimal(12,0)")
           > F.col("total") * F.lit(Decimal(str(factor))))) \
        .withColumn("mean_amt", (F.col("total") * AMT_UNITS).cast("double")
                    / F.col("earlier") / AMT_UNITS) \
        .drop("total")


def stream_unusual_orders(spark: SparkSession, landing_dir: str, out_dir: str,
                          checkpoint_dir: str, factor: float = 5,
                          min_earlier: int = 10,
                          files_per_batch: int = 256) -> DataFrame:
    """Process the files that have landed since the checkpoint; return all flags.

    An order is flagged when its customer has at least ``min_earlier`` earlier
    orders and it is greater than ``factor`` times their mean amount.  Flagged
    orders count in later means too.  Within a batch orders are taken by landing
    place; batches take files in the order in which they appeared, at most
    ``files_per_batch`` each, so files must appear in landing order.

    Customer totals are kept in the checkpoint folder, by batch, so a replayed
    batch starts from what the batches before it left.
    """
    configure(spark)
    totals_dir = f"{checkpoint_dir}/customer_totals"

    def sink(batch: DataFrame, batch_id: int) -> None:
        orders = batch.persist()
        before = totals_before(spark, totals_dir, batch_id)
        per_batch_sink(out_dir, lambda rows: flag_orders(
            rows, before, factor, min_earlier))(orders, batch_id)
        added = orders.groupBy("customerid").agg(
            F.count("amt").alias("cnt"), F.sum("amt").alias("total"))
        if batch_id % BATCHES_PER_SNAPSHOT == 0:
            added = add_totals(added.unionByName(before))
        per_batch_sink(totals_dir, lambda rows: rows)(added, batch_id)
        orders.unpersist()

    run_to_end(landed_order_stream(spark, landing_dir, files_per_batch)
               .select(*POSITION, "customerid", "amt")
               .writeStream.foreachBatch(sink), checkpoint_dir)
    return read_batches(spark, out_dir, FLAGGED_SCHEMA).drop("batch_id")
