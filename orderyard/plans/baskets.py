"""Which products are bought together, from the baskets of order transactions."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.operators.warehouse import written
from orderyard.plans.transactions import transactions
from orderyard.session import configure


def frequent_sets(baskets: DataFrame, least: int, count: int) -> DataFrame:
    """Product sets (``items``, ascending) that at least ``least`` of the
    ``count`` baskets hold, and how many do (``freq``)."""
    # Half a basket less, so that rounding can't ask for one more.
    share = max(least - 0.5, 0) / max(count, 1)
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets
    return found.select(F.sort_array("items").alias("items"), "freq")


def product_rules(txns: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Rules between products of the same order.

    A set of two or more products is frequent when two baskets and ``min_share``
    of all baskets hold it.  Each product of such a set is the consequent of one
    rule whose antecedent is the rest.  ``orders`` counts the baskets with the
    whole set, ``confidence`` is their share of those with the antecedent and
    ``lift`` is that over the consequent's share of all baskets.
    """
    baskets = written(txns.groupBy("order_id").agg(
        F.collect_set("prod_id").alias("items")), "baskets")
    count = baskets.count()
    least = max(2, math.ceil(Fraction(str(min_share)) * count))
    sets = written(frequent_sets(baskets, least, count), "frequent_sets")
    rules = sets.where(F.size("items") > 1).select(
        "items", F.col("freq").alias("orders"), F.explode("items").alias("consequent")) \
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    before = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("held"))
    after = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("sold"))
    confidence = F.col("orders") / F.col("held")
    return rules.join(before, "antecedent").join(after, "consequent").select(
        "antecedent", "consequent", "orders", confidence.alias("confidence"),
        (confidence / (F.col("sold") / count)).alias("lift"))


def txn_product_rules(spark: SparkSession, data_dir: str,
                      min_share: float = 0.001) -> DataFrame:
    """Rules between products of the same order over all transactions."""
    configure(spark)
    return product_rules(transactions(spark, data_dir), min_share)
