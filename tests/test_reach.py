"""Distinct customers per product and period, from stored sketches."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from orderyard.functions.parsing import valid_orders
from orderyard.operators import warehouse as wh
from orderyard.plans import reach
from orderyard.session import new_folder


def exact_reach(log, days: int) -> dict:
    landed = sorted(r[0] for r in log.select("yyyymmdd").distinct().collect())
    seen = defaultdict(set)
    for day, product, customer in valid_orders(log, keep=["yyyymmdd"]).select(
            "yyyymmdd", "productid", "customerid").distinct().collect():
        for end in landed[landed.index(day):landed.index(day) + days]:
            seen[end, product].add(customer)
    return {key: len(customers) for key, customers in seen.items()}


def test_every_period_is_within_five_percent(spark, sf_dir):
    log = spark.read.parquet(f"{sf_dir}/order_log.parquet")
    for days in (1, 7):
        want = exact_reach(log, days)
        got = {(r.dt, r.productid): r.customers for r in
               reach.order_product_reach(spark, sf_dir, days).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_many_customers_and_days_without_valid_lines(spark):
    # Made-up lines: product 1 has 40,000 customers a day, half of them new.
    lines = spark.range(3).crossJoin(spark.range(40_000).toDF("c")).select(
        (F.col("id") + 20240301).cast("int").alias("yyyymmdd"), F.concat(
            F.lit("noon|20240301|17|1|"), F.col("c") + F.col("id") * 20_000,
            F.lit("|1|1.00|1.00")).alias("line"))
    bad = spark.createDataFrame([(20240299, "x"), (20240304, "x")], lines.schema)
    store = new_folder(spark, "reach")
    reach.store_daily_reach(lines.union(bad).filter("yyyymmdd <= 20240302"), store)

    def files() -> set:
        return {(d, f) for d, _, names in os.walk(store) for f in names if "part-" in f}
    before = files()
    reach.store_daily_reach(lines.union(bad).filter("yyyymmdd > 20240302"), store)
    assert before <= files()
    rows = reach.reach_over_days(
        wh.read_store(spark, store, reach.REACH_SCHEMA), 2).collect()
    got = {r.dt: r.customers for r in rows}
    want = {20240301: 40_000, 20240302: 60_000, 20240303: 60_000, 20240304: 40_000}
    assert got.keys() == want.keys()
    assert all(abs(got[day] - n) <= 0.05 * n for day, n in want.items())
