"""Laws between jobs: totals that must agree, bounds that must hold."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderyard.plans import customers, orders, stocks, tweets


def test_hourly_rows_sum_to_daily_totals(spark, sf_dir):
    hourly = orders.hourly_product_sales(spark, sf_dir).groupBy("dt").agg(
        F.sum("cnt").alias("cnt"), F.sum("qty").alias("qty"),
        F.sum("amt").alias("amt"))
    daily = orders.daily_product_sales(spark, sf_dir).groupBy("dt").agg(
        F.sum("cnt").alias("cnt"), F.sum("qty").alias("qty"),
        F.sum("amt").alias("amt"))
    assert sorted(hourly.collect()) == sorted(daily.collect())


def test_load_totals_sum_to_the_daily_store(spark, sf_dir):
    totals = orders.order_load_totals(spark, sf_dir).groupBy("dt").agg(
        F.sum("cnt").alias("cnt"), F.sum("amt").alias("amt"))
    store = orders.read_daily_store(spark, orders.build_daily_store(
        spark, sf_dir)).groupBy(F.col("yyyymmdd").alias("dt")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("amt").alias("amt"))
    assert sorted((r.dt, r.cnt, r.amt) for r in totals.collect()) == \
        sorted((r.dt, r.cnt, r.amt) for r in store.collect())


def test_first_tags_never_outcount_all_tags(spark, sf_dir):
    every = {r.tag: r.cnt for r in tweets.top_hashtags(spark, sf_dir, 1000)
             .collect()}
    first = tweets.top_hashtags_first_only(spark, sf_dir, 1000).collect()
    assert first and all(r.cnt <= every[r.tag] for r in first)


def test_bucketed_prices_keep_a_symbol_in_one_bucket_in_day_order(spark,
                                                                  sf_dir):
    df = stocks.stocks_bucketed_table(spark, sf_dir).select(
        "exchange", "symbol", "ymd",
        F.col("_metadata.file_name").alias("f"),
        F.col("_metadata.row_index").alias("i"))
    bucket = F.regexp_extract("f", r"_(\d{5})\.", 1)
    spread = df.groupBy("exchange", "symbol") \
        .agg(F.count_distinct(bucket).alias("n")).where("n <> 1")
    assert spread.count() == 0
    order = Window.partitionBy("f").orderBy("i")
    backwards = df.withColumn("prev", F.lag("ymd").over(order)) \
        .where(F.col("prev") > F.col("ymd"))
    assert backwards.count() == 0


def test_tweet_store_is_snappy_parquet_by_landing_hour(spark, sf_dir):
    df = tweets.tweets_hourly_parquet(spark, sf_dir)
    names = [r.f for r in df.select(
        F.col("_metadata.file_path").alias("f")).distinct().collect()]
    assert names and all(n.endswith(".snappy.parquet") for n in names)
    assert all("/year=" in n and "/hour=" in n for n in names)


def test_state_counts_sum_to_the_cleansed_rows(spark, sf_dir):
    from orderyard.plans import customers
    clean = customers.customer_cleansing(spark, sf_dir)
    try:
        total = clean.count()
    finally:
        clean.unpersist()
    by_state = customers.customer_count_by_state(spark, sf_dir)
    assert by_state.agg(F.sum("cnt")).collect()[0][0] == total


def test_bucketed_join_reads_one_file_per_bucket_without_a_shuffle(spark, sf_dir):
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    joined = stocks.stock_dividend_bucketed_join(spark, sf_dir)
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert spark.conf.get(setting) == before
    names = [f.rsplit("_", 1)[1] for f in joined.inputFiles()]
    assert len(names) <= 2 * stocks.DIVIDEND_BUCKETS


def test_reports_of_a_stored_day_equal_those_of_the_log(spark, small_dir, tmp_path):
    store = orders.build_daily_store(spark, small_dir)
    expected = sorted(map(str, orders.daily_product_sales(spark, small_dir).collect()))
    stored = orders.daily_product_sales(spark, small_dir, store)
    assert sorted(map(str, stored.collect())) == expected


def test_a_second_merge_into_the_stored_dimension_changes_nothing(spark, small_dir):
    path = customers.customer_dimension(spark, small_dir)
    again = customers.customer_dimension_upsert(spark, small_dir, path)
    first = spark.read.parquet(path).select(*again.columns)
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))
