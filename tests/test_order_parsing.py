"""Order log validation on hand-made lines, including malformed ones."""

from __future__ import annotations

import os
from decimal import Decimal

from orderyard.functions.parsing import invalid_orders, valid_orders
from orderyard.operators import warehouse as wh
from orderyard.plans import orders
from orderyard.session import new_folder
from tests.tables import ORDER_LOG_SCHEMA, PRODUCTS_SCHEMA, write_tables

GOOD = "Sat Mar  9 04:41:07 UTC 2024|20240309|1709959267|31|902|7|4.20|29.40"

# Made-up log lines covering each way a line can be malformed.
LINES = [
    ("good", GOOD, True),
    ("padded", " Sat Mar  9 04:41:07 UTC 2024 | 20240309 | 1709959267 | 32 |"
     " 77 | 2 | 11.35 | 22.70\r", True),
    ("signed qty", GOOD.replace("|7|", "|+7|"), True),
    ("seven fields", GOOD.rsplit("|", 1)[0], False),
    ("nine fields", GOOD + "|EXTRA", False),
    ("empty id", GOOD.replace("|31|902|", "||902|"), False),
    ("price n/a", GOOD.replace("4.20", "N/A"), False),
    ("qty 7x", GOOD.replace("|7|", "|7x|"), False),
    ("int overflow", GOOD.replace("|31|902|", "|99999999999|902|"), False),
    ("price overflow", GOOD.replace("4.20", "123456789.00"), False),
    ("empty date", "|" + GOOD.split("|", 1)[1], False),
    ("junk", "#" + "~" * 3000, False),
    ("blank", "", False),
]


def log_rows():
    return [(20240301, 13, "orders-a.log", i + 1, line)
            for i, (_, line, _) in enumerate(LINES)]


def test_valid_and_invalid_lines_partition_the_input(spark):
    df = spark.createDataFrame(log_rows(), ORDER_LOG_SCHEMA)
    good = valid_orders(df, keep=["line_no"]).collect()
    bad = invalid_orders(df).collect()
    assert sorted(r.line_no for r in good) == [
        i + 1 for i, case in enumerate(LINES) if case[2]]
    assert len(good) + len(bad) == len(LINES)


def test_fields_are_trimmed_and_typed(spark):
    df = spark.createDataFrame(log_rows()[:3], ORDER_LOG_SCHEMA)
    rows = {r.productid: r for r in valid_orders(df).collect()}
    padded = rows[32]
    assert padded.date == "Sat Mar  9 04:41:07 UTC 2024"
    assert padded.amt == Decimal("22.70000")
    assert padded.price == Decimal("11.35")
    assert sorted(r.qty for r in rows.values()) == [2, 7]


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(log_rows(), ORDER_LOG_SCHEMA)
    reasons = {r.line_no: r.reason for r in invalid_orders(df).collect()}
    by_name = {case[0]: reasons.get(i + 1) for i, case in enumerate(LINES)}
    assert by_name["seven fields"] == "field_count"
    assert by_name["nine fields"] == "field_count"
    assert by_name["junk"] == "field_count"
    assert by_name["price n/a"] == "bad_value"
    assert by_name["empty date"] == "bad_value"


def test_daily_report_keeps_unknown_products_and_counts_repeats(spark):
    # Made-up log of two days: products 31 and 32 are known, 33 is not; one line
    # of the first day is delivered again in its last hour.
    line32 = GOOD.replace("|31|902|7|4.20|29.40", "|32|77|9|11.35|102.15")
    line33 = GOOD.replace("|31|902|", "|33|902|")
    rows = [(20240611, 17, "f1", 1, GOOD), (20240611, 17, "f1", 2, line32),
            (20240611, 23, "f2", 1, line32), (20240612, 5, "f3", 1, line33)]
    products = [(31, "Copper kettle", Decimal("4.20"), "Kitchen", None),
                (32, "Garden twine", Decimal("11.35"), "Garden", None)]
    folder = write_tables(spark, {"order_log": (rows, ORDER_LOG_SCHEMA),
                                  "products": (products, PRODUCTS_SCHEMA)})
    out = orders.daily_product_sales(spark, folder).collect()
    assert [(r.dt, r.productid, r.cnt, r.qty, str(r.amt), r.productname) for r in out] == [
        (20240611, 32, 2, 18, "204.30000", "Garden twine"),
        (20240611, 31, 1, 7, "29.40000", "Copper kettle"),
        (20240612, 33, 1, 7, "29.40000", None)]


def test_reload_of_a_partition_changes_nothing(spark, tmp_path):
    df = spark.createDataFrame(log_rows(), ORDER_LOG_SCHEMA)
    store = str(tmp_path / "store")
    orders.load_hourly_store(df, store)
    first = sorted(orders.read_hourly_store(spark, store).collect())
    orders.load_hourly_store(df, store)
    assert sorted(orders.read_hourly_store(spark, store).collect()) == first


def test_loading_one_hour_leaves_other_hours(spark, tmp_path):
    hour13 = spark.createDataFrame(log_rows()[:1], ORDER_LOG_SCHEMA)
    hour14 = spark.createDataFrame(
        [(20240301, 14, "b.log", 1, GOOD)], ORDER_LOG_SCHEMA)
    store = str(tmp_path / "store")
    orders.load_hourly_store(hour13, store)
    orders.load_hourly_store(hour14, store)
    hours = sorted(r.hour for r in
                   orders.read_hourly_store(spark, store).collect())
    assert hours == [13, 14]


def test_compaction_bounds_files_and_keeps_rows(spark, tmp_path):
    rows = spark.createDataFrame(log_rows() * 20, ORDER_LOG_SCHEMA)
    parsed = valid_orders(rows, keep=["yyyymmdd", "hour"])
    store = str(tmp_path / "store")
    parsed.repartition(4).write.partitionBy("yyyymmdd", "hour").parquet(store)
    table = wh.unique_table_name("compact_case")
    spark.sql(f"CREATE TABLE {table} ({orders.STORE_SCHEMA}) USING parquet"
              f" PARTITIONED BY (yyyymmdd, hour) LOCATION '{store}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    before = sorted(spark.table(table).collect())
    moved = wh.compact_partitions(spark, table, ["yyyymmdd", "hour"], 1,
                                  str(tmp_path / "compact"))
    assert moved == [{"yyyymmdd": 20240301, "hour": 13}]
    assert sorted(spark.table(table).collect()) == before
    stats = wh.partition_file_stats(spark.table(table), ["yyyymmdd", "hour"])
    assert [r.files for r in stats.collect()] == [1]


def test_reload_with_only_bad_lines_empties_that_partition(spark, tmp_path):
    first = spark.createDataFrame(
        [(20240301, 13, "a.log", 1, GOOD), (20240301, 14, "b.log", 1, GOOD)],
        ORDER_LOG_SCHEMA)
    store, quarantine = str(tmp_path / "store"), str(tmp_path / "q")
    orders.load_hourly_store(first, store, quarantine)
    # Made-up reload of hour 13 whose only line is now malformed.
    again = spark.createDataFrame(
        [(20240301, 13, "a.log", 1, GOOD.replace("|7|", "|7x|"))],
        ORDER_LOG_SCHEMA)
    orders.load_hourly_store(again, store, quarantine)
    hours = [r.hour for r in orders.read_hourly_store(spark, store).collect()]
    assert hours == [14]
    bad = orders.read_quarantine(spark, quarantine).collect()
    assert [(r.hour, r.reason) for r in bad] == [(13, "bad_value")]


def test_reloads_leave_what_a_first_load_would(spark, tmp_path):
    # Made-up hours: good, bad and mixed lines, each reloaded as another.
    bad = GOOD.replace("|7|", "|7x|")
    other = (20240301, 14, "b.log", 1, GOOD)
    kinds = {"good": [GOOD], "bad": [bad], "mixed": [GOOD, GOOD, bad],
             "clean": [GOOD, GOOD, GOOD]}

    def state(folder):
        store, quarantine = str(folder / "store"), str(folder / "q")
        rows = orders.read_hourly_store(spark, store)
        rejected = orders.read_quarantine(spark, quarantine)
        totals = orders.load_totals(rows, rejected)
        return [sorted(map(tuple, df.collect())) for df in (rows, rejected, totals)]

    def load(folder, lines):
        rows = [(20240301, 13, "a.log", i, line) for i, line in enumerate(lines)]
        orders.load_hourly_store(spark.createDataFrame(rows, ORDER_LOG_SCHEMA),
                                 str(folder / "store"), str(folder / "q"))

    def first_load(name):
        folder = tmp_path / name
        orders.load_hourly_store(spark.createDataFrame([other], ORDER_LOG_SCHEMA),
                                 str(folder / "store"), str(folder / "q"))
        return folder

    for before, after in [("bad", "good"), ("good", "bad"), ("mixed", "clean")]:
        again, fresh = first_load(f"{before}-{after}"), first_load(f"only-{after}")
        load(again, kinds[before])
        load(again, kinds[after])
        load(fresh, kinds[after])
        assert state(again) == state(fresh)


def test_a_timestamp_that_is_no_date_is_reported_not_fatal(spark, tmp_path):
    # Made-up line with microseconds in place of seconds.
    odd = GOOD.replace("1709959267", "1709959267000000")
    folder = write_tables(spark, {"order_log": (
        [(20240309, 5, "a.log", 1, GOOD), (20240309, 5, "a.log", 2, odd)],
        ORDER_LOG_SCHEMA)})
    hours = orders.order_local_hour_counts(spark, folder).collect()
    assert {(r.local_day, r.local_hour, r.cnt) for r in hours} == {
        (20240309, 10, 1), (None, None, 1)}
    lags = {r.lag_hours: r.cnt for r in
            orders.order_arrival_lag(spark, folder).collect()}
    assert lags == {1: 1, None: 1}
    loaded = orders.order_dynamic_partition_load(spark, folder).collect()
    assert {(r.event_day, r.event_hour) for r in loaded} == {(20240309, 4), (None, None)}


def test_clustered_store_keeps_customers_together_and_in_time_order(spark,
                                                                    sf_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = orders.order_store_cluster_by_customer(spark, sf_dir)
    files = df.select("yyyymmdd", "customerid", "timestamp",
                      F.col("_metadata.file_path").alias("f"),
                      F.col("_metadata.row_index").alias("i"))
    spread = files.groupBy("yyyymmdd", "customerid") \
        .agg(F.count_distinct("f").alias("n")).where("n > 1")
    assert spread.count() == 0
    order = Window.partitionBy("f", "customerid").orderBy("i")
    backwards = files.withColumn("prev", F.lag("timestamp").over(order)) \
        .where(F.col("prev") > F.col("timestamp"))
    assert backwards.count() == 0


def test_event_time_load_empty_input_changes_nothing(spark, tmp_path):
    from orderyard.functions.parsing import valid_orders
    rows = valid_orders(spark.createDataFrame(log_rows(), ORDER_LOG_SCHEMA))
    store = str(tmp_path / "events")
    orders.load_by_event_time(rows, store)
    before = sorted(spark.read.parquet(store).collect())
    orders.load_by_event_time(rows.limit(0), store)
    assert sorted(spark.read.parquet(store).collect()) == before
    orders.load_by_event_time(rows, store, mode="append")
    assert spark.read.parquet(store).count() == 2 * len(before)


def test_partition_folder_matches_spark_escaping(spark, tmp_path):
    # Made-up partition values with characters Spark escapes in paths.
    values = ["EX/A", "B:1", "c=d", "p%q", "plain"]
    df = spark.createDataFrame([(v, 1) for v in values], "ex string, n int")
    root = str(tmp_path / "store")
    df.write.partitionBy("ex").parquet(root)
    for v in values:
        folder = wh.partition_folder(root, {"ex": v})
        assert os.path.isdir(folder), folder


def test_staged_text_keeps_every_date(spark):
    # Made-up dates that text formats like to change.
    dates = ["\\N", "\x01a", '"q', "#5", "a\\", "null"]
    rows = [(20240611, 1, "f", i, f"{date}|20240611|17|1|2|3|1.00|3.00")
            for i, date in enumerate(dates)]
    folder = write_tables(spark, {"order_log": (rows, ORDER_LOG_SCHEMA)})
    out = orders.order_multi_format_load(spark, folder).collect()
    assert sorted(r.date for r in out) == sorted(dates)


def test_totals_of_a_reloaded_hour_keep_the_other_hours(spark):
    """Made-up lines: one hour of a day comes again with one order less."""
    def line(hour, number, text="d|1|1700000000|1|1|2|1.00|2.00"):
        return (20310705, hour, "f", number, text)
    log = [line(3, 1), line(3, 2), line(3, 3, "broken"), line(4, 1)]
    folders = [new_folder(spark, name) for name in ("store", "quarantine", "totals")]
    for rows in (log, log[1:2]):
        df = spark.createDataFrame(rows, ORDER_LOG_SCHEMA)
        orders.load_hourly_store(df, *folders[:2])
        orders.write_load_totals(df, *folders)
    totals = spark.read.parquet(folders[2]).select("dt", "hour", "cnt", "qty", "rejected")
    assert sorted(map(tuple, totals.collect())) == [
        (20310705, 3, 1, 2, 0), (20310705, 4, 1, 2, 0)]
