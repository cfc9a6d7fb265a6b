"""Order warehouse jobs: landed pipe-delimited order logs to typed stores and
the sales reports built on them.

The landed log arrives as rows ``(yyyymmdd, hour, file_name, line_no, line)``:
``yyyymmdd`` and ``hour`` are the landing partition (arrival time, not event
time).  Every job parses with the same expressions
(:func:`orderyard.functions.parsing.with_order_fields`), so a line is valid or
invalid in the same way everywhere.

Each job takes the session and the folder holding the input tables.  Jobs
that store something write it under the session's shared folder
(:func:`orderyard.session.new_folder`) and return it read back from what they
wrote; report-only jobs return their result directly.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.functions.parsing import (ORDER_LOG_COLUMNS, event_seconds,
                                         rejection_reason, valid_orders,
                                         with_order_fields)
from orderyard.operators import warehouse as wh
from orderyard.session import configure, new_folder, read_table

HOURLY_KEYS = ["yyyymmdd", "hour"]
STORE_COLUMNS = HOURLY_KEYS + ORDER_LOG_COLUMNS
STORE_SCHEMA = ("yyyymmdd int, hour int, date string, dt int, timestamp bigint,"
                " productid int, customerid int, qty int, price decimal(10,2),"
                " amt decimal(18,5)")
QUARANTINE_SCHEMA = ("yyyymmdd int, hour int, file_name string, line_no int,"
                     " line string, reason string")
SUMMARY_AMT = "decimal(28,5)"


# --------------------------------------------------------------------------
# Stores


def order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed order log table."""
    return read_table(spark, data_dir, "order_log")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table."""
    return read_table(spark, data_dir, "products")


def load_hourly_store(log: DataFrame, store_dir: str | None,
                      quarantine_dir: str | None = None) -> str | None:
    """Parse landed lines into the hourly store; quarantine the rest.

    The store is Parquet partitioned by landing ``yyyymmdd`` and ``hour``.
    Invalid lines go to a quarantine store with the same partitioning and the
    reason they failed.  Exactly the partitions present in ``log`` are
    replaced, in both stores: a partition that gets rows by dynamic partition
    overwrite, and one that had rows but gets none now by emptying it.  So any
    load leaves its partitions as a first load of the same lines would, and
    partitions not loaded are untouched.  Either output may be skipped by
    passing ``None``.

    The lines are parsed once, into a staged table from which both outputs are
    written by concurrent jobs.
    """
    spark = log.sparkSession
    staged = parsed_lines(log)
    good = staged.where("valid").select(*STORE_COLUMNS)
    bad = staged.where("not valid").select(
        *HOURLY_KEYS, "file_name", "line_no", "line", "reason")
    outputs = [(path, schema, rows) for path, schema, rows in (
        (store_dir, STORE_SCHEMA, good),
        (quarantine_dir, QUARANTINE_SCHEMA, bad)) if path is not None]
    # Only partitions that already hold rows can keep stale ones.
    stale = [(path, schema, partitions_left_without_rows(
        log, rows, wh.read_store(spark, path, schema)))
        for path, schema, rows in outputs if wh.holds_rows(spark, path, schema)]
    wh.run_concurrently([
        lambda path=path, rows=rows: wh.write_many_partitions(rows, path, HOURLY_KEYS)
        for path, _, rows in outputs])
    for path, schema, partitions in stale:
        wh.clear_partitions(spark, path, schema, HOURLY_KEYS, partitions)
    return store_dir


def parsed_lines(log: DataFrame) -> DataFrame:
    """Landed lines with their typed fields and ``valid``, written and read back.

    The text and the reason for its rejection are kept of invalid lines only.
    """
    invalid = ~F.col("valid")
    return wh.written(with_order_fields(log).select(
        *STORE_COLUMNS, "valid", "file_name", "line_no",
        F.when(invalid, F.col("line")).alias("line"),
        F.when(invalid, rejection_reason()).alias("reason")), "order_lines")


def partitions_left_without_rows(log: DataFrame, rows: DataFrame,
                                 stored: DataFrame) -> list[dict]:
    """Partitions of ``log`` that are stored but get none of ``rows``.

    Only partition keys are compared, and only the matching ones reach the
    driver.
    """
    keys = [df.select(*HOURLY_KEYS).distinct() for df in (log, stored, rows)]
    return wh.partition_values(keys[0].intersect(keys[1]).subtract(keys[2]),
                               HOURLY_KEYS)


def read_hourly_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The hourly store in its column order."""
    return wh.read_store(spark, store_dir, STORE_SCHEMA).select(*STORE_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The quarantine store (a load with no bad line leaves it empty)."""
    return wh.read_store(spark, quarantine_dir, QUARANTINE_SCHEMA).select(
        "yyyymmdd", "hour", "file_name", "line_no", "line", "reason")


def compact_to_daily(hourly: DataFrame, daily_dir: str) -> str:
    """Rewrite hourly rows as one partition per landing day.

    ``hour`` becomes an ordinary column; rows are not aggregated.  Each day is
    written by few tasks into few large files, and only the days present in
    ``hourly`` are replaced.
    """
    wh.write_partitioned(hourly.select(*STORE_COLUMNS), daily_dir,
                         ["yyyymmdd"])
    return daily_dir


def read_daily_store(spark: SparkSession, daily_dir: str) -> DataFrame:
    """The daily store in its column order."""
    return wh.read_store(spark, daily_dir, STORE_SCHEMA).select(*STORE_COLUMNS)


def build_daily_store(spark: SparkSession, data_dir: str) -> str:
    """Landed log to the daily store in one write (parse, validate, store)."""
    daily_dir = new_folder(spark, "order_daily")
    compact_to_daily(valid_orders(order_log(spark, data_dir),
                                  keep=HOURLY_KEYS), daily_dir)
    return daily_dir


# --------------------------------------------------------------------------
# Reports


def product_sales_by_day(store: DataFrame, prods: DataFrame) -> DataFrame:
    """Totals per landing day and product id, with the product's name.

    The store is aggregated to one row per (day, product) before the product
    table is joined, so the join sees days × products rows, not order rows.
    Orders of unknown products stay with a NULL name.
    """
    agg = store.groupBy(F.col("yyyymmdd").alias("dt"), "productid").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("qty").cast("bigint").alias("qty"),
        F.sum("amt").cast(SUMMARY_AMT).alias("amt"),
    )
    names = prods.select(F.col("id").alias("_pid"),
                         F.col("name").alias("productname"))
    joined = agg.withColumn("_pid", F.col("productid").cast("bigint")) \
        .join(names, "_pid", "left")
    return joined.select("dt", "cnt", "qty", "amt", "productid", "productname")


def product_sales_by_hour_and_name(store: DataFrame,
                                   prods: DataFrame) -> DataFrame:
    """Totals per landing day, hour and product name.

    Products sharing a name merge; unknown products and products without a
    name form one NULL group.  Orders are first reduced to one row per
    (day, hour, product id), then named, then merged by name.
    """
    agg = store.groupBy(F.col("yyyymmdd").alias("dt"), "hour",
                        "productid").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("qty").alias("qty"),
        F.sum("amt").alias("amt"),
    )
    names = prods.select(F.col("id").alias("_pid"),
                         F.col("name").alias("productname"))
    named = agg.withColumn("_pid", F.col("productid").cast("bigint")) \
        .join(names, "_pid", "left")
    return named.groupBy("dt", "hour", "productname").agg(
        F.sum("cnt").cast("bigint").alias("cnt"),
        F.sum("qty").cast("bigint").alias("qty"),
        F.sum("amt").cast(SUMMARY_AMT).alias("amt"),
    ).select("dt", "hour", "cnt", "qty", "amt", "productname")


SUMMARY_SCHEMA = ("dt int, cnt bigint, qty bigint, amt decimal(28,5),"
                  " productid int, productname string")
HOURLY_SUMMARY_SCHEMA = ("dt int, hour int, cnt bigint, qty bigint,"
                         " amt decimal(28,5), productname string")


def daily_product_sales(spark: SparkSession, data_dir: str,
                        store_dir: str | None = None) -> DataFrame:
    """Daily sales summary per product id, unknown products kept.

    Reads the daily store at ``store_dir``, aggregates, joins product names
    and writes the summary as Parquet.  Without a store one is built from the
    landed log first.  Each summary gets a folder of its own, so the one before
    stays readable until callers switch.
    """
    configure(spark)
    store = read_daily_store(spark, store_dir or build_daily_store(spark, data_dir))
    out = new_folder(spark, "order_summary_daily")
    product_sales_by_day(store, products(spark, data_dir)) \
        .write.mode("overwrite").parquet(out)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(out) \
        .orderBy("dt", F.desc("qty"))


def hourly_product_sales(spark: SparkSession, data_dir: str,
                         store_dir: str | None = None) -> DataFrame:
    """Hourly sales summary per product name, written to its own output.

    Reads the hourly store at ``store_dir``.  Without one the summary is
    computed from the valid parsed lines directly (the same rows), so no
    hourly store has to be written just to be read back.
    """
    configure(spark)
    store = read_hourly_store(spark, store_dir) if store_dir else \
        valid_orders(order_log(spark, data_dir), keep=HOURLY_KEYS)
    out = new_folder(spark, "order_summary_hourly")
    product_sales_by_hour_and_name(store, products(spark, data_dir)) \
        .write.mode("overwrite").parquet(out)
    return spark.read.schema(HOURLY_SUMMARY_SCHEMA).parquet(out) \
        .orderBy("dt", "hour", F.desc("qty"))


def summary_lines(summary: DataFrame) -> DataFrame:
    """Summary rows as pipe-joined text; NULL as ``\\N``; amt with 5 decimals."""
    def text(name: str):
        return F.coalesce(F.col(name).cast("string"), F.lit("\\N"))
    return summary.select(F.concat_ws(
        "|", text("dt"), text("cnt"), text("qty"),
        F.coalesce(F.col("amt").cast(SUMMARY_AMT).cast("string"),
                   F.lit("\\N")),
        text("productid"), text("productname")).alias("line"))


def daily_sales_export(spark: SparkSession, data_dir: str,
                       store_dir: str | None = None) -> DataFrame:
    """The daily summary, of the store at ``store_dir`` if given, exported as a
    pipe-delimited text folder."""
    summary = daily_product_sales(spark, data_dir, store_dir)
    out = new_folder(spark, "order_summary_export")
    summary_lines(summary).write.mode("overwrite").text(out)
    return spark.read.text(out).select(F.col("value").alias("line"))


# --------------------------------------------------------------------------
# Loads and their checks


def write_load_totals(log: DataFrame, store_dir: str, quarantine_dir: str,
                      totals_dir: str) -> str:
    """Control totals of the days that ``log`` touches, computed from what the
    store and quarantine hold of these days and kept beside both, one partition
    for each day (replacing the totals of the same days on a reload)."""
    spark = log.sparkSession
    days = [r[0] for r in log.select("yyyymmdd").distinct().collect()]
    totals = load_totals(*[rows.where(F.col("yyyymmdd").isin(days)) for rows in (
        read_hourly_store(spark, store_dir), read_quarantine(spark, quarantine_dir))])
    return wh.write_partitioned(totals, totals_dir, ["dt"])


def order_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly store after loading every landed partition, with bad
    lines quarantined and control totals recorded per loaded partition."""
    configure(spark)
    store_dir = new_folder(spark, "order_hourly")
    quarantine_dir = new_folder(spark, "order_quarantine")
    log = order_log(spark, data_dir)
    load_hourly_store(log, store_dir, quarantine_dir)
    write_load_totals(log, store_dir, quarantine_dir,
                      new_folder(spark, "order_load_totals"))
    return read_hourly_store(spark, store_dir)


def order_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line that failed validation, read from the quarantine."""
    configure(spark)
    quarantine_dir = new_folder(spark, "order_quarantine")
    load_hourly_store(order_log(spark, data_dir), None, quarantine_dir)
    return read_quarantine(spark, quarantine_dir)


def load_totals(store: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Control totals per landing partition: valid rows and their sums, plus
    the number of rejected lines.  Partitions with only rejected lines have
    cnt 0 and NULL sums."""
    good = store.groupBy("yyyymmdd", "hour").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("qty").cast("bigint").alias("qty"),
        F.sum("amt").cast(SUMMARY_AMT).alias("amt"))
    bad = quarantine.groupBy("yyyymmdd", "hour").agg(
        F.count(F.lit(1)).alias("rejected"))
    both = good.join(bad, ["yyyymmdd", "hour"], "full")
    return both.select(
        F.col("yyyymmdd").alias("dt"), "hour",
        F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"),
        "qty", "amt",
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"))


def order_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control totals computed from the store and quarantine just written."""
    configure(spark)
    store_dir = new_folder(spark, "order_hourly")
    quarantine_dir = new_folder(spark, "order_quarantine")
    load_hourly_store(order_log(spark, data_dir), store_dir, quarantine_dir)
    return load_totals(read_hourly_store(spark, store_dir),
                       read_quarantine(spark, quarantine_dir))


def order_daily_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly partitions rewritten as daily ones, hour kept as a column."""
    configure(spark)
    store_dir = new_folder(spark, "order_hourly")
    load_hourly_store(order_log(spark, data_dir), store_dir)
    daily_dir = new_folder(spark, "order_daily")
    compact_to_daily(read_hourly_store(spark, store_dir), daily_dir)
    return read_daily_store(spark, daily_dir)


EVENT_STORE_SCHEMA = ("event_day int, event_hour int, date string, dt int,"
                      " timestamp bigint, productid int, customerid int,"
                      " qty int, price decimal(10,2), amt decimal(18,5)")


def with_event_partition(rows: DataFrame) -> DataFrame:
    """Add ``event_day`` (yyyymmdd) and ``event_hour`` from the epoch seconds
    of ``timestamp``, in UTC whatever the session time zone.  Both are NULL
    for a number of seconds that is no date of the years 1 to 9999."""
    seconds = event_seconds()
    day = F.date_add(F.lit("1970-01-01").cast("date"),
                     F.floor(seconds / 86400).cast("int"))
    return rows.withColumns({
        "event_day": F.date_format(day, "yyyyMMdd").cast("int"),
        "event_hour": (F.pmod(seconds, F.lit(86400)) / 3600)
        .cast("int"),
    })


def load_by_event_time(rows: DataFrame, store_dir: str,
                       mode: str = "overwrite") -> str:
    """One write routing rows to partitions of their own event day and hour.

    In overwrite mode only partitions that receive rows are replaced; an
    empty input changes nothing.  Append mode adds files.
    """
    routed = with_event_partition(rows).select(
        "event_day", "event_hour", *ORDER_LOG_COLUMNS)
    return wh.write_partitioned(routed, store_dir, ["event_day", "event_hour"],
                                mode=mode)


def order_dynamic_partition_load(spark: SparkSession,
                                 data_dir: str) -> DataFrame:
    """Valid order rows stored under their event day and hour."""
    configure(spark)
    store_dir = new_folder(spark, "order_by_event_hour")
    load_by_event_time(valid_orders(order_log(spark, data_dir)), store_dir)
    return wh.read_store(spark, store_dir, EVENT_STORE_SCHEMA).select(
        "event_day", "event_hour", *ORDER_LOG_COLUMNS)


def order_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid row tagged with the landed file and line it came from."""
    configure(spark)
    rows = valid_orders(order_log(spark, data_dir),
                        keep=["file_name", "line_no", "yyyymmdd", "hour"])
    return rows.select("file_name", "line_no", "yyyymmdd", "hour", "dt",
                       "timestamp", "productid", "customerid", "amt")


# --------------------------------------------------------------------------
# Indexes


def file_index(rows: DataFrame) -> DataFrame:
    """Per product and landed file: landing day and count of valid lines."""
    return rows.groupBy("productid", "file_name", "yyyymmdd").agg(
        F.count(F.lit(1)).cast("bigint").alias("cnt"))


def order_index_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-to-file lookup table, stored partitioned by landing day so a
    day's part can be rebuilt alone."""
    configure(spark)
    rows = valid_orders(order_log(spark, data_dir),
                        keep=["file_name", "yyyymmdd"])
    out = new_folder(spark, "order_index_compact")
    wh.write_partitioned(file_index(rows), out, ["yyyymmdd"])
    return wh.read_store(
        spark, out, "productid int, file_name string, cnt bigint,"
        " yyyymmdd int").select("productid", "file_name", "yyyymmdd", "cnt")


def line_bitmap_index(rows: DataFrame) -> DataFrame:
    """Per product and landed file, the ascending set of line numbers.

    A landed file holds a bounded number of lines, so each set is bounded by
    the file size however skewed the products are.
    """
    return rows.groupBy("productid", "file_name").agg(
        F.sort_array(F.collect_set("line_no")).alias("line_nos"))


def order_index_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-number sets per product and file, stored as Parquet."""
    configure(spark)
    rows = valid_orders(order_log(spark, data_dir),
                        keep=["file_name", "line_no"])
    out = new_folder(spark, "order_index_bitmap")
    line_bitmap_index(rows).write.mode("overwrite").parquet(out)
    return spark.read.schema(
        "productid int, file_name string, line_nos array<int>").parquet(out)


# --------------------------------------------------------------------------
# Partition maintenance


LANDED_SCHEMA = "file_name string, line_no int, line string"


def land_lines(log: DataFrame, landing_dir: str,
               max_lines_per_file: int = 1000) -> str:
    """Land raw lines as delimited text in ``yyyymmdd=/hour=`` folders.

    Each landed record keeps its file name, line number and untouched text;
    files roll at ``max_lines_per_file`` records.
    """
    wh.write_partitioned(
        log.select("yyyymmdd", "hour", "file_name", "line_no", "line"),
        landing_dir, HOURLY_KEYS, fmt="csv", lineSep="\n",
        maxRecordsPerFile=max_lines_per_file, escapeQuotes="true")
    return landing_dir


def external_landing_table(spark: SparkSession, table: str,
                           location: str) -> str:
    """An external delimited-text table over landing folders, partitioned by
    landing day and hour; partitions are registered separately."""
    spark.sql(
        f"CREATE TABLE {table} (file_name STRING, line_no INT, line STRING,"
        f" yyyymmdd INT, hour INT) USING csv"
        f" OPTIONS (lineSep '\\n')"
        f" PARTITIONED BY (yyyymmdd, hour) LOCATION {wh.sql_string(location)}")
    return table


def order_partition_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed folders attached as partitions of an external table, listed
    with their file and line counts read through that table.

    Partitions are registered by dropping any earlier entry and adding the
    folder by path, twice, to show that re-registering changes nothing.  The
    earliest hour lands in a separate folder, as a moved folder would, and its
    partition is then pointed at that folder by path; no line is copied.
    """
    configure(spark)
    log = order_log(spark, data_dir)
    values = wh.partition_values(log, HOURLY_KEYS)
    if not values:
        return spark.createDataFrame(
            [], "yyyymmdd int, hour int, files bigint, lines bigint")
    moved = values[0]
    in_moved = (F.col("yyyymmdd") == moved["yyyymmdd"]) \
        & (F.col("hour") == moved["hour"])
    landing = new_folder(spark, "order_landing")
    elsewhere = new_folder(spark, "order_landing_moved")
    wh.run_concurrently([
        lambda: land_lines(log.where(~in_moved), landing),
        lambda: land_lines(log.where(in_moved), elsewhere)])
    table = external_landing_table(
        spark, wh.unique_table_name("order_landing"), landing)
    locations = [(v, wh.partition_folder(landing, v)) for v in values]
    wh.register_partitions(spark, table, locations)
    wh.register_partitions(spark, table, locations)
    wh.relocate_partition(spark, table, moved,
                          wh.partition_folder(elsewhere, moved))
    return spark.table(table).groupBy("yyyymmdd", "hour").agg(
        F.count_distinct("file_name").cast("bigint").alias("files"),
        F.count(F.lit(1)).cast("bigint").alias("lines"))


def order_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and bytes per partition of the hourly store.

    The store is also registered as a catalog table and analysed, so the
    statistics are recorded per partition in the catalog as well.
    """
    configure(spark)
    store_dir = new_folder(spark, "order_hourly")
    load_hourly_store(order_log(spark, data_dir), store_dir)
    table = wh.unique_table_name("order_hourly")
    spark.sql(f"CREATE TABLE {table} ({STORE_SCHEMA}) USING parquet"
              f" PARTITIONED BY (yyyymmdd, hour)"
              f" LOCATION {wh.sql_string(store_dir)}")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.sql(f"ANALYZE TABLE {table} PARTITION (yyyymmdd, hour)"
              f" COMPUTE STATISTICS")
    return wh.partition_file_stats(spark.table(table), HOURLY_KEYS).select(
        "yyyymmdd", "hour", "rows", "files", "bytes")


def order_partition_compact(spark: SparkSession, data_dir: str,
                            max_files: int = 1) -> DataFrame:
    """Hourly partitions with more than ``max_files`` files rewritten into at
    most that many, then switched to their new folders.

    Partitions already within the bound are left in place; a reader sees
    either the old or the new files of a partition, never neither or both.
    """
    configure(spark)
    store_dir = new_folder(spark, "order_hourly")
    load_hourly_store(order_log(spark, data_dir), store_dir)
    table = wh.unique_table_name("order_hourly")
    spark.sql(f"CREATE TABLE {table} ({STORE_SCHEMA}) USING parquet"
              f" PARTITIONED BY (yyyymmdd, hour)"
              f" LOCATION {wh.sql_string(store_dir)}")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    wh.compact_partitions(spark, table, HOURLY_KEYS, max_files,
                          new_folder(spark, "order_hourly_compact"))
    return spark.table(table).select(*STORE_COLUMNS)


def order_store_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily store with an added ``unit`` column, no file rewritten."""
    configure(spark)
    daily_dir = build_daily_store(spark, data_dir)
    table = wh.unique_table_name("order_daily")
    spark.sql(f"CREATE TABLE {table} ({STORE_SCHEMA}) USING parquet"
              f" PARTITIONED BY (yyyymmdd) LOCATION {wh.sql_string(daily_dir)}")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (unit INT)")
    return spark.table(table).select(*STORE_COLUMNS, "unit")


def cluster_by_customer(daily: DataFrame, out_dir: str) -> str:
    """Rewrite the daily store so each customer's rows of a day sit in one
    file, sorted by time.

    Rows are hash-partitioned on (day, customer) and sorted by
    (day, customer, timestamp) inside each task; the writer then emits one
    file per day per task, holding whole customers in time order.
    """
    (daily.repartition("yyyymmdd", "customerid")
     .sortWithinPartitions("yyyymmdd", "customerid", "timestamp")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("yyyymmdd").parquet(out_dir))
    return out_dir


def order_store_cluster_by_customer(spark: SparkSession, data_dir: str,
                                    store_dir: str | None = None) -> DataFrame:
    """The daily store rewritten clustered by customer and sorted by time.

    Without a store at ``store_dir`` one is built from the landed log first."""
    configure(spark)
    daily = read_daily_store(spark, store_dir or build_daily_store(spark, data_dir))
    out = cluster_by_customer(daily, new_folder(spark, "order_daily_by_cust"))
    return read_daily_store(spark, out)


# --------------------------------------------------------------------------
# Copies in several formats and their reconciliation

STAGE_TEXT_OPTIONS = {"sep": "|", "quote": "", "lineSep": "\n",
                      "ignoreLeadingWhiteSpace": "false",
                      "ignoreTrailingWhiteSpace": "false",
                      # Valid rows have no NULL, and no field is the separator.
                      "nullValue": "|"}


def stage_text(rows: DataFrame, stage_dir: str) -> str:
    """Stage valid rows as pipe-delimited text partitioned by landing day."""
    return wh.write_partitioned(rows.select(*STORE_COLUMNS), stage_dir,
                                ["yyyymmdd"], fmt="csv", **STAGE_TEXT_OPTIONS)


def read_stage(spark: SparkSession, stage_dir: str) -> DataFrame:
    """The staged text read back under the store schema."""
    return wh.read_store(spark, stage_dir, STORE_SCHEMA, fmt="csv",
                         **STAGE_TEXT_OPTIONS).select(*STORE_COLUMNS)


def load_orc_and_parquet(stage: DataFrame, orc_dir: str,
                         parquet_dir: str) -> None:
    """Load staged days into an ORC and a Parquet copy from one read.

    The staged rows are read once into a persisted copy (memory, spilling to
    disk), then both copies are written from it as concurrent jobs, and the
    persisted rows are released.  Each copy is partitioned by day and only
    the staged days are replaced.
    """
    staged = stage.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staged.count()
        wh.run_concurrently([
            lambda: wh.write_partitioned(staged, orc_dir, ["yyyymmdd"],
                                         fmt="orc"),
            lambda: wh.write_partitioned(staged, parquet_dir, ["yyyymmdd"])])
    finally:
        staged.unpersist()


def order_multi_format_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Parquet copy after loading staged days into ORC and Parquet."""
    configure(spark)
    stage_dir = stage_text(valid_orders(order_log(spark, data_dir),
                                        keep=HOURLY_KEYS),
                           new_folder(spark, "order_stage"))
    orc_dir = new_folder(spark, "order_orc")
    parquet_dir = new_folder(spark, "order_parquet")
    load_orc_and_parquet(read_stage(spark, stage_dir), orc_dir, parquet_dir)
    return read_daily_store(spark, parquet_dir)


def reconcile(copies: dict[str, DataFrame]) -> DataFrame:
    """Count and amount per copy and day, ordered by copy then day."""
    parts = [df.groupBy(F.col("yyyymmdd").alias("day")).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("amt").cast(SUMMARY_AMT).alias("amt"))
        .select(F.lit(name).alias("tname"), "day", "cnt", "amt")
        for name, df in copies.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("tname", "day")


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per day read back from the staged text, ORC and Parquet copies."""
    configure(spark)
    stage_dir = stage_text(valid_orders(order_log(spark, data_dir),
                                        keep=HOURLY_KEYS),
                           new_folder(spark, "order_stage"))
    orc_dir = new_folder(spark, "order_orc")
    parquet_dir = new_folder(spark, "order_parquet")
    load_orc_and_parquet(read_stage(spark, stage_dir), orc_dir, parquet_dir)
    return reconcile({
        "stage": read_stage(spark, stage_dir),
        "orc": wh.read_store(spark, orc_dir, STORE_SCHEMA, fmt="orc"),
        "parquet": read_daily_store(spark, parquet_dir),
    })


# --------------------------------------------------------------------------
# Ad-hoc questions

PARAMETERIZED_COUNT_QUERY = (
    "SELECT count(*) AS cnt, CAST(sum(amt) AS DECIMAL(28,5)) AS amt"
    " FROM IDENTIFIER(:orders) WHERE productid = :productid"
    " AND yyyymmdd = :day")


def order_parameterized_count(spark: SparkSession, data_dir: str,
                              productid: int = 1,
                              day: int = 20240301) -> DataFrame:
    """Count and amount of one product on one landing day.

    The product and day are bound as named SQL parameters and the view name
    through ``IDENTIFIER``, so no caller value is pasted into query text.
    """
    configure(spark)
    view = wh.unique_table_name("orders")
    valid_orders(order_log(spark, data_dir), keep=HOURLY_KEYS) \
        .createOrReplaceTempView(view)
    return spark.sql(PARAMETERIZED_COUNT_QUERY, args={
        "orders": view, "productid": productid, "day": day})


def order_local_hour_counts(spark: SparkSession, data_dir: str,
                            zone: str = "Asia/Kolkata") -> DataFrame:
    """Counts and amounts per local day and hour in the time zone ``zone``.

    Lines whose timestamp is no date form a group of their own, with NULLs."""
    configure(spark)
    rows = valid_orders(order_log(spark, data_dir))
    local = F.from_utc_timestamp(F.timestamp_seconds(event_seconds()), zone)
    return rows.groupBy(
        F.date_format(local, "yyyyMMdd").cast("int").alias("local_day"),
        F.hour(local).alias("local_hour"),
    ).agg(F.count(F.lit(1)).alias("cnt"),
          F.sum("amt").cast(SUMMARY_AMT).alias("amt"))


# --------------------------------------------------------------------------
# Delivery quality


def landing_epoch(yyyymmdd: str = "yyyymmdd", hour: str = "hour"):
    """Start of the landing hour as epoch seconds (UTC)."""
    day = F.to_date(F.col(yyyymmdd).cast("string"), "yyyyMMdd")
    return F.unix_date(day).cast("bigint") * 86400 + F.col(hour) * 3600


def arrival_lag(rows: DataFrame) -> DataFrame:
    """Valid lines per whole hours between the event's hour and the landing
    hour (0 = landed in the hour it happened; NULL = the timestamp is no
    date)."""
    event_hour = F.floor(event_seconds() / 3600)
    lag = (landing_epoch() / 3600 - event_hour).cast("int")
    return rows.groupBy(lag.alias("lag_hours")).agg(
        F.count(F.lit(1)).alias("cnt"))


def order_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late valid order lines land, in whole hours after their event."""
    configure(spark)
    return arrival_lag(valid_orders(order_log(spark, data_dir),
                                    keep=HOURLY_KEYS))


def repeated_lines(rows: DataFrame) -> DataFrame:
    """Valid lines whose exact text was delivered more than once, with the
    number of copies and the first and last landed positions.

    One aggregation on the line text; positions are kept as min/max, so a
    line delivered many times still yields one small row.
    """
    pos = F.struct("file_name", "line_no")
    agg = rows.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"), F.min(pos).alias("first"),
        F.max(pos).alias("last"))
    return agg.where(F.col("copies") > 1).select(
        "line", "copies",
        F.col("first.file_name").alias("first_file"),
        F.col("first.line_no").alias("first_line_no"),
        F.col("last.file_name").alias("last_file"),
        F.col("last.line_no").alias("last_line_no"))


def order_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order lines delivered more than once, by exact line text."""
    configure(spark)
    log = order_log(spark, data_dir)
    return repeated_lines(valid_orders(log, keep=["file_name", "line_no",
                                                  "line"]))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, input tables registered as views) stating
# what the jobs above return; the tests compare each job with its SQL.


def _typed(text: str, sql_type: str, pattern: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{pattern}')"
            f" THEN TRY_CAST({text} AS {sql_type}) END")


_INT = "[+-]?[0-9]+"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_PAD = "chr(32) || chr(9) || chr(13)"

# Every landed line with its typed fields and whether it is valid.
PARSED_ORDER_LOG_SQL = f"""
WITH split AS (
  SELECT yyyymmdd, hour, file_name, line_no, line,
         string_split(line, '|') AS p
  FROM order_log),
fields AS (
  SELECT yyyymmdd, hour, file_name, line_no, line, len(p) AS field_count,
         {", ".join(f"trim(p[{i}], {_PAD}) AS f{i}" for i in range(1, 9))}
  FROM split),
typed AS (
  SELECT yyyymmdd, hour, file_name, line_no, line, field_count,
         f1 AS date,
         {_typed("f2", "INTEGER", _INT)} AS dt,
         {_typed("f3", "BIGINT", _INT)} AS "timestamp",
         {_typed("f4", "INTEGER", _INT)} AS productid,
         {_typed("f5", "INTEGER", _INT)} AS customerid,
         {_typed("f6", "INTEGER", _INT)} AS qty,
         {_typed("f7", "DECIMAL(10,2)", _DEC)} AS price,
         {_typed("f8", "DECIMAL(18,5)", _DEC)} AS amt
  FROM fields),
parsed AS (
  SELECT *, coalesce(field_count = 8 AND length(date) > 0
         AND dt IS NOT NULL AND "timestamp" IS NOT NULL
         AND productid IS NOT NULL AND customerid IS NOT NULL
         AND qty IS NOT NULL AND price IS NOT NULL AND amt IS NOT NULL,
         false) AS valid
  FROM typed)
"""

_STORE_COLS = ('yyyymmdd, hour, date, dt, "timestamp", productid, customerid,'
               ' qty, price, amt')

ORDER_HOURLY_STORE_SQL = PARSED_ORDER_LOG_SQL + f"""
SELECT {_STORE_COLS} FROM parsed WHERE valid"""

ORDER_STORE_WITH_UNIT_SQL = PARSED_ORDER_LOG_SQL + f"""
SELECT {_STORE_COLS}, CAST(NULL AS INTEGER) AS unit FROM parsed WHERE valid"""

ORDER_QUARANTINE_SQL = PARSED_ORDER_LOG_SQL + """
SELECT yyyymmdd, hour, file_name, line_no, line,
       CASE WHEN field_count <> 8 THEN 'field_count' ELSE 'bad_value' END
         AS reason
FROM parsed WHERE NOT valid"""

ORDER_LOAD_TOTALS_SQL = PARSED_ORDER_LOG_SQL + """
SELECT yyyymmdd AS dt, hour,
       count(*) FILTER (WHERE valid) AS cnt,
       CAST(sum(qty) FILTER (WHERE valid) AS BIGINT) AS qty,
       CAST(sum(amt) FILTER (WHERE valid) AS DECIMAL(28,5)) AS amt,
       count(*) FILTER (WHERE NOT valid) AS rejected
FROM parsed GROUP BY yyyymmdd, hour"""

DAILY_PRODUCT_SALES_SQL = PARSED_ORDER_LOG_SQL + """
SELECT o.yyyymmdd AS dt, count(*) AS cnt, CAST(sum(o.qty) AS BIGINT) AS qty,
       CAST(sum(o.amt) AS DECIMAL(28,5)) AS amt, o.productid,
       p.name AS productname
FROM parsed o LEFT JOIN products p ON p.id = o.productid
WHERE o.valid
GROUP BY o.yyyymmdd, o.productid, p.name
ORDER BY dt, qty DESC"""

HOURLY_PRODUCT_SALES_SQL = PARSED_ORDER_LOG_SQL + """
SELECT o.yyyymmdd AS dt, o.hour, count(*) AS cnt,
       CAST(sum(o.qty) AS BIGINT) AS qty,
       CAST(sum(o.amt) AS DECIMAL(28,5)) AS amt, p.name AS productname
FROM parsed o LEFT JOIN products p ON p.id = o.productid
WHERE o.valid
GROUP BY o.yyyymmdd, o.hour, p.name
ORDER BY dt, hour, qty DESC"""

DAILY_SALES_EXPORT_SQL = PARSED_ORDER_LOG_SQL + """,
summary AS (
  SELECT o.yyyymmdd AS dt, count(*) AS cnt, CAST(sum(o.qty) AS BIGINT) AS qty,
         CAST(sum(o.amt) AS DECIMAL(28,5)) AS amt, o.productid,
         p.name AS productname
  FROM parsed o LEFT JOIN products p ON p.id = o.productid
  WHERE o.valid GROUP BY o.yyyymmdd, o.productid, p.name)
SELECT concat_ws('|', CAST(dt AS VARCHAR), CAST(cnt AS VARCHAR),
                 coalesce(CAST(qty AS VARCHAR), '\\N'),
                 coalesce(CAST(amt AS VARCHAR), '\\N'),
                 CAST(productid AS VARCHAR),
                 coalesce(productname, '\\N')) AS line
FROM summary"""

ORDER_BY_EVENT_HOUR_SQL = PARSED_ORDER_LOG_SQL + """
SELECT CAST(strftime(make_timestamp("timestamp" * 1000000), '%Y%m%d')
            AS INTEGER) AS event_day,
       CAST(hour(make_timestamp("timestamp" * 1000000)) AS INTEGER)
         AS event_hour,
       date, dt, "timestamp", productid, customerid, qty, price, amt
FROM parsed WHERE valid"""

ORDER_LINEAGE_SQL = PARSED_ORDER_LOG_SQL + """
SELECT file_name, line_no, yyyymmdd, hour, dt, "timestamp", productid,
       customerid, amt
FROM parsed WHERE valid"""

ORDER_INDEX_COMPACT_SQL = PARSED_ORDER_LOG_SQL + """
SELECT productid, file_name, yyyymmdd, count(*) AS cnt
FROM parsed WHERE valid GROUP BY productid, file_name, yyyymmdd"""

ORDER_INDEX_BITMAP_SQL = PARSED_ORDER_LOG_SQL + """
SELECT productid, file_name, list_sort(list(DISTINCT line_no)) AS line_nos
FROM parsed WHERE valid GROUP BY productid, file_name"""

ORDER_PARTITION_REGISTER_SQL = """
SELECT yyyymmdd, hour, count(DISTINCT file_name) AS files, count(*) AS lines
FROM order_log GROUP BY yyyymmdd, hour"""

ORDER_PARTITION_ROWS_SQL = PARSED_ORDER_LOG_SQL + """
SELECT yyyymmdd, hour, count(*) AS rows
FROM parsed WHERE valid GROUP BY yyyymmdd, hour"""

ORDER_RECONCILIATION_SQL = PARSED_ORDER_LOG_SQL + """
SELECT t.tname, o.yyyymmdd AS day, count(*) AS cnt,
       CAST(sum(o.amt) AS DECIMAL(28,5)) AS amt
FROM parsed o, (VALUES ('orc'), ('parquet'), ('stage')) AS t(tname)
WHERE o.valid
GROUP BY t.tname, o.yyyymmdd
ORDER BY t.tname, day"""

ORDER_PARAMETERIZED_COUNT_SQL = PARSED_ORDER_LOG_SQL + """
SELECT count(*) AS cnt, CAST(sum(amt) AS DECIMAL(28,5)) AS amt
FROM parsed WHERE valid AND productid = 1 AND yyyymmdd = 20240301"""

ORDER_LOCAL_HOUR_COUNTS_SQL = PARSED_ORDER_LOG_SQL + """,
local AS (
  SELECT timezone('Asia/Kolkata', to_timestamp("timestamp")) AS t, amt
  FROM parsed WHERE valid)
SELECT CAST(strftime(t, '%Y%m%d') AS INTEGER) AS local_day,
       CAST(hour(t) AS INTEGER) AS local_hour, count(*) AS cnt,
       CAST(sum(amt) AS DECIMAL(28,5)) AS amt
FROM local GROUP BY local_day, local_hour"""

ORDER_ARRIVAL_LAG_SQL = PARSED_ORDER_LOG_SQL + """
SELECT CAST((epoch(strptime(CAST(yyyymmdd AS VARCHAR), '%Y%m%d'))
             + hour * 3600) // 3600 - "timestamp" // 3600 AS INTEGER)
         AS lag_hours,
       count(*) AS cnt
FROM parsed WHERE valid GROUP BY lag_hours"""

ORDER_REPEATED_LINES_SQL = PARSED_ORDER_LOG_SQL + """
SELECT line, count(*) AS copies,
       min({'f': file_name, 'n': line_no}).f AS first_file,
       min({'f': file_name, 'n': line_no}).n AS first_line_no,
       max({'f': file_name, 'n': line_no}).f AS last_file,
       max({'f': file_name, 'n': line_no}).n AS last_line_no
FROM parsed WHERE valid GROUP BY line HAVING count(*) > 1"""
