"""Daily stock prices and dividends: bucketed tables, self joins, semi joins
and a one-scan split into per-exchange tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.operators import warehouse as wh
from orderyard.session import configure, new_folder, read_table

STOCK_COLUMNS = ["exchange", "symbol", "ymd", "price_open", "price_high",
                 "price_low", "price_close", "volume", "price_adj_close"]
STOCK_BUCKETS = 96


def stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stocks")


def dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dividends")


def first_symbols(df: DataFrame, n: int) -> list[str]:
    """The ``n`` smallest symbols, used when the caller names none.

    Only ``n`` values reach the driver (a top-k over the distinct symbols).
    If fewer exist, the list repeats from the start.
    """
    rows = df.select("symbol").where(F.col("symbol").isNotNull()).distinct() \
        .orderBy("symbol").limit(n).collect()
    found = [r.symbol for r in rows]
    if not found:
        return [""] * n
    return [found[i % len(found)] for i in range(n)]


def save_bucketed(df: DataFrame, table: str, path: str, buckets: int,
                  keys: list[str], sort: list[str] | None = None) -> str:
    """Save ``df`` as a catalog table hashed into ``buckets`` buckets on
    ``keys`` (optionally sorted within each bucket file) at ``path``.

    Rows are dealt to tasks by the same hash first, so each bucket is one file.
    """
    writer = df.repartition(buckets, *keys).write.mode("overwrite") \
        .format("parquet").option("path", path).bucketBy(buckets, *keys)
    if sort:
        writer = writer.sortBy(*sort)
    writer.saveAsTable(table)
    return table


def stocks_bucketed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prices saved as a table of 96 buckets on (exchange, symbol),
    sorted by day inside each bucket file, read back."""
    configure(spark)
    table = save_bucketed(stocks(spark, data_dir),
                          wh.unique_table_name("stocks_bkt"),
                          new_folder(spark, "stocks_bkt"), STOCK_BUCKETS,
                          ["exchange", "symbol"], ["ymd"])
    return spark.table(table).select(*STOCK_COLUMNS)


def closes_on_common_days(prices: DataFrame, symbols: list[str]) -> DataFrame:
    """Closing prices of several symbols aligned on ``ymd``.

    Each symbol's rows are filtered at the scan (pushed to Parquet) and the
    filtered sides are joined on the day; every join uses the same key, so
    the sides are shuffled once each.
    """
    names = [f"close_{chr(ord('a') + i)}" for i in range(len(symbols))]
    sides = [prices.where(F.col("symbol") == F.lit(sym))
             .select("ymd", F.col("price_close").alias(name))
             for sym, name in zip(symbols, names)]
    out = sides[0]
    for side in sides[1:]:
        out = out.join(side, "ymd", "inner")
    return out.select("ymd", *names)


def stock_pair_close(spark: SparkSession, data_dir: str,
                     sym_a: str | None = None,
                     sym_b: str | None = None) -> DataFrame:
    """Closes of two symbols side by side on days both traded."""
    configure(spark)
    prices = stocks(spark, data_dir)
    if sym_a is None or sym_b is None:
        sym_a, sym_b = first_symbols(prices, 2)
    return closes_on_common_days(prices, [sym_a, sym_b])


def stock_three_way(spark: SparkSession, data_dir: str,
                    sym_a: str | None = None, sym_b: str | None = None,
                    sym_c: str | None = None) -> DataFrame:
    """Closes of three symbols aligned on days all three traded."""
    configure(spark)
    prices = stocks(spark, data_dir)
    if None in (sym_a, sym_b, sym_c):
        sym_a, sym_b, sym_c = first_symbols(prices, 3)
    return closes_on_common_days(prices, [sym_a, sym_b, sym_c])


def stock_dividend_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows of (symbol, day) pairs that have a dividend (semi join:
    each price row once however many dividends match)."""
    configure(spark)
    divs = dividends(spark, data_dir).select("ymd", "symbol")
    return stocks(spark, data_dir).join(divs, ["ymd", "symbol"], "left_semi") \
        .select(*STOCK_COLUMNS)


DIVIDEND_BUCKETS = 16


def stock_dividend_bucketed_join(spark: SparkSession, data_dir: str,
                                 buckets: int = DIVIDEND_BUCKETS) -> DataFrame:
    """Prices and dividends saved bucketed on symbol into equal bucket
    counts, then joined bucket by bucket without an exchange.

    ``buckets`` bounds the tasks that read each table, so it should grow with
    the data.  The join keys are (symbol, ymd) while the buckets are on symbol
    alone; accepting a bucketing on a subset of the join keys takes a setting
    (``spark.sql.requireAllClusterKeysForCoPartition=false``), which the result
    carries in a session of its own, so that the caller's stays as it was.
    """
    configure(spark)
    database = spark.catalog.currentDatabase()
    left = save_bucketed(stocks(spark, data_dir),
                         f"{database}.{wh.unique_table_name('stocks_by_symbol')}",
                         new_folder(spark, "stocks_by_symbol"),
                         buckets, ["symbol"], ["symbol", "ymd"])
    right = save_bucketed(dividends(spark, data_dir),
                          f"{database}.{wh.unique_table_name('dividends_by_symbol')}",
                          new_folder(spark, "dividends_by_symbol"),
                          buckets, ["symbol"], ["symbol", "ymd"])
    own = configure(spark.newSession())
    own.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    s = own.table(left).alias("s")
    d = own.table(right).alias("d")
    joined = s.hint("merge").join(
        d, (F.col("s.symbol") == F.col("d.symbol"))
        & (F.col("s.ymd") == F.col("d.ymd")), "inner")
    return joined.select(F.col("s.symbol").alias("symbol"),
                         F.col("s.ymd").alias("ymd"),
                         F.col("s.price_close").alias("price_close"),
                         F.col("d.dividend").alias("dividend"))


def stock_price_columns(spark: SparkSession, data_dir: str,
                        pattern: str = "price.*") -> DataFrame:
    """``symbol`` and every column whose whole name matches ``pattern``."""
    configure(spark)
    prices = stocks(spark, data_dir)
    quoted = "`" + pattern.replace("`", "``") + "`"
    return prices.select("symbol", prices.colRegex(quoted))


def stock_split_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scan of the prices fills one table per exchange.

    The rows are written once, partitioned by the name of their table,
    ``stocks_<exchange>`` in small letters; each folder then becomes that
    table, with the same definition.  Exchanges whose names differ in case
    only share a table.  The result is the union of the tables read back.
    """
    configure(spark)
    root = new_folder(spark, "stocks_by_exchange")
    target = F.concat(F.lit("stocks_"), F.lower(F.coalesce("exchange", F.lit("none"))))
    prices = stocks(spark, data_dir)
    wh.write_partitioned(prices.withColumn("target", target), root, ["target"])
    db = wh.unique_table_name("stock_split")
    spark.sql(f"CREATE DATABASE {db}")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                       for f in prices.schema.fields)
    out = spark.createDataFrame(
        [], "target string, exchange string, symbol string, ymd string,"
            " price_close float, volume int")
    for values in wh.partition_values(
            spark.read.schema(f"{schema}, target string").parquet(root), ["target"]):
        name = values["target"]
        location = wh.partition_folder(root, values)
        spark.sql(f"CREATE TABLE {db}.`{name}` ({schema}) USING parquet"
                  f" LOCATION {wh.sql_string(location)}")
        out = out.union(spark.table(f"{db}.`{name}`").select(
            F.lit(name).alias("target"), "exchange", "symbol", "ymd",
            "price_close", "volume"))
    return out


def yearly_growth(prices: DataFrame, divs: DataFrame) -> DataFrame:
    """What a share held through each year gained, price and dividends together.

    One row per symbol and year with a closing price.  ``growth`` is the last
    close plus the dividends paid after the first day with a close and up to the
    last, over the first close: 1.08 is a gain of 8%.  It is NULL where the first
    close is 0.  Dividends count on days without a price, too.

    Prices are reduced to one row per symbol and year before dividends join.
    """
    def year():
        return F.substring("ymd", 1, 4).cast("int").alias("year")
    held = prices.where(F.col("price_close").isNotNull()).groupBy("symbol", year()).agg(
        F.min("ymd").alias("first_day"), F.max("ymd").alias("last_day"),
        F.min_by("price_close", "ymd").alias("first_close"),
        F.max_by("price_close", "ymd").alias("last_close"))
    paid = divs.select("symbol", "ymd", "dividend").distinct().select("*", year()) \
        .join(held, ["symbol", "year"]) \
        .where("ymd > first_day AND ymd <= last_day") \
        .groupBy("symbol", "year").agg(F.sum("dividend").alias("dividends"))
    total = F.coalesce("dividends", F.lit(0.0))
    return held.join(paid, ["symbol", "year"], "left").select(
        "symbol", "year", "first_close", "last_close", total.alias("dividends"),
        F.try_divide(F.col("last_close") + total, F.col("first_close").cast("double"))
        .alias("growth"))


def stock_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly gain of every share with its dividends."""
    configure(spark)
    return yearly_growth(stocks(spark, data_dir), dividends(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.

STOCKS_SQL = f"SELECT {', '.join(STOCK_COLUMNS)} FROM stocks"

STOCK_DIVIDEND_DAYS_SQL = f"""
SELECT {', '.join(STOCK_COLUMNS)} FROM stocks s
WHERE EXISTS (SELECT 1 FROM dividends d
              WHERE d.ymd = s.ymd AND d.symbol = s.symbol)"""

STOCK_DIVIDEND_JOIN_SQL = """
SELECT s.symbol, s.ymd, s.price_close, d.dividend
FROM stocks s JOIN dividends d ON d.symbol = s.symbol AND d.ymd = s.ymd"""

STOCK_PRICE_COLUMNS_SQL = """
SELECT symbol, price_open, price_high, price_low, price_close,
       price_adj_close
FROM stocks"""

STOCK_SPLIT_BY_EXCHANGE_SQL = """
SELECT 'stocks_' || lower(exchange) AS target, exchange, symbol, ymd,
       price_close, volume
FROM stocks"""

# Closing prices of the two smallest symbols side by side.
STOCK_PAIR_CLOSE_SQL = """
WITH syms AS (SELECT symbol, row_number() OVER (ORDER BY symbol) AS k
              FROM (SELECT DISTINCT symbol FROM stocks
                    WHERE symbol IS NOT NULL))
SELECT a.ymd, a.price_close AS close_a, b.price_close AS close_b
FROM stocks a JOIN stocks b ON a.ymd = b.ymd
WHERE a.symbol = (SELECT symbol FROM syms WHERE k = 1)
  AND b.symbol = (SELECT symbol FROM syms WHERE k = 2)"""

# Closing prices of the three smallest symbols (repeating from the first when
# fewer exist), aligned on the day.
STOCK_THREE_WAY_SQL = """
WITH s AS (SELECT symbol, row_number() OVER (ORDER BY symbol) - 1 AS k
           FROM (SELECT DISTINCT symbol FROM stocks WHERE symbol IS NOT NULL
                 ORDER BY symbol LIMIT 3)),
n AS (SELECT count(*) AS n FROM s)
SELECT a.ymd, a.price_close AS close_a, b.price_close AS close_b,
       c.price_close AS close_c
FROM stocks a JOIN stocks b ON a.ymd = b.ymd JOIN stocks c ON a.ymd = c.ymd
WHERE a.symbol = (SELECT symbol FROM s WHERE k = 0 % (SELECT n FROM n))
  AND b.symbol = (SELECT symbol FROM s WHERE k = 1 % (SELECT n FROM n))
  AND c.symbol = (SELECT symbol FROM s WHERE k = 2 % (SELECT n FROM n))"""

STOCK_YEARLY_GROWTH_SQL = """
WITH p AS (SELECT DISTINCT symbol, CAST(ymd[1:4] AS INTEGER) AS year, ymd, price_close
           FROM stocks WHERE price_close IS NOT NULL),
y AS (SELECT symbol, year, min(ymd) AS first_day, max(ymd) AS last_day,
             arg_min(price_close, ymd) AS first_close,
             arg_max(price_close, ymd) AS last_close
      FROM p GROUP BY symbol, year),
g AS (SELECT y.*, coalesce((SELECT sum(CAST(dividend AS DOUBLE))
                            FROM (SELECT DISTINCT * FROM dividends) d
                            WHERE d.symbol = y.symbol AND d.ymd > first_day
                              AND d.ymd <= last_day), 0) AS dividends
      FROM y)
SELECT symbol, year, first_close, last_close, dividends,
       (last_close + dividends) / nullif(CAST(first_close AS DOUBLE), 0) AS growth
FROM g"""
