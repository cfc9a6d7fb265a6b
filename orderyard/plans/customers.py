"""Customer file cleansing, reports and the customer dimension.

Landed customer lines are ``id|name|city|country|credit``.  Cleansing parses
them (untrimmed), keeps one country, drops repeated records and derives the
state from the city with an exact lookup.  The customer dimension keeps the
latest line per id, in landing order, and is merged idempotently.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderyard.functions.parsing import parsed_customers
from orderyard.session import configure, new_folder, read_table

# City to state: exact, case-sensitive matches; anything else is ZZ.
CITY_STATES = {
    "New York": "NY",
    "NEW YORK": "NY",
    "Seattle": "WA",
    "Alpharetta": "GA",
    "Mumbai": "MS",
    "Bombay": "MS",
}
UNKNOWN_STATE = "ZZ"

CUSTOMER_COLUMNS = ["id", "name", "city", "state", "country", "credit"]
RECORD_COLUMNS = ["id", "name", "city", "country", "credit"]


def state_of(city: Column) -> Column:
    """The state of a city by exact lookup, ``ZZ`` when unknown."""
    lookup = F.create_map(*[F.lit(x) for kv in CITY_STATES.items()
                            for x in kv])
    return F.coalesce(lookup[city], F.lit(UNKNOWN_STATE))


def customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed customer lines."""
    return read_table(spark, data_dir, "customer_lines")


def distinct_records(lines: DataFrame) -> DataFrame:
    """Parsed customer records, each distinct record once."""
    return parsed_customers(lines).select(*RECORD_COLUMNS).distinct()


def cleanse(lines: DataFrame, country: str = "USA") -> DataFrame:
    """Parse, keep ``country`` (exact match), drop repeats, derive state.

    The country filter runs before the de-duplication so that only the kept
    country is shuffled.
    """
    records = parsed_customers(lines).select(*RECORD_COLUMNS) \
        .where(F.col("country") == F.lit(country)).distinct()
    return records.withColumn("state", state_of(F.col("city"))) \
        .select(*CUSTOMER_COLUMNS)


def customer_cleansing(spark: SparkSession, data_dir: str,
                       country: str = "USA") -> DataFrame:
    """The cleansed customers of one country, cached for follow-up reports.

    Call ``unpersist()`` on the result when the reports are done.
    """
    configure(spark)
    return cleanse(customer_lines(spark, data_dir), country) \
        .persist(StorageLevel.MEMORY_AND_DISK)


def count_by_country(lines: DataFrame) -> DataFrame:
    return distinct_records(lines).groupBy("country").agg(
        F.count(F.lit(1)).alias("cnt"))


def credit_stats(clean: DataFrame) -> DataFrame:
    return clean.agg(F.sum("credit").alias("total"),
                     F.count(F.lit(1)).alias("cnt")) \
        .withColumn("mean", F.col("total") / F.col("cnt"))


def names_by_initial(clean: DataFrame) -> DataFrame:
    named = clean.where(F.length("name") > 0)
    return named.groupBy(F.substring("name", 1, 1).alias("initial")).agg(
        F.sort_array(F.collect_list("name")).alias("names"))


def count_by_state(clean: DataFrame) -> DataFrame:
    return clean.groupBy("state").agg(F.count(F.lit(1)).alias("cnt"))


def names_by_state(clean: DataFrame) -> DataFrame:
    return clean.groupBy("state").agg(
        F.sort_array(F.collect_list("name")).alias("names"))


def customer_reports(spark: SparkSession, data_dir: str,
                     country: str = "USA") -> dict[str, DataFrame]:
    """Cleanse once, cache, and write every report of the cleansed set.

    Returns the reports read back from their Parquet outputs; the cached
    cleansed set is released before returning.
    """
    clean = customer_cleansing(spark, data_dir, country)
    try:
        reports = {
            "customer_credit_stats": credit_stats(clean),
            "customer_names_by_initial": names_by_initial(clean),
            "customer_count_by_state": count_by_state(clean),
            "customer_names_by_state": names_by_state(clean),
        }
        out = {}
        for name, df in reports.items():
            path = new_folder(spark, name)
            df.write.mode("overwrite").parquet(path)
            out[name] = spark.read.parquet(path)
        return out
    finally:
        clean.unpersist()


def customer_count_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed records per exact country text."""
    configure(spark)
    return count_by_country(customer_lines(spark, data_dir))


def customer_credit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, count and mean credit of the cleansed customers."""
    configure(spark)
    return credit_stats(cleanse(customer_lines(spark, data_dir)))


def customer_names_by_initial(spark: SparkSession,
                              data_dir: str) -> DataFrame:
    """Cleansed names grouped by first character."""
    configure(spark)
    return names_by_initial(cleanse(customer_lines(spark, data_dir)))


def customer_count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed records per derived state."""
    configure(spark)
    return count_by_state(cleanse(customer_lines(spark, data_dir)))


def customer_names_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed names per derived state."""
    configure(spark)
    return names_by_state(cleanse(customer_lines(spark, data_dir)))


# --------------------------------------------------------------------------
# Customer dimension

DIMENSION_SCHEMA = ("id int, name string, city string, state string,"
                    " country string, credit double, file_name string,"
                    " line_no int")


def latest_by_id(records: DataFrame) -> DataFrame:
    """One row per id: the record at the greatest (file_name, line_no)."""
    cols = ["name", "city", "country", "credit", "file_name", "line_no"]
    latest = records.groupBy("id").agg(F.max_by(
        F.struct(*cols), F.struct("file_name", "line_no")).alias("r"))
    return latest.select("id", *[F.col(f"r.{c}").alias(c) for c in cols])


def merge_dimension(current: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge customer lines into a dimension keyed by id.

    Each dimension row remembers the landing position of the line it came
    from, and the line with the greatest position wins.  Merging the same
    lines again, or merging them in two runs split anywhere, gives the same
    dimension.
    """
    incoming = parsed_customers(lines, keep=["file_name", "line_no"]) \
        .select("id", "name", "city", "country", "credit", "file_name",
                "line_no")
    if current is not None:
        incoming = incoming.unionByName(current.select(
            "id", "name", "city", "country", "credit", "file_name",
            "line_no"))
    return latest_by_id(incoming).withColumn("state", state_of(F.col("city"))) \
        .select("id", "name", "city", "state", "country", "credit",
                "file_name", "line_no")


def customer_dimension(spark: SparkSession, data_dir: str,
                       current: str | None = None) -> str:
    """Merge all landed customer lines into the dimension stored at
    ``current`` (or into an empty one) and store the result in a new folder;
    returns its path.  The previous version stays readable until callers
    switch to the new path."""
    existing = None if current is None else \
        spark.read.schema(DIMENSION_SCHEMA).parquet(current)
    out = new_folder(spark, "customer_dim")
    merge_dimension(existing, customer_lines(spark, data_dir)) \
        .write.mode("overwrite").parquet(out)
    return out


def customer_dimension_upsert(spark: SparkSession, data_dir: str,
                              current: str | None = None) -> DataFrame:
    """The customer dimension after merging every landed line into the one
    stored at ``current``, or into an empty one."""
    configure(spark)
    path = customer_dimension(spark, data_dir, current)
    return spark.read.schema(DIMENSION_SCHEMA).parquet(path) \
        .select(*CUSTOMER_COLUMNS)


HISTORY_SCHEMA = ("id int, version int, name string, city string, state string,"
                  " country string, credit double, from_file string,"
                  " from_line int, to_file string, to_line int")


def merge_history(stored: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge customer lines into the history of all customer versions.

    A line that changes a customer's values starts a version and closes the one
    before at its landing place.  Customers without new lines stay as they are.
    Lines that were merged before change nothing, so a run may be repeated, and
    runs that follow each other in landing order give what one run would.
    """
    changes = parsed_customers(lines, keep=["file_name", "line_no"]).select(
        "id", "name", "city", "country", "credit",
        F.col("file_name").alias("from_file"), F.col("line_no").alias("from_line"))
    untouched = None
    if stored is not None:
        touched = changes.select("id").distinct()
        untouched = stored.join(touched, "id", "left_anti")
        changes = changes.unionByName(
            stored.join(touched, "id", "left_semi").select(*changes.columns))
    order = Window.partitionBy("id").orderBy("from_file", "from_line")
    values = F.struct("name", "city", "country", "credit")
    started = changes.withColumn("_before", F.lag(values).over(order)) \
        .where(~F.col("_before").eqNullSafe(values))
    history = started.select(
        "id", F.row_number().over(order).alias("version"), "name", "city",
        state_of(F.col("city")).alias("state"), "country", "credit",
        "from_file", "from_line", F.lead("from_file").over(order).alias("to_file"),
        F.lead("from_line").over(order).alias("to_line"))
    return history if untouched is None else history.unionByName(untouched)


def customer_dimension_history(spark: SparkSession, data_dir: str,
                               current: str | None = None) -> DataFrame:
    """Every version of every customer after merging all landed lines into the
    history stored at ``current``, or into an empty one."""
    configure(spark)
    stored = None if current is None else \
        spark.read.schema(HISTORY_SCHEMA).parquet(current)
    out = new_folder(spark, "customer_history")
    merge_history(stored, customer_lines(spark, data_dir)).write.parquet(out)
    return spark.read.schema(HISTORY_SCHEMA).parquet(out)


def sales_by_state(dimension: DataFrame, txns: DataFrame) -> DataFrame:
    """Revenue, customers and transactions per customer state.

    Transactions are reduced to one row per customer first; only those rows
    meet the dimension, so a customer with a large share of all orders does
    not skew the join.  Customers missing from the dimension get NULL state.
    """
    per_customer = txns.distinct().groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amt").alias("amt"))
    states = dimension.select(F.col("id").alias("cust_id"), "state")
    joined = per_customer.join(states, "cust_id", "left")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("txns").cast("bigint").alias("txns"),
        F.sum("amt").alias("amt"))


def customer_sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction revenue and customers per derived customer state."""
    configure(spark)
    dim = spark.read.schema(DIMENSION_SCHEMA).parquet(
        customer_dimension(spark, data_dir))
    return sales_by_state(dim, read_table(spark, data_dir, "order_txns"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.

_STATE_CASE = "CASE city " + " ".join(
    f"WHEN '{city}' THEN '{state}'" for city, state in CITY_STATES.items()) \
    + f" ELSE '{UNKNOWN_STATE}' END"

# Parsed customer lines (five fields, integer id, numeric credit).
PARSED_CUSTOMERS_SQL = r"""
WITH split AS (
  SELECT file_name, line_no, string_split(line, '|') AS f FROM customer_lines),
parsed AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+')
              THEN TRY_CAST(f[1] AS INTEGER) END AS id,
         f[2] AS name, f[3] AS city, f[4] AS country,
         CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(f[5] AS DOUBLE) END AS credit,
         len(f) AS n
  FROM split),
records AS (
  SELECT DISTINCT id, name, city, country, credit FROM parsed
  WHERE n = 5 AND id IS NOT NULL AND credit IS NOT NULL)
"""

CLEAN_CUSTOMERS_SQL = PARSED_CUSTOMERS_SQL + f""",
clean AS (
  SELECT id, name, city, {_STATE_CASE} AS state, country, credit
  FROM records WHERE country = 'USA')
"""

CUSTOMER_CLEANSING_SQL = CLEAN_CUSTOMERS_SQL + "SELECT * FROM clean"

CUSTOMER_COUNT_BY_COUNTRY_SQL = PARSED_CUSTOMERS_SQL + """
SELECT country, count(*) AS cnt FROM records GROUP BY country"""

CUSTOMER_CREDIT_STATS_SQL = CLEAN_CUSTOMERS_SQL + """
SELECT sum(credit) AS total, count(*) AS cnt, sum(credit) / count(*) AS mean
FROM clean"""

CUSTOMER_NAMES_BY_INITIAL_SQL = CLEAN_CUSTOMERS_SQL + """
SELECT substring(name, 1, 1) AS initial, list_sort(list(name)) AS names
FROM clean WHERE length(name) > 0 GROUP BY initial"""

CUSTOMER_COUNT_BY_STATE_SQL = CLEAN_CUSTOMERS_SQL + """
SELECT state, count(*) AS cnt FROM clean GROUP BY state"""

CUSTOMER_NAMES_BY_STATE_SQL = CLEAN_CUSTOMERS_SQL + """
SELECT state, list_sort(list(name)) AS names FROM clean GROUP BY state"""

CUSTOMER_DIMENSION_SQL = PARSED_CUSTOMERS_SQL + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY file_name DESC, line_no DESC) AS rn
  FROM parsed WHERE n = 5 AND id IS NOT NULL AND credit IS NOT NULL)
SELECT id, name, city, {_STATE_CASE} AS state, country, credit
FROM ranked WHERE rn = 1"""

CUSTOMER_HISTORY_SQL = PARSED_CUSTOMERS_SQL + f""",
compared AS (
  SELECT *, row(name, city, country, credit) AS own,
         lag(row(name, city, country, credit)) OVER w AS before
  FROM parsed WHERE n = 5 AND id IS NOT NULL AND credit IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY file_name, line_no))
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, name, city,
       {_STATE_CASE} AS state, country, credit, file_name AS from_file,
       line_no AS from_line, lead(file_name) OVER w AS to_file,
       lead(line_no) OVER w AS to_line
FROM compared WHERE before IS DISTINCT FROM own
WINDOW w AS (PARTITION BY id ORDER BY file_name, line_no)"""

CUSTOMER_SALES_BY_STATE_SQL = PARSED_CUSTOMERS_SQL + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY file_name DESC, line_no DESC) AS rn
  FROM parsed WHERE n = 5 AND id IS NOT NULL AND credit IS NOT NULL),
dim AS (SELECT id, {_STATE_CASE} AS state FROM ranked WHERE rn = 1),
txns AS (SELECT DISTINCT * FROM order_txns)
SELECT d.state, count(DISTINCT t.cust_id) AS customers, count(*) AS txns,
       sum(t.amt) AS amt
FROM txns t LEFT JOIN dim d ON d.id = t.cust_id
GROUP BY d.state"""
