"""Compare a Spark result with rows from DuckDB as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

INPUT_TABLES = ["order_log", "products", "customer_lines", "order_txns",
                "tweets", "cell_puts", "stocks", "dividends", "employees",
                "departments", "text_lines"]


def normalize(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(sorted((k, normalize(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((str(k), normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.normalize()) if value == value else "nan")
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM "
                    f"read_parquet('{data_dir}/{table}.parquet')")
    return [tuple(normalize(v) for v in row)
            for row in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected;"
        f" missing {missing}; unexpected {extra}")
