"""Column expressions that split landed text lines into typed fields.

All parsing stays inside Spark's own expressions (split, trim, regex tests and
``try_cast``), so it runs in generated code on the executors and is shared by
the batch loads and the streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of an order log line, in line order, with their stored types.
ORDER_LOG_FIELDS = [
    ("date", "string"),
    ("dt", "int"),
    ("timestamp", "bigint"),
    ("productid", "int"),
    ("customerid", "int"),
    ("qty", "int"),
    ("price", "decimal(10,2)"),
    ("amt", "decimal(18,5)"),
]
ORDER_LOG_COLUMNS = [name for name, _ in ORDER_LOG_FIELDS]

# Characters trimmed from both ends of every order log field.
FIELD_PADDING = " \t\r"

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def split_fields(line: Column, sep: str = "|") -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(line, pattern, -1)


def typed_field(text: Column, type_name: str) -> Column:
    """Text to a typed value, NULL when the text is not a value of that type."""
    if type_name == "string":
        return text
    if type_name in ("int", "bigint", "smallint"):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))
    if type_name.startswith("decimal") or type_name in ("double", "float"):
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(type_name))
    return text.try_cast(type_name)


def keep_flagged(df: DataFrame, flag: str, keep_flag: bool = True,
                 drop_flag: bool = True) -> DataFrame:
    """Rows of ``df`` whose boolean column ``flag`` equals ``keep_flag``.

    A plain ``where(flag)`` would be pushed below the projections that
    compute ``flag``, and the optimizer would then repeat the whole line
    parse inside the filter for every field that refers to it.  Selecting
    through a one-element array and ``inline`` keeps the parse evaluated
    once per row.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    wanted = F.filter(F.array(row), lambda r: F.coalesce(
        r[flag], F.lit(False)) == F.lit(keep_flag))
    out = df.select(F.inline(wanted))
    return out.drop(flag) if drop_flag else out


def with_order_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add the eight typed order fields plus ``field_count`` and ``valid``.

    A line is valid when it has exactly eight pipe-separated fields, a
    non-empty date, integer ids, day, timestamp and quantity, and a price and
    amount that fit their decimal types.  Fields are trimmed of spaces, tabs
    and carriage returns first.  The line is split once; every field is
    trimmed from that one array, all in generated code.
    """
    parts = df.withColumn("_parts", split_fields(F.col(line)))
    fields = parts.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.size("_parts").alias("field_count"),
        *[F.btrim(F.get(F.col("_parts"), i), F.lit(FIELD_PADDING))
          .alias(f"_f{i}") for i in range(len(ORDER_LOG_FIELDS))])
    typed = fields.select(
        *[F.col(f"`{c}`") for c in df.columns], "field_count",
        *[typed_field(F.col(f"_f{i}"), type_name).alias(name)
          for i, (name, type_name) in enumerate(ORDER_LOG_FIELDS)])
    ok = (F.col("field_count") == len(ORDER_LOG_FIELDS)) \
        & (F.length(F.col("date")) > 0)
    for name, _ in ORDER_LOG_FIELDS[1:]:
        ok = ok & F.col(name).isNotNull()
    return typed.withColumn("valid", F.coalesce(ok, F.lit(False)))


def valid_orders(df: DataFrame, keep: list[str] | None = None,
                 line: str = "line") -> DataFrame:
    """Valid order lines as typed rows: ``keep`` columns, then the 8 fields."""
    keep = list(keep or [])
    parsed = with_order_fields(df.select(*keep, line) if line not in keep
                               else df.select(*keep), line)
    return keep_flagged(parsed.select(*keep, *ORDER_LOG_COLUMNS, "valid"),
                        "valid")


def rejection_reason() -> Column:
    """Why an invalid line was rejected: field_count or bad_value."""
    return F.when(F.col("field_count") != len(ORDER_LOG_FIELDS),
                  F.lit("field_count")).otherwise(F.lit("bad_value"))


def invalid_orders(df: DataFrame, line: str = "line") -> DataFrame:
    """Lines that fail validation, with ``reason`` field_count or bad_value."""
    parsed = with_order_fields(df, line)
    return keep_flagged(parsed.withColumn("reason", rejection_reason()), "valid",
                        keep_flag=False)


# Customer line fields in line order with their types.
CUSTOMER_FIELDS = [
    ("id", "int"),
    ("name", "string"),
    ("city", "string"),
    ("country", "string"),
    ("credit", "double"),
]


def parsed_customers(df: DataFrame, line: str = "line",
                     keep: list[str] | None = None) -> DataFrame:
    """Customer lines split on the pipe, untrimmed, with invalid lines dropped.

    Kept lines have exactly five fields, a 32-bit integer id and a decimal
    credit; name, city and country stay exactly as written.
    """
    keep = list(keep or [])
    parts = F.col("_parts")
    df = df.withColumn("_parts", split_fields(F.col(line)))
    values = {
        name: typed_field(F.get(parts, i), type_name)
        for i, (name, type_name) in enumerate(CUSTOMER_FIELDS)
    }
    out = df.select(*keep, F.size(parts).alias("_n"),
                    *[v.alias(k) for k, v in values.items()])
    ok = (F.col("_n") == len(CUSTOMER_FIELDS)) & F.col("id").isNotNull() \
        & F.col("credit").isNotNull()
    return keep_flagged(out.withColumn("_ok", ok).drop("_n"), "_ok")


# First and last second of the years 1 to 9999, which dates can hold.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def event_seconds() -> Column:
    """``timestamp`` where it is a date; NULL for any other 64-bit number,
    such as milliseconds in place of seconds."""
    seconds = F.col("timestamp")
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)
