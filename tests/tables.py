"""Write small hand-made tables as Parquet so jobs can run on them."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

ORDER_LOG_SCHEMA = ("yyyymmdd int, hour int, file_name string, line_no int,"
                    " line string")
PRODUCTS_SCHEMA = ("id bigint, name string, price decimal(10,2),"
                   " category string, created_at timestamp")
CUSTOMER_LINES_SCHEMA = "file_name string, line_no int, line string"
CELL_PUTS_SCHEMA = ("row_key string, family string, qualifier string,"
                    " ts bigint, seq bigint, op string, value string")
EMPLOYEES_SCHEMA = ("id bigint, name string, salary float,"
                    " mgr array<string>, tax map<string,float>,"
                    " address struct<street:string,city:string,state:string,"
                    "zip:int>, dept_id int, bday string")
DEPARTMENTS_SCHEMA = "dept_id int, dept_name string"
TWEETS_SCHEMA = "year int, month int, day int, hour int, json string"
TEXT_LINES_SCHEMA = "path string, line_no int, line string"
ORDER_TXNS_SCHEMA = ("tran_id bigint, date_text string, dt int, ts_sec bigint,"
                     " order_id bigint, cust_id int, prod_id int, qty float,"
                     " price float, amt double")


def write_tables(spark: SparkSession, tables: dict) -> str:
    """Write ``{name: (rows, schema)}`` as ``<dir>/<name>.parquet``."""
    folder = tempfile.mkdtemp(prefix="orderyard-case-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write \
            .parquet(f"{folder}/{name}.parquet")
    return folder
