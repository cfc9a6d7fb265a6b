"""Every job with reference SQL returns the same rows as that SQL at sf0.01."""

from __future__ import annotations

import pytest

from orderyard.plans import (customers, employees, orders,
                             text)
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


def test_partition_stats_rows_match_sql(spark, sf_dir):
    """Files and bytes depend on the writer; rows per partition are fixed."""
    stats = orders.order_partition_stats(spark, sf_dir)
    assert stats.where("files < 1 OR bytes < 1").count() == 0
    assert_same_rows(spark_rows(stats.select("yyyymmdd", "hour", "rows")),
                     duckdb_rows(orders.ORDER_PARTITION_ROWS_SQL, sf_dir))
