"""The overnight batch on stores that already hold other days."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderyard.plans import nightly
from orderyard.session import new_folder
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


def files(stores, but: str) -> set:
    """All data files outside the folders of one day, with their times."""
    return {(path, os.stat(path).st_mtime_ns) for root in stores
            for folder, _, names in os.walk(root) if but not in folder
            for name in names if name.startswith("part-")
            for path in [os.path.join(folder, name)]}


def test_latest_day_joins_the_others(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(spark_rows(nightly.order_nightly_run(spark, folder)),
                         duckdb_rows(nightly.NIGHTLY_ACCOUNT_SQL, folder))


def test_only_the_day_changes_and_a_rerun_changes_nothing(spark, small_dir):
    stores = nightly.Stores(*[new_folder(spark, n) for n in nightly.Stores._fields])
    log, prods = nightly.order_log(spark, small_dir), nightly.products(spark, small_dir)
    nightly.run_days(log, prods, stores)
    first = sorted(map(tuple, nightly.account(log, stores).collect()))
    day = first[3][0]
    others = files(stores, f"={day}")
    again = nightly.order_nightly_run(spark, small_dir, day, stores)
    assert sorted(map(tuple, again.collect())) == first
    assert others == files(stores, f"={day}")

    # The day lands anew and every line is bad.
    bad = log.where(f"yyyymmdd = {day}").withColumn("line", F.lit("x"))
    nightly.run_days(bad, prods, stores)
    left = {r.dt: tuple(r)[1:] for r in nightly.account(bad, stores).collect()}
    assert left == {day: (bad.count(), bad.count(), 0, 0, 0, None)}
    assert others == files(stores, f"={day}")
