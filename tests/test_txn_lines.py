"""Loading transaction lines: validation, quarantine and reloads of days."""

from __future__ import annotations

import math

from orderyard.operators import warehouse as wh
from orderyard.plans.txn_lines import (AVRO_FORMAT, load_txn_lines,
                                       read_txn_store)
from orderyard.session import new_folder

# Lines made up for this test.
GOOD = ["1|noon, or so|20240301|17|9|4|3|2.0|1.5|3.25",
        "2||20240302|18|9|4|3|1.0||1.0E10",
        "2||20240302|18|9|4|3|1.0||1.0E10",
        "3| x\r|20240302|18|9|4|3|NaN|-Infinity|-0.0"]
BAD = ["", "4|a|20240301|17|9|4|3|2.0|1.5", "4|a|20240301|17|9|4|3|2.0|1.5|3|",
       " 4|a|20240301|17|9|4|3|2.0|1.5|3", "4|a|20240301|17|9|4|3|2.0|1e99|3",
       "4|a|20240301|17|9|99999999999|3|2.0|1.5|3", "4|a|20240301|17|9|4|3||1.5|3",
       "4|a|20240301|17|9|4|3|2.0d|1.5|3", "N/A|a|20240301|17|9|4|3|2.0|1.5|3"]


def land(spark, lines):
    folder = new_folder(spark, "txn-lines")
    spark.createDataFrame([(line,) for line in lines], "line string") \
        .write.option("lineSep", "\n").text(folder)
    return folder


def test_valid_lines_are_stored_and_others_quarantined(spark):
    store, quarantine = new_folder(spark, "store"), new_folder(spark, "bad")
    rows = sorted(load_txn_lines(spark, land(spark, GOOD + BAD), store,
                                 quarantine).collect(), key=lambda r: r.tran_id)
    assert [tuple(r) for r in rows[:3]] == [
        (1, "noon, or so", 20240301, 17, 9, 4, 3, 2.0, 1.5, 3.25),
        (2, "", 20240302, 18, 9, 4, 3, 1.0, None, 1e10),
        (2, "", 20240302, 18, 9, 4, 3, 1.0, None, 1e10)]
    assert rows[3].date_text == " x\r" and math.isnan(rows[3].qty)
    assert rows[3].price == -math.inf and math.copysign(1, rows[3].amt) == -1
    bad = spark.read.option("lineSep", "\n").text(quarantine).collect()
    assert sorted(r.value for r in bad) == sorted(BAD)

    # The next load replaces the day it has rows for and leaves the other.
    load_txn_lines(spark, land(spark, [GOOD[0], GOOD[0]]), store,
                   new_folder(spark, "bad"))
    assert sorted(r.tran_id for r in read_txn_store(spark, store).collect()) == \
        [1, 1, 2, 2, 3]
    days = wh.read_store(spark, store, "dt int", AVRO_FORMAT).distinct().count()
    assert days == 2


def test_no_lines(spark):
    rows = load_txn_lines(spark, land(spark, []), new_folder(spark, "store"),
                          new_folder(spark, "bad"))
    assert rows.collect() == []
