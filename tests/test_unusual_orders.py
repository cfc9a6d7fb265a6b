"""Unusual orders in a stream: exact threshold, restarts and batches of any size."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from orderyard.session import new_folder
from orderyard.streaming import unusual
from orderyard.streaming.unusual import stream_unusual_orders


def made_up_files() -> list[list[tuple[int, str]]]:
    """Made-up (customer, amount) orders of eight landed files, in order."""
    random.seed(4)
    files = [[(random.choice([1, 1, 1, 2, 3]), random.choice(["1.00", "2.50", "9.00"]))
              for _ in range(30)] for _ in range(8)]
    files[0] = [(7, "2.00")] * 3 + [(7, "10.00"), (7, "20.00001"), (7, "20.00")]
    return files


def expected(files, factor: int | Decimal, min_earlier: int) -> list[tuple]:
    seen, out = defaultdict(list), []
    for number, orders in enumerate(files):
        for line_no, (customer, amt) in enumerate(orders, 1):
            earlier = seen[customer]
            if len(earlier) >= min_earlier and \
                    Decimal(amt) * len(earlier) > factor * sum(earlier):
                out.append((f"f{number}.log", line_no, customer, Decimal(amt), len(earlier)))
            earlier.append(Decimal(amt))
    return sorted(out)


@pytest.mark.parametrize("stops", [[8], [1, 3, 8]])
def test_flags_do_not_depend_on_batches(spark, stops):
    files = made_up_files()
    landing, out, checkpoint = (new_folder(spark, n) for n in ("land", "out", "ck"))
    begin = 0
    for stop in stops:
        for number in range(begin, stop):
            lines = [(f"noon|20240301|17|1|{c}|1|1.00|{amt}",) for c, amt in files[number]]
            spark.createDataFrame(lines, "line string").coalesce(1).write.text(
                f"{landing}/yyyymmdd=2024030{1 + number // 4}/hour={number % 4}"
                f"/file_name=f{number}.log")
        begin = stop
        got = stream_unusual_orders(spark, landing, out, checkpoint, factor=5,
                                    min_earlier=3)
    rows = [tuple(r)[:5] for r in got.collect()]
    assert sorted(rows) == expected(files, 5, 3)
    # 10.00 is exactly five times the mean and not flagged; 20.00001 is over it.
    assert ("f0.log", 5, 7, Decimal("20.00001"), 4) in rows


def test_totals_pass_from_batch_to_batch(spark, monkeypatch):
    monkeypatch.setattr(unusual, "BATCHES_PER_SNAPSHOT", 3)
    files = made_up_files()
    landing, out, checkpoint = (new_folder(spark, n) for n in ("land", "out", "ck"))
    for number, orders in enumerate(files):
        lines = [(f"noon|20240301|17|1|{c}|1|1.00|{amt}",) for c, amt in orders]
        spark.createDataFrame(lines, "line string").coalesce(1).write.text(
            f"{landing}/yyyymmdd=20240301/hour={number}/file_name=f{number}.log")
    got = stream_unusual_orders(spark, landing, out, checkpoint, factor=2.5,
                                min_earlier=3, files_per_batch=1)
    rows = [tuple(r)[:5] for r in got.collect()]
    assert sorted(rows) == expected(files, Decimal("2.5"), 3)
    totals = unusual.totals_before(spark, f"{checkpoint}/customer_totals", len(files))
    assert {r.customerid: r.cnt for r in totals.collect()} == \
        Counter(customer for orders in files for customer, _ in orders)
