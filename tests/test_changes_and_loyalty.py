"""The change feed replayed to any moment, customer scores by counting, yearly
growth and returning customers on small cases."""

from __future__ import annotations

import random
from collections import Counter
from orderyard.plans import loyalty, stocks
from tests.tables import ORDER_TXNS_SCHEMA


def txn(tran, dt, order, cust, amt):
    return (tran, "", dt, 0, order, cust, 1, 1.0, 1.0, amt)


def test_scores_count_the_customers_below(spark):
    random.seed(8)
    rows = [txn(i, 20240100 + random.randrange(1, 9), i // 2, min(random.randrange(60), 40),
                float(random.randrange(5))) for i in range(500)]
    table = spark.createDataFrame(rows + rows[:90], ORDER_TXNS_SCHEMA)
    got = loyalty.segments(table).collect()
    amounts = Counter()
    for r in rows:
        amounts[r[5]] += r[9]
    assert {r.cust_id: r.amt for r in got} == amounts
    assert {r.cust_id: r.orders for r in got} == Counter(
        cust for cust, _ in {(r[5], r[4]) for r in rows})
    for score, measure in loyalty.SCORES.items():
        for r in got:
            below = sum(other[measure] < r[measure] for other in got)
            assert r[score] == 1 + 5 * below // len(got)
    assert loyalty.segments(table.limit(0)).collect() == []


def test_returning_customers_share_their_first_day(spark):
    rows = [txn(1, 1, 1, 7, 2.0), txn(2, 1, 2, 8, 3.0), txn(3, 4, 3, 7, 5.0),
            txn(4, 4, 4, 7, 1.0), txn(5, 4, 5, 9, 9.0)]
    got = loyalty.retention(spark.createDataFrame(rows + rows[2:3], ORDER_TXNS_SCHEMA))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, 2, 1.0, 5.0), (1, 4, 1, 0.5, 6.0), (4, 4, 1, 1.0, 9.0)]


def test_growth_counts_dividends_between_first_and_last_close(spark):
    prices = spark.createDataFrame(
        [("A", "2020-01-02", None), ("A", "2020-01-03", 10.0), ("A", "2020-12-30", 12.0),
         ("A", "2020-12-31", None), ("A", "2021-05-05", 0.0), ("B", "2020-02-02", None)],
        "symbol string, ymd string, price_close float")
    paid = [("A", "2020-01-03", 1.0), ("A", "2020-06-01", 0.5), ("A", "2020-06-01", 0.5),
            ("A", "2020-12-30", 0.25), ("A", "2020-12-31", 4.0), ("C", "2020-06-01", 1.0)]
    got = stocks.yearly_growth(prices, spark.createDataFrame(
        paid, "symbol string, ymd string, dividend float"))
    assert sorted(map(tuple, got.collect())) == [
        ("A", 2020, 10.0, 12.0, 0.75, 1.275), ("A", 2021, 0.0, 0.0, 0.0, None)]
