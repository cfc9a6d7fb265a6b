"""Mention ranks against a direct solution, product rules against counting,
customer histories in several runs, and range scans of the cell store."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from orderyard.plans import baskets, customers, influence
from orderyard.session import new_folder
from tests.tables import CUSTOMER_LINES_SCHEMA


def solved_ranks(pairs: set) -> dict:
    """Ranks from the linear equations of all users."""
    users = sorted({u for pair in pairs for u in pair if u is not None})
    place = {u: i for i, u in enumerate(users)}
    links = {(a, b) for a, b in pairs if a != b and None not in (a, b)}
    out = Counter(a for a, _ in links)
    n = len(users)
    matrix = np.zeros((n, n))
    for a, b in links:
        matrix[place[b], place[a]] = 1 / out[a]
    matrix[:, [place[u] for u in users if not out[u]]] = 1 / n
    ranks = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    known = Counter(b for _, b in links)
    return {u: (known[u], ranks[place[u]]) for u in users}


def assert_ranks(got, want: dict) -> None:
    rows = {r.screen_name: r for r in got.collect()}
    assert rows.keys() == want.keys()
    for name, (known, rank) in want.items():
        assert rows[name].mentioned_by == known
        assert abs(rows[name].rank - rank) <= 0.001 * rank
    assert abs(sum(r.rank for r in rows.values()) - 1) <= 0.001


def test_mention_ranks_solve_the_equations(spark, sf_dir):
    # Made-up users: a ring that mixes slowly, one whom all mention, one who
    # mentions all, and users without links.
    ring = [(f"r{i}", f"r{(i + 1) % 30}") for i in range(30)]
    crowd = [(f"c{i}", "star") for i in range(40)] + [("fan", f"c{i}") for i in range(40)]
    pairs = [*ring, *crowd, ("r0", "star"), ("alone", "alone"), ("quiet", None),
             (None, "known"), *ring]
    table = spark.createDataFrame(pairs, "source string, target string")
    assert_ranks(influence.mention_rank(table), solved_ranks(set(pairs)))
    assert influence.mention_rank(table.limit(0)).collect() == []
    raw = spark.read.parquet(f"{sf_dir}/tweets.parquet")
    found = {tuple(r) for r in influence.mentions(raw).distinct().collect()}
    assert_ranks(influence.mention_rank(influence.mentions(raw)), solved_ranks(found))


@pytest.mark.parametrize("min_share", [0.001, 0.03, 0.1])
def test_product_rules_match_counting(spark, min_share):
    random.seed(9)
    held = {i: set(random.choices(range(9), weights=range(1, 10), k=random.choice([1, 3, 6])))
            for i in range(300)}
    rows = [(i, p) for i, products in held.items() for p in products]
    txns = spark.createDataFrame(rows + rows[:50], "order_id bigint, prod_id int")
    counts = Counter(s for products in held.values() for k in range(1, len(products) + 1)
                     for s in itertools.combinations(sorted(products), k))
    # In whole numbers: a thousandth of 300 baskets is less than one.
    least = max(2, -(-round(min_share * 1000) * 300 // 1000))
    want = {(tuple(p for p in s if p != last), last): n
            for s, n in counts.items() if len(s) > 1 and n >= least for last in s}
    got = baskets.product_rules(txns, min_share).collect()
    assert {(tuple(r.antecedent), r.consequent): r.orders for r in got} == want
    for r in got:
        confidence = r.orders / counts[tuple(r.antecedent)]
        assert r.confidence == pytest.approx(confidence)
        assert r.lift == pytest.approx(confidence / (counts[r.consequent,] / 300))


def test_history_is_the_same_in_several_runs(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/customer_lines.parquet")
    back = [("zz", i, f"900001|Ann|{city}|USA|5") for i, city in
            enumerate(["Seattle", "Seattle", "Chicago", "Seattle"])]
    lines = lines.unionByName(spark.createDataFrame(back, CUSTOMER_LINES_SCHEMA))
    want = sorted(map(tuple, customers.merge_history(None, lines).collect()), key=str)
    assert [r[1] for r in want if r[0] == 900001] == [1, 2, 3]

    places = sorted((r.file_name, r.line_no) for r in lines.collect())
    for cut in (places[0], places[len(places) // 3], places[-2]):
        early = f"(file_name, line_no) <= ('{cut[0]}', {cut[1]})"
        stored = None
        for part in (lines.filter(early), lines.filter(f"not {early}"), lines):
            path = new_folder(spark, "history")
            customers.merge_history(stored, part).write.parquet(path)
            stored = spark.read.schema(customers.HISTORY_SCHEMA).parquet(path)
        assert sorted(map(tuple, stored.collect()), key=str) == want

    latest = customers.merge_dimension(None, lines).select(*customers.CUSTOMER_COLUMNS)
    current = stored.filter("to_file is null").select(*customers.CUSTOMER_COLUMNS)
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, latest.collect()))
