"""Distinct-count estimates, histogram quantiles and heavy hitters against exact answers."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from shelfwise.operators.sketches import approx_distinct, heavy_hitters, histogram_quantiles
from shelfwise.plans.insights import approx_distinct_books_by_location


def _rows(seed=3):
    rng = random.Random(seed)
    rows = []
    for g in range(40):
        size = rng.choice([1, 3, 10, 200, 3000])
        for _ in range(size):
            rows.append((f"g{g}", rng.randint(0, size), rng.randint(0, 11)))
    rows += [("hot", 1, 5)] * 5000  # one key holding a large share of all rows
    return rows


def test_approx_distinct_within_bounds(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v long, r int")
    est = {r["g"]: r["d"] for r in approx_distinct(df, "g", "v", "d").collect()}
    exact = defaultdict(set)
    for g, v, _ in rows:
        exact[g].add(v)
    for g, values in exact.items():
        e = len(values)
        assert abs(est[g] - e) <= 0.3 * e + 2


def test_histogram_quantiles_hit_target_rank(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "g string, v long, r int")
    got = {r["g"]: r for r in histogram_quantiles(df, "g", "r", {"median": 0.5, "p90": 0.9}).collect()}
    by_group = defaultdict(list)
    for g, _, r in rows:
        by_group[g].append(r)
    for g, values in by_group.items():
        values.sort()
        n = len(values)
        assert got[g]["n"] == n
        for col, q in (("median", 0.5), ("p90", 0.9)):
            assert got[g][col] == values[math.ceil(q * n) - 1]


def test_heavy_hitters_exact_threshold(spark):
    rows = _rows(9)
    df = spark.createDataFrame(rows, "g string, v long, r int")
    got = {r["g"]: r["c"] for r in heavy_hitters(df, "g", 0.05, "c").collect()}
    counts = Counter(g for g, _, _ in rows)
    assert got == {g: c for g, c in counts.items() if c >= 0.05 * len(rows)}


def test_registers_of_locations_are_not_exchanged(spark):
    silver = spark.range(0, 4000, 1, 8).selectExpr("concat('town ', id % 100) AS location", "cast(id AS string) AS isbn")
    estimates = approx_distinct_books_by_location(silver)
    plan = estimates._jdf.queryExecution().executedPlan().toString()
    assert "approx_count_distinct" not in plan[plan.index("Exchange"):]
    assert all(abs(r["books"] - 40) <= 14 for r in estimates.collect())
