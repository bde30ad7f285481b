"""Distributed operators against brute-force Python versions on generated rows with NULLs,
heavy ties and one hot group, under different partitionings."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tally.operators import (
    approx_distinct_with_total, approx_quantiles, first_in_order, heavy_hitters, rank_all,
    positional_percentiles,
)


def generated(spark, n=3000, seed=7, parts=5):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.35 else rnd.choice(["a", "b", "c", None])
        value = None if rnd.random() < 0.05 else float(rnd.choice([50, 60, 70, 75, 80]) if rnd.random() < 0.5
                                                        else rnd.randint(0, 1000) / 10)
        data.append((i, group, value, f"k{rnd.randint(0, 40)}"))
    df = spark.createDataFrame(data, "id long, grp string, v double, key string")
    return data, df.repartition(parts)


def brute_rank(data):
    by_group = defaultdict(list)
    for r in data:
        by_group[r[1]].append(r[2])
    out = {}
    for i, g, v, _ in data:
        if v is None:
            out[i] = 1 + sum(1 for x in by_group[g] if x is not None)
        else:
            out[i] = 1 + sum(1 for x in by_group[g] if x is not None and x > v)
    return out


@pytest.mark.parametrize("parts", [1, 7])
def test_rank_all_matches_brute_force(spark, parts):
    data, df = generated(spark, parts=parts)
    got = {r.id: r.rank for r in rank_all(df, ["grp"], "v").collect()}
    assert got == brute_rank(data)


def test_rank_all_without_groups(spark):
    data, df = generated(spark, n=500)
    flat = [(i, None, v, k) for i, _, v, k in data]
    got = {r.id: r.rank for r in rank_all(df.withColumn("grp", F.lit(None).cast("string")), ["grp"], "v").collect()}
    assert got == brute_rank(flat)


def _order_key(r):
    i, g, v, _ = r
    return (v is not None, v if v is not None else 0, i)


@pytest.mark.parametrize("parts", [1, 6])
def test_positional_percentiles_match_sorted_indexing(spark, parts):
    data, df = generated(spark, parts=parts)
    got = {(r.grp, r.pct): r.id for r in positional_percentiles(
        df, ["grp"], [F.asc_nulls_first("v"), F.asc("id")], [25, 50, 75]).collect()}
    by_group = defaultdict(list)
    for r in data:
        by_group[r[1]].append(r)
    expected = {}
    for g, members in by_group.items():
        ordered = sorted(members, key=_order_key)
        for pct in (25, 50, 75):
            expected[(g, pct)] = ordered[(pct * len(ordered)) // 100][0]
    assert got == expected


def test_first_in_order_picks_the_row_holding_the_maximum(spark):
    data, df = generated(spark)
    got = {r.grp: r.id for r in first_in_order(df, ["grp"], [("v", True, False), ("id", False, True)],
                                               ["id"]).collect()}
    expected = {}
    for g in {r[1] for r in data}:
        members = [r for r in data if r[1] == g]
        best = sorted(members, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))[0]
        expected[g] = best[0]
    assert got == expected


def test_approx_quantiles_rank_error_is_bounded(spark):
    data, df = generated(spark, n=5000)
    got = approx_quantiles(df, ["grp"], "v", [25, 50, 75]).collect()
    assert len(got) == 3 * len({r[1] for r in data if r[2] is not None})
    for r in got:
        vals = sorted(x[2] for x in data if x[1] == r.grp and x[2] is not None)
        n, q = len(vals), r.pct / 100
        below = sum(1 for x in vals if x < r.value)
        at_or_below = sum(1 for x in vals if x <= r.value)
        assert r.value in vals
        assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_approx_distinct_within_five_percent(spark):
    rnd = random.Random(3)
    data = [(rnd.choice(["r1", "r2", None]), f"p{rnd.randint(0, 3000)}") for _ in range(20000)]
    df = spark.createDataFrame(data, "reg string, product string")
    got = {(r.scope, r.reg): r.n for r in approx_distinct_with_total(df, "reg", "product", count_col="n").collect()}
    exact = defaultdict(set)
    for reg, p in data:
        exact[("group", reg)].add(p)
        exact[("all", None)].add(p)
    assert set(got) == set(exact)
    for k, s in exact.items():
        assert abs(got[k] - len(s)) <= 0.05 * len(s)
    empty = spark.createDataFrame([], "reg string, product string")
    assert [tuple(r) for r in approx_distinct_with_total(empty, "reg", "product").collect()] == [("all", None, 0)]


def test_heavy_hitters_bound_the_true_weight(spark):
    rnd = random.Random(5)
    data = [("hot" if rnd.random() < 0.3 else f"p{rnd.randint(0, 5000)}", float(rnd.randint(1, 5)))
            for _ in range(30000)]
    df = spark.createDataFrame(data, "product string, w double").repartition(6)
    got = heavy_hitters(df, "product", "w", counters=100, min_share=0.01).collect()
    truth = Counter()
    for p, w in data:
        truth[p] += w
    total = sum(truth.values())
    assert {r.product for r in got} >= {p for p, w in truth.items() if w > 0.01 * total + total / 100}
    for r in got:
        assert r.estimate <= truth[r.product] + 1e-6
        assert truth[r.product] <= r.estimate + r.max_error + 1e-6
    assert math.isclose(got[0].max_error, total / 100)


def test_register_sales_and_product_revenue_add_up(spark, sf001):
    from tally import reports
    from tally.plans import sales
    totals, products = sales.sales_summary(sales.valued_lines(sales.documents(
        reports.table(spark, sf001, "register_files"))))
    assert totals.agg(F.sum("sales")).first()[0] == products.agg(F.sum("revenue")).first()[0]


def test_positions_spread_a_heavy_tie_over_slices(spark):
    # One value holds most rows; positions must still follow the tie-breaking key.
    data = [(i, "g", 5.0 if i % 10 else float(i)) for i in range(2000)]
    df = spark.createDataFrame(data, "id long, grp string, v double").repartition(4)
    got = {r.pct: r.id for r in positional_percentiles(
        df, ["grp"], [F.asc_nulls_first("v"), F.asc("id")], [25, 50, 75]).collect()}
    ordered = sorted(data, key=lambda r: (r[2], r[0]))
    assert got == {p: ordered[(p * len(ordered)) // 100][0] for p in (25, 50, 75)}
