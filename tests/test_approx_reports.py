"""Approximate reports against exact answers over the sf0.01 tables."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tally import reports
from tally.functions import amount
from tally.plans import sales


def _within_rank(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_average_quartiles_are_within_one_percent_of_rank(spark, sf001):
    by_program = defaultdict(list)
    for r in reports.weighted_average(spark, sf001).collect():
        if r.average is not None:
            by_program[r.program].append(r.average)
    got = reports.average_quantiles_approx(spark, sf001).collect()
    assert {(r.program, r.pct) for r in got} == {(p, q) for p in by_program for q in (25, 50, 75)}
    for r in got:
        assert _within_rank(by_program[r.program], r.pct / 100, r.value)


def test_register_sales_quartiles_are_within_one_percent_of_rank(spark, sf001):
    sales_values = [r.sales for r in reports.register_totals(spark, sf001).collect() if r.sales is not None]
    got = reports.register_sales_quantiles_approx(spark, sf001).collect()
    assert sorted(r.pct for r in got) == [25, 50, 75]
    for r in got:
        assert _within_rank(sales_values, r.pct / 100, r.value)


def test_distinct_products_within_five_percent(spark, sf001):
    lines = reports.line_totals(spark, sf001).where(F.col("product").isNotNull())
    exact = defaultdict(set)
    for r in lines.select("register_id", "product").collect():
        exact[("register", r.register_id)].add(r.product)
        exact[("all", None)].add(r.product)
    got = {(r.scope, r.register_id): r.products for r in reports.distinct_products_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, names in exact.items():
        assert abs(got[key] - len(names)) <= 0.05 * len(names)


def test_heavy_hitter_products_bound_true_units(spark, sf001):
    lines = sales.valued_lines(sales.documents(reports.table(spark, sf001, "register_files")))
    truth = Counter()
    for r in lines.select("product", amount("quantity").alias("q")).collect():
        if r.q is not None and r.q > 0:
            truth[r.product] += float(r.q)
    total = sum(truth.values())
    got = reports.top_products_approx(spark, sf001).collect()
    assert got
    for r in got:
        assert r.units_estimate <= truth[r.product] + 1e-6 <= r.units_estimate + r.max_error + 1e-6
    reported = {r.product for r in got}
    assert {p for p, w in truth.items() if w >= 0.01 * total + total / 1000} <= reported
