"""Price list, demand forecast, refund audit and product master against plain counting.

Register documents and products are made up for the tests.
"""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

from tally.plans import demand_forecast, price_history, product_master, refund_audit, sales
from tests.helpers import T0, item, register_files, rows

DAY = dt.timedelta(days=1)


def random_lines(spark, seed, products=("tea", "Tea", None), files=60, days=40):
    """Valued lines of random files, refunds and unreadable fields among them."""
    rng = random.Random(seed)
    price, quantity = ["1", "1.00", "2.5", "x", None], ["1", "2", "0.25", "-1", "-2", "0", "x", None]
    docs = [(f"f{i}.json", {"numero_caja": "1", "compras": [[item(rng.choice(products), rng.choice(quantity), rng.choice(price))
                                                             for _ in range(rng.randint(0, 5))] for _ in range(3)]},
             T0 + rng.randint(0, days) * DAY) for i in range(files)]
    return sales.valued_lines(sales.documents(register_files(spark, docs)))


def number(text):
    return None if text in (None, "x") else Decimal(text)


def audited(lines):
    balance, out = defaultdict(Decimal), []
    for r in sorted(lines.collect(), key=lambda r: (r.closed_at, r.file_id, r.purchase_pos, r.item_pos)):
        price, quantity = number(r.unit_price), number(r.quantity)
        if price is None or not quantity:
            continue
        key = (r.product, price)
        if quantity < 0:
            covered = min(balance[key], -quantity)
            out.append((r.file_id, r.purchase_pos, r.item_pos, r.product, float(price), float(-quantity), float(-quantity - covered)))
            balance[key] -= covered
        else:
            balance[key] += quantity
    return sorted(out, key=str)


def test_refunds_take_what_earlier_sales_left(spark):
    # Two products only, so that each balance runs through several slices.
    for seed, products in enumerate([("tea",), ("tea", "Tea", None)]):
        lines = random_lines(spark, seed, products, files=150)
        found = refund_audit.refund_audit(lines)
        assert sorted(rows(found.drop("register_id")), key=str) == audited(lines) != []
        assert found.where("uncovered > 0").count() > 0 and found.where("uncovered = 0").count() > 0
    assert refund_audit.refund_audit(lines.limit(0)).collect() == []


def test_slices_are_summed_once_for_refunds_and_for_later_slices(spark):
    plan = refund_audit.refund_audit(random_lines(spark, 3))._jdf.queryExecution().optimizedPlan().toString()
    # Summing needs the lines dealt by slice; what is left to do only adds up the slices.
    assert "windowspecdefinition(_slice" not in plan and "windowspecdefinition(product" in plan


def test_refunds_keep_their_missing_register_and_product(spark):
    sold = lambda register, *items: {"numero_caja": register, "compras": [[item(*i) for i in items]]}
    files = register_files(spark, [("a.json", sold(None, (None, "2", "5"), ("tea", "-1", "5"))), ("b.json", sold("7", (None, "-3", "5.00"), ("tea", "1", "5")))])
    found = refund_audit.refund_audit(sales.valued_lines(sales.documents(files))).select("file_id", "register_id", "product", "refunded", "uncovered")
    assert rows(found) == [(1, None, "tea", 1.0, 1.0), (2, "7", None, 3.0, 1.0)]


def test_prices_hold_until_another_one_is_the_most_frequent(spark):
    sold = [(0, ["5", "5.00", "7"]), (1, ["x", None]), (3, ["5"]), (4, ["5", "6"]), (9, ["6"]), (10, ["5"])]
    files = register_files(spark, [(f"d{day}.json", {"numero_caja": "1", "compras": [[item("tea", "x", price) for price in prices]]}, T0 + day * DAY)
                                   for day, prices in sold])
    on = lambda day: (T0 + day * DAY).date()
    assert set(map(tuple, price_history.price_history(sales.valued_lines(sales.documents(files))).collect())) == {
        ("tea", on(0), on(3), 5, 4, 1), ("tea", on(4), on(9), 6, 3, 1), ("tea", on(10), None, 5, 1, 0)}


def forecasts(lines):
    units = defaultdict(Counter)
    for r in lines.collect():
        if number(r.quantity) is not None:
            day = r.closed_at.date()
            units[r.product][day - dt.timedelta(days=day.weekday())] += number(r.quantity)
    week, out = max(w for weeks in units.values() for w in weeks), []
    for product, weeks in units.items():
        first = min(weeks)
        series = [float(weeks[first + 7 * i * DAY]) for i in range((week - first).days // 7)]
        tried = []
        for tenths in range(1, 10):
            level, errors = (series or [0])[0], 0.0
            for value in series[1:]:
                errors += (value - level) ** 2
                level += tenths / 10 * (value - level)
            tried.append((errors, level))
        errors, level = next(t for t in tried if t[0] <= min(tried)[0] * (1 + 1e-9))
        if series:
            out.append((product, week, len(series), round(level, 9), round(math.sqrt(errors / (len(series) - 1)), 9) if len(series) > 1 else None))
    return sorted(out, key=str)


def test_forecasts_follow_the_best_weight(spark):
    products = ["tea", "Tea", None, *(f"rare {i}" for i in range(40))]
    for days in (5, 12, 80):
        lines = random_lines(spark, days, products, days=days)
        assert sorted(rows(demand_forecast.demand_forecast(lines)), key=str) == forecasts(lines)
    assert demand_forecast.demand_forecast(lines.limit(0)).collect() == []


def test_spellings_share_one_product(spark, tmp_path):
    names = ["Té", "té", " TÉ ", "te\u0301", "Té", "pan", None]
    files = register_files(spark, [("a.json", {"numero_caja": "1", "compras": [[item(name, "1.5", "10") for name in names]]}),
                                   ("b.json", {"numero_caja": "1", "compras": [[item("PAN", "x", "10")]]})])
    master = product_master.product_master_job(sales.valued_lines(sales.documents(files)), str(tmp_path / "spellings"))
    assert set(map(tuple, master.collect())) == {
        (None, None, 0, 1, 1, 15), ("pan", "PAN", 2, 2, 1, 15), ("té", "Té", 4, 5, 7, 75)}
    assert set(map(tuple, spark.read.parquet(str(tmp_path / "spellings")).collect())) == {
        (" TÉ ", "Té"), ("PAN", "PAN"), ("Té", "Té"), ("pan", "PAN"), ("te\u0301", "Té"), ("té", "Té")}
