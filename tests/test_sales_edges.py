"""Sales semantics on small landing logs built here. Register documents, product names and
file names below are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tally.plans import sales
from tally.functions import amount, line_value

from tests.helpers import T0, item, register_files, rows


def lines_of(spark, docs):
    return sales.valued_lines(sales.documents(register_files(spark, docs)))


def values(spark, pairs):
    df = spark.createDataFrame(pairs, "q string, p string")
    return [r[0] for r in df.select(line_value("q", "p")).collect()]


def test_line_value_is_exact_and_truncated(spark, ansi):
    assert values(spark, [("x", "5"), ("100", "0.29"), ("1.5", "3"), ("-1.5", "3"),
                          ("100000", "100000"), (" 3 ", "10"), ("1,5", "2"), ("", "2"),
                          ("$1200", "1"), (None, "1"), ("2", "1.200,00"), ("3", "gratis"),
                          ("123456789012345", "1"), ("0.33335", "3")]) == [
        None, 29, 4, -4, 10_000_000_000, 30, None, None, None, None, None, None, None, 1]


def test_amount_rounds_half_up_to_four_places(spark):
    df = spark.createDataFrame([("0.00005",), ("-0.00005",), ("12345678901234",), ("+7",)], "t string")
    got = [r[0] for r in df.select(amount("t").cast("string")).collect()]
    assert got == ["0.0001", "-0.0001", "12345678901234.0000", "7.0000"]


def test_units_truncate_after_summing_and_money_per_line(spark):
    doc = {"numero_caja": "1", "compras": [[item("oats", "1.5", "3"), item("oats", "1.5", "3")]]}
    lines = lines_of(spark, [("reg1_a.json", doc)])
    assert [r.line_total for r in lines.collect()] == [4, 4]
    assert rows(sales.register_totals(lines)) == [("1", 8)]
    assert rows(sales.product_totals(lines)) == [("oats", 3, 8)]


def test_malformed_and_non_data_files_contribute_nothing(spark):
    good = {"numero_caja": "2", "compras": [[item("milk", "1", "400")]]}
    docs = [("reg2_a.json", good),
            ("reg2_b.json", '{"numero_caja": "2", "compras": [[{"nombre": "milk", "cantidad": "1"'),
            ("reg2_c.txt", good), ("_reg2_d.json", good), ("reg2_e.json.tmp", good),
            ("reg2_f.json", {"numero_caja": "2", "compras": "not a list"}),
            ("reg2_g.json", {"numero_caja": "2", "compras": [["not an item"]]})]
    parsed = sales.documents(register_files(spark, docs))
    assert sorted(r.file_name for r in sales.malformed_files(parsed).collect()) == [
        "reg2_b.json", "reg2_f.json", "reg2_g.json"]
    assert rows(sales.register_totals(sales.valued_lines(parsed))) == [("2", 400)]


def test_latest_delivery_of_a_name_wins(spark):
    first = {"numero_caja": "3", "compras": [[item("tea", "1", "100")]]}
    second = {"numero_caja": "3", "compras": [[item("tea", "2", "100")]]}
    later = T0 + dt.timedelta(hours=3)
    docs = [("reg3_a.json", first, T0, T0), ("reg3_a.json", second, T0, later)]
    lines = lines_of(spark, docs)
    assert rows(sales.register_totals(lines)) == [("3", 200)]


@pytest.fixture(params=["true", "false"], ids=["ansi", "no-ansi"])
def ansi(spark, request):
    """Run a test under both settings of ANSI mode; results must not depend on it."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_null_and_empty_purchases(spark, ansi):
    docs = [("reg4_a.json", {"numero_caja": "4", "compras": [[item("tea", "1", "5")], [], None]}),
            ("reg5_a.json", {"numero_caja": "5", "compras": []}),
            ("reg6_a.json", {"numero_caja": "6", "compras": None}),
            ("reg7_a.json", {"numero_caja": 7, "compras": [[None, item("tea", 2, 5.5)]]})]
    parsed = sales.documents(register_files(spark, docs))
    assert rows(sales.document_sizes(parsed).select("register_id", "n_purchases", "n_items")) == [
        ("4", 3, 1), ("5", 0, 0), ("6", None, None), ("7", 1, 2)]
    assert rows(sales.purchases(parsed).select("register_id", "purchase_pos", "n_items")) == [
        ("4", 0, 1), ("4", 1, 0), ("4", 2, None), ("7", 0, 2)]
    lines = sales.valued_lines(parsed)
    assert rows(sales.line_totals(lines).select("register_id", "item_pos", "quantity", "product", "line_total")) == [
        ("4", 0, "1", "tea", 5), ("7", 0, None, None, None), ("7", 1, "2", "tea", 11)]
    assert rows(sales.register_totals(lines)) == [("4", 5), ("7", 11)]
    assert rows(sales.purchase_totals(parsed).select("register_id", "n_items", "value")) == [
        ("4", 1, 5), ("7", 2, 11)]
    invalid = sales.invalid_items(lines).select("register_id", "reason").collect()
    assert [tuple(r) for r in invalid] == [("7", "quantity")]


def test_register_ids_compare_as_text_and_ties_go_to_smaller_id(spark):
    totals = spark.createDataFrame([("2", 10), ("10", 10), ("07", 5), ("7", 5)], "register_id string, sales long")
    assert rows(sales.top_register(totals)) == [("10", 10)]
    assert rows(sales.bottom_register(totals)) == [("07", 5)]
    assert rows(sales.register_count(totals)) == [(4,)]


def test_null_sales_rank_lowest(spark):
    totals = spark.createDataFrame([("a", None), ("b", 1)], "register_id string, sales long")
    assert rows(sales.top_register(totals)) == [("b", 1)]
    assert rows(sales.bottom_register(totals)) == [("a", None)]


def test_percentiles_take_floor_position_without_interpolation(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 20), ("c", 30), ("d", 40)], "register_id string, sales long")
    assert rows(sales.register_percentiles(totals)) == [(25, "b", 20), (50, "c", 30), (75, "d", 40)]
    one = spark.createDataFrame([("z", 3)], "register_id string, sales long")
    assert rows(sales.register_percentiles(one)) == [(25, "z", 3), (50, "z", 3), (75, "z", 3)]


def test_metrics_without_data_are_seven_nulls(spark):
    totals = spark.createDataFrame([], "register_id string, sales long")
    products = spark.createDataFrame([], "product string, units long, revenue long")
    got = [tuple(r) for r in sales.sales_metrics(totals, products).collect()]
    assert got == [(m, None) for m in ("caja_mas_ventas", "caja_menos_ventas", "percen_25_cajas",
                                       "percen_50_cajas", "percen_75_cajas", "prod_mas_vendido",
                                       "prod_mayor_ingreso")]
    assert sales.top_register(totals).count() == 0
    assert sales.register_percentiles(totals).count() == 0


def test_metrics_name_winners(spark):
    docs = [("r1.json", {"numero_caja": "1", "compras": [[item("tea", "3", "10")]]}),
            ("r2.json", {"numero_caja": "2", "compras": [[item("cake", "1", "100")]]}),
            ("r3.json", {"numero_caja": "3", "compras": [[item("tea", "1", "10")]]})]
    totals, products = sales.sales_summary(lines_of(spark, docs))
    got = dict(tuple(r) for r in sales.sales_metrics(totals, products).collect())
    assert got == {"caja_mas_ventas": "2", "caja_menos_ventas": "3", "percen_25_cajas": "3",
                   "percen_50_cajas": "1", "percen_75_cajas": "2", "prod_mas_vendido": "tea",
                   "prod_mayor_ingreso": "cake"}


def test_products_group_exactly_as_written_and_variants_are_found(spark):
    nfc, nfd = "Caf\u00e9", "Cafe\u0301"
    docs = [("r1.json", {"numero_caja": "1", "compras": [[item("Tea", "1", "1"), item("tea", "1", "1"),
                                                          item("Tea ", "1", "1"), item(nfc, "1", "1"),
                                                          item(nfd, "1", "1"), item(nfd, "2", "1"),
                                                          item("Milk", "1", "1")]]})]
    lines = lines_of(spark, docs)
    assert sales.product_totals(lines).count() == 6
    variants = {tuple(r) for r in sales.product_name_variants(lines).collect()}
    assert variants == {("tea", "Tea", 1), ("tea", "tea", 1), ("tea", "Tea ", 1),
                        ("caf\u00e9", nfc, 1), ("caf\u00e9", nfd, 2)}


def test_daily_sales_use_the_utc_closing_day(spark):
    late = dt.datetime(2026, 3, 2, 23, 59, 59, tzinfo=dt.timezone.utc)
    docs = [("r1_a.json", {"numero_caja": "1", "compras": [[item("tea", "1", "10")]]}, late,
             late + dt.timedelta(days=3)),
            ("r1_b.json", {"numero_caja": "1", "compras": [[item("tea", "1", "5")]]}, late + dt.timedelta(seconds=1))]
    lines = lines_of(spark, docs)
    got = rows(sales.daily_register_sales(lines))
    assert got == [("1", dt.date(2026, 3, 2), 10, 1), ("1", dt.date(2026, 3, 3), 5, 1)]
    current = sales.current_files(register_files(spark, docs))
    late_rows = sales.late_files(current).select("file_name", F.round("delay_hours", 3)).collect()
    assert [tuple(r) for r in late_rows] == [("r1_a.json", 72.0)]


def test_redeliveries_report_the_kept_file_and_body_changes(spark):
    later = T0 + dt.timedelta(hours=2)
    same = {"numero_caja": "1", "compras": [[item("tea", "1", "10")]]}
    docs = [("r1_a.json", same, T0, T0), ("r1_a.json", same, T0, later),
            ("r2_a.json", same, T0, T0), ("r2_a.json", {"numero_caja": "2", "compras": []}, T0, later),
            ("r3_a.json", same, T0, T0)]
    got = {r.file_name: (r.deliveries, r.kept_file_id, r.bodies_differ)
           for r in sales.redelivered_files(register_files(spark, docs)).collect()}
    assert got == {"r1_a.json": (2, 2, False), "r2_a.json": (2, 4, True)}


def test_basket_stats_and_price_points(spark):
    docs = [("r1.json", {"numero_caja": "1", "compras": [[item("tea", "1", "10"), item("tea", "2", "12")],
                                                         [item("pie", "1", "x")], []]})]
    parsed = sales.documents(register_files(spark, docs))
    stats = [tuple(r) for r in sales.register_basket_stats(sales.purchase_totals(parsed)).collect()]
    assert stats == [("1", 2, 3, 1.5, 34.0, 34)]
    points = {r.product: (r.priced_lines, r.prices, float(r.min_price), float(r.max_price))
              for r in sales.product_price_points(sales.valued_lines(parsed)).collect()}
    assert points == {"tea": (2, 2, 10.0, 12.0)}


def test_arrival_delays_per_register(spark):
    doc = {"numero_caja": "1", "compras": [[item("tea", "1", "10")]]}
    docs = [("r1_a.json", doc, T0, T0 + dt.timedelta(hours=2)),
            ("r1_b.json", doc, T0, T0 + dt.timedelta(hours=30)),
            ("r1_c.json", "{oops", T0, T0 + dt.timedelta(hours=1))]
    current = sales.current_files(register_files(spark, docs))
    got = rows(sales.register_arrival_delays(current))
    assert got == [("1", 2, 1, 16.0, 30.0), (None, 1, 0, 1.0, 1.0)]
