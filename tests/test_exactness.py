"""Amounts, texts and files at the edges: nothing may be lost or changed without an error.

Register documents, names and amounts are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tally.operators import heavy_hitters
from tally.plans import jobs, sales
from tally.sources import read_courses_csv, read_register_folder, read_students_csv
from tally.sources.csv_files import stage_single_csv
from tally.streaming import lines_so_far, merge_deliveries, run_register_sales_stream, stored_latest_deliveries
from tests.helpers import T0, item, register_files

HUGE = "3000000000000"


def _lines(spark, *purchases):
    return sales.valued_lines(sales.documents(register_files(spark, [
        (f"r{i}.json", {"numero_caja": "1", "compras": [list(p)]}) for i, p in enumerate(purchases)])))


def test_a_line_beyond_64_bits_stops_the_job(spark):
    with pytest.raises(PySparkException, match="exceeds 64 bits"):
        sales.register_totals(_lines(spark, [item("a", "90000000", "90000000000000")])).collect()


def test_register_and_day_totals_beyond_64_bits_stop_the_job(spark):
    lines = _lines(spark, [item("a", "2000000", HUGE)], [item("a", "2000000", HUGE)])
    for total in (sales.register_totals, sales.daily_register_sales, sales.product_totals):
        with pytest.raises(PySparkException, match="exceeds 64 bits"):
            total(lines).collect()


def test_a_total_that_fits_may_pass_beyond_64_bits_on_the_way(spark):
    lines = _lines(spark, [item("a", "2000000", HUGE), item("a", "2000000", HUGE), item("a", "-2000000", HUGE)])
    assert sales.register_totals(lines).first().sales == 6 * 10**18


@pytest.mark.parametrize("body", [
    '{"numero_caja":"1","compras":[]} junk', '{"numero_caja":"1"}{"numero_caja":"2"}', '{"numero_caja":"1"},{"numero_caja":"2"}',
    "{'numero_caja':'1','compras':[]}", '{"numero_caja":NaN}', '{"numero_caja":"1","compras":[', "[]", "null", "7", "",
    '{"numero_caja":"1","compras":[[{"cantidad":007}]]}', '{"numero_caja":"1"},"x":1', '{"compras":5}'])
def test_only_one_json_object_is_a_register_document(spark, body):
    docs = sales.documents(register_files(spark, [("r1.json", body)]))
    assert [r.malformed for r in docs.collect()] == [True]
    with pytest.raises(PySparkException, match="malformed register file r1.json"):
        sales.documents(register_files(spark, [("r1.json", body)]), "FAILFAST").collect()


def test_unquoted_numbers_keep_their_text(spark):
    body = ('{"numero_caja": 17, "compras": [[{"nombre": "a \\"5\\" b", "cantidad": 0.0005, "precio_unitario": 12345678.50},'
            ' {"nombre": "7, 8]", "cantidad": 1e3,\n"precio_unitario": -2 }]]}')
    rows = sales.items(sales.documents(register_files(spark, [("r1.json", body)]))).collect()
    assert [(r.register_id, r.product, r.quantity, r.unit_price) for r in rows] == [
        ("17", 'a "5" b', "0.0005", "12345678.50"), ("17", "7, 8]", "1e3", "-2")]


def test_csv_text_is_read_as_written(spark, tmp_path):
    (tmp_path / "students.csv").write_text('1,"",Law\n2,"Ana\nMaria",Law\n3,,Law\n')
    rows = read_students_csv(spark, str(tmp_path / "students.csv")).collect()
    assert [tuple(r) for r in rows] == [(1, "", "Law"), (2, "Ana\nMaria", "Law"), (3, None, "Law")]
    (tmp_path / "courses.csv").write_text('1,x,"Law\nand more"\n')
    assert [tuple(r) for r in read_courses_csv(spark, str(tmp_path / "courses.csv")).collect()] == [(1, None, "Law\nand more")]


def test_single_file_is_sorted_by_the_task_that_writes_it(spark, tmp_path):
    rows = spark.range(1000).repartition(7).select(F.col("id").cast("string").alias("k"), F.pmod(F.xxhash64("id"), F.lit(97)).alias("v"))
    staging = stage_single_csv(rows, str(tmp_path / "out.csv"), ["k", "v"], [F.desc("v"), "k"])
    lines = spark.read.csv(staging, header=True).collect()
    assert [(-int(r.v), r.k) for r in lines] == sorted((-int(r.v), r.k) for r in lines)


def test_equal_names_in_different_folders_both_count(spark, tmp_path):
    for store, price in (("s 1", "10"), ("s+2", "25")):
        (tmp_path / store).mkdir()
        (tmp_path / store / "r1.json").write_text(
            f'{{"numero_caja":"1","compras":[[{{"nombre":"a","cantidad":"1","precio_unitario":"{price}"}}]]}}')
    (tmp_path / "s 1" / "bad.json").write_text("{")
    files = read_register_folder(spark, str(tmp_path), recursive=True)
    assert {r.file_name for r in files.collect()} == {"s 1/r1.json", "s+2/r1.json", "s 1/bad.json"}
    jobs.register_sales_job(files, str(tmp_path / "out"))
    assert (tmp_path / "out" / "total_cajas.csv").read_text().splitlines()[1] == "1,35"
    listed = spark.read.parquet(str(tmp_path / "out" / "_malformed_files")).collect()
    assert [r.file_name for r in listed] == ["s 1/bad.json"]


def test_heavy_hitters_keep_keys_just_above_the_share(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") < 201, "heavy").otherwise(F.concat(F.lit("k"), "id")).alias("key"),
                                      F.lit(1).alias("w"))
    assert "heavy" in {r.key for r in heavy_hitters(rows, "key", "w", counters=200, min_share=0.01).collect()}


def test_a_delivery_in_two_batches_counts_once(spark, tmp_path):
    path = str(tmp_path / "latest")
    batch = register_files(spark, [("r1.json", "{}")])
    merge_deliveries(path, "one", batch)
    merge_deliveries(path, "two", batch)
    assert [r.deliveries for r in stored_latest_deliveries(spark, path).collect()] == [1]


def test_stream_totals_beyond_64_bits_stop_the_job(spark, tmp_path):
    body = {"numero_caja": "1", "compras": [[item("a", "2000000", HUGE), item("a", "2000000", HUGE)]]}
    register_files(spark, [("a.json", body)]).write.parquet(str(tmp_path / "in"))
    run_register_sales_stream(spark, str(tmp_path / "in"), str(tmp_path / "checkpoint"), str(tmp_path / "files"))
    with pytest.raises(PySparkException, match="exceeds 64 bits"):
        sales.register_totals(lines_so_far(spark, str(tmp_path / "files"))).collect()


@pytest.mark.parametrize("body", [
    '{"numero_caja":"1"}],"end":"1","x":[{}', '{"numero_caja":"1"}],"x":[{}', '{"numero_caja":"1","compras":[]} ] , "end" : "1", "y": [[]'])
def test_a_body_that_closes_what_is_around_it_is_malformed(spark, body):
    good = '{"compras":[[{"nombre":"],\\"end\\":\\"1\\"","cantidad":"1","precio_unitario":"2"}]],"numero_caja":"1"}'
    docs = sales.documents(register_files(spark, [("a.json", body), ("b.json", good)]))
    assert sorted((r.file_name, r.malformed) for r in docs.collect()) == [("a.json", True), ("b.json", False)]


def test_a_malformed_file_refuses_its_hour(spark, tmp_path):
    doc = lambda price: {"numero_caja": "1", "compras": [[item("a", "1", price)]]}
    at = lambda hour, minute: dt.datetime(2026, 3, 2, hour, minute, tzinfo=dt.timezone.utc)
    files = register_files(spark, [
        ("a.json", doc("5"), T0, at(9, 0)), ("b.json", doc("7"), T0, at(9, 59)), ("c.json", doc("9"), T0, at(10, 0)),
        ("d.json", "{", T0, at(10, 30)), ("e.json", "{", T0, at(11, 0)), ("e.json", doc("x"), T0, at(12, 0))])
    for _ in range(2):
        found = jobs.strict_register_load_job(files, str(tmp_path / "items"), str(tmp_path / "refused"))
        assert [tuple(r)[1:] for r in found.orderBy("batch_start").collect()] == [
            (2, 0, None, "loaded", 12), (2, 1, 4, "refused", None), (1, 0, None, "loaded", None)]
        assert sorted(r.unit_price for r in spark.read.parquet(str(tmp_path / "items")).collect()) == ["5", "7", "x"]
        assert [r.file_name for r in spark.read.parquet(str(tmp_path / "refused")).collect()] == ["d.json"]


def test_fractions_of_units_add_up_exactly_in_approximate_totals(spark):
    weights = spark.createDataFrame([("a", "0.1")] * 3 + [("b", "0.7")], "k string, w string").withColumn("w", F.col("w").cast("decimal(18,4)"))
    assert sorted((r.k, r.estimate) for r in heavy_hitters(weights, "k", "w").collect()) == [("a", 0.3), ("b", 0.7)]
