"""CSV sinks: headers, ordering, replacement and exact round trips. Product names and
register ids below are made up for the tests."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally import reports
from tally.plans import jobs
from tally.sources import read_csv_report, write_csv, write_single_csv

from tests.helpers import item, register_files, rows

UNITS = T.StructType([T.StructField("product", T.StringType()), T.StructField("units", T.LongType())])


def test_write_csv_replaces_and_round_trips_awkward_text(spark, tmp_path):
    target = str(tmp_path / "units")
    write_csv(spark.createDataFrame([("old", 1)], UNITS), target)
    awkward = [("a, b", 1), ('say "hi"', 2), ("two\nlines", 3), (" padded ", 4), (None, 5), ("", 6)]
    write_csv(spark.createDataFrame(awkward, UNITS), target)
    assert rows(read_csv_report(spark, target, UNITS)) == rows(spark.createDataFrame(awkward, UNITS))


def test_single_csv_is_one_ordered_file_with_header(spark, tmp_path):
    target = str(tmp_path / "out" / "total_cajas.csv")
    df = spark.createDataFrame([("2", 10), ("10", 10), ("7", 30), (None, None), ("1", 5)],
                               "register_id string, sales long").repartition(3)
    order = [F.desc_nulls_last("sales"), F.asc_nulls_first("register_id")]
    write_single_csv(df.where("sales < 100 or sales is null"), target, ("numero_caja", "Total Caja"), order)
    write_single_csv(df, target, ("numero_caja", "Total Caja"), order)
    assert os.listdir(tmp_path / "out") == ["total_cajas.csv"]
    with open(target, encoding="utf-8") as f:
        assert f.read().splitlines() == ["numero_caja,Total Caja", "7,30", "10,10", "2,10", "1,5", ","]
    numbered = reports.read_numbered_report(
        spark, target, T.StructType([T.StructField("register_id", T.StringType()),
                                     T.StructField("sales", T.LongType())]))
    assert [tuple(r) for r in numbered.orderBy("pos").collect()] == [
        (1, "7", 30), (2, "10", 10), (3, "2", 10), (4, "1", 5), (5, None, None)]


def test_sales_job_writes_three_reports(spark, tmp_path):
    docs = [("r1.json", {"numero_caja": "1", "compras": [[item("tea", "3", "10")]]}),
            ("r2.json", {"numero_caja": "2", "compras": [[item("cake", "1", "100")]]}),
            ("r3.json", '{"numero_caja": "3", "compras": [[')]
    out = str(tmp_path / "reports")
    metrics = jobs.register_sales_job(register_files(spark, docs), out, str(tmp_path / "quarantine"))
    assert sorted(os.listdir(out)) == ["metricas.csv", "total_cajas.csv", "total_productos.csv"]
    read = lambda n: open(os.path.join(out, n), encoding="utf-8").read().splitlines()
    assert read("total_productos.csv") == ["Nombre,Total", "tea,3", "cake,1"]
    assert read("total_cajas.csv") == ["numero_caja,Total Caja", "2,100", "1,30"]
    assert read("metricas.csv") == ["Metricas,Valor", "caja_mas_ventas,2", "caja_menos_ventas,1",
                                    "percen_25_cajas,1", "percen_50_cajas,2", "percen_75_cajas,2",
                                    "prod_mas_vendido,tea", "prod_mayor_ingreso,cake"]
    assert len(metrics.collect()) == 7
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert [r.file_name for r in quarantined] == ["r3.json"]


def test_ingest_rerun_leaves_the_same_tables(spark, tmp_path):
    docs = [("r1.json", {"numero_caja": "1", "compras": [[item("tea", "3", "10"), item("pie", "1", "2")]]}),
            ("r2.json", "{broken")]
    files = register_files(spark, docs)
    first = rows(jobs.register_files_ingest(files, str(tmp_path / "items"), str(tmp_path / "bad")))
    second = rows(jobs.register_files_ingest(files, str(tmp_path / "items"), str(tmp_path / "bad")))
    assert first == second and len(first) == 2
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == [(2, "r2.json")]


def test_sales_job_over_a_folder_of_json_files(spark, tmp_path):
    import json
    from tally.sources import read_register_folder
    folder = tmp_path / "registers"
    folder.mkdir()
    # Made-up register documents, one pretty-printed, plus files that are not data files.
    (folder / "caja1.json").write_text(json.dumps(
        {"numero_caja": "1", "compras": [[item("tea", "3", "10")]]}, indent="\t"), encoding="utf-8")
    (folder / "caja2.json").write_text(json.dumps(
        {"numero_caja": "2", "compras": [[item("cake", "1", "100"), item("tea", "1", "10")]]}), encoding="utf-8")
    (folder / "notes.txt").write_text('{"numero_caja": "9", "compras": [[]]}', encoding="utf-8")
    (folder / "_caja3.json").write_text('{"numero_caja": "3", "compras": []}', encoding="utf-8")
    files = read_register_folder(spark, str(folder))
    assert sorted(r.file_name for r in files.collect()) == ["caja1.json", "caja2.json"]
    out = str(tmp_path / "reports")
    metrics = dict(tuple(r) for r in jobs.register_sales_job(files, out).collect())
    assert metrics["caja_mas_ventas"] == "2" and metrics["prod_mas_vendido"] == "tea"
    with open(os.path.join(out, "total_cajas.csv"), encoding="utf-8") as f:
        assert f.read().splitlines() == ["numero_caja,Total Caja", "2,110", "1,30"]
