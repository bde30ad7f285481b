"""Streams and merges: split input, restarts, redeliveries and replayed batches end with the
batch answer. Register documents and file names below are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tally.plans import academic, sales
from tally.streaming import (
    lines_so_far, malformed_so_far, merge_deliveries, merge_grade_batch, run_register_sales_stream,
    run_top_students_stream, stored_latest_deliveries, stored_student_totals, top_students_so_far,
)

from tests.helpers import T0, frame, item, register_files, rows


def deliveries(spark):
    hour = dt.timedelta(hours=1)
    docs = [
        ("r1_a.json", {"numero_caja": "1", "compras": [[item("tea", "1.5", "10"), item("pie", "x", "3")]]}, T0, T0),
        ("r2_a.json", {"numero_caja": "2", "compras": [[item("tea", "2", "10")], []]}, T0, T0 + hour),
        ("r2_b.json", '{"numero_caja": "2", "compras": [[', T0, T0 + 2 * hour),
        ("r3_a.txt", {"numero_caja": "3", "compras": [[item("cake", "9", "99")]]}, T0, T0 + 3 * hour),
        # Redelivery of r1_a.json with a different body: only this later one may count.
        ("r1_a.json", {"numero_caja": "1", "compras": [[item("tea", "1.5", "20")]]}, T0, T0 + 4 * hour),
        ("r4_a.json", {"numero_caja": None, "compras": [[item(None, "1", "5")]]}, T0 - 20 * hour, T0 + 5 * hour),
        ("r2_a.json", {"numero_caja": "2", "compras": [[item("tea", "2", "10")], []]}, T0, T0 + 6 * hour),
    ]
    return register_files(spark, docs)


def write_in_parts(df, folder, parts):
    ordered = df.orderBy("arrived_at").collect()[:4]
    size = -(-len(ordered) // parts)
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{i}")


def test_register_stream_survives_restarts_and_redeliveries(spark, tmp_path):
    files = deliveries(spark)
    source = tmp_path / "landing"
    write_in_parts(files, str(source / "first"), 2)
    checkpoint, output = str(tmp_path / "checkpoint"), str(tmp_path / "files")
    # Each delivery batch lands as its own sub-folder; the stream reads them all by glob.
    landing = str(source / "first" / "*")
    run_register_sales_stream(spark, landing, checkpoint, output, max_files_per_trigger=1)
    # Later arrivals land beside the first ones; the restarted job resumes from its checkpoint.
    rest = files.orderBy("arrived_at").collect()[4:]
    spark.createDataFrame(rest, files.schema).coalesce(1).write.parquet(str(source / "first" / "part9"))
    run_register_sales_stream(spark, landing, checkpoint, output, max_files_per_trigger=1)
    assert rows(malformed_so_far(spark, output)) == rows(sales.malformed_files(sales.documents(files)))
    assert [r.file_name for r in malformed_so_far(spark, output).collect()] == ["r2_b.json"]

    lines = sales.valued_lines(sales.documents(files))
    totals, products = sales.sales_summary(lines)
    kept = lines_so_far(spark, output)
    assert rows(sales.register_totals(kept)) == rows(totals)
    assert rows(sales.product_totals(kept)) == rows(products)
    assert rows(sales.sales_metrics(*sales.sales_summary(kept))) == rows(sales.sales_metrics(totals, products))
    assert rows(totals) == [("1", 30), ("2", 20), (None, 5)]


def test_grades_stream_matches_batch_ranking(spark, tmp_path):
    students = frame(spark, "students", [(1, "a", "P"), (2, "b", "P"), (3, "c", "Q"), (3, "c", "R"), (4, "d", "P")])
    courses = frame(spark, "courses", [(10, 2, "P"), (11, 3, "Q"), (11, 1, "Z")])
    grades = frame(spark, "grades", [(1, 10, 90), (1, 10, 90), (2, 11, 95), (3, 11, 70), (4, 10, None),
                                     (2, 10, 50), (5, 10, 80), (None, 10, 70), (1, 11, 60)])
    source = str(tmp_path / "grades")
    for i, chunk in enumerate([grades.collect()[:3], grades.collect()[3:6], grades.collect()[6:]]):
        spark.createDataFrame(chunk, grades.schema).coalesce(1).write.parquet(f"{source}/g{i}")
    out, checkpoint = str(tmp_path / "ranking"), str(tmp_path / "ck")
    run_top_students_stream(spark, f"{source}/*", courses, students, checkpoint, out, max_files_per_trigger=1)
    run_top_students_stream(spark, f"{source}/*", courses, students, checkpoint, out, max_files_per_trigger=1)
    expected = academic.top_students(academic.weighted_averages(academic.student_totals(grades, courses, students)))
    assert rows(top_students_so_far(spark, out)) == rows(expected)


def test_grade_merges_apply_each_batch_once(spark, tmp_path):
    students = frame(spark, "students", [(1, "a", "P"), (2, "b", None), (2, "b", None)])
    courses = frame(spark, "courses", [(10, 2, "P"), (11, 0, "P")])
    grades = frame(spark, "grades", [(1, 10, 90), (1, 11, 70), (2, 10, None), (2, 11, 40), (1, 10, 60)])
    path, parts = str(tmp_path / "totals"), grades.collect()
    batches = [spark.createDataFrame(parts[:2], grades.schema), spark.createDataFrame(parts[2:], grades.schema)]
    for i in (0, 1, 0):
        merge_grade_batch(path, f"b{i}", batches[i], courses, students)
    expected = academic.weighted_averages(academic.student_totals(grades, courses, students))
    assert rows(stored_student_totals(spark, path)) == rows(expected.select(*stored_student_totals(spark, path).columns))


def test_latest_delivery_merges_are_idempotent(spark, tmp_path):
    files = deliveries(spark)
    path, parts = str(tmp_path / "latest"), files.collect()
    batches = [spark.createDataFrame(parts[4:], files.schema), spark.createDataFrame(parts[:4], files.schema)]
    for i in (0, 1, 1):
        merge_deliveries(path, f"d{i}", batches[i])
    got = {r.file_name: (r.file_id, r.deliveries) for r in stored_latest_deliveries(spark, path).collect()}
    assert got == {"r1_a.json": (5, 2), "r2_a.json": (7, 2), "r2_b.json": (3, 1), "r3_a.txt": (4, 1),
                   "r4_a.json": (6, 1)}


def test_stream_quarantine_follows_the_latest_delivery(spark, tmp_path):
    hour = dt.timedelta(hours=1)
    good = {"numero_caja": "5", "compras": [[item("tea", "1", "10")]]}
    docs = [("r5_a.json", "{broken", T0, T0), ("r6_a.json", good, T0, T0 + hour),
            ("r5_a.json", good, T0, T0 + 2 * hour), ("r6_a.json", "[]", T0, T0 + 3 * hour)]
    files = register_files(spark, docs)
    rows_in_order = files.orderBy("arrived_at").collect()
    for i, row in enumerate(rows_in_order):
        spark.createDataFrame([row], files.schema).coalesce(1).write.parquet(str(tmp_path / "in" / f"p{i}"))
    output = str(tmp_path / "files")
    run_register_sales_stream(spark, str(tmp_path / "in" / "*"), str(tmp_path / "ck"), output, max_files_per_trigger=1)
    assert [r.file_name for r in malformed_so_far(spark, output).collect()] == ["r6_a.json"]
    assert rows(sales.register_totals(lines_so_far(spark, output))) == [("5", 10)]
