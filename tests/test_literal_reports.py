"""Reports on small made-up inputs with nulls, repeats and ties, against rows written by hand."""

import datetime as dt

from tally.plans import academic, sales
from tests.helpers import T0, frame, item, register_files, rows


def registrar(spark):
    students = frame(spark, "students", [(1, "Ana", "P"), (2, "Bo", "P"), (2, "Bo", "Q"), (3, None, "Q"), (None, "x", "P")])
    courses = frame(spark, "courses", [(10, 2, "P"), (11, 3, "Q"), (11, 1, "R"), (12, None, "P"), (None, 4, "P")])
    grades = frame(spark, "grades", [(1, 10, 80), (1, 10, 80), (2, 11, 60), (2, 12, 90), (3, 10, None), (1, 99, 50), (None, 10, 70), (3, None, 70)])
    return grades, courses, students


def test_grades_with_their_courses(spark):
    grades, courses, _ = registrar(spark)
    assert rows(academic.grades_with_courses(grades, courses).where("student_id IS NOT NULL")) == [
        (1, 10, 2, 80, "P"), (1, 10, 2, 80, "P"), (2, 11, 1, 60, "R"), (2, 11, 3, 60, "Q"), (2, 12, None, 90, "P"), (3, 10, 2, None, "P")]


def test_grade_points_of_a_transcript(spark):
    points = academic.grade_points(academic.transcript(*registrar(spark))).where("student_id != 2")
    assert rows(points.select("student_id", "name", "course_id", "points")) == [
        (1, "Ana", 10, 160), (1, "Ana", 10, 160), (3, None, 10, None)]


def test_course_statistics(spark):
    got = academic.course_grade_stats(registrar(spark)[0]).select("course_id", "attempts", "students", "mean_grade")
    assert {tuple(r) for r in got.where("course_id IS NOT NULL").collect()} == {
        (10, 4, 2, (80 + 80 + 70) / 3), (11, 1, 1, 60.0), (12, 1, 1, 90.0), (99, 1, 1, 50.0)}


def test_program_summary_and_bands(spark):
    averages = academic.weighted_averages(academic.student_totals(*registrar(spark)))
    # Bo: (3 + 1) credits at 60, and a course without credits. The unnamed student has no points.
    assert {(r.student_id, r.program): r.average for r in averages.collect()} == {(1, "P"): 80.0, (2, "P"): 60.0, (2, "Q"): 60.0, (3, "Q"): None}
    summary = academic.program_summary(averages).select("program", "groups", "ranked", "mean_average", "max_average", "min_average")
    assert rows(summary) == [("P", 2, 2, 70.0, 80.0, 60.0), ("Q", 2, 1, 60.0, 60.0, 60.0)]
    assert rows(academic.average_bands(averages.where("average IS NOT NULL"))) == [("P", 60, 1), ("P", 80, 1), ("Q", 60, 1)]


def till(spark):
    later = T0 + dt.timedelta(days=1)
    return register_files(spark, [
        ("a.json", {"numero_caja": "1", "compras": [[item("tea", "2", "10"), item("pie", "1", "20")], [], None, [item("tea", "1", "x")]]}, T0),
        ("b.json", {"numero_caja": None, "compras": [[item(None, "1", "5")], [item("pie", "0.5", "9")]]}, later),
        ("c.json", {"numero_caja": "1", "compras": [[item("jam", "4", "5")]]}, later), ("d.json", {"numero_caja": "2", "compras": None}, later)])


def test_basket_sizes(spark):
    assert rows(sales.basket_sizes(sales.purchase_totals(sales.documents(till(spark))))) == [(1, 4), (2, 1)]


def test_batches_keep_duplicates(spark):
    sizes = sales.document_sizes(sales.documents(till(spark)), keep=["closed_at"])
    first, rest = sales.closed_between(sizes, None, T0 + dt.timedelta(days=1)), sales.closed_between(sizes, T0, None)
    both = sales.union_batches({"a": first, "b": rest}).select("batch", "file_id", "register_id", "n_purchases")
    assert rows(both) == [("a", 1, "1", 4), ("b", 1, "1", 4), ("b", 2, None, 2), ("b", 3, "1", 1), ("b", 4, "2", None)]


def test_products_of_registers_and_leaderboards(spark):
    lines = sales.valued_lines(sales.documents(till(spark)))
    pairs = sales.register_product_totals(lines)
    assert rows(pairs) == [("1", "jam", 4, 20), ("1", "pie", 1, 20), ("1", "tea", 3, 20), (None, "pie", 0, 4), (None, None, 1, 5)]
    # All three of register 1 tie for the first place.
    assert rows(sales.top_products_per_register(pairs, 1)) == [("1", "jam", 20, 1), ("1", "pie", 20, 1), ("1", "tea", 20, 1), (None, None, 5, 1)]
    assert [tuple(r) for r in sales.product_leaderboard(sales.product_totals(lines), 3).collect()] == [
        (1, "pie", 24, 1), (2, "jam", 20, 4), (3, "tea", 20, 3)]
