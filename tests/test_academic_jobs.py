"""Corrected ranking, released grade statistics and recommended courses on small made-up records."""

import pytest

from tally.plans import academic, grade_release, recommendations
from tests.helpers import frame


def test_repeated_lines_and_cross_listing_change_only_the_published_place(spark):
    students = [(1, "Ana", "law"), (1, "Ana", "law"), (2, "Ben", "law"), (3, None, None)]
    courses = [(10, 2, "law"), (10, 4, "art"), (11, 4, "law"), (11, 4, "law"), (12, None, "law"), (None, 3, "law")]
    grades = [(1, 10, 90), (1, 10, 90), (1, 11, 60), (2, 10, 80), (2, 10, 70), (3, 12, 50), (None, 10, 1)]
    found = academic.ranking_correction(frame(spark, "grades", grades), frame(spark, "courses", courses), frame(spark, "students", students))
    assert {tuple(r) for r in found.collect()} == {
        (1, "Ana", "law", 78.0, 75.0, 1, 1), (2, "Ben", "law", 75.0, 75.0, 2, 1), (3, None, None, None, None, 1, 1)}


def released(spark, taken, programs):
    """Cells shown, of a program's students by course."""
    grades = [(student, course, 50 + student) for course, students in taken.items() for student in students]
    tables = (frame(spark, "grades", grades), frame(spark, "courses", [(c, 1, "x") for c in taken]),
              frame(spark, "students", [(s, "n", p) for p, students in programs.items() for s in students]))
    return {(r.program, r.course_id): r.students for r in grade_release.grade_statistics_release(*tables).collect()}


def test_small_groups_are_withheld_together(spark):
    # The small courses hold three students together, so the next smallest is withheld too.
    taken = {1: range(12), 2: range(6), 3: range(6), 4: [1, 2], 5: [2, 3]}
    assert released(spark, taken, {None: range(12)}) == {
        (None, None): 12, (None, 1): 12, (None, 2): None, (None, 3): 6, (None, 4): None, (None, 5): None}
    # They hold five, which is enough.
    taken = {1: range(12), 4: [1, 2], 5: [3, 4, 5]}
    assert released(spark, taken, {"law": range(12)}) == {("law", None): 12, ("law", 1): 12, ("law", 4): None, ("law", 5): None}
    # A program of four has no figures; one without small courses has all.
    assert released(spark, {1: range(12)}, {"art": range(4), "law": range(4, 12)}) == {
        ("art", None): None, ("art", 1): None, ("law", None): 8, ("law", 1): 8}


def test_recommended_courses_are_those_taken_together(spark):
    grades = [(1, 10, 50), (1, 10, 60), (1, 11, None), (2, 10, 1), (2, 11, 1), (2, 12, 1), (3, 10, 1), (3, 99, 1), (None, 12, 1), (4, 13, 1)]
    courses = [(10, 1, "x"), (10, 1, "y"), (11, 1, "x"), (12, 1, "x"), (13, 1, "x"), (None, 1, "x")]
    tables = frame(spark, "grades", grades), frame(spark, "courses", courses)
    # 10 was taken by three students, 11 by two of them and 12 by one.
    expected = {(1, 1, 12, round(1 / 3**0.5 + 1 / 2**0.5, 6)), (3, 1, 11, round(2 / 6**0.5, 6)), (3, 2, 12, round(1 / 3**0.5, 6))}
    # One block of all courses, then one block for each.
    for block_bytes in (2**20, 1):
        assert {tuple(r) for r in recommendations.course_recommendations(*tables, block_bytes=block_bytes).collect()} == expected
    assert recommendations.course_recommendations(tables[0].limit(0), tables[1]).collect() == []


def test_closeness_of_courses_is_never_collected(spark, monkeypatch):
    tables = frame(spark, "grades", [(1, 10, 50), (1, 11, 50), (2, 10, 50)]), frame(spark, "courses", [(10, 1, "x"), (11, 1, "x")])
    with monkeypatch.context() as patch:
        for way in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(tables[0]), way, lambda *args, **options: pytest.fail("rows were brought to the driver"))
        found = recommendations.course_recommendations(*tables)
    assert [tuple(r) for r in found.collect()] == [(2, 1, 11, round(1 / 2**0.5, 6))]


def test_students_in_several_groups_and_equal_scores(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "GROUP_STUDENTS", 2)
    # Everyone took course 0, and each of the others was taken by two students.
    grades = [(s, c, 50) for s in range(14) for c in (0, 1 + s // 2)]
    tables = frame(spark, "grades", grades), frame(spark, "courses", [(c, 1, "x") for c in range(8)])
    score = round(2 / 28**0.5, 6)
    expected = {(s, pos, c, score) for s in range(14) for pos, c in enumerate([c for c in range(1, 8) if c != 1 + s // 2][:5], 1)}
    for block_bytes in (2**20, 3 * 8 * 8):
        assert {tuple(r) for r in recommendations.course_recommendations(*tables, block_bytes=block_bytes).collect()} == expected


def test_courses_taken_together_are_counted_once_for_each_two_courses(spark):
    tables = frame(spark, "grades", [(1, 10, 50), (1, 11, 50), (2, 10, 50)]), frame(spark, "courses", [(10, 1, "x"), (11, 1, "x")])
    plan = recommendations.course_recommendations(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("posexplode") == 1


def test_repeated_and_missing_courses_with_every_course_in_a_block_of_its_own(spark):
    # Courses 12 and None are in the catalogue but nobody took them, student 3 took only unknown ones.
    grades = [(1, 10, 50), (1, 10, 50), (1, 13, 50), (2, 10, 50), (2, 10, None), (2, None, 50), (3, 99, 50), (3, None, 50), (None, 14, 50)]
    tables = frame(spark, "grades", grades), frame(spark, "courses", [(c, 1, "x") for c in (10, 10, 12, 13, 14, None, None)])
    for block_bytes in (2**20, 1):
        found = recommendations.course_recommendations(*tables, block_bytes=block_bytes)
        assert [tuple(r) for r in found.collect()] == [(2, 1, 13, round(1 / 2**0.5, 6))]
