"""Headerless registrar exports read by position; the rows below are made up for the tests."""

from tally.sources import read_courses_csv, read_grades_csv, read_students_csv


def write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_unparsable_fields_become_null_and_lines_are_kept(spark, tmp_path):
    grades = read_grades_csv(spark, write(tmp_path / "grades.csv",
                                          "2019000000001,1001,85\n2019000000001,1001,85.5\n"
                                          "x,1002,70\n2019000000002,,60\n2019000000003,1003\n"
                                          "2019000000004,1004,90,extra\n"))
    assert [tuple(r) for r in grades.collect()] == [
        (2019000000001, 1001, 85), (2019000000001, 1001, None), (None, 1002, 70),
        (2019000000002, None, 60), (2019000000003, 1003, None), (2019000000004, 1004, 90)]


def test_text_is_kept_exactly_as_written(spark, tmp_path):
    decomposed = "Jose\u0301"  # NFD: e followed by a combining acute accent
    students = read_students_csv(spark, write(tmp_path / "students.csv",
                                              f'1, Ana Lopez ,Civil Engineering \n2,"Perez, {decomposed}",MATH\n3,,\n'))
    assert [tuple(r) for r in students.collect()] == [
        (1, " Ana Lopez ", "Civil Engineering "), (2, f"Perez, {decomposed}", "MATH"), (3, None, None)]


def test_course_credits_are_integers(spark, tmp_path):
    courses = read_courses_csv(spark, write(tmp_path / "courses.csv", "1001,3,Math\n1002,0,Art\n1003,two,Art\n"))
    assert [tuple(r) for r in courses.collect()] == [(1001, 3, "Math"), (1002, 0, "Art"), (1003, None, "Art")]
