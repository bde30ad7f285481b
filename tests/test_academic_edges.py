"""Academic semantics on small registrar tables built here; names and programs are made up."""

from tally.plans import academic

from tests.helpers import frame, rows


def averages_of(spark, students, courses, grades):
    s, c, g = (frame(spark, "students", students), frame(spark, "courses", courses),
               frame(spark, "grades", grades))
    return academic.weighted_averages(academic.student_totals(g, c, s))


def test_null_grade_adds_credits_but_no_points(spark):
    got = averages_of(spark, [(1, "Ana", "Math")], [(10, 2, "Math"), (11, 2, "Math")],
                      [(1, 10, 90), (1, 11, None)])
    assert rows(got) == [(1, "Ana", "Math", 4, 180, 45.0)]


def test_zero_credits_give_null_average_ranked_last(spark):
    avgs = averages_of(spark, [(1, "Ana", "Math"), (2, "Bo", "Math")], [(10, 0, "Math"), (11, 3, "Math")],
                       [(1, 10, 90), (2, 11, 50)])
    assert rows(avgs.select("student_id", "average")) == [(1, None), (2, 50.0)]
    assert rows(academic.rank_students(avgs).select("student_id", "rank")) == [(1, 2), (2, 1)]


def test_course_of_another_program_counts_under_the_students_program(spark):
    s = frame(spark, "students", [(1, "Ana", "Math"), (2, "Bo", "Art")])
    c = frame(spark, "courses", [(10, 3, "Physics"), (11, 2, "Art")])
    g = frame(spark, "grades", [(1, 10, 80), (1, 99, 70), (3, 11, 60), (2, 11, 90), (None, 11, 50),
                                 (2, None, 40)])
    transcript = academic.transcript(g, c, s)
    assert rows(transcript) == [(1, "Ana", 10, 3, 80, "Math"), (2, "Bo", 11, 2, 90, "Art")]
    unmatched = {tuple(r) for r in academic.unmatched_grades(g, c, s).collect()}
    assert unmatched == {(1, 99, 70, "unknown_course"), (3, 11, 60, "unknown_student"),
                         (None, 11, 50, "null_student"), (2, None, 40, "null_course")}
    credits = rows(academic.cross_program_credits(g, c, s))
    assert credits == [("Art", 2, 0), ("Math", 0, 3)]


def test_retakes_and_repeated_rows_count_and_shared_names_stay_apart(spark):
    s = [(1, "Ana", "Math"), (2, "Ana", "Math"), (2, "Ana", "Math")]
    c = [(10, 2, "Math"), (10, 1, "Art")]
    g = [(1, 10, 80), (1, 10, 60), (2, 10, 70)]
    got = averages_of(spark, s, c, g)
    # Student 1: two attempts x two listings: credits 2+1+2+1, points 160+80+120+60.
    # Student 2 sits on two identical rows: one attempt x two listings x two copies.
    assert rows(got) == [(1, "Ana", "Math", 6, 420, 70.0), (2, "Ana", "Math", 6, 420, 70.0)]
    sg, cg, gg = frame(spark, "students", s), frame(spark, "courses", c), frame(spark, "grades", g)
    assert academic.transcript(gg, cg, sg).count() == 2 * 2 + 1 * 2 * 2
    assert rows(academic.grade_histogram(gg, cg, sg)) == [("Math", 60, 2), ("Math", 70, 4), ("Math", 80, 2)]
    assert rows(academic.duplicate_student_ids(sg)) == [(2, 2, 1, 1)]
    assert rows(academic.retaken_courses(gg)) == [(1, 10, 2, 80, 60)]


def test_ties_are_kept_and_best_goes_to_smaller_id(spark):
    avgs = spark.createDataFrame(
        [(1, "a", "P", 80.0), (2, "b", "P", 90.0), (3, "c", "P", 90.0), (4, "d", "P", 70.0),
         (5, "e", None, None), (6, "f", None, None)],
        "student_id long, name string, program string, average double")
    top1 = rows(academic.top_students(avgs, 1).select("student_id", "rank"))
    assert top1 == [(2, 1), (3, 1), (5, 1), (6, 1)]
    top3 = rows(academic.top_students(avgs, 3).where("program = 'P'").select("student_id", "rank"))
    assert top3 == [(1, 3), (2, 1), (3, 1)]
    best = rows(academic.best_students(avgs))
    assert best == [("P", 90.0, 2, "b"), (None, None, 5, "e")]
    ranks = dict(((r.program, r.student_id), r.rank) for r in academic.rank_students(avgs).collect())
    assert ranks == {("P", 1): 3, ("P", 2): 1, ("P", 3): 1, ("P", 4): 4, (None, 5): 1, (None, 6): 1}


def test_equal_ratios_give_equal_averages(spark):
    got = averages_of(spark, [(1, "A", "P"), (2, "B", "P")], [(10, 2, "P"), (11, 3, "P")],
                      [(1, 10, 90), (2, 11, 90)])
    assert {r.average for r in got.collect()} == {90.0}
    assert {r.rank for r in academic.rank_students(got).collect()} == {1}


def test_leaderboard_orders_and_limits(spark):
    avgs = spark.createDataFrame([(i, f"s{i}", "P", 1, 1, float(i % 7)) for i in range(30)]
                                 + [(None, "n", "P", 1, 1, None)],
                                 "student_id long, name string, program string, total_credits long, "
                                 "total_points long, average double")
    board = academic.leaderboard(avgs, 20).orderBy("pos").collect()
    assert [r.pos for r in board] == list(range(1, 21))
    assert [(r.average, r.student_id) for r in board[:3]] == [(6.0, 6), (6.0, 13), (6.0, 20)]


def test_program_name_variants(spark):
    s = frame(spark, "students", [(1, "a", "Civil Engineering"), (2, "b", "Civil Engineering "),
                                   (3, "c", "CIVIL ENGINEERING"), (4, "d", "Math"), (5, "e", None)])
    c = frame(spark, "courses", [(10, 2, "Civil  Engineering"), (11, 2, "Math")])
    got = rows(academic.program_name_variants(s, c))
    assert got == sorted([("civil engineering", "CIVIL ENGINEERING", 1, 0),
                          ("civil engineering", "Civil  Engineering", 0, 1),
                          ("civil engineering", "Civil Engineering", 1, 0),
                          ("civil engineering", "Civil Engineering ", 1, 0)])


def test_cross_listed_courses(spark):
    c = frame(spark, "courses", [(10, 2, "P"), (10, 3, "Q"), (10, 2, "P"), (11, 1, "P"), (None, 1, "P"),
                                  (None, 2, "Q")])
    assert rows(academic.cross_listed_courses(c)) == [(10, 3, 2, 2)]
