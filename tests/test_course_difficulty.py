import random
import re

import numpy as np
import pytest

from tally.plans.course_difficulty import course_difficulty
from tests.helpers import frame


def direct(grades):
    known = [g for g in grades if None not in g]
    students, courses = sorted({g[0] for g in known}), sorted({g[1] for g in known})
    mean = sum(g[2] for g in known) / len(known)
    rows = np.zeros((len(known), len(students) + len(courses)))
    for i, (student, course, _) in enumerate(known):
        rows[i, students.index(student)] = rows[i, len(students) + courses.index(course)] = 1
    solution = np.linalg.solve(rows.T @ rows + np.eye(rows.shape[1]), rows.T @ np.array([g[2] - mean for g in known]))
    return dict(zip(courses, mean + solution[len(students):], strict=True))


@pytest.mark.parametrize("shift", [0, 1])
def test_adjusted_grades_match_a_direct_solution(spark, shift):
    rng = random.Random(3)
    grades = [(s, c, min(100, max(0, 60 + s % 30 - c % 25 + rng.randint(-15, 15))) + shift)
              for s in range(80) for c in {*rng.sample(range(40), 5), 7}]
    grades += grades[:20] + [(None, 7, 50), (3, None, 50), (3, 7, None), (900, 901, 10 + shift)]
    got = {r.course_id: r for r in course_difficulty(frame(spark, "grades", grades)).collect()}
    exact = direct(grades)
    assert set(got) == set(exact)
    assert all(abs(got[c].adjusted_grade / exact[c] - 1) < 1e-6 for c in exact)
    own = [g[2] for g in grades if g[1] == 7 and None not in g]
    assert (got[7].attempts, got[7].mean_grade) == (len(own), pytest.approx(sum(own) / len(own)))


def test_no_grades_give_no_courses(spark):
    assert course_difficulty(frame(spark, "grades", [(None, 1, 2)])).collect() == []


def test_rounds_leave_the_counts_where_they_are(spark, monkeypatch):
    grades = frame(spark, "grades", [(s, c, 50 + s * c % 40) for s in range(30) for c in range(s % 7, 12)])
    plans, checkpoint = [], type(grades).checkpoint

    def kept(self, *args, **options):
        if "turn" in self.columns:
            plans.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, *args, **options)

    monkeypatch.setattr(type(grades), "checkpoint", kept)
    assert course_difficulty(grades).count() == 12
    assert plans
    assert not [p for p in plans if re.search(r"hashpartitioning\(student_id\S+ \d+\), ENSURE_REQUIREMENTS", p)]
