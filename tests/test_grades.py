"""Grade reports and fair course grades on small invented tables."""

from __future__ import annotations

import random
from decimal import Decimal as D
from fractions import Fraction

import numpy as np
import pytest

from tessera.operators.grades import POINTS, fair_course_grades, student_grade_reports

ENROLMENTS = "id string, course_id string, sec_id string, semester string, year decimal(4,0), grade string"
SEASONS = ["Spring", "Summer", "Fall", "Winter"]


def _rows(seed, n, students=14, courses=9):
    rng = random.Random(seed)
    rows = [(f"s{int(students * rng.random() ** 2)}", f"C{rng.randrange(courses)}", str(rng.randrange(3)), rng.choice([*SEASONS, "Other"]),
             D(rng.choice([2022, 2023])), rng.choice([*POINTS, None, "W"])) for _ in range(n)]
    return rows + rows[::4]


@pytest.mark.parametrize("seed,n", [(1, 300), (2, 25), (3, 0)])
def test_fair_grades_solve_all_conditions_at_once(spark, seed, n):
    rows = {r for r in _rows(seed, n) if r[5] in POINTS}
    got = {r.course_id: r for r in fair_course_grades(spark.createDataFrame(_rows(seed, n), ENROLMENTS)).collect()}
    keys = sorted({("s", r[0]) for r in rows} | {("c", r[1]) for r in rows})
    place = {k: i for i, k in enumerate(keys)}
    mean = np.mean([POINTS[r[5]] / 10 for r in rows]) if rows else 0
    system, right = np.eye(len(keys)), np.zeros(len(keys))
    for student, course, *_, grade in rows:
        a, b = place["s", student], place["c", course]
        system[[a, b, a, b], [a, b, b, a]] += 1
        right[[a, b]] += POINTS[grade] / 10 - mean
    effects = np.linalg.solve(system, right)
    assert set(got) == {r[1] for r in rows}
    for course, r in got.items():
        own = [POINTS[x[5]] / 10 for x in rows if x[1] == course]
        assert r.grades == len(own) and r.raw_average == pytest.approx(np.mean(own), abs=1e-12)
        assert r.fair_average == pytest.approx(mean + effects[place["c", course]], abs=1e-9)


def test_grade_reports_equal_exact_fractions(spark):
    rows = _rows(4, 400)
    credits = {f"C{i}": c for i, c in enumerate([3, 4, 1, 0, None, 2, 3])}
    dept = {f"s{i}": [None, "D1", "D2"][i % 3] for i in range(12)}
    got = student_grade_reports(
        spark.createDataFrame(rows, ENROLMENTS), spark.createDataFrame(list(dept.items()), "id string, dept_name string"),
        spark.createDataFrame([(c, None if x is None else D(x)) for c, x in credits.items()], "course_id string, credits decimal(2,0)")).collect()
    terms = {}
    for s, c, _, semester, year, grade in set(rows):
        if s in dept and credits.get(c) and semester in SEASONS and grade in POINTS:
            terms.setdefault((s, int(year), SEASONS.index(semester)), []).append((credits[c], POINTS[grade]))
    average = lambda own: Fraction(sum(c * p for c, p in own), 10 * sum(c for c, _ in own))
    running = {(s, *at): average([x for (o, *t), own in terms.items() if o == s and tuple(t) <= tuple(at) for x in own]) for s, *at in terms}
    assert len(got) == len(terms)
    for r in got:
        key = r.id, int(r.year), SEASONS.index(r.semester)
        assert r.credits == sum(c for c, _ in terms[key])
        assert (r.term_average, r.running_average) == (float(average(terms[key])), float(running[key]))
        assert r.dept_rank == 1 + sum(v > running[key] for (s, *at), v in running.items() if tuple(at) == key[1:] and dept[s] == dept[r.id])
