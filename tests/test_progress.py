"""Passed courses, missing prerequisites and timetables on small invented tables."""

from __future__ import annotations

import random
from collections import deque
from decimal import Decimal as D

import pytest

from helpers import bag
from tessera.operators.progress import earned_credits, missing_prerequisites, with_earned_credits
from tessera.operators.timetable import course_pages, student_timetables

ENROLMENTS = "id string, course_id string, sec_id string, semester string, year decimal(4,0), grade string"


def _taken(spark, rows):
    return spark.createDataFrame([(i, c, "1", "Fall", D(2024), g) for i, c, g in rows], ENROLMENTS)


@pytest.mark.parametrize("seed", [1, 2])
def test_missing_prerequisites_equal_a_breadth_first_search(spark, seed):
    rng = random.Random(seed)
    courses = [f"C{i}" for i in range(14)]
    edges = [(c, rng.choice(courses)) for c in courses for _ in range(rng.randrange(3))] + [("C1", "gone"), ("C2", "C2")]     # with cycles
    asked = [(f"s{i}", rng.choice(courses)) for i in range(12) for _ in range(3)] + [("s0", None), (None, "C1"), ("s1", "unknown")]
    grades = [(f"s{i}", rng.choice(courses), rng.choice(["A", "F", None])) for i in range(12) for _ in range(4)]
    passed = {(s, c) for s, c, g in grades if g not in ("F", None)}
    want = set()
    for student, course in set(asked):
        if student is None or course is None:
            continue
        seen, queue = {}, deque([(course, 0)])
        while queue:
            at, steps = queue.popleft()
            for c, needed in edges:
                if c == at and needed not in seen and (student, needed) not in passed:
                    seen[needed] = steps + 1
                    queue.append((needed, steps + 1))
        want |= {(student, course, needed, steps) for needed, steps in seen.items()}
    got = missing_prerequisites(spark.createDataFrame(asked, "id string, course_id string"), _taken(spark, grades),
                                spark.createDataFrame(edges, "course_id string, prereq_id string"))
    assert bag(got.collect()) == bag(want)


def test_earned_credits_count_each_passed_course_once(spark):
    students = spark.createDataFrame([("1", "Ann", "Bio", D(9)), ("2", None, None, None), ("3", "Cy", "Bio", D(-1))],
                                     "id string, name string, dept_name string, tot_cred decimal(3,0)")
    courses = spark.createDataFrame([("A", D(3)), ("B", D(4)), ("N", None), ("X", D(0))], "course_id string, credits decimal(2,0)")
    rows = [("1", "A", "A"), ("1", "A", "C"), ("1", "A", "F"), ("1", "B", "F"), ("1", "N", "A"), ("1", "unknown", "A"), ("2", "B", "D"), ("3", "B", None), ("9", "B", "A")]
    earned = earned_credits(students, _taken(spark, rows), courses)
    assert bag(earned.collect()) == bag([("1", D(9), 3), ("2", None, 4), ("3", D(-1), 0)])
    repeated = earned_credits(students, _taken(spark, rows * 2 + [("3", "B", "F"), ("2", "A", None)]), courses)
    assert bag(repeated.collect()) == bag(earned.collect())
    assert bag(with_earned_credits(students, earned).collect()) == bag([("1", "Ann", "Bio", D(3)), ("2", None, None, D(4)), ("3", "Cy", "Bio", D(0))])


SLOTS = [("S1", "M", 9, 0, 10, 0), ("S2", "M", 10, 0, 11, 0), ("S3", "M", 9, 30, 10, 30), ("S1", "W", 9, 0, 10, 0)]
SECTIONS = [("A", "1", "S1", "Hall", "1"), ("B", "1", "S2", None, None), ("C", "1", "S3", "Hall", "2"), ("C", "2", "S3", "Hall", "3"), ("D", "1", None, "x", "y")]


@pytest.fixture(scope="module")
def slots(spark):
    return spark.createDataFrame(SLOTS, "time_slot_id string, day string, start_hr int, start_min int, end_hr int, end_min int")


def test_only_overlapping_classes_clash(spark, slots):
    sections = spark.createDataFrame([(c, s, "Fall", D(2024), b, r, t) for c, s, t, b, r in SECTIONS],
                                     "course_id string, sec_id string, semester string, year decimal(4,0), building string, room_number string, time_slot_id string")
    taken = [("1", "A", "1"), ("1", "A", "1"), ("1", "B", "1"), ("2", "A", "1"), ("2", "B", "1"), ("2", "C", "1"), ("2", "C", "2"), ("2", "D", "1"), ("2", "A", "9")]
    enrolments = spark.createDataFrame([(i, c, s, "Fall", D(2024), None) for i, c, s in taken] + [("3", "A", "1", "Spring", D(2024), "A")], ENROLMENTS)
    got = student_timetables(enrolments, sections, slots, (2024, "Fall"))
    short = [(r.id, r.course_id, r.sec_id, r.day, r.start_hr, r.end_min, r.building, r.clashes) for r in got.collect()]
    assert bag(short) == bag([
        ("1", "A", "1", "M", 9, 0, "Hall", 0), ("1", "A", "1", "W", 9, 0, "Hall", 0), ("1", "B", "1", "M", 10, 0, None, 0),
        ("2", "A", "1", "M", 9, 0, "Hall", 2), ("2", "A", "1", "W", 9, 0, "Hall", 0), ("2", "B", "1", "M", 10, 0, None, 2),
        ("2", "C", "1", "M", 9, 30, "Hall", 3), ("2", "C", "2", "M", 9, 30, "Hall", 3)])


def test_course_pages_show_days_and_hours(spark, slots):
    details = spark.createDataFrame([("A", "Algebra", [("1", "S1"), ("2", None)]), ("B", "Botany", [])],
                                    "course_id string, title string, sections array<struct<sec_id:string,time_slot_id:string>>")
    pages = {r.course_id: r for r in course_pages(details, slots).collect()}
    assert [(s.sec_id, s.meetings and [(m.day, m.start_hr, m.end_hr) for m in s.meetings]) for s in pages["A"].sections] == [
        ("1", [("M", 9, 10), ("W", 9, 10)]), ("2", None)]
    assert pages["A"].title == "Algebra" and pages["B"].sections == []
