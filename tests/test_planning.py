"""Exam slots, student plans and double bookings against direct computations on invented tables."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal as D

import pytest

from helpers import bag
from tessera.operators import planning
from tessera.operators.timetable import double_bookings

ENROLMENTS = "id string, course_id string, sec_id string, semester string, year decimal(4,0), grade string"
SECTIONS = "course_id string, sec_id string, semester string, year decimal(4,0), building string, room_number string, time_slot_id string"
FALL = (2024, "Fall")


def _exam_slots(taken):
    """One course after another, straight from the rule."""
    sitting = {}
    for student, course in taken:
        sitting.setdefault(course, set()).add(student)
    slots = {}
    for course in sorted(sitting, key=lambda c: (-len(sitting[c]), c)):
        used = {slots[other] for other in slots if sitting[other] & sitting[course]}
        slots[course] = next(s for s in itertools.count(1) if s not in used)
    return [(c, len(sitting[c]), slot) for c, slot in slots.items()]


@pytest.mark.parametrize("block", [1024, 64])
def test_exam_slots_equal_placing_one_course_after_another(spark, block):
    rng = random.Random(block)
    taken = [(f"s{rng.randrange(150)}", f"C{int(150 * rng.random() ** 2)}") for _ in range(900)] + [("busy", f"C{i}") for i in range(140)]
    rows = [(s, c, "1", "Fall", D(2024), rng.choice(["A", None])) for s, c in taken]
    rows += [("s1", "C0", "2", "Fall", D(2024), "F"), ("s1", "OLD", "1", "Fall", D(2023), None)] + rows[:50]
    got = planning.exam_timetable(spark.createDataFrame(rows, ENROLMENTS), FALL, block)
    assert bag(got.collect()) == bag(_exam_slots(set(taken) | {("s1", "C0")}))


def test_no_exams_without_enrolments(spark):
    assert planning.exam_timetable(spark.createDataFrame([], ENROLMENTS), FALL).count() == 0


def test_plans_are_valid_and_as_large_as_any(spark):
    rng = random.Random(8)
    slots = ["T1", "T2", "T3", "T4", None]
    sections = [(f"C{c}", str(s), "Fall", D(2024), None, None, rng.choice(slots)) for c in range(9) for s in range(rng.randrange(1, 4))]
    sections += [("C9", "1", "Spring", D(2024), None, None, "T1")]
    enrolments = [(f"s{rng.randrange(30)}", f"C{rng.randrange(12)}", "0", rng.choice(["Spring", "Fall"]), D(2024), rng.choice(["A", "F", None])) for _ in range(60)]
    prerequisites = [("C1", "C2"), ("C1", "C3"), ("C4", "C10"), ("C4", "C10")]
    asked = [(f"s{rng.randrange(30)}", f"C{rng.randrange(11)}") for _ in range(200)] + [("s1", None), (None, "C1")]
    got = planning.plan_student_schedules(
        spark.createDataFrame(asked, "id string, course_id string"), spark.createDataFrame(sections, SECTIONS),
        spark.createDataFrame(enrolments, ENROLMENTS), spark.createDataFrame(prerequisites, "course_id string, prereq_id string"), FALL).collect()

    slot_of = {(c, s): slot for c, s, sem, _, _, _, slot in sections if sem == "Fall"}
    want = {}
    for student, course in set(asked):
        mine = [e for e in enrolments if e[0] == student]
        passed = {e[1] for e in mine if e[5] == "A"}
        if (student and any(c == course for c, _ in slot_of) and not any(e[1] == course and e[5] != "F" for e in mine)
                and all(p in passed for c, p in prerequisites if c == course)):
            want.setdefault(student, set()).add(course)
    assert {r.id: r.open_courses for r in got} == {s: len(c) for s, c in want.items()}
    for r in got:
        busy = {slot_of[e[1], e[2]] for e in enrolments if e[0] == r.id and e[3] == "Fall" and (e[1], e[2]) in slot_of}
        held = [slot_of[p.course_id, p.sec_id] for p in r.plan]
        assert len(set(held)) == len(held) and not busy & set(held)
        assert [p.course_id for p in r.plan] == sorted({p.course_id for p in r.plan}) and {p.course_id for p in r.plan} <= want[r.id]
        choices = [{s for (c, _), s in slot_of.items() if c == course} - busy for course in want[r.id]]
        # as many courses fit as the smallest bound over all groups of courses allows
        fits = min(len(choices) - len(group) + len(set().union(*group)) for n in range(len(choices) + 1) for group in itertools.combinations(choices, n))
        assert r.planned == len(r.plan) == fits


def test_a_course_moves_to_make_room():
    option = lambda *slots: [{"slot": s, "sec_id": f"in {s}"} for s in slots]
    courses = [{"course_id": "A", "options": option(None, "T1")}, {"course_id": "B", "options": option(None, "T2")},
               {"course_id": "C", "options": option(None)}, {"course_id": "D", "options": option("T1")}, {"course_id": "E", "options": []}]
    plan = {p["course_id"]: p["sec_id"] for p in planning.largest_plan(courses)}
    assert len(plan) == 3 and len(set(plan.values())) == 3


def test_double_bookings_share_a_room_or_an_instructor(spark):
    slots = spark.createDataFrame([("T1", "M", 9, 0, 10, 0), ("T1", "W", 9, 0, 10, 0), ("T2", "M", 9, 30, 10, 30), ("T3", "M", 10, 0, 11, 0)],
                                  "time_slot_id string, day string, start_hr int, start_min int, end_hr int, end_min int")
    at = lambda course, building, room, slot, semester="Fall": (course, "1", semester, D(2024), building, room, slot)
    sections = [at("A", "X", "1", "T1"), at("A", "X", "1", "T1"), at("B", "X", "1", "T2"), at("C", "X", "1", "T3"), at("D", "X", None, "T1"),
                at("E", "X 1", "2", "T1"), at("F", "X", "1 2", "T1"), at("G", "X", "1", None), at("H", "X", "1", "T1", "Spring")]
    teaching = [(i, c, "1", "Fall", D(2024)) for i, c in [("i1", "D"), ("i1", "E"), ("i1", "E"), ("i2", "A"), ("i2", "C"), ("i3", "G"), ("i3", "A"), ("i1", "gone")]]
    got = double_bookings(spark.createDataFrame(sections, SECTIONS),
                          spark.createDataFrame(teaching, "id string, course_id string, sec_id string, semester string, year decimal(4,0)"), slots)
    assert bag((r.kind, r.resource, r.course_id, r.other_course_id) for r in got.collect()) == bag(
        [("room", "X 1", "A", "B"), ("room", "X 1", "B", "C"), ("instructor", "i1", "D", "E")])
