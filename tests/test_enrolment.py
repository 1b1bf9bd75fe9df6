"""Registration operators on hand-written rows; sequential registration against brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from helpers import bag
from tessera.operators import enrolment as E

SECTION = "course_id string, sec_id string, semester string, year decimal(4,0), building string, " \
          "room_number string, time_slot_id string"
ENROL = "id string, course_id string, sec_id string, semester string, year decimal(4,0), grade string"


@pytest.fixture(scope="module")
def term(spark):
    return spark.createDataFrame([(D("2024"), "Fall")], "year decimal(4,0), semester string")


@pytest.fixture(scope="module")
def db(spark):
    sections = spark.createDataFrame([
        ("C1", "1", "Fall", D("2024"), "B", "1", "T1"), ("C1", "2", "Fall", D("2024"), "B", "2", "T2"),
        ("C1", "2", "Fall", D("2024"), "B", "2", "T2"),                       # a copied section row
        ("C2", "1", "Fall", D("2024"), "B", "3", "T1"), ("C3", "1", "Fall", D("2024"), None, None, None),
        ("C4", "1", "Fall", D("2024"), "B", "4", None), ("P1", "1", "Spring", D("2024"), "B", "5", "T9"),
        ("C5", "1", "Fall", D("2024"), "B", "6", "T5"), ("C1", "1", "Spring", D("2023"), "B", "1", "T3"),
        ("C6", "1", "Fall", D("2024"), "B", "7", "T1"),
        ("C2", "1", "Weird", D("2024"), "B", "1", "T3"),
    ], SECTION)
    enrolments = spark.createDataFrame([
        ("s1", "P1", "1", "Spring", D("2024"), "F"), ("s1", "P1", "1", "Spring", D("2023"), "A"),  # failed, retaken
        ("s2", "P1", "1", "Spring", D("2024"), None),                                        # in progress
        ("s3", "C1", "1", "Fall", D("2024"), None),                                          # holds slot T1
        ("s4", "C3", "1", "Fall", D("2024"), None),                                          # holds NULL slot
        ("s5", "C5", "1", "Spring", D("2023"), "F"),                                          # failed C5 before
    ], ENROL)
    prereqs = spark.createDataFrame([("C2", "P1")], "course_id string, prereq_id string")
    courses = spark.createDataFrame([
        ("C1", "One", "D1", D("3")), ("C2", "Two", "D1", D("3")), ("C3", "Three", None, D("3")),
        ("C4", "Four", "D2", D("3")), ("C5", "Five", "D2", D("3")), ("P1", "Pre", "D2", D("3")),
        ("U1", "Untaught", "D3", D("1")),
    ], "course_id string, title string, dept_name string, credits decimal(2,0)")
    return dict(sections=sections, enrolments=enrolments, prereqs=prereqs, courses=courses)


def test_current_term_is_strictly_before(spark):
    cal = spark.createDataFrame([
        (D("2024"), "Summer", dt.datetime(2024, 4, 1)), (D("2024"), "Fall", dt.datetime(2024, 7, 1)),
    ], "year decimal(4,0), semester string, start_time timestamp")
    assert E.current_term(cal, dt.datetime(2024, 7, 1)).collect()[0].semester == "Summer"
    assert E.current_term(cal, dt.datetime(2024, 7, 1, 0, 0, 1)).collect()[0].semester == "Fall"
    assert E.current_term(cal, dt.datetime(2020, 1, 1)).count() == 0


def test_term_calendar_orders_unknown_semester_after_winter(db):
    rows = E.term_calendar(db["sections"]).orderBy("term_order").collect()
    assert [(int(r.year), r.semester) for r in rows][:3] == [(2024, "Weird"), (2024, "Fall"), (2024, "Spring")]
    assert [r.term_order for r in rows] == list(range(1, len(rows) + 1))


def test_running_courses_count_untaught_sections(db, term):
    assert {r.course_id for r in E.running_courses(db["courses"], db["sections"], term).collect()} == \
        {"C1", "C2", "C3", "C4", "C5"}
    assert bag(E.running_departments(db["courses"], db["sections"], term).collect()) == bag([("D1",), (None,), ("D2",)])


def test_eligibility_rules_in_order(spark, db, term):
    requests = spark.createDataFrame([
        (1, "s1", "U1", "1"),    # not offered
        (2, "s3", "C1", "2"),    # already taken (in progress this term)
        (3, "s2", "C2", "1"),    # prerequisite only in progress
        (4, "s1", "C2", "1"),    # prerequisite failed then passed: ok
        (5, "s3", "C2", "1"),    # prerequisite is checked before the slot
        (9, "s3", "C6", "1"),    # slot T1 held by C1
        (6, "s4", "C4", "1"),    # NULL slot equals the NULL slot of C3
        (7, "s1", "C1", "9"),    # unknown section clashes
        (8, "s5", "C5", "1"),    # failed before: may retake
    ], "request_id long, id string, course_id string, sec_id string")
    out = {r.request_id: (r.eligible, r.reason) for r in E.registration_eligibility(
        requests, db["sections"], db["enrolments"], db["prereqs"], term).collect()}
    assert out == {1: (False, "not_offered"), 2: (False, "already_taken"), 3: (False, "missing_prerequisite"),
                   4: (True, None), 5: (False, "missing_prerequisite"), 6: (False, "slot_clash"),
                   7: (False, "slot_clash"), 8: (True, None), 9: (False, "slot_clash")}


def test_rejected_request_does_not_block_a_later_one(spark, db, term):
    students = spark.createDataFrame([("s1",), ("s9",)], "id string")
    at = dt.datetime(2024, 6, 20)
    requests = spark.createDataFrame([
        (1, at, "s9", "C1", "1"), (2, at + dt.timedelta(1), "s9", "C2", "1"),   # C2 missing prereq: rejected
        (3, at + dt.timedelta(2), "s9", "C5", "1"), (4, at + dt.timedelta(3), "s9", "C2", "1"),
        (5, at, "s7", "C1", "1"),                                                # unknown student
    ], "request_id long, requested_at timestamp, id string, course_id string, sec_id string")
    new, outcomes = E.apply_registrations(requests, students, db["sections"], db["enrolments"], db["prereqs"], term)
    got = {r.request_id: (r.accepted, r.reason) for r in outcomes.collect()}
    assert got[1] == (True, None) and got[3] == (True, None)
    assert got[2] == (False, "missing_prerequisite") and got[5] == (False, "unknown_student")
    assert new.count() == db["enrolments"].count() + 2


def test_apply_drops_only_current_term(spark, db, term):
    drops = spark.createDataFrame([("s3", "C1"), ("s1", "P1"), ("zz", "C1")], "id string, course_id string")
    out = E.apply_drops(drops, db["enrolments"], term)
    assert out.count() == db["enrolments"].count() - 1
    assert out.where("id = 's3'").count() == 0


def simulate(requests, sections, enrolments, prereqs, students, term):
    """One request at a time per student, straight from the rules."""
    ty, tsem = term
    cur = {(c, s): slot for (c, s, sem, y, _, _, slot) in sections if sem == tsem and y == ty}
    offered = {c for (c, _s) in cur}
    rows = list(enrolments)
    accepted = set()
    for req in sorted(requests, key=lambda r: (r[1], r[0])):
        rid, _, sid, course, sec = req
        if sid not in students:
            continue
        mine = [r for r in rows if r[0] == sid]
        if course not in offered:
            continue
        if any(r[1] == course and (r[5] is None or r[5] != "F") for r in mine):
            continue
        needs = [p for (c, p) in prereqs if c == course]
        if any(not any(r[1] == p and r[5] is not None and r[5] != "F" for r in mine) for p in needs):
            continue
        held = {cur[(r[1], r[2])] for r in mine if r[3] == tsem and r[4] == ty and (r[1], r[2]) in cur}
        if (course, sec) not in cur or cur[(course, sec)] in held:
            continue
        accepted.add(rid)
        rows.append((sid, course, sec, tsem, ty, None))
    return accepted


def test_sequential_registration_equals_one_at_a_time(spark, term):
    rnd = random.Random(11)
    slots = ["T1", "T2", "T3", None]
    sections = [(f"C{c}", str(s), "Fall", D("2024"), "B", "1", rnd.choice(slots)) for c in range(8) for s in (1, 2)]
    sections += [(f"C{c}", "1", "Spring", D("2024"), "B", "1", "T1") for c in range(8)]
    students = [f"s{i}" for i in range(12)]
    grades = ["A", "F", None]
    enrolments = [(rnd.choice(students), f"C{rnd.randrange(10)}", "1", rnd.choice(["Spring", "Fall"]), D("2024"),
                   rnd.choice(grades)) for _ in range(25)]
    prereqs = list({(f"C{rnd.randrange(8)}", f"C{rnd.randrange(8)}") for _ in range(6)})
    base = dt.datetime(2024, 6, 20)
    requests = [(i, base + dt.timedelta(minutes=rnd.randrange(50)), rnd.choice(students + ["ghost"]),
                 f"C{rnd.randrange(9)}", str(rnd.choice([1, 2, 3]))) for i in range(160)]
    want = simulate(requests, sections, enrolments, prereqs, set(students), (D("2024"), "Fall"))
    _, outcomes = E.apply_registrations(
        spark.createDataFrame(requests, "request_id long, requested_at timestamp, id string, course_id string, sec_id string"),
        spark.createDataFrame([(s,) for s in students], "id string"),
        spark.createDataFrame(sections, SECTION), spark.createDataFrame(enrolments, ENROL),
        spark.createDataFrame(prereqs, "course_id string, prereq_id string"), term)
    got = {r.request_id for r in outcomes.where(F.col("accepted")).collect()}
    assert outcomes.count() == len(requests)
    assert got == want
    log = [(i, at, "doreg", *rest) for i, at, *rest in requests]
    reasons, _ = simulate_log(log, sections, enrolments, prereqs, set(students), (D("2024"), "Fall"))
    assert {r.request_id: r.reason or "ok" for r in outcomes.collect()} == reasons


def test_nested_reports(spark, db, term):
    students = spark.createDataFrame([("s1", "A", "D2", D("3")), ("s8", "B", None, D("0"))],
                                     "id string, name string, dept_name string, tot_cred decimal(3,0)")
    rows = {r.id: r for r in E.student_transcripts(students, db["enrolments"], db["courses"], db["sections"],
                                                   term).collect()}
    n_other_terms = E.term_calendar(db["sections"]).count() - 1
    assert rows["s8"].curr_sem == [] and len(rows["s8"].sems) == n_other_terms
    assert [len(x) for x in rows["s1"].sems].count(1) == 2
    details = {r.course_id: r for r in E.course_details(db["courses"], db["sections"], db["courses"].limit(0)
               .selectExpr("'x' as id", "course_id", "'1' as sec_id", "'Fall' as semester",
                           "cast(2024 as decimal(4,0)) as year"),
               spark.createDataFrame([], "id string, name string"), db["prereqs"], term).collect()}
    assert details["U1"].sections == [] and details["C2"].prerequisites[0].title == "Pre"


def simulate_log(requests, sections, enrolments, prereqs, students, term):
    """The service log one request at a time per student, straight from the rules."""
    ty, tsem = term
    cur = {}
    for (c, s, sem, y, _, _, slot) in sections:
        if sem == tsem and y == ty:
            cur.setdefault((c, s), slot)
    offered = {c for (c, _s) in cur}
    rows = [list(r) for r in enrolments]
    outcomes = {}
    for rid, _, route, sid, course, sec in sorted(requests, key=lambda r: (r[3], r[1], r[0])):
        mine = [r for r in rows if r[0] == sid]

        def is_cur(r):
            return r[3] == tsem and r[4] == ty

        if route == "drop":
            gone = [r for r in mine if is_cur(r) and r[1] == course]
            rows = [r for r in rows if not (r[0] == sid and is_cur(r) and r[1] == course)]
            outcomes[rid] = "dropped" if gone else "no_match"
            continue
        if sid not in students:
            outcomes[rid] = "unknown_student"
        elif course not in offered:
            outcomes[rid] = "not_offered"
        elif any(r[1] == course and (r[5] is None or r[5] != "F") for r in mine):
            outcomes[rid] = "already_taken"
        elif any(not any(r[1] == p and r[5] is not None and r[5] != "F" for r in mine)
                 for (c, p) in prereqs if c == course):
            outcomes[rid] = "missing_prerequisite"
        elif (course, sec) not in cur or cur[(course, sec)] in {
                cur[(r[1], r[2])] for r in mine if is_cur(r) and (r[1], r[2]) in cur}:
            outcomes[rid] = "slot_clash"
        else:
            outcomes[rid] = "ok"
            if route == "doreg":
                rows.append([sid, course, sec, tsem, ty, None])
    return outcomes, rows


def test_registration_log_equals_one_at_a_time(spark, term):
    from tessera.operators.registration_log import replay_registration_log

    rnd = random.Random(5)
    slots = ["T1", "T2", "T3", None]
    sections = [(f"C{c}", str(s), "Fall", D("2024"), "B", "1", rnd.choice(slots)) for c in range(8) for s in (1, 2)]
    sections += [(f"C{c}", "1", "Spring", D("2024"), "B", "1", "T1") for c in range(8)]
    students = [f"s{i}" for i in range(10)]
    enrolments = [(rnd.choice(students + ["ghost"]), f"C{rnd.randrange(10)}", str(rnd.choice([1, 2])),
                   rnd.choice(["Spring", "Fall"]), D("2024"), rnd.choice(["A", "F", None])) for _ in range(30)]
    prereqs = list({(f"C{rnd.randrange(8)}", f"C{rnd.randrange(8)}") for _ in range(6)})
    base = dt.datetime(2024, 6, 20)
    # ids above 2**53 have no exact float
    requests = [(2**60 + i, base + dt.timedelta(minutes=rnd.randrange(60)), rnd.choice(["canreg", "doreg", "doreg", "drop"]),
                 rnd.choice(students + ["ghost"]), f"C{rnd.randrange(9)}", str(rnd.choice([1, 2, 3])))
                for i in range(300)]
    want, want_rows = simulate_log(requests, sections, enrolments, prereqs, set(students), (D("2024"), "Fall"))
    outcomes, new_enrolments = replay_registration_log(
        spark.createDataFrame(requests, "request_id long, requested_at timestamp, route string, id string, "
                                        "course_id string, sec_id string"),
        spark.createDataFrame([(s,) for s in students], "id string"),
        spark.createDataFrame(sections, SECTION), spark.createDataFrame(enrolments, ENROL),
        spark.createDataFrame(prereqs, "course_id string, prereq_id string"), term)
    assert {r.request_id: r.outcome for r in outcomes.collect()} == want
    assert bag(new_enrolments.collect()) == bag(want_rows)


def test_outcome_summary_accounts_for_every_request(spark, sf_small, term):
    from tessera.plans.enrolment import log_requests, registration_outcome_summary
    from tessera import tables

    summary = registration_outcome_summary(spark, sf_small, term)
    n = log_requests(tables.load(spark, sf_small, "web_requests"), ("canreg", "doreg", "drop")).count()
    assert summary.agg(F.sum("requests")).first()[0] == n
    assert {r.outcome for r in summary.where("route = 'drop'").collect()} <= {"dropped", "no_match"}


def _table_rows(folder, name, columns):
    import os

    import pyarrow.parquet as pq

    t = pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=columns)
    return list(zip(*[t.column(c).to_pylist() for c in columns]))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_sample_tables_match_one_at_a_time(spark, data_root, which, term):
    import os

    from tessera import tables
    from tessera.operators.registration_log import replay_registration_log
    from tessera.plans.enrolment import log_requests

    folder = os.path.join(data_root, which)
    sections = _table_rows(folder, "course_sections", ["course_id", "sec_id", "semester", "year", "building",
                                                       "room_number", "time_slot_id"])
    enrolments = _table_rows(folder, "enrolments", ["id", "course_id", "sec_id", "semester", "year", "grade"])
    prereqs = _table_rows(folder, "prerequisites", ["course_id", "prereq_id"])
    students = {r[0] for r in _table_rows(folder, "students", ["id"])}
    log = log_requests(tables.load(spark, folder, "web_requests"), ("canreg", "doreg", "drop")).select(
        "request_id", "requested_at", "route", F.col("user_id").alias("id"), "course_id", "sec_id")
    requests = [tuple(r) for r in log.collect()]
    fall = (D("2024"), "Fall")

    want, _ = simulate_log(requests, sections, enrolments, prereqs, students, fall)
    outcomes, _ = replay_registration_log(
        log, tables.load(spark, folder, "students"), tables.load(spark, folder, "course_sections"),
        tables.load(spark, folder, "enrolments"), tables.load(spark, folder, "prerequisites"), term)
    assert {r.request_id: r.outcome for r in outcomes.collect()} == want

    doreg = [(rid, at, sid, c, s) for (rid, at, route, sid, c, s) in requests if route == "doreg"]
    want_accepted = simulate(doreg, sections, enrolments, prereqs, students, fall)
    _, decided = E.apply_registrations(
        log.where("route = 'doreg'").drop("route"), tables.load(spark, folder, "students"),
        tables.load(spark, folder, "course_sections"), tables.load(spark, folder, "enrolments"),
        tables.load(spark, folder, "prerequisites"), term)
    assert {r.request_id for r in decided.where("accepted").collect()} == want_accepted


def test_hot_student_with_a_third_of_all_requests(spark, term):
    from tessera.operators.registration_log import replay_registration_log

    rnd = random.Random(17)
    slots = ["T1", "T2", "T3", "T4", None]
    sections = [(f"C{c}", str(s), "Fall", D("2024"), "B", "1", rnd.choice(slots)) for c in range(12) for s in (1, 2)]
    students = [f"s{i}" for i in range(20)]
    enrolments = [(rnd.choice(students), f"C{rnd.randrange(12)}", "1", "Spring", D("2024"), rnd.choice(["A", "F"]))
                  for _ in range(40)]
    prereqs = [("C5", "C1"), ("C6", "C2")]
    base = dt.datetime(2024, 6, 20)
    requests = []
    for i in range(600):
        who = "s0" if i % 3 == 0 else rnd.choice(students)  # s0 sends a third of all requests
        requests.append((i, base + dt.timedelta(seconds=rnd.randrange(10 ** 5)), rnd.choice(["canreg", "doreg", "drop"]),
                         who, f"C{rnd.randrange(13)}", str(rnd.choice([1, 2]))))
    req_df = spark.createDataFrame(requests, "request_id long, requested_at timestamp, route string, id string, "
                                             "course_id string, sec_id string")
    tabs = (spark.createDataFrame([(s,) for s in students], "id string"), spark.createDataFrame(sections, SECTION),
            spark.createDataFrame(enrolments, ENROL), spark.createDataFrame(prereqs, "course_id string, prereq_id string"))
    fall = (D("2024"), "Fall")
    want, _ = simulate_log(requests, sections, enrolments, prereqs, set(students), fall)
    outcomes, _ = replay_registration_log(req_df, *tabs, term)
    assert {r.request_id: r.outcome for r in outcomes.collect()} == want
    doreg = [(rid, at, sid, c, s) for (rid, at, route, sid, c, s) in requests if route == "doreg"]
    _, decided = E.apply_registrations(req_df.where("route = 'doreg'").drop("route"), *tabs, term)
    assert {r.request_id for r in decided.where("accepted").collect()} == simulate(
        doreg, sections, enrolments, prereqs, set(students), fall)
