"""University analytics on hand-written rows, and the SQL cross-check on the sample tables."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from helpers import bag, same_as_sql
from tessera.operators import university as U
from tessera.plans import university as P


@pytest.fixture(scope="module")
def uni(spark):
    instructors = spark.createDataFrame([
        ("i1", "Ada", "Physics", D("75000.00")),      # exactly at the salary limit
        ("i2", "Bo", "Physics", D("74999.99")),
        ("i3", "Ada", "Biology", D("90000.00")),      # same name as i1 and a student
        ("i4", None, None, D("50000.00")),           # NULL name and department
        ("i5", "Cy", "Nowhere", D("40000.00")),       # department that does not exist
    ], "id string, name string, dept_name string, salary decimal(8,2)")
    students = spark.createDataFrame([
        ("s1", "Ada", "Physics", D("10")), ("s2", "Di", "Biology", D("20")),
        ("s3", "Ed", None, D("0")), ("s4", "Fe", "Physics", D("5")),
    ], "id string, name string, dept_name string, tot_cred decimal(3,0)")
    departments = spark.createDataFrame([
        ("Physics", "Hall A", D("750000.00")), ("Biology", "Hall A", D("100000.00")),
        ("Chemistry", None, D("1.00")), ("Music", None, D("1.00")), ("Art", "Hall B", D("5.00")),
    ], "dept_name string, building string, budget decimal(12,2)")
    courses = spark.createDataFrame([
        ("P1", "Mechanics", "Physics", D("4")), ("B1", "Cells", "Biology", D("3")),
        ("B2", "Genes", "Biology", D("3")), ("X1", "Untaught", "Physics", D("1")),
    ], "course_id string, title string, dept_name string, credits decimal(2,0)")
    teaching = spark.createDataFrame([
        ("i1", "P1", "1", "Fall", D("2020")), ("i1", "P1", "2", "Fall", D("2020")),
        ("i3", "B1", "1", "Spring", D("2021")), ("i9", "ZZ", "1", "Spring", D("2021")),
    ], "id string, course_id string, sec_id string, semester string, year decimal(4,0)")
    advisors = spark.createDataFrame([("s1", "i2"), ("s2", None)], "s_id string, i_id string")
    enrolments = spark.createDataFrame([
        ("s1", "P1", "1", "Fall", D("2020"), "A"), ("s1", "B1", "1", "Spring", D("2021"), None),
        ("s2", "B1", "1", "Spring", D("2021"), "F"), ("s4", "P1", "1", "Fall", D("2020"), "B"),
        ("s4", "P1", "1", "Fall", D("2020"), "B"),
    ], "id string, course_id string, sec_id string, semester string, year decimal(4,0), grade string")
    prereqs = spark.createDataFrame([("B2", "B1"), ("B2", "Q9"), ("Q7", "B1")], "course_id string, prereq_id string")
    return dict(instructors=instructors, students=students, departments=departments, courses=courses,
                teaching=teaching, advisors=advisors, enrolments=enrolments, prereqs=prereqs)


def test_names_are_a_set_union(uni):
    names = bag(U.all_person_names(uni["instructors"], uni["students"]).collect())
    assert names == bag([("Ada",), ("Bo",), (None,), ("Cy",), ("Di",), ("Ed",), ("Fe",)])


def test_course_instructors_distinct_and_known_courses(uni):
    rows = bag(U.course_instructors(uni["courses"], uni["teaching"]).collect())
    assert rows == bag([("P1", "Mechanics", "i1"), ("B1", "Cells", "i3")])


def test_salary_limit_is_strict(uni):
    assert [r.id for r in U.instructors_below_salary(uni["instructors"]).collect()] != []
    ids = {r.id for r in U.instructors_below_salary(uni["instructors"]).collect()}
    assert ids == {"i2", "i4", "i5"}


def test_count_by_department_keeps_null_group(uni):
    rows = dict(bag(U.instructor_count_by_department(uni["instructors"]).collect()))
    assert rows == {"Physics": 2, "Biology": 1, None: 1, "Nowhere": 1}


def test_prerequisites_are_direct_and_keep_unknown_prereq(uni):
    rows = bag(U.course_prerequisites(uni["courses"], uni["prereqs"]).collect())
    assert rows == bag([("Genes", "B2", "B1"), ("Genes", "B2", "Q9")])


def test_budget_share_is_strict_and_keeps_duplicate_names(uni):
    # Physics budget 750000 -> share 75000: i1 at exactly 75000 is excluded
    rows = bag(U.instructors_above_budget_share(uni["instructors"], uni["departments"]).collect())
    assert rows == bag([("Ada",)])


def test_shared_building_ignores_null(uni):
    assert {r.dept_name for r in U.departments_sharing_building(uni["departments"]).collect()} == {"Physics", "Biology"}


def test_department_income(uni):
    rows = dict(bag(U.department_income(uni["departments"], uni["students"]).collect()))
    assert rows == {"Physics": 10000, "Biology": 5000}


def test_idle_instructors_not_in_with_null_is_empty(uni):
    assert U.idle_instructors(uni["instructors"], uni["teaching"], uni["advisors"]).count() == 0


def test_idle_instructors_ignoring_null(uni):
    rows = bag(U.idle_instructors(uni["instructors"], uni["teaching"], uni["advisors"], null_aware=False).collect())
    assert rows == bag([(None,), ("Cy",)])


def test_idle_instructors_without_null_reference(uni, spark):
    advisors = spark.createDataFrame([("s1", "i2")], "s_id string, i_id string")
    rows = bag(U.idle_instructors(uni["instructors"], uni["teaching"], advisors).collect())
    assert rows == bag([(None,), ("Cy",)])


def test_students_in_all_departments(uni):
    rows = bag(U.students_in_all_departments(uni["students"], uni["enrolments"], uni["courses"],
                                             ("Physics", "Biology")).collect())
    assert rows == bag([("s1", "Ada")])


@pytest.mark.parametrize("name", [
    "all_person_names", "course_instructors", "instructors_below_salary", "instructor_count_by_department",
    "course_prerequisites", "instructors_above_budget_share", "departments_sharing_building",
    "department_income", "idle_instructors", "idle_instructors_ignoring_null", "students_in_all_departments",
])
def test_matches_sql(spark, sf_small, odd_dir, name):
    fn = getattr(P, name)
    sql = getattr(P, name.upper() + "_SQL")
    for folder in (sf_small, odd_dir):
        ok, detail = same_as_sql(fn(spark, folder), folder, sql)
        assert ok, f"{folder}: {detail}"
