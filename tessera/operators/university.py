"""University analytics over the keyed university tables.

Tables (column names as stored):
``instructors(id, name, dept_name, salary)``, ``students(id, name, dept_name, tot_cred)``,
``departments(dept_name, building, budget)``, ``courses(course_id, title, dept_name, credits)``,
``teaching(id, course_id, sec_id, semester, year)``, ``advisors(s_id, i_id)``,
``prerequisites(course_id, prereq_id)``, ``enrolments(id, course_id, sec_id, semester, year, grade)``.

Text compares exactly (case and white space matter); money is compared as
exact decimals.  Large inputs are reduced (projected, de-duplicated or
partially aggregated) before they meet a join, so shuffles carry keys, not rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _dec(value) -> F.Column:
    return F.lit(Decimal(str(value)))


def all_person_names(instructors: DataFrame, students: DataFrame) -> DataFrame:
    """Distinct ``name`` over instructors and students together (a set union)."""
    return instructors.select("name").union(students.select("name")).distinct()


def course_instructors(courses: DataFrame, teaching: DataFrame) -> DataFrame:
    """Distinct (course, instructor) pairs with the course title; untaught courses drop out."""
    pairs = teaching.select("course_id", "id").distinct()
    return pairs.join(courses.select("course_id", "title"), "course_id").select("course_id", "title", "id")


def instructors_below_salary(instructors: DataFrame, limit=75000) -> DataFrame:
    """Instructors with ``salary < limit`` (exact decimal compare; NULL salary excluded)."""
    return instructors.where(F.col("salary") < _dec(limit)).select("id", "name", "salary")


def instructor_count_by_department(instructors: DataFrame) -> DataFrame:
    """Head count per ``dept_name`` value; NULL is its own group."""
    return instructors.groupBy("dept_name").agg(F.count("id").alias("count"))


def course_prerequisites(courses: DataFrame, prerequisites: DataFrame) -> DataFrame:
    """Direct prerequisites with the dependent course's title (no transitive closure)."""
    return (
        prerequisites.select("course_id", "prereq_id").distinct()
        .join(courses.select("course_id", "title"), "course_id")
        .select("title", "course_id", "prereq_id")
    )


def instructors_above_budget_share(instructors: DataFrame, departments: DataFrame,
                                   share="0.1") -> DataFrame:
    """Names of instructors whose salary exceeds ``share`` x their department's budget."""
    d = departments.select("dept_name", "budget")
    return (
        instructors.select("name", "dept_name", "salary").join(d, "dept_name")
        .where(F.col("salary") > _dec(share) * F.col("budget"))
        .select("name")
    )


def departments_sharing_building(departments: DataFrame) -> DataFrame:
    """Departments whose (non-NULL) building houses at least one other department row."""
    shared = (
        departments.where(F.col("building").isNotNull())
        .groupBy("building").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1).select("building")
    )
    return departments.join(shared, "building", "left_semi").select("dept_name")


def department_income(departments: DataFrame, students: DataFrame, fee: int = 5000) -> DataFrame:
    """``income = students of the department x fee`` for departments with students.

    Students are counted per department first (map-side partial aggregation),
    so only one row per department value reaches the join.
    """
    per_dept = students.where(F.col("dept_name").isNotNull()).groupBy("dept_name").agg(
        F.count(F.lit(1)).alias("n"))
    return (
        per_dept.join(departments.select("dept_name"), "dept_name")
        .select("dept_name", (F.col("n") * F.lit(fee)).cast("bigint").alias("income"))
    )


def _busy_ids(teaching: DataFrame, advisors: DataFrame) -> DataFrame:
    return teaching.select("id").union(advisors.select(F.col("i_id").alias("id")))


def idle_instructors(instructors: DataFrame, teaching: DataFrame, advisors: DataFrame,
                     null_aware: bool = True) -> DataFrame:
    """Names of instructors who neither teach nor advise.

    ``null_aware=True`` follows SQL ``NOT IN`` over the union of teaching ids
    and advisor ids: one NULL in that set empties the result.  Rather than a
    null-aware anti join (which Spark plans by broadcasting the whole set),
    the set is summarised into one row (count, any NULL) used as a scalar
    subquery, and the ids are removed with an ordinary anti join.
    ``null_aware=False`` ignores NULL advisor references instead.
    """
    busy = _busy_ids(teaching, advisors)
    known = busy.where(F.col("id").isNotNull()).distinct()
    remaining = instructors.select("id", "name").join(known, "id", "left_anti")
    if not null_aware:
        return remaining.select("name")
    summary = busy.agg(F.struct(
        F.count(F.lit(1)).alias("n_busy"),
        F.max(F.col("id").isNull().cast("int")).alias("has_null"),
    )).scalar()
    return (
        remaining
        .where((F.coalesce(summary.getField("has_null"), F.lit(0)) == 0)
               & (F.col("id").isNotNull() | (summary.getField("n_busy") == 0)))
        .select("name")
    )


def students_in_all_departments(students: DataFrame, enrolments: DataFrame, courses: DataFrame,
                                depts=("Comp. Sci.", "Biology")) -> DataFrame:
    """Students with an enrolment in a course of every listed department (any term or grade)."""
    depts = list(dict.fromkeys(depts))
    listed = courses.where(F.col("dept_name").isin(depts)).select("course_id", "dept_name")
    covered = (
        enrolments.select("id", "course_id").join(listed, "course_id")
        .select("id", "dept_name").distinct()
        .groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == len(depts)).select("id")
    )
    return students.select("id", "name").join(covered, "id", "left_semi")
