"""University analytics jobs over a dataset folder of university tables.

Each function takes ``(spark, folder)``; the ``*_SQL`` constants state the
same results in plain SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import tables
from tessera.operators import university as U


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.load(spark, folder, name)


def all_person_names(spark: SparkSession, folder: str) -> DataFrame:
    return U.all_person_names(_t(spark, folder, "instructors"), _t(spark, folder, "students"))


def course_instructors(spark: SparkSession, folder: str) -> DataFrame:
    return U.course_instructors(_t(spark, folder, "courses"), _t(spark, folder, "teaching"))


def instructors_below_salary(spark: SparkSession, folder: str, limit=75000) -> DataFrame:
    return U.instructors_below_salary(_t(spark, folder, "instructors"), limit)


def instructor_count_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return U.instructor_count_by_department(_t(spark, folder, "instructors"))


def course_prerequisites(spark: SparkSession, folder: str) -> DataFrame:
    return U.course_prerequisites(_t(spark, folder, "courses"), _t(spark, folder, "prerequisites"))


def instructors_above_budget_share(spark: SparkSession, folder: str, share="0.1") -> DataFrame:
    return U.instructors_above_budget_share(_t(spark, folder, "instructors"),
                                            _t(spark, folder, "departments"), share)


def departments_sharing_building(spark: SparkSession, folder: str) -> DataFrame:
    return U.departments_sharing_building(_t(spark, folder, "departments"))


def department_income(spark: SparkSession, folder: str, fee: int = 5000) -> DataFrame:
    return U.department_income(_t(spark, folder, "departments"), _t(spark, folder, "students"), fee)


def idle_instructors(spark: SparkSession, folder: str) -> DataFrame:
    return U.idle_instructors(_t(spark, folder, "instructors"), _t(spark, folder, "teaching"),
                              _t(spark, folder, "advisors"), null_aware=True)


def idle_instructors_ignoring_null(spark: SparkSession, folder: str) -> DataFrame:
    return U.idle_instructors(_t(spark, folder, "instructors"), _t(spark, folder, "teaching"),
                              _t(spark, folder, "advisors"), null_aware=False)


def students_in_all_departments(spark: SparkSession, folder: str,
                                depts=("Computing", "Biology")) -> DataFrame:
    return U.students_in_all_departments(_t(spark, folder, "students"), _t(spark, folder, "enrolments"),
                                         _t(spark, folder, "courses"), depts)


# Cross-check SQL over views named like the tables.
ALL_PERSON_NAMES_SQL = "SELECT name FROM instructors UNION SELECT name FROM students"

COURSE_INSTRUCTORS_SQL = """
SELECT DISTINCT c.course_id, c.title, t.id
FROM courses c JOIN teaching t ON c.course_id = t.course_id
"""

INSTRUCTORS_BELOW_SALARY_SQL = "SELECT id, name, salary FROM instructors WHERE salary < 75000"

INSTRUCTOR_COUNT_BY_DEPARTMENT_SQL = """
SELECT dept_name, count(id) AS count FROM instructors GROUP BY dept_name
"""

COURSE_PREREQUISITES_SQL = """
SELECT DISTINCT c.title, p.course_id, p.prereq_id
FROM prerequisites p JOIN courses c ON c.course_id = p.course_id
"""

INSTRUCTORS_ABOVE_BUDGET_SHARE_SQL = """
SELECT i.name FROM instructors i JOIN departments d ON i.dept_name = d.dept_name
WHERE i.salary > 0.1 * d.budget
"""

DEPARTMENTS_SHARING_BUILDING_SQL = """
SELECT dept_name FROM departments
WHERE building IN (SELECT building FROM departments GROUP BY building HAVING count(*) > 1)
"""

DEPARTMENT_INCOME_SQL = """
SELECT d.dept_name, CAST(count(s.id) * 5000 AS BIGINT) AS income
FROM departments d JOIN students s ON d.dept_name = s.dept_name
GROUP BY d.dept_name
"""

IDLE_INSTRUCTORS_SQL = """
SELECT name FROM instructors
WHERE id NOT IN (SELECT id FROM teaching UNION SELECT i_id FROM advisors)
"""

IDLE_INSTRUCTORS_IGNORING_NULL_SQL = """
SELECT name FROM instructors i
WHERE NOT EXISTS (SELECT 1 FROM teaching t WHERE t.id = i.id)
  AND NOT EXISTS (SELECT 1 FROM advisors a WHERE a.i_id = i.id)
"""

STUDENTS_IN_ALL_DEPARTMENTS_SQL = """
SELECT id, name FROM students WHERE id IN (
  SELECT e.id FROM enrolments e JOIN courses c ON e.course_id = c.course_id
  WHERE c.dept_name = 'Computing'
  INTERSECT
  SELECT e.id FROM enrolments e JOIN courses c ON e.course_id = c.course_id
  WHERE c.dept_name = 'Biology'
)
"""
