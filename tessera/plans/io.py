"""Import and export jobs over a dataset folder of university tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import tables
from tessera.sources.delimited import export_csv_lines
from tessera.sources.jsonio import json_lines
from tessera.sources.sqldump import export_sql_inserts as render_inserts

STUDENT_COLUMNS = ["id", "name", "dept_name", "tot_cred"]
COURSE_COLUMNS = ["course_id", "title", "dept_name", "credits"]


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The students table as CSV lines: header first, then one line per row."""
    return export_csv_lines(tables.load(spark, folder, "students").select(*STUDENT_COLUMNS))


def export_sql_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Every course row as one INSERT line."""
    return render_inserts(tables.load(spark, folder, "courses").select(*COURSE_COLUMNS), "courses")


def export_student_transcripts_json(spark: SparkSession, folder: str, term: DataFrame) -> DataFrame:
    from tessera.plans.enrolment import student_transcripts

    return json_lines(student_transcripts(spark, folder, term))


def export_course_details_json(spark: SparkSession, folder: str, term: DataFrame) -> DataFrame:
    from tessera.plans.enrolment import course_details

    return json_lines(course_details(spark, folder, term))


def export_instructor_profiles_json(spark: SparkSession, folder: str, term: DataFrame) -> DataFrame:
    from tessera.plans.enrolment import instructor_profiles

    return json_lines(instructor_profiles(spark, folder, term))


# Cross-check SQL over views named like the tables.
def _csv_field_sql(col: str) -> str:
    v = f"CAST({col} AS VARCHAR)"
    return (f"CASE WHEN {col} IS NULL THEN '' WHEN regexp_matches({v}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({v}, '\"', '\"\"') || '\"' ELSE {v} END")


def sql_literal_sql(col: str) -> str:
    """SQL text of a single-quoted literal of ``col`` (or NULL), as the dumps write it."""
    return f"CASE WHEN {col} IS NULL THEN 'NULL' ELSE '''' || replace(CAST({col} AS VARCHAR), '''', '''''') || '''' END"


EXPORT_CSV_SQL = (
    "SELECT 'id,name,dept_name,tot_cred' AS value UNION ALL SELECT "
    + " || ',' || ".join(_csv_field_sql(c) for c in STUDENT_COLUMNS) + " FROM students"
)

EXPORT_SQL_INSERTS_SQL = (
    "SELECT 'INSERT INTO courses (course_id, title, dept_name, credits) values (' || "
    + " || ', ' || ".join(sql_literal_sql(c) for c in COURSE_COLUMNS) + " || ');' AS value FROM courses"
)
