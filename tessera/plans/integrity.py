"""Integrity and change jobs over a dataset folder of university tables.

Every changed table is written as a new version folder (never over the input);
a set of tables changed together is committed as one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import tables
from tessera.functions.terms import resolve_term
from tessera.operators import integrity as D
from tessera.plans.enrolment import log_requests
from tessera.schemas import UNIVERSITY, load_order, load_rank
from tessera.sources.sqldump import export_sql_inserts
from tessera.sources.versions import write_table_set, write_version

ENROLMENT_KEY = ["id", "course_id", "sec_id", "semester", "year"]
SECTION_KEY = ["course_id", "sec_id", "semester", "year"]


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.load(spark, folder, name)


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return D.key_violations(_t(spark, folder, "enrolments"), ENROLMENT_KEY, primary=True)


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return D.foreign_key_violations(_t(spark, folder, "enrolments"), _t(spark, folder, "course_sections"),
                                    SECTION_KEY)


def check_violations(spark: SparkSession, folder: str) -> DataFrame:
    return D.check_violations(_t(spark, folder, "instructors"), UNIVERSITY["instructors"])


def registration_batch(web_requests: DataFrame, term) -> DataFrame:
    """The ``doreg`` requests of the log as enrolment rows of the term (grade absent)."""
    term = resolve_term(term)
    return log_requests(web_requests, ("doreg",), need=()).select(
        F.col("user_id").alias("id"), "course_id", "sec_id",
        term.semester_col().alias("semester"), term.year_col().alias("year"))


def insert_rows(spark: SparkSession, folder: str, term: DataFrame,
                output_root: str | None = None) -> DataFrame:
    """Append the term's registration requests to enrolments, all or nothing.

    Writes the rejected rows (with reasons) and the resulting enrolments as
    new versions, and returns the resulting enrolments.
    """
    spec = UNIVERSITY["enrolments"]
    parents = {"students": _t(spark, folder, "students"),
               "course_sections": _t(spark, folder, "course_sections")}
    batch = registration_batch(_t(spark, folder, "web_requests"), term)
    new_table, rejects = D.insert_rows(_t(spark, folder, "enrolments"), batch, spec, parents)
    write_version(rejects, "enrolment_insert_rejects", output_root)
    _, written = write_version(new_table, "enrolments", output_root, ["year", "semester"])
    return written


def _university(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: _t(spark, folder, name) for name in load_order(UNIVERSITY)}


def delete_cascade(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Delete courses with zero credits and their dependants, or refuse.

    The summary is computed (and so validated) before anything is written;
    only an applied delete writes the changed tables, all in one version.
    """
    tabs = {n: t for n, t in _university(spark, folder).items()
            if n in ("courses", "course_sections", "teaching", "enrolments", "prerequisites")}
    summary, new_tables = D.delete_cascade(tabs, UNIVERSITY, "courses", F.col("credits") == 0)
    rows = summary.collect()
    if rows and all(r["applied"] for r in rows):
        write_table_set({r["table"]: new_tables[r["table"]] for r in rows}, output_root, "delete_cascade")
    return spark.createDataFrame(rows, summary.schema)


def delete_set_null(spark: SparkSession, folder: str) -> DataFrame:
    """Delete departments without a positive budget; clear the students' references to them."""
    gone = _t(spark, folder, "departments").where(F.col("budget") <= 0).select("dept_name")
    return D.delete_set_null(_t(spark, folder, "students"), gone, ["dept_name"])


def load_tables(spark: SparkSession, source: str, fmt: str = "parquet",
                specs: dict | None = None) -> dict[str, DataFrame]:
    """The tables of ``specs`` (default: the nine university tables) from ``source``, parents first.

    ``fmt``: ``parquet`` (a folder with ``<table>.parquet``), ``csv`` (a folder
    with ``<table>.csv`` files whose headers name the columns) or ``sql`` (a
    dump of single-line INSERT statements for all tables, such as
    ``dump_university_sql`` writes).  Every table is cast to its schema.
    """
    from tessera.sources.delimited import import_csv
    from tessera.sources.sqldump import parse_insert_lines

    specs = specs or UNIVERSITY
    order = load_order(specs)
    if fmt == "parquet":
        return {n: _t(spark, source, n).select(*[F.col(f.name).cast(f.dataType) for f in specs[n].schema])
                for n in order}
    if fmt == "csv":
        return {n: import_csv(spark, f"{source.rstrip('/')}/{n}.csv", specs[n].schema, multi_line=True)
                for n in order}
    if fmt == "sql":
        lines = spark.read.text(source)
        return {n: parse_insert_lines(lines, n, specs[n].schema)[0] for n in order}
    raise ValueError("fmt must be 'parquet', 'csv' or 'sql'")


def load_university(spark: SparkSession, source: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The nine university tables from ``source`` (see ``load_tables``)."""
    return load_tables(spark, source, fmt, UNIVERSITY)


def reload_dataset(spark: SparkSession, folder: str, output_root: str | None = None,
                   fmt: str = "parquet", specs: dict | None = None) -> DataFrame:
    """Reload a set of related tables parents first into a new version and validate them.

    ``specs`` describes the tables (default: the nine university tables).
    Tables are loaded in load order (from Parquet, CSV or an INSERT dump),
    written together under one new version folder, parents before children,
    and validated there against the specs; returns ``table, rows, violations``.
    """
    specs = specs or UNIVERSITY
    order = load_order(specs)
    loaded = load_tables(spark, folder, fmt, specs)
    _, written = write_table_set(loaded, output_root, "reload", levels=load_rank(specs))
    reports = [D.table_violations(name, written[name], specs[name], written) for name in order]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def dump_university_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the nine tables as an INSERT line, with ``table_rank`` giving a safe load order."""
    rank = load_rank(UNIVERSITY)
    parts = []
    for name in load_order(UNIVERSITY):
        df = _t(spark, folder, name).select(*UNIVERSITY[name].columns)
        parts.append(export_sql_inserts(df, name).select(F.lit(rank[name]).alias("table_rank"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def capture_inserts(spark: SparkSession, folder: str, term: DataFrame, log_root: str | None = None) -> DataFrame:
    """Record the daily registration batches in an insert log and return the log.

    Each calendar day of ``requested_at`` is one batch of inserted enrolment
    rows, written to its own ``batch_day`` partition of the log; a retried
    batch replaces its own partition, so replaying adds nothing.  The table of
    inserted rows is the temporary view ``inserted_enrolments`` over the log.
    Without any insert the log is empty.
    """
    from tessera.operators.changes import capture_batches, log_view, table_view
    from tessera.session import new_path

    log_root = log_root or new_path(spark, "insert_log")
    reqs = log_requests(_t(spark, folder, "web_requests"), ("doreg",), need=())
    term = resolve_term(term)
    batch_rows = reqs.select(
        F.to_date("requested_at").alias("batch_day"), F.col("user_id").alias("id"), "course_id", "sec_id",
        term.semester_col().alias("semester"), term.year_col().alias("year"),
        F.lit(None).cast("string").alias("grade"))
    # staged by day, so each batch reads its own rows only
    staged = new_path(spark, "staged_inserts")
    batch_rows.write.partitionBy("batch_day").parquet(staged)
    batch_rows = spark.read.schema(batch_rows.schema).parquet(staged)
    days = [r[0] for r in batch_rows.select("batch_day").distinct().orderBy("batch_day").collect()]
    batches = {day: batch_rows.where(F.col("batch_day").eqNullSafe(F.lit(day))).drop("batch_day") for day in days}
    if not batches:
        return batch_rows.select(F.lit("I").alias("op"), "batch_day", *(c for c in batch_rows.columns if c != "batch_day"))
    capture_batches(batches, log_root)
    table_view(spark, log_root).createOrReplaceTempView("inserted_enrolments")
    return log_view(spark, log_root)


# Cross-check SQL over views named like the tables.
KEY_VIOLATIONS_SQL = """
SELECT id, course_id, sec_id, semester, year, count(*) AS count FROM enrolments
GROUP BY id, course_id, sec_id, semester, year
HAVING count(*) > 1 OR id IS NULL OR course_id IS NULL OR sec_id IS NULL OR semester IS NULL OR year IS NULL
"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT e.* FROM enrolments e
WHERE e.course_id IS NOT NULL AND e.sec_id IS NOT NULL AND e.semester IS NOT NULL AND e.year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM course_sections s WHERE s.course_id = e.course_id AND s.sec_id = e.sec_id
                  AND s.semester = e.semester AND s.year = e.year)
"""

CHECK_VIOLATIONS_SQL = """
SELECT id, name, dept_name, salary, 'name_not_null' AS rule FROM instructors WHERE name IS NULL
UNION ALL SELECT id, name, dept_name, salary, 'name_length' FROM instructors WHERE length(name) > 20
UNION ALL SELECT id, name, dept_name, salary, 'dept_name_length' FROM instructors WHERE length(dept_name) > 20
UNION ALL SELECT id, name, dept_name, salary, 'salary_check' FROM instructors WHERE NOT (salary > 29000)
"""

DELETE_SET_NULL_SQL = """
SELECT s.id, s.name,
  CASE WHEN s.dept_name IN (SELECT dept_name FROM departments WHERE budget <= 0) THEN NULL ELSE s.dept_name END
    AS dept_name,
  s.tot_cred
FROM students s
"""


def _pk_dup(cols: str) -> str:
    return f"count(*) OVER (PARTITION BY {cols}) > 1"


def _nulls(cols: str) -> str:
    return " OR ".join(f"{c.strip()} IS NULL" for c in cols.split(","))


_SEC = "course_id, sec_id, semester, year"
_SEC_MATCH = ("EXISTS (SELECT 1 FROM course_sections s WHERE s.course_id = x.course_id AND s.sec_id = x.sec_id "
              "AND s.semester = x.semester AND s.year = x.year)")
_SEC_SET = "x.course_id IS NOT NULL AND x.sec_id IS NOT NULL AND x.semester IS NOT NULL AND x.year IS NOT NULL"


def _violations(table: str, key: str, rules: list[str]) -> str:
    bad = " OR ".join([_nulls(key), _pk_dup(key)] + [f"coalesce({r}, false)" for r in rules])
    return (f"SELECT '{table}' AS \"table\", count(*) AS rows, count(*) FILTER (WHERE bad) AS violations "
            f"FROM (SELECT ({bad}) AS bad FROM {table} x)")


def _fk(col: str, parent: str, parent_col: str) -> str:
    return f"(x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_col} = x.{col}))"


RELOAD_DATASET_SQL = "\nUNION ALL\n".join([
    _violations("departments", "dept_name", ["NOT (budget > 0)"]),
    _violations("instructors", "id", [_fk("dept_name", "departments", "dept_name"), "name IS NULL",
                                      "NOT (salary > 29000)"]),
    _violations("students", "id", [_fk("dept_name", "departments", "dept_name"), "name IS NULL",
                                   "NOT (tot_cred >= 0)"]),
    _violations("advisors", "s_id", [_fk("s_id", "students", "id"), _fk("i_id", "instructors", "id")]),
    _violations("courses", "course_id", [_fk("dept_name", "departments", "dept_name"), "NOT (credits > 0)"]),
    _violations("prerequisites", "course_id, prereq_id", [_fk("course_id", "courses", "course_id"),
                                                          _fk("prereq_id", "courses", "course_id")]),
    _violations("course_sections", _SEC, [_fk("course_id", "courses", "course_id"),
                                          "NOT (semester IN ('Fall', 'Winter', 'Spring', 'Summer'))",
                                          "NOT (year > 1701 AND year < 2100)"]),
    _violations("teaching", "id, " + _SEC, [f"({_SEC_SET} AND NOT {_SEC_MATCH})", _fk("id", "instructors", "id")]),
    _violations("enrolments", "id, " + _SEC, [f"({_SEC_SET} AND NOT {_SEC_MATCH})", _fk("id", "students", "id")]),
])

DELETE_CASCADE_SQL = """
WITH gone AS (SELECT DISTINCT course_id FROM courses WHERE credits = 0),
blocked AS (
  SELECT count(*) > 0 AS b FROM prerequisites
  WHERE prereq_id IN (SELECT course_id FROM gone) AND course_id NOT IN (SELECT course_id FROM gone)
),
gone_sections AS (SELECT * FROM course_sections WHERE course_id IN (SELECT course_id FROM gone)),
counts AS (
  SELECT 'courses' AS "table", (SELECT count(*) FROM courses) AS total,
         (SELECT count(*) FROM courses WHERE credits = 0) AS d
  UNION ALL SELECT 'prerequisites', (SELECT count(*) FROM prerequisites),
         (SELECT count(*) FROM prerequisites WHERE course_id IN (SELECT course_id FROM gone))
  UNION ALL SELECT 'course_sections', (SELECT count(*) FROM course_sections), (SELECT count(*) FROM gone_sections)
  UNION ALL SELECT 'teaching', (SELECT count(*) FROM teaching),
         (SELECT count(*) FROM teaching t WHERE EXISTS (SELECT 1 FROM gone_sections s WHERE s.course_id = t.course_id
          AND s.sec_id = t.sec_id AND s.semester = t.semester AND s.year = t.year))
  UNION ALL SELECT 'enrolments', (SELECT count(*) FROM enrolments),
         (SELECT count(*) FROM enrolments e WHERE EXISTS (SELECT 1 FROM gone_sections s WHERE s.course_id = e.course_id
          AND s.sec_id = e.sec_id AND s.semester = e.semester AND s.year = e.year))
)
SELECT "table", CASE WHEN b THEN 0 ELSE d END AS deleted, CASE WHEN b THEN total ELSE total - d END AS remaining,
       NOT b AS applied
FROM counts, blocked
"""


def _dump_sql() -> str:
    from tessera.plans.io import sql_literal_sql

    rank = load_rank(UNIVERSITY)
    parts = []
    for name in load_order(UNIVERSITY):
        cols = UNIVERSITY[name].columns
        values = " || ', ' || ".join(sql_literal_sql(c) for c in cols)
        parts.append(f"SELECT {rank[name]} AS table_rank, 'INSERT INTO {name} ({', '.join(cols)}) values (' || "
                     f"{values} || ');' AS value FROM {name}")
    return "\nUNION ALL\n".join(parts)


DUMP_UNIVERSITY_SQL_SQL = _dump_sql()

# The next two continue a WITH clause that defines the current term as ``term``.
INSERT_ROWS_SQL = """
, batch AS (
  SELECT DISTINCT w.request_id, w.user_id AS id, w.course_id, w.sec_id, t.semester, t.year
  FROM web_requests w, term t WHERE w.route = 'doreg'
), rejects AS (
  SELECT b.* FROM batch b
  WHERE b.id IS NULL OR b.course_id IS NULL OR b.sec_id IS NULL OR b.semester IS NULL OR b.year IS NULL
     OR EXISTS (SELECT 1 FROM enrolments e WHERE e.id = b.id AND e.course_id = b.course_id AND e.sec_id = b.sec_id
                AND e.semester = b.semester AND e.year = b.year)
     OR (SELECT count(*) FROM batch o WHERE o.id = b.id AND o.course_id = b.course_id AND o.sec_id = b.sec_id
         AND o.semester = b.semester AND o.year = b.year) > 1
     OR NOT EXISTS (SELECT 1 FROM students s WHERE s.id = b.id)
     OR NOT EXISTS (SELECT 1 FROM course_sections s WHERE s.course_id = b.course_id AND s.sec_id = b.sec_id
                    AND s.semester = b.semester AND s.year = b.year)
)
SELECT id, course_id, sec_id, semester, year, grade FROM enrolments
UNION ALL
SELECT id, course_id, sec_id, semester, year, NULL FROM batch WHERE NOT EXISTS (SELECT 1 FROM rejects)
"""

CAPTURE_INSERTS_SQL = """
SELECT 'I' AS op, CAST(w.requested_at AS DATE) AS batch_day, w.user_id AS id, w.course_id, w.sec_id,
       t.semester, t.year, CAST(NULL AS VARCHAR) AS grade
FROM (SELECT DISTINCT * FROM web_requests WHERE route = 'doreg') w, term t
"""
