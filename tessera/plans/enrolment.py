"""Registration jobs over a dataset folder holding the university tables and
the registration service log ``web_requests``.

Each function takes ``(spark, folder, term)`` where ``term`` is the one-row
``(year, semester)`` DataFrame of the current term (see
``tessera.operators.enrolment.current_term``).  Jobs that change enrolments
write the new table as a new version folder and return a reader of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import tables
from tessera.operators import enrolment as E
from tessera.operators import grades, planning, progress, timetable
from tessera.sources.versions import write_version

# Enrolment versions are laid out by term, so jobs about one term read only its files.
TERM_PARTITIONS = ["year", "semester"]


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.load(spark, folder, name)


def log_requests(web_requests: DataFrame, routes: tuple[str, ...], need: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Requests of the given routes, one per ``request_id`` (a line shipped twice repeats the row)."""
    out = web_requests.where(F.col("route").isin(*routes))
    for col in need:
        out = out.where(F.col(col).isNotNull())
    return out.dropDuplicates(["request_id"])


def registration_requests(web_requests: DataFrame, routes=("canreg", "doreg")) -> DataFrame:
    return log_requests(web_requests, routes).select(
        "request_id", "requested_at", F.col("user_id").alias("id"), "course_id", "sec_id")


def term_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return E.term_calendar(_t(spark, folder, "course_sections"))


def course_catalog(spark: SparkSession, folder: str, dept: str = "Physics") -> DataFrame:
    return E.course_catalog(_t(spark, folder, "courses"), dept=dept)


def student_courses(spark: SparkSession, folder: str) -> DataFrame:
    return E.student_courses(_t(spark, folder, "enrolments"), _t(spark, folder, "courses"))


def instructor_courses(spark: SparkSession, folder: str) -> DataFrame:
    return E.instructor_courses(_t(spark, folder, "teaching"), _t(spark, folder, "courses"))


def visible_student_courses(spark: SparkSession, folder: str) -> DataFrame:
    requests = log_requests(_t(spark, folder, "web_requests"), ("view_courses",), need=()).select(
        "request_id", F.col("user_id").alias("viewer_id"), F.col("target_id").alias("student_id"))
    return E.visible_student_courses(requests, _t(spark, folder, "students"), _t(spark, folder, "instructors"),
                                     _t(spark, folder, "enrolments"), _t(spark, folder, "courses"))


def running_courses(spark: SparkSession, folder: str, term: DataFrame) -> DataFrame:
    return E.running_courses(_t(spark, folder, "courses"), _t(spark, folder, "course_sections"), term)


def running_departments(spark: SparkSession, folder: str, term: DataFrame) -> DataFrame:
    return E.running_departments(_t(spark, folder, "courses"), _t(spark, folder, "course_sections"), term)


def running_courses_by_department(spark: SparkSession, folder: str, term: DataFrame) -> DataFrame:
    return E.running_courses_by_department(_t(spark, folder, "courses"), _t(spark, folder, "course_sections"), term)


def student_transcripts(spark: SparkSession, folder: str, term: DataFrame) -> DataFrame:
    return E.student_transcripts(_t(spark, folder, "students"), _t(spark, folder, "enrolments"),
                                 _t(spark, folder, "courses"), _t(spark, folder, "course_sections"), term)


def course_details(spark: SparkSession, folder: str, term: DataFrame) -> DataFrame:
    return E.course_details(_t(spark, folder, "courses"), _t(spark, folder, "course_sections"),
                            _t(spark, folder, "teaching"), _t(spark, folder, "instructors"),
                            _t(spark, folder, "prerequisites"), term)


def instructor_profiles(spark: SparkSession, folder: str, term: DataFrame) -> DataFrame:
    return E.instructor_profiles(_t(spark, folder, "instructors"), _t(spark, folder, "teaching"),
                                 _t(spark, folder, "courses"), _t(spark, folder, "course_sections"), term)


def registration_eligibility(spark: SparkSession, folder: str, term: DataFrame) -> DataFrame:
    requests = registration_requests(_t(spark, folder, "web_requests"))
    return E.registration_eligibility(requests, _t(spark, folder, "course_sections"),
                                      _t(spark, folder, "enrolments"), _t(spark, folder, "prerequisites"), term)


def apply_registrations(spark: SparkSession, folder: str, term: DataFrame,
                        output_root: str | None = None) -> DataFrame:
    """Apply the ``doreg`` requests in order per student; write and return the new enrolments."""
    requests = registration_requests(_t(spark, folder, "web_requests"), routes=("doreg",))
    new_enrolments, _ = E.apply_registrations(
        requests, _t(spark, folder, "students"), _t(spark, folder, "course_sections"),
        _t(spark, folder, "enrolments"), _t(spark, folder, "prerequisites"), term)
    _, written = write_version(new_enrolments, "enrolments", output_root, TERM_PARTITIONS)
    return written


def apply_drops(spark: SparkSession, folder: str, term: DataFrame, output_root: str | None = None) -> DataFrame:
    """Remove the current-term rows named by ``drop`` requests; write and return the new enrolments."""
    drops = log_requests(_t(spark, folder, "web_requests"), ("drop",), need=("user_id", "course_id")).select(
        F.col("user_id").alias("id"), "course_id")
    _, written = write_version(E.apply_drops(drops, _t(spark, folder, "enrolments"), term),
                               "enrolments", output_root, TERM_PARTITIONS)
    return written


def missing_prerequisite_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Every course that students still have to pass before the courses they asked for."""
    asked = _t(spark, folder, "web_requests").where(F.col("route").isin("canreg", "doreg")).select(F.col("user_id").alias("id"), "course_id")
    return progress.missing_prerequisites(asked, _t(spark, folder, "enrolments"), _t(spark, folder, "prerequisites"))


def refresh_total_credits(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Write students with the credits they earned as a new table version; return stored and earned credits."""
    students = _t(spark, folder, "students")
    earned = progress.earned_credits(students, _t(spark, folder, "enrolments"), _t(spark, folder, "courses"))
    write_version(progress.with_earned_credits(students, earned), "students", output_root)
    return earned


def student_timetables(spark: SparkSession, folder: str, term: DataFrame, slots: DataFrame,
                       output_root: str | None = None) -> DataFrame:
    """Write the course pages with days and hours as a new version; return every student's timetable."""
    pages = timetable.course_pages(course_details(spark, folder, term), slots)
    write_version(pages, "course_pages", output_root)
    return timetable.student_timetables(_t(spark, folder, "enrolments"), _t(spark, folder, "course_sections"), slots, term)


def double_bookings(spark: SparkSession, folder: str, slots: DataFrame) -> DataFrame:
    """Rooms and instructors that are booked for two classes at the same time, in every term."""
    return timetable.double_bookings(_t(spark, folder, "course_sections"), _t(spark, folder, "teaching"), slots)


def exam_timetable(spark: SparkSession, folder: str, term: DataFrame) -> DataFrame:
    """An exam slot for each course of the term, so that no student has two exams at once."""
    return planning.exam_timetable(_t(spark, folder, "enrolments"), term)


def plan_student_schedules(spark: SparkSession, folder: str, term: DataFrame) -> DataFrame:
    """For each student, sections for as many of the courses asked for as fit together."""
    asked = _t(spark, folder, "web_requests").where(F.col("route").isin("canreg", "doreg")).select(F.col("user_id").alias("id"), "course_id")
    return planning.plan_student_schedules(asked, _t(spark, folder, "course_sections"), _t(spark, folder, "enrolments"),
                                           _t(spark, folder, "prerequisites"), term)


def student_grade_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's average per term and so far, and its rank in the department."""
    return grades.student_grade_reports(_t(spark, folder, "enrolments"), _t(spark, folder, "students"), _t(spark, folder, "courses"))


def fair_course_grades(spark: SparkSession, folder: str) -> DataFrame:
    """How strictly courses are graded, after allowing for how strong their students are elsewhere."""
    return grades.fair_course_grades(_t(spark, folder, "enrolments"))


# Cross-check SQL over views named like the tables; the current term is given as a CTE ``term``.
TERM_CALENDAR_SQL = """
WITH t AS (SELECT DISTINCT year, semester FROM course_sections)
SELECT year, semester, CAST(row_number() OVER (ORDER BY year DESC,
  CASE semester WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Fall' THEN 3 WHEN 'Winter' THEN 4 ELSE 5 END DESC,
  semester DESC) AS INTEGER) AS term_order FROM t
"""

COURSE_CATALOG_SQL = "SELECT course_id, title, dept_name, credits FROM courses WHERE dept_name = 'Physics'"

STUDENT_COURSES_SQL = """
SELECT DISTINCT e.id, e.course_id, c.title, e.semester, e.year
FROM enrolments e JOIN courses c ON e.course_id = c.course_id
"""

INSTRUCTOR_COURSES_SQL = """
SELECT DISTINCT t.id, t.course_id, c.title, t.semester, t.year
FROM teaching t JOIN courses c ON t.course_id = c.course_id
"""

VISIBLE_STUDENT_COURSES_SQL = """
WITH req AS (
  SELECT DISTINCT request_id, user_id AS viewer_id, target_id AS student_id
  FROM web_requests WHERE route = 'view_courses'
), judged AS (
  SELECT r.*, CASE
      WHEN r.viewer_id IN (SELECT id FROM students) THEN coalesce(r.viewer_id = r.student_id, false)
      WHEN r.viewer_id IN (SELECT id FROM instructors) THEN true
      ELSE false END AS allowed
  FROM req r
), taken AS (
  SELECT DISTINCT e.id, e.course_id, c.title, e.semester, e.year
  FROM enrolments e JOIN courses c ON e.course_id = c.course_id
)
SELECT j.request_id, j.viewer_id, j.student_id, j.allowed, t.course_id, t.title, t.semester, t.year
FROM judged j LEFT JOIN taken t ON j.allowed AND j.student_id = t.id
"""

RUNNING_COURSES_SQL = """
SELECT course_id, title FROM courses WHERE course_id IN (
  SELECT s.course_id FROM course_sections s JOIN term USING (year, semester))
"""

RUNNING_DEPARTMENTS_SQL = """
SELECT DISTINCT dept_name FROM courses WHERE course_id IN (
  SELECT s.course_id FROM course_sections s JOIN term USING (year, semester))
"""

RUNNING_COURSES_BY_DEPARTMENT_SQL = """
SELECT dept_name, course_id FROM courses WHERE course_id IN (
  SELECT s.course_id FROM course_sections s JOIN term USING (year, semester))
"""

REGISTRATION_ELIGIBILITY_SQL = """
, req AS (
  SELECT DISTINCT request_id, user_id AS id, course_id, sec_id FROM web_requests
  WHERE route IN ('canreg', 'doreg') AND user_id IS NOT NULL
), cur AS (
  SELECT DISTINCT s.course_id, s.sec_id, s.time_slot_id FROM course_sections s JOIN term USING (year, semester)
), judged AS (
  SELECT r.*,
    NOT EXISTS (SELECT 1 FROM cur WHERE cur.course_id = r.course_id) AS not_offered,
    EXISTS (SELECT 1 FROM enrolments e WHERE e.id = r.id AND e.course_id = r.course_id
            AND (e.grade IS NULL OR e.grade <> 'F')) AS already_taken,
    EXISTS (SELECT 1 FROM prerequisites p WHERE p.course_id = r.course_id AND NOT EXISTS (
              SELECT 1 FROM enrolments e WHERE e.id = r.id AND e.course_id = p.prereq_id AND e.grade <> 'F'))
      AS missing_prerequisite,
    NOT EXISTS (
      SELECT time_slot_id FROM cur WHERE cur.course_id = r.course_id AND cur.sec_id = r.sec_id
      EXCEPT
      SELECT cur.time_slot_id FROM enrolments e JOIN term USING (year, semester)
        JOIN cur ON e.course_id = cur.course_id AND e.sec_id = cur.sec_id
      WHERE e.id = r.id) AS slot_clash
  FROM req r
)
SELECT request_id, id, course_id, sec_id,
  NOT (not_offered OR already_taken OR missing_prerequisite OR slot_clash) AS eligible,
  CASE WHEN not_offered THEN 'not_offered' WHEN already_taken THEN 'already_taken'
       WHEN missing_prerequisite THEN 'missing_prerequisite' WHEN slot_clash THEN 'slot_clash' END AS reason
FROM judged
"""

APPLY_DROPS_SQL = """
, drops AS (
  SELECT DISTINCT user_id AS id, course_id FROM web_requests
  WHERE route = 'drop' AND user_id IS NOT NULL AND course_id IS NOT NULL
)
SELECT e.id, e.course_id, e.sec_id, e.semester, e.year, e.grade FROM enrolments e
WHERE NOT EXISTS (SELECT 1 FROM drops d, term t WHERE d.id = e.id AND d.course_id = e.course_id
                  AND t.semester = e.semester AND t.year = e.year)
"""


def registration_log_job(spark: SparkSession, folder: str, term: DataFrame,
                         output_root: str | None = None) -> DataFrame:
    """Replay the service log's checks, registrations and drops in order per student.

    Writes the final enrolments and the per-request outcomes as new table
    versions and returns the outcomes.
    """
    from tessera.operators.registration_log import replay_registration_log

    requests = log_requests(_t(spark, folder, "web_requests"), ("canreg", "doreg", "drop")).select(
        "request_id", "requested_at", "route", F.col("user_id").alias("id"), "course_id", "sec_id")
    outcomes, new_enrolments = replay_registration_log(
        requests, _t(spark, folder, "students"), _t(spark, folder, "course_sections"),
        _t(spark, folder, "enrolments"), _t(spark, folder, "prerequisites"), term)
    write_version(new_enrolments, "enrolments", output_root, TERM_PARTITIONS)
    _, written = write_version(outcomes, "registration_outcomes", output_root)
    return written


def registration_outcome_summary(spark: SparkSession, folder: str, term: DataFrame) -> DataFrame:
    """Per day and route of the service log, how many requests ended with each outcome."""
    from tessera.operators.registration_log import outcome_summary, replay_registration_log

    requests = log_requests(_t(spark, folder, "web_requests"), ("canreg", "doreg", "drop")).select(
        "request_id", "requested_at", "route", F.col("user_id").alias("id"), "course_id", "sec_id")
    outcomes, _ = replay_registration_log(
        requests, _t(spark, folder, "students"), _t(spark, folder, "course_sections"),
        _t(spark, folder, "enrolments"), _t(spark, folder, "prerequisites"), term)
    return outcome_summary(requests, outcomes)


_SEASON = "CASE semester WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Fall' THEN 3 WHEN 'Winter' THEN 4 ELSE 5 END"

COURSE_DETAILS_SQL = """
, cur AS (
  SELECT DISTINCT s.course_id, s.sec_id, s.semester, s.year, s.building, s.room_number, s.time_slot_id
  FROM course_sections s JOIN term USING (year, semester)
), sec AS (
  SELECT c.course_id, list(struct_pack(sec_id := c.sec_id, id := t.id, name := i.name, building := c.building,
           room_number := c.room_number, time_slot_id := c.time_slot_id)
         ORDER BY c.sec_id NULLS FIRST, t.id NULLS FIRST, i.name NULLS FIRST, c.building NULLS FIRST,
                  c.room_number NULLS FIRST, c.time_slot_id NULLS FIRST) AS sections
  FROM cur c JOIN teaching t ON t.course_id = c.course_id AND t.sec_id = c.sec_id
                             AND t.semester = c.semester AND t.year = c.year
  LEFT JOIN instructors i ON i.id = t.id
  GROUP BY c.course_id
), pre AS (
  SELECT p.course_id, list(struct_pack(prereq_id := p.prereq_id, title := c.title)
                           ORDER BY p.prereq_id NULLS FIRST, c.title NULLS FIRST) AS prerequisites
  FROM prerequisites p JOIN courses c ON c.course_id = p.prereq_id GROUP BY p.course_id
)
SELECT c.course_id, c.title, c.dept_name AS department, c.credits, term.semester, term.year,
  coalesce(sec.sections, []) AS sections, coalesce(pre.prerequisites, []) AS prerequisites
FROM courses c CROSS JOIN term LEFT JOIN sec ON sec.course_id = c.course_id
LEFT JOIN pre ON pre.course_id = c.course_id
"""

INSTRUCTOR_PROFILES_SQL = """
, entries AS (
  SELECT DISTINCT t.id, t.course_id, c.title, t.semester, t.year FROM teaching t JOIN courses c USING (course_id)
), has_cur AS (
  SELECT count(*) > 0 AS has_current FROM course_sections JOIN term USING (year, semester)
), cur AS (
  SELECT e.id, list(struct_pack(course_id := e.course_id, title := e.title, semester := e.semester, year := e.year)
                    ORDER BY e.course_id NULLS FIRST, e.title NULLS FIRST) AS items
  FROM entries e JOIN term USING (year, semester) GROUP BY e.id
), per_term AS (
  SELECT e.id, e.year, e.semester,
    list(struct_pack(course_id := e.course_id, title := e.title, semester := e.semester, year := e.year)
         ORDER BY e.course_id NULLS FIRST, e.title NULLS FIRST) AS items
  FROM entries e WHERE NOT EXISTS (SELECT 1 FROM term WHERE term.year = e.year AND term.semester = e.semester)
  GROUP BY e.id, e.year, e.semester
), others AS (
  SELECT id, list(items ORDER BY year DESC, """ + _SEASON + """ DESC, semester DESC) AS sems FROM per_term GROUP BY id
)
SELECT i.id AS instructor_id, i.name AS instructor_name, i.dept_name AS department,
  CASE WHEN has_cur.has_current THEN coalesce(cur.items, []) END AS curr_sem,
  coalesce(others.sems, []) AS sems
FROM instructors i CROSS JOIN has_cur LEFT JOIN cur ON cur.id = i.id LEFT JOIN others ON others.id = i.id
"""

STUDENT_TRANSCRIPTS_SQL = """
, terms AS (
  SELECT DISTINCT year, semester FROM course_sections
), others AS (
  SELECT t.year, t.semester FROM terms t
  WHERE NOT EXISTS (SELECT 1 FROM term WHERE term.year = t.year AND term.semester = t.semester)
), has_cur AS (
  SELECT count(*) > 0 AS has_current FROM terms JOIN term USING (year, semester)
), per_term AS (
  SELECT e.id, e.year, e.semester,
    list(struct_pack(course_id := e.course_id, sec_id := e.sec_id, semester := e.semester, year := e.year,
                     grade := e.grade, title := c.title, dept_name := c.dept_name, credits := c.credits)
         ORDER BY e.course_id NULLS FIRST, e.sec_id NULLS FIRST, e.grade NULLS FIRST, c.title NULLS FIRST,
                  c.dept_name NULLS FIRST, c.credits NULLS FIRST) AS items
  FROM enrolments e JOIN courses c USING (course_id) GROUP BY e.id, e.year, e.semester
), sems AS (
  SELECT s.id, list(coalesce(p.items, []) ORDER BY o.year DESC, """ + _SEASON.replace("semester", "o.semester") + """ DESC,
                    o.semester DESC) AS sems
  FROM students s CROSS JOIN others o
  LEFT JOIN per_term p ON p.id = s.id AND p.year = o.year AND p.semester = o.semester
  GROUP BY s.id
), cur AS (
  SELECT p.id, p.items FROM per_term p JOIN term USING (year, semester)
)
SELECT s.id, s.name, s.dept_name AS department, s.tot_cred AS total_credits,
  CASE WHEN has_cur.has_current THEN coalesce(cur.items, []) END AS curr_sem,
  coalesce(sems.sems, []) AS sems
FROM students s CROSS JOIN has_cur LEFT JOIN cur ON cur.id = s.id LEFT JOIN sems ON sems.id = s.id
"""

REFRESH_TOTAL_CREDITS_SQL = """
SELECT s.id, s.tot_cred AS stored_credits, CAST(coalesce(sum(c.credits), 0) AS BIGINT) AS earned_credits
FROM students s
LEFT JOIN (SELECT DISTINCT id, course_id FROM enrolments WHERE grade <> 'F') e ON e.id = s.id
LEFT JOIN courses c ON c.course_id = e.course_id
GROUP BY s.id, s.tot_cred
"""

MISSING_PREREQUISITE_CHAINS_SQL = """
WITH RECURSIVE passed AS (SELECT DISTINCT id, course_id FROM enrolments WHERE grade <> 'F'),
asked AS (
  SELECT DISTINCT user_id AS id, course_id FROM web_requests
  WHERE route IN ('canreg', 'doreg') AND user_id IS NOT NULL AND course_id IS NOT NULL
), steps AS (
  SELECT id, course_id, course_id AS required_id, 0 AS distance FROM asked
  UNION
  SELECT s.id, s.course_id, p.prereq_id, s.distance + 1
  FROM steps s JOIN prerequisites p ON p.course_id = s.required_id
  WHERE s.distance < 50 AND NOT EXISTS (SELECT 1 FROM passed d WHERE d.id = s.id AND d.course_id = p.prereq_id)
)
SELECT id, course_id, required_id, min(distance) AS distance FROM steps WHERE distance > 0
GROUP BY id, course_id, required_id
"""

STUDENT_GRADE_REPORTS_SQL = """
WITH points AS (
  SELECT * FROM (VALUES ('A', 40), ('A-', 37), ('B+', 33), ('B', 30), ('B-', 27), ('C+', 23), ('C', 20), ('C-', 17), ('D', 10), ('F', 0)) p(grade, points)
), seasons AS (SELECT * FROM (VALUES ('Spring', 1), ('Summer', 2), ('Fall', 3), ('Winter', 4)) s(semester, season)),
rows AS (SELECT DISTINCT id, course_id, sec_id, semester, year, grade FROM enrolments),
terms AS (
  SELECT r.id, s.dept_name, r.year, r.semester, season, sum(c.credits) AS credits, sum(points * c.credits) AS points
  FROM rows r JOIN points USING (grade) JOIN seasons USING (semester) JOIN students s ON s.id = r.id
  JOIN courses c ON c.course_id = r.course_id AND c.credits > 0 GROUP BY ALL
), running AS (
  SELECT *, sum(points) OVER w / (10.0 * sum(credits) OVER w)::DOUBLE AS running_average FROM terms
  WINDOW w AS (PARTITION BY id ORDER BY year, season)
)
SELECT id, year, semester, CAST(credits AS BIGINT) AS credits, points / (10.0 * credits)::DOUBLE AS term_average, running_average,
  rank() OVER (PARTITION BY year, semester, dept_name ORDER BY running_average DESC) AS dept_rank
FROM running
"""
