"""Course registration operators over the university tables.

Every operator answers for all students, instructors or requests at once in
one plan.  ``term`` is the current term: the one-row ``(year, semester)``
DataFrame that ``current_term`` returns, a ``(year, semester)`` pair or a
``Term``.  It is read once and used as literals, so the term filter reaches
the Parquet scans (and prunes tables laid out by term) instead of being a
join.  Terms order within a year as Spring < Summer < Fall < Winter; any other
semester value counts as newer than Winter of its year.

Nested results (transcripts, course pages, instructor profiles) aggregate each
child table per key first and join the aggregates, so no join multiplies rows;
every array is sorted so results are deterministic.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tessera.functions.terms import Term, resolve_term, season_rank, term_key
from tessera.session import cut_lineage

SECTION_KEY = ["course_id", "sec_id", "semester", "year"]


# --------------------------------------------------------------------------- terms

def current_term(reg_dates: DataFrame, as_of) -> DataFrame:
    """The term whose registration started most recently strictly before ``as_of``.

    ``reg_dates(year, semester, start_time)``; semesters outside the four are
    ignored; ties on the start time go to the later term.  No row if no term
    has started.
    """
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:  # a naive instant is read as UTC
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    started = reg_dates.where(
        (F.col("start_time") < F.lit(as_of)) & F.col("semester").isin("Spring", "Summer", "Fall", "Winter")
    )
    return (
        started.orderBy(F.desc("start_time"), F.desc("year"), F.desc(season_rank(F.col("semester"))))
        .limit(1).select("year", "semester")
    )


def term_calendar(sections: DataFrame) -> DataFrame:
    """Distinct ``(year, semester)`` of the sections, ``term_order`` 1 = newest.

    The distinct terms are few (four a year), so numbering them in one window
    partition is cheap.
    """
    terms = sections.select("year", "semester").distinct()
    newest_first = Window.orderBy(F.desc("year"), F.desc(season_rank(F.col("semester"))), F.desc("semester"))
    return terms.withColumn("term_order", F.row_number().over(newest_first).cast("int"))


def _in_term(df: DataFrame, term: Term) -> DataFrame:
    """Rows of ``df`` in the term (a literal filter, pushed down to the scan)."""
    return df.where(term.matches())


def _term_sections(sections: DataFrame, term: Term) -> DataFrame:
    """Distinct current-term sections (section rows with equal keys are copies)."""
    return _in_term(sections, term).dropDuplicates(SECTION_KEY)


# --------------------------------------------------------------------------- listings

def course_catalog(courses: DataFrame, dept: str | None = None, course_id: str | None = None) -> DataFrame:
    """All courses, one department's (exact match) or one course."""
    out = courses
    if dept is not None:
        out = out.where(F.col("dept_name") == dept)
    if course_id is not None:
        out = out.where(F.col("course_id") == course_id)
    return out.select("course_id", "title", "dept_name", "credits")


def _courses_per_term(rows: DataFrame, courses: DataFrame) -> DataFrame:
    keyed = rows.select("id", "course_id", "semester", "year").distinct()
    return keyed.join(courses.select("course_id", "title"), "course_id").select(
        "id", "course_id", "title", "semester", "year")


def student_courses(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Distinct (student, course, term) with the course title."""
    return _courses_per_term(enrolments, courses)


def instructor_courses(teaching: DataFrame, courses: DataFrame) -> DataFrame:
    """Distinct (instructor, course, term) with the course title."""
    return _courses_per_term(teaching, courses)


def visible_student_courses(requests: DataFrame, students: DataFrame, instructors: DataFrame,
                            enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Row-level access to students' course lists.

    ``requests(request_id, viewer_id, student_id)``.  A viewer who is a
    student may see only their own list (tested first); an instructor may see
    anyone's; anyone else (or a NULL viewer) is refused.  An allowed request
    gives one row per course the student took; a refused request, or an
    allowed one with no courses, gives one row with NULL course columns.
    """
    is_student = students.select(F.col("id").alias("viewer_id")).distinct().withColumn("v_student", F.lit(True))
    is_instructor = instructors.select(F.col("id").alias("viewer_id")).distinct().withColumn(
        "v_instructor", F.lit(True))
    judged = (
        requests.select("request_id", "viewer_id", "student_id")
        .join(is_student, "viewer_id", "left")
        .join(is_instructor, "viewer_id", "left")
        .withColumn(
            "allowed",
            F.when(F.col("v_student").isNotNull(), F.coalesce(F.col("viewer_id") == F.col("student_id"), F.lit(False)))
            .when(F.col("v_instructor").isNotNull(), F.lit(True))
            .otherwise(F.lit(False)),
        )
        .select("request_id", "viewer_id", "student_id", "allowed")
    )
    # only the students whose lists some allowed request shows
    shown = judged.where(F.col("allowed")).select(F.col("student_id").alias("id")).distinct()
    taken = student_courses(enrolments.join(shown, "id", "left_semi"), courses).select(
        F.col("id").alias("c_id"), "course_id", "title", "semester", "year")
    cond = (judged["student_id"] == taken["c_id"]) & judged["allowed"]
    return judged.join(taken, cond, "left").select(
        "request_id", "viewer_id", "student_id", "allowed", "course_id", "title", "semester", "year")


def _running_course_ids(sections: DataFrame, term) -> DataFrame:
    return _in_term(sections.select("course_id", "year", "semester"), resolve_term(term)).select(
        "course_id").distinct()


def running_courses(courses: DataFrame, sections: DataFrame, term: DataFrame | Term | tuple) -> DataFrame:
    """Courses with at least one section in the term (taught or not)."""
    return courses.join(_running_course_ids(sections, term), "course_id", "left_semi").select("course_id", "title")


def running_departments(courses: DataFrame, sections: DataFrame, term: DataFrame | Term | tuple) -> DataFrame:
    """Distinct departments (as written in courses, NULL kept) with a running course."""
    return (
        courses.join(_running_course_ids(sections, term), "course_id", "left_semi")
        .select("dept_name").distinct()
    )


def running_courses_by_department(courses: DataFrame, sections: DataFrame, term: DataFrame | Term | tuple,
                                  dept: str | None = None) -> DataFrame:
    """Running courses of the term under their department (optionally one department)."""
    out = courses.join(_running_course_ids(sections, term), "course_id", "left_semi")
    if dept is not None:
        out = out.where(F.col("dept_name") == dept)
    return out.select("dept_name", "course_id")


# --------------------------------------------------------------------------- nested reports

def _term_layout(sections: DataFrame, term: Term) -> DataFrame:
    """One row: whether the term has sections, and the other terms' keys newest first."""
    flagged = sections.select("year", "semester").distinct().withColumn(
        "is_current", F.coalesce(term.matches(), F.lit(False)))
    order = F.struct(F.col("year"), season_rank(F.col("semester")).alias("s"), F.col("semester").alias("t"))
    return flagged.agg(
        F.max(F.col("is_current").cast("int")).alias("has_current"),
        F.sort_array(
            F.collect_list(F.when(~F.col("is_current"), F.struct(order.alias("o"), term_key(F.col("year"), F.col("semester")).alias("k")))),
            asc=False,
        ).alias("others"),
    ).select(
        F.coalesce(F.col("has_current"), F.lit(0)).cast("boolean").alias("has_current"),
        F.transform("others", lambda x: x["k"]).alias("other_keys"),
    )


def student_transcripts(students: DataFrame, enrolments: DataFrame, courses: DataFrame,
                        sections: DataFrame, term: DataFrame | Term | tuple) -> DataFrame:
    """Per student: profile, current-term entries and one array per other term.

    An entry is an enrolment row (repeats kept) with its course's title,
    department and credits.  ``curr_sem`` is NULL when the term has no
    sections; ``sems`` holds one array per other term of ``sections``, newest
    first, empty arrays included.  Arrays sort by course_id, sec_id, grade
    (NULL first).
    """
    entry = F.struct(
        "course_id", "sec_id", "semester", "year", "grade", "title", "dept_name", "credits").alias("e")
    entries = enrolments.select("id", *SECTION_KEY, "grade").join(
        courses.select("course_id", "title", "dept_name", "credits"), "course_id")
    # dealt by student once, which serves the groups by term, those by student and the join
    per_term = entries.repartition("id").groupBy("id", "year", "semester").agg(
        F.sort_array(F.collect_list(entry)).alias("items"))
    per_student = per_term.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct(term_key(F.col("year"), F.col("semester")), F.col("items"))))
        .alias("by_term"))
    term = resolve_term(term)
    # the calendar is small (four terms a year): read it once and lay out one array per term
    layout = _term_layout(sections, term).first()
    has_current = bool(layout["has_current"])
    other_keys = list(layout["other_keys"] or [])
    items_type = per_student.schema["by_term"].dataType.valueType
    sems = [F.coalesce(F.try_element_at(F.col("by_term"), F.lit(k)), F.array()) for k in other_keys]
    return (
        students.select("id", "name", F.col("dept_name").alias("department"),
                        F.col("tot_cred").alias("total_credits"))
        .join(per_student, "id", "left")
        .select(
            "id", "name", "department", "total_credits",
            (F.coalesce(F.try_element_at("by_term", term.key_col()), F.array()) if has_current
             else F.lit(None).cast(items_type)).alias("curr_sem"),
            (F.array(*sems) if sems else F.array().cast(ArrayType(items_type))).alias("sems"),
        )
    )


def course_details(courses: DataFrame, sections: DataFrame, teaching: DataFrame,
                   instructors: DataFrame, prerequisites: DataFrame, term: DataFrame | Term | tuple) -> DataFrame:
    """Per course: header, current-term sections with instructors, required courses' titles.

    ``sections`` has one entry per (current-term section, teaching row) with
    the instructor's name (NULL if unknown); untaught sections give none.
    ``prerequisites`` lists required courses that exist.  Arrays are sorted.
    """
    term = resolve_term(term)
    cur_sections = _term_sections(sections, term).select(
        *SECTION_KEY, "building", "room_number", "time_slot_id")
    taught = cur_sections.join(teaching.select("id", *SECTION_KEY), SECTION_KEY).join(
        instructors.select("id", "name"), "id", "left")
    section_items = taught.groupBy("course_id").agg(F.sort_array(F.collect_list(F.struct(
        "sec_id", "id", "name", "building", "room_number", "time_slot_id"))).alias("sections"))
    required = prerequisites.select("course_id", "prereq_id").join(
        courses.select(F.col("course_id").alias("prereq_id"), "title"), "prereq_id")
    prereq_items = required.groupBy("course_id").agg(
        F.sort_array(F.collect_list(F.struct("prereq_id", "title"))).alias("prerequisites"))
    return (
        courses.select("course_id", "title", F.col("dept_name").alias("department"), "credits")
        .join(section_items, "course_id", "left")
        .join(prereq_items, "course_id", "left")
        .select("course_id", "title", "department", "credits",
                term.semester_col().alias("semester"), term.year_col().alias("year"),
                F.coalesce("sections", F.array()).alias("sections"),
                F.coalesce("prerequisites", F.array()).alias("prerequisites"))
    )


def instructor_profiles(instructors: DataFrame, teaching: DataFrame, courses: DataFrame,
                        sections: DataFrame, term: DataFrame | Term | tuple) -> DataFrame:
    """Per instructor: profile, current-term teaching and other terms' teaching newest first.

    Entries are distinct (course_id, title, semester, year).  ``curr_sem`` is
    ``[]`` without teaching this term and NULL when the term has no sections;
    ``sems`` leaves out terms without teaching.
    """
    term = resolve_term(term)
    entries = instructor_courses(teaching, courses)
    flagged = entries.withColumn("is_current", F.coalesce(term.matches(), F.lit(False)))
    item = F.struct("course_id", "title", "semester", "year")
    per_term = flagged.repartition("id").groupBy("id", "year", "semester", "is_current").agg(
        F.sort_array(F.collect_list(item)).alias("items"))
    order = F.struct(F.col("year"), season_rank(F.col("semester")).alias("s"), F.col("semester").alias("t"))
    per_instructor = per_term.groupBy("id").agg(
        F.max(F.when(F.col("is_current"), F.col("items"))).alias("cur_items"),
        F.sort_array(F.collect_list(F.when(~F.col("is_current"), F.struct(order.alias("o"), F.col("items")))),
                     asc=False).alias("others"),
    )
    has_current = _in_term(sections.select("year", "semester"), term).agg(F.count(F.lit(1)) > 0).scalar()
    return (
        instructors.select(F.col("id").alias("instructor_id"), F.col("name").alias("instructor_name"),
                           F.col("dept_name").alias("department"))
        .join(per_instructor, F.col("instructor_id") == F.col("id"), "left")
        .select(
            "instructor_id", "instructor_name", "department",
            F.when(has_current, F.coalesce("cur_items", F.array())).alias("curr_sem"),
            F.coalesce(F.transform("others", lambda x: x["items"]), F.array()).alias("sems"),
        )
    )


# --------------------------------------------------------------------------- registration

def _flag(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.select(*keys).distinct().withColumn(name, F.lit(True))


def _static_checks(requests: DataFrame, sections: DataFrame, enrolments: DataFrame,
                   prerequisites: DataFrame, term: Term) -> DataFrame:
    """Per request (request_id, id, course_id, sec_id): the flags of the four rules.

    Adds ``offered``, ``taken``, ``missing_prereq``, ``clash`` (booleans) and
    ``slot`` (the requested section's slot, for sequential use).  A section
    has one slot (rows with the same section key are copies); an unknown
    section has no slot and always clashes.  Slots compare NULL-safely.
    """
    cur = _term_sections(sections, term)
    offered = _flag(cur, ["course_id"], "offered")
    # enrolments are cut down to the (student, course) pairs the requests ask about before
    # they are de-duplicated, so the large table meets only a small set of keys
    asked = requests.select("id", "course_id").distinct()
    taken = _flag(enrolments.where(F.col("grade").isNull() | (F.col("grade") != "F"))
                  .select("id", "course_id").join(asked, ["id", "course_id"], "left_semi"),
                  ["id", "course_id"], "taken")
    needs = (requests.select("request_id", "id", "course_id")
             .join(prerequisites.select("course_id", "prereq_id"), "course_id"))
    needed = needs.select("id", "prereq_id").distinct()
    passed = (enrolments.where(F.col("grade") != "F").select("id", F.col("course_id").alias("prereq_id"))
              .join(needed, ["id", "prereq_id"], "left_semi").distinct())
    missing = (
        needs.join(passed, ["id", "prereq_id"], "left_anti")
        .select("request_id").distinct().withColumn("missing_prereq", F.lit(True))
    )
    req_slot = cur.select("course_id", "sec_id", F.col("time_slot_id").alias("slot"),
                          F.lit(True).alias("section_known"))
    # distinct (student, slot) pairs held this term; a request has one slot, so the
    # left join below finds at most one match and never multiplies requests
    own_slots = (
        _in_term(enrolments.select("id", *SECTION_KEY), term)
        .join(cur.select(*SECTION_KEY, F.col("time_slot_id").alias("own_slot")), SECTION_KEY)
        .select(F.col("id").alias("o_id"), "own_slot").distinct()
        .withColumn("occupied", F.lit(True))
    )
    base = (
        requests.join(offered, "course_id", "left")
        .join(taken, ["id", "course_id"], "left")
        .join(missing, "request_id", "left")
        .join(req_slot, ["course_id", "sec_id"], "left")
    )
    held = (base["id"] == own_slots["o_id"]) & base["slot"].eqNullSafe(own_slots["own_slot"])
    return base.join(own_slots, held, "left").select(
        *requests.columns, "slot",
        F.coalesce("offered", F.lit(False)).alias("offered"),
        F.coalesce("taken", F.lit(False)).alias("taken"),
        F.coalesce("missing_prereq", F.lit(False)).alias("missing_prereq"),
        (F.col("section_known").isNull() | F.coalesce("occupied", F.lit(False))).alias("clash"),
    )


def _first_reason() -> Column:
    return (
        F.when(~F.col("offered"), F.lit("not_offered"))
        .when(F.col("taken"), F.lit("already_taken"))
        .when(F.col("missing_prereq"), F.lit("missing_prerequisite"))
        .when(F.col("clash"), F.lit("slot_clash"))
    )


def registration_eligibility(requests: DataFrame, sections: DataFrame, enrolments: DataFrame,
                             prerequisites: DataFrame, term: DataFrame | Term | tuple) -> DataFrame:
    """Judge every request ``(request_id, id, course_id, sec_id)`` against one snapshot.

    Rules in order, the first failure is the reason: ``not_offered`` (no
    section of the course this term), ``already_taken`` (a row of the course
    in any term with grade NULL or not 'F'), ``missing_prerequisite`` (a
    direct prerequisite without a row graded other than 'F'), ``slot_clash``
    (the requested section's slot is among the student's current-term slots,
    NULL equal to NULL, or the section is unknown).
    """
    checked = _static_checks(requests.select("request_id", "id", "course_id", "sec_id"),
                             sections, enrolments, prerequisites, resolve_term(term))
    reason = _first_reason()
    return checked.select("request_id", "id", "course_id", "sec_id",
                          reason.isNull().alias("eligible"), reason.alias("reason"))


def apply_registrations(requests: DataFrame, students: DataFrame, sections: DataFrame,
                        enrolments: DataFrame, prerequisites: DataFrame, term: DataFrame | Term | tuple) -> tuple[DataFrame, DataFrame]:
    """Apply registration requests one after another per student.

    ``requests(request_id, requested_at, id, course_id, sec_id)``; each
    student's requests are taken in (requested_at, request_id) order and each
    is judged against the enrolments plus that student's earlier accepted
    requests.  Returns ``(new_enrolments, outcomes)``; outcomes carry
    ``request_id, accepted, reason`` with reason ``unknown_student`` or a rule.

    Method: the rules that do not depend on earlier requests are checked once
    for all requests.  An earlier accepted request can only block a later one
    by holding the same course or the same slot, and what is accepted stays.  So
    of a student's requests for one course and slot only the first can be
    accepted, and each student comes down to at most one request per course
    and slot of the term.  These few are gone through in order; then every
    request is compared with what its student was given.
    """
    term = resolve_term(term)
    reqs = requests.select("request_id", "requested_at", "id", "course_id", "sec_id")
    known = students.select("id").distinct().withColumn("known", F.lit(True))
    checked = _static_checks(reqs, sections, enrolments, prerequisites, term).join(known, "id", "left")
    reason = F.when(F.col("known").isNull(), F.lit("unknown_student")).otherwise(_first_reason())
    judged = cut_lineage(checked.select(*reqs.columns, "slot", reason.alias("reason")))

    first = F.min(F.struct("requested_at", "request_id")).alias("first")
    firsts = judged.where("reason is null").groupBy("id", "course_id", "slot").agg(first)
    in_order = F.sort_array(F.collect_list(F.struct("first", "course_id", "slot")))
    wanted = firsts.groupBy("id").agg(in_order.alias("wanted"))
    conflict = lambda a, b: (a["course_id"] == b["course_id"]) | a["slot"].eqNullSafe(b["slot"])
    given = F.aggregate("wanted", F.slice("wanted", 1, 0), lambda given, x: F.when(
        F.exists(given, lambda g: conflict(g, x)), given).otherwise(F.array_append(given, x)))
    compared = judged.join(wanted.select("id", given.alias("given")), "id", "left")

    at = F.struct("requested_at", "request_id")
    has = lambda condition: F.coalesce(F.exists("given", condition), F.lit(False))
    accepted = F.col("reason").isNull() & has(lambda g: g["first"] == at)
    retaken = has(lambda g: (g["first"] < at) & (g["course_id"] == F.col("course_id")))
    outcomes = cut_lineage(compared.select(
        *reqs.columns, accepted.alias("accepted"),
        F.when(F.col("reason").isin("unknown_student", "not_offered", "already_taken"), F.col("reason"))
        .when(retaken, F.lit("already_taken")).when(~accepted, F.coalesce("reason", F.lit("slot_clash"))).alias("reason")))
    added = outcomes.where("accepted").select("id", "course_id", "sec_id", term.semester_col().alias("semester"),
                                              term.year_col().alias("year"), F.lit(None).cast("string").alias("grade"))
    new_enrolments = enrolments.select("id", *SECTION_KEY[:2], "semester", "year", "grade").unionByName(added)
    return new_enrolments, outcomes.select("request_id", "accepted", "reason")


def apply_drops(drops: DataFrame, enrolments: DataFrame, term: DataFrame | Term | tuple) -> DataFrame:
    """Remove the term's enrolment rows named by ``drops(id, course_id)``, any section or grade.

    Only current-term rows can be dropped, so the other terms' rows pass
    through untouched and only the current term's rows meet the drops.
    """
    term = resolve_term(term)
    columns = ["id", "course_id", "sec_id", "semester", "year", "grade"]
    in_term = F.coalesce(term.matches(), F.lit(False))
    targets = drops.select("id", "course_id").distinct()
    kept = enrolments.where(in_term).join(targets, ["id", "course_id"], "left_anti").select(*columns)
    return enrolments.where(~in_term).select(*columns).unionByName(kept)
