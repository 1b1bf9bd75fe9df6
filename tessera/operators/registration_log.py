"""Replaying the registration service log: checks, registrations and drops in order.

Each student's requests depend on all of that student's earlier requests: a
registration adds a current-term row that later checks see, a drop removes
rows and frees their slots.  Students are independent of each other.

Plan:

1. Everything that does not depend on the order is computed with joins over
   the whole log at once: whether the student is known, whether the course
   runs this term, rows of the course in other terms, prerequisites not met
   by other terms' rows, and the requested section's slot.
2. The log and each student's current-term enrolment rows are partitioned by
   student and sorted by (student, rows first, requested_at, request_id).
3. ``mapInPandas`` walks each sorted partition once, keeping only the current
   student's current-term rows as state.  Memory is bounded by that state
   (a few rows per student), not by the number of requests, so a student
   with very many requests streams through like any other.

The walk emits one outcome per request and the student's final current-term
rows; the new enrolments are the other terms' rows plus those.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StringType, StructField, StructType

from tessera.functions.terms import resolve_term

SECTION_KEY = ["course_id", "sec_id", "semester", "year"]

WALK_OUTPUT = StructType([
    StructField("kind", StringType()), StructField("request_id", StringType()), StructField("route", StringType()),
    StructField("id", StringType()), StructField("course_id", StringType()), StructField("sec_id", StringType()),
    StructField("outcome", StringType()), StructField("grade", StringType()),
])


def _judge(r, state) -> str:
    if not r.known:
        return "unknown_student"
    if not r.offered:
        return "not_offered"
    if r.taken_before or any(s[0] == r.course_id and (s[2] is None or s[2] != "F") for s in state):
        return "already_taken"
    passed_now = {s[0] for s in state if s[2] is not None and s[2] != "F"}
    missing = r.missing if r.missing is not None else []
    if any(p not in passed_now for p in missing):
        return "missing_prerequisite"
    if not r.section_known or any(s[3] and s[4] == r.slot for s in state):
        return "slot_clash"
    return "ok"


def walk_requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply one partition's requests in order; input sorted by student, rows first, time.

    State per student: the current-term rows ``(course_id, sec_id, grade,
    section_known, slot)``.  Emits ``outcome`` rows and, when a student's
    requests end, that student's remaining ``row`` rows.
    """
    current = None
    state: list[tuple] = []

    def flush(out: list) -> None:
        for s in state:
            out.append(("row", None, None, current, s[0], s[1], None, s[2]))

    for pdf in batches:
        out: list[tuple] = []
        for r in pdf.itertuples(index=False):
            if r.id != current:
                flush(out)
                current, state = r.id, []
            if r.kind == 0:
                state.append((r.course_id, r.sec_id, r.grade, bool(r.section_known), r.slot))
                continue
            if r.route == "drop":
                kept = [s for s in state if s[0] != r.course_id]
                outcome = "dropped" if len(kept) < len(state) else "no_match"
                state = kept
            else:
                outcome = _judge(r, state)
                if outcome == "ok" and r.route == "doreg":
                    state.append((r.course_id, r.sec_id, None, True, r.slot))
            out.append(("outcome", r.request_id, r.route, r.id, r.course_id, r.sec_id, outcome, None))
        yield pd.DataFrame(out, columns=WALK_OUTPUT.fieldNames())
    final: list[tuple] = []
    flush(final)
    yield pd.DataFrame(final, columns=WALK_OUTPUT.fieldNames())


def replay_registration_log(requests: DataFrame, students: DataFrame, sections: DataFrame,
                            enrolments: DataFrame, prerequisites: DataFrame, term: DataFrame,
                            num_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Replay ``requests(request_id, requested_at, route, id, course_id, sec_id)``.

    Returns ``(outcomes, new_enrolments)``.  Outcomes: ``unknown_student``,
    ``not_offered``, ``already_taken``, ``missing_prerequisite``,
    ``slot_clash`` or ``ok`` for checks and registrations (an ``ok``
    registration adds a current-term row with grade NULL); ``dropped`` or
    ``no_match`` for drops (a drop removes all of the student's current-term
    rows of the course).
    """
    spark = requests.sparkSession
    term = resolve_term(term)
    enr = enrolments.select("id", *SECTION_KEY, "grade").withColumn(
        "is_cur", F.coalesce(term.matches(), F.lit(False)))
    cur_sections = (sections.select(*SECTION_KEY, "time_slot_id").where(term.matches())
                    .dropDuplicates(["course_id", "sec_id"])
                    .select("course_id", "sec_id", F.col("time_slot_id").alias("slot"),
                            F.lit(True).alias("section_known")))
    other = enr.where(~F.col("is_cur"))

    checks = requests.where(F.col("route").isin("canreg", "doreg"))
    known = students.select("id").distinct().withColumn("known", F.lit(True))
    offered = cur_sections.select("course_id").distinct().withColumn("offered", F.lit(True))
    # other terms' rows are cut down to the keys the checks ask about before de-duplication
    asked = checks.select("id", "course_id").distinct()
    taken = (other.where(F.col("grade").isNull() | (F.col("grade") != "F")).select("id", "course_id")
             .join(asked, ["id", "course_id"], "left_semi").distinct()
             .withColumn("taken_before", F.lit(True)))
    needs = (checks.select("request_id", "id", "course_id")
             .join(prerequisites.select("course_id", "prereq_id").distinct(), "course_id"))
    passed = (other.where(F.col("grade") != "F").select("id", F.col("course_id").alias("prereq_id"))
              .join(needs.select("id", "prereq_id").distinct(), ["id", "prereq_id"], "left_semi").distinct())
    missing = (needs.join(passed, ["id", "prereq_id"], "left_anti")
               .groupBy("request_id").agg(F.collect_list("prereq_id").alias("missing")))
    judged = (requests.select("request_id", "requested_at", "route", "id", "course_id", "sec_id")
              .join(known, "id", "left").join(offered, "course_id", "left").join(taken, ["id", "course_id"], "left")
              .join(missing, "request_id", "left").join(cur_sections, ["course_id", "sec_id"], "left"))
    events = judged.select(
        "id", F.lit(1).alias("kind"), F.unix_micros(F.col("requested_at").cast("timestamp")).alias("requested_at_us"),
        "request_id", "route", "course_id", "sec_id", F.lit(None).cast("string").alias("grade"),
        F.coalesce("known", F.lit(False)).alias("known"), F.coalesce("offered", F.lit(False)).alias("offered"),
        F.coalesce("taken_before", F.lit(False)).alias("taken_before"), "missing",
        F.coalesce("section_known", F.lit(False)).alias("section_known"), "slot")
    current_rows = (enr.where(F.col("is_cur")).join(cur_sections, ["course_id", "sec_id"], "left").select(
        "id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("requested_at_us"),
        F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("string").alias("route"),
        "course_id", "sec_id", "grade", F.lit(True).alias("known"), F.lit(True).alias("offered"),
        F.lit(False).alias("taken_before"), F.lit(None).cast(ArrayType(StringType())).alias("missing"),
        F.coalesce("section_known", F.lit(False)).alias("section_known"), "slot"))
    stream = events.unionByName(current_rows)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = stream.repartition(n, "id").sortWithinPartitions("id", "kind", "requested_at_us", "request_id")
    # pandas turns a column of numbers and NULLs into floats, which would change large ids
    walked = (ordered.withColumn("request_id", F.col("request_id").cast("string")).mapInPandas(walk_requests, WALK_OUTPUT)
              .withColumn("request_id", F.col("request_id").cast("long")))

    from tessera.session import cut_lineage

    walked = cut_lineage(walked)
    outcomes = walked.where(F.col("kind") == "outcome").select(
        "request_id", "route", "id", "course_id", "sec_id", "outcome")
    final_rows = walked.where(F.col("kind") == "row").select(
        "id", "course_id", "sec_id", term.semester_col().alias("semester"), term.year_col().alias("year"), "grade")
    kept = other.select("id", "course_id", "sec_id", "semester", F.col("year").cast(DecimalType(4, 0)), "grade")
    return outcomes, kept.unionByName(final_rows)


def outcome_summary(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per day of ``requested_at``, route and outcome: the number of requests."""
    return (
        outcomes.select("request_id", "outcome")
        .join(requests.select("request_id", F.to_date("requested_at").alias("day"), "route"), "request_id")
        .groupBy("day", "route", "outcome").agg(F.count(F.lit(1)).alias("requests"))
    )
