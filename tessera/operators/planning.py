"""Planning a term: exam slots for courses, and sections for the courses that students ask for."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import count

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ranks import number_rows
from tessera.functions.terms import Term, resolve_term
from tessera.operators.progress import passed_courses
from tessera.session import new_path

BLOCK = 1024         # courses that get their exam slots together, a multiple of 64

PLAN = "array<struct<course_id:string,sec_id:string>>"
PLAN_TYPE = pa.list_(pa.struct([("course_id", pa.string()), ("sec_id", pa.string())]))


def exam_timetable(enrolments: DataFrame, term: DataFrame | Term | tuple, block_size: int = BLOCK) -> DataFrame:
    """(course_id, candidates, slot): an exam slot for each course of the term, without clashes for any student.

    Courses take turns, those with most candidates first and then by ``course_id``.  Each
    gets the smallest slot from 1 that none of its candidates has an exam in yet.

    Blocks of ``block_size`` courses are placed together.  Students never form pairs of
    their courses: each has a bit mask of the block's courses, and the masks of a course's
    candidates, combined with OR, are its conflicts.  So a block comes down to one bit for each two
    of its courses, which one task goes through in order, however many students there are.
    """
    spark, root = enrolments.sparkSession, new_path(enrolments.sparkSession, "exams")
    enrolments.where(resolve_term(term).matches()).select("id", "course_id").distinct().write.parquet(f"{root}/taken")
    taken = spark.read.parquet(f"{root}/taken")
    sizes = taken.groupBy("course_id").agg(F.count(F.lit(1)).alias("candidates"))
    courses = number_rows(sizes, F.desc("candidates"), F.asc("course_id"), name="turn").select(
        "course_id", "candidates", F.floor((F.col("turn") - 1) / block_size).cast("int").alias("block"), ((F.col("turn") - 1) % block_size).cast("int").alias("place"))
    taken.join(courses, "course_id").select("id", "block", "place").write.partitionBy("block").parquet(f"{root}/seats")
    blocks = (courses.agg(F.max("block")).first()[0] if not taken.isEmpty() else -1) + 1

    words = [f"w{i}" for i in range(block_size // 64)]
    slots_of, exams_of = "block int, place int, slot int", "id string, slot int"
    for block in range(blocks):
        seats = spark.read.schema("id string, place int").parquet(f"{root}/seats/block={block}")
        bit, word = F.expr("shiftleft(1L, place % 64)"), F.floor(F.col("place") / 64)
        masks = seats.groupBy("id").agg(*(F.bit_or(F.when(word == i, bit).otherwise(F.lit(0).cast("bigint"))).alias(w) for i, w in enumerate(words)))
        conflicts = seats.join(masks, "id").groupBy("place").agg(F.array(*map(F.bit_or, words)).alias("conflicts"))
        earlier = [f"{root}/exams/block={i}" for i in range(block)]
        exams = spark.read.schema(exams_of).parquet(*earlier) if earlier else spark.createDataFrame([], exams_of)
        busy = seats.join(exams, "id").groupBy("place").agg(F.collect_set("slot").alias("busy"))
        rows = conflicts.join(busy, "place", "left").withColumn("block", F.lit(block))
        rows.groupBy("block").applyInPandas(_first_free_slots, slots_of).write.parquet(f"{root}/slots/{block}")
        slots = spark.read.parquet(f"{root}/slots/{block}")
        if block + 1 < blocks:
            seats.join(slots, "place").select("id", "slot").write.parquet(f"{root}/exams/block={block}")
    slots = spark.read.parquet(*(f"{root}/slots/{i}" for i in range(blocks))) if blocks else spark.createDataFrame([], slots_of)
    return courses.join(slots, ["block", "place"]).select("course_id", "candidates", "slot")


def _first_free_slots(block: pd.DataFrame) -> pd.DataFrame:
    """The slot of each course of a block: the first that no earlier course in conflict with it has."""
    block = block.sort_values("place")
    slots: list[int] = []
    for words, busy in zip(block["conflicts"].map(list), block["busy"]):
        taken = set() if busy is None else set(busy)
        taken.update(slot for i, slot in enumerate(slots) if int(words[i // 64]) >> i % 64 & 1)
        slots.append(next(slot for slot in count(1) if slot not in taken))
    return pd.DataFrame({"block": block["block"], "place": block["place"], "slot": slots})


def open_courses(asked: DataFrame, offered: DataFrame, enrolments: DataFrame, prerequisites: DataFrame) -> DataFrame:
    """The distinct (id, course_id) of ``asked`` that students may take.

    A course is open if ``offered`` has it, the student has no enrolment of it that is
    in progress or passed, and has passed each of its direct prerequisites.
    """
    asked = (asked.where("id is not null and course_id is not null").select("id", "course_id").distinct()
             .join(offered.select("course_id").distinct(), "course_id", "left_semi"))
    held = enrolments.where(F.col("grade").isNull() | (F.col("grade") != "F")).select("id", "course_id")
    needs = asked.join(prerequisites.select("course_id", "prereq_id").distinct(), "course_id")
    passed = passed_courses(enrolments).withColumnRenamed("course_id", "prereq_id")
    missing = needs.join(passed, ["id", "prereq_id"], "left_anti").select("id", "course_id")
    return asked.join(held, ["id", "course_id"], "left_anti").join(missing, ["id", "course_id"], "left_anti")


def largest_plan(courses: list[dict]) -> list[dict]:
    """A section for as many courses as can have different slots.

    Every course has its ``options``, a section for each slot.  A course without a free slot takes one over
    if the course that has it can move to another, in as many moves as it takes.
    """
    options = [{o["slot"]: o["sec_id"] for o in c["options"]} for c in courses]
    holder: dict = {}       # slot (None is one as well) to course
    own: dict = {}          # course to slot
    for course in range(len(courses)):
        reached, queue = {}, deque([course])
        while queue:
            at = queue.popleft()
            new = [slot for slot in options[at] if slot not in reached]
            reached.update((slot, at) for slot in new)
            free = [slot for slot in new if slot not in holder]
            if free:
                slot, moving = free[0], True
                while moving:       # back along the moves: each course hands its old slot on
                    at = reached[slot]
                    moving, old = at in own, own.get(at)
                    holder[slot], own[at] = at, slot
                    slot = old
                break
            queue.extend(holder[slot] for slot in new)
    return [{"course_id": courses[i]["course_id"], "sec_id": options[i][own[i]]} for i in sorted(own)]


def plan_student_schedules(asked: DataFrame, sections: DataFrame, enrolments: DataFrame, prerequisites: DataFrame,
                           term: DataFrame | Term | tuple) -> DataFrame:
    """(id, open_courses, planned, plan) of each student with an open course among those ``asked`` (id, course_id).

    ``plan`` has a section for as many open courses as fit together: all in different
    time slots, none in a slot of a section the student is enrolled in this term.
    NULL is a slot like any other.  Joins find each student's choices, one section
    per course and slot; the plan itself is made per student, from the choices alone.
    """
    term = resolve_term(term)
    offered = sections.where(term.matches()).select("course_id", "sec_id", F.col("time_slot_id").alias("slot")).distinct()
    choices = (open_courses(asked, offered, enrolments, prerequisites).join(offered, "course_id")
               .groupBy("id", "course_id", "slot").agg(F.min("sec_id").alias("sec_id")))
    busy = (enrolments.where(term.matches()).select("id", "course_id", "sec_id").join(offered, ["course_id", "sec_id"])
            .select(F.col("id").alias("busy_id"), F.col("slot").alias("busy_slot")).distinct())
    choices = choices.join(busy, (F.col("id") == F.col("busy_id")) & F.col("slot").eqNullSafe(F.col("busy_slot")), "left")
    option = F.when(F.col("busy_id").isNull(), F.struct("slot", "sec_id"))      # a course keeps its place without any
    per_course = choices.groupBy("id", "course_id").agg(F.sort_array(F.collect_list(option)).alias("options"))
    per_student = per_course.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("course_id", "options"))).alias("courses"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("courses").to_pylist()
            plans = [largest_plan(courses) for courses in wanted]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(len, wanted), pa.int64()), pa.array(map(len, plans), pa.int64()), pa.array(plans, PLAN_TYPE)],
                ["id", "open_courses", "planned", "plan"])

    return per_student.mapInArrow(plan, f"id string, open_courses bigint, planned bigint, plan {PLAN}")
