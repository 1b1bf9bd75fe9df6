"""Weekly timetables from sections and the times of their slots.

``slots`` (time_slot_id, day, start_hr, start_min, end_hr, end_min) says when each slot
meets, at most once a day.  A class that starts exactly when another ends does not
overlap it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.terms import Term, resolve_term
from tessera.operators.enrolment import SECTION_KEY

TIMES = ["start_hr", "start_min", "end_hr", "end_min"]


def overlapping_slots(slots: DataFrame) -> DataFrame:
    """(day, time_slot_id, other_slot) of slots that overlap on a day, each with itself included."""
    minutes = slots.select("day", "time_slot_id", (F.col("start_hr") * 60 + F.col("start_min")).alias("start"),
                           (F.col("end_hr") * 60 + F.col("end_min")).alias("end"))
    other = minutes.select("day", F.col("time_slot_id").alias("other_slot"), F.col("start").alias("o_start"), F.col("end").alias("o_end"))
    return minutes.join(other, "day").where("start < o_end and o_start < end").select("day", "time_slot_id", "other_slot")


def student_timetables(enrolments: DataFrame, sections: DataFrame, slots: DataFrame,
                       term: DataFrame | Term | tuple) -> DataFrame:
    """Per student, section and day of the term: time, place and ``clashes``.

    ``clashes`` counts the student's other sections that overlap this one on the day.
    They are counted by slot: a student's sections are first summed up per day and
    slot, and these sums meet through the short list of slots that overlap.  So
    many classes at one time cost no more than one.  Repeated enrolments count once;
    unknown sections and sections without a known slot give no row.
    """
    term = resolve_term(term)
    taken = enrolments.where(term.matches()).select("id", *SECTION_KEY).distinct()
    held = sections.where(term.matches()).dropDuplicates(SECTION_KEY).select(*SECTION_KEY, "building", "room_number", "time_slot_id")
    classes = taken.join(held, SECTION_KEY).join(slots, "time_slot_id")
    per_slot = classes.groupBy("id", "day", F.col("time_slot_id").alias("other_slot")).agg(F.count(F.lit(1)).alias("n"))
    clashes = (per_slot.join(overlapping_slots(slots), ["day", "other_slot"])
               .groupBy("id", "day", "time_slot_id").agg((F.sum("n") - 1).alias("clashes")))
    return classes.join(clashes, ["id", "day", "time_slot_id"]).select(
        "id", "course_id", "sec_id", "day", *(F.col(c).cast("int") for c in TIMES), "building", "room_number", "clashes")


def double_bookings(sections: DataFrame, teaching: DataFrame, slots: DataFrame) -> DataFrame:
    """Pairs of sections of one term that need the same room or instructor at the same time.

    One row per pair and shared ``resource`` (``kind`` 'room' or 'instructor').  A section
    only meets those of its room or instructor whose slot overlaps its own, so the join
    makes the pairs it returns and no others.  Sections without a room, an
    instructor or a known slot have no part in the matter; repeated rows count once.
    """
    held = sections.select(*SECTION_KEY, "building", "room_number", "time_slot_id").distinct()
    key = [F.col(c) for c in SECTION_KEY]
    rooms = held.where("building is not null and room_number is not null").select(
        F.lit("room").alias("kind"), F.col("building").alias("owner"), F.col("room_number").alias("part"), *key, "time_slot_id")
    taught = teaching.where("id is not null").select("id", *SECTION_KEY).distinct().join(
        held.select(*SECTION_KEY, "time_slot_id").distinct(), SECTION_KEY)
    instructors = taught.select(F.lit("instructor").alias("kind"), F.col("id").alias("owner"), F.lit("").alias("part"), *key, "time_slot_id")
    booked = rooms.unionByName(instructors)
    other = booked.select("kind", "owner", "part", "year", "semester", F.col("course_id").alias("other_course_id"),
                          F.col("sec_id").alias("other_sec_id"), F.col("time_slot_id").alias("other_slot"))
    overlaps = overlapping_slots(slots).select("time_slot_id", "other_slot").distinct()
    pairs = booked.join(overlaps, "time_slot_id").join(other, ["kind", "owner", "part", "year", "semester", "other_slot"])
    return pairs.where(F.struct("course_id", "sec_id") < F.struct(F.col("other_course_id").alias("course_id"), F.col("other_sec_id").alias("sec_id"))).select(
        "kind", F.when(F.col("kind") == "room", F.concat_ws(" ", "owner", "part")).otherwise(F.col("owner")).alias("resource"),
        "year", "semester", "course_id", "sec_id", "other_course_id", "other_sec_id").distinct()


def course_pages(details: DataFrame, slots: DataFrame) -> DataFrame:
    """Course pages (as ``course_details`` gives them) with ``meetings`` in each section: its days and hours."""
    per_slot = slots.groupBy("time_slot_id").agg(F.sort_array(F.collect_list(F.struct("day", *TIMES))).alias("meetings"))
    entry = F.posexplode("sections").alias("place", "s")
    with_hours = (details.select("course_id", entry).join(per_slot, F.col("s.time_slot_id") == per_slot["time_slot_id"], "left")
                  .groupBy("course_id").agg(F.sort_array(F.collect_list(F.struct("place", F.struct("s.*", "meetings").alias("s")))).alias("timed")))
    sections = F.transform("timed", lambda x: x["s"])
    return details.join(with_hours, "course_id", "left").select(
        *(F.coalesce(sections, F.array()).alias(c) if c == "sections" else F.col(c) for c in details.columns))
