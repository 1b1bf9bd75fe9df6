"""What students have passed: credits earned, and prerequisites still to pass.

A student has passed a course if any enrolment of it, in any term, has a grade other
than 'F'.  Ids and course ids compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import new_path


def passed_courses(enrolments: DataFrame) -> DataFrame:
    """Distinct (id, course_id) that were passed."""
    return enrolments.where(F.col("grade") != "F").select("id", "course_id").distinct()


def earned_credits(students: DataFrame, enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """(id, stored_credits, earned_credits) of every student.

    Each passed course counts once.  Courses that the catalog lacks or that have no
    credits add 0, and a student who passed nothing has earned 0.
    """
    sums = (passed_courses(enrolments).join(courses.select("course_id", "credits"), "course_id")
            .groupBy("id").agg(F.sum("credits").alias("earned")))
    return students.select("id", F.col("tot_cred").alias("stored_credits")).join(sums, "id", "left").select(
        "id", "stored_credits", F.coalesce("earned", F.lit(0)).cast("bigint").alias("earned_credits"))


def with_earned_credits(students: DataFrame, earned: DataFrame) -> DataFrame:
    """``students`` with ``tot_cred`` replaced by the earned credits; NULL where they exceed the column's type."""
    kind = students.schema["tot_cred"].dataType
    return students.join(earned.select("id", "earned_credits"), "id").select(
        *(F.col("earned_credits").try_cast(kind).alias(c) if c == "tot_cred" else F.col(c) for c in students.columns))


def missing_prerequisites(requests: DataFrame, enrolments: DataFrame, prerequisites: DataFrame) -> DataFrame:
    """(id, course_id, required_id, distance) for every course that ``requests`` (id, course_id) asks for.

    Required are the prerequisites that the student has not passed, and to any depth
    those of each required course; a passed course is not followed further.
    ``distance`` is the fewest steps from the asked course.  Where prerequisites form
    a cycle, the asked course may itself be required.

    All students take one step together: each round joins the courses found last with
    their prerequisites and keeps what is new.  A round is written before the next
    one reads it, and the search ends when a round finds nothing.  There are as many
    rounds as steps in the longest chain, however many students ask.
    """
    spark, root = requests.sparkSession, new_path(requests.sparkSession, "missing_prerequisites")
    asked = requests.where("id is not null and course_id is not null").select("id", "course_id").distinct()
    needs = prerequisites.where("prereq_id is not null").select(
        F.col("course_id").alias("at"), F.col("prereq_id").alias("required_id")).distinct()
    # only required courses of students who ask are ever looked up
    passed = (passed_courses(enrolments).withColumnRenamed("course_id", "required_id")
              .join(asked.select("id").distinct(), "id", "left_semi")
              .join(needs.select("required_id").distinct(), "required_id", "left_semi").select("id", "required_id"))
    passed.write.parquet(f"{root}/passed")
    passed = spark.read.parquet(f"{root}/passed")

    schema = "id string, course_id string, required_id string, distance int"
    found, last, distance = spark.createDataFrame([], schema), asked.withColumn("at", F.col("course_id")), 0
    while True:
        distance += 1
        step = last.join(needs, "at").select("id", "course_id", "required_id").distinct()
        new = (step.join(passed, ["id", "required_id"], "left_anti")
               .join(found, ["id", "course_id", "required_id"], "left_anti"))
        path = f"{root}/steps/distance_{distance}"
        new.select("id", "course_id", "required_id", F.lit(distance).alias("distance")).write.parquet(path)
        last = spark.read.schema(schema).parquet(path)
        if last.isEmpty():
            return found
        found = spark.read.schema(schema).parquet(*(f"{root}/steps/distance_{i}" for i in range(1, distance + 1)))
        last = last.select("id", "course_id", F.col("required_id").alias("at"))
