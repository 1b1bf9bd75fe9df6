"""Grade averages of students, and how strictly courses are graded.

Grades count by their points; others and NULL do not count.  Points are kept in tenths, as
whole numbers, until the last division, so equal averages are equal numbers.  Repeated
enrolment rows count once.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.terms import SEASONS, season_rank
from tessera.operators.enrolment import SECTION_KEY
from tessera.session import new_path

# Grade points in tenths.
POINTS = {"A": 40, "A-": 37, "B+": 33, "B": 30, "B-": 27, "C+": 23, "C": 20, "C-": 17, "D": 10, "F": 0}

STEPS = 500          # far more than the solver needs
PRECISION = 1e-12    # remaining share of the first error


def graded_rows(enrolments: DataFrame) -> DataFrame:
    """The distinct enrolment rows with a grade that counts, with its ``points`` in tenths."""
    points = F.create_map(*map(F.lit, chain.from_iterable(POINTS.items())))
    rows = enrolments.where(F.col("grade").isin(*POINTS)).select("id", *SECTION_KEY, "grade").distinct()
    return rows.withColumn("points", F.try_element_at(points, F.col("grade")))


def student_grade_reports(enrolments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Per student and term: credits, the term's average, the average so far and its rank in the department.

    Averages are weighted by credits; courses without credits do not count.  The rank
    is 1 plus the number of students of the department with a higher average so far in
    the same term.  For it, students are first counted per average, so a department with
    very many students is ranked by its few distinct averages.  Averages
    compare exactly as long as a student has fewer than 30 million credits.
    """
    credits = courses.where("credits > 0").select("course_id", F.col("credits").cast("bigint").alias("credits"))
    per_term = (graded_rows(enrolments).where(F.col("semester").isin(*SEASONS)).join(credits, "course_id")
                .groupBy("id", "year", "semester")
                .agg(F.sum("credits").alias("credits"), F.sum(F.col("points") * F.col("credits")).alias("points")))
    so_far = Window.partitionBy("id").orderBy("year", season_rank(F.col("semester"))).rowsBetween(Window.unboundedPreceding, 0)
    average = lambda points, credits: points.cast("double") / (10 * credits)
    terms = per_term.join(students.select("id", "dept_name"), "id").select(
        "id", "dept_name", "year", "semester", "credits", average(F.col("points"), F.col("credits")).alias("term_average"),
        average(F.sum("points").over(so_far), F.sum("credits").over(so_far)).alias("running_average"))

    group = ["year", "semester", "dept_name"]
    better = Window.partitionBy(*group).orderBy(F.desc("running_average")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = terms.groupBy(*group, "running_average").agg(F.count(F.lit(1)).alias("n"))
    ranks = ranks.withColumn("dept_rank", F.coalesce(F.sum("n").over(better), F.lit(0)) + 1)
    t, r = terms.alias("t"), ranks.alias("r")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"r.{c}")) for c in (*group, "running_average")]
    return t.join(r, same).select("t.id", "t.year", "t.semester", "t.credits", "t.term_average", "t.running_average", "r.dept_rank")


def fair_course_grades(enrolments: DataFrame) -> DataFrame:
    """Per course: number of grades, their mean, and the mean after allowing for the students' other grades.

    A grade is the overall mean plus an effect of the student plus one of the course.
    Each effect is the sum of what the others leave unexplained, divided by the number
    of grades plus 1.  These conditions form one linear system.  Its students are
    eliminated, and the courses are solved by conjugate gradients: every step sends the courses' values to their
    students and back, which takes two joins of the grades, summed up per student and course.
    Only sums over all courses reach the driver.
    """
    spark, root = enrolments.sparkSession, new_path(enrolments.sparkSession, "fair_grades")
    graded_rows(enrolments).groupBy("id", "course_id").agg(
        F.count(F.lit(1)).alias("n"), (F.sum("points") / 10).alias("points")).write.parquet(f"{root}/grades")
    grades = spark.read.parquet(f"{root}/grades")
    total = grades.agg(F.sum("points") / F.sum("n")).first()[0] or 0.0
    courses = grades.groupBy("course_id").agg(F.sum("n").alias("grades"), F.sum("points").alias("points"))

    def by_students(per_student: DataFrame) -> DataFrame:
        """What the students' values (id, sent) add up to in each course."""
        return grades.join(per_student, "id").groupBy("course_id").agg(F.sum(F.col("n") * F.col("sent")).alias("back"))

    def with_product(state: DataFrame, path: str) -> DataFrame:
        """``state`` written with the system's product with the direction ``p``."""
        sent = grades.join(state.select("course_id", "p"), "course_id").groupBy("id").agg(
            (F.sum(F.col("n") * F.col("p")) / (F.sum("n") + 1)).alias("sent"))
        state.join(by_students(sent), "course_id").select(
            *state.columns, ((F.col("grades") + 1) * F.col("p") - F.col("back")).alias("q")).write.parquet(path)
        return spark.read.parquet(path)

    own = grades.groupBy("id").agg(((F.sum("points") - total * F.sum("n")) / (F.sum("n") + 1)).alias("sent"))
    error = F.col("points") - total * F.col("grades") - F.col("back")
    state = courses.join(by_students(own), "course_id").select(
        "course_id", "grades", "points", F.lit(0.0).alias("effect"), error.alias("r"), (error / (F.col("grades") + 1)).alias("p"))
    scaled = lambda a, b: F.sum(F.col(a) * F.col(b) / (F.col("grades") + 1))
    first = None
    for step in range(STEPS):
        state = with_product(state, f"{root}/step_{step}")
        rr, rq, qq, pq = (x or 0.0 for x in state.agg(scaled("r", "r"), scaled("r", "q"), scaled("q", "q"), F.sum(F.col("p") * F.col("q"))).first())
        first = rr if first is None else first
        if rr <= PRECISION**2 * first:
            break
        length = rr / pq
        turn = max(0.0, 1 - 2 * length * rq / rr + length**2 * qq / rr)
        left = F.col("r") - length * F.col("q")
        state = state.select("course_id", "grades", "points", (F.col("effect") + length * F.col("p")).alias("effect"), left.alias("r"),
                             (left / (F.col("grades") + 1) + turn * F.col("p")).alias("p"))
    else:
        raise RuntimeError(f"course effects did not settle in {STEPS} steps")
    return state.select("course_id", "grades", (F.col("points") / F.col("grades")).alias("raw_average"), (total + F.col("effect")).alias("fair_average"))
