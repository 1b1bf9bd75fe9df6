"""Plan shape: no Python evaluation and no Cartesian products in the library's DataFrame plans."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from helpers import plan_text
from tessera.plans import enrolment, feed, integrity, io, text, university

SIMPLE = [
    (university, "all_person_names"), (university, "course_instructors"), (university, "idle_instructors"),
    (university, "students_in_all_departments"), (university, "department_income"),
    (text, "top_next_words"), (enrolment, "student_courses"),
    (enrolment, "visible_student_courses"), (integrity, "key_violations"), (integrity, "check_violations"),
    (integrity, "dump_university_sql"), (io, "export_csv"), (feed, "parse_rating_events"),
]
WITH_TERM = ["student_transcripts", "course_details", "instructor_profiles", "registration_eligibility",
             "running_courses"]


def _check(df):
    plan = plan_text(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert node not in plan, node


@pytest.mark.parametrize("module,name", SIMPLE)
def test_plans_stay_in_the_jvm(spark, sf_small, module, name):
    _check(getattr(module, name)(spark, sf_small))


@pytest.mark.parametrize("name", WITH_TERM)
def test_registration_plans_stay_in_the_jvm(spark, sf_small, name):
    term = spark.createDataFrame([(D("2024"), "Fall")], "year decimal(4,0), semester string")
    _check(getattr(enrolment, name)(spark, sf_small, term))


def test_parquet_scans_read_only_needed_columns(spark, sf_small):
    plan = plan_text(university.instructors_below_salary(spark, sf_small))
    assert "ReadSchema: struct<id:string,name:string,salary:decimal(8,2)>" in plan
    assert "PushedFilters: [IsNotNull(salary), LessThan(salary,75000.00)]" in plan


def test_only_the_probability_text_uses_python(spark, sf_small):
    plan = plan_text(text.format_predictions(spark, sf_small))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
