"""Constraint checks and changes: composite keys, cascades, blocked deletes, insert capture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from helpers import bag, same_as_sql
from tessera.operators import changes as C
from tessera.operators import integrity as I
from tessera.plans import integrity as P

ENROL = "id string, course_id string, sec_id string, semester string, year decimal(4,0), grade string"


def test_key_violations_partly_null_composite_key(spark):
    df = spark.createDataFrame([
        ("s1", "C1", "1", "Fall", D("2024"), "A"), ("s1", "C1", "1", "Fall", D("2024"), "B"),
        ("s2", "C1", None, "Fall", D("2024"), None), ("s3", "C1", "1", "Fall", D("2024"), None),
    ], ENROL)
    key = ["id", "course_id", "sec_id", "semester", "year"]
    rows = bag(I.key_violations(df, key).collect())
    assert rows == bag([("s1", "C1", "1", "Fall", D("2024"), 2), ("s2", "C1", None, "Fall", D("2024"), 1)])
    assert bag(I.key_violations(df, key, primary=False).collect()) == bag([("s1", "C1", "1", "Fall", D("2024"), 2)])


def test_foreign_key_null_part_passes(spark):
    child = spark.createDataFrame([("a", "x"), ("b", None), ("c", "y"), ("c", "y")], "k string, ref string")
    parent = spark.createDataFrame([("x",)], "ref string")
    assert bag(I.foreign_key_violations(child, parent, ["ref"]).collect()) == bag([("c", "y"), ("c", "y")])


def _schema(*cols):
    from pyspark.sql.types import StringType, StructField, StructType

    return StructType([StructField(c, StringType()) for c in cols])


def test_replayed_capture_batch_adds_nothing(spark, scratch):
    rows = spark.createDataFrame([("s1", "C1", "1", "Fall", D("2024"), None)], ENROL)
    day = dt.date(2024, 6, 20)
    C.capture_inserts(rows, scratch, day)
    C.capture_inserts(rows, scratch, day)
    C.capture_inserts(rows.limit(0), scratch, dt.date(2024, 6, 21))
    log = C.log_view(spark, scratch)
    assert log.count() == 1 and log.first().op == "I"
    assert C.table_view(spark, scratch).count() == 1


@pytest.mark.parametrize("name", ["key_violations", "foreign_key_violations", "check_violations", "delete_set_null"])
def test_matches_sql(spark, sf_small, odd_dir, name):
    for folder in (sf_small, odd_dir):
        ok, detail = same_as_sql(getattr(P, name)(spark, folder), folder, getattr(P, name.upper() + "_SQL"))
        assert ok, f"{folder}: {detail}"


def test_insert_log_of_daily_batches_with_a_table_view(spark, scratch):
    from tessera.plans.integrity import capture_inserts

    schema = "request_id long, requested_at timestamp, user_id string, route string, course_id string, sec_id string, target_id string"
    term = (2024, "Fall")
    lines = [(i, dt.datetime(2024, 6, 20 + i % 2, 12), f"s{i}", "doreg", "C1", "1", None) for i in range(4)]
    checks = [(9, dt.datetime(2024, 6, 20, 12), "s9", "canreg", "C1", "1", None)]
    spark.createDataFrame(lines + checks, schema).write.parquet(f"{scratch}/some/web_requests.parquet")
    spark.createDataFrame(checks, schema).write.parquet(f"{scratch}/none/web_requests.parquet")
    empty = capture_inserts(spark, f"{scratch}/none", term)
    log = capture_inserts(spark, f"{scratch}/some", term)
    assert empty.count() == 0 and empty.columns == log.columns
    assert sorted((r.op, r.batch_day.day, r.id) for r in log.collect()) == [("I", 20, "s0"), ("I", 20, "s2"), ("I", 21, "s1"), ("I", 21, "s3")]
    assert sorted(r.id for r in spark.table("inserted_enrolments").collect()) == ["s0", "s1", "s2", "s3"]
