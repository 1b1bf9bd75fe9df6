"""Import and export round trips with awkward values."""

from __future__ import annotations

import json
import os
from decimal import Decimal as D

from helpers import bag
from tessera.sources.jsonio import json_lines
from tessera.sources.sqldump import export_sql_inserts, parse_insert_lines

STUDENTS = "id string, name string, dept_name string, tot_cred decimal(3,0)"

# Made-up student rows for the test, with commas, quotes, line breaks, spaces and NULLs.
AWKWARD = [
    ("000012", "O'Brien, Ann", "Comp. Sci.", D("12")),
    ("000013", 'Say "hi"', None, None),
    ("000014", "two\nlines", "  padded  ", D("-3")),
    ("000015", "", "Biology", D("0")),
]


def test_json_keeps_nulls_and_nesting(spark):
    df = spark.createDataFrame([("a", None, [(D("2.5"), None)])],
                               "id string, name string, items array<struct<x:decimal(3,1),y:string>>")
    (line,) = [json.loads(r.value) for r in json_lines(df).collect()]
    assert line == {"id": "a", "name": None, "items": [{"x": 2.5, "y": None}]}


def test_json_round_trip_of_nested_rows(spark, scratch):
    from tessera.sources.jsonio import export_json

    schema = ("id string, total decimal(3,0), curr array<struct<course_id:string,grade:string,credits:decimal(2,0)>>, "
              "sems array<array<struct<course_id:string,grade:string,credits:decimal(2,0)>>>")
    rows = [("s1", D("12"), [("C1", None, D("3"))], [[], [("C2", "A", D("4")), ("C3", "F", None)]]),
            ("s2", None, None, []), ("s3", D("-1"), [], [[("C\"4", "B,", D("1"))]])]
    df = spark.createDataFrame(rows, schema)
    export_json(df, scratch)
    back = spark.read.schema(df.schema).json(scratch)
    assert bag(back.collect()) == bag(df.collect())
    raw = [json.loads(line) for line in spark.read.text(scratch).toPandas()["value"]]
    assert all(set(obj) == {"id", "total", "curr", "sems"} for obj in raw)


def test_dump_import_takes_long_values_and_reports_misfits(spark):
    from tessera.sources.sqldump import parse_insert_lines

    long, quotes = "x" * 100_000, "''" * 20_000
    lines = [f"insert into t values ('{long}', 1);", f"insert into t values ('{quotes}', 2);", "insert into t values ('a', 'many');"]
    schema = spark.createDataFrame([], "name string, n int").schema
    rows, rejects = parse_insert_lines(spark.createDataFrame([(x,) for x in lines], "value string"), "t", schema)
    assert {r.n: len(r.name) for r in rows.collect()} == {1: 100_000, 2: 20_000}
    assert [tuple(r) for r in rejects.collect()] == [(lines[2], "bad_value")]


def test_version_keeps_empty_and_null_partition_values(spark, scratch):
    from tessera.sources.versions import write_version

    rows = spark.createDataFrame([("", 1), (None, 2), ("Fall", 3)], "semester string, n int")
    _, written = write_version(rows, "terms", scratch, ["semester"])
    assert {r.n: r.semester for r in written.collect()} == {1: "", 2: None, 3: "Fall"}


def test_inserts_without_a_day_are_logged_too(spark, scratch):
    import datetime as dt

    from tessera.operators.changes import capture_batches, log_view

    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id string")
    for _ in range(2):      # a repeated batch replaces itself
        capture_batches({None: rows("c"), dt.date(2024, 7, 2): rows("b"), dt.date(2024, 7, 1): rows("a")}, scratch)
    assert bag(log_view(spark, scratch).collect()) == bag([("I", dt.date(2024, 7, 1), "a"), ("I", dt.date(2024, 7, 2), "b"), ("I", None, "c")])
