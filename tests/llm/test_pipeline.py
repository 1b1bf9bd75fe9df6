"""The whole pipeline over an invented corpus with copies, leaks, junk and odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tessera.session import new_path
from tessera.tables import load

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, c1 int, rules string, copies int"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(21)
    fresh = lambda n: [f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(900)}" for _ in range(n)]
    good = {i: " ".join(fresh(rng.randrange(60, 200))) for i in range(200)}
    copies = {300 + i: good[7] + " end" * (i % 2) for i in range(60)}
    items = [(i, " ".join(fresh(25))) for i in range(5)] + [(None, "short item")]
    leaks = {400 + i: " ".join(fresh(40) + (items[i % 6][1]).split() + fresh(40)) for i in range(12)}
    junk = {500 + i: " ".join(["buy now $$$"] * 40) for i in range(80)}
    texts = good | copies | leaks | junk | {600: None, 601: "", 602: "few words"}
    path = new_path(spark, "pipeline_corpus")
    rows = [(i, t, "en", [None, "a", "b"][i % 3], len(t or ""), "r", 1, "mine", 5) for i, t in texts.items()]
    rows += [(None, good[9] + " without id", None, None, None, None, None, None, None)] * 2
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i not in junk), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, good, copies, leaks, junk


def test_each_stage_does_its_part_and_keeps_the_columns(spark, corpus):
    path, good, copies, leaks, junk = corpus
    docs, ids = load(spark, path, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        out = new_path(spark, "stage")
        stage(spark, docs, path).write.parquet(out)
        docs = spark.read.parquet(out)
        ids.append([r.doc_id for r in docs.select("doc_id").collect()])
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    judged, single, clean, mixed, written = ids
    assert set(good) | set(copies) | set(leaks) <= set(judged) and not {600, 601, 602, *junk} & set(judged)
    assert set(single) - {None} == set(good) | set(leaks)
    assert set(clean) - {None} == set(good)
    assert set(mixed) <= set(clean) and max(map(mixed.count, set(mixed))) <= 3
    assert sorted(written, key=str) == sorted(mixed, key=str)


def test_pipeline_of_an_empty_table(spark, corpus):
    path = new_path(spark, "empty_corpus")
    for table in ("documents", "labels", "benchmark"):
        load(spark, corpus[0], table).limit(0).write.parquet(f"{path}/{table}.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
