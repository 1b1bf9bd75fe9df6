"""Current ratings, predictions and recommendations from small invented feeds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from helpers import bag
from tessera.functions.ranks import free_ranks, number_rows
from tessera.operators.recommendation import movies_liked_together, recommend


def _messages(n, seed, users=12, movies=25):
    rng = random.Random(seed)
    odd = ["header,line", "", "u1,m1,ten,3 May 2022", "u1,m1,5,31 February 2022", "u1,m1,5,2022-05-03", " u1,m1, 7.9 ,3 May 2022,more"]
    return [rng.choice(odd) if rng.random() < 0.1 else f"u{rng.randrange(users)},m{rng.randrange(movies)},{rng.randrange(0, 12)},{rng.randrange(1, 29)} May 2022" for _ in range(n)]


def _current(values):
    months, latest = {"May": 5}, {}
    for offset, value in enumerate(values):
        fields = value.split(",")
        try:
            day, month, year = fields[3].split(" ")
            rating, date = int(float(fields[2])), (int(year), months[month], int(day))
        except (IndexError, ValueError, KeyError):
            continue
        key = fields[0], fields[1]
        latest[key] = max(latest.get(key, ((0, 0, 0), 0, 0)), (date, offset, rating))
    return {k: v for k, v in latest.items()}


def test_rank_helpers(spark):
    rng = random.Random(3)
    values = [(rng.randrange(50), i) for i in range(500)]
    ranked = number_rows(spark.createDataFrame(values, "a int, b int"), F.desc("a"), F.asc("b")).collect()
    assert [(r.a, r.b) for r in sorted(ranked, key=lambda r: r["rank"])] == sorted(values, key=lambda v: (-v[0], v[1]))
    assert sorted(r["rank"] for r in ranked) == list(range(1, 501))
    groups = {g: sorted(rng.sample(range(1, 30), rng.randrange(1, 25))) for g in range(40)}
    taken = spark.createDataFrame([(g, r) for g, ranks in groups.items() for r in ranks], "g int, rank long")
    want = [(g, r) for g, ranks in groups.items() for r in [x for x in range(1, 60) if x not in ranks][:4]]
    assert bag(free_ranks(taken, ["g"], 4).collect()) == bag(want)


def _rating(value):
    try:
        return int(float(value.split(",")[2]))
    except (IndexError, ValueError):
        return 0
