"""Rating feed: parsing, quarantine, aggregates, and streaming equal to batch after a restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import same_as_sql
from tessera.plans import feed as P

# Made-up rating messages for the test, including malformed ones.
MESSAGES = [
    "u1,m7,8,3 May 2005", "u1,m7, 8 ,3 May 2005", "u1,m7,7.5,3 May 2005", "u1,m7,ten,3 May 2005",
    "u1,m7,,3 May 2005", "u2,m7,0,31 February 2023", "u2,m7,11,2023-03-04", "user,movieId,rating,date",
    "u1,m7", "", "u1,m7,8,3 May 2005,extra", "u3,m8,4,30 April 2005", "u3,m8,6,1 May 2005",
]


@pytest.mark.parametrize("name", ["parse_rating_events", "monthly_movie_average", "heavy_raters",
                                  "generous_raters", "daily_hot_movies"])
def test_matches_sql(spark, sf_small, odd_dir, name):
    for folder in (sf_small, odd_dir):
        ok, detail = same_as_sql(getattr(P, name)(spark, folder), folder, getattr(P, name.upper() + "_SQL"))
        assert ok, f"{folder}: {detail}"


def test_published_messages_have_no_null_field(spark, sf_small):
    msgs = P.write_result_stream(spark, sf_small)
    assert msgs.where(F.col("key") != "null").count() == 0
    assert msgs.where(F.col("value").isNull()).count() == 0
    result = P.monthly_movie_average(spark, sf_small).dropna()
    assert msgs.count() == result.count()


def _parse_by_hand(value):
    """Parse one message directly from the rules."""
    import re

    fields = value.split(",")

    def get(i):
        return fields[i] if i < len(fields) else None

    rating = None
    r = get(2)
    if r is not None and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", r.strip()):
        rating = int(float(r.strip())) if abs(float(r.strip())) < 2 ** 31 else None
    ts = None
    d = get(3)
    if d is not None and re.fullmatch(r"[0-9]{1,2} [A-Za-z]+ [0-9]{4}", d):
        try:
            ts = dt.datetime.strptime(d, "%d %B %Y")
        except ValueError:
            ts = None
    return (get(0), get(1), rating, ts, ts and ts.day, ts and ts.month, ts and ts.year)


def test_feed_stored_as_part_files_gives_the_same_rows(spark, sf_small, scratch):
    from tessera.plans import feed as plans

    messages = spark.read.parquet(f"{sf_small}/rating_feed.parquet")
    messages.repartition(3).write.parquet(f"{scratch}/rating_feed.parquet")
    for job in (plans.read_rating_stream, plans.heavy_raters):
        want = sorted(map(str, job(spark, sf_small).collect()))
        assert want and sorted(map(str, job(spark, scratch).collect())) == want


def test_ratings_are_truncated_exactly_whatever_their_length(spark):
    from tessera.operators import feed

    ratings = ["7.99999999", "8." + "0" * 40, "1" * 40, ".5", "-3.9", "ten"]
    rows = spark.createDataFrame([(i, f"u,m,{r},3 May 2023") for i, r in enumerate(ratings)], "msg_offset long, value string")
    got = feed.parse_rating_events(rows, keep=("msg_offset",)).orderBy("msg_offset").collect()
    assert [r.rating for r in got] == [7, 8, None, 0, -3, None]
    assert [r.msg_offset for r in feed.bad_rating_messages(rows).collect()] == [5]
