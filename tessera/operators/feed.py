"""Rating-feed operators: parsing messages and the four calendar aggregates.

A message is ``user,movieId,rating,date`` as UTF-8 text, e.g.
``u00001234,m1000057,8,3 May 2023``.  The functions are plain
``DataFrame -> DataFrame`` transformations, so the same code serves a batch
table and a Structured Streaming source.

Parsing never fails on bad input: missing fields are NULL, a rating is the
trimmed field read as a decimal number and truncated to an integer ('7.5'
gives 7; 'ten' gives NULL), and a date must be ``d MMMM yyyy`` with a full
English month name, else it and its parts are NULL.  Months are calendar
buckets, which fixed-length ``window()`` cannot express, so the aggregates
group on date parts.  Every message counts as often as it arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_PATTERN = "d MMMM yyyy"


def _fields(value: Column) -> Column:
    return F.split(value, ",", -1)


def _is_number(field: Column) -> Column:
    return F.coalesce(F.trim(field).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), F.lit(False))


def _rating(field: Column) -> Column:
    """Integer part of a decimal number of any length; NULL for other text and beyond 32 bits."""
    whole = F.regexp_extract(F.trim(field), r"^[+-]?[0-9]+", 0)
    return F.when(_is_number(field), F.when(whole == "", 0).otherwise(whole.try_cast("int")))


def _parse_date(field: Column) -> Column:
    return F.try_to_timestamp(field, F.lit(DATE_PATTERN))


def parse_rating_events(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``user, movieid, rating, timestamp, day, month, year`` per message (bad ones included)."""
    parts = _fields(F.col(value_col))
    parsed = _parse_date(F.get(parts, 3))
    rating = _rating(F.get(parts, 2))
    staged = lines.select(
        *keep,
        F.get(parts, 0).alias("user"),
        F.get(parts, 1).alias("movieid"),
        rating.alias("rating"),
        F.dayofmonth(parsed).alias("day"),
        F.month(parsed).alias("month"),
        F.year(parsed).alias("year"),
    )
    # the date's midnight in UTC, whatever the session's time zone
    midnight = F.make_timestamp(F.col("year"), F.col("month"), F.col("day"), F.lit(0), F.lit(0), F.lit(0),
                                F.lit("UTC"))
    return staged.select(*keep, "user", "movieid", "rating", midnight.alias("timestamp"), "day", "month", "year")


def bad_rating_messages(feed: DataFrame, id_col: str = "msg_offset", value_col: str = "value") -> DataFrame:
    """Messages that cannot be parsed fully, with the first ``problem``.

    ``too_few_fields`` (fewer than four), ``bad_rating`` (the third field,
    trimmed, is not a decimal number) or ``bad_date`` (the fourth is not a
    real ``d MMMM yyyy`` date).  Extra fields are not a problem.
    """
    parts = _fields(F.col(value_col))
    problem = (
        F.when(F.size(parts) < 4, F.lit("too_few_fields"))
        .when(~_is_number(F.get(parts, 2)), F.lit("bad_rating"))
        .when(_parse_date(F.get(parts, 3)).isNull(), F.lit("bad_date"))
    )
    return feed.select(id_col, value_col, problem.alias("problem")).where(F.col("problem").isNotNull())


def _rated(events: DataFrame) -> DataFrame:
    return events.where(F.col("rating").isNotNull())


def monthly_movie_average(events: DataFrame) -> DataFrame:
    """Mean rating per (movieid, year, month); NULL date parts form their own group."""
    return _rated(events).groupBy("movieid", "year", "month").agg(F.avg("rating").alias("avg_rating"))


def heavy_raters(events: DataFrame, above: int = 10) -> DataFrame:
    """(user, year, month) with more than ``above`` rated messages."""
    return (_rated(events).groupBy("user", "year", "month").agg(F.count("rating").alias("n"))
            .where(F.col("n") > above).select("user", "year", "month"))


def generous_raters(events: DataFrame, above: float = 5.0) -> DataFrame:
    """(user, year, month) whose mean rating is strictly above ``above``, with that mean."""
    return (_rated(events).groupBy("user", "year", "month").agg(F.avg("rating").alias("avg_rating"))
            .where(F.col("avg_rating") > above))


def daily_hot_movies(events: DataFrame, above: int = 100) -> DataFrame:
    """(movieid, day, month, year) with more than ``above`` rated messages."""
    return (_rated(events).groupBy("movieid", "day", "month", "year").agg(F.count("rating").alias("n"))
            .where(F.col("n") > above).select("movieid", "day", "month", "year"))


AGGREGATES = {
    "q1": monthly_movie_average,
    "q2": heavy_raters,
    "q3": generous_raters,
    "q4": daily_hot_movies,
}


def late_messages(feed: DataFrame, ts_col: str = "ingest_ts", value_col: str = "value") -> DataFrame:
    """Per arrival day: messages, messages dated in an earlier calendar month, and the largest delay.

    ``arrival_day, messages, late_messages, max_days_late``.  A message is late
    when its parsed date falls in a month before the month it arrived in; the
    delay is counted in days from the message date to the arrival day.  This
    shows how far back complete-mode state must keep months open.
    """
    parts = _fields(F.col(value_col))
    dated = _parse_date(F.get(parts, 3))
    arrival = F.to_date(F.col(ts_col))
    late = dated.isNotNull() & (F.trunc(F.to_date(dated), "month") < F.trunc(arrival, "month"))
    return (
        feed.select(arrival.alias("arrival_day"), late.alias("late"),
                    F.datediff(arrival, F.to_date(dated)).alias("delay"))
        .groupBy("arrival_day")
        .agg(F.count(F.lit(1)).alias("messages"),
             F.count(F.when(F.col("late"), F.lit(1))).alias("late_messages"),
             F.max(F.when(F.col("late"), F.col("delay"))).alias("max_days_late"))
    )
