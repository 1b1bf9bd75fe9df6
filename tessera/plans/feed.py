"""Rating-feed jobs over the ``rating_feed`` table of a dataset folder.

The table holds the topic's messages in offset order; the streaming jobs read
it as a file stream from its first message, as they would read the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import tables
from tessera.operators import feed as FD
from tessera.operators import recommendation as R
from tessera.sources.versions import write_version
from tessera.session import new_path
from tessera.streaming import jobs
from tessera.streaming.archive import archive_ratings
from tessera.streaming.ratings_table import update_ratings_table

FEED = "rating_feed"


def _feed_source(folder: str) -> str:
    """The feed as a pattern, which a file stream takes for one file as well as for a folder of part files."""
    return f"{folder.rstrip('/')}/{FEED}.parque[t]"


def read_rating_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every message's value, read as a stream from the first offset."""
    source = _feed_source(folder)
    return jobs.capture_feed(spark, source, new_path(spark, "feed_capture"))


def parse_rating_events(spark: SparkSession, folder: str) -> DataFrame:
    return FD.parse_rating_events(tables.load(spark, folder, FEED))


def bad_rating_messages(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Write the unparseable messages to a quarantine table and return it."""
    bad = FD.bad_rating_messages(tables.load(spark, folder, FEED))
    _, written = write_version(bad, "rating_quarantine", output_root)
    return written


def feed_job(spark: SparkSession, folder: str, query: str, output_root: str | None = None) -> DataFrame:
    """Run streaming query ``q1``..``q4`` over the feed to its end; return the final result."""
    source = _feed_source(folder)
    return jobs.run_feed_query(spark, query, source, output_root=output_root)


def monthly_movie_average(spark: SparkSession, folder: str) -> DataFrame:
    return feed_job(spark, folder, "q1")


def heavy_raters(spark: SparkSession, folder: str) -> DataFrame:
    return feed_job(spark, folder, "q2")


def generous_raters(spark: SparkSession, folder: str) -> DataFrame:
    return feed_job(spark, folder, "q3")


def daily_hot_movies(spark: SparkSession, folder: str) -> DataFrame:
    return feed_job(spark, folder, "q4")


def monthly_movie_average_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed_job(spark, folder, "q1")


def heavy_raters_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed_job(spark, folder, "q2")


def generous_raters_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed_job(spark, folder, "q3")


def daily_hot_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed_job(spark, folder, "q4")


def write_result_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The messages published by the last trigger of the monthly-average job."""
    root = new_path(spark, "feed_q1")
    source = _feed_source(folder)
    jobs.run_feed_query(spark, "q1", source, output_root=root)
    return jobs.published_messages(spark, root)


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day of the feed: messages, late ones (dated in an earlier month) and the largest delay."""
    return FD.late_messages(tables.load(spark, folder, FEED))


def current_ratings_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Bring the table of each user's current rating of each movie up to date with the feed, and return it."""
    ratings = update_ratings_table(spark, _feed_source(folder), table or new_path(spark, "current_ratings"))
    return ratings.select("user", "movieid", "rating", "rated_on")


def movie_recommendations_job(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Write ten recommended movies for every user; return how each user's last rating was predicted."""
    tested, recommended = R.recommend(tables.load(spark, folder, FEED))
    write_version(recommended, "recommendations", output_root)
    return tested


def movies_liked_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of movies that at least 1% of the users like both."""
    return R.movies_liked_together(tables.load(spark, folder, FEED))


def rating_archive_job(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Add the feed's new ratings to the archive, leaving out messages that were sent again, and return it."""
    return archive_ratings(spark, _feed_source(folder), archive or new_path(spark, "rating_archive")).drop("month")


# Cross-check SQL over a view rating_feed (DuckDB), for the batch forms of the aggregates.
_PARSED_SQL = r"""
WITH parts AS (SELECT string_split(value, ',') AS f FROM rating_feed),
parsed AS (
  SELECT f[1] AS "user", f[2] AS movieid,
    CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN CAST(trunc(CAST(trim(f[3]) AS DECIMAL(38,7))) AS INTEGER) END AS rating,
    try_strptime(f[4], '%-d %B %Y') AS ts
  FROM parts
), events AS (
  SELECT "user", movieid, rating, ts AS "timestamp", CAST(day(ts) AS INTEGER) AS day,
         CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year
  FROM parsed
)
"""

PARSE_RATING_EVENTS_SQL = _PARSED_SQL + 'SELECT "user", movieid, rating, "timestamp", day, month, year FROM events'

MONTHLY_MOVIE_AVERAGE_SQL = _PARSED_SQL + """
SELECT movieid, year, month, avg(rating) AS avg_rating FROM events WHERE rating IS NOT NULL
GROUP BY movieid, year, month
"""

HEAVY_RATERS_SQL = _PARSED_SQL + """
SELECT "user", year, month FROM events WHERE rating IS NOT NULL
GROUP BY "user", year, month HAVING count(rating) > 10
"""

GENEROUS_RATERS_SQL = _PARSED_SQL + """
SELECT "user", year, month, avg(rating) AS avg_rating FROM events WHERE rating IS NOT NULL
GROUP BY "user", year, month HAVING avg(rating) > 5.0
"""

DAILY_HOT_MOVIES_SQL = _PARSED_SQL + """
SELECT movieid, day, month, year FROM events WHERE rating IS NOT NULL
GROUP BY movieid, day, month, year HAVING count(rating) > 100
"""

WRITE_RESULT_STREAM_SQL = _PARSED_SQL + """
, res AS (
  SELECT movieid, year, month, avg(rating) AS avg_rating FROM events WHERE rating IS NOT NULL
  GROUP BY movieid, year, month
)
SELECT 'null' AS key, movieid || ',' || year || ',' || month || ',' || avg_rating AS value
FROM res WHERE movieid IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
"""

CURRENT_RATINGS_SQL = r"""
WITH parts AS (SELECT msg_offset, string_split(value, ',') AS f FROM rating_feed),
rated AS (
  SELECT msg_offset, f[1] AS "user", f[2] AS movieid, CAST(try_strptime(f[4], '%-d %B %Y') AS DATE) AS rated_on,
    CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN CAST(trunc(CAST(trim(f[3]) AS DECIMAL(38,7))) AS INTEGER) END AS rating
  FROM parts
)
SELECT "user", movieid, rating, rated_on FROM rated WHERE rating IS NOT NULL AND rated_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "user", movieid ORDER BY rated_on DESC, msg_offset DESC) = 1
"""

MOVIES_LIKED_TOGETHER_SQL = f"""
WITH likes AS (
  SELECT "user", movieid FROM (
    {CURRENT_RATINGS_SQL.replace("WHERE rating IS NOT NULL", "WHERE rating BETWEEN 1 AND 10")}
  ) WHERE rating > 5
), n AS (SELECT count(DISTINCT "user") AS users FROM likes), per_movie AS (SELECT movieid, count(*) AS likes FROM likes GROUP BY movieid),
pairs AS (
  SELECT a.movieid, b.movieid AS other_movieid, count(*) AS both_like
  FROM likes a JOIN likes b ON a."user" = b."user" AND a.movieid < b.movieid GROUP BY ALL
)
SELECT p.movieid, p.other_movieid, both_like AS both, a.likes, b.likes AS other_likes,
  both_like * users / (a.likes * b.likes) AS lift
FROM pairs p JOIN per_movie a ON a.movieid = p.movieid JOIN per_movie b ON b.movieid = p.other_movieid, n
WHERE 100 * both_like >= users
"""

RATING_ARCHIVE_SQL = r"""
WITH marked AS (
  SELECT *, abs(date_diff('microsecond', lag(ingest_ts) OVER (PARTITION BY topic_partition, value ORDER BY msg_offset), ingest_ts)) AS away
  FROM rating_feed
), parts AS (SELECT msg_offset, string_split(value, ',') AS f FROM marked WHERE away IS NULL OR away > 600000000)
SELECT msg_offset, f[1] AS "user", f[2] AS movieid, CAST(trunc(CAST(trim(f[3]) AS DECIMAL(38,7))) AS INTEGER) AS rating,
  CAST(try_strptime(f[4], '%-d %B %Y') AS DATE) AS rated_on
FROM parts WHERE regexp_full_match(trim(f[3]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND try_strptime(f[4], '%-d %B %Y') IS NOT NULL
"""

READ_RATING_STREAM_SQL = "SELECT value FROM rating_feed"

LATE_MESSAGES_SQL = r"""
WITH m AS (
  SELECT CAST(ingest_ts AS DATE) AS arrival_day,
         CAST(try_strptime(string_split(value, ',')[4], '%-d %B %Y') AS DATE) AS dated
  FROM rating_feed
)
SELECT arrival_day, count(*) AS messages,
  count(*) FILTER (WHERE dated IS NOT NULL AND date_trunc('month', dated) < date_trunc('month', arrival_day))
    AS late_messages,
  CAST(max(CASE WHEN dated IS NOT NULL AND date_trunc('month', dated) < date_trunc('month', arrival_day)
           THEN date_diff('day', dated, arrival_day) END) AS INTEGER) AS max_days_late
FROM m GROUP BY arrival_day
"""

BAD_RATING_MESSAGES_SQL = r"""
WITH m AS (SELECT msg_offset, value, string_split(value, ',') AS f FROM rating_feed),
judged AS (
  SELECT msg_offset, value, CASE
    WHEN len(f) < 4 THEN 'too_few_fields'
    WHEN NOT regexp_full_match(trim(f[3]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'bad_rating'
    WHEN try_strptime(f[4], '%-d %B %Y') IS NULL THEN 'bad_date' END AS problem
  FROM m
)
SELECT msg_offset, value, problem FROM judged WHERE problem IS NOT NULL
"""
