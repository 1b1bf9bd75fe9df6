"""Rating analytics over unkeyed movie tables.

Tables: ``movies(movieid, title, genres)`` with genres separated by ``|``,
``ratings(userid, movieid, rating)`` with half-star decimal ratings, and
``tags(movieid, tag)``.  None of them has a key: a movie id may repeat.

Genre and tag tests are case-insensitive substring matches.  Ratings are
first restricted to the movies a query is about, then reduced to one row per
movie (with map-side partial aggregation) before they meet the movie table, so a movie holding a large share of all ratings costs
one pre-aggregated row per task, not a hot join key.  Thresholds computed
over a whole genre are one-row aggregates, used as scalar subqueries that
Spark evaluates once.
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _contains_ci(col: str, needle: str) -> F.Column:
    return F.lower(F.col(col)).contains(needle.lower())


def _movie_stats(ratings: DataFrame) -> DataFrame:
    """Per movie id: rows, non-NULL ratings, their sum and maximum."""
    return ratings.groupBy("movieid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.sum("rating").alias("rating_sum"),
        F.max("rating").alias("rating_max"),
    )


def _ratings_of(ratings: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Ratings of the given movies only, before any aggregation.

    The movie list comes from the (small) movie and tag tables, so Spark can
    broadcast it and filter the ratings where they are read.
    """
    return ratings.join(movie_ids, "movieid", "left_semi")


def titles_reaching_tag_peak(movies: DataFrame, ratings: DataFrame, tags: DataFrame,
                             tag: str = "quentin tarantino", genre: str = "drama") -> DataFrame:
    """Distinct titles of ``genre`` whose best rating >= the best rating of any tagged movie.

    If no tagged movie has a rating the threshold is NULL and nothing qualifies.
    """
    tagged = tags.where(_contains_ci("tag", tag)).select("movieid").distinct()
    genre_movies = movies.where(_contains_ci("genres", genre)).select("movieid", "title")
    relevant = tagged.union(genre_movies.select("movieid")).distinct()
    stats = _movie_stats(_ratings_of(ratings, relevant)).select("movieid", "rating_max")
    threshold = stats.join(tagged, "movieid", "left_semi").agg(F.max("rating_max").alias("threshold"))
    return (
        genre_movies.join(stats, "movieid")
        .where(F.col("rating_max") >= threshold.scalar())
        .select("title").distinct()
    )


def genre_raters(movies: DataFrame, ratings: DataFrame, genre: str = "comedy",
                 max_movie_id: int = 3) -> DataFrame:
    """Distinct users who rated a ``genre`` movie with ``movieid <= max_movie_id``."""
    wanted = (
        movies.where((F.col("movieid") <= max_movie_id) & _contains_ci("genres", genre))
        .select("movieid").distinct()
    )
    return (
        ratings.where(F.col("movieid") <= max_movie_id).select("userid", "movieid")
        .join(wanted, "movieid", "left_semi").select("userid").distinct()
    )


def rating_grid(spark: SparkSession, lo="0.0", hi="5.0", step="0.5", precision: int = 2,
                scale: int = 1) -> DataFrame:
    """The inclusive grid ``lo, lo+step, ..., hi`` as exact decimals."""
    lo, hi, step = Decimal(str(lo)), Decimal(str(hi)), Decimal(str(step))
    n = int((hi - lo) / step) + 1
    return spark.range(n).select(
        (F.lit(lo) + F.col("id").cast(f"decimal(18,{scale})") * F.lit(step))
        .cast(f"decimal({precision},{scale})").alias("rating")
    )


def rating_histogram(movies: DataFrame, ratings: DataFrame, title: str = "City Hall (1996)",
                     lo="0.0", hi="5.0", step="0.5") -> DataFrame:
    """Count of non-NULL ratings at each grid value for movies titled ``title``.

    The title matches case-insensitively as a whole.  Counts are taken per
    exact title and rating and full-joined to the grid; the output rating is
    the grid's (NULL for an off-grid rating) and a missing count is 0.  Equal
    output rows appear once.
    """
    spark = movies.sparkSession
    matching = movies.where(F.lower(F.col("title")) == title.lower()).select("movieid", "title")
    counts = (
        ratings.where(F.col("rating").isNotNull()).select("movieid", "rating")
        .join(matching, "movieid")
        .groupBy("title", "rating").agg(F.count(F.lit(1)).alias("n"))
    )
    grid = rating_grid(spark, lo, hi, step).withColumnRenamed("rating", "grid_rating")
    return (
        grid.join(counts, grid["grid_rating"] == counts["rating"], "full")
        .select(F.col("grid_rating").alias("rating"),
                F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"))
        .distinct()
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie row and each of its ``|``-separated genres (kept as written)."""
    return (
        movies.where(F.col("genres").isNotNull() & (F.col("genres") != ""))
        .select("movieid", "title", F.explode(F.split(F.col("genres"), "[|]", -1)).alias("genre"))
    )


def genre_counts(movies: DataFrame) -> DataFrame:
    """Number of (movie row, genre element) occurrences per genre."""
    return movie_genres(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("count"))


def movies_above_genre_baseline(movies: DataFrame, ratings: DataFrame, genre: str = "children",
                                baseline_genre: str = "comedy",
                                baseline: str = "mean_of_totals") -> DataFrame:
    """Movies of ``genre`` whose mean rating reaches a baseline from ``baseline_genre``.

    ``baseline='mean_of_totals'``: for each rated movie of the baseline genre,
    total = mean rating x number of its rating rows; the baseline is the mean
    of these totals (this grows with the number of raters).
    ``baseline='weighted'``: all non-NULL ratings of the baseline genre's
    movies summed and divided by their number.
    Comparisons cross-multiply, so no rounded quotient decides a tie.
    """
    if baseline not in ("mean_of_totals", "weighted"):
        raise ValueError("baseline must be 'mean_of_totals' or 'weighted'")
    base_ids = movies.where(_contains_ci("genres", baseline_genre)).select("movieid").distinct()
    genre_ids = movies.where(_contains_ci("genres", genre)).select("movieid")
    relevant = base_ids.union(genre_ids).distinct()
    stats = _movie_stats(_ratings_of(ratings, relevant)).where(F.col("n_rated") > 0)
    base = stats.join(base_ids, "movieid", "left_semi")
    genre_movies = movies.where(_contains_ci("genres", genre)).select("movieid", "title").distinct()
    if baseline == "weighted":
        summary = base.agg(F.sum("rating_sum").alias("b_num"), F.sum("n_rated").alias("b_den"))
    else:
        return _reaching_mean_of_totals(genre_movies, stats, base)
    base_line = summary.select(F.struct("b_num", "b_den")).scalar()
    b_num, b_den = base_line.getField("b_num"), base_line.getField("b_den")
    return (
        genre_movies.join(stats, "movieid")
        .where((b_den > 0) & (F.col("rating_sum") * b_den >= b_num * F.col("n_rated")))
        .select("movieid", "title")
    )


def _reaching_mean_of_totals(genre_movies: DataFrame, stats: DataFrame, base: DataFrame) -> DataFrame:
    """Movies whose mean rating is at least the mean total of ``base``, compared as fractions.

    A total is a whole sum unless the movie has NULL ratings; then it is a fraction
    over its number of ratings.  Those are summed up per number of ratings, which leaves
    one row for each to add up exactly.  The mean then gives the least sum of ratings that
    a movie with so many ratings needs.
    """
    broken = F.col("n_rows") != F.col("n_rated")
    sums = base.groupBy(F.when(broken, F.col("n_rated")).otherwise(1).alias("over")).agg(
        F.sum(F.when(broken, F.col("rating_sum") * F.col("n_rows")).otherwise(F.col("rating_sum"))).alias("total"),
        F.count(F.lit(1)).alias("movies")).collect()
    movies = sum(row["movies"] for row in sums)
    if not movies:
        return genre_movies.limit(0)
    mean = sum(Fraction(row["total"]) / row["over"] for row in sums) / movies
    rated = genre_movies.join(stats, "movieid")
    counts = [row["n_rated"] for row in rated.select("n_rated").distinct().collect()]
    least = [(n, Decimal(f"{math.ceil(mean * n * 10**10)}e-10")) for n in counts]
    needed = genre_movies.sparkSession.createDataFrame(least, "n_rated bigint, least decimal(38,10)")
    return rated.join(needed, "n_rated").where(F.col("rating_sum").cast("decimal(38,10)") >= F.col("least")).select("movieid", "title")
