"""Predicting ratings and recommending movies from rating messages.

A rating is predicted as the overall mean plus an offset of the movie plus one of the
user, both drawn towards 0 where there are few ratings, and kept between 1 and 10.
With such offsets every user would see the movies in the same order, which makes
recommending cheap: number the movies in that order once, and give each user the
first ones whose numbers are not among the movies that the user has rated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.ranks import free_ranks, number_rows
from tessera.operators.feed import parse_rating_events
from tessera.session import new_path

LOWEST, HIGHEST = 1, 10
SHRINKAGE = 10       # an offset from this many ratings counts half
RECOMMENDED = 10
LIKED = 5            # a rating above this means that the user likes the movie


def current_ratings(feed: DataFrame, least: int | None = None, most: int | None = None) -> DataFrame:
    """(user, movieid, rating, rated_on, msg_offset): each user's latest rating of each movie.

    Messages without a whole rating (optionally from ``least`` to ``most``) and a real date
    change nothing.  Of equal dates the higher ``msg_offset`` wins.
    """
    events = parse_rating_events(feed, keep=("msg_offset",)).where("rating is not null and timestamp is not null")
    if least is not None:
        events = events.where(F.col("rating").between(least, most))
    dated = events.select("user", "movieid", F.struct(
        F.make_date("year", "month", "day").alias("rated_on"), "msg_offset", "rating").alias("latest"))
    return latest_ratings(dated)


def latest_ratings(rated: DataFrame) -> DataFrame:
    """The greatest ``latest`` (rated_on, msg_offset, rating) of each (user, movieid), as columns."""
    return rated.groupBy("user", "movieid").agg(F.max("latest").alias("latest")).select(
        "user", "movieid", "latest.rating", "latest.rated_on", "latest.msg_offset")


def _offsets(rows: DataFrame, key: str, error: Column, name: str) -> DataFrame:
    return rows.groupBy(key).agg((F.sum(error) / (F.count(F.lit(1)) + SHRINKAGE)).alias(name))


def recommend(feed: DataFrame, k: int = RECOMMENDED) -> tuple[DataFrame, DataFrame]:
    """Held-out predictions and recommendations: (user, movieid, rating, prediction), (user, rank, movieid, prediction).

    The last rating of every user with several movies is held out, and the model is
    learned from the rest.  Recommended are the ``k`` movies with the highest
    predictions among those that the user never rated, or all if fewer exist.
    """
    spark, root = feed.sparkSession, new_path(feed.sparkSession, "recommendation")
    current_ratings(feed, LOWEST, HIGHEST).write.parquet(f"{root}/ratings")
    ratings = spark.read.parquet(f"{root}/ratings")
    last = ratings.groupBy("user").agg(F.max(F.struct("rated_on", "msg_offset")).alias("last"), F.count(F.lit(1)).alias("movies"))
    last = last.where("movies > 1").select("user", F.col("last.msg_offset").alias("held"))
    split = ratings.join(last, "user", "left").withColumn("is_held", F.coalesce(F.col("msg_offset") == F.col("held"), F.lit(False)))
    held, learned = split.where("is_held"), split.where("not is_held").select("user", "movieid", "rating")

    mean = learned.agg(F.avg("rating")).first()[0] or 0.0
    movies = _offsets(learned, "movieid", F.col("rating") - mean, "movie_offset")
    # movies whose only ratings are held out are known, with an offset of 0
    movies = ratings.select("movieid").distinct().join(movies, "movieid", "left").na.fill(0.0)
    movies = number_rows(movies, F.desc("movie_offset"), F.asc("movieid"))
    users = _offsets(learned.join(movies, "movieid"), "user", F.col("rating") - mean - F.col("movie_offset"), "user_offset")
    users.write.parquet(f"{root}/users")
    users = spark.read.parquet(f"{root}/users")

    prediction = F.least(F.greatest(mean + F.col("movie_offset") + F.coalesce("user_offset", F.lit(0.0)), F.lit(float(LOWEST))), F.lit(float(HIGHEST)))
    tested = held.join(movies, "movieid").join(users, "user", "left").select("user", "movieid", "rating", prediction.alias("prediction"))
    rated = ratings.select("user", "movieid").join(movies, "movieid").select("user", F.col("rank").alias("movie_rank"))
    free = free_ranks(rated, ["user"], k, "movie_rank")
    found = free.join(movies.withColumnRenamed("rank", "movie_rank"), "movie_rank").join(users, "user", "left")
    # the free ranks of a user follow the predictions; numbering them leaves the gaps out
    place = F.array_sort(F.collect_list(F.struct("movie_rank", "movieid", prediction.alias("prediction"))))
    recommended = found.groupBy("user").agg(place.alias("found")).select("user", F.posexplode("found").alias("place", "m")).select(
        "user", (F.col("place") + 1).alias("rank"), "m.movieid", "m.prediction")
    return tested, recommended


def movies_liked_together(feed: DataFrame, percent: int = 1) -> DataFrame:
    """Pairs of movies that at least ``percent`` of all users with a liked movie like both.

    (movieid, other_movieid, both, likes, other_likes, lift); ``lift`` says how many times
    more often users like both than if the two had nothing to do with each other.

    Movies that too few users like are in no pair and go first.  At most ``100 / percent``
    times as many are left as a user likes on average, so what one user can add stays
    small whatever they rated and however many users there are.  Pairs are summed up in each task.
    """
    spark, path = feed.sparkSession, new_path(feed.sparkSession, "likes")
    current_ratings(feed, LOWEST, HIGHEST).where(F.col("rating") > LIKED).select("user", "movieid").write.parquet(path)
    likes = spark.read.parquet(path)
    users = likes.select("user").distinct().count()
    enough = lambda n: 100 * F.col(n) >= percent * users
    movies = likes.groupBy("movieid").agg(F.count(F.lit(1)).alias("likes")).where(enough("likes"))
    common = likes.join(movies, "movieid").select("user", "movieid", "likes")
    other = common.select("user", F.col("movieid").alias("other_movieid"), F.col("likes").alias("other_likes"))
    pairs = common.join(other, "user").where("movieid < other_movieid").groupBy("movieid", "other_movieid").agg(
        F.count(F.lit(1)).alias("both"), F.first("likes").alias("likes"), F.first("other_likes").alias("other_likes"))
    lift = F.col("both").cast("double") * users / (F.col("likes").cast("double") * F.col("other_likes"))
    return pairs.where(enough("both")).withColumn("lift", lift)
