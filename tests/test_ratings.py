"""Rating analytics on hand-written movie tables."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from helpers import bag
from tessera.operators import ratings as R


@pytest.fixture(scope="module")
def movies_tables(spark):
    movies = spark.createDataFrame([
        (1, "Heat (1995)", "Action|Drama"), (2, "Heat (1995)", "Drama"),     # duplicate titles
        (3, "Toy", "Children|Comedy"), (4, "Odd", ""), (5, "Nil", None),
        (6, "Pulp", "Crime|DRAMA"), (7, "Kids", "children"), (8, "Lone", "Comedy||Drama"),
    ], "movieid int, title string, genres string")
    ratings = spark.createDataFrame([
        ("u1", 1, D("4.0")), ("u2", 1, D("3.0")), ("u1", 2, D("5.0")), ("u3", 3, D("2.0")),
        ("u1", 6, D("4.5")), ("u4", 7, D("4.0")), ("u5", 7, None), ("u1", 8, D("0.3")), ("u2", 8, D("1.0")),
    ], "userid string, movieid int, rating decimal(2,1)")
    tags = spark.createDataFrame([(6, "Quentin Tarantino"), (4, "quentin tarantino fan")], "movieid int, tag string")
    return movies, ratings, tags


def test_tag_peak(movies_tables):
    movies, ratings, tags = movies_tables
    # tagged movie 6 peaks at 4.5 (movie 4 is unrated); drama movies reaching 4.5: movie 2 (5.0) and 6
    rows = bag(R.titles_reaching_tag_peak(movies, ratings, tags).collect())
    assert rows == bag([("Heat (1995)",), ("Pulp",)])


def test_tag_peak_without_rated_tagged_movie_is_empty(movies_tables, spark):
    movies, ratings, _ = movies_tables
    tags = spark.createDataFrame([(4, "quentin tarantino")], "movieid int, tag string")
    assert R.titles_reaching_tag_peak(movies, ratings, tags).count() == 0


def test_genre_raters(movies_tables):
    movies, ratings, _ = movies_tables
    assert bag(R.genre_raters(movies, ratings, "comedy", 3).collect()) == bag([("u3",)])
    assert bag(R.genre_raters(movies, ratings, "children", 7).collect()) == bag([("u3",), ("u4",), ("u5",)])


def test_histogram_fills_grid_and_keeps_off_grid(movies_tables):
    movies, ratings, _ = movies_tables
    rows = bag(R.rating_histogram(movies, ratings, "LONE").collect())
    counts = {r[0]: r[1] for r in rows}
    assert len([r for r in rows if r[0] is not None]) == 11
    assert counts[1] == 1 and counts[0] == 0          # 1.0 counted once; 0.0 filled with zero
    assert (None, 1) in rows                          # 0.3 is off the grid


def test_movie_genres_split_literally(movies_tables):
    movies, _, _ = movies_tables
    rows = bag(R.movie_genres(movies).where("movieid = 8").collect())
    assert rows == bag([(8, "Lone", "Comedy"), (8, "Lone", ""), (8, "Lone", "Drama")])
    assert R.movie_genres(movies).where("movieid in (4, 5)").count() == 0


def test_genre_counts_case_sensitive(movies_tables):
    movies, _, _ = movies_tables
    counts = dict(bag(R.genre_counts(movies).collect()))
    assert counts["Drama"] == 3 and counts["DRAMA"] == 1 and counts["children"] == 1


def test_weighted_baseline_ties_qualify(movies_tables):
    movies, ratings, _ = movies_tables
    # comedy movies 3 (2.0) and 8 (0.3, 1.0): weighted mean 3.3/3 = 1.1; children movies 3 (2.0) and 7 (4.0)
    rows = bag(R.movies_above_genre_baseline(movies, ratings, "children", "comedy", "weighted").collect())
    assert rows == bag([(3, "Toy"), (7, "Kids")])


def test_mean_of_totals_baseline_grows_with_raters(movies_tables):
    movies, ratings, _ = movies_tables
    # totals: movie 3 -> 2.0, movie 8 -> 1.3; baseline 1.65; movie 7 has one NULL rating row: mean 4.0
    rows = bag(R.movies_above_genre_baseline(movies, ratings, "children", "comedy").collect())
    assert rows == bag([(3, "Toy"), (7, "Kids")])
    rows = bag(R.movies_above_genre_baseline(movies, ratings, "drama", "drama").collect())
    # drama totals: 1 -> 7.0, 2 -> 5.0, 6 -> 4.5, 8 -> 1.3: baseline 4.45; means 3.5, 5.0, 4.5, 0.65
    assert rows == bag([(2, "Heat (1995)"), (6, "Pulp")])


def test_a_mean_equal_to_a_fractional_baseline_qualifies(spark):
    movies = spark.createDataFrame([(1, "Base", "comedy"), (2, "Equal", "children"), (3, "Below", "children")], "movieid int, title string, genres string")
    # the baseline movie: mean 1/3 times five rating rows is 5/3
    rated = [(1, D("1.0")), (1, D("0.0")), (1, D("0.0")), (1, None), (1, None), (2, D("2.0")), (2, D("2.0")), (2, D("1.0")), (3, D("1.6")), (3, D("1.7")), (3, D("1.6"))]
    ratings = spark.createDataFrame([("u", m, r) for m, r in rated], "userid string, movieid int, rating decimal(2,1)")
    assert bag(R.movies_above_genre_baseline(movies, ratings).collect()) == [(2, "Equal")]
    assert R.movies_above_genre_baseline(movies, ratings.limit(0)).count() == 0
