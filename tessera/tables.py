"""Loading the stored tables of a dataset folder.

A dataset folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Loading is lazy: nothing is read until an action, so
filters and column choices made later still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

UNIVERSITY_TABLES = (
    "departments", "instructors", "students", "advisors", "courses",
    "prerequisites", "course_sections", "teaching", "enrolments",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the dataset folder."""
    return spark.read.parquet(table_path(folder, name))


def load_many(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {name: load(spark, folder, name) for name in names}


def university(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The nine university tables, keyed by name."""
    return load_many(spark, folder, *UNIVERSITY_TABLES)
