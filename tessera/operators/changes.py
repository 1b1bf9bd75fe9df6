"""Insert capture: a change log of inserted rows, written batch by batch.

Every inserted row is recorded as ``(op='I', batch_day, *row)``.  Each batch
is written on its own into its ``batch_day=<day>`` partition folder, replacing
that folder, so a retried batch replaces exactly its own output and the log
holds each batch once.  Only the log is written; the table
is a view over it, so the table and its log can never disagree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


NO_DAY = "__HIVE_DEFAULT_PARTITION__"      # Spark's name for the folder of a NULL partition value


def batch_path(log_root: str, batch_day: dt.date | None) -> str:
    return f"{log_root.rstrip('/')}/batch_day={batch_day.isoformat() if batch_day else NO_DAY}"


def capture_inserts(rows: DataFrame, log_root: str, batch_day: dt.date | None) -> None:
    """Write ``rows`` as the insert batch of ``batch_day`` (replacing an earlier attempt)."""
    logged = rows.select(F.lit("I").alias("op"), *rows.columns)
    logged.write.mode("overwrite").parquet(batch_path(log_root, batch_day))


def capture_batches(batches: dict[dt.date | None, DataFrame], log_root: str) -> None:
    """Write several daily batches, one after another in order of day; rows without a day come last."""
    for day in sorted(batches, key=lambda day: (day is None, day or dt.date.min)):
        capture_inserts(batches[day], log_root, day)


def log_view(spark: SparkSession, log_root: str) -> DataFrame:
    """The change log: ``op, batch_day, *columns``."""
    log = spark.read.parquet(log_root)
    rest = [c for c in log.columns if c not in ("op", "batch_day")]
    return log.select("op", "batch_day", *rest)


def table_view(spark: SparkSession, log_root: str) -> DataFrame:
    """The table of inserted rows, as a view over its insert log."""
    log = log_view(spark, log_root)
    return log.where(F.col("op") == "I").drop("op", "batch_day")
