"""A table of current ratings, kept up to date from the rating feed.

Every trigger reduces its messages to one row per user and movie and writes them as
``<table>/changes/batch_id=...``.  Now and then a trigger also merges the table into a
new ``<table>/base/batch_id=...``.  The table is the newest base and the changes
after it, of which the latest rating counts.  So a trigger costs as much as its
messages, not as the table, and readers see each trigger's changes at once.

The latest date wins whenever a message arrives, so the split into triggers does not
matter.  A trigger that runs again after a failure has the same batch id and
replaces its own folder.  Changes older than the newest base are no longer read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.recommendation import current_ratings, latest_ratings
from tessera.streaming.sinks import read_changes, write_batch
from tessera.streaming.sources import read_rating_stream

SCHEMA = "user string, movieid string, rating int, rated_on date, msg_offset bigint"
MERGE_EVERY = 20      # triggers between two merges


def read_ratings_table(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The current ratings after the last trigger, or after the one before batch ``before``."""
    rows = read_changes(spark, table, SCHEMA, before)
    return latest_ratings(rows.select("user", "movieid", F.struct("rated_on", "msg_offset", "rating").alias("latest")))


def update_ratings_table(spark: SparkSession, source: str, table: str, merge_every: int = MERGE_EVERY,
                         input_topic: str = "input", max_files_per_trigger: int | None = None,
                         available_now: bool = True, timeout: float | None = None) -> DataFrame:
    """Bring the table up to date with the feed at ``source`` and return it.

    A later call with the same ``table`` goes on where the last one stopped.
    """
    feed = read_rating_stream(spark, source, input_topic, max_files_per_trigger=max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(current_ratings(batch).select(*(c.split()[0] for c in SCHEMA.split(", "))), f"{table}/changes", batch_id)
        if (batch_id + 1) % merge_every == 0:
            write_batch(read_ratings_table(batch.sparkSession, table, batch_id + 1), f"{table}/base", batch_id)

    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", f"{table}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    handle = writer.start()
    handle.awaitTermination(timeout) if timeout else handle.awaitTermination()
    return read_ratings_table(spark, table)
