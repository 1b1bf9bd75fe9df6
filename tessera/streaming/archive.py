"""An archive of every rating that the feed delivers, without messages that were sent again.

A message is sent again if its topic partition had the same text before, and the last time
is at most ten minutes away.  Every trigger needs to know when texts came last, so it also
writes the last message of each text it had, as ``<archive>/seen/changes/batch_id=...``.
Now and then these are merged into a new ``<archive>/seen/base/batch_id=...``.

The ratings are in ``<archive>/ratings/batch_id=.../month=...``.  A trigger that runs again
after a failure reads what was seen before it and replaces its own folders, so a restart
neither loses nor repeats a rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.feed import parse_rating_events
from tessera.streaming.sinks import batch_folder, batch_ids, read_changes, write_batch
from tessera.streaming.sources import read_rating_stream

RATINGS = "msg_offset bigint, user string, movieid string, rating int, rated_on date"
SEEN = "topic_partition int, value string, msg_offset bigint, ingest_ts timestamp"
MINUTES = 10
MERGE_EVERY = 20        # triggers between two merges
STRETCH = 1_000_000     # offsets that are put in order together

TEXT = ["topic_partition", "value"]


def last_seen(messages: DataFrame, *more: str) -> DataFrame:
    """The message with the highest offset for each text of a topic partition (and ``more`` columns)."""
    last = F.max(F.struct("msg_offset", "ingest_ts")).alias("last")
    return messages.groupBy(*TEXT, *more).agg(last).select(*TEXT, *more, "last.*")


def without_resends(messages: DataFrame, seen: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """``messages`` without those that repeat an earlier one, there or in ``seen``, at most ``minutes`` away.

    The earlier one may itself be repeated.  To look back, messages are put in order within
    stretches of offsets; the first of a stretch looks at the end of the one
    before.  So a text that makes up a third of the feed is spread over tasks.
    """
    messages = messages.withColumn("stretch", F.floor(F.col("msg_offset") / STRETCH))
    seen = seen.join(messages.select(*TEXT).distinct(), TEXT, "left_semi")
    ends = last_seen(messages, "stretch").unionByName(last_seen(seen).withColumn("stretch", F.lit(-1).cast("bigint")))
    before = ends.select(*TEXT, "stretch", F.lag("ingest_ts").over(Window.partitionBy(*TEXT).orderBy("stretch")).alias("end_before"))
    earlier = F.lag("ingest_ts").over(Window.partitionBy(*TEXT, "stretch").orderBy("msg_offset"))
    looked = messages.withColumn("earlier", earlier).join(before, [*TEXT, "stretch"])
    away = F.abs(F.unix_micros("ingest_ts") - F.unix_micros(F.coalesce("earlier", "end_before")))
    return looked.where(away.isNull() | (away > minutes * 60_000_000)).drop("stretch", "earlier", "end_before")


def archived_ratings(messages: DataFrame) -> DataFrame:
    """The messages with a whole rating and a real date, as rows of the archive."""
    events = parse_rating_events(messages, keep=("msg_offset",)).where("rating is not null and timestamp is not null")
    return events.select("msg_offset", "user", "movieid", "rating", F.make_date("year", "month", "day").alias("rated_on"))


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All ratings of the archive, with the ``month`` (yyyy-MM) that it is partitioned by."""
    root = f"{archive}/ratings"
    folders = [batch_folder(root, i) for i in batch_ids(spark, root)]
    schema = f"{RATINGS}, month string"
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders).drop("batch_id")


def archive_ratings(spark: SparkSession, source: str, archive: str, merge_every: int = MERGE_EVERY,
                    input_topic: str = "input", max_files_per_trigger: int | None = None) -> DataFrame:
    """Add what is new in the feed at ``source`` to the archive and return the archive's ratings.

    A later call with the same ``archive`` goes on where the last one stopped.
    """
    feed = read_rating_stream(spark, source, input_topic, max_files_per_trigger=max_files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        seen = f"{archive}/seen"
        new = archived_ratings(without_resends(batch, read_changes(batch.sparkSession, seen, SEEN, batch_id)))
        months = new.withColumn("month", F.date_format("rated_on", "yyyy-MM")).hint("rebalance", "month")
        write_batch(months, f"{archive}/ratings", batch_id, partition_by=("month",))
        write_batch(last_seen(batch), f"{seen}/changes", batch_id)
        if (batch_id + 1) % merge_every == 0:
            write_batch(last_seen(read_changes(batch.sparkSession, seen, SEEN, batch_id + 1)), f"{seen}/base", batch_id)

    handle = (feed.writeStream.foreachBatch(add).option("checkpointLocation", f"{archive}/_checkpoint")
              .trigger(availableNow=True).start())
    handle.awaitTermination()
    return read_archive(spark, archive)
