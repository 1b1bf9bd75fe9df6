"""Streaming rating-feed jobs.

Each job reads the feed as a stream from its first offset, parses it, keeps
a complete-mode aggregate in Spark's state store, and after every trigger
publishes the whole result as ``key='null', value='a,b,c'`` messages (rows
with a NULL field are not published) and writes the typed result beside
them.  Each query has its own checkpoint, so a restart resumes from the
committed offsets and state without losing or double-counting messages.

Complete mode keeps every group, as the results must count late messages
whenever they arrive; for large state pass ``state_store='rocksdb'`` to keep
it in RocksDB on local disk instead of executor memory (the choice is fixed by
a query's first run and recorded in its checkpoint).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import feed as FD
from tessera.session import new_path
from tessera.streaming.replay import replay_csv
from tessera.streaming.sinks import latest_batch_id, publish_kafka, read_latest, to_messages, write_batch
from tessera.streaming.sources import latest_offset, read_rating_stream

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

QUERIES = {
    "q1": (FD.monthly_movie_average, ["movieid", "year", "month", "avg_rating"]),
    "q2": (FD.heavy_raters, ["user", "year", "month"]),
    "q3": (FD.generous_raters, ["user", "year", "month", "avg_rating"]),
    "q4": (FD.daily_hot_movies, ["movieid", "day", "month", "year"]),
}


def run_feed_query(spark: SparkSession, query: str, source: str, output_root: str | None = None,
                   checkpoint: str | None = None, glob: str | None = None,
                   max_files_per_trigger: int | None = None, kafka_sink: str | None = None,
                   topic: str = "output", available_now: bool = True, timeout: float | None = None,
                   state_store: str | None = None, input_topic: str = "input",
                   starting_offsets: str = "earliest") -> DataFrame:
    """Run streaming query ``q1``..``q4`` until the available input is consumed.

    Writes ``<output_root>/messages`` and ``<output_root>/result`` (one folder
    per batch id) and returns the final result.  Messages go to Kafka when
    ``kafka_sink`` (``host:port``) is given.
    """
    if query not in QUERIES:
        raise ValueError(f"unknown query {query!r}; expected one of {sorted(QUERIES)}")
    if state_store == "rocksdb":
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    elif state_store is not None:
        raise ValueError("state_store must be None or 'rocksdb'")
    aggregate, columns = QUERIES[query]
    output_root = output_root or new_path(spark, f"feed_{query}")
    lines = read_rating_stream(spark, source, input_topic, starting_offsets, glob, max_files_per_trigger)
    result = aggregate(FD.parse_rating_events(lines)).select(*columns)
    handle = write_result_stream(result, output_root, checkpoint, kafka_sink=kafka_sink, topic=topic,
                                 available_now=available_now, name=f"feed_{query}")
    handle.awaitTermination(timeout) if timeout else handle.awaitTermination()
    return read_latest(spark, f"{output_root}/result", result.schema)


def write_result_stream(result: DataFrame, output_root: str, checkpoint: str | None = None,
                        kafka_sink: str | None = None, topic: str = "output", available_now: bool = True,
                        name: str = "result") -> StreamingQuery:
    """Start publishing a streaming aggregate's whole result after every trigger.

    Messages are ``key='null', value=<columns joined by ','>`` (rows with a
    NULL field are not published), sent to Kafka when ``kafka_sink`` is given
    and otherwise written under ``<output_root>/messages``; the typed result is
    written under ``<output_root>/result``.  Each trigger's output goes to a
    folder named by its batch id, so a replayed batch replaces its own output.
    The checkpoint (default ``<output_root>/_checkpoint``) belongs to this
    query alone.  Returns the running query.
    """
    columns = result.columns
    checkpoint = checkpoint or f"{output_root}/_checkpoint"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch, f"{output_root}/result", batch_id)
            messages = to_messages(batch, columns)
            if kafka_sink:
                publish_kafka(messages, kafka_sink, topic)
            else:
                write_batch(messages, f"{output_root}/messages", batch_id)
        finally:
            batch.unpersist()

    writer = (result.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint).queryName(f"{name}_{abs(hash(output_root)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def published_messages(spark: SparkSession, output_root: str) -> DataFrame:
    """The messages of the newest trigger of a job written under ``output_root``."""
    return read_latest(spark, f"{output_root}/messages", "key string, value string")


def capture_feed(spark: SparkSession, source: str, output_path: str, checkpoint: str | None = None,
                 glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Copy every message of the feed, as text, to a Parquet folder (append mode, exactly once)."""
    checkpoint = checkpoint or f"{output_path}_checkpoint"
    lines = read_rating_stream(spark, source, glob=glob, max_files_per_trigger=max_files_per_trigger)
    handle = (lines.select("value").writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output_path))
    handle.awaitTermination()
    return spark.read.parquet(output_path)


def quarantine(spark: SparkSession, source: str, output_path: str, checkpoint: str | None = None,
               glob: str | None = None) -> DataFrame:
    """Stream the unparseable messages to a quarantine table (append mode) and return it."""
    checkpoint = checkpoint or f"{output_path}_checkpoint"
    lines = read_rating_stream(spark, source, glob=glob)
    handle = (FD.bad_rating_messages(lines).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output_path))
    handle.awaitTermination()
    return spark.read.parquet(output_path)


def replay_into_query(spark: SparkSession, csv_path: str, query: str, source: str, output_root: str | None = None,
                      input_topic: str = "input", output_topic: str = "output", starting_offsets: str = "latest",
                      kafka_sink: str | None = None) -> DataFrame:
    """Replay a CSV file into the topic at ``source`` while feed query ``q1``..``q4`` runs on what arrives.

    The query subscribes first, by default from the topic's latest message, so it sees
    the replayed messages and nothing older.  After every trigger its whole result goes
    to ``output_topic`` (Kafka) or ``<output_root>/messages``.  Returns the ``value`` of every message received.
    The position where it started is kept in ``output_root``, and a restart holds to it.
    """
    if query not in QUERIES:
        raise ValueError(f"unknown query {query!r}; expected one of {sorted(QUERIES)}")
    output_root = output_root or new_path(spark, "rating_replay")
    known_offset = -1
    if starting_offsets == "latest" and not source.startswith("kafka://"):
        starting_offsets = _kept_start(spark, source, f"{output_root}/start")
        known_offset = int(starting_offsets) - 1
    aggregate, columns = QUERIES[query]
    lines = read_rating_stream(spark, source, input_topic, starting_offsets)
    result = aggregate(FD.parse_rating_events(lines)).select(*columns)
    received = f"{output_root}/received"
    running = [
        write_result_stream(result, output_root, kafka_sink=kafka_sink, topic=output_topic, available_now=False, name=f"replay_{query}"),
        lines.select("value").writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{output_root}/_received").start(received)]
    try:
        for handle in running:
            handle.processAllAvailable()      # subscribed: messages from here on are new
        replay_csv(spark, csv_path, source, input_topic, known_offset)
        for handle in running:
            handle.processAllAvailable()
    finally:
        for handle in running:
            handle.stop()
    return spark.read.schema("value string").parquet(received)


def _kept_start(spark: SparkSession, source: str, path: str) -> str:
    """The first offset after the topic's latest message when ``path`` was first written."""
    if latest_batch_id(spark, path) is None:
        write_batch(spark.createDataFrame([(latest_offset(spark, source) + 1,)], "first bigint"), path, 0)
    return str(read_latest(spark, path, "first bigint").first()["first"])
