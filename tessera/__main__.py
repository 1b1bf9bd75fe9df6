"""Command-line entry points for the whole jobs.

    python -m tessera next-words --n 3 --k 2 --input DIR --output DIR
    python -m tessera feed q1 --source DIR_OR_kafka://HOST:PORT --output DIR [--kafka-sink HOST:PORT]
    python -m tessera replay --csv FILE --sink DIR_OR_kafka://HOST:PORT [--query q1 --output DIR]

Spark settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    from tessera.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName("tessera")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)

    words = sub.add_parser("next-words", help="build the next-word model and write its lines")
    words.add_argument("--n", type=int, required=True)
    words.add_argument("--k", type=int, required=True)
    words.add_argument("--input", required=True, help="folder of text files")
    words.add_argument("--output", required=True, help="folder for the text lines")

    feed = sub.add_parser("feed", help="run a streaming rating query")
    feed.add_argument("query", choices=["q1", "q2", "q3", "q4"])
    feed.add_argument("--source", required=True)
    feed.add_argument("--output", required=True)
    feed.add_argument("--checkpoint")
    feed.add_argument("--kafka-sink")
    feed.add_argument("--topic", default="output")
    feed.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    feed.add_argument("--timeout", type=float)
    feed.add_argument("--state-store", choices=["rocksdb"], help="keep aggregate state in RocksDB")

    replay = sub.add_parser("replay", help="publish each CSV record as one message")
    replay.add_argument("--csv", required=True)
    replay.add_argument("--sink", required=True)
    replay.add_argument("--topic", default="input")
    replay.add_argument("--query", choices=["q1", "q2", "q3", "q4"], help="run this feed query on what arrives")
    replay.add_argument("--starting-offsets", default="latest")
    replay.add_argument("--output", help="folder for the query's results and checkpoint")
    replay.add_argument("--kafka-sink", help="publish the query's results there, HOST:PORT")
    replay.add_argument("--output-topic", default="output")

    args = parser.parse_args(argv)
    spark = _session()
    if args.command == "next-words":
        from tessera.plans.text import corpus_next_word_job

        corpus_next_word_job(spark, args.input, args.output, n=args.n, k=args.k)
    elif args.command == "feed":
        from tessera.streaming.jobs import run_feed_query

        run_feed_query(spark, args.query, args.source, output_root=args.output, checkpoint=args.checkpoint,
                       kafka_sink=args.kafka_sink, topic=args.topic, available_now=not args.continuous,
                       timeout=args.timeout, state_store=args.state_store)
    elif args.query:
        from tessera.streaming.jobs import replay_into_query

        replay_into_query(spark, args.csv, args.query, args.sink, args.output, args.topic, args.output_topic,
                          args.starting_offsets, args.kafka_sink)
    else:
        from tessera.streaming.replay import replay_csv

        replay_csv(spark, args.csv, args.sink, args.topic)


if __name__ == "__main__":
    main()
