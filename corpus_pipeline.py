"""Turn raw documents into a deduplicated, decontaminated and mixed training set of token files.

Each stage takes (session, documents so far, folder of the tables) and returns
documents with the same columns; the last one returns where each document's ids
are.  Between stages the documents are written as Parquet and read again, so a
stage that loses executors repeats its own work only.

Extra columns pass through, whatever their names.  Documents with a null, empty or very
short text fail the quality rules.  Rows without an id take part like others; of rows
that are the same in id and text, one is left after the second stage.  An empty table
gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import decontamination, mixing, near_copies, rules, token_files
from tessera.session import new_path
from tessera.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    trees = rules.fit_rules(load(spark, folder, "documents"), load(spark, folder, "labels"))
    return rules.keep_good(docs, trees)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.remove_leaks(docs, load(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that every source gets its share of the words."""
    return mixing.mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return what they hold: (doc_id, start, n_tokens, ids_crc32)."""
    out = new_path(spark, "tokens")
    token_files.write_token_files(docs, out, os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    return token_files.read_token_files(spark, out, with_ids=False)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_path(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
