"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, rows: int, usable: Column | None = None,
                    inputs: tuple[str, ...] = ("text",)) -> DataFrame:
    """``inputs`` and ``label`` of about ``rows`` labelled documents, the same ones at every run.

    ``usable`` says which label rows may be learned from.  Only the chosen ids are
    sent to the executors: at most ``rows`` of them, whatever the size of the tables.
    """
    usable = F.lit(True) if usable is None else usable
    chosen = (labels.where(usable & F.col("doc_id").isNotNull() & F.col(column).isNotNull())
              .select("doc_id", F.col(column).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows).dropDuplicates(["doc_id"]))
    return docs.select("doc_id", *inputs).join(F.broadcast(chosen), "doc_id").select(*inputs, "label")


def id_remainder(by: int) -> Column:
    """crc32 of the id written as text, modulo ``by``: a split that never changes."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % by
