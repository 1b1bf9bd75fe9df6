"""Numbering rows in order, and finding numbers that a group lacks, on tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_path


def number_rows(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``df`` with ``name``: 1, 2, 3 ... in the given order.

    A window over the whole table would sort it in one task.  Here ranges of the order
    are sorted side by side and written once; only their sizes are summed up in order.
    """
    path = new_path(df.sparkSession, "numbered")
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.select("*", F.monotonically_increasing_id().alias("_at")).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)      # one row per range
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(sizes, "_range").select(*df.columns, (F.col("_before") + place + 1).alias(name))


def free_ranks(taken: DataFrame, keys: list[str], k: int, rank: str = "rank") -> DataFrame:
    """Per group of ``keys`` the ``k`` smallest positive integers that are none of its distinct ranks.

    Each row looks at the gap before it, and the last one also past itself, so a group
    with very many ranks is read as a stream and nothing is gathered.
    """
    ordered = Window.partitionBy(*keys).orderBy(rank)
    rows = taken.select(
        *keys, F.col(rank).cast("long").alias("_rank"), F.row_number().over(ordered).alias("_n"),
        F.coalesce(F.lag(rank).over(ordered), F.lit(0)).cast("long").alias("_last"),
        F.lead(rank).over(ordered).isNull().alias("_end"))
    # before row n come n - 1 taken ranks, so the k-th free one is at most k + n - 1
    most = F.lit(k) + F.col("_n") - 1

    def numbers(low: Column, high: Column) -> Column:
        return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<bigint>"))

    gap = numbers(F.col("_last") + 1, F.least(F.col("_rank") - 1, most))
    past = F.when(F.col("_end"), numbers(F.col("_rank") + 1, most + 1)).otherwise(F.array().cast("array<bigint>"))
    return rows.select(*keys, F.explode(F.concat(gap, past)).alias(rank))
