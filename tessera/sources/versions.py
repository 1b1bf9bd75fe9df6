"""Versioned table writes.

Parquet tables cannot be updated in place, and a job must never overwrite a
folder it is reading.  A changed table is therefore written to a fresh
version folder ``<root>/<table>/v-<timestamp>-<id>``; readers switch to the
new version only after the write has finished.  A set of tables changed
together is written under one version folder, all or nothing from the
reader's point of view: the folder's ``_COMMITTED`` marker is written last.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir


def new_version_folder(spark: SparkSession, root: str | None = None, name: str = "tables") -> str:
    root = (root or f"{shared_dir(spark)}/versions").rstrip("/")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/{name}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, name: str, root: str | None = None,
                  partition_by: list[str] | None = None) -> tuple[str, DataFrame]:
    """Write ``df`` as a new version of table ``name``; return its path and a reader of it.

    ``partition_by`` lays the files out in folders by those columns (for
    enrolments: by term), so later filters on them skip the other files by their statistics.
    Rows are first rebalanced on those columns, which lets adaptive execution
    merge small partitions and split a hot value over several tasks, so each
    folder gets a few well-sized files.  The reader uses the written schema,
    so column order and types are kept.
    """
    spark = df.sparkSession
    path = new_version_folder(spark, root, name)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    # folders are named by copies, as a value in a folder name loses the difference between '' and NULL
    folders = {f"in_{c}": F.col(c) for c in partition_by or ()}
    df.withColumns(folders).write.mode("errorifexists").partitionBy(*folders).parquet(path)
    return path, spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table_set(frames: dict[str, DataFrame], root: str | None = None, name: str = "dataset",
                    levels: dict[str, int] | None = None, parallel: int = 4) -> tuple[str, dict[str, DataFrame]]:
    """Write several tables under one new version folder, then mark it committed.

    With ``levels`` (table -> load level, parents lower), tables are written
    level by level, parents before children, and the tables of one level
    concurrently.  If any write fails, no ``_COMMITTED`` marker is written
    and readers keep using the previous version.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not frames:
        raise ValueError("no tables to write")
    spark = next(iter(frames.values())).sparkSession
    folder = new_version_folder(spark, root, name)
    levels = levels or {t: i for i, t in enumerate(frames)}

    def write(table: str) -> None:
        frames[table].write.mode("errorifexists").parquet(f"{folder}/{table}.parquet")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for level in sorted({levels[t] for t in frames}):
            for future in [pool.submit(write, t) for t in frames if levels[t] == level]:
                future.result()
    spark.createDataFrame([(dt.datetime.now(dt.timezone.utc).isoformat(),)], "committed_at string") \
        .coalesce(1).write.mode("errorifexists").json(f"{folder}/_COMMITTED")
    return folder, {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in frames}
