"""Columnar shuffles: many small values per row as packed numpy arrays.

A shuffle of one row per word window spends most of its bytes and time on row
headers.  Here each task sends one row per target partition, holding all values
for that partition as binary columns; Spark partitions, moves, sorts by retry
and recovers these rows like any others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partitions(spark: SparkSession) -> int:
    """Number of target partitions: the session's shuffle partitions, set to suit the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def schema(**kinds: str) -> str:
    return ", ".join(["part int", *(f"{name} binary" for name in kinds)])


def pack(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per distinct value of ``part``, with that part's values of every column."""
    order = np.argsort(part, kind="stable")
    ids, first = np.unique(part[order], return_index=True)
    bounds = np.append(first, len(part))
    arrays = [pa.array(ids.astype(np.int32))]
    for values in columns.values():
        ordered = np.ascontiguousarray(values[order])
        arrays.append(pa.array([ordered[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["part", *columns])


def unpack(batches: Iterable[pa.RecordBatch], **kinds: str) -> dict[str, np.ndarray]:
    """All values of a partition's rows, on end."""
    found: dict[str, list[np.ndarray]] = {name: [] for name in kinds}
    for batch in batches:
        for name, kind in kinds.items():
            found[name] += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(name)]
    return {name: np.concatenate(parts) if parts else np.empty(0, kinds[name]) for name, parts in found.items()}


def exchange(rows: DataFrame, read: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], result: str, parts: int | None = None) -> DataFrame:
    """Send packed rows to the partition each one names and run ``read`` once per partition, of which there are ``parts``."""
    return rows.repartitionById(parts or partitions(rows.sparkSession), F.col("part")).mapInArrow(read, result)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Indexes of the entries whose key occurs more than once, ordered by key."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    return order[np.append(False, same) | np.append(same, False)] if len(keys) else order
