"""Relational tables over JDBC: parallel range reads and batched appends.

``read_table`` splits the read into ``num_partitions`` ranges of a numeric
column, each fetched by its own task; the bounds only set the stride, so no
row is left out.  ``append_table`` appends with one connection per task and
commits every ``batch_size`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """The minimum and maximum of ``column``, pushed down to the database as one small query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).collect()[0]
    return row[0], row[1]


def read_table(spark: SparkSession, url: str, table: str, column: str | None = None,
               num_partitions: int = 8, lower: int | None = None, upper: int | None = None,
               properties: dict | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read a whole table, in ``num_partitions`` parallel ranges of ``column`` when given."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        lo, hi = column_bounds(spark, url, table, column, properties)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None:  # empty table
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lower), upperBound=int(upper) + 1,
                           numPartitions=num_partitions, properties=props)


def append_table(df: DataFrame, url: str, table: str, batch_size: int = 10000,
                 properties: dict | None = None, num_writers: int | None = None) -> None:
    """Append ``df`` to ``table``, committing every ``batch_size`` rows per writer task."""
    if num_writers:
        df = df.repartition(num_writers)
    (df.write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))

