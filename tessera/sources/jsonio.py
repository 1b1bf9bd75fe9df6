"""JSON export of flat or nested results, one object per line.

NULL values are written as ``null`` (never left out) and decimals as JSON
numbers, so a reader sees every field of every object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_lines(df: DataFrame) -> DataFrame:
    """``value``: each row as one JSON object, NULL fields kept."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as JSON lines files with NULL fields kept."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)
