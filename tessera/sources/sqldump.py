"""SQL dumps with one INSERT statement per line.

``export_sql_inserts`` renders every row as
``INSERT INTO t (c1, c2) values ('v1', NULL);`` with every non-NULL value
single-quoted (inner quotes doubled) and decimals in plain notation.

``import_sql_inserts`` loads one table's rows from such a dump without
executing anything: it accepts any keyword case, an optional column list,
quoted, bare or padded numbers and bare ``null``.  Lines that are not a
single-line INSERT into the table are returned separately as rejects.
Parsing is done with Spark's regular-expression functions, line by line, so
a dump of any size splits across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.render import sql_literal


def export_sql_inserts(df: DataFrame, table: str) -> DataFrame:
    """One ``value`` line per row of ``df``."""
    head = f"INSERT INTO {table} ({', '.join(df.columns)}) values ("
    literals = [sql_literal(F.col(c)) for c in df.columns]
    return df.select(F.concat(F.lit(head), F.concat_ws(", ", *literals), F.lit(");")).alias("value"))


# One value of a VALUES list: a quoted string (quotes doubled inside) or a bare token.
_VALUE = r"'[^']*+(?:''[^']*+)*+'|[^,']+"


def parse_insert_lines(lines: DataFrame, table: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines(value)``; return ``(rows, rejects)``.

    ``rows`` follows ``schema`` (values bound by the column list, else by
    table order, then cast); ``rejects(value, reason)`` lists every other
    non-blank line.
    """
    pattern = (r"(?i)^\s*insert\s+into\s+" + table + r"\s*(\(([^()]*)\))?\s*values\s*\((.*)\)\s*;?\s*$")
    line = F.col("value")
    matched = line.rlike(pattern)
    cols_text = F.regexp_extract(line, pattern, 2)
    values_text = F.regexp_extract(line, pattern, 3)
    names = F.when(cols_text == "", F.array(*[F.lit(f.name) for f in schema.fields])).otherwise(
        F.transform(F.split(cols_text, ","), lambda c: F.lower(F.trim(c))))
    tokens = F.regexp_extract_all(values_text, F.lit(r"\s*(" + _VALUE + r")\s*(?:,|$)"), 1)
    parsed = lines.select(
        "value", matched.alias("ok"), names.alias("names"), tokens.alias("tokens"))
    well_formed = F.col("ok") & (F.size("names") == F.size("tokens"))
    good = parsed.where(well_formed)

    def decoded(tok):
        t = F.trim(tok)
        return (F.when(F.lower(t) == "null", F.lit(None).cast("string"))
                .when(t.startswith("'"), F.replace(F.substring(t, 2, F.length(t) - 2), F.lit("''"), F.lit("'")))
                .otherwise(t))

    # the condition is repeated here because Spark may compute the map before it filters the rows
    named = F.when(F.size("names") == F.size("tokens"), F.map_from_arrays("names", F.transform("tokens", decoded)))
    bound = good.select("value", named.alias("m"))
    cells = {f.name: F.try_element_at("m", F.lit(f.name.lower())) for f in schema.fields}
    typed = {f.name: cells[f.name].try_cast(f.dataType) for f in schema.fields}
    misfit = F.lit(False)
    for name, cell in cells.items():
        misfit = misfit | (cell.isNotNull() & typed[name].isNull())
    rows = bound.where(~misfit).select(*[column.alias(name) for name, column in typed.items()])
    rejects = parsed.where(~well_formed & (F.trim(F.col("value")) != "")).select(
        "value", F.when(F.col("ok"), F.lit("value_count")).otherwise(F.lit("not_an_insert")).alias("reason"))
    return rows, rejects.union(bound.where(misfit).select("value", F.lit("bad_value")))


def import_sql_inserts(spark: SparkSession, path: str, table: str, schema: StructType,
                       rejects_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read a dump file (or folder) and parse the INSERT lines of ``table``.

    With ``rejects_path`` the lines that were not loaded are written there, with the reason.
    """
    rows, rejects = parse_insert_lines(spark.read.text(path), table, schema)
    if rejects_path:
        rejects.write.mode("errorifexists").parquet(rejects_path)
        rejects = spark.read.parquet(rejects_path)
    return rows, rejects
