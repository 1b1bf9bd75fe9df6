"""Constraint checks and constraint-respecting changes on whole tables.

A relational database applies keys, checks and delete actions row by row.
Here they are whole-table jobs driven by a ``TableSpec``:

- ``key_violations``: repeated (or partly NULL) primary or unique keys.
- ``foreign_key_violations``: child rows whose reference has no parent.
- ``check_violations``: NOT NULL, length and CHECK failures in one scan.
- ``insert_rows``: append by column name, all or nothing.
- ``delete_cascade`` / ``delete_set_null``: deletes with their actions.
- ``table_violations``: rows breaking at least one rule, for reloads.

Keys are found by grouping with map-side partial aggregation, and references
by anti joins against de-duplicated parent keys, so a key held by very many
rows costs one partial row per task rather than a hot partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.schemas import CASCADE, NO_ACTION, SET_NULL, TableSpec, load_order


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _all_set(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def key_violations(df: DataFrame, key, primary: bool = True) -> DataFrame:
    """Key values held by more than one row, plus (for a primary key) keys with a NULL part.

    ``count`` is the number of rows with exactly that key value (NULL parts
    group together).  A ``UNIQUE`` key (``primary=False``) skips keys holding
    a NULL, as SQL does.  The full table is shuffled only as 8-byte key hashes
    (pre-aggregated in each task); the full keys of the few rows whose hash
    repeats are then grouped exactly, so the result does not depend on the
    hash being free of collisions.
    """
    key = list(key)
    # pass 1: count a 64-bit hash of each fully set key; only hashes seen twice can be repeats
    hashed = F.xxhash64(*[F.col(c) for c in key])
    repeated = (df.where(_all_set(key)).groupBy(hashed.alias("__h")).agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select("__h"))
    # pass 2: group exactly the rows behind those hashes (collisions fall out as count 1)
    candidates = df.where(_all_set(key)).select(*key).withColumn("__h", hashed).join(repeated, "__h", "left_semi").drop("__h")
    if primary:
        candidates = candidates.unionByName(df.where(_any_null(key)).select(*key))
    counted = candidates.groupBy(*key).agg(F.count(F.lit(1)).alias("count"))
    if primary:
        return counted.where((F.col("count") > 1) | _any_null(key))
    return counted.where(F.col("count") > 1)


def foreign_key_violations(child: DataFrame, parent: DataFrame, columns, parent_columns=None) -> DataFrame:
    """Child rows (repeats kept) whose reference is fully set and matches no parent row."""
    columns = list(columns)
    parent_columns = list(parent_columns or columns)
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_columns, columns)]).distinct()
    return child.where(_all_set(columns)).join(keys, columns, "left_anti").select(*child.columns)


def _rules(spec: TableSpec, include_lengths: bool = True, include_not_null: bool = True):
    rules: list[tuple[str, Column]] = []
    if include_not_null:
        for col in spec.not_null:
            rules.append((f"{col}_not_null", F.col(col).isNull()))
    if include_lengths:
        for col, n in spec.lengths.items():
            rules.append((f"{col}_length", F.char_length(F.col(col)) > n))
    for check in spec.checks:
        rules.append((check.name, ~check.column()))
    return rules


def check_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (row, broken rule): the row's columns and ``rule``.

    Rules: NOT NULL, length (in characters) and CHECK.  A CHECK that is NULL
    passes.  All rules are evaluated in one scan.
    """
    rules = _rules(spec)
    tags = F.array(*[F.when(broken, F.lit(name)) for name, broken in rules])
    return df.select(*df.columns, F.explode(F.array_compact(tags)).alias("rule"))


def insert_rows(table: DataFrame, rows: DataFrame, spec: TableSpec,
                parents: dict[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` by column name (missing columns NULL), all or nothing.

    A row is rejected when its primary key has a NULL part, equals an
    existing key or another new row's key, or a fully set foreign key has no
    parent (for parents given in ``parents``).  Returns ``(new_table,
    rejects)``; ``rejects`` holds each rejected row with the first
    ``reason``.  Any reject keeps the table unchanged: the new rows are kept
    only while the reject count (a scalar subquery) is zero, so the decision
    stays in the plan.
    """
    parents = parents or {}
    key = list(spec.primary_key)
    present = set(rows.columns)
    batch = rows.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in table.schema.fields
    ])
    # the big tables are cut down to the batch's own keys before they are de-duplicated
    batch_keys = batch.select(*key).where(_all_set(key)).distinct()
    existing = (table.select(*key).join(batch_keys, key, "left_semi").distinct()
                .withColumn("__existing", F.lit(True)))
    batch_dups = (batch.where(_all_set(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
                  .where(F.col("__n") > 1).select(*key).withColumn("__batch_dup", F.lit(True)))
    flagged = batch.join(existing, key, "left").join(batch_dups, key, "left")
    reason = (F.when(_any_null(key), F.lit("null_key"))
              .when(F.col("__existing").isNotNull() | F.col("__batch_dup").isNotNull(), F.lit("duplicate_key")))
    for i, fk in enumerate(spec.foreign_keys):
        if fk.parent not in parents:
            continue
        refs = batch.select(*fk.columns).where(_all_set(fk.columns)).distinct()
        pkeys = (parents[fk.parent].select(*[F.col(p).alias(c) for p, c in zip(fk.parent_columns, fk.columns)])
                 .join(refs, list(fk.columns), "left_semi").distinct().withColumn(f"__fk{i}", F.lit(True)))
        flagged = flagged.join(pkeys, list(fk.columns), "left")
        reason = reason.when(_all_set(fk.columns) & F.col(f"__fk{i}").isNull(), F.lit(f"foreign_key_{fk.parent}"))
    judged = flagged.withColumn("reason", reason)
    rejects = judged.where(F.col("reason").isNotNull()).select(*table.columns, "reason")
    n_rejects = rejects.agg(F.count(F.lit(1))).scalar()
    accepted = batch.where(n_rejects == 0)
    return table.unionByName(accepted), rejects


def delete_set_null(child: DataFrame, deleted_keys: DataFrame, columns, key_columns=None) -> DataFrame:
    """Clear every column of a reference that points at a deleted parent row."""
    columns = list(columns)
    key_columns = list(key_columns or columns)
    hits = (deleted_keys.select(*[F.col(k).alias(c) for k, c in zip(key_columns, columns)])
            .distinct().withColumn("__hit", F.lit(True)))
    joined = child.join(hits, columns, "left")
    return joined.select(*[
        F.when(F.col("__hit").isNotNull(), F.lit(None).cast(child.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c)
        for c in child.columns
    ])


def delete_plan(tables: dict[str, DataFrame], specs: dict[str, TableSpec], table: str,
                predicate: Column) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """Plan a delete with its cascades.

    Returns ``(deleted_rows, new_tables, blocked)``: the rows each table loses
    (following cascades over any number of hops), every changed table after
    the delete (set-null references cleared), and a boolean column
    ``blocked`` (a scalar subquery) that is true when a remaining row still
    references a deleted row through a no-action key, or a set-null action
    would clear part of a primary key.  Rows whose predicate is NULL stay.
    """
    hit = F.coalesce(predicate, F.lit(False))
    deleted: dict[str, DataFrame] = {table: tables[table].where(hit)}
    new_tables: dict[str, DataFrame] = {table: tables[table].where(~hit)}
    for name in load_order(specs):
        if name not in tables or name == table:
            continue
        for fk in specs[name].foreign_keys:
            if fk.parent not in deleted or fk.parent == name or fk.on_delete != CASCADE:
                continue
            keys = deleted[fk.parent].select(
                *[F.col(p).alias(c) for p, c in zip(fk.parent_columns, fk.columns)]).distinct()
            gone = tables[name].join(keys, list(fk.columns), "left_semi")
            deleted[name] = deleted[name].unionByName(gone) if name in deleted else gone
            new_tables[name] = new_tables.get(name, tables[name]).join(keys, list(fk.columns), "left_anti")
    blockers = []
    for name, spec in specs.items():
        if name not in tables:
            continue
        for fk in spec.foreign_keys:
            if fk.parent not in deleted:
                continue
            keys = deleted[fk.parent].select(
                *[F.col(p).alias(c) for p, c in zip(fk.parent_columns, fk.columns)]).distinct()
            remaining = new_tables.get(name, tables[name])
            if fk.on_delete == NO_ACTION:
                blockers.append(remaining.join(keys, list(fk.columns), "left_semi").select(F.lit(1).alias("b")))
            elif fk.on_delete == SET_NULL:
                if set(fk.columns) & set(spec.primary_key):
                    blockers.append(remaining.join(keys, list(fk.columns), "left_semi").select(F.lit(1).alias("b")))
                new_tables[name] = delete_set_null(remaining, keys, fk.columns)
    if blockers:
        blocked = reduce(DataFrame.unionByName, blockers).agg(F.count(F.lit(1)) > 0).scalar()
    else:
        blocked = F.lit(False)
    return deleted, new_tables, blocked


def delete_cascade(tables: dict[str, DataFrame], specs: dict[str, TableSpec], table: str,
                   predicate: Column) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete matching rows of ``table`` and their dependants.

    Returns ``(summary, new_tables)``.  ``summary`` has one row per table the
    delete touches: ``table, deleted, remaining, applied``; when a no-action
    reference would survive (or a set-null would clear a key column) nothing
    is deleted, ``applied`` is false and ``deleted`` is 0.  The summary is
    built from per-table counts and a one-row block flag, all in one plan.
    """
    deleted, new_tables, blocked = delete_plan(tables, specs, table, predicate)
    spark = tables[table].sparkSession
    parts = []
    for name in deleted:
        total = tables[name].agg(F.count(F.lit(1))).scalar()
        after = new_tables[name].agg(F.count(F.lit(1))).scalar()
        parts.append(spark.range(1).select(F.lit(name).alias("table"), total.alias("total"), after.alias("after")))
    counts = reduce(DataFrame.unionByName, parts).withColumn("blocked", blocked)
    summary = counts.select(
        "table",
        F.when(F.col("blocked"), F.lit(0)).otherwise(F.col("total") - F.col("after")).cast("bigint").alias("deleted"),
        F.when(F.col("blocked"), F.col("total")).otherwise(F.col("after")).cast("bigint").alias("remaining"),
        (~F.col("blocked")).alias("applied"),
    )
    return summary, new_tables


def table_violations(name: str, df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """One row ``table, rows, violations``: rows breaking at least one rule.

    Rules: the primary key (no NULL part, no repeat; every row of a repeated
    key counts), foreign keys to the given parents (all parts set and no
    parent), and CHECK and NOT NULL rules.  Lengths are not part of it.
    """
    key = list(spec.primary_key)
    flagged = df
    bad = _any_null(key)
    dups = key_violations(df, key).where(_all_set(key)).select(*key).withColumn("__dup", F.lit(True))
    flagged = flagged.join(dups, key, "left")
    bad = bad | F.col("__dup").isNotNull()
    for i, fk in enumerate(spec.foreign_keys):
        if fk.parent not in parents:
            continue
        pkeys = parents[fk.parent].select(
            *[F.col(p).alias(c) for p, c in zip(fk.parent_columns, fk.columns)]).distinct().withColumn(
            f"__fk{i}", F.lit(True))
        flagged = flagged.join(pkeys, list(fk.columns), "left")
        bad = bad | (_all_set(fk.columns) & F.col(f"__fk{i}").isNull())
    for _, broken in _rules(spec, include_lengths=False):
        bad = bad | F.coalesce(broken, F.lit(False))
    return flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(bad, F.lit(1))).alias("violations"),
    ).select(F.lit(name).alias("table"), "rows", "violations")
