"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage, new_path

ROUNDS = 50
SWEEPS = 2      # rounds of one link per entity before all remaining pairs
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` stored as a table in the shared folder, so that later steps know its true size.

    Later steps read the table, so Spark may remove the shuffle files of this one at once.
    """
    spark, path = df.sparkSession, new_path(df.sparkSession, kind)
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    In each round all larger neighbours of a node, then all smaller ones, are linked
    to the smallest node around it instead.  The number of links never grows, and
    after a few rounds every node is linked to its component alone.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    for _ in range(ROUNDS):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").union(least.select("a", F.col("m").alias("b")))
        edges = cut_lineage(small.distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components did not settle in {ROUNDS} rounds")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def linked_groups(entries: DataFrame, may_link: Column, choose: Callable[[DataFrame], DataFrame], verify: Callable[[DataFrame], DataFrame],
                  meetings: Callable[[DataFrame], DataFrame] | None = None, links: DataFrame | None = None, details: DataFrame | None = None) -> DataFrame:
    """(node, component) of all entities with a link, where links need a ``key`` in common.

    ``entries`` has ``key``, ``entity``, ``apart``, ``first`` and what else the
    conditions need.  First every entity is compared with one entity that it meets
    under its keys, the one least ``apart`` from others, which joins large groups by
    one link per member.  Then all pairs ``a``, ``b`` from different groups count, where
    the entry of ``a`` is marked ``first`` and ``may_link`` holds; it sees the columns of
    both with ``_a`` and ``_b`` appended.  ``choose`` gets one row per shared key and
    returns those (a, b) to compare.  ``verify`` keeps the true links.  ``meetings``, if given,
    makes the rows for ``choose`` itself, from the entries whose keys several groups have.
    With true ``links`` (a, b) that join most of each group, the first comparisons are left out.
    ``details`` has more columns by ``entity`` for the conditions on pairs from different groups.
    """
    extra = [c for c in [*entries.columns, *(details.columns if details is not None else ())] if c not in ("key", "entity", "apart", "first")]
    linked = None if links is None else written(connected_components(links), "groups")
    for sweep in range(0 if links is None else SWEEPS, SWEEPS + 1):
        placed = entries.withColumn("component", F.col("entity")) if linked is None else (
            entries.join(linked.withColumnRenamed("node", "entity"), "entity", "left").withColumn("component", F.coalesce("component", "entity")))
        lists = placed.groupBy("key").agg(F.min(F.struct("apart", "entity", "component")).alias("centre"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        if sweep < SWEEPS:
            met = placed.join(lists, "key").where("centre.component <> component")
            pairs = met.groupBy(F.col("entity").alias("a")).agg(F.min("centre")["entity"].alias("b"))
        else:
            mixed = placed.join(lists.select("key"), "key")
            mixed = written(mixed.join(details, "entity") if details is not None else mixed, "mixed")
            if meetings:
                found = written(verify(choose(meetings(mixed))), "links")
                return connected_components(links.union(found))
            here = mixed.where("first").select("key", "component").distinct()
            meeting = here.join(mixed.select("key", F.col("component").alias("other")).distinct(), "key").where("component <> other")
            side = lambda rows, e, c: rows.select("key", F.col("component").alias(c), F.col("entity").alias(e), *(F.col(x).alias(f"{x}_{e}") for x in extra))
            second = side(mixed, "b", "other")
            pairs = choose(meeting.join(side(mixed.where("first"), "a", "component"), ["key", "component"]).join(second, ["key", "other"]).where(may_link))
        found = written(verify(pairs), "links")
        links = found if links is None else links.union(found)
        linked = written(connected_components(links), "groups")
    return linked
