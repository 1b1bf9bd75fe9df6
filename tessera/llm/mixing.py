"""Mix sources to target token shares by entropy balancing.

Every document gets a rate: how often the mix should hold it.  Of all rates that
give each source its target number of words, entropy balancing takes those that
differ least from 1, which have the form ``min(3, exp(multiplier * size))`` with
one multiplier per source.  The multipliers solve a convex dual problem; each
Newton step is one aggregate over counts of (source, size).  Rates are then
rounded into whole copies, sizes in order, so that the errors of neighbouring
sizes cancel and a source misses its target by about one document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import WORD_PATTERN
from tessera.session import cut_lineage
from tessera.tables import load

WEIGHTS = (5, 2, 1)      # of the sources in order of name, repeating
MOST_COPIES = 3          # of a document, and of a source's words
GROUPS = 256             # parts that rows of one source and size are dealt to
ROUNDS = 60              # Newton steps at most
NEAR = 1e-6              # relative error at which a source is done


def measured(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each document with what the mix needs to know of it.

    ``bucket`` names the source (null sorts last), ``size`` counts the words (0 for a
    null text), ``spread`` is a hash of id and text, ``part`` deals out equal sizes.
    """
    sized = docs.select(
        *columns, F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")).alias("bucket"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("spread"))
    return sized.withColumn("part", F.pmod("spread", F.lit(GROUPS)))


def source_targets(counts: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(bucket, source_size, target) from counts ``n`` of documents per (bucket, size).

    All words are shared out by the weights, which the sources take in order of name.
    No target exceeds ``most`` times its source's size, and the others share the rest
    by weight.  Sorted by limit per weight the capped sources come first, so running
    sums over the sources give the level at which the others share.
    """
    by_limit = Window.orderBy("ratio", "bucket")
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    place = (F.row_number().over(Window.orderBy("bucket")) - 1) % len(weights) + 1
    sources = counts.groupBy("bucket").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    ranked = (sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), place))
              .withColumn("limit", F.col("source_size") * float(most)).withColumn("ratio", F.col("limit") / F.col("weight")))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / sharing)
    level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "bucket", "level"))).over(everything)["level"]
    return levels.withColumn("shared", level).select(
        "bucket", "source_size", F.least("limit", F.coalesce(F.col("weight") * F.col("shared"), F.col("limit"))).alias("target"))


def _rate(most: int) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.least(F.lit(50.0), F.col("multiplier") * F.col("size") / F.col("scale"))))


def balance(counts: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """(bucket, multiplier, scale) at which the rates give every source its target.

    All sources take their Newton steps together.  Each keeps a bracket around its
    solution and halves it where a step would leave it, so every source converges.
    """
    means = counts.groupBy("bucket").agg(F.greatest(F.sum(F.col("size") * F.col("n")) / F.sum("n"), F.lit(1.0)).alias("scale"))
    state = cut_lineage(targets.join(means, "bucket").select(
        "bucket", "target", "scale", F.lit(0.0).alias("multiplier"), F.lit(False).alias("done"),
        (F.col("scale") * F.least(F.lit(0.0), F.coalesce(F.log(F.col("target") / F.col("source_size")), F.lit(0.0))) - 1).alias("low"),
        (F.col("scale") * math.log(most) + 1).alias("high")))
    rate = _rate(most)
    words = F.col("n") * F.col("size") * rate
    slope = F.when(rate < most, words * F.col("size") / F.col("scale")).otherwise(0.0)
    for _ in range(ROUNDS):
        sums = counts.join(state, "bucket").groupBy("bucket").agg((F.sum(words) - F.first("target")).alias("error"), F.sum(slope).alias("slope"))
        low = F.when(F.col("error") < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(F.col("error") < 0, F.col("high")).otherwise(F.col("multiplier"))
        step = F.col("multiplier") - F.col("error") / F.when(F.col("slope") > 0, F.col("slope"))
        done = (F.abs("error") <= NEAR * F.col("target")) | (high - low < 1e-9)
        state = cut_lineage(state.join(sums, "bucket").select(
            "bucket", "target", "scale", F.when(done, F.col("multiplier")).when((step > low) & (step < high), step).otherwise((low + high) / 2).alias("multiplier"),
            done.alias("done"), low.alias("low"), high.alias("high")))
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select("bucket", "multiplier", "scale")


def copy_rules(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> tuple[DataFrame, DataFrame]:
    """How many copies to take, and the targets, for ``rows`` made by ``measured``.

    The rules hold (bucket, size, part, copies, last): a document gets ``copies``, and
    one more if its ``spread`` is not above ``last``.  Rows that are the same in id and
    text are treated alike.
    """
    parts = cut_lineage(rows.groupBy("bucket", "size", "part").agg(F.count("*").alias("m")))
    counts = cut_lineage(parts.groupBy("bucket", "size").agg(F.sum("m").alias("n")))
    targets = cut_lineage(source_targets(counts, weights, most))
    share = counts.join(balance(counts, targets, most), "bucket").withColumn("rate", _rate(most)).withColumn("copies", F.floor("rate"))
    up_to = F.sum(F.col("n") * (F.col("rate") - F.col("copies"))).over(Window.partitionBy("bucket").orderBy("size"))
    share = share.withColumn("up_to", F.floor(up_to + 0.5))
    more = F.col("up_to") - F.coalesce(F.lag("up_to").over(Window.partitionBy("bucket").orderBy("size")), F.lit(0))
    share = share.select("bucket", "size", "n", "copies", more.alias("more"))
    dealt = Window.partitionBy("bucket", "size").orderBy("part")
    parts = parts.join(share, ["bucket", "size"]).withColumn("until", F.floor(F.col("more") * F.sum("m").over(dealt) / F.col("n") + 1e-9))
    parts = parts.select("bucket", "size", "part", "copies", (F.col("until") - F.coalesce(F.lag("until").over(dealt), F.lit(0))).alias("extra"))
    ranked = rows.select("bucket", "size", "part", "spread", F.row_number().over(Window.partitionBy("bucket", "size", "part").orderBy("spread")).alias("rank"))
    last = F.max(F.when(F.col("rank") <= F.col("extra"), F.col("spread")))
    rules = ranked.join(parts, ["bucket", "size", "part"]).groupBy("bucket", "size", "part").agg(F.first("copies").alias("copies"), last.alias("last"))
    return rules, targets


def with_copies(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """``rows`` with the number of ``copies`` that the mix takes of each."""
    more = F.coalesce((F.col("spread") <= F.col("last")).cast("long"), F.lit(0))
    return rows.join(rules, ["bucket", "size", "part"]).withColumn("copies", F.col("copies") + more).drop("last")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: every document of ``docs`` as many times as its rate says, columns unchanged.

    Documents without words carry no weight and stay once.  Rows without a source
    form a source of their own.
    """
    rules, _ = copy_rules(measured(docs), weights, most)
    names = [f"c{i}" for i in range(len(docs.columns))]
    given = docs.toDF(*names).withColumns({c: F.col(names[docs.columns.index(c)]) for c in ("doc_id", "text", "source")})
    taken = with_copies(measured(given, *names), rules)
    return taken.select(*names, F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).drop("col").toDF(*docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size, its source's target, and how many of its words the mix takes."""
    rows = cut_lineage(measured(load(spark, folder, "documents"), "doc_id"))
    rules, targets = copy_rules(rows)
    return with_copies(rows, rules).join(targets, "bucket").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
