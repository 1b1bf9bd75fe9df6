"""Find benchmark items inside training documents.

An item counts as leaked into a document that holds at least three quarters of its
five-word shingles, wherever they stand.  Similarity sketches of whole documents
miss short items in long ones, so the search is by containment: only the items get
a MinHash sketch, their smallest shingle hashes, and the shingles of every document
are looked up in it.  The chance that a document has an item's smallest hash equals
the share of the item it contains; and as a leak lacks at most a quarter of the
shingles, a sketch longer than that always has a hash in common with it.  Items are
partitioned by size, and each partition has the sketch length that its largest item
needs.  Documents that share a sketch hash are then compared shingle by shingle.

An item of two to four words has no such shingles.  It counts as leaked where its
words stand in a row, found by windows of its own length.  A single word is no
evidence of a leak, unless the document consists of it alone.

All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import WORD_PATTERN
from tessera.session import new_path
from tessera.tables import load

SHINGLE = 5
LEAST_CONTAINED = 0.75
SPACES = " \t\n\v\f\r"


def with_shingles(table: DataFrame, text: str = "text", k: int = SHINGLE) -> DataFrame:
    """``table`` with ``shingles``: a hash for every ``k`` words in a row, in lower case.

    A text of fewer words is one shingle, a null or empty one has none.
    """
    words, at = F.col("words"), F.sequence(F.lit(0), F.size("words") - k)

    def shingle(i: Column) -> Column:
        return F.xxhash64(*(F.get(words, i + j) for j in range(k)))

    split = F.split(F.btrim(F.lower(text), F.lit(SPACES)), r"[\x20\x09-\x0D]+")
    shingles = (F.when(F.size(words) >= k, F.transform(at, shingle)).when(F.coalesce(F.get(words, F.lit(0)), F.lit("")) != "", F.array(F.xxhash64(words)))
                .otherwise(F.array().cast("array<bigint>")))
    return table.withColumn("words", split).withColumn("shingles", shingles).drop("words")


def item_sketches(items: DataFrame, least: float = LEAST_CONTAINED) -> DataFrame:
    """(item, item_id, n_words, shingles, sketch) of each benchmark item with words.

    ``item`` numbers the rows, so that repeated items and items without an id stay apart.
    An item of n distinct shingles is in the partition of sizes below the next power of two.
    """
    items = with_shingles(items.select("item_id", "text", F.monotonically_increasing_id().alias("item")))
    items = items.select("item", "item_id", F.regexp_count("text", F.lit(WORD_PATTERN)).alias("n_words"), F.array_sort(F.array_distinct("shingles")).alias("shingles"))
    n = F.size("shingles")
    largest = F.pow(F.lit(2), F.floor(F.log2(n)) + 1) - 1
    return items.where(n > 0).withColumn("sketch", F.slice("shingles", 1, (largest - F.ceil(largest * least) + 1).cast("int")))


def find_leaks(docs: DataFrame, items: DataFrame, least: float = LEAST_CONTAINED) -> DataFrame:
    """(doc_id, row, item_id, n_shared, containment) for each document and item it contains.

    ``row`` is a hash of the document's id and text, which also tells rows without an
    id apart; rows that are the same in both give one result per item.  Needs ``doc_id`` and
    ``text`` of documents, ``item_id`` and ``text`` of items.  Null and empty texts contain
    nothing and are not contained.
    """
    spark, path = docs.sparkSession, new_path(docs.sparkSession, "items")
    item_sketches(items, least).write.parquet(f"{path}/sketches")     # its true size decides how it is joined
    sketched = spark.read.parquet(f"{path}/sketches")
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")

    def meet(k: int, lookup: DataFrame) -> DataFrame:
        # explode_outer, as explode would first test every array and so compute the shingles a second time
        hashes = with_shingles(docs, k=k).select("row", F.explode_outer("shingles").alias("hash"))
        return hashes.join(lookup, "hash").select("row", "item").distinct()

    near = meet(SHINGLE, sketched.select("item", F.explode_outer("sketch").alias("hash")))
    short = sketched.where(F.col("n_words").between(2, SHINGLE - 1)).select("item", "n_words", F.col("sketch")[0].alias("hash"))
    for k in sorted(r.n_words for r in short.select("n_words").distinct().collect()):     # three lengths at most
        near = near.union(meet(k, short.where(F.col("n_words") == k)))
    near.write.parquet(f"{path}/near")

    # only documents that met an item are compared, and their shingles computed again
    met = spark.read.parquet(f"{path}/near")
    pairs = met.distinct().join(sketched.drop("sketch"), "item")
    own = with_shingles(docs.join(met.select("row"), "row", "left_semi").dropDuplicates(["row"])).drop("text").withColumnRenamed("shingles", "own")
    shared = F.when(F.col("n_words") < SHINGLE, 1).otherwise(F.size(F.array_intersect("shingles", "own")))
    return (pairs.join(own, "row").select("doc_id", "row", "item_id", shared.alias("n_shared"), (shared / F.size("shingles")).alias("containment"))
            .where(F.col("containment") >= least))


def remove_leaks(docs: DataFrame, items: DataFrame, least: float = LEAST_CONTAINED) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    path = new_path(docs.sparkSession, "leaks")
    find_leaks(docs, items, least).select(F.col("row").alias("leaked_row")).distinct().write.parquet(path)
    leaked = docs.sparkSession.read.parquet(path)
    return docs.join(leaked, F.xxhash64(docs["doc_id"], docs["text"]) == leaked["leaked_row"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items, and how much of them."""
    return find_leaks(load(spark, folder, "documents"), load(spark, folder, "benchmark")).drop("row")
