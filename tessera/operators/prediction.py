"""Using and testing the next-word model.

``complete_unfinished`` continues the last, unfinished sentence of each file with the
likeliest words.  ``accuracy_by_topic`` tells how well the model predicts a topic that
it has not learned from.  ``guess_topics`` finds the topic whose model fits a file best.
All count the pairs of ``tessera.operators.text`` with
contexts of up to two tokens; of words that follow a context equally often, the first
in ascending order is preferred.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.ranks import free_ranks, number_rows
from tessera.operators import text as T
from tessera.session import new_path

CONTEXT = 2          # tokens in a context, at most
DOUBLINGS = 3        # links are joined into jumps of up to 2**3 words
EQUAL_FIT = 1e-9     # fits that differ by no more count as equal


def unfinished_sentences(docs: DataFrame, id_col: str = "path") -> DataFrame:
    """(id_col, tokens) of the text after each file's last full stop, where it has tokens."""
    last = F.element_at(F.split(F.col("text"), r"\.", -1), -1)
    tokens = F.array_remove(F.split(last, " ", -1), "")
    return T.normalize_text(docs.select(id_col, "text")).select(id_col, tokens.alias("tokens")).where(F.size("tokens") > 0)


def _context(tokens: Column) -> Column:
    return F.concat_ws(T.CONTEXT_SEPARATOR, F.slice(tokens, F.greatest(F.size(tokens) - CONTEXT + 1, F.lit(1)), CONTEXT))


def jump_table(pairs: DataFrame, doublings: int = DOUBLINGS) -> DataFrame:
    """(context, words, next_context, ended): the likeliest continuation of each context, several words long.

    Each context has one likeliest next word, which leads to one next context.
    Joining these links with themselves doubles their length.  ``ended`` says why a
    continuation stops early: ``sentence_end`` or ``unknown_context``.
    """
    spark, root = pairs.sparkSession, new_path(pairs.sparkSession, "jumps")
    counts = pairs.groupBy("context", "word").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("context").agg(F.min(F.struct((-F.col("n")).alias("n"), "word"))["word"].alias("word"))
    end = F.col("word") == T.END_TOKEN
    tokens = F.array_append(F.split("context", T.CONTEXT_SEPARATOR), F.col("word"))
    links = best.select("context", F.when(end, F.array().cast("array<string>")).otherwise(F.array("word")).alias("words"),
                        F.when(~end, _context(tokens)).alias("next_context"), F.when(end, F.lit("sentence_end")).alias("ended"))
    for i in range(doublings + 1):
        links.write.parquet(f"{root}/{i}")
        links = spark.read.parquet(f"{root}/{i}")
        if i < doublings:
            links = _follow(links, links, ["context"], "words")
    return links


def _follow(rows: DataFrame, links: DataFrame, keep: list[str], words: str) -> DataFrame:
    """Extend ``words`` of each row that has not ended by the link of its next context."""
    links = links.select(F.col("context").alias("_at"), F.col("words").alias("_words"), F.col("next_context").alias("_next"),
                         F.col("ended").alias("_ended"))
    ended = F.coalesce(F.col("ended"), F.when(F.col("_at").isNull(), F.lit("unknown_context")), F.col("_ended"))
    return rows.join(links, F.col("next_context") == F.col("_at"), "left").select(
        *keep, F.when(F.col("ended").isNull() & F.col("_at").isNotNull(), F.concat(words, "_words")).otherwise(F.col(words)).alias(words),
        F.col("_next").alias("next_context"), ended.alias("ended"))


def complete_unfinished(docs: DataFrame, id_col: str = "path") -> DataFrame:
    """(id_col, fragment, completion, ended) of every file whose text ends within a sentence.

    ``ended``: ``sentence_end`` if the likeliest next word ends the sentence,
    ``unknown_context`` if nothing ever followed the last tokens, ``loop`` if a context
    comes up for the second time.  All files advance together by several words a
    round; finished ones are set aside.
    """
    spark, root = docs.sparkSession, new_path(docs.sparkSession, "completions")
    jumps = jump_table(T.context_pairs(T.tokenize_sentences(docs.select(id_col, "text"), id_col), CONTEXT))
    start = F.slice("tokens", F.greatest(F.size("tokens") - CONTEXT + 1, F.lit(1)), CONTEXT)
    rows = unfinished_sentences(docs, id_col).select(
        id_col, F.array_join("tokens", " ").alias("fragment"), start.alias("path_tokens"), F.size(start).alias("given"),
        _context(F.col("tokens")).alias("next_context"), F.lit(None).cast("string").alias("ended"))
    keep = [id_col, "fragment", "given"]
    # context number i of a path, from 0: its first one or two tokens, then every two in a row
    contexts = F.concat(F.array(F.concat_ws(" ", F.slice("path_tokens", 1, F.col("given")))), F.zip_with(
        F.slice("path_tokens", F.col("given"), F.size("path_tokens")),
        F.slice("path_tokens", F.col("given") + 1, F.size("path_tokens")), lambda a, b: F.concat(a, F.lit(" "), b)))
    # zip_with pads the shorter array, which makes the last context NULL
    known = F.array_compact(contexts)
    repeat = F.array_min(F.filter(F.transform("contexts", lambda c, i: F.when(F.array_position("contexts", c) <= i, i)), lambda i: i.isNotNull()))
    i = 0
    while True:
        moved = _follow(rows, jumps, keep, "path_tokens").withColumn("contexts", known).withColumn("again", repeat)
        moved = moved.select(
            *keep, F.when(F.col("again").isNull(), F.col("path_tokens")).otherwise(F.slice("path_tokens", 1, F.col("given") + F.col("again"))).alias("path_tokens"),
            "next_context", F.when(F.col("again").isNull(), F.col("ended")).otherwise(F.lit("loop")).alias("ended"))
        moved.write.parquet(f"{root}/round_{i}")
        done = spark.read.parquet(f"{root}/round_{i}")
        rows, i = done.where("ended is null"), i + 1
        if rows.isEmpty():
            break
    finished = spark.read.parquet(*(f"{root}/round_{j}" for j in range(i))).where("ended is not null")
    words = F.slice("path_tokens", F.col("given") + 1, F.size("path_tokens"))
    return finished.select(id_col, "fragment", F.array_join(words, " ").alias("completion"), "ended")


def topic_of(path: Column) -> Column:
    """The folder that directly holds a file; '' if there is none."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def topic_pairs(docs: DataFrame) -> DataFrame:
    """How often each word follows each context in each topic (``own``) and in the ``others``.

    ``total`` counts all topics, and ``rank`` numbers the words of a context by it, up to
    ``last``; ``first`` marks one row of each word there. ``known``: other topics have the context
    too. ``shared``: they have at least one of the topic's words in it.

    The counts are shuffled by context once, for all of these. A common context has no more
    rows than different words in each topic, however often it occurs.
    """
    sentences = T.tokenize_sentences(docs.select("topic", "text"), "topic")
    own = T.context_pairs(sentences, CONTEXT, keep=("topic",)).groupBy("topic", "context", "word").agg(F.count(F.lit(1)).alias("own"))
    in_context, in_word, in_topic = (Window.partitionBy("context", *key) for key in ([], ["word"], ["topic"]))
    order = in_context.orderBy(F.desc("total"), "word")
    # in steps, so that windows of one order share a sort
    return own.repartition("context").withColumns({
        "total": F.sum("own").over(in_word), "first": F.row_number().over(in_word.orderBy("topic")) == 1,
    }).withColumns({
        "others": F.col("total") - F.col("own"), "rank": F.dense_rank().over(order).cast("bigint"),
    }).withColumns({
        "last": F.max("rank").over(in_context), "occurs": F.sum("own").over(in_context),
    }).withColumns({
        "known": F.col("occurs") > F.sum("own").over(in_topic), "shared": F.max("others").over(in_topic) > 0,
    }).drop("occurs")


def accuracy_by_topic(docs: DataFrame, n: int = 3) -> DataFrame:
    """(topic, words, known, hits, accuracy): each topic's words predicted from all other topics.

    ``docs`` has ``topic`` and ``text``.  ``known`` words have a context that other topics
    have too, ``hits`` are among its ``n`` likeliest words there.

    The model is counted once.  What a topic's own files add is subtracted from the
    totals, which changes the counts of the words that the topic has itself; of all
    others the most frequent ones are still the most frequent.  So a topic's candidates
    in a context are its own words and the first ``n`` others in the common order.
    Without a word that other topics have there too, no candidate can be a hit.
    """
    spark, path = docs.sparkSession, new_path(docs.sparkSession, "topic_counts")
    topic_pairs(docs).write.parquet(path)
    counts = spark.read.parquet(path)
    none = F.lit(0).cast("bigint")

    free = free_ranks(counts.where("shared"), ["topic", "context", "last"], n).where("rank <= last")
    rest = free.join(counts.where("first").select("context", "rank", "word", "total"), ["context", "rank"]).select(
        "topic", "context", "word", none.alias("own"), F.col("total").alias("others"))
    best = Window.partitionBy("topic", "context").orderBy(F.desc("others"), "word")
    candidates = counts.where("others > 0").select("topic", "context", "word", "own", "others").unionByName(rest)
    hits = candidates.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n)
    words = counts.select("topic", F.col("own").alias("words"), F.when(F.col("known"), F.col("own")).otherwise(none).alias("known"), none.alias("hits"))
    judged = words.unionByName(hits.select("topic", none.alias("words"), none.alias("known"), F.col("own").alias("hits")))
    return judged.groupBy("topic").agg(*(F.sum(c).alias(c) for c in ("words", "known", "hits"))).withColumn("accuracy", F.col("hits") / F.col("words"))


def file_pairs(docs: DataFrame) -> DataFrame:
    """(path, topic, context, word, own, in_context): how often each word follows each context in each file.

    ``in_context`` is how often the context occurs in the file. It stands on the first
    of the context's rows, so these rows list each context of a file once.

    Texts are several times smaller than the list of their word pairs, so the texts are
    dealt out by file, and each file is counted where it is read.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))   # not merged by size: texts grow when cut into pairs
    files = docs.select(F.struct("path", "topic").alias("file"), "text").repartition(parts, "file")
    pairs = T.context_pairs(T.tokenize_sentences(files, "file"), CONTEXT, keep=("file",))
    counts = pairs.groupBy("file", "context", "word").agg(F.count(F.lit(1)).alias("own"))
    context = Window.partitionBy("file", "context")
    first = F.row_number().over(context.orderBy("word")) == 1
    return counts.withColumn("in_context", F.when(first, F.sum("own").over(context))).select(
        "file.path", "file.topic", "context", "word", "own", "in_context")


def guess_topics(docs: DataFrame) -> DataFrame:
    """(path, topic, guess, fit): the topic whose next-word model, learned from all other files, fits each file best.

    ``docs`` has ``path``, ``topic`` and ``text``.  The fit is the mean log probability of the file's
    words; every count is raised by one, so unseen words have a probability too.  Of equal
    fits the first topic in ascending order wins.  Files without words give no row.

    With V distinct words, a word has probability 1 / V wherever its context is unknown.  So
    a file's fit is -ln V plus corrections for the contexts and pairs that the topic has as
    well, which joins find; a file's own counts are subtracted from its topic's.
    A topic that shares no context with the file fits by -ln V, and only the first such topic can win.
    """
    spark, root = docs.sparkSession, new_path(docs.sparkSession, "topic_fits")
    file_pairs(docs).write.parquet(f"{root}/own")
    own = spark.read.parquet(f"{root}/own")
    contexts = own.where("in_context is not null").select("path", "topic", "context", F.col("in_context").alias("own"))
    vocabulary = own.select("word").distinct().count()
    topics = number_rows(docs.select(F.col("topic").alias("guess")).distinct(), F.asc("guess"), name="place")

    def shared(mine: DataFrame, keys: list[str], correction: Callable[[Column], Column]) -> DataFrame:
        """Corrections from what a file and a topic have in common, ``n`` times in the topic's other files."""
        theirs = mine.groupBy(F.col("topic").alias("guess"), *keys).agg(F.sum("own").alias("total"))
        n = F.col("total") - F.when(F.col("guess") == F.col("topic"), F.col("own")).otherwise(0)
        return mine.join(theirs, keys).groupBy("path", "guess").agg(F.sum(F.col("own") * correction(n)).alias("part"))

    parts = shared(own, ["context", "word"], lambda n: F.log(n + 1)).unionByName(
        shared(contexts, ["context"], lambda n: -F.log(n / vocabulary + 1)))
    words = own.groupBy("path", "topic").agg(F.sum("own").alias("words"))
    unknown = F.lit(-math.log(max(vocabulary, 1)))
    parts.groupBy("path", "guess").agg(F.sum("part").alias("part")).join(words, "path").join(topics, "guess").select(
        "path", "topic", "guess", "place", (F.col("part") / F.col("words") + unknown).alias("fit")).write.parquet(f"{root}/fits")
    fits = spark.read.parquet(f"{root}/fits")
    others = free_ranks(fits, ["path", "topic"], 1, "place").join(topics, "place").select("path", "topic", "guess", unknown.alias("fit"))
    judged = fits.drop("place").unionByName(others).withColumn("best", F.max("fit").over(Window.partitionBy("path")))
    return judged.where(F.col("fit") >= F.col("best") - EQUAL_FIT).groupBy("path", "topic").agg(
        F.min(F.struct("guess", "fit")).alias("first")).select("path", "topic", "first.guess", "first.fit")
