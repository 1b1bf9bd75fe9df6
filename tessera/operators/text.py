"""Next-word model over a text corpus.

The model predicts a word from the (up to) ``k`` tokens before it:

1. ``normalize_text``: line feeds become spaces, text is lower-cased, and every
   character other than ``a-z``, ``0-9``, space and ``.`` is deleted (so tabs,
   carriage returns, accents, ``$``, ``-`` and ``,`` vanish and join their
   neighbours).
2. ``tokenize_sentences``: each full stop ends a sentence and adds the end
   token ``$``; the text after the last full stop gets none.  Tokens are runs
   of non-spaces; sentences without tokens are dropped; sentences never span
   files.
3. ``context_pairs``: every token after the first of its sentence is a word,
   and its context is the (at most) ``k`` tokens before it, joined by ``", "``.
   Each position gives exactly one context, the longest available.
4. ``ngram_counts``: occurrences of each (context, word) and of each context.
5. ``next_word_probabilities``: pair count / context count, unsmoothed.
6. ``top_next_words``: the ``n`` likeliest words per context, ties broken by
   the word (code-point order).
7. ``format_predictions``: lines ``context: word probability``.

Everything up to the ranked model is built from Spark's own string and array
functions; only the final text of a probability uses an Arrow-batched Python
helper.  Scale notes: a file is one record, each sentence expands to
its pairs from zipped, shifted token arrays so the work stays linear in the
sentence length, pair counts are pre-aggregated (map-side
partial aggregation) before any shuffle, and the top-n filter runs as a
partial ``WindowGroupLimit`` in each task before the shuffle by context, so a
hot context sends at most ``n`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.render import shortest_double_text

END_TOKEN = "$"
CONTEXT_SEPARATOR = ", "


def _check_positive(**values: int) -> None:
    for name, value in values.items():
        if not isinstance(value, int) or value < 1:
            raise ValueError(f"{name} must be an integer >= 1, got {value!r}")


def normalize_text(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace line feeds by spaces, lower-case, and keep only ``[a-z0-9 .]``.

    All other columns pass through unchanged.
    """
    cleaned = F.regexp_replace(
        F.lower(F.regexp_replace(F.col(text_col), "\n", " ")), "[^a-z0-9 .]", ""
    )
    return docs.withColumn(text_col, cleaned)


def tokenize_sentences(docs: DataFrame, id_col: str = "path", text_col: str = "text",
                       normalized: bool = False) -> DataFrame:
    """One row per sentence: ``id_col, sentence_no, tokens``.

    An end token is put before every full stop, and the text is then cut at
    the full stops, so each piece but the last ends with ``$``.
    ``sentence_no`` is the 1-based position of the piece among all pieces of
    the file, counted before pieces without tokens are dropped.  The pieces
    are cut once per file, before the explode, so the cost stays linear in
    the length of a file.
    """
    if not normalized:
        docs = normalize_text(docs, text_col)
    marked = F.replace(F.col(text_col), F.lit("."), F.lit(" " + END_TOKEN + "."))
    pieces = docs.select(F.col(id_col), F.split(marked, r"\.", -1).alias("pieces"))
    # the outer form keeps the optimiser from re-deriving the pieces in a filter
    exploded = pieces.select(F.col(id_col), F.posexplode_outer("pieces").alias("pos", "piece"))
    tokens = F.array_remove(F.split(F.col("piece"), " ", -1), "")
    return (
        exploded.select(F.col(id_col), (F.col("pos") + 1).cast("int").alias("sentence_no"),
                        tokens.alias("tokens"))
        .where(F.size("tokens") > 0)
    )


def context_pairs(sentences: DataFrame, k: int = 2, tokens_col: str = "tokens", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every (context, word) occurrence, with the sentence's columns ``keep``; repeats are kept.

    For the token at 1-based position ``i >= 2`` the context is tokens
    ``max(1, i-k) .. i-1`` joined by ``", "``.

    The sentence is laid out as ``k + 1`` aligned arrays of length ``L - 1``:
    the words (tokens 2..L) and, for each lag ``j`` in 1..k, the token ``j``
    places earlier (NULL before the sentence start).  Zipping them and joining
    the lags with ``concat_ws`` (which skips NULLs) gives each position's
    longest available context.  The expansion is linear in the sentence
    length and uses no lambda functions, so identical sub-plans are
    recognised as such and their shuffles are reused.
    """
    _check_positive(k=k)
    tokens = F.col(tokens_col)
    n_words = F.size(tokens) - 1
    no_token = F.lit(None).cast("string")
    columns = [F.slice(tokens, 2, n_words).alias("word")]
    for lag in range(1, k + 1):
        earlier = F.concat(
            F.array_repeat(no_token, lag - 1),
            F.slice(tokens, 1, F.greatest(F.size(tokens) - lag, F.lit(0))),
        )
        columns.append(F.slice(earlier, 1, n_words).alias(f"lag{lag}"))
    lags = [F.col(f"z.lag{lag}") for lag in range(k, 0, -1)]
    return (
        sentences.where(F.size(tokens) > 1)
        .select(*keep, F.explode(F.arrays_zip(*columns)).alias("z"))
        .select(*keep, F.concat_ws(CONTEXT_SEPARATOR, *lags).alias("context"), F.col("z.word").alias("word"))
    )


def ngram_counts(pairs: DataFrame) -> DataFrame:
    """``context, word, pair_count, context_count`` per distinct (context, word)."""
    counted = pairs.groupBy("context", "word").agg(F.count(F.lit(1)).alias("pair_count"))
    totals = counted.groupBy("context").agg(F.sum("pair_count").alias("context_count"))
    return counted.join(totals, "context").select("context", "word", "pair_count", "context_count")


def next_word_probabilities(counts: DataFrame) -> DataFrame:
    """``context, word, probability`` with probability = pair_count / context_count."""
    return counts.select(
        "context", "word",
        (F.col("pair_count").cast("double") / F.col("context_count").cast("double")).alias("probability"),
    )


def top_next_words_from_pairs(pairs: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` likeliest words per context from raw (context, word) pairs.

    Within a context every probability shares the denominator, so ranking by
    pair count descending is ranking by probability descending; ties go to the
    smaller word.  The plan keeps the big shuffles small: pairs are counted
    with map-side partial aggregation; the ranking keeps at most ``n`` rows per
    context in each task before the shuffle by context (a partial
    ``WindowGroupLimit``); the context totals are a second partial aggregate
    of the same counted pairs; the two meet in a join on the context, which is
    how both are already partitioned.
    """
    _check_positive(n=n)
    counted = pairs.groupBy("context", "word").agg(F.count(F.lit(1)).alias("pair_count"))
    totals = counted.groupBy("context").agg(F.sum("pair_count").alias("context_count"))
    ranked = Window.partitionBy("context").orderBy(F.desc("pair_count"), F.asc("word"))
    top = counted.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= n)
    return top.join(totals, "context").select(
        "context", "word",
        (F.col("pair_count").cast("double") / F.col("context_count").cast("double")).alias("probability"),
        F.col("rank").cast("int").alias("rank"),
    )


def top_next_words(docs: DataFrame, n: int = 3, k: int = 2, id_col: str = "path",
                   text_col: str = "text") -> DataFrame:
    """Whole model over ``docs(id_col, text_col)``: ``context, word, probability, rank``."""
    _check_positive(n=n, k=k)
    sentences = tokenize_sentences(docs.select(id_col, text_col), id_col, text_col)
    return top_next_words_from_pairs(context_pairs(sentences, k), n)


def format_predictions(top: DataFrame) -> DataFrame:
    """``value`` lines ``context: word probability`` (shortest round-trip probability)."""
    return top.select(
        F.concat(F.col("context"), F.lit(": "), F.col("word"), F.lit(" "),
                 shortest_double_text(F.col("probability"))).alias("value")
    )
