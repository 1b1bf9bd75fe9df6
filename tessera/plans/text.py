"""Next-word jobs over the ``corpus_files(path, text)`` table of a dataset folder.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame; the
``*_SQL`` constants state the same results in plain SQL over a view named
``corpus_files`` and are used to cross-check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import tables
from tessera.operators import prediction as P
from tessera.operators import text as T
from tessera.sources.corpus import write_text_lines


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "corpus_files").select("path", "text")


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    return T.normalize_text(_corpus(spark, folder))


def tokenize_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return T.tokenize_sentences(_corpus(spark, folder))


def context_pairs(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    return T.context_pairs(T.tokenize_sentences(_corpus(spark, folder)), k)


def ngram_counts(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    return T.ngram_counts(context_pairs(spark, folder, k))


def next_word_probabilities(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    return T.next_word_probabilities(ngram_counts(spark, folder, k))


def top_next_words(spark: SparkSession, folder: str, n: int = 3, k: int = 2) -> DataFrame:
    return T.top_next_words(_corpus(spark, folder), n=n, k=k)


def format_predictions(spark: SparkSession, folder: str, n: int = 3, k: int = 2) -> DataFrame:
    return T.format_predictions(top_next_words(spark, folder, n, k))


def complete_unfinished_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """The unfinished last sentence of each file, continued with the likeliest words."""
    return P.complete_unfinished(_corpus(spark, folder))


def next_word_accuracy_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """How often the next word is among the model's three predictions, per topic that it has not learned from."""
    docs = _corpus(spark, folder)
    return P.accuracy_by_topic(docs.select(P.topic_of(docs["path"]).alias("topic"), "text"))


def guess_file_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The topic whose next-word model, learned from all other files, fits each file best."""
    docs = _corpus(spark, folder)
    return P.guess_topics(docs.select("path", P.topic_of(docs["path"]).alias("topic"), "text"))


def corpus_next_word_job(spark: SparkSession, input_path: str, output_path: str,
                         n: int = 3, k: int = 2, glob: str | None = None) -> DataFrame:
    """Whole job: read every file under ``input_path``, build the model, write lines.

    The model rows (``context, word, probability, rank``) are checkpointed once,
    so writing the text lines and returning the rows do not recompute it.
    Returns the model rows read back from the written checkpoint.
    """
    from tessera.session import cut_lineage
    from tessera.sources.corpus import read_corpus

    docs = read_corpus(spark, input_path, glob=glob)
    top = cut_lineage(T.top_next_words(docs, n=n, k=k))
    write_text_lines(T.format_predictions(top), output_path)
    return top


# Cross-check SQL over a view corpus_files(path, text), k = 2 and n = 3.
_SENTENCES_SQL = r"""
WITH norm AS (
  SELECT path, regexp_replace(lower(replace(text, chr(10), ' ')), '[^a-z0-9 .]', '', 'g') AS t
  FROM corpus_files
), pieces AS (
  SELECT path, string_split(t, '.') AS parts FROM norm
), numbered AS (
  SELECT path, len(parts) AS n_parts,
         unnest(parts) AS piece, unnest(generate_series(1, len(parts))) AS sentence_no
  FROM pieces
), sentences AS (
  SELECT path, sentence_no, n_parts,
         list_filter(string_split(piece, ' '), lambda x: x <> '')
           || CASE WHEN sentence_no < n_parts THEN ['$'] ELSE [] END AS tokens
  FROM numbered
)
"""

_PAIRS_SQL = _SENTENCES_SQL + r"""
, positions AS (
  SELECT tokens, unnest(generate_series(2, len(tokens))) AS i FROM sentences WHERE len(tokens) > 1
), pairs AS (
  SELECT array_to_string(tokens[greatest(1, i - 2):i - 1], ', ') AS context, tokens[i] AS word
  FROM positions
), counts AS (
  SELECT context, word, count(*) AS pair_count,
         sum(count(*)) OVER (PARTITION BY context) AS context_count
  FROM pairs GROUP BY context, word
)
"""

NORMALIZED_TEXT_SQL = r"""
SELECT path, regexp_replace(lower(replace(text, chr(10), ' ')), '[^a-z0-9 .]', '', 'g') AS text
FROM corpus_files
"""

SENTENCES_SQL = _SENTENCES_SQL + "SELECT path, sentence_no, tokens FROM sentences WHERE len(tokens) > 0"

CONTEXT_PAIRS_SQL = _PAIRS_SQL + "SELECT context, word FROM pairs"

NGRAM_COUNTS_SQL = _PAIRS_SQL + (
    "SELECT context, word, pair_count, CAST(context_count AS BIGINT) AS context_count FROM counts"
)

NEXT_WORD_PROBABILITIES_SQL = _PAIRS_SQL + (
    "SELECT context, word, pair_count / context_count AS probability FROM counts"
)

TOP_NEXT_WORDS_SQL = _PAIRS_SQL + r"""
, ranked AS (
  SELECT context, word, pair_count / context_count AS probability,
         row_number() OVER (PARTITION BY context ORDER BY pair_count DESC, word) AS rank
  FROM counts
)
SELECT context, word, probability, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 3
"""

FORMAT_PREDICTIONS_SQL = (
    "SELECT context || ': ' || word || ' ' || CAST(probability AS VARCHAR) AS value FROM ("
    + TOP_NEXT_WORDS_SQL + ")"
)

NEXT_WORD_ACCURACY_BY_TOPIC_SQL = _SENTENCES_SQL + r"""
, positions AS (
  SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS topic, tokens, unnest(generate_series(2, len(tokens))) AS i
  FROM sentences WHERE len(tokens) > 1
), own AS (
  SELECT topic, array_to_string(tokens[greatest(1, i - 2):i - 1], ', ') AS context, tokens[i] AS word, count(*) AS n
  FROM positions GROUP BY ALL
), topics AS (SELECT DISTINCT topic FROM own), others AS (
  SELECT t.topic, o.context, o.word, sum(o.n) AS n FROM topics t JOIN own o ON o.topic <> t.topic GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, context ORDER BY n DESC, word) AS place FROM others
)
SELECT topic, CAST(sum(n) AS BIGINT) AS words,
  CAST(sum(CASE WHEN (topic, context) IN (SELECT (topic, context) FROM others) THEN n ELSE 0 END) AS BIGINT) AS known,
  CAST(sum(CASE WHEN (topic, context, word) IN (SELECT (topic, context, word) FROM ranked WHERE place <= 3) THEN n ELSE 0 END) AS BIGINT) AS hits,
  hits / words AS accuracy
FROM own GROUP BY topic
"""

COMPLETE_UNFINISHED_SENTENCES_SQL = _PAIRS_SQL + r"""
, best AS (
  SELECT context, word FROM (
    SELECT context, word, row_number() OVER (PARTITION BY context ORDER BY pair_count DESC, word) AS place FROM counts)
  WHERE place = 1
), fragments AS (
  SELECT path, tokens AS given FROM sentences WHERE sentence_no = n_parts AND len(tokens) > 0
), walk AS (
  WITH RECURSIVE steps AS (
    SELECT path, given, given AS tokens, []::VARCHAR[] AS served, array_to_string(given[-2:], ', ') AS context,
           NULL::VARCHAR AS ended FROM fragments
    UNION ALL
    SELECT path, given, CASE WHEN why IS NULL THEN list_append(tokens, next) ELSE tokens END, list_append(served, s.context),
           CASE WHEN why IS NULL THEN array_to_string(list_append(tokens, next)[-2:], ', ') END, why
    FROM (
      SELECT s.*, b.word AS next, CASE WHEN list_contains(s.served, s.context) THEN 'loop' WHEN b.word IS NULL THEN 'unknown_context'
                                       WHEN b.word = '$' THEN 'sentence_end' END AS why
      FROM steps s LEFT JOIN best b ON b.context = s.context WHERE s.ended IS NULL) s
  ) SELECT * FROM steps
)
SELECT path, array_to_string(given, ' ') AS fragment, array_to_string(tokens[len(given) + 1:], ' ') AS completion, ended
FROM walk WHERE ended IS NOT NULL
"""

GUESS_FILE_TOPICS_SQL = _SENTENCES_SQL + r"""
, positions AS (SELECT path, tokens, unnest(generate_series(2, len(tokens))) AS i FROM sentences WHERE len(tokens) > 1),
own AS (
  SELECT path, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS topic,
    array_to_string(tokens[greatest(1, i - 2):i - 1], ', ') AS context, tokens[i] AS word, count(*) AS n
  FROM positions GROUP BY ALL
), size AS (SELECT count(DISTINCT word) AS v FROM own),
topics AS (SELECT DISTINCT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS guess FROM corpus_files),
pairs AS (SELECT topic, context, word, sum(n) AS n FROM own GROUP BY ALL),
contexts AS (SELECT topic, context, sum(n) AS n FROM own GROUP BY ALL),
own_contexts AS (SELECT path, context, sum(n) AS n FROM own GROUP BY ALL),
fits AS (
  SELECT o.path, o.topic, t.guess, sum(o.n * ln(
    (coalesce(p.n, 0) - CASE WHEN t.guess = o.topic THEN o.n ELSE 0 END + 1)
    / (coalesce(c.n, 0) - CASE WHEN t.guess = o.topic THEN oc.n ELSE 0 END + v))) / sum(o.n) AS fit
  FROM own o JOIN own_contexts oc ON oc.path = o.path AND oc.context = o.context CROSS JOIN topics t CROSS JOIN size
  LEFT JOIN pairs p ON p.topic = t.guess AND p.context = o.context AND p.word = o.word
  LEFT JOIN contexts c ON c.topic = t.guess AND c.context = o.context
  GROUP BY o.path, o.topic, t.guess
), best AS (SELECT *, max(fit) OVER (PARTITION BY path) AS best FROM fits)
SELECT path, topic, guess, fit FROM best WHERE fit >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY path ORDER BY guess) = 1
"""
