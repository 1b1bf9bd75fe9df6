"""Find credentials in whole texts: fixed patterns, then strings of high entropy.

All steps are Spark expressions.  A candidate string is scanned with a sliding
window over its characters; moving the window by one changes the counts of two
characters only, and the sum behind the Shannon entropy is updated from those two.
Each character class has its own limit, and known harmless forms are let through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tables import load

# Patterns, in order of rank; the length that the given group must reach.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT, 2, 6),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}

AT_ONCE = 256
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "0123456789abcdefABCDEFghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_=-"
# Character classes: the strings that belong to each, and the entropy in bits that some window must reach.
CLASSES = {
    "entropy_hex": ("^[0-9A-Fa-f]+$", 3.0),
    "entropy_text": ("^[A-Za-z0-9+/_=-]+$", 3.8),
}
# Never secrets: strings without a digit or without a letter, UUIDs, dates, joined words and paths
# (whose parts may end in a short number), examples.
ALLOWED = (
    "^[^0-9]*$", "^[^A-Za-z]*$",
    "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    "^[A-Za-z]*+(?:[-_/=+](?:[A-Za-z]++|[0-9]++))*+$",
    "^[A-Za-z]*+[0-9]{0,4}+(?:[-_/=+]++[A-Za-z]*+[0-9]{0,4}+)*+$",
    "(?i)example|sample|placeholder|xxxx",
)


def _pieces(text: Column, pattern: str, group: int) -> Column:
    """The text cut at the pattern's matches: (gap, whole, value) of each match, and the gap that is left."""
    whole, value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))


def _located(text: Column, pattern: str, group: int, least: int, rank: int, kind: str) -> Column:
    """Spans (start, rank, end, kind, value) of the pattern's matches whose group is long enough, in code points.

    Appending to a list copies it, so matches are handled in groups of ``AT_ONCE``; each
    group goes on from where the last one ended.
    """
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), piece["value"].alias("value"))
        long_enough = F.coalesce(F.length(piece["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(long_enough, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def all_groups(pieces: Column) -> Column:
        groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / AT_ONCE).cast("int")), lambda i: F.slice(pieces, i * AT_ONCE + 1, AT_ONCE))
        goes_on = lambda done: F.struct(F.element_at(done, -1)["at"].alias("at"), empty.alias("spans"))
        done = F.aggregate(groups, F.array(start), lambda done, group: F.array_append(done, F.aggregate(group, goes_on(done), step)))
        return F.flatten(F.transform(done, lambda x: x["spans"]))

    # the one-element array binds the pieces to a name, so that they are computed once
    return F.when(text.rlike(pattern), F.get(F.transform(F.array(_pieces(text, pattern, group)), all_groups), F.lit(0))).otherwise(empty)


def _without(text: Column, pattern: str, group: int, least: int) -> Column:
    """The text with spaces in place of the pattern's matches, so that all places stay the same."""
    blank = lambda p: F.when(F.length(p["value"]) >= least, F.repeat(F.lit(" "), F.length(p["whole"]))).otherwise(F.coalesce(p["whole"], F.lit("")))
    blanked = F.array_join(F.transform(_pieces(text, pattern, group), lambda p: F.concat(p["gap"], blank(p))), "")
    return F.when(text.rlike(pattern), blanked).otherwise(text)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits, of any ``window`` consecutive characters; 0 for shorter strings."""
    code = lambda i: F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1)))
    term = lambda n: n * F.log2(F.greatest(n, F.lit(1.0)))
    start = F.struct(F.array_repeat(F.lit(0.0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("most"))

    def move(done: Column, i: Column) -> Column:
        enter, leave = code(i), F.when(i > window, code(i - window)).otherwise(-1)
        more, less = F.get(done["counts"], enter), F.coalesce(F.get(done["counts"], leave), F.lit(1.0))
        total = done["total"] + F.when(enter == leave, 0.0).otherwise(term(more + 1) - term(more) + term(less - 1) - term(less))
        counts = F.transform(done["counts"], lambda n, c: n + (c == enter).cast("double") - (c == leave).cast("double"))
        entropy = F.when(i >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(done["most"], entropy).alias("most"))

    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, move, lambda done: done["most"])


def _suspicious(span: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | span["value"].rlike(pattern)
    limit = F.when(span["kind"] == "entropy_hex", CLASSES["entropy_hex"][1]).otherwise(CLASSES["entropy_text"][1])
    return F.when(allowed, False).otherwise(window_entropy(span["value"]) >= limit)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets``: spans (start, rank, end, kind, value) in order of start and rank.

    Pattern matches are leftmost and do not overlap within their kind; high-entropy
    strings are added from the text between them.  A null or empty text has no spans, and
    a text of any length is searched whole.  Repeated rows each get their spans.  A column of
    ``docs`` called ``secrets`` is replaced; other columns pass through.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = [_located(text, *rule, rank, kind) for rank, (kind, rule) in enumerate(PATTERNS.items())]
    rest = docs.withColumn("secrets", text)
    for rule in PATTERNS.values():
        rest = rest.withColumn("secrets", _without(F.col("secrets"), *rule))
    kind = lambda s: F.when(s["value"].rlike(CLASSES["entropy_hex"][0]), "entropy_hex").otherwise("entropy_text")
    candidates = F.transform(_located(F.col("secrets"), CANDIDATE, 0, WINDOW, len(PATTERNS), ""), lambda s: s.withField("kind", kind(s)))
    return rest.withColumn("secrets", F.array_sort(F.concat(*found, F.filter(candidates, _suspicious))))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of matches of each pattern, a digest of them, and all spans as text."""
    docs = find_secrets(load(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    base = F.filter("secrets", lambda s: s["rank"] < len(PATTERNS))
    return docs.select("doc_id", *counts, F.sha2(F.encode(joined(base), "UTF-8"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
