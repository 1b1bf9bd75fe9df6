"""Next-word model: worked example, edge cases, laws and the SQL cross-check."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from helpers import bag, plan_text, same_as_sql
from tessera.operators import text as T
from tessera.plans import text as P


def docs(spark, *texts):
    return spark.createDataFrame([(f"f{i}", t) for i, t in enumerate(texts)], "path string, text string")


def test_worked_example(spark):
    d = docs(spark, "A b c. A b d.\nA b c")
    counts = {(r.context, r.word): (r.pair_count, r.context_count)
              for r in T.ngram_counts(T.context_pairs(T.tokenize_sentences(d))).collect()}
    assert counts == {("a", "b"): (3, 3), ("a, b", "c"): (2, 3), ("a, b", "d"): (1, 3),
                      ("b, c", "$"): (1, 1), ("b, d", "$"): (1, 1)}
    top = {(r.context, r.word): (r.probability, r.rank) for r in T.top_next_words(d, n=2, k=2).collect()}
    assert top[("a, b", "c")] == (2 / 3, 1) and top[("a, b", "d")] == (1 / 3, 2)


def test_sentences_edge_cases(spark):
    d = docs(spark, "x..y 3.5 $a\tb well-known Ünïcode", "", "no stop at end")
    rows = {(r.path, r.sentence_no): r.tokens for r in T.tokenize_sentences(d).collect()}
    assert rows[("f0", 1)] == ["x", "$"]
    assert rows[("f0", 2)] == ["$"]
    assert rows[("f0", 3)] == ["y", "3", "$"]
    assert rows[("f0", 4)] == ["5", "ab", "wellknown", "ncode"]
    assert ("f1", 1) not in rows
    assert rows[("f2", 1)] == ["no", "stop", "at", "end"]


def test_normalize_keeps_only_allowed_characters(spark):
    d = docs(spark, "Tab\there, CR\r\nLF\n3.5$ Ça-va? ... done")
    (row,) = T.normalize_text(d).collect()
    assert row.text == "tabhere cr lf 3.5 ava ... done"
    assert set(row.text) <= set("abcdefghijklmnopqrstuvwxyz0123456789 .")


def test_contexts_use_longest_available_history(spark):
    d = docs(spark, "a b c d e")
    pairs = bag(T.context_pairs(T.tokenize_sentences(d), k=3).collect())
    assert pairs == bag([("a", "b"), ("a, b", "c"), ("a, b, c", "d"), ("b, c, d", "e")])


def test_ties_at_cut_go_to_smaller_word(spark):
    d = docs(spark, "q z. q y. q x. q w.")
    top = T.top_next_words(d, n=2, k=1).where("context = 'q'").orderBy("rank").collect()
    assert [r.word for r in top] == ["w", "x"]
    assert all(r.probability == 0.25 for r in top)


def test_probabilities_sum_to_one(spark, sf_small):
    sums = P.next_word_probabilities(spark, sf_small).groupBy("context").agg(F.sum("probability").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_k_and_n_must_be_positive(spark):
    with pytest.raises(ValueError):
        T.top_next_words(docs(spark, "a b"), n=0)
    with pytest.raises(ValueError):
        T.context_pairs(T.tokenize_sentences(docs(spark, "a b")), k=0)


def test_format_predictions_lines(spark):
    d = docs(spark, "A b c. A b d.\nA b c")
    lines = {r.value for r in T.format_predictions(T.top_next_words(d, n=3, k=2)).collect()}
    assert "a, b: c 0.6666666666666666" in lines and "a: b 1.0" in lines


def test_matches_sql(spark, sf_small):
    for fn, sql in [(P.top_next_words, P.TOP_NEXT_WORDS_SQL), (P.ngram_counts, P.NGRAM_COUNTS_SQL),
                    (P.tokenize_sentences, P.SENTENCES_SQL), (P.context_pairs, P.CONTEXT_PAIRS_SQL)]:
        ok, detail = same_as_sql(fn(spark, sf_small), sf_small, sql)
        assert ok, detail


def test_plan_has_no_python_and_no_cartesian(spark, sf_small):
    df = P.top_next_words(spark, sf_small)
    df.collect()
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _model_by_hand(texts, n, k):
    """The next-word model computed directly from its rules, one file at a time."""
    import re
    from collections import Counter

    pairs = Counter()
    for text in texts:
        clean = re.sub(r"[^a-z0-9 .]", "", text.replace("\n", " ").lower())
        pieces = clean.split(".")
        for i, piece in enumerate(pieces):
            tokens = piece.split() + (["$"] if i < len(pieces) - 1 else [])
            for pos in range(1, len(tokens)):
                pairs[(", ".join(tokens[max(0, pos - k):pos]), tokens[pos])] += 1
    totals = Counter()
    for (context, _), c in pairs.items():
        totals[context] += c
    out = {}
    by_context = {}
    for (context, word), c in pairs.items():
        by_context.setdefault(context, []).append((-c, word))
    for context, items in by_context.items():
        for rank, (neg, word) in enumerate(sorted(items)[:n], start=1):
            out[(context, word)] = (-neg / totals[context], rank)
    return out


def test_model_equals_direct_computation_on_random_texts(spark):
    rnd = random.Random(42)
    alphabet = ["ab", "cd", "ef", "a", "x1", "Zé", "g-h", "3", "5"]
    seps = [" ", " ", " ", ". ", ".", "\t", "\r\n", "\n", "  ", "...", " $", ", "]
    texts = []
    for _ in range(40):
        parts = [rnd.choice(alphabet) + rnd.choice(seps) for _ in range(rnd.randint(0, 60))]
        texts.append("".join(parts))
    for n, k in [(3, 2), (1, 1), (5, 3)]:
        got = {(r.context, r.word): (r.probability, r.rank) for r in T.top_next_words(docs(spark, *texts), n, k).collect()}
        want = _model_by_hand(texts, n, k)
        assert got.keys() == want.keys()
        for key, (p, rank) in want.items():
            assert got[key][1] == rank and got[key][0] == pytest.approx(p, rel=1e-12)


def test_command_line_job_writes_the_lines(spark, scratch):
    import os

    from tessera.__main__ import main
    from tessera.session import local_path

    folder = local_path(scratch)
    os.makedirs(os.path.join(folder, "in", "t"), exist_ok=True)
    with open(os.path.join(folder, "in", "t", "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("A b c. A b d.\nA b c")
    main(["next-words", "--n", "2", "--k", "2", "--input", f"{scratch}/in", "--output", f"{scratch}/out"])
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert lines == ["a, b: c 0.6666666666666666", "a, b: d 0.3333333333333333", "a: b 1.0",
                     "b, c: $ 1.0", "b, d: $ 1.0"]


def test_hot_context_with_a_third_of_all_pairs(spark):
    rnd = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(30):
        body = []
        for _ in range(200):
            if rnd.random() < 0.5:
                body.append("the " + rnd.choice(words))   # context 'the' carries a third of all pairs
            else:
                body.append(rnd.choice(words))
        texts.append(" ".join(body) + ".")
    got = {(r.context, r.word): (r.probability, r.rank) for r in T.top_next_words(docs(spark, *texts), 3, 1).collect()}
    want = _model_by_hand(texts, 3, 1)
    assert got.keys() == want.keys()
    assert all(got[k][1] == want[k][1] and got[k][0] == pytest.approx(want[k][0], rel=1e-12) for k in want)


def test_context_counts_need_no_window(spark, sf_small):
    assert "Window" not in plan_text(P.ngram_counts(spark, sf_small))
