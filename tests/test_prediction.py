"""Completing sentences and testing the next-word model, against plain walks and separate training."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from helpers import bag, plan_text
from tessera.operators.prediction import accuracy_by_topic, complete_unfinished, file_pairs, guess_topics, topic_pairs


def _sentences(text):
    parts = re.sub("[^a-z0-9 .]", "", text.replace("\n", " ").lower()).split(".")
    return [[w for w in part.split(" ") if w] + ["$"] * (i < len(parts) - 1) for i, part in enumerate(parts)]


def _counts(texts):
    counts = defaultdict(Counter)
    for text in texts:
        for tokens in _sentences(text):
            for i in range(1, len(tokens)):
                counts[tuple(tokens[max(0, i - 2):i])][tokens[i]] += 1
    return counts


def _best(words, n=1):
    return sorted(words, key=lambda w: (-words[w], w))[:n]


def _walk(counts, fragment):
    tokens, served = list(fragment), set()
    while True:
        context = tuple(tokens[-2:])
        if context in served:
            return tokens[len(fragment):], "loop"
        served.add(context)
        if context not in counts:
            return tokens[len(fragment):], "unknown_context"
        word = _best(counts[context])[0]
        if word == "$":
            return tokens[len(fragment):], "sentence_end"
        tokens.append(word)


def test_completions_equal_a_plain_walk(spark):
    rng = random.Random(8)
    circle = [f"c{i}" for i in range(21)]                  # a loop longer than one jump
    texts = {"long_end": " ".join(f"e{i}" for i in range(30)) + ". e0 e1", "one_word": "x y z. x", "unknown": "never seen", "none": "all done.",
             "empty": "", "circle": " ".join(circle + circle[:2]) + ". c3 c4", "enters_circle": "in the c5 c6. in the c5 c6. so in the",
             "dots": "e0 e1. . . e0", "Ünï\n": "E0 e1\ne2"}
    texts |= {f"r{i}": " ".join(rng.choice(["a", "b", "c", "d."]) for _ in range(40)) for i in range(20)}
    counts, want = _counts(texts.values()), []
    for path, text in texts.items():
        fragment = _sentences(text)[-1]
        if fragment:
            words, ended = _walk(counts, fragment)
            want.append((path, " ".join(fragment), " ".join(words), ended))
    got = complete_unfinished(spark.createDataFrame(list(texts.items()), "path string, text string")).collect()
    assert bag(got) == bag(want)
    assert {r.ended for r in got} == {"sentence_end", "unknown_context", "loop"}


def test_leaving_a_topic_out_equals_training_without_it(spark):
    rng = random.Random(9)
    docs = [(topic, " ".join(rng.choices(words, range(1, len(words) + 1), k=60))) for topic, words in
            {"sea": ["a", "b", "c", "ship", "d."], "land": ["a", "b", "c", "field", "e."], "": ["a", "c", "x", "y."], "other": ["q", "r."]}.items() for _ in range(4)]
    want = []
    for topic in {t for t, _ in docs}:
        own, others = _counts(t for k, t in docs if k == topic), _counts(t for k, t in docs if k != topic)
        pairs = [(c, w, n) for c, words in own.items() for w, n in words.items()]
        words = sum(n for _, _, n in pairs)
        hits = sum(n for c, w, n in pairs if c in others and w in _best(others[c], 3))
        want.append((topic, words, sum(n for c, _, n in pairs if c in others), hits, hits / words))
    got = accuracy_by_topic(spark.createDataFrame(docs + [("silent", ""), ("silent", "one")], "topic string, text string"))
    assert bag(got.collect()) == bag(want)


def test_counts_of_all_topics_are_shuffled_by_context_once(spark):
    docs = spark.createDataFrame([("sea", "a b. a b. a c"), ("land", "a c. a d"), (None, "a b"), ("own", "x y"), ("sea", None)], "topic string, text string")
    got = topic_pairs(docs)
    assert len(re.findall(r"\bExchange ", plan_text(got))) == 2      # to count the pairs, and by context
    rows = got.where("context = 'a' or context = 'x'").select("topic", "context", "word", "own", "others", "total", "rank", "last", "known", "shared")
    assert bag(rows.collect()) == bag([
        ("sea", "a", "b", 2, 1, 3, 1, 3, True, True), (None, "a", "b", 1, 2, 3, 1, 3, True, True), ("sea", "a", "c", 1, 1, 2, 2, 3, True, True),
        ("land", "a", "c", 1, 1, 2, 2, 3, True, True), ("land", "a", "d", 1, 0, 1, 3, 3, True, True), ("own", "x", "y", 1, 0, 1, 1, 1, False, False)])
    assert got.where("first").count() == got.select("context", "word").distinct().count()


def test_accuracy_with_missing_topics_and_texts(spark):
    docs = [("sea", "a b. a b. a c"), ("land", "a c. a d"), (None, "a b"), ("own", "x y"), ("sea", None), ("silent", None), (None, "a b")]
    got = accuracy_by_topic(spark.createDataFrame(docs, "topic string, text string"), n=1)
    assert bag(got.collect()) == bag([("sea", 5, 3, 2, 0.4), ("land", 3, 2, 0, 0.0), (None, 2, 2, 2, 1.0), ("own", 1, 0, 0, 0.0)])


def test_guessed_topics_equal_training_each_model(spark):
    rng = random.Random(10)
    words = {"sea": ["a", "b", "ship", "d."], "land": ["a", "b", "field", "e."], "": ["x", "y."]}
    files = {f"{topic}/{i}" if topic else f"{i}": (topic, " ".join(rng.choices(own, k=30))) for topic, own in words.items() for i in range(4)}
    files |= {"sea/copy": files["sea/0"], "land/astray": ("land", files["sea/1"][1]), "own/alone": ("own", "only here. only here."), "z/alien": ("z", "q r. q r."),
              "sea/silent": ("sea", "one"), "b/empty": ("b", "")}
    size = len({w for words in _counts(t for _, t in files.values()).values() for w in words})
    want = {}
    for path, (topic, text) in files.items():
        pairs = [(c, w, n) for c, own in _counts([text]).items() for w, n in own.items()]
        fits = {}
        for guess in {t for t, _ in files.values()}:
            model = _counts(t for p, (k, t) in files.items() if k == guess and p != path)
            fits[guess] = sum(n * math.log((model[c][w] + 1) / (sum(model[c].values()) + size)) for c, w, n in pairs) / max(sum(n for *_, n in pairs), 1)
        if pairs:
            guess = min(g for g, fit in fits.items() if fit >= max(fits.values()) - 1e-9)
            want[path] = topic, guess, round(fits[guess], 9)
    got = guess_topics(spark.createDataFrame([(p, *f) for p, f in files.items()], "path string, topic string, text string"))
    assert {r.path: (r.topic, r.guess, round(r.fit, 9)) for r in got.collect()} == want


def test_a_file_is_counted_where_it_is_read(spark):
    docs = spark.createDataFrame([("sea/a", "sea", "a b. a c. a b"), ("sea/a", "sea", "a b"), ("land/b", "land", "a b"), (None, None, "a b"), ("sea/n", "sea", None)],
                                 "path string, topic string, text string")
    got = file_pairs(docs)
    assert len(re.findall(r"\bExchange ", plan_text(got))) == 1      # of the texts, not of their word pairs
    rows = [tuple(r) for r in got.collect()]
    assert bag(r for r in rows if r[0] == "sea/a") == bag([
        ("sea/a", "sea", "a", "b", 3, 4), ("sea/a", "sea", "a", "c", 1, None), ("sea/a", "sea", "a, b", "$", 1, 1), ("sea/a", "sea", "a, c", "$", 1, 1)])
    assert bag(r for r in rows if r[0] != "sea/a") == bag([("land/b", "land", "a", "b", 1, 1), (None, None, "a", "b", 1, 1)])


def test_guesses_with_repeated_paths_and_missing_texts(spark):
    schema = "path string, topic string, text string"
    files = [("sea/a", "sea", "the ship sails. a ship sinks."), ("sea/b", "sea", "the ship sinks."), ("land/c", "land", "the field is dry. a ship sails."),
             ("land/d", "land", "the field is wet.")]
    whole = guess_topics(spark.createDataFrame(files, schema)).collect()
    cut = [(p, t, s + ".") for p, t, text in files for s in text.split(".") if s]
    got = guess_topics(spark.createDataFrame(cut + [("sea/none", "sea", None), (None, "sea", "")], schema)).collect()
    assert len(whole) == 4 and bag(got) == bag(whole)
