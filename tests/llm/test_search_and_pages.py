"""Ranked search, hard negatives and page texts on small invented tables, against direct computations."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives, page_text, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _ranked(docs, queries, best=10):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for query, text in queries:
        scored = []
        for i, c in counts:
            m = 100 - 90 + (90 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m))
                        for t in set(_terms(text)) if c[t])
            if score > 0:
                scored.append((-score, i is None, i))
        rows += [(query, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    words = [f"{c}{n}" for c in "abcé" for n in range(60)]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, " ".join(rng.choices(words, weights, k=rng.choice((1, 5, 30, 30, 400))))) for i in range(300)]
    rows += [(i, "a0 b7 c9 same text") for i in range(300, 330)]      # ties
    return rows + [(400, None), (401, ""), (402, "?! --"), (403, "ÄB äb x_y A0"), (None, "b7 c9 without an id"), (404, "a1 " * 30_000)]


def test_ranked_search_equals_scoring_every_document(spark, docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_IN_BLOCK", 7)
    queries = [(i, docs[i * 9][1]) for i in range(25)] + [(90, None), (91, ""), (92, "unheard"), (93, "b7 C9 b7"), (94, "äb Äb"), (None, "c9")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(3)
    got = ranked_search.search(table, spark.createDataFrame(queries + queries[:1], "query_id long, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _ranked(docs, queries)


def test_block_maxima_drop_no_document():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lists, scores = [], np.zeros(700, np.int64)
        for _ in range(rng.integers(1, 9)):
            places = np.sort(rng.choice(700, rng.integers(1, 600), replace=False))
            impact = rng.integers(1, rng.choice([5, 900_000]), len(places))
            weight = int(rng.choice([0, 1, 50, 9000]))
            scores[places] += weight * impact
            starts = np.arange(0, len(places), ranked_search.BLOCK)
            lists.append((weight, int(impact.max()), np.maximum.reduceat(impact, starts).astype("<u4"),
                          (places << ranked_search.IMPACT_BITS | impact).astype("<u4")))
        order = np.lexsort((np.arange(700), -scores))[:10]
        places, found = ranked_search.best_documents(lists, 700)
        order = order[scores[order] > 0]
        assert places.tolist() == order.tolist() and found.tolist() == scores[order].tolist()


def test_search_in_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "query_id long, text string")
    assert ranked_search.search(none, some).count() == 0
    assert ranked_search.search(some.withColumnRenamed("query_id", "doc_id"), some.limit(0)).count() == 0


def test_scores_from_remainders_are_exact():
    rng = np.random.default_rng(2)
    for width, top in ((1, 3), (64, 256), (64, 2**20), (3000, 2**11)):
        a, b = (rng.integers(-top, top + 1, (9, width)) for _ in range(2))
        primes = hard_negatives.moduli(width, float(width * top**2))
        got = hard_negatives.exact_scores(hard_negatives.remainders(a, primes), hard_negatives.remainders(b, primes), primes)
        assert (got == a @ b.T).all()


def _mined(rows):
    usable = [(i, label, np.floor(256 * np.array(v, float)).astype(np.int64)) for i, label, v in rows
              if None not in (i, label, v) and None not in v and np.isfinite(v).all()]
    score = lambda a, b: int(a[:min(len(a), len(b))] @ b[:min(len(a), len(b))])
    found = []
    for anchor, label, v in usable:
        if anchor % 5:
            continue
        near = sorted((-score(v, w), i) for i, other, w in usable if other == label and i != anchor)[:5]
        for p, positive in near:
            others = sorted((-score(v, w), i) for i, other, w in usable if other != label and 50 * -p <= 100 * score(v, w) <= 95 * -p)
            found += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(others[:3], 1)]
    return sorted(found)


def test_hard_negatives_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_IN_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_BLOCK", 3)
    rng = np.random.default_rng(4)
    rows = [(i, int(min(i % 9, 3)), [float(x) for x in np.round(rng.normal(size=8) + 1, 1)]) for i in range(150)]
    rows += [(i, i % 2, [1.0] * 8) for i in range(200, 215)]      # ties
    rows += [(300, None, [1.0] * 8), (305, 1, None), (310, 1, [1.0, None]), (315, 1, [float("nan")] * 8), (320, 2, [2.0, 1.0]), (325, 9, []), (None, 1, [1.0] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<float>, extra string")
    got = hard_negatives.mine_negatives(table, F.col("id") % 5 == 0)
    assert sorted(tuple(r) for r in got.collect()) == _mined(rows)
    assert hard_negatives.mine_negatives(table.limit(0), F.col("id") % 5 == 0).count() == 0


def test_copies_of_anchors_are_not_collected(spark, capsys):
    rows = spark.range(100).selectExpr("id", "id % 3 label", "array(id * 1.0, 1.0) vector")
    hard_negatives.mine_negatives(rows, F.col("id") % 50 == 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _page(i, words, extra=""):
    """An invented page: a menu, an article with a line that all pages of the site share, and what surrounds it."""
    return (f'<html><body class="no-sidebar"><nav><a href="/{i}">{words[0]}</a></nav><article><h1>{words[1]}</h1><p>{words[2]} &amp; {words[3]}'
            f'<p>Read more in our archive.</p><div class="share">tell {words[4]}</div><p>{words[5]}<br>{words[6]}</p>{extra}</article>'
            f'<div id="userComments"><p>{words[7]}</p></div><footer>&copy; {words[8]}</footer></body></html>')


def test_shared_lines_of_a_site_are_template(spark):
    rows, want = [], {}
    for i in range(30):
        words = [f"w{i}x{j}" for j in range(9)]
        extra = "<p>same in two pages</p>" if i < 2 else "<ul>" + "<li>one" * (i % 4) + "</ul>"
        rows.append((i, f"https://www.example.org/{i}", _page(i, words, extra)))
        tail = ["same in two pages"] if i < 2 else ["one"] * (i % 4)
        want[i] = "\n\n".join([words[1], f"{words[2]} & {words[3]}", f"{words[5]} {words[6]}", *tail])
    copies = [(100 + i, f"https://copies.example.org/{i}", _page(0, ["same"] * 9)) for i in range(20)]
    want |= {i: "same\n\nsame & same\n\nRead more in our archive.\n\nsame same" for i, _, _ in copies}
    odd = [(200, None, None), (201, "not a url", ""), (202, "http://[", "only text"), (203, None, "<div>" * 5000 + "deep"),
           (204, None, '<p title="a > b">x<!-- never closed <p>y'), (205, None, "<p>1 < 2 &lt; 3</p><script>var a='<p>no</p>'"), (200, None, None)]
    want |= {200: "", 201: "", 202: "only text", 203: "deep", 204: "x", 205: "1 < 2 < 3"}
    table = spark.createDataFrame([(*r, "t", "h") for r in rows + copies + odd], "page_id long, url string, html string, text string, host string")
    got = page_text.extract_text(table).collect()
    assert len(got) == len(rows + copies + odd)
    assert {r.page_id: r.text for r in got} == want
    assert page_text.extract_text(table.limit(0)).count() == 0


def test_tree_matching_finds_the_largest_ordered_match():
    rng = random.Random(6)

    def html(depth):
        return "".join(f"<{t}>{html(depth - 1) if depth else ''}</{t}>" for t in rng.choices(("div", "ul", "section"), k=rng.randrange(4)))

    def largest(a, b):
        best = defaultdict(int)
        for i, x in enumerate(a.children, 1):
            for j, y in enumerate(b.children, 1):
                best[i, j] = max(best[i - 1, j], best[i, j - 1], best[i - 1, j - 1] + (largest(x, y) if x.tag == y.tag else 0))
        return 1 + best[len(a.children), len(b.children)]

    for _ in range(100):
        a, b = page_text.parse(html(3)), page_text.parse(html(3))
        assert page_text.match(a[0], b[0], {}) == largest(a[0], b[0])


def test_long_lists_of_blocks_are_matched_like_short_ones():
    rng = random.Random(7)
    items = [f"<li>{i}{'<p>more' * rng.randrange(3)}" for i in range(400)]
    fewer = [x for i, x in enumerate(items) if i % 7]
    pattern, page = page_text.parse("<ul>" + "".join(items)), page_text.parse("<ul>" + "".join(fewer))
    assert page_text.match(pattern[0], page[0], {}) == page[0].size
    assert page_text.match(page[0], pattern[0], {}) == page[0].size
