"""Secrets, token files and benchmark leaks in awkward texts, against direct searches."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np

from tessera.llm import credentials, decontamination, token_files
from tessera.session import new_path

KINDS = [("assign", re.compile(credentials.ASSIGNMENT), 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]


def _base(text):
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, group, least) in enumerate(KINDS)
             for m in pattern.finditer(text or "") if len(m.group(group)) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _documents(spark, texts):
    """The texts as a table of documents, with further columns that clash with names the operators use."""
    rows = [(i, t, "x", "x", 1) for i, t in texts]
    path = new_path(spark, "awkward")
    spark.createDataFrame(rows, "doc_id long, text string, secrets string, row string, item long").write.parquet(f"{path}/documents.parquet")
    return path


def test_secrets_equal_a_direct_search(spark):
    rng = random.Random(4)
    # made-up credentials and near misses
    parts = ['password="hunter22x"', "token: abc", "API_KEY = Zx81-Qw_9", "AKIA" + "A1B2" * 4, "AKIASHORT", "0123456789abcdef" * 2, "deadbeef", "ünï 😀",
             "secret=" + "0f" * 20, "words", "\n", "Passwd:'a.b.c.d'", "tokentoken=tokentoken", "=", "q7Gh2Lp9Xc4Vb8Nm1Zr5Tk3"]
    texts = [(i, rng.choice([" ", "", "\t"]).join(rng.choices(parts, k=rng.randrange(1, 30)))) for i in range(300)]
    texts += [(900, None), (901, ""), (902, "token=abcdef " * 600), (903, "a/" + "b/2/" * 100_000)]
    got = {r.doc_id: r for r in credentials.secret_spans(spark, _documents(spark, texts)).collect()}
    for i, text in texts:
        want = _base(text)
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(k == kind for k, _, _ in want) for kind in ("assign", "access", "hex")]
        assert got[i].base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()
        assert {f"{k}:{a}:{b}" for k, a, b in want} <= set(got[i].spans.split(",")) | {""}


def test_time_for_secrets_grows_with_the_text(spark):
    took = []
    for n in (2_000, 40_000):
        docs = spark.createDataFrame([(1, "token=abcdef1 q7Gh2Lp9Xc4Vb8Nm1Zr5Tk3 " * n)], "doc_id long, text string")
        credentials.find_secrets(docs).selectExpr("size(secrets)").collect()
        start = time.monotonic()
        assert credentials.find_secrets(docs).selectExpr("size(secrets)").first()[0] == 2 * n
        took.append(time.monotonic() - start)
    assert took[1] < 60 * took[0] + 5


def test_entropy_finds_keys_and_leaves_paths(spark):
    texts = [(1, "see /docs/en/tutorials/getting/started/page2 now"), (2, "made up: q7Gh2Lp9Xc4Vb8Nm1Zr5Tk3")]
    got = {r.doc_id: r.spans for r in credentials.secret_spans(spark, _documents(spark, texts)).collect()}
    assert got == {1: "", 2: "entropy_text:9:32"}


def test_token_files_cut_at_added_tokens_as_the_tokenizer_does(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    texts = [(1, "a <|endoftext|> b"), (2, "<|endoftext|><|endoftext|>"), (3, "plain text"), (5, None), (7, "half <|endof text|>"), (8, "x" * 100_000 + " <|endoftext|>")]
    for i, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    folder = _documents(spark, texts)
    assert sorted(tuple(r) for r in token_files.token_digest(spark, folder, path).collect()) == want
    docs = spark.createDataFrame([(None, "b"), (4, "a"), (None, "b")], "doc_id long, text string")
    out = new_path(spark, "token_test")
    token_files.write_token_files(docs, out, path)
    assert [r.doc_id for r in token_files.read_token_files(spark, out).orderBy("start").collect()] == [None, None, 4]
    out = new_path(spark, "token_test")
    token_files.write_token_files(docs.limit(0), out, path)
    assert token_files.read_token_files(spark, out).count() == 0


def _leaks(texts, items):
    words = lambda t: [w for w in re.split(r"[\x20\x09-\x0D]+", (t or "").lower()) if w]
    windows = lambda w, k: {tuple(w[i:i + k]) for i in range(len(w) - k + 1)}
    found = []
    for item_id, text in items:
        item = words(text)
        k = min(5, len(item))
        for doc_id, other in texts:
            own = words(other)
            if k > 1 and len(windows(item, k) & windows(own, k)) >= 0.75 * len(windows(item, k)) or k == 1 and own == item:
                found.append((doc_id, item_id))
    return sorted(found, key=repr)


def test_leaks_equal_comparing_every_item_with_every_document(spark):
    rng = random.Random(12)
    fresh = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [(i, " ".join(fresh(rng.choice([1, 2, 3, 4, 5, 6, 12, 40])))) for i in range(60)]
    items += [(None, "an item without any id at all"), (61, None), (62, ""), (1, "a second item with the same id as another"), (63, "Two Words")]
    texts = []
    for i in range(150):
        words = fresh(rng.choice([3, 50, 400]))
        item = (rng.choice(items)[1] or "").split()
        for _ in range(rng.randrange(3)):
            if len(item) > 6:
                item[rng.randrange(len(item))] = "changed"
        at = rng.randrange(len(words))
        texts.append((i, " ".join(words[:at] + item + words[at:])))
    texts += [(200, None), (201, ""), (None, "text with an item without any ID at all inside"), (202, "here are two\n words"), (203, items[0][1]), (204, items[3][1])]
    columns = "doc_id long, text string, row string, item long, hash long"
    docs = spark.createDataFrame([(i, t, "r", 1, 2) for i, t in texts], columns)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_leaks(docs, table).collect()
    assert sorted(((r.doc_id, r.item_id) for r in got), key=repr) == _leaks(texts, items)
    leaked = {i for i, _ in _leaks(texts, items)}
    kept = decontamination.remove_leaks(docs, table)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, _ in texts if i not in leaked)
    assert decontamination.remove_leaks(docs.limit(0), table).count() == 0
    assert decontamination.remove_leaks(docs, table.limit(0)).count() == len(texts)
