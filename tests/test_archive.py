"""The archive of ratings: repeated messages, splits into triggers, restarts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from tessera.streaming import archive
from tessera.streaming.archive import read_archive


def _messages(n):
    """Invented messages of two partitions; few texts, so that many repeat after some minutes."""
    rng, at, rows = random.Random(6), dt.datetime(2023, 5, 1), []
    texts = [f"u{i}, m{i % 3},{r},{i + 1} May 2023" for i in range(5) for r in ("7.5", " 3 ", "99", "ten")] + ["u1,m1", "u1,m1,5,31 April 2023", "u1,m1,5,3 May 2023,more"]
    for i in range(n):
        at += dt.timedelta(seconds=rng.choice([1, 30, 60, 600, -20]))
        rows.append((i, rng.randrange(2), at, rng.choice(texts[:3] if rng.random() < 0.5 else texts)))
    return rows


def _archived(rows):
    last, kept = {}, []
    for offset, part, at, text in rows:
        before = last.get((part, text))
        last[part, text] = at
        if before is not None and abs(at - before) <= dt.timedelta(minutes=10):
            continue
        fields = text.split(",")
        if len(fields) > 3 and fields[2] != "ten" and "31 April" not in text:
            kept.append((offset, fields[0], fields[1], int(float(fields[2])), dt.datetime.strptime(fields[3], "%d %B %Y").date()))
    return kept


def test_nothing_archived_yet(spark, scratch):
    assert read_archive(spark, f"{scratch}/archive").count() == 0
