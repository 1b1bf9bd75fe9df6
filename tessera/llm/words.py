"""Words and word windows of whole texts, hashed with numpy over Arrow batches.

A word is a maximal run of characters other than space and U+0009 to U+000D.
The bytes of many documents are handled at once: every word gets a 64-bit hash
from a prefix sum over its bytes, every window of ``k`` words one from the
hashes of its words.  Working memory follows the size of a slice of documents
(``SLICE_BYTES``, or one document if it is longer), not that of a partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 4 << 20
BLOCK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _CODE.copy()
_LOWER[ord("A"):ord("Z") + 1] = _CODE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15 | 3
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, base: int, length: int) -> np.ndarray:
    if len(_powers.get(kind, ())) < length:
        steps = np.full(max(length, BLOCK_BYTES * 2), base % 2**64, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:length]


@dataclass
class Words:
    """The words of a slice of documents, in order."""

    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # byte after each word
    doc: np.ndarray      # index of each word's document in the slice
    first: np.ndarray    # index of each document's first word, and the number of words at the end
    hashes: np.ndarray   # 64-bit hash of each word

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (index of the first word) and hashes of all windows of ``k`` words of one document."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero(self.doc[:n] == self.doc[k - 1:])
        total = np.zeros(n, np.uint64)
        for j in range(k):
            total = total * np.uint64(0xD6E8FEB86659FD93) + self.hashes[j:n + j]
        return at, mix(total[at])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts on end, and the bounds of each (a null text is empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; with ``lower``, hashes are those of the words with A-Z in lower case."""
    data, bounds = text_buffer(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    cut = np.zeros(len(data) + 2, bool)     # a word ends where its document ends
    cut[bounds + 1] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut[1:]))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut[1:]))
    first = np.searchsorted(starts, bounds)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(starts, ends, doc, first, hash_spans(data, starts, ends, lower))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of byte spans given in order, without overlaps."""
    hashes, i, code = np.empty(len(starts), np.uint64), 0, _LOWER if lower else _CODE
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK_BYTES, "right")))
        low, high = starts[i], ends[j - 1]
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(code[data[low:high]] * _power("up", _BASE, high - low), out=total[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = (total[b] - total[a]) * _power("down", pow(_BASE, -1, 2**64), high - low)[a]
        i = j
    return mix(hashes)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds up to ``limit`` bytes of text, or one document."""
    for batch in batches:
        texts = batch.column(column)
        if not len(texts):
            continue
        _, bounds = text_buffer(texts)
        i = 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j
