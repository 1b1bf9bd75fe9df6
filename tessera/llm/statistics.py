"""Counts over whole documents that quality rules and classifiers share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tessera.llm.packed import repeated
from tessera.llm.words import Words, mix, text_buffer

REPEAT_WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct")

# Each feature and how a quality score may depend on it: -1 never rises with it, 0 either way.
FEATURES = {"log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
            "words_per_line": 0, "upper_share": 0, "digit_share": 0, "mark_share": 0, "distinct_share": 0}


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _bytes("#*$%&|<>")
_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes("0123456789")
_MARKS = _bytes("!?;:@_=+~^{}[]\\/")
_SPACES = _bytes(" \t\n\v\f\r")
_FOLLOWING = np.arange(256) & 0xC0 == 0x80   # bytes inside a UTF-8 character


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags, dtype=np.int64))
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def document_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """``COUNTS`` of each text.

    word_chars: code points in words; n_dup_lines: lines with a word that equal an
    earlier line; n_repeat_words: words in 8-word windows that the text has twice
    or more, the first occurrence included.
    """
    data, bounds = text_buffer(texts)
    in_doc = words.doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    at, keys = words.windows(REPEAT_WINDOW)
    again = at[repeated(mix(keys + in_doc[at]))]
    cover = np.zeros(len(words.hashes) + REPEAT_WINDOW, np.int32)
    np.add.at(cover, again, 1)
    np.subtract.at(cover, again + REPEAT_WINDOW, 1)
    own = np.unique(mix(words.hashes + in_doc), return_index=True)[1]
    raw = data.tobytes()
    lines = np.array([_repeated_lines(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], np.int64).reshape(-1, 2)
    return {
        "n_words": words.counts(),
        "word_chars": _sums(~(_SPACES | _FOLLOWING)[data], bounds),
        "n_symbols": _sums(_SYMBOLS[data], bounds),
        "n_dup_lines": lines[:, 1],
        "n_repeat_words": _sums(np.cumsum(cover)[:len(words.hashes)] > 0, words.first),
        "n_lines": lines[:, 0],
        "n_upper": _sums(_UPPER[data], bounds),
        "n_digits": _sums(_DIGITS[data], bounds),
        "n_marks": _sums(_MARKS[data], bounds),
        "n_distinct": np.bincount(words.doc[own], minlength=len(texts)),
    }


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of ``FEATURES`` per document; shares of an empty text are 0."""
    n, chars, lines = (np.maximum(counts[c], 1) for c in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        np.log1p(counts["n_words"]), counts["word_chars"] / n, counts["n_symbols"] / chars,
        counts["n_dup_lines"] / lines, counts["n_repeat_words"] / n, np.log1p(n / lines),
        counts["n_upper"] / chars, counts["n_digits"] / chars, counts["n_marks"] / chars,
        counts["n_distinct"] / n]).astype(np.float64)
