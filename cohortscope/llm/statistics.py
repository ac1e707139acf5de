"""Counts that describe a document's form: words, symbols, repeated lines and word windows."""

from __future__ import annotations

import numpy as np

from cohortscope.llm import flat

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_LETTER = _UPPER.copy()
_LETTER[0x61:0x7B] = True
_LETTER[0x80:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True

RULE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

FEATURES = [
    "log_words", "word_length", "longest_word", "letters", "digits", "symbols", "other_marks", "capitals",
    "bare_words", "same_as_previous", "new_words", "repeat_windows", "dup_lines", "words_per_line",
]


def capitals(data: np.ndarray) -> np.ndarray:
    """Marks the last byte of every capital letter of ASCII and of the Latin-1 letters."""
    out = _UPPER[data]
    out[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    return out


def counts(chunk: flat.Chunk) -> dict[str, np.ndarray]:
    """Per text: the rule counts, and what the features are made of.

    ``n_repeat_words`` counts the words that lie in a three-word window which
    occurs at least twice in the text, the first occurrence included.
    ``n_dup_lines`` counts lines with at least one word that equal an earlier line.
    """
    rows, data = chunk.rows, chunk.data
    starts, ends, owners = flat.words(chunk)
    hashed = flat.hashes(data, starts, ends)

    def per_text(marks: np.ndarray, of: np.ndarray = owners) -> np.ndarray:
        return np.bincount(of[marks], minlength=rows)

    first, keys = flat.windows(hashed, owners, 3)
    twice, _ = flat.repeated(flat.combine(keys, owners[first].astype(np.uint64)))
    covered = np.zeros(len(starts), bool)
    for i in range(3):
        covered[first[twice] + i] = True

    line_starts, line_ends, line_owners = flat.lines(chunk)
    filled = flat.between(~flat.SPACE[data], line_starts, line_ends) > 0
    line_starts, line_ends, line_owners = line_starts[filled], line_ends[filled], line_owners[filled]
    _, again = flat.repeated(flat.combine(flat.hashes(data, line_starts, line_ends), line_owners.astype(np.uint64)))

    _, seen = flat.repeated(flat.combine(hashed, owners.astype(np.uint64)))
    same = np.zeros(len(starts), bool)
    same[1:] = (hashed[1:] == hashed[:-1]) & (owners[1:] == owners[:-1])
    longest = np.zeros(rows, np.int64)
    np.maximum.at(longest, owners, ends - starts)
    letters = _LETTER[data]
    return {
        "n_words": np.bincount(owners, minlength=rows),
        "word_chars": chunk.sums(~flat.SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": chunk.sums(SYMBOLS[data]),
        "n_dup_lines": per_text(again, line_owners),
        "n_repeat_words": per_text(covered),
        "bytes": chunk.sums(~flat.SPACE[data]),
        "letters": chunk.sums(letters),
        "digits": chunk.sums(_DIGIT[data]),
        "capitals": chunk.sums(capitals(data)),
        "bare": per_text(flat.between(letters, starts, ends) == 0),
        "same": per_text(same),
        "seen": per_text(seen),
        "lines": np.bincount(line_owners, minlength=rows),
        "longest": longest,
    }


def features(chunk: flat.Chunk) -> np.ndarray:
    """Numbers in the order of ``FEATURES``, one row per text; an empty text has zeros only."""
    c = counts(chunk)
    words, size, lines = (np.maximum(c[k], 1) for k in ("n_words", "bytes", "lines"))
    other = c["bytes"] - c["letters"] - c["digits"] - c["n_symbols"]
    return np.stack([
        np.log1p(c["n_words"]), c["bytes"] / words, np.log1p(c["longest"]), c["letters"] / size,
        c["digits"] / size, c["n_symbols"] / size, other / size, c["capitals"] / size,
        c["bare"] / words, c["same"] / words, (c["n_words"] - c["seen"]) / words,
        c["n_repeat_words"] / words, c["n_dup_lines"] / lines, np.log1p(c["n_words"] / lines),
    ], axis=1).astype(np.float32)
