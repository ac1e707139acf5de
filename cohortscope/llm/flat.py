"""Vectorised views of a text column: words, lines and hashes over flat UTF-8 bytes.

A task receives its texts as Arrow arrays, whose bytes already lie in one flat
buffer.  ``chunks`` cuts that buffer into pieces of about a megabyte (a longer
text is a piece of its own), so working arrays stay small whatever the batch
holds, and numpy handles all words of a piece at once.

Words are runs of bytes other than space and the five ASCII white-space
controls; they never reach across two texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


@dataclass
class Chunk:
    """Consecutive texts: their bytes, and the ``len(rows) + 1`` offsets between them."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def sums(self, marks: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given for every byte."""
        return between(marks, self.offsets[:-1], self.offsets[1:])


def between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values[start:end]``; empty spans give 0."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    total = np.zeros(len(values) + 1, kind)
    np.cumsum(values, dtype=kind, out=total[1:])
    return total[ends] - total[starts]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of an Arrow string array in order; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield Chunk(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def spans(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal non-zero kinds, cut at text boundaries."""
    n = len(kinds)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    change = np.ones(n + 1, bool)
    change[1:n] = kinds[1:] != kinds[:-1]
    change |= cut
    filled = kinds != 0
    return np.flatnonzero(change[:n] & filled), np.flatnonzero(change[1:] & filled) + 1


def words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of its text."""
    starts, ends = spans(~SPACE[chunk.data], chunk.offsets)
    return starts, ends, owner(chunk, starts)


def owner(chunk: Chunk, positions: np.ndarray) -> np.ndarray:
    """Index of the text that holds each byte position."""
    return np.searchsorted(chunk.offsets, positions, "right") - 1


def lines(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line (split at \\n only), and the index of its text."""
    breaks = np.flatnonzero(chunk.data == 0x0A)
    filled = np.flatnonzero(np.diff(chunk.offsets))
    starts = np.concatenate([chunk.offsets[filled], breaks + 1])
    ends = np.concatenate([chunk.offsets[filled + 1], breaks])
    starts.sort()
    ends.sort()
    # A text that ends in \n has an empty last line; it belongs to no next text and carries no word.
    keep = starts < ends
    return starts[keep], ends[keep], owner(chunk, starts[keep])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _power(way: str, n: int) -> np.ndarray:
    if len(_powers[way]) < n:
        step = int(_ODD) if way == "up" else pow(int(_ODD), -1, 1 << 64)
        table = np.full(max(n, CHUNK_BYTES + 1), step, np.uint64)
        table[0] = 1
        with np.errstate(over="ignore"):
            np.multiply.accumulate(table, out=table)
        if len(table) > 16 * CHUNK_BYTES:
            return table
        _powers[way] = table
    return _powers[way]


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans: equal spans have equal hashes wherever they stand."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum((data + np.uint64(1)) * _power("up", n + 1)[:n], out=total[1:])
        return mix((total[ends] - total[starts]) * _power("down", n + 1)[starts])


def combine(*parts: np.ndarray) -> np.ndarray:
    """One hash for a sequence of hashes; order matters."""
    out = np.zeros(len(parts[0]), np.uint64)
    with np.errstate(over="ignore"):
        for part in parts:
            out = mix(out * np.uint64(31) + part + np.uint64(0x632BE59BD9B4E019))
    return out


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every key, whether it occurs elsewhere too, and whether it occurs earlier."""
    n = len(keys)
    any_other, earlier = np.zeros(n, bool), np.zeros(n, bool)
    if n > 1:
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        earlier[order[1:]] = same
        any_other[order[1:]] = same
        any_other[order[:-1]] |= same
    return any_other, earlier


def windows(hashed: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first word of each ``size``-word window within one text, and window hashes."""
    if len(hashed) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    last = len(hashed) - size + 1
    first = np.flatnonzero(owners[:last] == owners[size - 1:])
    return first, combine(*(hashed[first + i] for i in range(size)))
