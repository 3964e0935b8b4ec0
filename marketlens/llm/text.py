"""Words and word sequences of many texts at once, as numpy arrays.

A word is a run of characters other than the space and the ASCII controls tab, line
feed, vertical tab, form feed and carriage return.  Hashes are 64-bit and the same on
every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
_LETTER = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _scale(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base ("up") or of its inverse ("down")."""
    have = _powers[kind]
    if len(have) < n:
        step = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        while len(have) < n:
            have = np.concatenate([have, have * np.uint64(pow(step, len(have), 2**64))])
        _powers[kind] = have
    return have[:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair, whatever its place."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _scale("up", len(values)), out=total[1:])
    return _mixed((total[ends] - total[starts]) * _scale("down", len(total))[starts])


@dataclass
class Words:
    """The words of some rows: word w is data[starts[w]:ends[w]]; row r has the words
    first[r] up to first[r + 1]."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes | None]) -> "Words":
        parts = [t or b"" for t in texts]
        data = b"\n".join(parts)
        gap = np.ones(len(data) + 2, bool)
        gap[1:-1] = _SEPARATOR[np.frombuffer(data, np.uint8)]
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, ends = edges[::2], edges[1::2]
        rows = np.zeros(len(parts) + 1, np.int64)
        np.cumsum([len(p) + 1 for p in parts], out=rows[1:])
        return cls(data, starts, ends, np.searchsorted(starts, rows))

    def hashes(self) -> np.ndarray:
        """One hash per word."""
        return byte_runs(np.frombuffer(self.data, np.uint8), self.starts, self.ends)


def byte_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings data[start:end]."""
    return run_hashes(_LETTER[data], starts, ends)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive values, one per start."""
    starts = np.arange(max(0, len(words) - size + 1))
    return run_hashes(words, starts, starts + size)


def text_chunks(column: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    """The texts of an Arrow column as UTF-8, in pieces of about ``CHUNK_BYTES``, each
    with the index of its first row.  A longer text comes whole, on its own."""
    chunk, size, begin = [], 0, 0
    for i, value in enumerate(column.cast(pa.binary())):
        value = value.as_py()
        if chunk and size + len(value or b"") > CHUNK_BYTES:
            yield begin, chunk
            chunk, size, begin = [], 0, i
        chunk.append(value)
        size += len(value or b"")
    if chunk:
        yield begin, chunk
