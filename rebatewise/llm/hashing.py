"""Word and shingle hashes of whole text columns, computed over their UTF-8 bytes.

Words are runs of characters other than space and U+0009 to U+000D.  A column
is worked through in slices of about a megabyte, so memory does not depend on
the size of the Arrow batch.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(7).integers(0, 2**64, (2, 256), dtype=np.uint64)
_BASE = 0xD6E8FEB86659FD93
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, n of each at least."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) for runs of rows of about ``limit`` bytes; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        stop = min(stop, row + 60_000, len(texts))
        yield row, raw[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def words(raw: np.ndarray, ends: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and for each row the index of its first word (one more than there are rows)."""
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    text = _LOWER[raw] if lower else raw
    space = _SPACE[text]
    edge = np.ones(len(raw) + 1, bool)
    edge[1:-1] = space[:-1]
    edge[ends] = True
    starts = np.flatnonzero(~space & edge[:-1])
    edge[:-1] = space
    edge[ends[1:]] = True
    stops = np.flatnonzero(~space & edge[1:]) + 1
    power, inverse = _power_tables(len(raw))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[0][text] * power[: len(raw)], out=total[1:])
    hashes = mix((total[stops] - total[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, ends)


def grams(word: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row, index of the first word) of every run of ``size`` words within a row."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if len(word) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    n = len(word) - size + 1
    at = np.flatnonzero(rows[:n] == rows[size - 1 :])
    return _joined([word[at + k] for k in range(size)]), rows[at], at


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    total = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        total = mix(total * np.uint64(_BASE) + part)
    return total


def shingle_sets(raw: np.ndarray, ends: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row in ascending order, and each row's start among them.

    A row with fewer than ``size`` words has its whole sequence as its only shingle, one without words has none.
    """
    word, first = words(raw, ends)
    hashes, rows, _ = grams(word, first, size)
    count = np.diff(first)
    short = [np.flatnonzero(count == k) for k in range(1, size)]
    hashes = np.concatenate([hashes, *(_joined([word[first[r] + i] for i in range(k)]) for k, r in enumerate(short, 1))])
    rows = np.concatenate([rows, *short]).astype(np.uint16)
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order], kind="stable")]
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(ends)))


def as_long(h: np.ndarray) -> pa.Array:
    """Hashes as signed 64-bit values, the type Spark stores."""
    return pa.array(h.view(np.int64))
