"""Vectorised hashing of the words of many texts at once.

Works on the UTF-8 bytes of an Arrow string column. A word's hash depends on
its bytes alone, so it is the same in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
#: An odd multiplier for positions, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Texts are worked on in groups of about this many bytes, to bound memory.
GROUP_BYTES = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def byte_values(lower: bool) -> np.ndarray:
    """A scrambled value per byte; with ``lower``, A to Z count as a to z."""
    byte = np.arange(256, dtype=np.uint64)
    if lower:
        byte[65:91] += _U(32)
    return mix(byte + _U(1))


def text_groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for consecutive rows of about ``limit`` bytes.

    ``offsets`` has one more entry than the group has rows; null is empty. A
    longer text forms a group of its own.
    """
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, _U(base))
    out[0] = _U(1)
    return np.multiply.accumulate(out)


_cache: dict[str, np.ndarray] = {}


def _positions(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_cache.get("up", ())) < n:
        size = max(n, GROUP_BYTES + 1)
        _cache["up"], _cache["down"] = _powers(_BASE, size), _powers(_INVERSE, size)
    return _cache["up"], _cache["down"]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span ``data[start:end]``."""
    up, down = _positions(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word: runs of bytes other than white space."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    new_row = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[new_row] = inside[new_row]
    last = np.zeros(len(data) + 1, bool)
    last[1:] = inside[:-1] & (~inside[1:] | first[1:])
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    return start, end, np.searchsorted(offsets, start, "right") - 1


def shingles(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word index of every run of ``size`` words inside one row."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(row[:n] == row[size - 1 :])
    out = hashes[at]
    for k in range(1, size):
        out = mix(out) + hashes[at + k]
    return mix(out), at


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per row its index and the sorted distinct hashes of its word shingles.

    A text of fewer words has one shingle, all its words; one without, none.
    """
    values = byte_values(lower=True)
    for first, data, offsets in text_groups(texts):
        start, end, row = words(data, offsets)
        hashes = span_hashes(data, start, end, values)
        runs, at = shingles(hashes, row, size)
        counts = np.bincount(row, minlength=len(offsets) - 1)
        edge = np.searchsorted(row[at], np.arange(len(offsets)))
        word = np.concatenate([[0], np.cumsum(counts)])
        for i, n in enumerate(counts):
            if n >= size:
                yield first + i, np.unique(runs[edge[i] : edge[i + 1]])
            elif n:
                one = hashes[word[i] : word[i] + 1]
                for k in range(1, n):
                    one = mix(one) + hashes[word[i] + k]
                yield first + i, mix(one + _U(n))
            else:
                yield first + i, np.zeros(0, np.uint64)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``, a few groups at a time.

    A group that spans batches is put together first, so callers bound the
    size of groups before they sort.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key)
        change = batch.num_rows
        last = keys[-1]
        column = keys.to_numpy(zero_copy_only=False)
        same = column == last.as_py()
        change = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
        if change == 0 and held and held[-1].column(key)[-1] == last:
            held.append(batch)
            continue
        if change == 0:
            if held:
                yield pa.Table.from_batches(held)
            held = [batch]
            continue
        yield pa.Table.from_batches([*held, batch.slice(0, change)])
        held = [batch.slice(change)]
    if held:
        yield pa.Table.from_batches(held)


def group_edges(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin in ``keys``, and its length at the end."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
