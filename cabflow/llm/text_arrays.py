"""Arrow text columns as flat byte arrays, so that NumPy can work on whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than there are texts) and the joined UTF-8 bytes; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]: offsets[-1]]


def packed(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Row index and value of all numbers in a column of packed binary arrays."""
    column = pa.chunked_array([c.cast(pa.large_binary()) for c in column.chunks], pa.large_binary()).combine_chunks()
    column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_binary())
    if not len(column):
        return np.zeros(0, np.int64), np.zeros(0, kind)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]].view(kind)
    return np.repeat(np.arange(len(column)), np.diff(offsets) // np.dtype(kind).itemsize), values


def slabs(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of about ``limit`` bytes in all; a longer text stands alone."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 20), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_SPACES = np.zeros(256, bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, wherever it stands; spans come in the order of their starts."""
    found, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        base = starts[first]
        last = int(np.searchsorted(starts, base + (1 << 19), "left"))
        part = data[base:ends[first:last].max()]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * _power_table(BASE, len(part) + 1)[:len(part)], out=sums[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        found[first:last] = mix((sums[b] - sums[a]) * _power_table(_INVERSE, len(part) + 1)[a])
        first = last
    return found


def words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without ASCII white space) of each text: text index, start and end byte, 64-bit hash.

    A-Z count as a-z in the hash.  Words never cross from one text into the next.
    """
    size = len(data)
    inside = ~_SPACES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < size]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    finish = np.zeros(size + 1, bool)
    finish[1:] = inside
    finish[:-1] &= ~inside | begins
    ends = np.flatnonzero(finish)
    ends = ends[ends > 0] if ends[0] == 0 else ends
    hashes = span_hashes(_LOWER[data], starts, ends)
    owner = np.searchsorted(offsets, starts, "right") - 1
    return owner, starts, ends, hashes


def word_grams(owner: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word index and hash of every run of ``n`` words that lies within one text."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + hashes[k: k + count]
    first = np.flatnonzero(owner[:count] == owner[n - 1:])
    return first, mix(total[first])
