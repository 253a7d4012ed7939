"""Vectorised hashing of Arrow text columns with numpy.

A batch of texts is handled as one run of UTF-8 bytes with document offsets, so that the cost per
byte is a few array operations and no Python object is made per word. Words are runs of bytes other
than the ASCII blanks (space, tab to carriage return). Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C55)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD_STEPS = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                        0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                        0x589965CC75374CC3, 0x1D8E4E27C47D124F], dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    z = values ^ (values >> np.uint64(30))
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def small_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 21
                 ) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take at most ``max_bytes`` (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
    start, done = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes end to end, and the offsets where each begins (one more than texts)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    body = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return body[bounds[0]:bounds[-1]], bounds - bounds[0]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        def table(base):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)
        _powers, _inverse_powers = table(_BASE), table(_BASE_INVERSE)
    return _powers[:n], _inverse_powers[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``data[start:end]``, equal for equal bytes wherever they stand."""
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_spans(data: np.ndarray, offsets: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each document's first word (one more)."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, A-Z lower-cased, and each document's bounds.

    A document with fewer words gives one hash of its whole word sequence, and none without words.
    """
    if not 1 <= width <= len(_WORD_STEPS):
        raise ValueError(f"width must be 1 to {len(_WORD_STEPS)}, not {width}")
    data, offsets = text_bytes(column)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets)
    words = np.concatenate((span_hashes(data, starts, ends), np.zeros(width, dtype=np.uint64)))
    counts = np.diff(first)
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(shingles)))
    owner = np.repeat(np.arange(len(counts)), shingles)
    at = np.arange(bounds[-1]) - bounds[owner] + first[owner]
    total = np.zeros(len(at), dtype=np.uint64)
    length = np.minimum(counts[owner], width)
    for k in range(width):
        total += np.where(length > k, words[at + k], np.uint64(0)) * _WORD_STEPS[k]
    return mix(total + length.astype(np.uint64)), bounds
