"""Vectorised word hashing over Arrow text columns, and grouping of sorted Arrow batches.

Words are runs of bytes outside ``[\\x20\\x09-\\x0D]``. All hashes are 64-bit and
the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 // 8 * 8 + 5  # 5 modulo 8: powers repeat as late as possible
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * SLICE_BYTES)
            self.up = self._series(_BASE, size)
            self.down = self._series(pow(_BASE, -1, 1 << 64), size)
        return self.up[:n], self.down[:n]

    @staticmethod
    def _series(base: int, n: int) -> np.ndarray:
        factors = np.full(n, base & _MASK, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)


_POWERS = _Powers()


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column and the offset of each row; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = column.chunk(0) if column.num_chunks else pa.array([], pa.large_binary())
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def by_size(batches: Iterator[pa.RecordBatch], column: str, limit: int = 2 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``limit`` bytes in ``column``, or one row."""
    for batch in batches:
        _, at = text_buffer(batch.column(column))
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(at, at[lo] + limit, "right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the index of its first word (one more at the end)."""
    n = len(data)
    solid = np.zeros(n + 1, bool)
    solid[:n] = ~SPACES[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    begins[cuts] |= solid[cuts]
    finishes = np.zeros(n + 1, bool)
    finishes[1:] = solid[:-1] & ~solid[1:]
    finishes[cuts] |= solid[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes), np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """One hash per word, from its bytes; ``fold_case`` treats A-Z as a-z. Works through the text slice by slice."""
    table = _BYTE_FOLDED if fold_case else _BYTE
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, "right")))
        lo, hi = int(starts[i]), int(ends[j - 1])
        up, down = _POWERS.upto(hi - lo + 1)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(table[data[lo:hi]] * up[: hi - lo], out=sums[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return out


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and whether each lies within one row.

    ``first`` has the index of each row's first word. Entry i stands for the run starting at word i.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    out = np.zeros(n, np.uint64)
    step = SLICE_BYTES
    for lo in range(0, n, step):
        hi = min(lo + step, n)
        part = words[lo: hi + size - 1]
        up, down = _POWERS.upto(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:-1], out=sums[1:])
        out[lo:hi] = mix((sums[size:] - sums[:-size]) * down[: hi - lo])
    inside = np.ones(n + size, bool)
    for cut in np.unique(first[1:-1]):
        inside[max(0, cut - size + 1): cut] = False
    return out, inside[:n]


def sequence_hash(words: np.ndarray) -> np.uint64:
    """Hash of a whole run of words, equal to ``window_hashes`` of that length."""
    up, _ = _POWERS.upto(len(words) + 1)
    return mix(np.array([np.sum(words * up[:-1], dtype=np.uint64)], np.uint64))[0]


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table per run of equal keys in batches sorted by ``key``, holding one group at a time."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for lo, hi in zip(cuts, cuts[1:]):
            if held and keys[lo] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = keys[lo]
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held)


def whole_keys(batches: Iterator[pa.RecordBatch], key: str, text: str, limit: int) -> Iterator[pa.Table]:
    """Batches sorted by ``key`` as tables of about ``limit`` bytes in the column ``text``; no key is in two of them."""
    held, size, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        _, at = text_buffer(batch.column(text))
        edges = np.flatnonzero(np.concatenate(([keys[0] != last], keys[1:] != keys[:-1])))
        lo = 0
        while (i := int(np.searchsorted(at[edges], at[lo] + limit - size))) < len(edges):
            held.append(batch.slice(lo, edges[i] - lo))
            yield pa.Table.from_batches(held)
            held, size, lo, edges = [], 0, edges[i], edges[i + 1:]
        held.append(batch.slice(lo))
        size, last = size + int(at[-1] - at[lo]), keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def pack(values: np.ndarray) -> bytes:
    """Compress integers by byte plane: high bytes of alike or ascending-difference values nearly vanish."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.Codec("zstd", 1).compress(planes.tobytes(), asbytes=True)


def unpack(packed: bytes, count: int) -> np.ndarray:
    """Inverse of ``pack``."""
    raw = pa.Codec("zstd").decompress(packed, decompressed_size=8 * count, asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view("<u8").ravel()
