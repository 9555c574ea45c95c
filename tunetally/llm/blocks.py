"""Texts as blocks of UTF-8 bytes, so that tasks can count and hash whole columns at once.

A task gets its rows as Arrow batches. ``text_blocks`` cuts them into blocks of
about 256 KB (a longer text is a block of its own) and exposes the bytes of
all texts of a block as one numpy array; every function here works on such an
array, so nothing runs per word or per character in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_ODD = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly and reversibly (a finaliser of the splitmix kind)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=8)
def _byte_values(lower: bool) -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    if lower:
        table[65:91] = table[97:123]
    return table


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            base = 0xD6E8FEB86659FD93
            self.up = np.full(size, base, np.uint64)
            self.down = np.full(size, pow(base, -1, 1 << 64), np.uint64)
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        return self.up, self.down


_POWERS = _Powers()
_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, *range(9, 14)]] = False


class TextBlock:
    """Rows ``batch[start:stop]`` and the bytes of their texts; a null text is empty."""

    def __init__(self, rows: pa.RecordBatch, column: str) -> None:
        self.rows = rows
        texts = rows.column(rows.schema.get_field_index(column)).cast(pa.large_string())
        if texts.null_count:
            texts = texts.fill_null("")
        _, ends, data = texts.buffers()
        bounds = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        first, last = (int(bounds[0]), int(bounds[-1])) if len(texts) else (0, 0)
        self.bytes = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
        self.bounds = bounds - first if len(texts) else np.zeros(1, np.int64)
        self.texts = texts

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def column(self, name: str) -> pa.Array:
        return self.rows.column(self.rows.schema.get_field_index(name))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return span_sums(flags, self.bounds)

    def words(self, lower: bool = False) -> Words:
        return Words(self, lower)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte span; equal spans have equal hashes wherever they stand."""
        up, down = _POWERS.upto(len(self.bytes) + 1)
        sums = np.zeros(len(self.bytes) + 1, np.uint64)
        np.cumsum(_byte_values(lower)[self.bytes] * up[: len(self.bytes)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def span_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds, empty spans included."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


class Words:
    """Words of a block: maximal runs of bytes other than space and \\t to \\r.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; words never span texts.
    """

    def __init__(self, block: TextBlock, lower: bool) -> None:
        inside = _IN_WORD[block.bytes]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        heads = block.bounds[:-1][np.diff(block.bounds) > 0]
        opens[heads] = inside[heads]
        tails = heads[heads > 0] - 1
        closes[tails] = inside[tails]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.bounds = np.searchsorted(self.starts, block.bounds)
        self.inside = inside
        self._block, self._lower = block, lower

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return self._block.hashes(self.starts, self.ends, self._lower)


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` neighbouring words of one text, and their bounds by text.

    With ``short``, a text of fewer words (but at least one) has one run: all its words.
    """
    n = len(hashes)
    starts = np.ones(n, bool)
    counts = np.diff(bounds)
    runs = np.maximum(counts - size + 1, 0)
    if short:
        runs[(counts > 0) & (counts < size)] = 1
    place = np.arange(n) - np.repeat(bounds[:-1], counts)
    starts = place < np.repeat(runs, counts)
    at = np.flatnonzero(starts)
    last = np.repeat(bounds[1:], runs)
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = at + k
        value = hashes[np.minimum(there, max(n - 1, 0))] if n else out
        if short:
            value = np.where(there < last, value, np.uint64(k))
        out = (out + value) * np.uint64(_ODD)
        out ^= out >> np.uint64(29)
    return mix(out), np.concatenate(([0], np.cumsum(runs)))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut Arrow batches into blocks of whole texts with about ``size`` bytes each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
        bounds = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset : lengths.offset + len(lengths) + 1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(bounds, bounds[start] + size, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield TextBlock(batch.slice(start, stop - start), column)
            start = stop


class SortedHashes:
    """A read-only map from 64-bit codes to their places in a sorted array of hashes.

    The top bits of a hash index the array, so that a lookup reads one or two
    neighbouring entries instead of searching the whole array.
    """

    def __init__(self, codes: np.ndarray) -> None:
        hashes = codes.astype(np.uint64) * np.uint64(_ODD)
        self.order = np.argsort(hashes, kind="stable")
        self.size = len(codes)
        self.hashes = np.append(hashes[self.order], np.uint64(0xFFFFFFFFFFFFFFFF))
        bits = max(4, int(len(codes)).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.hashes[:-1], np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def __getstate__(self) -> dict:
        """Tasks only look codes up, so the order of the values stays behind."""
        return self.__dict__ | {"order": None}

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Place of each code in the sorted order, or -1."""
        hashes = codes * np.uint64(_ODD)
        at = self.first[(hashes >> self.shift).astype(np.int64)]
        there = self.hashes[at]
        late = np.flatnonzero(there < hashes)
        while len(late):
            at[late] += 1
            there[late] = self.hashes[at[late]]
            late = late[there[late] < hashes[late]]
        missing = (there != hashes) | (at >= self.size)
        at[missing] = -1
        return at
