"""Words of text columns as numpy arrays: split, hash, and hash windows of them.

A word is a run of characters other than space and the ASCII control blanks
(tab, line feed, vertical tab, form feed, carriage return). These blanks are
single bytes in UTF-8, so whole Arrow buffers are split at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

#: The same words as a regular expression, for Spark's functions and Python's re.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes that separate words.
BLANK = np.zeros(256, bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Odd factors that spread numbers, the second in the polynomial hashes of runs of words.
BYTE_FACTOR = 0x9E3779B97F4A7C15
WORD_FACTOR = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash of the bytes from each start to its end, none of them empty; seeds give independent hashes.

    Every 8 bytes are spread with their place before they are added up, so that
    no regular text cancels itself out.
    """
    if not len(start):
        return np.zeros(0, np.uint64)
    count = (end - start + 7) >> 3
    place = ranges(np.zeros(len(count), np.int64), count)
    at = np.repeat(start, count) + 8 * place
    overlapping = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    missing = np.maximum(at + 8 - np.repeat(end, count), 0).astype(np.uint64)
    eight = overlapping[at] & (np.uint64(2**64 - 1) >> (missing * np.uint64(8)))
    spread = mix(eight ^ mix((place.astype(np.uint64) + np.uint64(seed * 2**32 + 1)) * np.uint64(BYTE_FACTOR)))
    return mix(np.add.reduceat(spread, np.cumsum(count) - count) + (end - start).astype(np.uint64) * np.uint64(BYTE_FACTOR))


class _Powers:
    """Powers of an odd factor and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, factor: int):
        self.factors = factor, pow(factor, -1, 1 << 64)
        self.tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = 1 << (n - 1).bit_length()
            for k, factor in enumerate(self.factors):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                self.tables[k] = np.cumprod(steps)
        return self.tables[0], self.tables[1]


_POWERS: dict[int, _Powers] = {}


class Sums:
    """Prefix sums from which the hash of any run of the values is read."""

    def __init__(self, values: np.ndarray, factor: int):
        powers, self.inverse = _POWERS.setdefault(factor, _Powers(factor)).upto(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    def runs(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash of the `length` values from each start on."""
        total = (self.sums[start + length] - self.sums[start]) * self.inverse[start]
        return mix(total + np.asarray(length, np.uint64) * np.uint64(BYTE_FACTOR))


@dataclass
class Words:
    """Words of some texts. Text i has words first[i] to first[i + 1] - 1."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end, seed)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of each window of n words inside one text, and the windows' count by text."""
        counts = np.maximum(self.counts - n + 1, 0)
        return ranges(self.first[:-1], counts), counts


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, `count` values each, one after the other."""
    before = np.cumsum(count) - count
    return np.arange(count.sum(), dtype=np.int64) + np.repeat(start - before, count)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string array in a row, and where each text begins; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[at[0] : at[-1]] if buffer else np.zeros(0, np.uint8)
    return data, at - at[0]


def split(texts: pa.Array, lower: bool = False) -> Words:
    """Words of an Arrow string array; null counts as empty, `lower` turns A-Z into a-z."""
    data, at = text_bytes(texts)
    data = _LOWER[data] if lower else data
    inside = ~BLANK[data]
    joined = np.zeros(len(data) + 1, bool)  # joined[i]: bytes i - 1 and i belong to one word
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[at] = False
    start = np.flatnonzero(inside & ~joined[:-1])
    end = np.flatnonzero(inside & ~joined[1:]) + 1
    return Words(data, start, end, np.searchsorted(start, at))


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about `most` bytes of text, at least one row each."""
    sizes = batch.column(column).cast(pa.large_string()).fill_null("")
    at = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    begin = 0
    while begin < len(sizes):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + most, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def by_slice(work: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text") -> Callable:
    """A function for mapInArrow that runs `work` on pieces of bounded text size."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, column):
                yield work(piece)

    return run


def runs_of(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key from batches that are sorted by it, one table a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and held[-1].column(key)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def packed(rows: list[np.ndarray]) -> pa.Array:
    """One binary value for each array."""
    at = np.cumsum([0, *(x.nbytes for x in rows)], dtype=np.int32)
    data = np.concatenate(rows).tobytes() if rows else b""
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(at), pa.py_buffer(data)])


def word_count(text: str = "text"):
    """Number of words of a text column as a Spark expression; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))
