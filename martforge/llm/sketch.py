"""A count-min sketch over a whole table that tells which keys may occur twice.

Each partition counts its keys into two rows of cells and sends the used cells
only, as gaps of about a byte. The partitions' counts are merged by ranges of
cells, and one bit a cell remains: whether it was met at least twice. A key of
which both cells say no is met once for certain, so dropping it loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martforge.llm.words import slices

ROWS = 2
#: Cells whose counts are merged in one group, as a power of two.
RANGE_BITS = 20
#: Keys that a partition gathers before it sends its counts.
HELD_KEYS = 8_000_000


def _gaps(cells: np.ndarray) -> np.ndarray:
    """Sorted cells as bytes: 255 means 255 cells further, less ends at a used cell."""
    gaps = np.diff(cells, prepend=0)
    long, rest = np.divmod(gaps, 255)
    out = np.full(len(cells) + int(long.sum()), 255, np.uint8)
    out[np.cumsum(long + 1) - 1] = rest
    return out


def _cells(gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(gaps, dtype=np.int64)[gaps < 255]


class Repeated:
    """The merged sketch: which cells were met at least twice."""

    def __init__(self, bits: np.ndarray, cells: int):
        self.bits, self.mask = bits, np.uint64(cells - 1)

    def may_repeat(self, keys: np.ndarray) -> np.ndarray:
        """False for the keys that occur once in the whole table."""
        out = np.ones(len(keys), bool)
        for row in range(ROWS):
            cell = ((keys >> np.uint64(32 * row)) & self.mask).astype(np.int64)
            out &= (self.bits[row][cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
        return out


def cells_for(keys: float, most: int = 1 << 28) -> int:
    """Twice as many cells a row as keys, as a power of two and within the bound.

    The bound holds the broadcast at 2 * most / 8 bytes, 64 MB by default. With
    more keys than that the sketch lets more single keys through; none is lost.
    """
    return min(most, max(1 << RANGE_BITS, 1 << int(np.ceil(np.log2(2 * max(keys, 1))))))


def repeated(docs: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray], cells: int) -> Repeated:
    """Sketch the 64-bit keys that `keys_of` takes from the rows of `docs` (text, ...)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for piece in slices(batch, "text"):
                held.append(keys_of(piece))
                if sum(map(len, held)) >= HELD_KEYS:
                    yield send(held)
                    held = []
        yield send(held)

    def send(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate([np.zeros(0, np.uint64), *held])
        names, values = [], []
        for row in range(ROWS):
            used = np.sort(((keys >> np.uint64(32 * row)) & np.uint64(cells - 1)).astype(np.uint32)).astype(np.int64)
            ends = np.searchsorted(used, np.arange(0, cells + 1, 1 << RANGE_BITS))
            for k, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                if b > a:
                    names.append(row * (cells >> RANGE_BITS) + k)
                    values.append(_gaps(used[a:b] - (k << RANGE_BITS)).tobytes())
        return pa.record_batch({"part": pa.array(names, pa.int32()), "gaps": pa.array(values, pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        counts = np.zeros(1 << RANGE_BITS, np.uint8)
        for gaps in table["gaps"]:
            counts = np.minimum(counts + np.bincount(_cells(np.frombuffer(gaps.as_buffer(), np.uint8)), minlength=len(counts)), 2).astype(np.uint8)
        return pa.table({"part": table["part"][:1], "bits": [np.packbits(counts == 2, bitorder="little").tobytes()]})

    counts = docs.mapInArrow(count, "part int, gaps binary")
    merged = counts.groupBy("part").applyInArrow(merge, "part int, bits binary")
    bits = np.zeros((ROWS * (cells >> RANGE_BITS), (1 << RANGE_BITS) // 8), np.uint8)
    for part, found in merged.collect():
        bits[part] = np.frombuffer(found, np.uint8)
    return Repeated(bits.reshape(ROWS, -1), cells)
