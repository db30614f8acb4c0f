"""Pack tokenised documents into training sequences of fixed length.

Bounded-space online packing: each partition keeps a fixed number of windows
open. A piece goes where it fits best. If it fits nowhere, the fullest window
is topped up and leaves. What is open at the end is merged in a few rounds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.tokens import default_tokenizer, encoder
from martforge.llm.words import slices
from martforge.runtime import stored

SCHEMA = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long, open boolean"


@dataclass(frozen=True)
class Rule:
    """Tokens in a sequence, windows open in a partition, and the smallest gap worth cutting a piece for."""

    length: int = 1024
    windows: int = 64
    least_cut: int = 16


Piece = tuple[int | None, int, np.ndarray, int]


class Packer:
    """The open windows of one partition. A piece is (doc_id, start, ids, ids of its document)."""

    def __init__(self, rule: Rule, first_sequence: int):
        self.rule, self.next, self.open, self.rows = rule, first_sequence, [], []

    def emit(self, pieces: list[Piece], is_open: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.next, offset, is_open))
            offset += len(ids)
        self.next += 1

    def add(self, piece: Piece) -> None:
        doc_id, start, ids, total = piece
        length = self.rule.length
        while len(ids) >= length:
            self.emit([(doc_id, start, ids[:length], total)])
            start, ids = start + length, ids[length:]
        while len(ids):
            fits = [w for w in self.open if w[0] >= len(ids)]
            if fits:
                best = min(fits, key=lambda w: w[0])
                best[0] -= len(ids)
                best[1].append((doc_id, start, ids, total))
                if not best[0]:
                    self.open.remove(best)
                    self.emit(best[1])
                return
            if len(self.open) < self.rule.windows:
                self.open.append([length - len(ids), [(doc_id, start, ids, total)]])
                return
            fullest = min(self.open, key=lambda w: w[0])
            self.open.remove(fullest)
            if fullest[0] >= self.rule.least_cut:
                fullest[1].append((doc_id, start, ids[: fullest[0]], total))
                start, ids = start + fullest[0], ids[fullest[0] :]
            self.emit(fullest[1])

    def finish(self, last: bool) -> None:
        """Hand the open windows on, or, at the very end, lay them end to end and cut them."""
        if not last:
            for _, pieces in self.open:
                self.emit(pieces, True)
            self.open = []
            return
        pieces = [p for _, window in self.open for p in window]
        left = sum(len(p[2]) for p in pieces)
        while left:
            # Full sequences first, then the rest as powers of two, which need no padding.
            size = min(self.rule.length, 1 << (left.bit_length() - 1))
            window, room = [], size
            while room:
                doc_id, start, ids, total = pieces.pop(0)
                window.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    pieces.insert(0, (doc_id, start + room, ids[room:], total))
                room -= len(window[-1][2])
            self.emit(window)
            left -= size
        self.open = []

    def taken(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[]] * 8
        self.rows = []
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_())
        names = ("doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset", "open")
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack(docs: DataFrame, tokenizer: str | None = None, rule: Rule = Rule()) -> DataFrame:
    """Pack the documents (doc_id, text) into sequences of at most `rule.length` tokens.

    A document is its token ids and id 0 as its end; a null or blank-free empty
    text is the end alone. Returns one row a piece: (doc_id, start, length,
    tokens, doc_tokens, sequence_id, offset). `tokens` holds the ids as unsigned
    little-endian 32-bit numbers, `start` counts the document's ids before the
    piece, `offset` those before it in its sequence. Repeated rows are packed
    each for itself, and rows without doc_id like any other.
    """
    path = tokenizer or default_tokenizer()
    # A sequence's id holds the round, the partition and a running number.
    first = lambda turn: (turn << 56) + (TaskContext.get().partitionId() << 32)

    def tokenised(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(rule, first(0))
        for batch in batches:
            for piece in slices(batch, "text"):
                for doc_id, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist(), strict=True):
                    ids = np.append(encoder(path).ids(text or ""), np.uint32(0))
                    packer.add((doc_id, 0, ids, len(ids)))
                yield packer.taken()
        packer.finish(False)
        yield packer.taken()

    def merged(turn: int, last: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            packer = Packer(rule, first(turn))
            for batch in batches:
                for doc_id, start, ids, total in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "start", "tokens", "doc_tokens")), strict=True):
                    packer.add((doc_id, start, np.frombuffer(ids, np.uint32), total))
                yield packer.taken()
            packer.finish(last)
            yield packer.taken()

        return run

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    packed = stored(texts.mapInArrow(tokenised, SCHEMA), "packed")
    done, turn, last = packed.where("not open"), 0, False
    while not last:
        windows = packed.where("open and offset = 0").count()
        # Each task takes in sixteen times the windows that it leaves open.
        tasks = windows // (16 * rule.windows) + 1
        turn, last = turn + 1, tasks == 1
        packed = stored(packed.where("open").repartition(tasks).mapInArrow(merged(turn, last), SCHEMA), "packed")
        done = done.unionByName(packed.where("not open"))
    return done.drop("open")
