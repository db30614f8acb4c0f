"""Removal of word windows that an earlier document holds already.

A first pass sketches how often each window occurs; a second one groups exactly
the few windows that the sketch can't show to be single.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.sketch import cells_for, repeated
from martforge.llm.words import BYTE_FACTOR, WORD_FACTOR, Sums, Words, mix, slices, split

#: Factor of the hash that, with the first one, names a window beyond doubt.
SECOND_FACTOR = 0xAF251AF3B0F025B5


@dataclass(frozen=True)
class Rule:
    """Words in a window, and text bytes that one task holds at a time."""

    window: int = 13
    share_bytes: int = 8 << 20


def shares(docs: DataFrame, size: int) -> tuple[float, int]:
    """Bytes of all texts, and the number of shares of about `size` bytes.

    The number is prime, so that ids at regular distances go to all shares.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(total // size) + 1
    while any(n % k == 0 for k in range(2, math.isqrt(n) + 1)):
        n += 1
    return total, n


def share_of(n: int) -> Column:
    """The share of a document, by its id."""
    return F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(n)).cast("int")


def _marks(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """One value for a window in a document."""
    return mix(keys ^ (ids.astype(np.uint64) * np.uint64(BYTE_FACTOR)))


def covered(words: Words, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Which words lie in one of the runs."""
    change = np.bincount(start, minlength=len(words.start) + 1) - np.bincount(start + length, minlength=len(words.start) + 1)
    return np.cumsum(change)[:-1] > 0


def first_windows(known: DataFrame, n: int, windows: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """The windows to compare between tasks, in n buckets by their hash.

    `windows` gives two hashes and the doc_id of each window of some rows that
    may repeat. Of those that repeat among its own documents a task sends only
    the first, so that a frequent window costs one entry for each slice of text.
    """

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                yield ask_slice(piece)

    def ask_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, second, ids = windows(batch)
        order = np.lexsort((ids, second, keys))
        keys, second, ids = keys[order], second[order], ids[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (second[1:] != second[:-1])
        later = ids > ids[new][np.cumsum(new) - 1] if len(ids) else new
        names, columns = [], ([], [], [], [])
        to = (second >> np.uint64(32)) % np.uint64(n)
        for bucket in np.unique(to):
            here = to == bucket
            names.append(int(bucket))
            for column, values in zip(columns, (keys[here & new], second[here & new].astype(np.uint32), ids[here & new], np.stack([ids[here & later].view(np.uint64), _marks(keys[here & later], ids[here & later])])), strict=True):
                column.append(values.tobytes())
        return pa.record_batch({"bucket": pa.array(names, pa.int32())} | {k: pa.array(v, pa.binary()) for k, v in zip(("keys", "second", "ids", "settled"), columns, strict=True)})

    return known.mapInArrow(ask, "bucket int, keys binary, second binary, ids binary, settled binary")


def later_windows(known: DataFrame, n: int, windows: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """Marks of the windows that also start in a smaller doc_id, by the share of n that their document is in."""

    def answer(table: pa.Table) -> pa.Table:
        keys, second, ids = (np.frombuffer(b"".join(table[k].to_pylist()), kind) for k, kind in (("keys", np.uint64), ("second", np.uint32), ("ids", np.int64)))
        order = np.lexsort((ids, second, keys))
        keys, second, ids = keys[order], second[order], ids[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (second[1:] != second[:-1])
        later = ids > ids[new][np.cumsum(new) - 1] if len(ids) else new
        settled = [np.frombuffer(x, np.uint64).reshape(2, -1) for x in table["settled"].to_pylist()]
        settled = np.concatenate([*settled, np.stack([ids[later].view(np.uint64), _marks(keys[later], ids[later])])], 1)
        to = settled[0].view(np.int64) % n
        order = np.argsort(to, kind="stable")
        found, at = np.unique(to[order], return_index=True)
        marks = np.split(settled[1][order], at[1:]) if len(found) else []
        return pa.table({"share": pa.array(found.astype(np.int32)), "marks": pa.array([x.tobytes() for x in marks], pa.binary())})

    return first_windows(known, n, windows).groupBy("bucket").applyInArrow(answer, "share int, marks binary")


def held_earlier(batch: pa.RecordBatch, size: int, gone: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of the texts, and which of them lie in a window with a mark in `gone`."""
    words = split(batch.column("text"))
    start, counts = words.windows(size)
    ids = batch.column("doc_id")
    keys = Sums(words.hashes(), WORD_FACTOR).runs(start, size)
    hit = np.isin(_marks(keys, np.repeat(ids.fill_null(0).to_numpy(), counts)), gone)
    hit &= np.repeat(ids.is_valid().to_numpy(zero_copy_only=False), counts)
    return words, covered(words, start[hit], size)


def remove_repeated_windows(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Drop each word of `docs` (doc_id, text) in a window that also starts in a smaller doc_id.

    Returns (doc_id, n_words, n_removed, kept_text), one row a document; the
    kept words are joined by one space. Null and blank texts have no words.
    Rows that repeat a doc_id don't count as earlier than each other. A row
    without doc_id is neither earlier nor later than any and stays whole.

    A task settles by itself which windows repeat among its own documents and
    asks for the first of them only, so a window that very many documents share
    costs one entry for each megabyte of text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    total, n = shares(docs, rule.share_bytes)
    known = docs.where("doc_id is not null")

    def keys_of(batch: pa.RecordBatch) -> np.ndarray:
        words = split(batch.column("text"))
        return Sums(words.hashes(), WORD_FACTOR).runs(words.windows(rule.window)[0], rule.window)

    # A word and its blank take about six bytes, so there are fewer windows than bytes / 4.
    seen = docs.sparkSession.sparkContext.broadcast(repeated(known, keys_of, cells_for(total / 4)))

    def asked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = split(batch.column("text"))
        start, counts = words.windows(rule.window)
        keys = Sums(words.hashes(), WORD_FACTOR).runs(start, rule.window)
        maybe = np.flatnonzero(seen.value.may_repeat(keys))
        ids = np.repeat(batch.column("doc_id").to_numpy(), counts)[maybe]
        return keys[maybe], Sums(words.hashes(1), SECOND_FACTOR).runs(start[maybe], rule.window), ids

    def keep(texts: pa.Table, marks: pa.Table) -> pa.Table:
        gone = np.unique(np.frombuffer(b"".join(marks["marks"].to_pylist()), np.uint64))
        out = []
        for batch in texts.combine_chunks().to_batches():
            for piece in slices(batch, "text"):
                words, drop = held_earlier(piece, rule.window, gone)
                removed = np.diff(np.concatenate([[0], np.cumsum(drop)])[words.first])
                kept = []
                for k, text in enumerate(piece.column("text").to_pylist()):
                    parts = (text or "").encode().split()
                    kept.append(b" ".join(compress(parts, ~drop[words.first[k] : words.first[k + 1]]) if removed[k] else parts).decode())
                out.append(pa.record_batch({"doc_id": piece.column("doc_id"), "n_words": words.counts, "n_removed": removed, "kept_text": pa.array(kept, pa.string())}))
        return pa.Table.from_batches(out, None if out else pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]))

    marks = later_windows(known, n, asked)
    both = docs.groupBy(share_of(n)).cogroup(marks.groupBy("share"))
    return both.applyInArrow(keep, "doc_id long, n_words long, n_removed long, kept_text string")
