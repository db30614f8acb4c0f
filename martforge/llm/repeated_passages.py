"""Long passages that an earlier document holds, found with a sparse suffix array.

Only suffixes that begin at minimisers are kept: places whose following words
hash lowest among their neighbours, so that equal passages choose equal places.
Sorting them brings those that go on alike next to each other, and neighbours
that agree are extended to the left. A passage of 50 words may begin up to 16
words before its minimiser, so a suffix is sorted in once for each such split into
words before and after; a single entry would miss passages whose parts are frequent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.repeated_windows import SECOND_FACTOR, covered, share_of, shares
from martforge.llm.sketch import Repeated, cells_for, repeated
from martforge.llm.words import BYTE_FACTOR, WORD_FACTOR, Sums, Words, mix, slices, split

#: A suffix that is kept: hash of its words up to the passage's end, hash of the words from the
#: passage's begin to the end of the anchor, and the document.
SUFFIX = np.dtype([("after", "u8"), ("before", "u8"), ("doc_id", "i8")])


@dataclass(frozen=True)
class Rule:
    """Shortest passage in words, and the words hashed at a minimiser.

    Each passage of `words` words holds a minimiser with its `anchor` words,
    since one of any `words - anchor + 1` places in a row is chosen.
    """

    words: int = 50
    anchor: int = 34
    share_bytes: int = 8 << 20


def _slide(values: np.ndarray, size: int, least: np.ufunc) -> np.ndarray:
    """`least` of each run of `size` values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = least(values[:-step], values[step:])
        done += step
    return values


class Minimisers:
    """The minimisers of some texts.

    `anchors` are the hashes of all runs of `anchor` words, `least` the lowest
    one in each passage of `words` words, `first` the place in `anchors` where
    that passage begins.
    """

    def __init__(self, words: Words, after: Sums, rule: Rule):
        start, counts = words.windows(rule.anchor)
        self.near = rule.words - rule.anchor + 1
        self.anchors = after.runs(start, rule.anchor)
        self.low = self.first = np.zeros(0, np.int64)
        if len(start) >= self.near:
            text = np.repeat(np.arange(len(counts)), counts)
            self.low = _slide(self.anchors, self.near, np.minimum)
            self.first = np.flatnonzero(text[: len(self.low)] == text[self.near - 1 :])
        self.least = self.low[self.first].astype(np.uint64)

    def chosen(self) -> np.ndarray:
        """The anchor hash at each minimiser, once a place."""
        if not len(self.first):
            return self.least
        edge, low = np.zeros(self.near - 1, np.uint64), np.zeros(len(self.low), np.uint64)
        low[self.first] = self.least
        highest = _slide(np.concatenate([edge, low, edge]), self.near, np.maximum)
        return self.anchors[(highest == self.anchors) & (self.anchors > 0)]

    def split(self, passages: np.ndarray) -> np.ndarray:
        """Words of each passage before its first minimiser."""
        first, least = self.first[passages], self.least[passages]
        before = np.zeros(len(passages), np.int64)
        for k in reversed(range(self.near)):
            before[self.anchors[first + k] == least] = k
        return before


def kept_suffixes(batch: pa.RecordBatch, seen: Repeated, rule: Rule) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, the suffixes whose anchors may repeat, one for each passage around them, and where the passages begin."""
    words = split(batch.column("text"))
    after = Sums(words.hashes(), WORD_FACTOR)
    found = Minimisers(words, after, rule)
    start, counts = words.windows(rule.words)
    maybe = np.flatnonzero(seen.may_repeat(found.least))
    start, left = start[maybe], found.split(maybe)
    out = np.empty(len(maybe), SUFFIX)
    out["after"] = after.runs(start + left, rule.words - left)
    out["before"] = Sums(words.hashes(1), SECOND_FACTOR).runs(start, left + rule.anchor)
    out["doc_id"] = np.repeat(batch.column("doc_id").fill_null(0).to_numpy(), counts)[maybe]
    return words, out, start


def compare_neighbours(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes and compare neighbours: the first holder of each passage, and all that a smaller doc_id holds too."""
    suffixes = suffixes[np.lexsort((suffixes["doc_id"], suffixes["before"], suffixes["after"]))]
    new = np.ones(len(suffixes), bool)
    new[1:] = suffixes["after"][1:] != suffixes["after"][:-1]  # they go on differently,
    new[1:] |= suffixes["before"][1:] != suffixes["before"][:-1]  # or can't be extended to the left
    first = suffixes[new]
    return first, suffixes[suffixes["doc_id"] > first["doc_id"][np.cumsum(new) - 1]]


def _passage(suffixes: np.ndarray) -> np.ndarray:
    return mix(suffixes["after"] ^ (suffixes["before"] * np.uint64(BYTE_FACTOR)))


def _marks(suffixes: np.ndarray) -> np.ndarray:
    """One value for a passage in a document."""
    return mix(_passage(suffixes) ^ (suffixes["doc_id"].astype(np.uint64) * np.uint64(BYTE_FACTOR)))


def _grouped(to: np.ndarray, values: np.ndarray) -> tuple[pa.Array, list[bytes]]:
    """The numbers in `to`, each once, and the bytes of the values that go there."""
    order = np.argsort(to, kind="stable")
    found, at = np.unique(to[order], return_index=True)
    parts = np.split(values[order], at[1:]) if len(found) else []
    return pa.array(found.astype(np.int32)), [x.tobytes() for x in parts]


def first_suffixes(known: DataFrame, n: int, seen, rule: Rule) -> DataFrame:
    """Suffixes to compare between tasks in n buckets, and marks of those settled, by the share of their document.

    A task compares the suffixes of a slice of text by itself and sends only the
    first holder of each passage. Buckets go by the whole passage, so one that
    is frequent in many surroundings is spread over them.
    """

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                first, later = compare_neighbours(kept_suffixes(piece, seen.value, rule)[1])
                for name, to, values in (("suffixes", _passage(first) % np.uint64(n), first), ("marks", later["doc_id"] % n, _marks(later))):
                    numbers, parts = _grouped(to, values)
                    columns = {k: pa.array(parts if k == name else [None] * len(parts), pa.binary()) for k in ("suffixes", "marks")}
                    yield pa.record_batch({"part": numbers} | columns)

    return known.mapInArrow(sort, "part int, suffixes binary, marks binary")


def later_passages(sent: DataFrame, n: int) -> DataFrame:
    """Marks of the passages that a smaller doc_id holds too, by the share of n that their document is in."""

    def compare(table: pa.Table) -> pa.Table:
        _, later = compare_neighbours(np.frombuffer(b"".join(x for x in table["suffixes"].to_pylist() if x), SUFFIX))
        numbers, parts = _grouped(later["doc_id"] % n, _marks(later))
        known = [x for x in table["marks"].to_pylist() if x]
        share = pa.concat_arrays([numbers, pa.array([table["part"][0].as_py()] * len(known), pa.int32())])
        return pa.table({"share": share, "marks": pa.array(parts + known, pa.binary())})

    return sent.groupBy("part").applyInArrow(compare, "share int, marks binary")


def cut_repeated_passages(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Remove from `text` the passages of 50 words or more that a document with a smaller doc_id holds.

    Returns the columns of `docs` with the text cut, then n_words (of the whole
    text), n_removed and removed, the cut spans as first word and word after the
    last, counted from 0. Input columns of these names are replaced. Passages
    that repeat only within one document stay, as do null and blank texts and
    rows without doc_id. The first holder of a passage keeps it.

    Words are cut if they lie in a passage of 50 words that also starts in a
    smaller doc_id, whatever surrounds it there. A passage that very many share
    costs one entry a word for each megabyte of text.
    """
    extra = ("n_words", "n_removed", "removed")
    docs = docs.drop(*extra).withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    total, n = shares(docs, rule.share_bytes)
    known = docs.where("doc_id is not null").select("doc_id", "text")

    def anchors(batch: pa.RecordBatch) -> np.ndarray:
        words = split(batch.column("text"))
        return Minimisers(words, Sums(words.hashes(), WORD_FACTOR), rule).chosen()

    seen = docs.sparkSession.sparkContext.broadcast(repeated(known, anchors, cells_for(total / 40)))
    result = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "removed": F.lit(None).cast("array<array<long>>")})

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        gone = np.unique(np.frombuffer(b"".join(marks["marks"].to_pylist()), np.uint64))
        out = []
        for batch in texts.combine_chunks().to_batches():
            for piece in slices(batch, "text"):
                words, suffixes, start = kept_suffixes(piece, seen.value, rule)
                has_id = np.repeat(piece.column("doc_id").is_valid().to_numpy(zero_copy_only=False), words.counts)
                start = start[np.isin(_marks(suffixes), gone)]
                out.append(_cut_slice(piece, words, covered(words, start, rule.words) & has_id))
        return pa.Table.from_batches(out) if out else texts

    marks = later_passages(first_suffixes(known, n, seen, rule), n)
    return result.groupBy(share_of(n)).cogroup(marks.groupBy("share")).applyInArrow(cut, result.schema)


def _cut_slice(batch: pa.RecordBatch, words: Words, drop: np.ndarray) -> pa.RecordBatch:
    """The rows without the words that `drop` marks."""
    texts, removed, spans = [], [], []
    for k, text in enumerate(batch.column("text").to_pylist()):
        first, last = words.first[k], words.first[k + 1]
        gone = np.concatenate([[False], drop[first:last], [False]])
        starts, ends = np.flatnonzero(gone[1:] & ~gone[:-1]), np.flatnonzero(~gone[1:] & gone[:-1])
        removed.append(int((ends - starts).sum()))
        spans.append([[int(s), int(e)] for s, e in zip(starts, ends, strict=True)])
        if not len(starts):
            texts.append(text)
            continue
        data, base = text.encode(), words.start[first] - _lead(text)
        parts, at = [], 0
        for s, e in zip(starts, ends, strict=True):
            parts.append(data[at : words.start[first + s] - base])
            at = words.start[first + e] - base if first + e < last else len(data)
        texts.append(b"".join([*parts, data[at:]]).decode())
    new = {"text": pa.array(texts, pa.string()), "n_words": pa.array(words.counts), "n_removed": pa.array(removed, pa.int64()), "removed": pa.array(spans, pa.list_(pa.list_(pa.int64())))}
    return pa.record_batch({name: new.get(name, batch.column(name)) for name in batch.schema.names})


def _lead(text: str) -> int:
    """Bytes before the first word."""
    return len(text) - len(text.lstrip(" \t\n\x0b\x0c\r"))
