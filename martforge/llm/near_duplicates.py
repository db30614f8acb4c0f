"""Near-duplicate documents by b-bit MinHash with exact confirmation.

Documents are compared as sets of distinct five-word shingles. One pass over
the texts takes the minima of many hash functions. Bands of minima make
candidates; of each minimum only its low bits are kept, packed into a small
signature whose equal bits estimate the similarity. Pairs that the estimate
doesn't rule out are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.components import components
from martforge.llm.words import BYTE_FACTOR, WORD_FACTOR, Sums, by_slice, mix, packed, ranges, runs_of, split
from martforge.runtime import stored

#: Cells of a table of documents and shingles up to which overlaps are a matrix product.
DENSE = 1 << 24
#: Documents of a larger group, about, that all of its blocks hold.
PIVOTS = 32
#: Side of the documents of a group that is a single block.
ALONE = 2
#: Bits kept of each minimum, and the bit pairs' lower halves.
BITS = 2
_LOW_HALVES = np.uint64(0x5555555555555555)


@dataclass(frozen=True)
class Rule:
    """What counts as near, and how candidates are found.

    With 25 bands of 5 minima, a pair at similarity 0.85 shares no band with
    probability 4e-7. `slack` is how far below the threshold an estimate may
    lie before a pair is ruled out: five standard errors of 128 minima.
    A candidate group is compared in blocks of about `block` documents or
    `block_shingles` shingles.
    """

    percent: int = 85
    shingle: int = 5
    bands: int = 25
    band_rows: int = 5
    minima: int = 128
    slack: float = 0.21
    block: int = 1024
    block_shingles: int = 1 << 22


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of each text in lower case, and their count by text.

    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    words = split(texts, lower=True)
    n = words.counts
    count = np.where(n == 0, 0, np.maximum(n - size + 1, 1))
    sums = Sums(words.hashes(), WORD_FACTOR)
    return sums.runs(ranges(words.first[:-1], count), np.repeat(np.minimum(n, size), count)), count


def _distinct(hashes: np.ndarray, count: np.ndarray) -> list[np.ndarray]:
    at = np.concatenate([[0], np.cumsum(count)])
    return [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]


def _lists(rows: np.ndarray) -> pa.Array:
    """A list for each row of a table of numbers."""
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


def signatures(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """One row a document: (doc_id, n_shingles, set_key, bands, signature).

    set_key names the set itself; equal sets have equal keys.
    """

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, count = shingle_sets(batch.column("text"), rule.shingle)
        sets = _distinct(hashes, count)
        full = np.flatnonzero(count)
        begins = (np.cumsum(count) - count)[full]
        least = np.zeros((len(count), rule.minima), np.uint64)
        if len(full):
            for k in range(rule.minima):
                turned = (hashes ^ np.uint64((k + 1) * WORD_FACTOR % 2**64)) * np.uint64(pow(BYTE_FACTOR, k + 1, 2**64))
                least[full, k] = np.minimum.reduceat(turned, begins)
        least = mix(least)
        bands = np.stack([Sums(least[:, b * rule.band_rows : (b + 1) * rule.band_rows].ravel(), WORD_FACTOR).runs(np.arange(len(count)) * rule.band_rows, rule.band_rows) + np.uint64(b) for b in range(rule.bands)], 1)
        low = (least & np.uint64(2**BITS - 1)).reshape(len(count), -1, 64 // BITS)
        bits = np.bitwise_or.reduce(low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)), axis=2)
        keys = [f"{len(s)}-{int(np.add.reduce(s)):x}-{int(np.bitwise_xor.reduce(mix(s))):x}" for s in sets]
        return pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array(keys),
                "bands": _lists(bands.view(np.int64)),
                "signature": _lists(bits.view(np.int64)),
            }
        )

    schema = "doc_id long, n_shingles long, set_key string, bands array<long>, signature array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(by_slice(sign), schema)


def _similarity(unequal, minima: int):
    """From minima that differ in their low bits, corrected for those that agree by chance."""
    chance = 2.0**-BITS
    return (1 - unequal / minima - chance) / (1 - chance)


def estimated(signature: np.ndarray, others: np.ndarray, minima: int) -> np.ndarray:
    """Similarity of one signature to each of `others`."""
    differ = signature ^ others
    return _similarity(np.bitwise_count((differ | (differ >> np.uint64(1))) & _LOW_HALVES).sum(1), minima)


def estimated_between(a: str, b: str, minima: int) -> Column:
    """The same between two columns."""
    differ = [F.col(a)[k].bitwiseXOR(F.col(b)[k]) for k in range(minima * BITS // 64)]
    unequal = [F.bit_count(d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(F.lit(int(_LOW_HALVES)))) for d in differ]
    return _similarity(reduce(add, unequal), minima)


class _Overlaps:
    """How many shingles sets have in common. A shingle of one set only is in no overlap and left out."""

    def __init__(self, sets: list[np.ndarray]):
        _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times > 1
        inside = shared[number]
        self.number = (np.cumsum(shared) - 1)[number[inside]]
        of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[inside]
        self.first = np.searchsorted(of, np.arange(len(sets) + 1))
        self.width, self.table = int(shared.sum()), None
        if len(sets) * self.width <= DENSE:
            held = np.zeros((len(sets), self.width), np.float32)
            held[of, self.number] = 1
            self.table = held @ held.T

    def of(self, here: int, others: np.ndarray) -> np.ndarray:
        if self.table is not None:
            return self.table[here, others]
        mine = np.zeros(self.width, np.int64)
        numbers = lambda k: self.number[self.first[k] : self.first[k + 1]]
        mine[numbers(here)] = 1
        return np.array([mine[numbers(k)].sum() for k in others], np.int64)


def _links(sets: list[np.ndarray], bits: np.ndarray, side: np.ndarray | None, rule: Rule) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Confirmed links, as few as connect what belongs together, and the first document each one is connected with.

    Walks from document to document and compares each with those not reached
    yet. With `side`, only pairs of unequal sides are compared.
    """
    size = np.array([len(s) for s in sets])
    overlaps, left, top, links = _Overlaps(sets), np.ones(len(sets), bool), np.arange(len(sets)), []
    for start in range(len(sets)):
        queue = [start] if left[start] else []
        left[start] = False
        while queue and left.any():
            here = queue.pop()
            near = left & (np.minimum(size, size[here]) * 100 >= rule.percent * np.maximum(size, size[here]))
            near = np.flatnonzero(near if side is None else near & (side != side[here]))
            near = near[estimated(bits[here], bits[near], rule.minima) >= rule.percent / 100 - rule.slack]
            both = overlaps.of(here, near)
            near = near[100 * both >= rule.percent * (size[here] + size[near] - both)]
            left[near], top[near] = False, start
            queue.extend(near.tolist())
            links += [(here, int(other)) for other in near]
    return top, links


def _units(rows: DataFrame, find: Callable[[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Links (a, b) that `find` gives for each unit of `rows` (unit, doc_id, side, signature, shingles)."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs_of(batches, "unit"):
            unit = unit.combine_chunks()
            sets = [np.frombuffer(x, np.uint64) for x in unit["shingles"].to_pylist()]
            bits = unit["signature"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(sets), -1)
            found = find(unit["doc_id"].to_numpy(), sets, bits, unit["side"].to_numpy())
            yield pa.record_batch({"a": found[:, 0], "b": found[:, 1]})

    rows = rows.select("unit", "doc_id", "side", "signature", "shingles")
    return rows.repartition("unit").sortWithinPartitions("unit", "side", "doc_id").mapInArrow(confirm, "a long, b long")


def _in_blocks(sets: DataFrame, rule: Rule) -> DataFrame:
    """Links inside each block, and for blocks of larger groups (a, a) for each document not settled yet.

    Each block of a larger group also holds the same few documents of the group,
    the pivots. Settled is what a block connects with the largest part of them.
    """

    def find(ids: np.ndarray, sets: list[np.ndarray], bits: np.ndarray, side: np.ndarray) -> np.ndarray:
        top, links = _links(sets, bits, None, rule)
        pairs = ids[np.array(links, np.int64).reshape(-1, 2)]
        if (side == ALONE).all():
            return pairs
        open_ids = ids
        if pivots := int((side == 0).sum()):
            # The pivots among themselves form the same parts in every block.
            parts, _ = _links(sets[:pivots], bits[:pivots], None, rule)
            open_ids = ids[top != top[np.argmax(np.bincount(parts))]]
        return np.concatenate([pairs, np.stack([open_ids, open_ids], 1)])

    each_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("documents")) < PIVOTS)
    rows = sets.withColumn("pivot", pivot)
    own = rows.where("not pivot").withColumn("side", F.when(F.col("blocks") > 1, 1).otherwise(ALONE))
    rows = own.unionByName(rows.where("pivot").withColumn("block", each_block).withColumn("side", F.lit(0)))
    return _units(rows.withColumn("unit", F.xxhash64("component", "block")), find)


def _across_blocks(sets: DataFrame, unsettled: DataFrame, rule: Rule) -> DataFrame:
    """Links between each unsettled document and those of its group's other blocks."""

    def find(ids: np.ndarray, sets: list[np.ndarray], bits: np.ndarray, side: np.ndarray) -> np.ndarray:
        return ids[np.array(_links(sets, bits, side, rule)[1], np.int64).reshape(-1, 2)]

    rows = sets.where("blocks > 1").join(unsettled.withColumn("open", F.lit(True)), "doc_id", "left")
    asking = rows.where("open").groupBy("component").agg(F.collect_set("block").alias("asking"))
    # Of two blocks whose documents are both unsettled, only one asks the other.
    asked = rows.join(asking, "component").withColumn("by", F.explode("asking")).where("by != block and (open is null or by < block)")
    asked = asked.withColumn("unit", F.xxhash64("component", "by", "block")).withColumn("side", F.lit(1))
    asks = rows.where("open").withColumn("to", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("to != block")
    asks = asks.withColumn("unit", F.xxhash64("component", "block", "to")).withColumn("side", F.lit(0))
    columns = ["unit", "doc_id", "side", "signature", "shingles"]
    return _units(asks.select(columns).union(asked.select(columns)), find)


def near_duplicates(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Group the documents (doc_id, text) that are linked by near-equal texts.

    Returns (doc_id, n_shingles, component_id, kept): the size of the
    document's shingle set, the smallest doc_id it is linked with directly or
    through others, and whether the document is that one. Null and blank texts
    have no shingle and are linked with nothing. Rows that repeat a doc_id are
    one document: they share links and verdict. A null doc_id takes no part:
    component_id is null and the row is kept.

    Equal sets are merged first, so thousands of exact copies are one candidate.
    Sets that share a band form groups, but two that alone share it only if
    their signatures are near. A group is compared in blocks; what a block
    doesn't connect with the group's main part then meets all other blocks, so no
    link is lost and no task holds a whole large group.
    """
    signed = stored(signatures(docs, rule), "signatures")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    distinct = full.groupBy("set_key").agg(F.min_by(F.struct("doc_id", "n_shingles", "signature", "bands"), "doc_id").alias("d"))
    distinct = stored(distinct.select("set_key", "d.*"), "distinct-sets")

    banded = distinct.select("doc_id", "signature", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min_by(F.struct(F.col("doc_id").alias("b"), F.col("signature").alias("hub")), "doc_id").alias("h"), F.count("*").alias("n"))
    met = banded.join(hubs.where("n > 1").select("band", "n", "h.*"), "band").where("doc_id != b")
    near = estimated_between("signature", "hub", rule.minima) >= rule.percent / 100 - rule.slack
    candidates = stored(components(met.where((F.col("n") > 2) | near).select(F.col("doc_id").alias("a"), "b")).toDF("doc_id", "component"), "candidates")

    def shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = _distinct(*shingle_sets(batch.column("text"), rule.shingle))
        return pa.record_batch({name: batch.column(name) for name in batch.schema.names if name != "text"} | {"shingles": packed(sets)})

    sought = candidates.join(distinct.select("doc_id", "n_shingles", "signature"), "doc_id")
    count = F.greatest(F.count("*") / rule.block, F.sum("n_shingles") / rule.block_shingles)
    blocks = sought.groupBy("component").agg(F.count("*").alias("documents"), F.ceil(count).alias("blocks"))
    sought = sought.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")).drop("n_shingles")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(sought, "doc_id")
    schema = "doc_id long, component long, signature array<long>, documents long, blocks long, block long, shingles binary"
    sets = stored(texts.select("doc_id", "text", "component", "signature", "documents", "blocks", "block").mapInArrow(by_slice(shingles), schema), "shingle-sets")

    links = stored(_in_blocks(sets, rule), "links")
    unsettled = links.where("a = b").select(F.col("a").alias("doc_id")).distinct()
    if not unsettled.isEmpty():
        links = links.union(_across_blocks(sets, unsettled, rule))
    found = components(links).toDF("first", "component_id")
    firsts = distinct.select("set_key", F.col("doc_id").alias("first")).join(found, "first", "left")
    result = signed.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_key")).alias("set_key"))
    result = result.join(firsts, "set_key", "left").withColumn("component_id", F.coalesce("component_id", "first", "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
