"""Exact search for the vectors with the largest inner products.

All vectors are grouped by length into buckets, and the buckets are dealt to
groups. A block of queries visits the buckets of a group from the longest
vectors down. Its scores so far give each query a threshold, and that, over the
lengths, a cosine that a vector of the bucket must reach. A high cosine prunes
by one coordinate, a low one by length; only what is left is multiplied out.
The best of all groups are then ranked together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.runtime import stored


@dataclass(frozen=True)
class Rule:
    """Results a query, vectors in a bucket, queries in a block, and the cosine from which a coordinate prunes."""

    top: int = 20
    bucket: int = 1024
    block: int = 8192
    high: float = 0.8


class Bucket:
    """Vectors of similar length, sorted by length, with each coordinate's order for look-ups."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors * vectors).sum(1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.directions = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def long_enough(self, least: float) -> int:
        """How many vectors have at least this length."""
        return int(np.searchsorted(-self.lengths, -least * (1 - 1e-9), side="right"))

    def towards(self, axis: int, values: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Vectors whose coordinate `axis` allows one of the cosines to a unit vector with the value beside it."""
        if axis not in self.sorted:
            order = np.argsort(self.directions[:, axis])
            self.sorted[axis] = order, self.directions[order, axis]
        order, found = self.sorted[axis]
        # The angle to the axis differs from the query's by no more than the angle to the query.
        own, apart = np.arccos(np.clip(values, -1, 1)), np.arccos(np.minimum(cosines, 1) * (1 - 1e-12))
        low, high = np.cos(np.minimum(np.pi, own + apart)).min(), np.cos(np.maximum(0, own - apart)).max()
        return order[np.searchsorted(found, low - 1e-7) : np.searchsorted(found, high + 1e-7, side="right")]


class Best:
    """The best results of a block of queries so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, top: int, high: float):
        self.ids, self.vectors, self.top, self.high = ids, vectors, top, high
        self.lengths = np.sqrt((vectors * vectors).sum(1))
        self.axis = np.abs(vectors).argmax(1) if vectors.shape[1] else np.zeros(len(ids), np.int64)
        self.along = vectors[np.arange(len(ids)), self.axis] / np.maximum(self.lengths, 1e-300) if vectors.shape[1] else np.zeros(len(ids))
        self.found = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
        self.least = np.full(len(ids), -np.inf)

    def add(self, queries: np.ndarray, bucket: Bucket, rows: np.ndarray | slice) -> None:
        """Multiply the queries by these vectors of the bucket and keep the best."""
        products, ids = self.vectors[queries] @ bucket.vectors[rows].T, bucket.ids[rows]
        good = products >= self.least[queries, None]
        for k in np.flatnonzero(good.any(1)):
            query, pick = queries[k], np.flatnonzero(good[k] & (ids != self.ids[queries[k]]))
            scores = np.concatenate([self.found[query][0], products[k, pick]])
            if len(scores) > self.top:
                # All that tie with the last place stay until ids decide.
                reached = scores >= np.partition(scores, -self.top)[-self.top]
            else:
                reached = np.ones(len(scores), bool)
            scores, own = scores[reached], np.concatenate([self.found[query][1], ids[pick]])[reached]
            order = np.lexsort((own, -scores))[: self.top]
            self.found[query] = scores[order], own[order]
            if len(order) == self.top:
                self.least[query] = scores[order[-1]]

    def visit(self, bucket: Bucket) -> None:
        reach = self.lengths * bucket.lengths[0]
        open_ = np.flatnonzero(reach * (1 + 1e-9) >= self.least)
        cosine = np.where(reach > 0, self.least / np.maximum(reach, 1e-300), -1)
        narrow = open_[cosine[open_] >= self.high]
        # Queries that point along the same half-axis look up one stretch of vectors.
        sides = self.axis[narrow] * 2 + (self.along[narrow] < 0)
        for side in np.unique(sides):
            some = narrow[sides == side]
            self.add(some, bucket, bucket.towards(int(side) // 2, self.along[some], cosine[some]))
        wide = open_[cosine[open_] < self.high]
        if len(wide):
            needed = np.where(self.least[wide] > 0, self.least[wide] / np.maximum(self.lengths[wide], 1e-300), 0)
            self.add(wide, bucket, slice(0, bucket.long_enough(float(needed.min()))))


def top_inner_products(vectors: DataFrame, queries: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """For each query the vectors with the highest inner products: (query_id, rank, vec_id, score).

    Both tables are (vec_id: long, vector: array<double> of whole numbers).
    Ranks begin at 1; equal scores go to the smaller vec_id. A vector isn't a
    result of the query with its own vec_id. Null vectors, those with a null or
    non-finite component and rows without vec_id take no part; of vectors of
    unequal sizes the missing components are 0. Sums stay exact up to 2**53.
    Repeated rows are results of their own.
    """
    sound = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    points = stored(vectors.where(sound).select("vec_id", "vector", squares.alias("square")), "points")
    asked = queries.where(sound).select("vec_id", "vector")
    buckets = points.count() // rule.bucket + 1
    blocks = asked.count() // rule.block + 1
    # Blocks times groups make the tasks; each group has buckets enough for its thresholds to rise.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(1, min(buckets // 4, tasks // blocks))

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for a bucket of sorted vectors."""
        held: list[tuple] = []
        for batch in batches:
            held += zip(*(batch.column(k).to_pylist() for k in ("vec_id", "vector", "square")), strict=True)
            while len(held) >= rule.bucket:
                yield bundled(held[: rule.bucket])
                held = held[rule.bucket :]
        if held:
            yield bundled(held)

    def bundled(rows: list[tuple]) -> pa.RecordBatch:
        ids, values, squares = zip(*rows, strict=True)
        size = max(map(len, values))
        matrix = np.array([v + [0.0] * (size - len(v)) for v in values]).reshape(len(ids), size)
        return pa.record_batch({"longest": [max(squares)], "ids": [np.array(ids, np.int64).tobytes()], "matrix": [matrix.tobytes()], "size": pa.array([size], pa.int32())})

    ordered = points.repartitionByRange(buckets, F.col("square").desc(), "vec_id").sortWithinPartitions(F.col("square").desc(), "vec_id")
    bundles = ordered.mapInArrow(bundle, "longest double, ids binary, matrix binary, size int")
    # Range k holds the k-th longest vectors, so that each group gets long and short ones.
    bundles = bundles.withColumn("group", F.spark_partition_id() % groups)
    bundles = bundles.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("query", F.lit(False))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def ask(table: pa.Table) -> pa.Table:
        # In a fixed order, for a query is known by its place in the block.
        rows = sorted(zip(table["vec_id"].to_pylist(), table["vector"].to_pylist(), strict=True))
        one = pa.Table.from_batches([bundled([(*row, float("inf")) for row in rows])])
        return one.append_column("block", table["block"][:1]).append_column("query", pa.array([True]))

    asked = asked.groupBy("block").applyInArrow(ask, "longest double, ids binary, matrix binary, size int, block int, query boolean")
    asked = asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, at = None, None
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                ids, matrix = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["matrix"]).reshape(len(row["ids"]) // 8, row["size"])
                if (row["block"], row["group"]) != at:
                    yield from results(best, at)
                    best, at = None, (row["block"], row["group"])
                if row["query"]:
                    best = Best(ids, matrix, rule.top, rule.high)
                elif best is not None:
                    size = max(matrix.shape[1], best.vectors.shape[1])
                    best.vectors = np.pad(best.vectors, ((0, 0), (0, size - best.vectors.shape[1])))
                    best.visit(Bucket(ids, np.pad(matrix, ((0, 0), (0, size - matrix.shape[1])))))
        yield from results(best, at)

    def results(best: Best | None, at: tuple[int, int] | None) -> Iterator[pa.RecordBatch]:
        if best is not None:
            counts = [len(ids) for _, ids in best.found]
            scores, ids = (np.concatenate([found[k] for found in best.found]) for k in (0, 1))
            place = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
            yield pa.record_batch({"block": np.full(len(ids), at[0], np.int32), "place": place, "query_id": np.repeat(best.ids, counts), "vec_id": ids.astype(np.int64), "score": scores.astype(np.int64)})

    # Queries come first, as the longest of all.
    meeting = bundles.unionByName(asked).repartition(blocks * groups, "block", "group")
    meeting = meeting.sortWithinPartitions("block", "group", F.col("query").desc(), F.col("longest").desc())
    found = meeting.mapInArrow(search, "block int, place int, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("block", "place").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= rule.top).select("query_id", "rank", "vec_id", "score")
