"""The trie of all conversation beginnings, from bitmaps of who says what at which turn.

Conversations are dealt into shards by ranges of conv_id. A shard's index has a
bitmap for each position and turn: the conversations that have this turn there.
Starting with all conversations, a node's bitmap is intersected with those of the
next position, which gives its children. The shards' nodes are then merged by
the digest of their whole path, so no task holds more than a shard, however many
conversations share a beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.words import packed
from martforge.runtime import stored

STEPS = "array<struct<turn: binary, chars: long>>"
NODES = "shard long, place long, above long, node binary, depth long, chars long, first_id long, n_convs long, inner boolean, ends binary"
_ROOT = hashlib.sha256().digest()[:16]


@dataclass(frozen=True)
class Rule:
    """A shard is closed at so many conversations or turns; a longer conversation is a shard of its own."""

    conversations: int = 4096
    turns: int = 1 << 16


def sequences(turns: DataFrame) -> DataFrame:
    """One row a conversation of `turns` (conv_id, turn, role, text): (conv_id, steps).

    A step holds a digest of role and text, and the text's length in code
    points. Steps are ordered by turn, null first; those that share a turn by
    role, first letters and digest. Null roles and texts are empty. Rows without
    conv_id are left out.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    digest = F.unhex(F.substring(F.sha2(whole, 256), 1, 32))
    step = F.struct(F.col("turn").cast("long").alias("at"), role.alias("role"), F.substring(text, 1, 32).alias("start"), digest.alias("turn"), F.length(text).cast("long").alias("chars"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), step.alias("step"))
    steps = F.transform(F.array_sort(F.collect_list("step"), _by_turn), lambda s: F.struct(s["turn"].alias("turn"), s["chars"].alias("chars")))
    return rows.groupBy("conv_id").agg(steps.alias("steps"))


def _by_turn(a, b):
    """Null turns first, then as structs compare."""
    key = lambda s: F.struct(s["at"].isNotNull(), s["at"], s["role"], s["start"], s["turn"])
    return F.when(key(a) < key(b), -1).when(key(a) > key(b), 1).otherwise(0)


class _Shard:
    """The nodes of some conversations, parents before children."""

    def __init__(self, convs: list[int], paths: list[list[tuple[bytes, int]]]):
        self.convs, self.paths = convs, paths
        self.index: dict[tuple[int, bytes], int] = {}
        going_on: dict[int, int] = {}
        for k, path in enumerate(paths):
            for depth, (turn, _) in enumerate(path):
                self.index[depth, turn] = self.index.get((depth, turn), 0) | 1 << k
                going_on[depth] = going_on.get(depth, 0) | 1 << k
        # above, node, depth, chars, smallest member, members, has children, ends
        self.rows: list[tuple] = []
        todo = [((1 << len(convs)) - 1, -1, _ROOT, 0, 0)]
        while todo:
            members, above, node, depth, chars = todo.pop()
            left = members & going_on.get(depth, 0)
            first = (members & -members).bit_length() - 1
            self.rows.append((above, node, depth, chars, convs[first], members.bit_count(), left > 0, self._ids(members & ~left)))
            above = len(self.rows) - 1
            while left:
                turn, chars = paths[(left & -left).bit_length() - 1][depth]
                child = left & self.index[depth, turn]
                todo.append((child, above, hashlib.sha256(node + turn).digest()[:16], depth + 1, chars))
                left &= ~child

    def _ids(self, members: int) -> np.ndarray:
        """conv_ids of a bitmap, ascending."""
        out = []
        while members:
            low = members & -members
            out.append(self.convs[low.bit_length() - 1])
            members ^= low
        return np.array(out, np.int64)

    def batch(self) -> pa.RecordBatch:
        above, node, depth, chars, first, n, inner, ends = zip(*self.rows, strict=True)
        size = len(self.rows)
        numbers = [np.full(size, self.convs[0]), np.arange(size), np.array(above), pa.array(node, pa.binary()), np.array(depth), np.array(chars), np.array(first), np.array(n), np.array(inner)]
        return pa.record_batch([*map(pa.array, numbers), packed(list(ends))], names=["shard", "place", "above", "node", "depth", "chars", "first_id", "n_convs", "inner", "ends"])


def _shards(rule: Rule):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convs, paths, turns = [], [], 0
        for batch in batches:
            for conv, steps in zip(batch.column("conv_id").to_pylist(), batch.column("steps"), strict=True):
                path = [(s["turn"], s["chars"]) for s in steps.as_py() or []]
                if convs and (len(convs) >= rule.conversations or turns + len(path) > rule.turns):
                    yield _Shard(convs, paths).batch()
                    convs, paths, turns = [], [], 0
                convs.append(conv)
                paths.append(path)
                turns += len(path)
        if convs:
            yield _Shard(convs, paths).batch()

    return run


def _below(table: pa.Table) -> pa.Table:
    """Sums over each node's subtree inside one shard. A node counts in the shard of its smallest member only."""
    table = table.sort_by("place")
    column = lambda name: table[name].to_numpy()
    above, own = column("above"), column("first_id") == column("conv_id")
    leaves = (own & ~column("inner")).astype(np.int64)
    saved = np.where(own, (column("n_convs") - 1) * column("chars"), 0)
    children = np.zeros(len(above), np.int64)
    for k in range(len(above) - 1, 0, -1):
        leaves[above[k]] += leaves[k]
        saved[above[k]] += saved[k]
        children[above[k]] += own[k]
    parent = pa.array(column("conv_id")[np.maximum(above, 0)], mask=above < 0)
    return table.select(["node", "conv_id", "depth", "n_convs"]).append_column("parent_conv_id", parent).append_column("n_children", pa.array(children)).append_column("n_leaves", pa.array(leaves)).append_column("saved_tokens", pa.array(saved))


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ends, read piece by piece in order."""
    node, digest = None, None
    for batch in batches:
        nodes, texts = [], []
        for at, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            text = ",".join(map(str, np.frombuffer(ends, np.int64).tolist())).encode()
            if at == node:
                digest.update(b"," + text)
                continue
            if node is not None:
                nodes.append(node)
                texts.append(digest.hexdigest())
            node, digest = at, hashlib.sha256(text)
        yield pa.record_batch({"node": pa.array(nodes, pa.binary()), "ends_sha256": pa.array(texts, pa.string())})
    if node is not None:
        yield pa.record_batch({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def prefix_trie(conversations: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """One row for each distinct beginning of the conversations (conv_id, steps), the empty one included.

    Takes one row a conversation, as `sequences` makes them; null steps are
    none. Returns conv_id (the smallest conversation that begins so), depth (in
    turns), parent_conv_id (of the beginning one turn shorter; null for the empty
    one), n_convs, n_children, n_leaves (longest beginnings that continue this
    one, itself included), saved_tokens (code points not stored again thanks to
    sharing, here and below) and ends_sha256 (of the decimal conv_ids that end
    here, ascending and joined by commas). No rows give none.
    """
    rows = conversations.select("conv_id", F.col("steps").cast(STEPS))
    rows = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    nodes = stored(rows.mapInArrow(_shards(rule), NODES), "trie-nodes")

    # Each shard's nodes learn from all shards, in one row a shard, what their beginning has in all.
    same = Window.partitionBy("node")
    everywhere = {"conv_id": F.min("first_id").over(same), "n_convs": F.sum("n_convs").over(same), "inner": F.max("inner").over(same)}
    known = nodes.drop("ends").withColumns(everywhere)
    parts = known.groupBy("shard").applyInArrow(_below, "node binary, conv_id long, depth long, n_convs long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long")
    alike = [F.first(name).alias(name) for name in ("conv_id", "depth", "parent_conv_id", "n_convs")]
    sums = [F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]
    merged = parts.groupBy("node").agg(*alike, *sums)

    ends = nodes.where("length(ends) > 0").select("node", "first_id", "shard", "ends")
    digests = ends.repartition("node").sortWithinPartitions("node", "shard").select("node", "ends").mapInArrow(_digests, "node binary, ends_sha256 string")
    none = F.lit(hashlib.sha256().hexdigest())
    return merged.join(digests, "node", "left").drop("node").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
