"""Spread documents over shards of equal size and keep linked ones together.

Balanced label propagation: every document starts in a shard given by a hash.
In each round a document asks to join the shard where most of its linked
documents with smaller ids are. Quotas keep the shards even: as many documents
go from one shard to another as come back, where documents without links fill
in for missing ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.runtime import stored

#: Places in a shard are counted in so many parts, each numbered by itself.
PARTS = 256


def equal_text_links(docs: DataFrame) -> DataFrame:
    """Links (a, b) from each document to the first one with the same text, b < a. Null texts have none."""
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.struct(F.xxhash64("text"), F.crc32(F.encode("text", "UTF-8")), F.octet_length("text")).alias("same"))
    first = texts.groupBy("same").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return texts.join(first, "same").where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct()


def _unit(*columns):
    """A hash of the columns as a number from 0 to below 1."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / (1 << 30)


def _quotas(wishes: DataFrame) -> DataFrame:
    """For each pair of shards, the part of the wishes that is met, and of unlinked documents sent back.

    Takes (here, there, n) with a null `there` for unlinked documents. At most
    one row for a pair of shards goes in and out.
    """
    asked = wishes.where("there is not null and here != there")
    back = asked.select(F.col("there").alias("here"), F.col("here").alias("there"), F.col("n").alias("back"))
    free = wishes.where("there is null").select(F.col("here").alias("there"), F.col("n").alias("free"))
    pairs = asked.join(back, ["here", "there"], "left").join(free, "there", "left").na.fill(0, ["back", "free"])
    short = F.greatest(F.col("n") - F.col("back"), F.lit(0))
    pairs = pairs.withColumn("short", short).withColumn("shorts", F.sum("short").over(Window.partitionBy("there")))
    sent = F.when(F.col("shorts") > 0, F.col("short") * F.least(F.lit(1.0), F.col("free") / F.col("shorts"))).otherwise(0.0)
    pairs = pairs.withColumn("sent", sent)
    return pairs.select("here", "there", ((F.least("n", "back") + F.col("sent")) / F.col("n")).alias("met"), F.when(F.col("free") > 0, F.col("sent") / F.col("free")).otherwise(0.0).alias("sent"))


def propagate(ids: DataFrame, links: DataFrame, shards: int, rounds: int) -> DataFrame:
    """A shard for each doc_id, near even: (doc_id, shard, linked)."""
    ends = links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().withColumn("linked", F.lit(True))
    labels = ids.distinct().join(ends, "doc_id", "left").na.fill(False, ["linked"])
    labels = stored(labels.withColumn("shard", F.floor(_unit("doc_id") * shards).cast("int")), "labels")
    links = stored(links, "links")
    for turn in range(rounds):
        votes = links.join(labels.select(F.col("doc_id").alias("b"), "shard"), "b").groupBy("a", "shard").agg(F.count("*").alias("n"))
        wishes = votes.groupBy(F.col("a").alias("doc_id")).agg(F.max_by("shard", F.struct("n", -F.col("shard"))).alias("there"))
        now = labels.join(wishes, "doc_id", "left").withColumn("there", F.when(F.col("linked"), F.coalesce("there", "shard")))
        quotas = _quotas(now.groupBy(F.col("shard").alias("here"), "there").agg(F.count("*").alias("n")))
        met = quotas.select(F.col("here").alias("shard"), "there", "met")
        # Of a shard's unlinked documents, the first part of the hash range goes to one shard, the next to another.
        along = Window.partitionBy("there").orderBy("here")
        returned = quotas.withColumn("upto", F.sum("sent").over(along)).groupBy(F.col("there").alias("shard")).agg(F.sort_array(F.collect_list(F.struct("upto", "here"))).alias("returned"))
        # Both tables have at most one row for a pair of shards.
        now = now.join(F.broadcast(met), ["shard", "there"], "left").join(F.broadcast(returned), "shard", "left")
        draw = _unit("doc_id", F.lit(turn + 1))
        sent = F.try_element_at(F.filter("returned", lambda x: x["upto"] > draw), F.lit(1))["here"]
        moved = F.when(F.col("linked") & (draw < F.col("met")), F.col("there")).when(~F.col("linked"), sent)
        labels = stored(now.select("doc_id", F.coalesce(moved, "shard").alias("shard"), "linked"), "labels")
    return labels


def shard_documents(docs: DataFrame, shards: int = 16, rounds: int = 3, links: DataFrame | None = None) -> DataFrame:
    """Put documents (doc_id, text) into `shards` shards whose counts differ by one at most.

    Returns (doc_id, size, text_crc32, shard, slot): UTF-8 bytes of the text and
    one, a checksum of the text, the shard from 0, and the place in the shard
    from 0 without gaps. `links` (a, b with b < a) names documents that belong
    together, by default those with equal texts. A null text has no bytes.
    Repeated rows each get a place; rows that share a doc_id stay near each
    other. Rows without doc_id are placed like documents without links.

    After the last round the shards are laid end to end, linked documents in the
    middle of each, and cut into exactly even parts.
    """
    links = equal_text_links(docs) if links is None else links
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    labels = propagate(rows.where("doc_id is not null").select("doc_id"), links, shards, rounds)
    name = F.struct("doc_id", "text_crc32", "size")
    own = F.floor(_unit("doc_id", "text_crc32") * shards).cast("int")
    side = F.pmod(F.xxhash64("text_crc32", "doc_id"), F.lit(2)) * 2
    placed = rows.join(labels, "doc_id", "left").withColumn("at", F.coalesce("shard", own) * 3 + F.when(F.col("linked"), 1).otherwise(side))
    placed = placed.withColumn("part", (F.col("at") * PARTS + F.pmod(F.xxhash64(name), F.lit(PARTS))).cast("int")).drop("shard", "linked", "at")
    placed = stored(placed, "placed")
    # One row for each part of a shard, however many documents there are.
    counts = placed.groupBy("part").agg(F.count("*").alias("n"))
    everything = Window.orderBy("part")
    starts = counts.select("part", (F.sum("n").over(everything) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(name)) - 1
    numbered = placed.withColumn("place", place).join(F.broadcast(starts), "part").withColumn("place", F.col("place") + F.col("before"))
    # Shard s begins at the place s * total / shards, rounded up.
    numbered = numbered.withColumn("shard", F.expr(f"cast((place * {shards}) div total as int)"))
    slot = F.col("place") - F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot.cast("long").alias("slot"))
