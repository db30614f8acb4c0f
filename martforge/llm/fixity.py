"""Fixity audit of replicated WARC archives with hash trees.

Every record is hashed once in each replica. The hashes of the records in a
range of file offsets, in order, are hashed again, then those of neighbouring
ranges, up to one root a file. Replicas with equal roots hold equal bytes;
below unequal ones only the branches that differ are followed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.runtime import stored

#: Offsets in a lowest range, and children of a higher one, as powers of two.
RANGE_BITS = 16
CHILD_BITS = 4


def warc_records(pages: DataFrame, files: int | None = None, file_bytes: int = 1 << 30) -> DataFrame:
    """Lay web pages (page_id, url, html) out as WARC response records: (file, at, record).

    `at` is the record's offset in its file. Pages go to files by a hash of the
    page, as many files as `file_bytes` asks for. A null url or html is empty.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "")
    name = F.sha2(F.concat_ws("\n", F.col("page_id").cast("string"), url, F.coalesce("html", F.lit(""))), 256)
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:sha256:"), name, F.lit(">\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    rows = pages.select("page_id", F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"), F.xxhash64(name).alias("key"))
    if files is None:
        files = (rows.agg(F.sum(F.octet_length("record"))).first()[0] or 0) // file_bytes + 1
    # Offsets are prefix sums, taken within 64 parts of each file and then over the parts.
    rows = rows.withColumn("file", F.pmod("key", F.lit(files))).withColumn("part", F.pmod(F.shiftright("key", 32), F.lit(64)))
    within = Window.partitionBy("file", "part").orderBy("key", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("file", "part").agg(F.sum(F.octet_length("record")).alias("bytes"))
    starts = sizes.select("file", "part", (F.sum("bytes").over(Window.partitionBy("file").orderBy("part")) - F.col("bytes")).alias("before"))
    at = F.coalesce(F.sum(F.octet_length("record")).over(within), F.lit(0)) + F.col("before")
    rows = rows.join(F.broadcast(starts) if files <= 10_000 else starts, ["file", "part"])
    return rows.select(F.format_string("part-%06d.warc", "file").alias("file"), at.alias("at"), "record")


def _parent(level: int) -> Column:
    """The range of a node: of a record by its offset, of a range by its number."""
    return F.shiftright("node", CHILD_BITS if level else RANGE_BITS)


def hash_tree(records: DataFrame, depth: int) -> list[DataFrame]:
    """`depth` levels of the trees over the records (file, at, record), the records' hashes first.

    Each level is (file, node, hash). A node of the first level is an offset.
    """
    leaf = F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256)
    rows = records.select(F.coalesce("file", F.lit("")).alias("file"), F.coalesce("at", F.lit(-1)).cast("long").alias("node"), leaf.alias("hash"))
    levels = [stored(rows, "hashes")]
    while len(levels) < depth:
        children = levels[-1].withColumn("in", _parent(len(levels) - 1)).groupBy("file", "in")
        ordered = F.sort_array(F.collect_list(F.struct("node", "hash")))
        joined = F.concat_ws("\n", F.transform(ordered, lambda x: F.concat_ws(" ", x["node"].cast("string"), x["hash"])))
        levels.append(stored(children.agg(F.sha2(joined, 256).alias("hash")).withColumnRenamed("in", "node"), "hashes"))
    return levels


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records that differ between two replicas (file, at, record): (file, at, left_hash, right_hash).

    A hash is null where a replica has no record at the offset. Equal replicas
    give no rows. Null records count as empty, a null offset as -1, a null file
    name as ''. Several records at one offset are compared as a set of hashes.
    """
    last = left.select("at").union(right.select("at")).agg(F.max("at")).first()[0] or 0
    # So many levels that the highest range holds every offset.
    depth = 2 + max(0, -((RANGE_BITS - int(last).bit_length()) // CHILD_BITS))
    trees = [hash_tree(side, depth) for side in (left, right)]
    suspects = None
    for level in reversed(range(depth)):
        sides = []
        for tree, name in zip(trees, ("left_hash", "right_hash"), strict=True):
            nodes = tree[level]
            if suspects is not None:
                nodes = nodes.withColumn("in", _parent(level)).join(suspects, ["file", "in"], "left_semi")
            sides.append(nodes.groupBy("file", "node").agg(F.concat_ws(" ", F.array_sort(F.collect_list("hash"))).alias(name)))
        unequal = sides[0].join(sides[1], ["file", "node"], "full").where("not (left_hash <=> right_hash)")
        if level:
            suspects = stored(unequal.select("file", F.col("node").alias("in")), "suspects")
    return unequal.withColumnRenamed("node", "at")
