"""Mix the sources of a corpus to target weights, measured in words.

Every document gets a random-looking key from a hash. Within a source, the
documents in key order are taken until the source's share is used up, over
several epochs if the share is larger than the source. The cut lies where the
prefix sum of words reaches the share: sums of key ranges find the range, and
only that range is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.words import WORD, word_count
from martforge.runtime import stored

#: A source's keys are summed in so many ranges.
RANGES = 4096


def targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3) -> DataFrame:
    """Words each source gives to the mix: (source, source_size, target).

    Takes one row a source (source, source_size). Sources in code point order,
    null last, weigh as `weights` says, from the start again after its end. They
    share all words by weight, but none gives more than `epochs` times its own;
    what is over goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    most = F.col("source_size") * epochs
    rows = sizes.withColumn("weight", weight).withColumn("most", most).withColumn("full_at", most / F.col("weight"))
    # With those at their most that fill up first, what does one unit of weight give to the rest?
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    over = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn("unit", (F.sum("source_size").over(everything) - over) / rest)
    share = F.max("unit").over(everything) * F.col("weight")
    return rows.select("source", "source_size", F.least(F.col("most").cast("double"), share).alias("target"))


def cuts(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3) -> DataFrame:
    """Where each source's share ends: its targets, whole epochs, and the cut in the last one.

    Documents with a key below `cut_key` are taken once more, those at it give
    `cut_words` words more.
    """
    rows = docs.select("source", _key(), word_count().alias("size"))
    ranges = rows.groupBy("source", F.shiftrightunsigned("key", 52).alias("range")).agg(F.sum("size").alias("words"))
    shares = targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, epochs)
    # In whole words first, or a rest just below the source's size would round up to an epoch that no cut lies in.
    owed = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(owed / F.col("source_size"))).otherwise(0)
    shares = shares.withColumn("whole", whole).withColumn("left", owed - F.col("whole") * F.col("source_size"))

    along = Window.partitionBy("source").orderBy("range")
    ranges = ranges.withColumn("before", F.sum("words").over(along) - F.col("words")).withColumnRenamed("source", "of")
    last = shares.join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("words")), "left").drop("of")

    sought = last.where("range is not null").select(F.col("source").alias("of"), F.col("range").alias("in_range"), "before", "left")
    # Rows with equal keys are alike in id and text and give their words evenly.
    inside = rows.join(sought, F.col("source").eqNullSafe(F.col("of")) & (F.shiftrightunsigned("key", 52) == F.col("in_range")))
    inside = inside.groupBy("of", "key", "before", "left").agg(F.sum("size").alias("words"), F.count("*").alias("alike"))
    upto = F.col("before") + F.sum("words").over(Window.partitionBy("of").orderBy("key"))
    ends = inside.withColumn("upto", upto).where("upto > left and upto - words <= left")
    ends = ends.select("of", F.col("key").alias("cut_key"), F.floor((F.col("left") - F.col("upto") + F.col("words")) / F.col("alike")).alias("cut_words"))
    return last.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "source_size", "target", "whole", "cut_key", "cut_words")


def _key():
    return F.xxhash64("doc_id", "text").alias("key")


def _cut(docs: DataFrame, weights: tuple[int, ...], epochs: int) -> DataFrame:
    """Each row as the struct `doc`, with its source's cut beside it and what it gives."""
    # Spark knows a stored table's size: with few sources it is broadcast, and the texts stay where they are.
    ends = stored(cuts(docs, weights, epochs), "source-cuts").withColumnRenamed("source", "of")
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("from"), _key(), word_count().alias("size"))
    rows = rows.join(ends, F.col("from").eqNullSafe(F.col("of"))).drop("of", "from")
    # Keys are ordered as unsigned numbers, as their ranges are.
    order = lambda name: F.struct(F.shiftrightunsigned(name, 52), F.col(name))
    return rows.withColumns({
        "again": F.coalesce(order("key") < order("cut_key"), F.lit(False)),
        "part": F.when(F.col("key") == F.col("cut_key"), F.col("cut_words")).otherwise(0),
    })


def mixed_words(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3) -> DataFrame:
    """What each document gives: (doc_id, size, source_size, target, taken), one row a document.

    Sizes are words; a null or blank text has none and gives none. A null
    source is a source like any other.
    """
    taken = F.col("size") * (F.col("whole") + F.col("again").cast("int")) + F.col("part")
    return _cut(docs, weights, epochs).select("doc.doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3) -> DataFrame:
    """The mixed corpus, with the columns of `docs` (doc_id, text, source, ...).

    A document occurs once for each epoch that takes it. The one at a source's
    cut occurs once more with only the words that its source still owes. Texts
    without words occur as often as their source's others.
    """
    first_words = F.expr(f"regexp_extract(doc.text, concat('^(?:[\\\\x20\\\\x09-\\\\x0D]*+{WORD.replace(chr(92), chr(92) * 2)}+){{', part, '}}+'), 0)")
    rows = _cut(docs, weights, epochs)
    copies = F.array_repeat(F.lit(False), (F.col("whole") + F.col("again").cast("int")).cast("int"))
    copies = F.when(F.col("part") > 0, F.array_append(copies, F.lit(True))).otherwise(copies)
    rows = rows.select("doc", "part", F.explode(copies).alias("short"))
    text = F.when(F.col("short"), first_words).otherwise(F.col("doc.text")).alias("text")
    kept = [text if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns]
    return rows.select(*kept)
