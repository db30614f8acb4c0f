"""Key operators for dimension building: name lookups, first/last row per key,
distributed dense numbering, insert-if-absent and latest-wins upserts.

Picking "the first row per key" is an aggregate (`min` of a struct whose
leading fields are the order), so Spark combines partially on the map side
before the shuffle: a hot key costs one row per map task, not one huge group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.clean import present
from martforge.runtime import stored

# Order keys sampled for each border between key ranges.
SAMPLED = 20


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def name_lookup(
    df: DataFrame, columns: Sequence[str], id_col: str, name_col: str
) -> DataFrame:
    """Distinct usable names of `columns` taken together, numbered 1..n.

    Names compare exactly (case, spaces and accents matter); null and '' are
    skipped.  Numbering follows binary string order.  All columns are read in
    one scan through an exploded array; the distinct names are stored before
    they are numbered.
    """
    names = (
        df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(name_col))
        .where(present(name_col))
        .distinct()
    )
    numbered = dense_row_number(stored(names, "names"), [name_col], out=id_col)
    return numbered.select(F.col(id_col).cast("int").alias(id_col), name_col)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Sequence[str],
    last: bool = False,
) -> DataFrame:
    """One row per key holding `values` of the first row by `order`.

    Remaining ties on `order` go to the smallest values, so the choice is
    deterministic.  Null keys form one group.  With `last=True` the greatest
    row wins instead (latest-wins upserts).
    """
    order_cols = [c.alias(f"__o{i}") for i, c in enumerate(_cols(order))]
    packed = F.struct(*order_cols, *[F.col(v) for v in values])
    pick = F.max(packed) if last else F.min(packed)
    return df.groupBy(*keys).agg(pick.alias("__pick")).select(
        *keys, *[F.col(f"__pick.{v}").alias(v) for v in values]
    )


def dense_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    out: str = "row_number",
    buckets: int | None = None,
) -> DataFrame:
    """Number all rows 1..n by `order` without gaps, at any scale.

    `order` is ascending with nulls first; pass negated measures or null flags
    for other directions (see `desc_key`).  Rows tied on the whole order get
    consecutive numbers in any order.

    A sample of the order keys gives the borders of `buckets` key ranges (as
    many as the session has shuffle partitions).  The borders are constants of
    the plan, so a row's bucket never changes.  Rows are numbered inside their
    bucket, and the counts of the buckets before it (one row a bucket) are
    added.  The input is read three times, twice for its order keys only, so
    store it first when it is costly to compute.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("__key", F.struct(*[c.alias(f"k{i}") for i, c in enumerate(_cols(order))]))
    located = keyed.withColumn("__bucket", _bucket(keyed, buckets))
    counts = located.groupBy("__bucket").count()
    starts = counts.select(
        "__bucket", (F.sum("count").over(Window.orderBy("__bucket")) - F.col("count")).alias("__before")
    )
    place = F.row_number().over(Window.partitionBy("__bucket").orderBy("__key"))
    return (
        located.withColumn("__place", place)
        .join(F.broadcast(starts), "__bucket")
        .withColumn(out, (F.col("__before") + F.col("__place")).cast("long"))
        .drop("__key", "__bucket", "__place", "__before")
    )


def _bucket(keyed: DataFrame, buckets: int) -> Column:
    """How many borders lie at or below `__key`: first among every 32nd, then among those after it."""
    kinds = [f.dataType for f in keyed.schema["__key"].dataType.fields]
    sample = keyed.select("__key").orderBy(F.rand(7)).limit(SAMPLED * buckets).orderBy("__key").collect()
    picked = [sample[len(sample) * k // buckets][0] for k in range(1, buckets)] if sample else []
    borders = [
        F.struct(*[F.lit(v).cast(kind).alias(f"k{i}") for i, (v, kind) in enumerate(zip(row, kinds, strict=True))])
        for row in dict.fromkeys(picked)
    ]
    if not borders:
        return F.lit(0)
    upto = lambda some: F.size(F.filter(some, lambda border: border <= F.col("__key")))
    group = F.greatest(upto(F.array(*borders[::32])), F.lit(1))
    groups = F.array(*[F.array(*borders[k : k + 32]) for k in range(0, len(borders), 32)])
    return (group - 1) * 32 + upto(F.element_at(groups, group))


def desc_key(c: Column | str, nulls_last: bool = True) -> list[Column]:
    """Order keys for a descending numeric measure, for `dense_row_number`."""
    c = F.col(c) if isinstance(c, str) else c
    keys = [-c]
    if nulls_last:
        keys.insert(0, c.isNull())
    return keys


def asc_key(c: Column | str, nulls_last: bool = False) -> list[Column]:
    """Order keys for an ascending measure, for `dense_row_number`."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c] if nulls_last else [c]


def insert_if_absent(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Existing rows unchanged plus batch rows whose key is not yet present."""
    added = batch.join(existing.select(*keys), list(keys), "left_anti")
    return existing.unionByName(added.select(*existing.columns))


def upsert_latest(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    seq: str,
    values: Sequence[str],
) -> DataFrame:
    """Merge `batch` into `target` by `keys`; the row with the greatest `seq` wins."""
    both = target.select(*keys, seq, *values).unionByName(batch.select(*keys, seq, *values))
    return first_per_key(both, keys, [seq], values, last=True)
