"""Sales totals by month, product and store that follow the streaming fact table.

A batch corrects the totals: of each sale that it changes, the old values are
taken off and the new ones added. The totals and the number of the batch that
they include are replaced together, so readers see whole states only, and a
batch that runs again after a failure is not counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.store import Store
from martforge.streaming.star_stream import changelog, latest_rows

KEYS = ["report", "key_1", "key_2"]
SUMS = {"orders": "long", "quantities": "long", "quantity": "long", "prices": "long", "revenue": "decimal(22,2)"}


def _groups() -> Column:
    group = lambda report, one, two=F.lit(None): F.struct(F.lit(report).alias("report"), one.cast("string").alias("key_1"), two.cast("string").alias("key_2"))
    return F.array(
        group("month", F.date_format("sale_date", "yyyy-MM")), group("product", F.col("product_id")), group("store", F.col("store_name"), F.col("store_city"))
    )


def _signed(sales: DataFrame, sign: int) -> DataFrame:
    """What sales add to their groups, or take off with a negative sign. Counts of values tell sums of none from 0."""
    values = {
        "orders": F.lit(1),
        "quantities": F.col("sale_quantity").isNotNull().cast("int"),
        "quantity": F.coalesce("sale_quantity", F.lit(0)),
        "prices": F.col("sale_total_price").isNotNull().cast("int"),
        "revenue": F.coalesce("sale_total_price", F.lit(0)),
    }
    return sales.select(F.inline(_groups()), *[(value * sign).cast(SUMS[name]).alias(name) for name, value in values.items()])


def update_totals(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    """Bring the totals up to date with the sales that a finished batch wrote."""
    store = Store(spark, f"{out_dir}/_totals")
    known = store.folders()
    if "included" in known and store.read("included").first()[0] >= batch_id:
        return
    new = spark.read.parquet(f"{out_dir}/fact_sales/batch={batch_id}")
    first, last = new.agg(F.min("sale_id"), F.max("sale_id")).first()
    if first is not None:
        # Sale numbers run on, so most files of old sales hold none of this range and are skipped.
        earlier = changelog(spark, out_dir, "fact_sales", before=batch_id)
        near = earlier.where(F.col("sale_id").between(first, last)).join(new.select("sale_id"), "sale_id", "left_semi")
        old = latest_rows(near, "fact_sales").withColumnRenamed("_arrival", "_before")
        later = new.join(old.select("sale_id", "_before"), "sale_id", "left").where("_before is null or _arrival > _before")
        replaced = old.join(later.select("sale_id"), "sale_id", "left_semi")
        parts = _signed(later, 1).union(_signed(replaced, -1))
    else:
        parts = _signed(new, 1)
    if "totals" in known:
        parts = parts.union(store.read("totals").select(*parts.columns))
    totals = parts.groupBy(*KEYS).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()]).where("orders > 0")
    store.replace({"totals": totals, "included": spark.range(batch_id, batch_id + 1)})


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals after the last batch: KEYS, orders, quantity, revenue; sums of nulls alone are null."""
    some = lambda name, count: F.when(F.col(count) > 0, F.col(name)).alias(name)
    return Store(spark, f"{out_dir}/_totals").read("totals").select(*KEYS, "orders", some("quantity", "quantities"), some("revenue", "prices"))
