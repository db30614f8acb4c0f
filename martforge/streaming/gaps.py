"""Sales that the producer numbered but that never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.runtime import stored


def missing_ranges(arrived: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Unbroken ranges of sale numbers from 1 to the greatest one that did not arrive.

    Takes (sale_id, sent), one row a message, in any order and with redeliveries;
    null numbers and those below 1 are left out. Returns (first_missing,
    last_missing, missing_count, sent_after, sent_before): the sale just before
    the range was first sent at `sent_after`, null at the start, the one just
    after it at `sent_before`.

    Numbers are compared in blocks; only the last one of each block goes on to
    the next, so no task sorts more than `block` numbers.
    """
    first = arrived.where("sale_id >= 1").groupBy("sale_id").agg(F.min("sent").alias("sent"))
    sales = stored(first.withColumn("block", F.floor(F.col("sale_id") / block)), "arrived-sales")
    sale = F.struct("sale_id", "sent")
    last = sales.groupBy("block").agg(F.max(sale).alias("last"))
    earlier = last.select("block", F.lag("last").over(Window.orderBy("block")).alias("earlier"))
    before = F.coalesce(F.lag(sale).over(Window.partitionBy("block").orderBy("sale_id")), F.col("earlier"))
    sales = sales.join(earlier, "block").withColumn("before", before)
    start = F.coalesce("before.sale_id", F.lit(0)) + 1
    return sales.where(F.col("sale_id") > start).select(
        start.alias("first_missing"),
        (F.col("sale_id") - 1).alias("last_missing"),
        (F.col("sale_id") - start).alias("missing_count"),
        F.col("before.sent").alias("sent_after"),
        F.col("sent").alias("sent_before"),
    )
