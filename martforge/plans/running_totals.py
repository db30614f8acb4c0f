"""Sales totals that are kept as partial sums and grow by batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.clean import parse_mdy
from martforge.store import Store

KEYS = ["report", "key_1", "key_2"]


def totals(sales: DataFrame) -> DataFrame:
    """Orders and revenue by month, customer, product and store in one pass over raw sale rows."""
    group = lambda report, one, two=F.lit(None): F.struct(F.lit(report).alias("report"), one.cast("string").alias("key_1"), two.cast("string").alias("key_2"))
    groups = F.array(
        group("month", F.date_format(parse_mdy("sale_date"), "yyyy-MM")),
        group("customer", F.col("sale_customer_id")),
        group("product", F.col("sale_product_id")),
        group("store", F.col("store_name"), F.col("store_city")),
    )
    price = F.col("sale_total_price").cast("double")
    revenue = F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue")
    return sales.select(F.inline(groups), price.alias("price")).groupBy(*KEYS).agg(F.count("*").alias("orders"), revenue)


def add_batch(store: Store, sales: DataFrame, batch: str) -> DataFrame:
    """Add a batch of sale rows to the store's totals without reading earlier sales.

    Returns each group that the batch touches: KEYS, old_orders, new_orders,
    old_revenue, new_revenue. The batch's name is stored together with the new
    totals; adding it again changes nothing and returns the same rows.
    """
    spark, known = sales.sparkSession, store.folders()
    if f"changes/{batch}" in known:
        return store.read(f"changes/{batch}")
    fields = "report string, key_1 string, key_2 string, orders long, revenue double"
    old = store.read("totals") if "totals" in known else spark.createDataFrame([], fields)
    sides = [rows.select(*KEYS, "orders", "revenue", F.lit(new).alias("new")) for rows, new in ((old, False), (totals(sales), True))]
    summed = lambda name, which: F.coalesce(F.sum(F.when(which, F.col(name))), F.lit(0).cast(dict(old.dtypes)[name]))
    both = sides[0].union(sides[1]).groupBy(*KEYS).agg(
        *[summed(name, ~F.col("new")).alias(f"old_{name}") for name in ("orders", "revenue")],
        *[summed(name, F.lit(True)).alias(f"new_{name}") for name in ("orders", "revenue")],
        F.max("new").alias("touched"),
    )
    both = store.replace({"merged": both})["merged"]
    changes = both.where("touched").select(*KEYS, "old_orders", "new_orders", "old_revenue", "new_revenue")
    now = both.select(*KEYS, F.col("new_orders").alias("orders"), F.col("new_revenue").alias("revenue"))
    return store.replace({"totals": now, f"changes/{batch}": changes})[f"changes/{batch}"]
