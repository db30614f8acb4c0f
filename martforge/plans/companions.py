"""Products whose customers overlap most, for offers and shelf planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.runtime import stored


def _shared_customers(bought: DataFrame, block: int) -> DataFrame:
    """Customers that two products share: (a, b, shared_customers), a < b.

    The products of a customer who bought very many are dealt into blocks of
    about `block`, and each pair of blocks is joined by itself. So no task meets
    all pairs of one customer, and the others' rows aren't copied.
    """
    many = bought.groupBy("customer").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = bought.join(many, "customer").withColumn("block", F.pmod(F.xxhash64("product"), "blocks").cast("int"))
    left = dealt.select("customer", F.col("product").alias("a"), F.col("block").alias("low"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("high"))
    right = dealt.select("customer", F.col("product").alias("b"), F.col("block").alias("high"), F.explode(F.sequence(F.lit(0), "block")).alias("low"))
    both = left.join(right, ["customer", "low", "high"]).where((F.col("low") < F.col("high")) | (F.col("a") < F.col("b")))
    return both.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("shared_customers"))


def companions(sales: DataFrame, n: int = 5, block: int = 1000) -> DataFrame:
    """For each product the `n` others with the greatest share of common customers.

    Takes (sale_customer_id, sale_product_id); rows with a null are left out and
    repeated ones count once. Returns (product_id, position, companion_id,
    shared_customers, overlap), where `overlap` is the shared customers by those
    who bought either product; the smaller id comes first where it is equal.
    """
    known = sales.where("sale_customer_id is not null and sale_product_id is not null")
    bought = stored(known.select(F.col("sale_customer_id").cast("long").alias("customer"), F.col("sale_product_id").cast("long").alias("product")).distinct(), "bought")
    buyers = stored(bought.groupBy("product").agg(F.count("*").alias("buyers")), "buyers")
    of = lambda name: buyers.select(F.col("product").alias(name), F.col("buyers").alias(f"{name}_buyers"))
    pairs = _shared_customers(bought, block).join(of("a"), "a").join(of("b"), "b")
    pairs = pairs.withColumn("overlap", F.col("shared_customers") / (F.col("a_buyers") + F.col("b_buyers") - F.col("shared_customers")))
    ways = F.array(*[F.struct(F.col(x).alias("product_id"), F.col(y).alias("companion_id")) for x, y in ("ab", "ba")])
    rows = pairs.select(F.explode(ways).alias("way"), "shared_customers", "overlap").select("way.*", "shared_customers", "overlap")
    best = Window.partitionBy("product_id").orderBy(F.desc("overlap"), "companion_id")
    return rows.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n).select("product_id", "position", "companion_id", "shared_customers", "overlap")
