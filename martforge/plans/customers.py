"""Customer and season reports straight from the raw sale rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.clean import parse_mdy
from martforge.operators.keys import dense_row_number
from martforge.runtime import stored


def _score(customers: DataFrame, total: int, value: str, score: str) -> DataFrame:
    """Add a score from 1 to 5: five times the share of customers with a lower value, null being lowest.

    Customers are counted by value first. The distinct values are numbered in
    order and summed up by ranges of their numbers, so no task sorts all of them.
    """
    counts = stored(customers.groupBy(value).agg(F.count("*").alias("n")), "value-counts")
    size = 1 << 16
    placed = stored(dense_row_number(counts, [value], out="place").withColumn("range", F.floor(F.col("place") / size)), "placed-values")
    ranges = placed.groupBy("range").agg(F.sum("n").alias("of_range"))
    ranges = ranges.select("range", (F.sum("of_range").over(Window.orderBy("range")) - F.col("of_range")).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("range").orderBy("place")) - F.col("n")
    lower = placed.withColumn("inside", inside).join(ranges, "range")
    scores = lower.select(F.col(value).alias("of"), (F.floor(5 * (F.col("before") + F.col("inside")) / total) + 1).cast("int").alias(score))
    return customers.join(scores, F.col(value).eqNullSafe(F.col("of"))).drop("of")


def segments(raw: DataFrame) -> DataFrame:
    """Every customer's last sale, orders and spend, each with a score from 1 (lowest fifth) to 5.

    Equal values get equal scores. Customers without a dated sale have the lowest
    recency.
    """
    customers = raw.where("sale_customer_id is not null").groupBy(F.col("sale_customer_id").alias("customer_id")).agg(
        F.max(parse_mdy("sale_date")).alias("last_sale"),
        F.count("*").alias("orders"),
        F.coalesce(F.sum("sale_total_price"), F.lit(0)).cast("decimal(22,2)").alias("spend"),
    )
    customers = stored(customers, "customers")
    total = customers.count()
    for value, score in (("last_sale", "recency_score"), ("orders", "frequency_score"), ("spend", "spend_score")):
        customers = _score(customers, total, value, score)
    return customers


def dated_sales(raw: DataFrame, second: DataFrame) -> DataFrame:
    """Customer, month and price of both systems' sales with a real date."""
    rows = [df.select("sale_customer_id", F.trunc(parse_mdy("sale_date"), "month").alias("month"), F.col("sale_total_price").cast("double").alias("price")) for df in (raw, second)]
    return rows[0].unionByName(rows[1]).where("month is not null")


def retention(sales: DataFrame) -> DataFrame:
    """How many customers of each first month buy again, month by month."""
    months = sales.where("sale_customer_id is not null").select("sale_customer_id", "month").distinct()
    first = months.groupBy("sale_customer_id").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    active = months.join(first, "sale_customer_id").groupBy("cohort", since).agg(F.count("*").alias("active_customers"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    return active.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    )


def seasonality(sales: DataFrame) -> DataFrame:
    """Each calendar month's revenue against its year's monthly mean, over the years with sales in all twelve."""
    months = sales.groupBy(F.year("month").alias("year"), F.month("month").alias("sale_month")).agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))
    year = Window.partitionBy("year")
    months = months.withColumns({"of_year": F.sum("revenue").over(year), "months": F.count("*").over(year)}).where("months = 12 and of_year > 0")
    index = F.col("revenue") * 12 / F.col("of_year")
    return months.groupBy("sale_month").agg(
        F.count("*").cast("int").alias("years"), F.mean(index).alias("season_index"), F.min(index).alias("lowest_index"), F.max(index).alias("highest_index")
    )


def conflicts(raw: DataFrame) -> DataFrame:
    """For each attribute of each dimension, how many keys have contradicting values in the raw rows.

    One grouping a dimension: an attribute varies within a key if its least and
    greatest value differ, or if it is null in some rows only.
    """
    starting = lambda start: [c for c in raw.columns if c.startswith(start)]
    dimensions = {
        "dim_customer": (["sale_customer_id"], starting("customer_")),
        "dim_seller": (["sale_seller_id"], starting("seller_")),
        "dim_product": (["sale_product_id"], [*starting("product_"), "pet_category", "supplier_name", "supplier_city"]),
        "dim_store": (["store_name", "store_city"], [c for c in starting("store_") if c not in ("store_name", "store_city")]),
        "dim_supplier": (["supplier_name", "supplier_city"], [c for c in starting("supplier_") if c not in ("supplier_name", "supplier_city")]),
    }
    found = None
    for table, (keys, columns) in dimensions.items():
        rows = raw.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else raw
        varies = lambda c: (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count("*")))
        groups = rows.groupBy(*[F.col(k).alias(f"key_{i}") for i, k in enumerate(keys)]).agg(F.count("*").alias("rows"), *[F.coalesce(varies(c), F.lit(False)).alias(c) for c in columns])
        sums = groups.agg(F.count("*").alias("keys"), *[F.struct(F.count_if(c).alias("n"), F.coalesce(F.sum(F.when(F.col(c), F.col("rows"))), F.lit(0)).alias("rows")).alias(c) for c in columns])
        each = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col("keys").alias("key_count"), F.col(c)["n"].alias("conflicting_keys"), F.col(c)["rows"].alias("affected_rows")) for c in columns])
        part = sums.select(F.inline(each))
        found = part if found is None else found.unionByName(part)
    return found
