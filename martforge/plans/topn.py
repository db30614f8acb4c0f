"""Top-N report tables over the federated star of both source systems.

These reports group by names rather than ids (products sharing a name merge),
join the fact to its dimensions with inner joins, keep money as unrounded
doubles, and keep only the best groups.  A top-N cut is a distributed
`orderBy(...).limit(n)` (Spark plans it as TakeOrderedAndProject: each task
keeps its own n best rows), so no global sort of all groups happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from martforge.plans.marts import storeless_sales
from martforge.runtime import stored

Star = dict[str, DataFrame]


def top_n(df: DataFrame, measure: str, n: int, rank_col: str) -> DataFrame:
    """The n rows with the highest `measure` (nulls last), numbered 1..n."""
    best = df.orderBy(F.col(measure).desc_nulls_last()).limit(n)
    window = Window.orderBy(F.col(measure).desc_nulls_last())
    return best.withColumn(rank_col, F.row_number().over(window).cast(IntegerType()))


def _names(star: Star, lookup: str, id_col: str, name_col: str, alias: str) -> DataFrame:
    return star[lookup].select(F.col(id_col), F.col(name_col).alias(alias))


def mart_product_topn(star: Star, n: int = 10) -> DataFrame:
    products = stored(
        star["dim_product"]
        .join(_names(star, "dim_category", "category_id", "category_name", "category"), "category_id", "left")
        .select("product_id", "product_name", "category", "product_rating", "product_reviews"),
        "lookup",
    )
    f = storeless_sales(star).join(products, "product_id", "inner")
    g = f.groupBy("product_name", "category").agg(
        F.sum("sale_total_price").alias("total_revenue"),
        F.sum("sale_quantity").cast(IntegerType()).alias("total_quantity_sold"),
        F.avg("product_rating").alias("avg_rating"),
        F.avg("product_reviews").cast(DoubleType()).alias("avg_reviews"),
    )
    return top_n(g, "total_revenue", n, "product_rank").select(
        "product_name",
        "category",
        "total_revenue",
        "total_quantity_sold",
        "avg_rating",
        "avg_reviews",
        "product_rank",
    )


def mart_customer_topn(star: Star, n: int = 10) -> DataFrame:
    customers = stored(
        star["dim_customer"]
        .join(_names(star, "dim_country", "country_id", "country_name", "country"), "country_id", "left")
        .select("customer_id", "customer_first_name", "customer_last_name", "country"),
        "lookup",
    )
    f = storeless_sales(star).join(customers, "customer_id", "inner")
    g = f.groupBy("customer_first_name", "customer_last_name", "country").agg(
        F.sum("sale_total_price").alias("total_spent"),
        F.count(F.lit(1)).cast(IntegerType()).alias("total_orders"),
        F.avg("sale_total_price").alias("avg_check"),
    )
    return top_n(g, "total_spent", n, "customer_rank").select(
        F.concat(F.col("customer_first_name"), F.lit(" "), F.col("customer_last_name")).alias(
            "customer_name"
        ),
        "country",
        "total_spent",
        "total_orders",
        "avg_check",
        "customer_rank",
    )


def mart_time_topn(star: Star) -> DataFrame:
    """Monthly report over rows with a valid sale date, ordered by month."""
    f = storeless_sales(star).join(
        star["dim_date"].select("sale_date", "sale_year", "sale_month"), "sale_date", "inner"
    )
    g = f.groupBy("sale_year", "sale_month").agg(
        F.sum("sale_total_price").alias("total_revenue"),
        F.count(F.lit(1)).cast(IntegerType()).alias("total_orders"),
        F.avg("sale_total_price").alias("avg_order_value"),
        F.sum("sale_quantity").cast(IntegerType()).alias("total_quantity"),
    )
    return g.select(
        F.col("sale_year").cast(IntegerType()).alias("sale_year"),
        F.col("sale_month").cast(IntegerType()).alias("sale_month"),
        "total_revenue",
        "total_orders",
        "avg_order_value",
        "total_quantity",
    ).orderBy("sale_year", "sale_month")


def mart_store_topn(star: Star, n: int = 5) -> DataFrame:
    stores = stored(
        star["dim_store"]
        .join(_names(star, "dim_country", "country_id", "country_name", "country"), "country_id", "left")
        .select("store_id", "store_name", F.col("store_city").alias("city"), "country"),
        "lookup",
    )
    f = star["fact_sales"].join(stores, "store_id", "inner")
    g = f.groupBy("store_name", "city", "country").agg(
        F.sum("sale_total_price").alias("total_revenue"),
        F.count(F.lit(1)).cast(IntegerType()).alias("total_orders"),
        F.avg("sale_total_price").alias("avg_check"),
    )
    return top_n(g, "total_revenue", n, "store_rank").select(
        "store_name", "city", "country", "total_revenue", "total_orders", "avg_check", "store_rank"
    )


def mart_supplier_topn(star: Star, n: int = 5) -> DataFrame:
    suppliers = (
        star["dim_supplier"]
        .join(_names(star, "dim_country", "country_id", "country_name", "country"), "country_id", "left")
        .select("supplier_id", "supplier_name", "country")
    )
    products = stored(
        star["dim_product"]
        .select("product_id", "product_price", "supplier_id")
        .join(suppliers, "supplier_id", "inner")
        .select("product_id", "product_price", "supplier_name", "country"),
        "lookup",
    )
    f = storeless_sales(star).join(products, "product_id", "inner")
    g = f.groupBy("supplier_name", "country").agg(
        F.sum("sale_total_price").alias("total_revenue"),
        F.sum("sale_quantity").cast(IntegerType()).alias("total_products_sold"),
        F.avg("product_price").alias("avg_product_price"),
    )
    return top_n(g, "total_revenue", n, "supplier_rank").select(
        "supplier_name",
        "country",
        "total_revenue",
        "total_products_sold",
        "avg_product_price",
        "supplier_rank",
    )


def mart_quality_topn(star: Star) -> DataFrame:
    products = stored(
        star["dim_product"]
        .where(F.col("product_rating").isNotNull())
        .join(_names(star, "dim_category", "category_id", "category_name", "category"), "category_id", "left")
        .join(_names(star, "dim_brand", "brand_id", "brand_name", "brand"), "brand_id", "left")
        .select(
            "product_id",
            "product_name",
            "category",
            "brand",
            F.col("product_rating").alias("rating"),
            F.col("product_reviews").cast(IntegerType()).alias("reviews"),
        ),
        "lookup",
    )
    f = storeless_sales(star).join(products, "product_id", "inner")
    g = f.groupBy("product_name", "category", "brand", "rating", "reviews").agg(
        F.sum("sale_total_price").alias("total_revenue"),
        F.sum("sale_quantity").cast(IntegerType()).alias("total_quantity_sold"),
    )
    return g.select(
        "product_name",
        "category",
        "brand",
        "rating",
        "reviews",
        "total_revenue",
        "total_quantity_sold",
        F.when(F.col("rating") > 0, F.col("total_revenue") / F.col("rating"))
        .otherwise(F.lit(0.0))
        .alias("revenue_per_rating_point"),
    ).orderBy(F.col("rating").desc(), F.col("total_revenue").desc())


TOPN_REPORTS = {
    "report_product": mart_product_topn,
    "report_customer": mart_customer_topn,
    "report_time": mart_time_topn,
    "report_store": mart_store_topn,
    "report_supplier": mart_supplier_topn,
    "report_quality": mart_quality_topn,
}


def topn_reports(star: Star) -> dict[str, DataFrame]:
    return {name: build(star) for name, build in TOPN_REPORTS.items()}
