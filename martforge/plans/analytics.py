"""Distribution, trend and ranking reports over raw rows and the batch star."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from martforge.functions.clean import parse_mdy
from martforge.operators.keys import asc_key, dense_row_number, desc_key
from martforge.plans.marts import Star, _shared, customer_full, fact_with_products, store_full, storeless_sales, supplier_full
from martforge.runtime import stored


def monthly_trend(raw: DataFrame) -> DataFrame:
    """Revenue, quantity and row count per 'YYYY-MM' of the parsed sale date."""
    d = parse_mdy("sale_date")
    return (
        raw.select(
            F.when(d.isNotNull(), F.date_format(d, "yyyy-MM")).alias("year_month"),
            "sale_total_price",
            "sale_quantity",
        )
        .groupBy("year_month")
        .agg(
            F.sum("sale_total_price").alias("revenue"),
            F.sum("sale_quantity").alias("quantity"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


def yearly_totals(raw: DataFrame) -> DataFrame:
    return (
        raw.select(F.year(parse_mdy("sale_date")).alias("sale_year"), "sale_total_price", "sale_quantity")
        .groupBy("sale_year")
        .agg(
            F.sum("sale_total_price").alias("revenue"),
            F.sum("sale_quantity").alias("quantity"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


def period_over_period(raw: DataFrame) -> DataFrame:
    """Each month's revenue beside the previous calendar month's.

    The previous month is found by an equi-join on the month before, so a
    missing month leaves a gap instead of bridging to an older one.
    """
    months = monthly_trend(raw).where(F.col("year_month").isNotNull()).select("year_month", "revenue")
    prev = months.select(
        F.date_format(
            F.add_months(F.to_date(F.concat(F.col("year_month"), F.lit("-01"))), 1), "yyyy-MM"
        ).alias("year_month"),
        F.col("revenue").alias("prev_revenue"),
    )
    change = F.col("revenue") - F.col("prev_revenue")
    return months.join(prev, "year_month", "left").select(
        "year_month",
        "revenue",
        "prev_revenue",
        change.alias("change"),
        F.when(F.col("prev_revenue") != 0, change.cast("double") / F.col("prev_revenue").cast("double")).alias(
            "change_pct"
        ),
    )


def distinct_per_group(raw: DataFrame) -> DataFrame:
    return raw.groupBy("customer_country").agg(
        F.countDistinct("sale_customer_id").alias("customers"),
        F.count(F.lit(1)).alias("rows"),
    )


def parent_total_joinback(raw: DataFrame) -> DataFrame:
    """Store revenue with its city's total joined back; a null city gets none."""
    stores = raw.groupBy("store_name", "store_city").agg(
        F.sum("sale_total_price").alias("store_revenue")
    )
    cities = (
        raw.where(F.col("store_city").isNotNull())
        .groupBy("store_city")
        .agg(F.sum("sale_total_price").alias("city_revenue"))
    )
    return stores.join(cities, "store_city", "left").select(
        "store_name", "store_city", "store_revenue", "city_revenue"
    )


def rank_by_measure(raw: DataFrame) -> DataFrame:
    """Every store ranked 1..n by revenue, highest first, null revenue last."""
    stores = raw.groupBy("store_name", "store_city").agg(F.sum("sale_total_price").alias("revenue"))
    order = desc_key("revenue") + [F.col("store_name"), F.col("store_city")]
    ranked = dense_row_number(stored(stores, "stores"), order, out="rank")
    return ranked.select("store_name", "store_city", "revenue", F.col("rank").cast(IntegerType()))


def topk_measure(raw: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest revenue from raw rows."""
    products = (
        raw.where(F.col("sale_product_id").isNotNull())
        .groupBy("sale_product_id")
        .agg(F.sum("sale_total_price").alias("revenue"))
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("sale_product_id")]
    best = products.orderBy(*order).limit(n)
    return best.select(
        F.col("sale_product_id").alias("product_id"),
        "revenue",
        F.row_number().over(Window.orderBy(*order)).cast(IntegerType()).alias("rank"),
    )


def rank_asc_desc(products: DataFrame) -> DataFrame:
    """Products ranked by rating descending (nulls last) and ascending (nulls first)."""
    products = products.select("product_id", "product_rating")
    ranked = dense_row_number(products, desc_key("product_rating") + [F.col("product_id")], out="rank_desc")
    ranked = dense_row_number(ranked, asc_key("product_rating") + [F.col("product_id")], out="rank_asc")
    return ranked.select(
        "product_id",
        "product_rating",
        F.col("rank_desc").cast(IntegerType()),
        F.col("rank_asc").cast(IntegerType()),
    )


def customers_by_country(star: Star) -> DataFrame:
    customers = _shared(star, "customer_full", customer_full).select("customer_id", "country_name")
    f = storeless_sales(star).join(customers, "customer_id", "left")
    return f.groupBy("country_name").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("sales"),
        F.sum("sale_total_price").alias("revenue"),
    )


def revenue_by_category(star: Star) -> DataFrame:
    f = fact_with_products(star)
    return f.groupBy("category_name").agg(
        F.sum("sale_total_price").alias("revenue"),
        F.sum("sale_quantity").alias("quantity"),
        F.countDistinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("sales"),
    )


def sales_by_city(star: Star) -> DataFrame:
    stores = _shared(star, "store_full", store_full).select("store_id", "store_city", "country_name")
    f = star["fact_sales"].join(stores, "store_id", "left")
    return f.groupBy("store_city", "country_name").agg(
        F.sum("sale_total_price").alias("revenue"),
        F.count(F.lit(1)).alias("sales"),
        F.countDistinct("store_id").alias("stores"),
    )


def fact_two_hop_supplier(star: Star) -> DataFrame:
    """Each sale's supplier reached through its product (left joins)."""
    products = star["dim_product"].select("product_id", "supplier_id")
    suppliers = _shared(star, "supplier_full", supplier_full).select(
        "supplier_id", "supplier_name", "supplier_city", "country_name"
    )
    return (
        storeless_sales(star)
        .join(products, "product_id", "left")
        .join(suppliers, "supplier_id", "left")
        .select(
            "sale_id",
            "product_id",
            "supplier_id",
            "supplier_name",
            "supplier_city",
            "country_name",
            "sale_total_price",
        )
    )


def sales_by_supplier_country(star: Star) -> DataFrame:
    return fact_two_hop_supplier(star).groupBy("country_name").agg(
        F.sum("sale_total_price").alias("revenue"),
        F.count(F.lit(1)).alias("sales"),
        F.countDistinct("supplier_id").alias("suppliers"),
    )


def rating_sales_corr(star: Star) -> DataFrame:
    """Pearson correlation of product rating and units sold, one point per product."""
    f = fact_with_products(star)
    points = (
        f.where(F.col("rating").isNotNull())
        .groupBy("product_id", "rating")
        .agg(F.sum("sale_quantity").alias("volume"))
        .where(F.col("volume").isNotNull())
        .select(F.col("rating").cast("double").alias("x"), F.col("volume").cast("double").alias("y"))
    )
    agg = points.agg(
        F.count(F.lit(1)).alias("products"),
        F.corr("x", "y").alias("_corr"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    return agg.select(
        "products",
        F.when((F.col("products") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_corr")).alias(
            "corr"
        ),
    )


def best_and_worst_rated(products: DataFrame, n: int = 5) -> DataFrame:
    """The n highest and n lowest rated products, one list with an end tag."""
    rated = products.where(F.col("rating").isNotNull()).select("product_id", "product_name", "rating")
    ends = []
    for end, order in (
        ("best", [F.col("rating").desc(), F.col("product_id")]),
        ("worst", [F.col("rating").asc(), F.col("product_id")]),
    ):
        top = rated.orderBy(*order).limit(n)
        ends.append(
            top.select(
                F.lit(end).alias("end"),
                F.row_number().over(Window.orderBy(*order)).cast(IntegerType()).alias("position"),
                "product_id",
                "product_name",
                "rating",
            )
        )
    return ends[0].unionByName(ends[1])
