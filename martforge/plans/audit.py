"""Constraint audits: the relational source declares keys, foreign keys, NOT
NULL and text lengths that Spark does not enforce, so they are checked as
DataFrames after a load.  Each audit is one aggregation pass per table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martforge.schemas import TEXT_LIMITS

Star = dict[str, DataFrame]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls and exact '' values per column, in one pass over the table."""
    aggs = []
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(F.col(f.name) == F.lit("")).alias(f"b__{f.name}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n__{f.name}").alias("nulls"),
            (F.col(f"b__{f.name}") if isinstance(f.dataType, StringType) else F.lit(0).cast("long")).alias(
                "blanks"
            ),
        )
        for f in df.schema.fields
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def length_violations(df: DataFrame, limits: dict[str, int] = TEXT_LIMITS) -> DataFrame:
    """Values longer than the declared limit per limited text column."""
    aggs = []
    for name, limit in limits.items():
        aggs.append(F.count_if(F.char_length(name) > limit).alias(f"t__{name}"))
        aggs.append(F.max(F.char_length(name)).alias(f"m__{name}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(limit).alias("max_allowed"),
            F.col(f"t__{name}").alias("too_long"),
            F.col(f"m__{name}").cast("int").alias("max_length"),
        )
        for name, limit in limits.items()
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# (table, key column) pairs whose values must be unique in the batch star.
UNIQUE_KEYS = [
    ("dim_customer", "customer_id"),
    ("dim_seller", "seller_id"),
    ("dim_product", "product_id"),
    ("dim_store", "store_id"),
    ("dim_supplier", "supplier_id"),
    ("dim_country", "country_id"),
    ("dim_country", "country_name"),
    ("dim_brand", "brand_id"),
    ("dim_brand", "brand_name"),
    ("dim_category", "category_id"),
    ("dim_category", "category_name"),
    ("fact_sales", "sale_id"),
]


def duplicate_keys(star: Star) -> DataFrame:
    """Every declared key value occurring more than once (null kept as null)."""
    frames = [
        star[table]
        .groupBy(F.col(column).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            "key_value",
            "occurrences",
        )
        for table, column in UNIQUE_KEYS
    ]
    return _union(frames)


# (child table, foreign key, parent table, parent key)
FOREIGN_KEYS = [
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "seller_id", "dim_seller", "seller_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "store_id", "dim_store", "store_id"),
    ("dim_product", "category_id", "dim_category", "category_id"),
    ("dim_product", "brand_id", "dim_brand", "brand_id"),
    ("dim_product", "supplier_id", "dim_supplier", "supplier_id"),
    ("dim_customer", "country_id", "dim_country", "country_id"),
    ("dim_seller", "country_id", "dim_country", "country_id"),
    ("dim_store", "country_id", "dim_country", "country_id"),
    ("dim_supplier", "country_id", "dim_country", "country_id"),
]


def orphan_keys(star: Star) -> DataFrame:
    """Non-null foreign keys that find no parent row, counted per key; 0 when clean."""
    frames = []
    for child, fk, parent, pk in FOREIGN_KEYS:
        parents = star[parent].select(F.col(pk).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
        orphans = (
            star[child]
            .select(F.col(fk).alias("__fk"))
            .where(F.col("__fk").isNotNull())
            .join(parents, F.col("__fk") == F.col("__pk"), "left_anti")
        )
        frames.append(
            orphans.agg(F.count(F.lit(1)).alias("orphans")).select(
                F.lit(child).alias("table_name"), F.lit(fk).alias("column_name"), "orphans"
            )
        )
    return _union(frames)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )
