"""Batch jobs over the source tables: star, snowflake and federated builds,
their single operators, audits and reports.

Every job takes a Spark session and the folder holding the source tables and
returns a DataFrame; jobs that write tables replace those of a store in the
cluster's shared folder and return counts of the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from martforge.functions.clean import parse_mdy, present
from martforge.operators.joins import resolve_id
from martforge.operators.keys import (
    dense_row_number,
    first_per_key,
    insert_if_absent,
    name_lookup,
    upsert_latest,
)
from martforge.plans import analytics, audit, cube as cubes, customers, marts, running_totals, star as starplan
from martforge.plans.batch_load import load_batch
from martforge.plans.companions import companions
from martforge.plans.unified_names import unify
from martforge.runtime import stored, work_dir
from martforge.schemas import COUNTRY_ROLES, RAW_ORDER
from martforge.sources.tables import conform_raw, read_raw, read_raw_second
from martforge.store import Store, table_store

# --------------------------------------------------------------------------
# Shared builders
# --------------------------------------------------------------------------


def batch_star(spark: SparkSession, base_dir: str) -> starplan.Tables:
    return starplan.batch_star(read_raw(spark, base_dir))


def federated_star(spark: SparkSession, base_dir: str) -> starplan.Tables:
    return starplan.federated_star(read_raw(spark, base_dir), read_raw_second(spark, base_dir))


def write_tables(
    spark: SparkSession, tables: dict[str, DataFrame], name: str, stages: list[list[str]] | None = None
) -> DataFrame:
    """Replace tables of the store `name` and count the stored rows.

    `stages` orders the writes (for example lookups before the dimensions
    that refer to them); tables within a stage are written concurrently.
    """
    return audit.table_counts(table_store(spark, name).replace(tables, stages))


# --------------------------------------------------------------------------
# Lookups and dimensions
# --------------------------------------------------------------------------


def _lookup(spark, base_dir, columns, id_col, name_col) -> DataFrame:
    return name_lookup(read_raw(spark, base_dir), columns, id_col, name_col)


def build_dim_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lookup(spark, base_dir, COUNTRY_ROLES, "country_id", "country_name")


def build_dim_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lookup(spark, base_dir, ["product_brand"], "brand_id", "brand_name")


def build_dim_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lookup(spark, base_dir, ["product_category"], "category_id", "category_name")


def build_dim_pet_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lookup(spark, base_dir, ["pet_category"], "pet_category_id", "pet_category_name")


def build_dim_pet_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lookup(spark, base_dir, ["customer_pet_type"], "pet_type_id", "pet_type_name")


def build_dim_pet_breed(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lookup(spark, base_dir, ["customer_pet_breed"], "breed_id", "breed_name")


def build_dim_material(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lookup(spark, base_dir, ["product_material"], "material_id", "material_name")


def _countries(raw: DataFrame) -> DataFrame:
    return stored(starplan.country_lookup(raw), "lookup")


def build_dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw(spark, base_dir)
    return starplan.dim_customer(raw, _countries(raw))


def build_dim_seller(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw(spark, base_dir)
    return starplan.dim_seller(raw, _countries(raw))


def build_dim_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw(spark, base_dir)
    return starplan.dim_supplier(raw, _countries(raw))


def build_dim_store(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw(spark, base_dir)
    return starplan.dim_store(raw, _countries(raw))


def build_dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    s = batch_star(spark, base_dir)
    return s["dim_product"].select(
        "product_id",
        "product_name",
        "product_price",
        "product_rating",
        "product_reviews",
        "product_release_date",
        "pet_category",
        "category_id",
        "brand_id",
        "supplier_id",
    )


def build_dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = starplan.federated_rows(read_raw(spark, base_dir), read_raw_second(spark, base_dir))
    return starplan.date_dimension(rows)


def dim_country_federated(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = starplan.federated_rows(read_raw(spark, base_dir), read_raw_second(spark, base_dir))
    return starplan.country_lookup(rows)


def fact_sales_star(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw(spark, base_dir)
    stores = stored(starplan.dim_store(raw, _countries(raw)), "lookup")
    return starplan.fact_sales(raw, stores)


def fact_sales_snowflake(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw(spark, base_dir)
    stores = stored(starplan.snowflake_store_names(raw), "lookup")
    return starplan.snowflake_fact(raw, stores)


def fact_sales_federated(spark: SparkSession, base_dir: str) -> DataFrame:
    return federated_star(spark, base_dir)["fact_sales"]


def federated_union(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = starplan.federated_rows(read_raw(spark, base_dir), read_raw_second(spark, base_dir))
    return starplan.federated_numbered(rows).select(
        "sale_id",
        "src",
        "source_system",
        "raw_id",
        "sale_customer_id",
        "sale_product_id",
        "sale_quantity",
        "sale_total_price",
        F.col("sale_date_parsed").alias("sale_date"),
        "store_name",
        "store_city",
    )


# --------------------------------------------------------------------------
# Enriched dimensions and fact joins
# --------------------------------------------------------------------------


def product_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.product_full(batch_star(spark, base_dir)).select(
        "product_id", "product_name", "category_name", "brand_name", "price", "rating", "reviews", "pet_category"
    )


def customer_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.customer_full(batch_star(spark, base_dir))


def store_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.store_full(batch_star(spark, base_dir))


def supplier_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.supplier_full(batch_star(spark, base_dir))


def fact_left_join_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.fact_with_products(batch_star(spark, base_dir)).select(
        "sale_id",
        "product_id",
        "sale_quantity",
        "sale_total_price",
        "product_name",
        "category_name",
        "brand_name",
        "price",
    )


def fact_two_hop_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.fact_two_hop_supplier(batch_star(spark, base_dir))


# --------------------------------------------------------------------------
# Lookup joins over raw rows
# --------------------------------------------------------------------------


def lookup_join_country(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw(spark, base_dir)
    countries = _countries(raw)
    out = raw
    for role in COUNTRY_ROLES:
        out = resolve_id(out, countries, [(role, "country_name")], "country_id", f"{role}_id")
    out = resolve_id(out, stored(starplan.brand_lookup(raw), "lookup"), [("product_brand", "brand_name")], "brand_id", "brand_id")
    out = resolve_id(
        out, stored(starplan.category_lookup(raw), "lookup"), [("product_category", "category_name")], "category_id", "category_id"
    )
    return out.select("source_file", "id", *[f"{r}_id" for r in COUNTRY_ROLES], "brand_id", "category_id")


def role_playing_country(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw(spark, base_dir)
    countries = _countries(raw)
    out = raw
    for role in COUNTRY_ROLES:
        out = resolve_id(out, countries, [(role, "country_name")], "country_id", f"{role}_id")
    return out.select("source_file", "id", *[f"{r}_id" for r in COUNTRY_ROLES])


def lookup_join_nullsafe(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw(spark, base_dir)
    stores = stored(starplan.dim_store(raw, _countries(raw)), "lookup")
    return resolve_id(
        raw,
        stores,
        [("store_name", "store_name"), ("store_city", "store_city")],
        "store_id",
        "store_id",
        null_safe=["store_city"],
    ).select("source_file", "id", "store_id")


def lookup_join_composite(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw(spark, base_dir)
    suppliers = stored(starplan.dim_supplier(raw, _countries(raw)), "lookup")
    return resolve_id(
        raw,
        suppliers,
        [("supplier_name", "supplier_name"), ("supplier_city", "supplier_city")],
        "supplier_id",
        "supplier_id",
    ).select("source_file", "id", "supplier_id")


# --------------------------------------------------------------------------
# Filters, parsing, dedupe and merges
# --------------------------------------------------------------------------


def filter_nonblank(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir).where(present("product_brand")).select("source_file", "id", "product_brand")


def parse_date_regex_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir).select(
        "source_file",
        "id",
        parse_mdy("sale_date").alias("sale_date"),
        parse_mdy("product_release_date").alias("product_release_date"),
        parse_mdy("product_expiry_date").alias("product_expiry_date"),
    )


def parse_date_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = starplan.federated_rows(read_raw(spark, base_dir), read_raw_second(spark, base_dir))
    return rows.select(
        F.col("src").cast(IntegerType()).alias("src"),
        "raw_id",
        "sale_date",
        F.col("sale_date_parsed"),
    )


def dedupe_distinct_on(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw(spark, base_dir).where(F.col("sale_customer_id").isNotNull())
    return first_per_key(
        raw, ["sale_customer_id"], RAW_ORDER, ["source_file", "id", "customer_email", "customer_age"]
    )


def dedupe_drop_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw(spark, base_dir)
    return first_per_key(
        raw, ["sale_product_id"], RAW_ORDER, ["source_file", "id", "product_price", "supplier_name"]
    )


def dedupe_first_row_number(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = starplan.federated_rows(read_raw(spark, base_dir), read_raw_second(spark, base_dir))
    picked = first_per_key(
        rows.where(present("supplier_name")).withColumn("id", F.col("raw_id")),
        ["supplier_name", "supplier_city"],
        ["src", "raw_id", "source_file"],
        ["src", "id", "supplier_email"],
    )
    return picked.select(
        "supplier_name", "supplier_city", F.col("src").cast(IntegerType()).alias("src"), "id", "supplier_email"
    )


_CUSTOMER_COLUMNS = ["customer_email", "customer_age", "customer_last_name"]


def insert_if_absent_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add second-system customers whose id the main customer table lacks."""
    raw = read_raw(spark, base_dir)
    existing = first_per_key(
        raw.where(F.col("sale_customer_id").isNotNull()), ["sale_customer_id"], RAW_ORDER, _CUSTOMER_COLUMNS
    ).withColumnRenamed("sale_customer_id", "customer_id")
    second = read_raw_second(spark, base_dir).where(F.col("sale_customer_id").isNotNull())
    batch = first_per_key(second, ["sale_customer_id"], ["id"], _CUSTOMER_COLUMNS).withColumnRenamed(
        "sale_customer_id", "customer_id"
    )
    return insert_if_absent(existing, batch, ["customer_id"]).select("customer_id", *_CUSTOMER_COLUMNS)


def upsert_latest_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge second-system customer rows into the main customer table; latest wins.

    Main rows are ordered by (source_file, id) and all come before the batch,
    whose rows are ordered by id.
    """
    values = ["customer_email", "customer_age", "customer_country"]
    raw = read_raw(spark, base_dir).where(F.col("sale_customer_id").isNotNull())
    target = raw.select(
        F.col("sale_customer_id").alias("customer_id"),
        F.struct(F.lit(0).alias("src"), F.col("source_file"), F.col("id").cast(LongType()).alias("id")).alias("seq"),
        *values,
    )
    second = read_raw_second(spark, base_dir).where(F.col("sale_customer_id").isNotNull())
    batch = second.select(
        F.col("sale_customer_id").alias("customer_id"),
        F.struct(F.lit(1).alias("src"), F.lit("").alias("source_file"), F.col("id").alias("id")).alias("seq"),
        *values,
    )
    return upsert_latest(target, batch, ["customer_id"], "seq", values)


#: Key of each table that a new batch extends, by which added rows are listed.
LOADED_KEYS = {
    "dim_country": "country_name",
    "dim_brand": "brand_name",
    "dim_category": "category_name",
    "dim_customer": "customer_id",
    "dim_seller": "seller_id",
    "dim_product": "product_id",
    "dim_store": "store_name",
    "dim_supplier": "supplier_name",
    "fact_sales": "sale_id",
}


def _second_as_main(spark: SparkSession, base_dir: str) -> DataFrame:
    """The second system's sales with the main system's columns and types."""
    return conform_raw(read_raw_second(spark, base_dir).withColumn("source_file", F.lit(None)))


def incremental_dim_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the second system's sales into the stored snowflake star of the first, and list the keys added to each table."""
    _stored_snowflake(spark, base_dir)
    added = load_batch(table_store(spark, "snowflake"), _second_as_main(spark, base_dir))
    return audit._union([added[table].select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key")) for table, key in LOADED_KEYS.items()])


def unified_lookup_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leave one lookup row for each real name in the stored snowflake star of both systems, and list all spellings with their standard."""
    incremental_dim_load(spark, base_dir)
    return unify(table_store(spark, "snowflake"), read_raw(spark, base_dir).unionByName(_second_as_main(spark, base_dir)))


# --------------------------------------------------------------------------
# Star, snowflake and federated builds written as tables
# --------------------------------------------------------------------------

STAR_TABLES = [
    "dim_country",
    "dim_brand",
    "dim_category",
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_store",
    "dim_supplier",
    "fact_sales",
]


def stored_star(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Replace the stored star of the main source. Its fact rows carry their export file, by which they can be withdrawn."""
    s = batch_star(spark, base_dir)
    tables = s.together(STAR_TABLES[:-1])
    tables["fact_sales"] = starplan.fact_sales(read_raw(spark, base_dir), s["dim_store"], keep=["source_file"])
    return table_store(spark, "star").replace(tables, [STAR_TABLES[:3], STAR_TABLES[3:8], STAR_TABLES[8:]])


def star_schema_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.table_counts(stored_star(spark, base_dir))


def _stored_snowflake(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    s = starplan.snowflake_star(read_raw(spark, base_dir))
    lookups = list(starplan.SNOWFLAKE_LOOKUPS)
    dimensions = ["dim_customer", "dim_seller", "dim_supplier", "dim_store"]
    stages = [lookups, dimensions, ["dim_product"], ["fact_sales"]]
    return table_store(spark, "snowflake").replace({t: s[t] for stage in stages for t in stage}, stages)


def snowflake_schema_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.table_counts(_stored_snowflake(spark, base_dir))


def snowflake_sales_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return starplan.sales_view(_stored_snowflake(spark, base_dir))


def federated_star_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    from martforge.plans.topn import topn_reports

    stars = federated_star(spark, base_dir)
    tables = stars.together([name for name in stars.builders if name != "fact_measures"])
    stages = [
        ["dim_country", "dim_category", "dim_brand", "dim_date"],
        ["dim_customer", "dim_seller", "dim_supplier", "dim_store"],
        ["dim_product"],
        ["fact_sales"],
    ]
    stored_star = table_store(spark, "federated").replace(tables, stages)
    return audit.table_counts(stored_star).unionByName(write_tables(spark, topn_reports(stored_star), "federated-reports"))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five products that share most customers with each product, over both systems."""
    sales = [rows.select("sale_customer_id", "sale_product_id") for rows in (read_raw(spark, base_dir), read_raw_second(spark, base_dir))]
    return companions(sales[0].unionByName(sales[1]))


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the stored totals of each combination of year, category, customer country and store country, over both systems."""
    sales = starplan.federated_rows(read_raw(spark, base_dir), read_raw_second(spark, base_dir))
    cube = cubes.sales_cube(sales.withColumn("sale_year", F.year("sale_date_parsed")))
    return table_store(spark, "cube").replace({"sales_cube": cube})["sales_cube"]


# --------------------------------------------------------------------------
# Audits and reconciliation
# --------------------------------------------------------------------------


def audit_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.duplicate_keys(batch_star(spark, base_dir))


def audit_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.orphan_keys(batch_star(spark, base_dir))


def audit_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.null_counts(read_raw(spark, base_dir))


def audit_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.length_violations(read_raw(spark, base_dir))


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw(spark, base_dir)
    s = starplan.batch_star(raw)
    return audit.table_counts({"raw_data": raw, **{t: s[t] for t in STAR_TABLES}})


def scan_table_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir).agg(F.count(F.lit(1)).alias("row_count"))


def dense_row_number_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw(spark, base_dir).select("source_file", "id")
    return dense_row_number(raw, RAW_ORDER, out="row_number").select("row_number", "source_file", "id")


# --------------------------------------------------------------------------
# Reports over raw rows and the batch star
# --------------------------------------------------------------------------


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.monthly_trend(read_raw(spark, base_dir))


def yearly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.yearly_totals(read_raw(spark, base_dir))


def period_over_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.period_over_period(read_raw(spark, base_dir))


def distinct_per_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.distinct_per_group(read_raw(spark, base_dir))


def parent_total_joinback(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.parent_total_joinback(read_raw(spark, base_dir))


def rank_by_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rank_by_measure(read_raw(spark, base_dir))


def topk_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.topk_measure(read_raw(spark, base_dir))


def rank_asc_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rank_asc_desc(batch_star(spark, base_dir)["dim_product"])


def customers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.customers_by_country(batch_star(spark, base_dir))


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.revenue_by_category(batch_star(spark, base_dir))


def sales_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.sales_by_city(batch_star(spark, base_dir))


def sales_by_supplier_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.sales_by_supplier_country(batch_star(spark, base_dir))


def rating_sales_corr(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rating_sales_corr(batch_star(spark, base_dir))


def best_and_worst_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    s = batch_star(spark, base_dir)
    return analytics.best_and_worst_rated(marts._shared(s, "product_full", marts.product_full))


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.segments(read_raw(spark, base_dir))


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.retention(customers.dated_sales(read_raw(spark, base_dir), read_raw_second(spark, base_dir)))


def sales_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.seasonality(customers.dated_sales(read_raw(spark, base_dir), read_raw_second(spark, base_dir)))


def dimension_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.conflicts(read_raw(spark, base_dir))


def reports_incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of the main system's sales, and what adding the second system's changes in them."""
    store = Store(spark, work_dir(spark, "running-totals"))
    running_totals.add_batch(store, read_raw(spark, base_dir), "main")
    return running_totals.add_batch(store, read_raw_second(spark, base_dir), "second")
