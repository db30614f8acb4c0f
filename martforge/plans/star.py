"""Normalising raw sale rows into star and snowflake schemas.

Three builds share the same operators and differ only in their key rules:

* `batch_star`: lookups for country, brand and category; customer, seller and
  product dimensions keyed by raw id (a null id is one row); store and
  supplier keyed by (name, city) with null and '' as values; the fact keeps
  the raw id and resolves its store with a null-safe city match.
* `snowflake_star`: seven name lookups; dimensions keyed by non-null ids and
  by non-blank store and supplier names; the fact gets a running sale number.
* `federated_star`: both source systems unioned with aligned types, plus a
  date dimension; a dimension key takes its first row by (src, raw id).

"First row" always means the first in raw order: (source_file, id) for the
main source.  Every function returns lazily planned DataFrames; only the key
numbering and the storing of lookups run Spark jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from martforge.functions.clean import parse_mdy, present
from martforge.operators.joins import resolve_id
from martforge.operators.keys import dense_row_number, first_per_key, name_lookup
from martforge.runtime import run_parallel, stored
from martforge.schemas import (
    COUNTRY_ROLES,
    MAIN_SYSTEM,
    RAW_ORDER,
    SECOND_SYSTEM,
    SOURCE_FIELDS,
)

CUSTOMER_ATTRS = [
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
]
SELLER_ATTRS = [
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_postal_code",
]
SUPPLIER_ATTRS = ["supplier_contact", "supplier_email", "supplier_phone", "supplier_address"]
STORE_ATTRS = ["store_location", "store_state", "store_phone", "store_email"]
PRODUCT_ATTRS = [
    "product_name",
    "product_price",
    "product_quantity",
    "product_weight",
    "product_color",
    "product_size",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "pet_category",
]


def country_lookup(raw: DataFrame) -> DataFrame:
    return name_lookup(raw, COUNTRY_ROLES, "country_id", "country_name")


def brand_lookup(raw: DataFrame) -> DataFrame:
    return name_lookup(raw, ["product_brand"], "brand_id", "brand_name")


def category_lookup(raw: DataFrame) -> DataFrame:
    return name_lookup(raw, ["product_category"], "category_id", "category_name")


def numbered_keys(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Number the distinct key rows of `df` 1..n ascending, nulls first."""
    return dense_row_number(stored(df, "keys"), keys, out=id_col).withColumn(
        id_col, F.col(id_col).cast("int")
    )


def _country_id(df: DataFrame, countries: DataFrame, column: str) -> DataFrame:
    return resolve_id(df, countries, [(column, "country_name")], "country_id", "country_id")


# --------------------------------------------------------------------------
# Star build of the main source
# --------------------------------------------------------------------------


def dim_customer(raw: DataFrame, countries: DataFrame) -> DataFrame:
    first = first_per_key(
        raw, ["sale_customer_id"], RAW_ORDER, CUSTOMER_ATTRS + ["customer_country"]
    )
    return _country_id(first, countries, "customer_country").select(
        F.col("sale_customer_id").alias("customer_id"), *CUSTOMER_ATTRS, "country_id"
    )


def dim_seller(raw: DataFrame, countries: DataFrame) -> DataFrame:
    first = first_per_key(raw, ["sale_seller_id"], RAW_ORDER, SELLER_ATTRS + ["seller_country"])
    return _country_id(first, countries, "seller_country").select(
        F.col("sale_seller_id").alias("seller_id"), *SELLER_ATTRS, "country_id"
    )


def dim_supplier(raw: DataFrame, countries: DataFrame) -> DataFrame:
    keys = ["supplier_name", "supplier_city"]
    first = first_per_key(raw, keys, RAW_ORDER, SUPPLIER_ATTRS + ["supplier_country"])
    numbered = numbered_keys(first, keys, "supplier_id")
    return _country_id(numbered, countries, "supplier_country").select(
        "supplier_id", "supplier_name", *SUPPLIER_ATTRS, "supplier_city", "country_id"
    )


def dim_store(raw: DataFrame, countries: DataFrame) -> DataFrame:
    keys = ["store_name", "store_city"]
    first = first_per_key(raw, keys, RAW_ORDER, STORE_ATTRS + ["store_country"])
    numbered = numbered_keys(first, keys, "store_id")
    return _country_id(numbered, countries, "store_country").select(
        "store_id",
        "store_name",
        "store_location",
        "store_city",
        "store_state",
        "store_phone",
        "store_email",
        "country_id",
    )


def dim_product(
    raw: DataFrame, categories: DataFrame, brands: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Products with all attributes of their first row and resolved ids.

    The supplier matches on name and on city null-safely; a null name never
    matches.
    """
    values = PRODUCT_ATTRS + ["product_category", "product_brand", "supplier_name", "supplier_city"]
    first = first_per_key(raw, ["sale_product_id"], RAW_ORDER, values)
    first = resolve_id(first, categories, [("product_category", "category_name")], "category_id", "category_id")
    first = resolve_id(first, brands, [("product_brand", "brand_name")], "brand_id", "brand_id")
    first = resolve_id(
        first,
        suppliers,
        [("supplier_name", "supplier_name"), ("supplier_city", "supplier_city")],
        "supplier_id",
        "supplier_id",
        null_safe=["supplier_city"],
    )
    return first.select(
        F.col("sale_product_id").alias("product_id"),
        "product_name",
        "product_price",
        "product_rating",
        "product_reviews",
        "product_release_date",
        "pet_category",
        "category_id",
        "brand_id",
        "supplier_id",
        "product_quantity",
        "product_weight",
        "product_color",
        "product_size",
        "product_material",
        "product_description",
        "product_expiry_date",
    )


def _fact_columns(with_store: bool) -> list:
    ids = [
        F.col("id").alias("sale_id"),
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_product_id").alias("product_id"),
    ]
    store = [F.col("store_id")] if with_store else []
    return ids + store + [parse_mdy("sale_date").alias("sale_date"), "sale_quantity", "sale_total_price"]


def fact_sales(raw: DataFrame, stores: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One fact row per raw row; the store matches on name and null-safe city. `keep`: further raw columns."""
    keyed = resolve_id(
        raw,
        stores,
        [("store_name", "store_name"), ("store_city", "store_city")],
        "store_id",
        "store_id",
        null_safe=["store_city"],
    )
    return keyed.select(*_fact_columns(with_store=True), *keep)


def fact_measures(raw: DataFrame) -> DataFrame:
    """The fact rows without the store key: the same one row per raw row,
    needing no dimension, so reports over dates and measures alone read the
    raw table once instead of building the lookups and dimensions first."""
    return raw.select(*_fact_columns(with_store=False))


class Tables(dict):
    """Tables of a star by name, each built once, when it is first asked for."""

    def __init__(self, builders: dict[str, Callable[[Tables], DataFrame]]):
        super().__init__()
        self.builders = builders
        self._locks = {name: Lock() for name in builders}

    def __missing__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self:
                self[name] = self.builders[name](self)
        return self[name]

    def together(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """These tables; those that don't need each other are built at the same time."""
        return run_parallel({name: (lambda name=name: self[name]) for name in names})


def batch_star(raw: DataFrame) -> Tables:
    """The star of the main source: three lookups, five dimensions, one fact."""
    return Tables(
        {
            "dim_country": lambda s: stored(country_lookup(raw), "countries"),
            "dim_brand": lambda s: stored(brand_lookup(raw), "brands"),
            "dim_category": lambda s: stored(category_lookup(raw), "categories"),
            "dim_customer": lambda s: dim_customer(raw, s["dim_country"]),
            "dim_seller": lambda s: dim_seller(raw, s["dim_country"]),
            "dim_product": lambda s: stored(
                dim_product(raw, s["dim_category"], s["dim_brand"], s["dim_supplier"]), "products"
            ),
            "dim_store": lambda s: stored(dim_store(raw, s["dim_country"]), "stores"),
            "dim_supplier": lambda s: stored(dim_supplier(raw, s["dim_country"]), "suppliers"),
            "fact_sales": lambda s: fact_sales(raw, s["dim_store"]),
            "fact_measures": lambda s: fact_measures(raw),
        }
    )


# --------------------------------------------------------------------------
# Snowflake build: non-null ids, names as store/supplier keys, running ids
# --------------------------------------------------------------------------

SNOWFLAKE_LOOKUPS = {
    "dim_country": (COUNTRY_ROLES, "country_id", "country_name"),
    "dim_brand": (["product_brand"], "brand_id", "brand_name"),
    "dim_category": (["product_category"], "category_id", "category_name"),
    "dim_pet_category": (["pet_category"], "pet_category_id", "pet_category_name"),
    "dim_pet_type": (["customer_pet_type"], "pet_type_id", "pet_type_name"),
    "dim_pet_breed": (["customer_pet_breed"], "breed_id", "breed_name"),
    "dim_material": (["product_material"], "material_id", "material_name"),
}


def snowflake_lookups(raw: DataFrame) -> dict[str, DataFrame]:
    return {
        name: name_lookup(raw, cols, id_col, name_col)
        for name, (cols, id_col, name_col) in SNOWFLAKE_LOOKUPS.items()
    }


def _first_by_name(raw: DataFrame, name: str, values: list[str]) -> DataFrame:
    return first_per_key(raw.where(present(name)), [name], RAW_ORDER, values)


def _first_by_id(raw: DataFrame, raw_id: str, id_col: str, values: list[str]) -> DataFrame:
    return first_per_key(raw.where(F.col(raw_id).isNotNull()), [raw_id], RAW_ORDER, values).withColumnRenamed(raw_id, id_col)


def snowflake_customers(raw: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    customers = _first_by_id(raw, "sale_customer_id", "customer_id", CUSTOMER_ATTRS + ["customer_country"])
    customers = _country_id(customers, star["dim_country"], "customer_country")
    customers = resolve_id(customers, star["dim_pet_type"], [("customer_pet_type", "pet_type_name")], "pet_type_id", "pet_type_id")
    return resolve_id(customers, star["dim_pet_breed"], [("customer_pet_breed", "breed_name")], "breed_id", "breed_id")


def snowflake_sellers(raw: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    sellers = _first_by_id(raw, "sale_seller_id", "seller_id", SELLER_ATTRS + ["seller_country"])
    return _country_id(sellers, star["dim_country"], "seller_country")


def snowflake_suppliers(raw: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Suppliers keyed by non-blank name alone, numbered by name."""
    first = _first_by_name(raw, "supplier_name", SUPPLIER_ATTRS + ["supplier_city", "supplier_country"])
    return _country_id(numbered_keys(first, ["supplier_name"], "supplier_id"), star["dim_country"], "supplier_country")


def snowflake_store_names(raw: DataFrame) -> DataFrame:
    """Stores keyed by non-blank name alone, numbered by name."""
    first = _first_by_name(raw, "store_name", ["store_location", "store_city", "store_state", "store_phone", "store_email", "store_country"])
    return numbered_keys(first, ["store_name"], "store_id")


def snowflake_stores(raw: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    return _country_id(snowflake_store_names(raw), star["dim_country"], "store_country")


def snowflake_products(raw: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    products = _first_by_id(raw, "sale_product_id", "product_id", PRODUCT_ATTRS + ["product_category", "product_brand", "supplier_name"])
    products = resolve_id(products, star["dim_category"], [("product_category", "category_name")], "category_id", "category_id")
    products = resolve_id(products, star["dim_brand"], [("product_brand", "brand_name")], "brand_id", "brand_id")
    products = resolve_id(products, star["dim_pet_category"], [("pet_category", "pet_category_name")], "pet_category_id", "pet_category_id")
    products = resolve_id(products, star["dim_material"], [("product_material", "material_name")], "material_id", "material_id")
    products = resolve_id(products, star["dim_supplier"], [("supplier_name", "supplier_name")], "supplier_id", "supplier_id")
    return products.withColumns({name: parse_mdy(name) for name in ("product_release_date", "product_expiry_date")})


def snowflake_star(raw: DataFrame) -> dict[str, DataFrame]:
    """Seven lookups, five dimensions keyed by non-null ids and names, and a
    fact numbered 1..n in raw order."""
    star = {k: stored(v, "lookup") for k, v in snowflake_lookups(raw).items()}
    star["dim_supplier"] = stored(snowflake_suppliers(raw, star), "lookup")
    star["dim_store"] = stored(snowflake_stores(raw, star), "lookup")
    return star | {
        "dim_customer": snowflake_customers(raw, star),
        "dim_seller": snowflake_sellers(raw, star),
        "dim_product": snowflake_products(raw, star),
        "fact_sales": snowflake_fact(raw, star["dim_store"]),
    }


def snowflake_fact(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Fact rows numbered 1..n in raw order; store matched by name only."""
    keyed = resolve_id(raw, stores, [("store_name", "store_name")], "store_id", "store_id")
    numbered = dense_row_number(keyed, RAW_ORDER, out="sale_id")
    return numbered.select(
        "sale_id",
        F.col("id").cast(LongType()).alias("source_id"),
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_product_id").alias("product_id"),
        "store_id",
        parse_mdy("sale_date").alias("sale_date"),
        "sale_quantity",
        "sale_total_price",
    )


def sales_view(star: dict[str, DataFrame]) -> DataFrame:
    """Every sale of the stored snowflake with the names behind its ids. An id that is null or unknown gives nulls."""

    def named(df: DataFrame, lookup: str, out: str) -> DataFrame:
        _, id_col, name_col = SNOWFLAKE_LOOKUPS[lookup]
        return df.join(star[lookup].select(id_col, F.col(name_col).alias(out)), id_col, "left")

    customers = named(star["dim_customer"].select("customer_id", "country_id", "pet_type_id", "breed_id"), "dim_country", "customer_country")
    customers = named(named(customers, "dim_pet_type", "pet_type"), "dim_pet_breed", "breed").drop("country_id")
    products = star["dim_product"].select("product_id", "category_id", "pet_category_id", "brand_id", "material_id", "supplier_id")
    for lookup, out in (("dim_category", "category"), ("dim_pet_category", "pet_category_name"), ("dim_brand", "brand"), ("dim_material", "material")):
        products = named(products, lookup, out)
    suppliers = named(star["dim_supplier"].select("supplier_id", "supplier_name", "country_id"), "dim_country", "supplier_country").drop("country_id")
    stores = named(star["dim_store"].select("store_id", "store_name", "country_id"), "dim_country", "store_country").drop("country_id")
    sales = star["fact_sales"].join(customers, "customer_id", "left").join(products.join(suppliers, "supplier_id", "left"), "product_id", "left")
    return sales.join(stores, "store_id", "left").select(
        "source_id", "customer_id", "customer_country", "pet_type", "breed", "product_id", "category", F.col("pet_category_name").alias("pet_category"), "brand", "material",
        "supplier_name", "supplier_country", "store_name", "store_country", "sale_date", "sale_quantity", "sale_total_price",
    )


# --------------------------------------------------------------------------
# Federated build over both source systems
# --------------------------------------------------------------------------

_BIGINT_COLUMNS = {
    "id",
    "product_quantity",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "product_reviews",
}
_DOUBLE_COLUMNS = {"product_price", "sale_total_price", "product_weight", "product_rating"}


def _aligned(df: DataFrame, src: tuple[int, str], file_col) -> DataFrame:
    cols = []
    for name, _ in SOURCE_FIELDS:
        c = F.col(name)
        if name in _BIGINT_COLUMNS:
            c = c.cast(LongType())
        elif name in _DOUBLE_COLUMNS:
            c = c.cast(DoubleType())
        cols.append(c.alias(name))
    return df.select(
        F.lit(src[0]).alias("src"),
        F.lit(src[1]).alias("source_system"),
        F.col("id").cast(LongType()).alias("raw_id"),
        file_col.alias("source_file"),
        *cols,
    )


def federated_rows(raw: DataFrame, raw_second: DataFrame) -> DataFrame:
    """Rows of both systems with common types, source tag and parsed date.

    Money and rating become double, ids and counts bigint; text stays as each
    system stores it (the second system keeps '' for missing text).
    """
    second = _aligned(raw_second, SECOND_SYSTEM, F.lit(None).cast("string"))
    main = _aligned(raw, MAIN_SYSTEM, F.col("source_file"))
    return second.unionByName(main).withColumn("sale_date_parsed", parse_mdy("sale_date"))


def federated_numbered(rows: DataFrame) -> DataFrame:
    """Number federated rows 1..n by (src, raw id) as `sale_id`."""
    return dense_row_number(rows, ["src", "raw_id", "source_file"], out="sale_id")


FED_ORDER = ["src", "raw_id"]


def date_dimension(rows: DataFrame) -> DataFrame:
    dates = rows.select(F.col("sale_date_parsed").alias("sale_date")).where(
        F.col("sale_date").isNotNull()
    ).distinct()
    numbered = dense_row_number(stored(dates, "dates"), ["sale_date"], out="date_id")
    return numbered.select(
        F.col("date_id").cast("int").alias("date_id"),
        "sale_date",
        F.dayofmonth("sale_date").alias("sale_day"),
        F.month("sale_date").alias("sale_month"),
        F.year("sale_date").alias("sale_year"),
    )


def _federated_first(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    return first_per_key(rows, keys, FED_ORDER, values)


def _federated_customers(rows: DataFrame, s: Tables) -> DataFrame:
    values = ["customer_first_name", "customer_last_name", "customer_email", "customer_age", "customer_country", "pet_category"]
    first = _federated_first(rows.where(F.col("sale_customer_id").isNotNull()), ["sale_customer_id"], values)
    return _country_id(first.withColumnRenamed("sale_customer_id", "customer_id"), s["dim_country"], "customer_country")


def _federated_sellers(rows: DataFrame, s: Tables) -> DataFrame:
    values = ["seller_first_name", "seller_last_name", "seller_email", "seller_country"]
    first = _federated_first(rows.where(F.col("sale_seller_id").isNotNull()), ["sale_seller_id"], values)
    return _country_id(first.withColumnRenamed("sale_seller_id", "seller_id"), s["dim_country"], "seller_country")


def _federated_suppliers(rows: DataFrame, s: Tables) -> DataFrame:
    keys = ["supplier_name", "supplier_city"]
    first = _federated_first(rows.where(present("supplier_name")), keys, SUPPLIER_ATTRS + ["supplier_country"])
    return _country_id(numbered_keys(first, keys, "supplier_id"), s["dim_country"], "supplier_country")


def _federated_stores(rows: DataFrame, s: Tables) -> DataFrame:
    keys = ["store_name", "store_city"]
    first = _federated_first(rows, keys, STORE_ATTRS + ["store_country"])
    return _country_id(numbered_keys(first, keys, "store_id"), s["dim_country"], "store_country")


def _federated_products(rows: DataFrame, s: Tables) -> DataFrame:
    values = [
        "product_name", "product_category", "product_brand", "product_price", "product_rating", "product_reviews",
        "product_release_date", "product_expiry_date", "supplier_name", "supplier_city",
    ]
    first = _federated_first(rows.where(F.col("sale_product_id").isNotNull()), ["sale_product_id"], values)
    products = first.withColumnRenamed("sale_product_id", "product_id")
    products = resolve_id(products, s["dim_category"], [("product_category", "category_name")], "category_id", "category_id")
    products = resolve_id(products, s["dim_brand"], [("product_brand", "brand_name")], "brand_id", "brand_id")
    keys = [("supplier_name", "supplier_name"), ("supplier_city", "supplier_city")]
    return resolve_id(products, s["dim_supplier"], keys, "supplier_id", "supplier_id")


def _federated_fact(rows: DataFrame, *more: str) -> DataFrame:
    return rows.select(
        *more[:1],
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_product_id").alias("product_id"),
        *more[1:],
        F.col("sale_date_parsed").alias("sale_date"),
        "sale_quantity",
        "sale_total_price",
        "source_system",
    )


def federated_star(raw: DataFrame, raw_second: DataFrame) -> Tables:
    """Star over both systems: lookups, five dimensions, dim_date and the fact.

    `fact_measures` are the fact rows without sale number and store, which need
    no other table.
    """
    rows = federated_rows(raw, raw_second)
    store_key = [("store_name", "store_name"), ("store_city", "store_city")]
    return Tables(
        {
            "dim_country": lambda s: stored(country_lookup(rows), "countries"),
            "dim_category": lambda s: stored(category_lookup(rows), "categories"),
            "dim_brand": lambda s: stored(brand_lookup(rows), "brands"),
            "dim_customer": lambda s: _federated_customers(rows, s),
            "dim_seller": lambda s: _federated_sellers(rows, s),
            "dim_supplier": lambda s: stored(_federated_suppliers(rows, s), "suppliers"),
            "dim_store": lambda s: stored(_federated_stores(rows, s), "stores"),
            "dim_product": lambda s: _federated_products(rows, s),
            "dim_date": lambda s: date_dimension(rows),
            "fact_measures": lambda s: _federated_fact(rows),
            "fact_sales": lambda s: _federated_fact(resolve_id(federated_numbered(rows), s["dim_store"], store_key, "store_id", "store_id"), "sale_id", "store_id"),
        }
    )
