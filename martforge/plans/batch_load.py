"""Loading a new batch of sale rows into a stored snowflake star.

Names and keys that the star doesn't hold yet are added with the ids after the
greatest one; existing rows never change and aren't written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.plans import star as starplan
from martforge.store import Store

#: Builder of each dimension and its key; those before the products have ids of their own.
NAMED: dict[str, tuple[Callable, str, str]] = {
    "dim_supplier": (starplan.snowflake_suppliers, "supplier_name", "supplier_id"),
    "dim_store": (starplan.snowflake_stores, "store_name", "store_id"),
}
BY_ID: dict[str, tuple[Callable, str, str]] = {
    "dim_customer": (starplan.snowflake_customers, "customer_id", "sale_customer_id"),
    "dim_seller": (starplan.snowflake_sellers, "seller_id", "sale_seller_id"),
    "dim_product": (starplan.snowflake_products, "product_id", "sale_product_id"),
}


def _after(rows: DataFrame, old: DataFrame, id_col: str) -> DataFrame:
    """Rows numbered from 1, numbered on from the greatest id in `old` instead."""
    last = old.agg(F.max(id_col)).first()[0] or 0
    return rows.withColumn(id_col, (F.col(id_col) + last).cast(old.schema[id_col].dataType))


def load_batch(store: Store, batch: DataFrame) -> dict[str, DataFrame]:
    """Add the sale rows `batch` to the star in `store` and return the rows that each table gained.

    Lookups gain unseen names, dimensions the first row of each unseen key, and
    the fact every row of the batch, repeats included, with a running number. A
    batch that is loaded twice is in the fact twice. Lookups become visible
    first and the fact last, so no reader meets an id without its row.
    """
    added = {}

    def extend(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        columns = {table: [F.col(f.name).cast(f.dataType) for f in store.read(table).schema] for table in tables}
        added.update(store.append({table: rows.select(*columns[table]) for table, rows in tables.items()}))
        return {table: store.read(table) for table in tables}

    lookups = {}
    for table, (columns, id_col, name_col) in starplan.SNOWFLAKE_LOOKUPS.items():
        old = store.read(table)
        names = batch.select(F.explode(F.array(*columns)).alias(name_col)).join(old, name_col, "left_anti")
        lookups[table] = _after(starplan.name_lookup(names, [name_col], id_col, name_col), old, id_col)
    star = extend(lookups)

    named = {}
    for table, (build, key, id_col) in NAMED.items():
        old = store.read(table)
        named[table] = _after(build(batch.join(old.select(key), key, "left_anti"), star), old, id_col)
    star |= extend(named)

    by_id = {}
    for table, (build, key, raw_key) in BY_ID.items():
        old = store.read(table).select(F.col(key).alias(raw_key))
        by_id[table] = build(batch.join(old, raw_key, "left_anti"), star)
    extend(by_id)

    extend({"fact_sales": _after(starplan.snowflake_fact(batch, star["dim_store"]), store.read("fact_sales"), "sale_id")})
    return added
