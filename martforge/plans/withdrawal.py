"""Taking export files back out of a stored star.

Only keys that the withdrawn rows mention are looked at: those that remaining
rows mention too get their attributes from these, the others go. All other
dimension rows, and all surrogate ids, stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.clean import present
from martforge.plans import star as starplan
from martforge.schemas import COUNTRY_ROLES
from martforge.store import Store

LOOKUPS = {
    "dim_country": ("country_name", COUNTRY_ROLES),
    "dim_brand": ("brand_name", ["product_brand"]),
    "dim_category": ("category_name", ["product_category"]),
}
#: Key columns of each dimension by their names in the raw rows.
DIMENSIONS = {
    "dim_supplier": {"supplier_name": "supplier_name", "supplier_city": "supplier_city"},
    "dim_store": {"store_name": "store_name", "store_city": "store_city"},
    "dim_customer": {"customer_id": "sale_customer_id"},
    "dim_seller": {"seller_id": "sale_seller_id"},
    "dim_product": {"product_id": "sale_product_id"},
}
SURROGATES = {"dim_supplier": "supplier_id", "dim_store": "store_id"}


def later_half(raw: DataFrame) -> DataFrame:
    """The later half of the distinct source files by name, rounded up."""
    files = raw.select("source_file").distinct()
    return files.orderBy(F.desc("source_file")).limit((files.count() + 1) // 2)


def _matching(rows: DataFrame, keys: DataFrame, names: dict[str, str], how: str) -> DataFrame:
    """Semi or anti join of `rows` with `keys`, where null equals null. `names`: column of `rows` to column of `keys`."""
    keys = keys.select(*[F.col(k).alias(f"__{k}") for k in names.values()])
    return rows.join(keys, reduce(lambda a, b: a & b, [F.col(r).eqNullSafe(F.col(f"__{k}")) for r, k in names.items()]), how)


def _names(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    return rows.select(F.explode(F.array(*columns)).alias(name)).where(present(name))


def withdraw(store: Store, raw: DataFrame, files: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Replace the star in `store` by what it is without the rows of `files` (source_file).

    `raw` are the sale rows that the star was built from; its fact rows carry
    their source_file. Returns each table's rows before and after. Withdrawing
    files that the star doesn't hold changes nothing.
    """
    old = {table: store.read(table) for table in [*LOOKUPS, *DIMENSIONS, "fact_sales"]}
    held = old["fact_sales"].select("source_file").distinct()
    raw = raw.join(held, "source_file", "left_semi")
    gone, rest = raw.join(files, "source_file", "left_semi"), raw.join(files, "source_file", "left_anti")

    new = {}
    for table, (name, columns) in LOOKUPS.items():
        lost = _names(gone, columns, name).distinct().join(_names(rest, columns, name), name, "left_anti")
        new[table] = old[table].join(lost, name, "left_anti")
    builders = {
        "dim_supplier": lambda rows: starplan.dim_supplier(rows, old["dim_country"]),
        "dim_store": lambda rows: starplan.dim_store(rows, old["dim_country"]),
        "dim_customer": lambda rows: starplan.dim_customer(rows, old["dim_country"]),
        "dim_seller": lambda rows: starplan.dim_seller(rows, old["dim_country"]),
        "dim_product": lambda rows: starplan.dim_product(rows, old["dim_category"], old["dim_brand"], old["dim_supplier"]),
    }
    for table, keys in DIMENSIONS.items():
        mentioned = gone.select(*keys.values()).distinct()
        again = builders[table](_matching(rest, mentioned, {k: k for k in keys.values()}, "left_semi"))
        if surrogate := SURROGATES.get(table):
            ids = old[table].select(F.col(surrogate), *[F.col(k).alias(f"__{k}") for k in keys])
            same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
            again = again.drop(surrogate).join(ids, same)
        untouched = _matching(old[table], mentioned, keys, "left_anti")
        new[table] = untouched.unionByName(again.select(*old[table].columns))
    new["fact_sales"] = old["fact_sales"].join(files, "source_file", "left_anti").select(*old["fact_sales"].columns)
    stored = store.replace(new)
    return {table: (old[table], stored[table]) for table in new}
