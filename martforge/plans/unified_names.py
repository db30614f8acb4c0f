"""One lookup row for each real name, whatever its spellings.

Spellings are one name if they are equal in lower case, without white space at
either end and with single spaces inside. The most used one is the standard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.plans.star import SNOWFLAKE_LOOKUPS
from martforge.runtime import stored
from martforge.store import Store

DIMENSIONS = ("dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier")


def _label(id_col: str) -> str:
    return id_col.removesuffix("_id")


def standard_names(sales: DataFrame) -> DataFrame:
    """Each spelling in the lookups' columns of the sale rows: (lookup, spelling, uses, standard_name).

    Of equally used spellings the first in code point order is the standard.
    Nulls and blank texts are no names. Uses are counted before anything is
    compared, so a name that most rows hold costs one row a task.
    """
    held = [F.struct(F.lit(_label(id_col)).alias("lookup"), F.col(c).alias("spelling")) for columns, id_col, _ in SNOWFLAKE_LOOKUPS.values() for c in columns]
    uses = sales.select(F.explode(F.array(*held)).alias("at")).groupBy("at.lookup", "at.spelling").agg(F.count("*").alias("uses"))
    name = F.lower(F.trim(F.regexp_replace("spelling", r"[ \t\r\n]+", " ")))
    best = Window.partitionBy("lookup", "name").orderBy(F.desc("uses"), "spelling")
    named = uses.withColumn("name", name).where("name <> ''").withColumn("standard_name", F.first("spelling").over(best))
    return named.select("lookup", "spelling", "uses", "standard_name")


def unify(store: Store, sales: DataFrame) -> DataFrame:
    """Leave one row for each name in the lookups of the snowflake star in `store` and return `standard_names`.

    The row of the standard spelling stays, with its id. Dimension rows that
    pointed to another spelling point to it now, those that pointed to a blank
    name to nothing. `sales` are the rows that the star was built from. All
    tables change together; running it again changes nothing.
    """
    names = stored(standard_names(sales), "names")
    tables = {dimension: store.read(dimension) for dimension in DIMENSIONS}
    for lookup, (_, id_col, name_col) in SNOWFLAKE_LOOKUPS.items():
        rows = store.read(lookup)
        known = names.where(F.col("lookup") == _label(id_col)).select(F.col("spelling").alias(name_col), "standard_name")
        tables[lookup] = rows.join(known.where(F.col(name_col) == F.col("standard_name")), name_col, "left_semi").select(*rows.columns)
        standard = tables[lookup].select(F.col(id_col).alias("standard_id"), F.col(name_col).alias("standard_name"))
        moved = stored(rows.join(known, name_col).join(standard, "standard_name").select(id_col, "standard_id"), "moved-ids")
        for dimension in DIMENSIONS:
            old = tables[dimension]
            if id_col in old.columns:
                tables[dimension] = old.join(moved, id_col, "left").withColumn(id_col, F.col("standard_id")).select(*old.columns)
    store.replace(tables)
    return names
