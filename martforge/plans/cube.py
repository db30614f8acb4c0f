"""Sales totals for every combination of some dimensions, to drill up and down in."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = ("sale_year", "product_category", "customer_country", "store_country")


# About how many sales one task sorts, at most.
TASK_ROWS = 250_000


def sales_cube(sales: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Sales, revenue and distinct customers for each subset of `dimensions` and each combination of its values.

    `grouped_by` names the subset, '' for the grand total. Dimensions outside it
    are null; inside it null is a value like any other.

    Rows are first summed for each customer and full combination. Of a customer's
    sums that agree in a subset, one counts the customer there, so distinct
    customers add up like sales do. Only the totals of full combinations, without
    customers, are then copied for the subsets.
    """
    customer = F.col("sale_customer_id")
    sums = sales.groupBy(*dimensions, customer).agg(F.count("*").alias("sales"), F.sum(F.col("sale_total_price").cast("double")).alias("revenue"))
    sums = sums.repartition(sales.count() // TASK_ROWS + 1, customer)
    label = lambda subset: "customers by " + ",".join(name for name in dimensions if name in subset)
    sums = sums.withColumn(label(dimensions), customer.isNotNull().cast("long"))
    for order in _orders(dimensions):
        among = Window.partitionBy(customer).orderBy(*order)
        new = {}
        for size in range(len(order)):
            if label(order[:size]) not in sums.columns:
                values = F.struct(F.lit(0), *order[:size])
                once = customer.isNotNull() & ~F.lag(values).over(among).eqNullSafe(values)
                new[label(order[:size])] = once.cast("long")
        sums = sums.withColumns(new)
    added = [name for name in sums.columns if name not in (*dimensions, "sale_customer_id")]
    totals = sums.groupBy(*dimensions).agg(*[F.sum(name).alias(name) for name in added])
    names = F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in dimensions])
    cube = totals.cube(*dimensions).agg(names.alias("grouped_by"), *[F.sum(name).alias(name) for name in added])
    customers = F.coalesce(*[F.when(F.concat(F.lit("customers by "), "grouped_by") == name, F.col(name)) for name in added[2:]])
    return cube.select("grouped_by", *dimensions, "sales", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), customers.alias("customers"))


def _orders(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    """Few orders of the dimensions such that each subset begins one of them. Each order costs a sort."""
    begins = lambda order: {frozenset(order[:size]) for size in range(len(order) + 1)}
    found, missing = [], set().union(*map(begins, permutations(dimensions)))
    while missing:
        found.append(max(permutations(dimensions), key=lambda order: len(begins(order) & missing)))
        missing -= begins(found[-1])
    return found
