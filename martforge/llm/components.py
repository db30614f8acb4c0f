"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.runtime import stored


def components(edges: DataFrame) -> DataFrame:
    """Label each vertex of `edges` (a, b: long) with the smallest vertex it reaches.

    Alternates two steps until nothing changes: each vertex's larger neighbours
    move to its smallest one, then its smaller neighbours do. The number of
    edges never grows and the steps needed grow with the logarithm of the size.
    Minima are combined before the shuffle, so a vertex with very many
    neighbours costs one row a task. Returns (id, component), one row a vertex;
    edges with a null end are ignored.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.distinct(), "edges")
    while not _stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct()
        edges = stored(edges, "edges")
    tops = edges.select("b", "b").distinct()
    return edges.union(tops).toDF("id", "component")


def _stars(edges: DataFrame) -> bool:
    """Whether each vertex has one smaller neighbour at most, which has none itself."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("n")).union(edges.select("b", F.lit(0)).distinct())
    # A vertex of a star occurs once: at the outer end of one edge or in the middle.
    return ends.groupBy("id").count().where("count > 1").isEmpty()
