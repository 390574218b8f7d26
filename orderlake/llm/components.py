"""Connected components of large graphs, by turning every component into a star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches.

    ``links`` has the columns ``a`` and ``b``, in any order and repeated at will.
    Returns ``id`` and ``component``; an id that is its component's smallest, or that
    has no link to another, is left out. Each step links the neighbours of an id to the
    smallest of them, first the larger and then the smaller ones, until every component
    is a star. The number of links never grows, and paths shorten by a factor each time.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links"
    )
    while not is_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stored(larger.union(least.filter("least < a").select("a", F.col("least").alias("b"))).distinct(), "larger")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.union(least.select("a", F.col("least").alias("b"))).filter("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def is_stars(edges: DataFrame) -> bool:
    """Whether each id is linked to one smaller id, which itself has no smaller one."""
    several = edges.groupBy("a").count().filter("count > 1").select("a")
    inner = edges.select("a").join(edges.select(F.col("b").alias("a")), "a", "left_semi")
    return several.union(inner).isEmpty()
