"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b: long, no nulls).

    The component is the smallest node reachable. Each pass hangs a node's larger neighbours
    under its smallest one, then its smaller ones, until every tree is a star, which takes a
    number of passes that grows with the logarithm of the longest chain. Passes aggregate and
    join by node; the edges of a node are never gathered. No edges give no rows.
    """
    def ordered(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = staged(ordered(edges), "edges")
    before = state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = ordered(larger)
        under = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(under, "a")
        smaller = smaller.select("a", F.col("m").alias("b")).unionByName(
            smaller.select(F.col("b").alias("a"), F.col("m").alias("b")))
        current = staged(ordered(smaller), "edges")
        after = state(current)
        if after == before:
            break
        before = after
    leaves = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.unionByName(roots)
