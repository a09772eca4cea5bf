"""Connected components of a graph whose edges never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_kb.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge table (a, b) with the smallest node it can reach.

    Alternates between hanging a node's larger neighbours and its smaller ones on the smallest
    neighbour until the edges no longer change; every edge then leads to the label. Only minima
    are grouped, so a node with very many neighbours needs no memory of its own. Loops and edges
    with a null end are ignored; nodes without another edge are left out of the result.

    Returns (node, component).
    """
    spark = edges.sparkSession
    now = stored(spark, edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(spark, large, "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(spark, small.union(least.select("a", "m")).distinct(), "edges")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
