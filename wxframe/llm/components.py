"""Connected groups of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.session import scratch_path, stored


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges in the shared folder, and what tells this set from others."""
    edges = stored(edges, scratch_path(edges.sparkSession, "edges"))
    mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return edges, tuple(edges.agg(F.count("a"), mark).first())


def connected_groups(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b``; root is the smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node near it, so the graph shrinks to stars in few rounds.
    Minimums are aggregated before they are joined back, so a node with very
    many edges is never gathered.  Every round is a table in the shared folder.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, mark = _stored(edges.distinct())
    while mark[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("near"))
        edges = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "near").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("near"))
        joined = edges.join(least, "a")
        edges = (joined.where("b <> near").select(F.col("b").alias("a"), F.col("near").alias("b"))
                 .unionAll(least.select("a", F.col("near").alias("b"))).distinct())
        edges, now = _stored(edges)
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
