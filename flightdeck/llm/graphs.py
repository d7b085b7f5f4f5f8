"""Connected components of an undirected graph given as rows of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import new_run_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared folder and read them back, which cuts their lineage."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """For edges (a, b), return each node and the smallest node it can reach (node, component).

    In each round every node's neighbours are tied to the smallest node around it, first its
    larger neighbours, then the smaller ones. The graph turns into stars, which is a fixed
    point; chains shorten by a constant factor in each round. Every step keeps at most as
    many edges as before, so a node with very many neighbours costs no more than its edges.
    """
    now, before = stored(_downward(edges), "components"), None
    while before != (before := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        now = stored(_tie_smaller(_tie_larger(now)), "components")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b")).distinct()


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least).distinct()
