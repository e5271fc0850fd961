"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import stored


#: Parts that the edges of one id are spread over.
PARTS = 64


def _with_least(edges: DataFrame) -> DataFrame:
    """Add ``m``, the smallest ``v`` of each ``u``.

    A hub's edges are joined in parts, so none of the tasks gets them all.
    """
    spread = edges.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(PARTS)))
    least = (spread.groupBy("u", "part").agg(F.min("v").alias("m"))
             .withColumn("m", F.min("m").over(Window.partitionBy("u"))))
    return spread.join(least, ["u", "part"]).drop("part")


def _settled(edges: DataFrame) -> bool:
    """Whether every larger id has one edge, to an id that has no smaller one itself."""
    ends = edges.selectExpr("u as id", "1 as larger", "0 as smaller").union(edges.selectExpr("v", "0", "1"))
    open_ids = ends.groupBy("id").agg(F.sum("larger").alias("n"), F.max("smaller").alias("met")).where("n > 1 or n = 1 and met = 1")
    return open_ids.isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has bigint columns ``a`` and ``b`` in any order, repeats allowed. Returns
    ``id, component_id`` for all of these ids but the smallest ones themselves. Every round points each id to the
    smallest id among its neighbours and itself, in the manner of alternating star contraction:
    the number of rounds grows with the logarithm of a component's size, and a hub's edges are
    spread over several tasks. Each round is
    written to the shared folder, so the loss of an executor repeats one round at most.
    """
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    edges = stored(edges)
    while not _settled(edges):
        # Large star: the larger neighbours of each id move to the smallest one around it.
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = (_with_least(both).where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        # Small star: the smaller neighbours of each id, and the id itself, move to the smallest.
        moved = _with_least(edges)
        edges = (moved.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(moved.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(edges)
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
