"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.llm.shared import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself; ``min`` is combined before the shuffle, so hubs stay cheap."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: ``node`` and ``component``, its smallest node.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and loops do not matter,
    and rows with a null end are ignored. No edges give no rows.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Hang every larger neighbour of a node on the smallest one around the node.
        larger = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        # Then hang a node and its smaller neighbours on the smallest of them.
        least = _lowest(larger)
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
