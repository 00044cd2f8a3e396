"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.session import cut_lineage


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) with ``low``, the smallest ``b`` of each ``a``. A join, so that a hot ``a`` can be split.

    A merge join: broadcasts would pass through the driver, several in each round.
    """
    return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("low")).hint("merge"), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``, both long) reaches.

    Alternating star contraction: each round links every node's neighbours to
    the smallest among them, first the larger neighbours, then the smaller ones,
    until every component is a star around its smallest node. Rounds grow with
    the logarithm of the longest chain. Each round is written to the shared
    folder; nothing is collected but its checksum.

    Returns ``node`` and ``component`` for every node with an edge to another.
    Nulls and edges from a node to itself are ignored.
    """
    stars = cut_lineage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        before = state
        both = stars.union(stars.select("b", "a"))
        larger = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        smaller = _with_smallest(larger)
        stars = cut_lineage(
            smaller.select("a", F.col("low").alias("b"))
            .union(smaller.where("b <> low").select("b", "low"))
            .distinct(),
            "links",
        )
