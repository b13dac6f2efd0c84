"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstash.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges (a, b)`` to the smallest node it is connected to.

    Returns ``(node, root)``, one row per node with a link to another one. Self links are
    ignored and an empty table gives an empty result. Each round replaces the edges by shorter
    ones to smaller nodes (first over larger neighbours, then over smaller ones) until every
    component is a star around its smallest node, which takes a logarithmic number of rounds.
    The edges live in tables in the shared checkpoint folder, never in the driver.
    """
    links = cut_lineage(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return links
        seen = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        links = _relink(both, keep_centre=False)
        links = cut_lineage(_relink(links, keep_centre=True), "links")


def _relink(links: DataFrame, keep_centre: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them or the node itself.

    ``keep_centre`` expects edges to smaller nodes only and relinks the node with them;
    otherwise the edges come in both directions and only larger neighbours move.
    """
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    joined = links.join(least, "node")
    if keep_centre:
        moved = joined.filter("root <> least").select(F.col("root").alias("node"),
                                                      F.col("least").alias("root"))
        moved = moved.unionByName(least.select("node", F.col("least").alias("root")))
    else:
        moved = joined.filter("root > node").select(
            F.col("root").alias("node"), F.least("node", "least").alias("root"))
    return moved.distinct()
