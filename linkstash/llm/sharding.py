"""Shards of near equal size whose rows have similar metadata, by a k-d tree.

All rows are one node at first. A node that is larger than a shard should be is cut in two at the
weighted median of its widest metadata dimension, so that both parts get as many bytes as the
shards they will become. Readers that filter on metadata then need few shards.

The median is exact: sizes are summed up along the dimension over range-partitioned rows, which
spreads a node of any size over the cluster. Rows of equal metadata are told apart by their ids,
so a source or language that holds most rows is cut like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from linkstash.operators.scans import segmented_scan


def _place(rows: DataFrame, name: str) -> Column:
    """Where a row lies along a dimension; equal texts share a place, hashed from them."""
    if isinstance(rows.schema[name].dataType, NumericType):
        return F.nanvl(rows[name].cast("double"), F.lit(None).cast("double"))
    return F.xxhash64(F.when(rows[name].isNotNull(), rows[name].cast("string"))).cast("double")


def _extent(place: str) -> Column:
    return F.max(place) - F.min(place)


def shard_by_size(rows: DataFrame, target_bytes: int, dimensions: Sequence[str], size_col: str = "size",
                  id_col: str = "doc_id") -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's place in its shard by id, from 0.

    There are as many shards as ``target_bytes`` fit into the total of ``size_col``, rounded up,
    and their sizes differ by a few rows at most. ``dimensions`` names number or text columns.
    Other columns stay, except that those called ``shard`` and ``slot`` are replaced. Rows are
    shuffled once per level of the tree, so leave long columns out and join them afterwards.
    Null sizes count as 0, null metadata has a place of its own, repeated rows are rows of their
    own, and an empty table stays empty.
    """
    kept = [rows[c] for c in rows.columns if c not in ("shard", "slot")]
    size = F.coalesce(rows[size_col].cast("long"), F.lit(0).cast("long"))
    places = [_place(rows, name).alias(f"p{i}") for i, name in enumerate(dimensions)]
    nodes = rows.select(F.struct(*kept).alias("row"), rows[id_col].alias("id"), F.xxhash64(*kept).alias("tie"),
                        size.alias("size"), *places)
    names = [f"p{i}" for i in range(len(dimensions))]
    overall = nodes.agg(F.sum("size").alias("size"), *(_extent(p).alias(p) for p in names)).first()
    shards = max(1, -(-(overall["size"] or 0) // target_bytes))
    extents = [overall[p] or 1.0 for p in names]
    # The shards from `shard` on that a node will become, `parts` of them.
    nodes = nodes.withColumns({"shard": F.lit(0), "parts": F.lit(shards)})
    for _ in range((shards - 1).bit_length()):
        nodes = _cut_in_two(nodes, names, extents)
    numbered = segmented_scan(nodes.select("shard", "id", "tie", "row"), ["shard"], ["id", "tie"], F.lit(1), "number")
    return numbered.select("row.*", "shard", (F.col("number") - 1).cast("long").alias("slot"))


def _cut_in_two(nodes: DataFrame, places: list[str], extents: list[float]) -> DataFrame:
    """Cut every node that is to become several shards at the weighted median of its widest dimension."""
    widths = [(F.coalesce(_extent(p), F.lit(0.0)) / extent) for p, extent in zip(places, extents)]
    stats = nodes.groupBy("shard").agg(F.sum("size").alias("total"), F.array(*widths, F.lit(0.0)).alias("widths"))
    widest = F.array_position("widths", F.array_max("widths")).cast("int")
    # One row per node, so never more than there are shards.
    joined = nodes.join(F.broadcast(stats.select("shard", "total", widest.alias("widest"))), "shard")
    along = joined.withColumn("along", F.array(*places, F.lit(None).cast("double"))[F.col("widest") - 1]).drop("widest")
    summed = segmented_scan(along, ["shard"], ["along", "id", "tie"], F.col("size"), "reached")
    first = F.expr("parts DIV 2").cast("int")
    # A row goes where its middle lies.
    after = (F.col("parts") > 1) & ((F.col("reached") - F.col("size") / 2) * F.col("parts") > F.col("total") * first)
    return summed.select("row", "id", "tie", "size", *places,
                         F.when(after, F.col("shard") + first).otherwise(F.col("shard")).alias("shard"),
                         F.when(after, F.col("parts") - first).otherwise(F.greatest(first, F.lit(1))).alias("parts"))
