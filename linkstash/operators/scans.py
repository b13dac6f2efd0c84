"""Running aggregates over ordered rows that stay balanced when one key holds most rows.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to one task, so a key
holding a third of the data becomes one long task. ``segmented_scan`` computes the same
running sum or minimum in three balanced steps:

1. range-partition the rows on ``(keys..., order...)``: a hot key is spread over many
   partitions, each holding a contiguous slice of its order; the partition ids are pinned by
   writing the result once to the shared checkpoint folder;
2. scan each slice locally (a window over ``(partition, keys)``, bounded by partition size);
3. carry the totals of earlier (or later) slices of the same key: one small row per slice
   and key, combined with a window over the slices of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkstash.session import cut_lineage


def _agg(kind: str, col):
    return F.sum(col) if kind == "sum" else F.min(col)


def _combine(kind: str, a: Column, b: Column) -> Column:
    if kind == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    return F.least(a, b)


def segmented_scan(df: DataFrame, keys: list[str], order: list[str], value: Column, out: str,
                   kind: str = "sum", backward: bool = False, inclusive: bool = True,
                   partitions: int | None = None) -> DataFrame:
    """Add ``out``: the ``kind`` ("sum" or "min") of ``value`` over the rows of the same
    ``keys`` ordered by ``order`` up to this row (``backward``: from this row to the end).

    ``inclusive=False`` leaves the row itself out. ``order`` must order rows of a key totally
    (ties make the split between slices arbitrary).
    """
    # Without a fixed count AQE may merge adjacent ranges of a small input; the partition
    # ids are read after that and pinned by the write, so slices stay contiguous.
    with_value = df.withColumn("_v", value)
    spread = (with_value.repartitionByRange(partitions, *keys, *order) if partitions
              else with_value.repartitionByRange(*keys, *order))
    ranged = cut_lineage(spread.withColumn("_pid", F.spark_partition_id()), "scan")
    ordering = [F.col(c).desc() for c in order] if backward else [F.col(c) for c in order]
    frame_end = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy("_pid", *keys).orderBy(*ordering)
               .rowsBetween(Window.unboundedPreceding, frame_end))
    local = ranged.withColumn("_local", _agg(kind, F.col("_v")).over(local_w))
    totals = ranged.groupBy("_pid", *keys).agg(_agg(kind, F.col("_v")).alias("_tot"))
    slice_order = F.col("_pid").desc() if backward else F.col("_pid")
    carry_w = (Window.partitionBy(*keys).orderBy(slice_order)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.withColumn("_carry", _agg(kind, F.col("_tot")).over(carry_w)).select(
        "_pid", *keys, "_carry")
    joined = local.join(carry, ["_pid", *keys], "left")
    return (joined.withColumn(out, _combine(kind, F.col("_local"), F.col("_carry")))
            .drop("_v", "_pid", "_local", "_carry"))
