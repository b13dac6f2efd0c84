"""Dense global ranks over a unique long key without a single-partition window over rows.

A rank by key is the number of smaller keys plus one: a running count over the rows
range-partitioned by the key (``operators.scans``), so only one small row per partition
meets in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstash.operators.scans import segmented_scan


def rank_by_key(df: DataFrame, key: str, out: str = "rank") -> DataFrame:
    """Add ``out``: the 1-based rank of each row by the unique column ``key``."""
    ranked = segmented_scan(df, [], [key], F.lit(1), out)
    return ranked.withColumn(out, F.col(out).cast("long"))
