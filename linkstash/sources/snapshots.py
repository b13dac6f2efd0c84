"""Reading table snapshots written under older schema versions into the current schema.

The store's schema grew over time: bookmarks gained ``readlater``; users gained ``feed_id``
and lost ``password``; the archive gained ``byline`` and ``content_type``. Each snapshot
folder has one consistent schema, so every folder is read on its own, brought to the current
columns (missing ones get their defaults, extra ones are dropped) and the folders are unioned.
Values that exist are never changed, NULLs included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstash import schemas

# Value of a column in rows written before the column existed.
DEFAULTS = {
    "bookmarks": {"readlater": False},
    "users": {"feed_id": None},
    "read_later": {"byline": None, "content_type": None},
}


def upgrade(df: DataFrame, table: str) -> DataFrame:
    """Bring one snapshot of ``table`` to the current columns and types."""
    target = schemas.TABLES[table]
    present = set(df.columns)
    cols = []
    for f in target.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in DEFAULTS.get(table, {}):
            cols.append(F.lit(DEFAULTS[table][f.name]).cast(f.dataType).alias(f.name))
        else:
            raise ValueError(f"{table} snapshot lacks {f.name}, which has no default")
    return df.select(*cols)


def read_snapshots(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    """Read snapshot folders of ``table`` written under any schema version, as one table."""
    return reduce(DataFrame.unionByName,
                  [upgrade(spark.read.parquet(p), table) for p in paths])
