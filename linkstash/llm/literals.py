"""Small tables given by the caller, built as literals so that they need no Python workers."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A DataFrame of ``rows`` with the columns of the DDL ``schema``."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))
