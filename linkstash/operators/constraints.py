"""A violations report for the store's keys, NOT NULL rules, unique URL and foreign keys.

Parquet does not enforce constraints, so they are checked after the fact: one row per table,
rule and offending value, with the number of rows involved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = {
    "users": ["username", "last_update"],
    "bookmarks": ["user_id", "url", "private", "readlater", "created", "updated"],
    "read_later": ["user_id", "bookmark_id", "retrieval_attempt_count", "retrieval_status"],
}

# (table, column, referenced table) of each foreign key; all reference an ``id``.
FOREIGN_KEYS = [
    ("bookmarks", "user_id", "users"),
    ("read_later", "user_id", "users"),
    ("read_later", "bookmark_id", "bookmarks"),
]


def _claims(table: str, df: DataFrame) -> DataFrame:
    """One row ``(table, rule, value, by)`` for each key a row holds, each key it refers to and each
    NULL it must not have. A reference is filed under the key it needs, with ``by`` its number."""
    def claim(of: str, rule: str, value: str, by: int | None = None) -> Column:
        return F.struct(F.lit(of).alias("table"), F.lit(rule).alias("rule"), F.col(value).cast("string").alias("value"),
                        F.lit(by).cast("int").alias("by"))

    claims = [claim(table, "primary_key", "id")]
    if table == "bookmarks":
        claims.append(F.when(F.col("url").isNotNull(), claim(table, "unique_url", "url")))
    claims += [F.when(F.col(c).isNull(), claim(table, f"not_null:{c}", "id")) for c in NOT_NULL[table]]
    claims += [F.when(F.col(column).isNotNull(), claim(referenced, "primary_key", column, i))
               for i, (name, column, referenced) in enumerate(FOREIGN_KEYS) if name == table]
    return df.select(F.inline(F.filter(F.array(*claims), lambda c: c.isNotNull())))


def check_constraints(users: DataFrame, bookmarks: DataFrame, read_later: DataFrame) -> DataFrame:
    """``(table, rule, value, rows)`` for every violation; clean tables give no rows.

    Keys and the references to them meet in one aggregate, so each table is read once, and rows
    that share a value are counted before they are shuffled.
    """
    tables = {"users": users, "bookmarks": bookmarks, "read_later": read_later}
    claims = reduce(DataFrame.unionByName, (_claims(name, df) for name, df in tables.items()))
    references = [F.count_if(F.col("by") == i).alias(f"by_{i}") for i in range(len(FOREIGN_KEYS))]
    met = claims.groupBy("table", "rule", "value").agg(F.count_if(F.col("by").isNull()).alias("held"), *references)
    found = [F.when((F.col("held") > 1) | F.col("value").isNull() | F.col("rule").startswith("not_null"),
                    F.struct("table", "rule", "value", F.col("held").alias("rows")))]
    found += [F.when((F.col("held") == 0) & (F.col(f"by_{i}") > 0),
                     F.struct(F.lit(name).alias("table"), F.lit(f"foreign_key:{column}").alias("rule"), "value",
                              F.col(f"by_{i}").alias("rows")))
              for i, (name, column, _) in enumerate(FOREIGN_KEYS)]
    return met.select(F.inline(F.filter(F.array(*found), lambda v: v.isNotNull())))
