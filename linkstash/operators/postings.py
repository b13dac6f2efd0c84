"""The full-text index: one posting per token occurrence in a bookmark's text fields.

Postings are the inverted index the search operators join against. They are rebuilt from
bookmarks, or refreshed by replacing only the postings of touched bookmark ids, and both ways
give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstash.functions.text import tokenize

# The indexed text columns of a bookmark, in index order.
FIELDS = ("url", "title", "description", "tags")

POSTING_COLUMNS = ["term", "id", "user_id", "field", "pos"]


def build_postings(bookmarks: DataFrame) -> DataFrame:
    """Postings ``(term, id, user_id, field, pos)`` of every token of the four text fields.

    ``pos`` is the zero-based token index within the field. NULL or empty fields give no rows.
    """
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("text"))
                       for name in FIELDS])
    per_field = bookmarks.select("id", "user_id", F.inline(fields))
    exploded = per_field.select(
        "id", "user_id", "field", F.posexplode(tokenize(F.col("text"))).alias("pos", "term"))
    return exploded.select(
        "term", "id", "user_id", "field", F.col("pos").cast("int").alias("pos"))


def token_lists(index: DataFrame) -> DataFrame:
    """``(id, user_id, texts)`` with one row per bookmark; ``texts`` holds each field's name and ``tokens``.

    ``index`` is postings, or bookmarks, whose other columns stay. Bookmarks are dealt out evenly,
    since those of a heavy user take far more work than others in a search.
    """
    if "texts" in index.columns:
        return index
    n = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if "term" not in index.columns:
        blank = F.lit("")
        return index.withColumn("texts", F.array(*[F.struct(
            F.lit(name).alias("field"), tokenize(F.coalesce(F.col(name), blank)).alias("tokens"))
            for name in FIELDS])).repartition(n, "id")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("pos", "term"))), lambda t: t["term"])
    fields = index.repartition(n, "id").groupBy("id", "user_id", "field").agg(in_order.alias("tokens"))
    return fields.groupBy("id", "user_id").agg(F.collect_list(F.struct("field", "tokens")).alias("texts"))


def refresh_postings(postings: DataFrame, changed: DataFrame, removed_ids: DataFrame) -> DataFrame:
    """Postings after bookmarks changed: drop those of touched ids, add the new rows' postings.

    ``changed`` holds the new version of every inserted or updated bookmark; ``removed_ids``
    holds an ``id`` column of deleted bookmarks. Untouched postings are kept as they are.
    """
    touched = changed.select("id").unionByName(removed_ids.select("id")).distinct()
    kept = postings.join(touched, "id", "left_anti").select(*POSTING_COLUMNS)
    return kept.unionByName(build_postings(changed))


def write_postings(postings: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write postings range-partitioned and sorted by term, so term lookups skip row groups."""
    parts = partitions or postings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    (postings.repartitionByRange(int(parts), "term", "user_id", "id")
     .sortWithinPartitions("term", "user_id", "id", "field", "pos")
     .write.mode("errorifexists").parquet(path))
    return path
