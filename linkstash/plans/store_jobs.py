"""Store upkeep jobs: users, feed resolution, conditional requests, captures, constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstash.functions.times import month_cutoff
from linkstash.operators import constraints, paging, users as users_ops
from linkstash.session import scratch_path
from linkstash.sources.tables import read_table


def changed_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each conditional request's user changed since the value the client saw."""
    return users_ops.changed_users(read_table(spark, base_dir, "list_requests"),
                                   read_table(spark, base_dir, "users"))


def resolve_feed_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user each feed poll asks for, by exact feed id."""
    return users_ops.resolve_feed_polls(read_table(spark, base_dir, "feed_polls"),
                                        read_table(spark, base_dir, "users"))


def month_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six-month retention cutoff of every feed poll time."""
    polls = read_table(spark, base_dir, "feed_polls")
    return polls.select("poll_id", "polled_at", month_cutoff(F.col("polled_at")).alias("cutoff"))


def prefill_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The add form of every browser capture, prefilled from the user's stored bookmark."""
    return users_ops.prefill_captures(read_table(spark, base_dir, "captures"),
                                      read_table(spark, base_dir, "bookmarks"))


def ensure_feed_ids(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Users with every missing feed id filled; written once so the random ids stay stable."""
    filled = users_ops.ensure_feed_ids(read_table(spark, base_dir, "users"))
    path = out_dir or scratch_path(spark, "users-feed-ids") + "/users"
    filled.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every violation of keys, NOT NULL rules, unique URL and foreign keys."""
    return constraints.check_constraints(read_table(spark, base_dir, "users"),
                                         read_table(spark, base_dir, "bookmarks"),
                                         read_table(spark, base_dir, "read_later"))


def lookup_bookmarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored bookmark behind every user and URL that the edit log names."""
    keys = read_table(spark, base_dir, "edits").select(
        "user_id", F.coalesce("url", F.lit("")).alias("url")).distinct()
    return users_ops.lookup_bookmarks(read_table(spark, base_dir, "bookmarks"), keys)


def scan_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole collection of every user who sent a request."""
    return paging.scan_user(read_table(spark, base_dir, "bookmarks"),
                            read_table(spark, base_dir, "list_requests"))
