"""Search matches nearest to a page's cursor, without finding all matches of a heavy user.

A user's bookmarks are cut into blocks by ``created``. A request first looks at the blocks next to its
cursor. Common words fill its page there; only requests that still lack matches look at more blocks, and
at last at all. So the matches found grow with the pages asked for, not with requests times bookmarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstash.functions.params import PAGE_SIZE
from linkstash.operators.paging import KIND_PROBE_INCLUSIVE, KIND_PROBE_STRICT, positions_and_counts
from linkstash.operators.search import match_all_terms
from linkstash.session import cut_lineage

BLOCK_ROWS = 1024
#: How many blocks a request looks at before all.
WINDOWS = (2, 16)


def place_by_time(bookmarks: DataFrame, requests: DataFrame, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, DataFrame]:
    """``(bookmarks, requests)``, both with the ``block`` they lie in; requests also with their user's ``last`` one.

    ``requests`` holds ``request_id, user_id, dir, off``. Those with no bookmark beyond their cursor go.
    Equal ``created`` values of a user share a block, so a block may have more than ``block_rows`` rows.
    """
    older = F.col("dir") == 1
    probes = requests.select(F.col("request_id").alias("probe_id"), "user_id", F.col("off").alias("at"),
                             F.when(older, KIND_PROBE_STRICT).otherwise(KIND_PROBE_INCLUSIVE).alias("kind"))
    positions, counts = positions_and_counts(bookmarks, probes)
    blocks = positions.groupBy("user_id", "created").agg(F.expr(f"min(pos) DIV {block_rows}").alias("block"))
    ends = positions.groupBy("user_id").agg(F.max("pos").alias("end"))
    placed = requests.join(counts.withColumnRenamed("probe_id", "request_id"), "request_id").join(ends, "user_id")
    placed = placed.withColumn("first", F.when(older, F.col("n_before") - 1).otherwise(F.col("n_before")))
    placed = placed.filter((F.col("first") >= 0) & (F.col("first") <= F.col("end"))).select(
        *requests.columns, F.expr(f"first DIV {block_rows}").alias("block"), F.expr(f"end DIV {block_rows}").alias("last"))
    return bookmarks.join(blocks, ["user_id", "created"]), placed


def nearest_matches(index: DataFrame, requests: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """``(request_id, id, created)``: at least the first ``n + 1`` matches of each request from its cursor
    on, in its direction, or all that there are.

    ``index`` is the ``token_lists`` of bookmarks with ``created`` and ``block``; ``requests`` holds
    ``request_id, user_id, dir, off, terms, block, last``, both as ``place_by_time`` gives them.
    """
    older = F.col("dir") == 1
    index = cut_lineage(index.select("id", "user_id", "texts", "created", "block"), "search-index")
    by_block = index.withColumn("user_id", F.struct("user_id", "block"))
    left = cut_lineage(requests, "search-requests")
    found = None
    for window in (*WINDOWS, None):
        if window is None:
            matches, looked = match_all_terms(index, left, keep=("created",)), left.withColumn("all", F.lit(True))
        else:
            low = F.when(older, F.greatest(F.col("block") - window + 1, F.lit(0))).otherwise(F.col("block"))
            high = F.when(older, F.col("block")).otherwise(F.least(F.col("block") + window - 1, "last"))
            looked = left.withColumn("all", F.when(older, low == 0).otherwise(high == F.col("last")))
            near = left.select("request_id", "user_id", "terms", F.explode(F.sequence(low, high)).alias("block"))
            # Within a block, searches are looked up as if it were a user of its own.
            matches = match_all_terms(by_block, near.withColumn("user_id", F.struct("user_id", "block")), keep=("created",))
        beyond = matches.join(left.select("request_id", "dir", "off"), "request_id").filter(
            F.when(older, F.col("created") < F.col("off")).otherwise(F.col("created") > F.col("off")))
        beyond = cut_lineage(beyond.select("request_id", "id", "created"), "search-matches")
        full = beyond.groupBy("request_id").count().filter(F.col("count") > n).select("request_id")
        done = full.unionByName(looked.filter("all").select("request_id")).distinct()
        beyond = beyond.join(done, "request_id", "left_semi")
        found = beyond if found is None else found.unionByName(beyond)
        left = cut_lineage(left.join(done, "request_id", "left_anti"), "search-requests")
        if left.isEmpty():
            break
    return found
