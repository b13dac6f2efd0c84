"""The read-later archive: candidates, queue, fetch, record, prune and the state of each row.

``read_later`` is both the work queue and the page store. A row is *pending* (no attempt
yet), *retrying* (failed, attempts left), *exhausted* (no attempts left) or *done* (content
stored, possibly ''). Every operator returns the next version of a table or a result frame;
none mutates its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkstash.operators.content import BODY_CAP_BYTES, cap_body
from linkstash.operators.ranking import rank_by_key
from linkstash.schemas import READ_LATER_COLUMNS

MAX_ATTEMPTS = 3
BATCH_LIMIT = 20
FETCHABLE_SCHEMES = ("http", "https")


def find_candidates(bookmarks: DataFrame, read_later: DataFrame, cutoff) -> DataFrame:
    """Read-later bookmarks created strictly after ``cutoff`` with no archive row yet.

    ``cutoff`` is a long or a Column. Age comes from ``created``, never ``updated``.
    """
    fresh = bookmarks.filter(F.col("readlater") & (F.col("created") > cutoff))
    queued = read_later.select(F.col("bookmark_id").alias("id"))
    return (fresh.join(queued, "id", "left_anti")
            .select(F.col("id").alias("bookmark_id"), "user_id", "url", "created"))


def max_id(df: DataFrame) -> int:
    """The largest ``id`` of a table, 0 when empty: one aggregate row to the driver."""
    value = df.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def new_archive_rows(candidates: DataFrame, base_id: int) -> DataFrame:
    """Pending rows for candidates: id = ``base_id`` + rank by bookmark id, zero attempts."""
    ranked = rank_by_key(candidates.select("bookmark_id", "user_id"), "bookmark_id")
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("long")
    return ranked.select(
        (F.lit(base_id) + F.col("rank")).cast("long").alias("id"), "user_id", "bookmark_id",
        F.lit(0).alias("retrieval_attempt_count"), F.lit(0).alias("retrieval_status"),
        null_l.alias("retrieval_time"), null_s.alias("title"), null_s.alias("byline"),
        null_s.alias("content"), null_s.alias("content_type"))


def enqueue(read_later: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(next_read_later, new_rows)``: the archive with a pending row per candidate."""
    new_rows = new_archive_rows(candidates, max_id(read_later))
    return read_later.select(*READ_LATER_COLUMNS).unionByName(new_rows), new_rows


def prune(read_later: DataFrame, bookmarks: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """``(survivors, removed)``: drop rows whose read-later bookmark is older than ``cutoff``.

    Rows whose bookmark no longer has ``readlater``, is at or after the cutoff, or is missing
    survive. The bookmark itself stays.
    """
    aged = (bookmarks.filter(F.col("readlater") & (F.col("created") < cutoff))
            .select(F.col("id").alias("bookmark_id")))
    return (read_later.join(aged, "bookmark_id", "left_anti").select(*READ_LATER_COLUMNS),
            read_later.join(aged, "bookmark_id", "left_semi").select(*READ_LATER_COLUMNS))


def eligible(read_later: DataFrame, bookmarks: DataFrame,
             max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Rows still to download (no content, attempts left) that have a bookmark, with its URL."""
    open_rows = read_later.filter(F.col("content").isNull()
                                  & (F.col("retrieval_attempt_count") < max_attempts))
    urls = bookmarks.select(F.col("id").alias("bookmark_id"), "url")
    return open_rows.select("id", "bookmark_id", "user_id", "retrieval_attempt_count").join(
        urls, "bookmark_id")


def download_queue(read_later: DataFrame, bookmarks: DataFrame,
                   max_attempts: int = MAX_ATTEMPTS, limit: int | None = BATCH_LIMIT) -> DataFrame:
    """The next batch: the ``limit`` lowest-id eligible rows over all users, ranked by id.

    ``limit=None`` drains the whole queue (ranked by id without a global sort).
    """
    rows = eligible(read_later, bookmarks, max_attempts)
    if limit is None:
        return rank_by_key(rows, "id").select(
            F.col("rank").cast("int").alias("rank"), "id", "bookmark_id", "user_id", "url",
            "retrieval_attempt_count")
    top = rows.orderBy("id").limit(limit)
    return top.select(F.row_number().over(Window.orderBy("id")).alias("rank"), "id",
                      "bookmark_id", "user_id", "url", "retrieval_attempt_count")


def url_scheme(url) -> F.Column:
    return F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1))


def fetch_from_answers(queue: DataFrame, web_pages: DataFrame,
                       max_bytes: int = BODY_CAP_BYTES) -> DataFrame:
    """Fetch each queued row as attempt ``attempts + 1`` from stored web answers.

    ``web_pages`` is the transport: the answer for ``(url, attempt)``. Only http and https
    URLs are fetched. A success is an answer without a transport error, whatever its HTTP
    status. Bodies are cut to ``max_bytes``; ``body_bytes`` keeps the uncut length.
    """
    q = queue.select("id", "url", (F.col("retrieval_attempt_count") + 1).cast("int")
                     .alias("attempt"))
    allowed = url_scheme(F.col("url")).isin(*FETCHABLE_SCHEMES)
    q = q.withColumn("allowed", allowed)
    # Only the queue's own answers are shuffled. Their bodies unpack to far more than the size
    # that Spark would judge a broadcast by, so the join is always by key.
    answers = (web_pages.join(q.filter("allowed").select("url", "attempt"), ["url", "attempt"], "left_semi")
               .dropDuplicates(["url", "attempt"]))
    a = answers.select(F.col("url").alias("a_url"), F.col("attempt").alias("a_attempt"),
                       "http_status", "content_type", "body", "error").hint("merge")
    joined = q.join(a, (F.col("allowed")) & (F.col("url") == F.col("a_url"))
                    & (F.col("attempt") == F.col("a_attempt")), "left")
    answered = F.col("a_url").isNotNull()
    ok = answered & F.col("error").isNull()
    error = (F.when(~F.col("allowed"), F.lit("unsupported protocol scheme"))
             .when(~answered, F.lit("no response"))
             .when(F.col("error").isNotNull(),
                   F.coalesce(F.nullif(F.col("error"), F.lit("")), F.lit("transport error"))))
    return joined.select(
        "id", "url", "attempt", ok.alias("ok"),
        F.when(ok, F.col("http_status")).alias("http_status"),
        F.when(ok, F.col("content_type")).alias("content_type"),
        F.when(ok, cap_body(F.col("body"), max_bytes)).alias("body"),
        F.when(ok, F.coalesce(F.octet_length("body"), F.lit(0))).cast("long").alias("body_bytes"),
        F.when(~ok, error).alias("error"))


def record_results(read_later: DataFrame, outcomes: DataFrame, as_of, attempts=1) -> DataFrame:
    """Apply fetch outcomes to the archive; rows without an outcome are unchanged.

    ``outcomes`` holds ``id, success, content_type, title, byline, content``, one row per
    archive row. An outcome counts ``attempts`` attempts and was seen at ``as_of``; both are
    numbers or columns of ``outcomes``. A failure sets status 1 and nothing else; a success sets status 0,
    ``retrieval_time = as_of``, the header, the extracted title and byline, and non-NULL
    content. There is no back-off.
    """
    o = outcomes.select("id", F.col("success").alias("o_success"), F.lit(as_of).alias("o_time"),
                        F.lit(attempts).alias("o_attempts"),
                        F.col("content_type").alias("o_type"), F.col("title").alias("o_title"),
                        F.col("byline").alias("o_byline"), F.col("content").alias("o_content"))
    j = read_later.join(o, "id", "left")
    hit = F.col("o_success").isNotNull()
    won = hit & F.col("o_success")

    def pick(new, old):
        return F.when(won, new).otherwise(F.col(old))

    return j.select(
        "id", "user_id", "bookmark_id",
        F.when(hit, F.col("retrieval_attempt_count") + F.col("o_attempts"))
        .otherwise(F.col("retrieval_attempt_count")).cast("int").alias("retrieval_attempt_count"),
        F.when(won, F.lit(0)).when(hit, F.lit(1)).otherwise(F.col("retrieval_status"))
        .cast("int").alias("retrieval_status"),
        pick(F.col("o_time"), "retrieval_time").cast("long").alias("retrieval_time"),
        pick(F.coalesce("o_title", F.lit("")), "title").alias("title"),
        pick(F.coalesce("o_byline", F.lit("")), "byline").alias("byline"),
        pick(F.coalesce("o_content", F.lit("")), "content").alias("content"),
        pick(F.coalesce("o_type", F.lit("")), "content_type").alias("content_type"))


def archive_states(read_later: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Classify rows: done, exhausted, retrying or pending; queued; shown in the feed."""
    content_missing = F.col("content").isNull()
    state = (F.when(~content_missing, F.lit("done"))
             .when(F.col("retrieval_attempt_count") >= max_attempts, F.lit("exhausted"))
             .when(F.col("retrieval_status") == 1, F.lit("retrying"))
             .otherwise(F.lit("pending")))
    return read_later.select(
        "id", "user_id", state.alias("state"),
        (content_missing & (F.col("retrieval_attempt_count") < max_attempts)).alias("queued"),
        (F.col("retrieval_status") == 0).alias("in_feed"))
