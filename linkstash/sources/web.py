"""Fetching queued pages over HTTP, spread over executors.

The archive normally takes web answers from a table (``operators.archive.fetch_from_answers``);
this module is the live transport with the same output columns. Rows are spread by host, with
a small salt so that a host holding many queued URLs is fetched by a few tasks in parallel
rather than one long task, while each task still fetches its URLs of a host one after another.
Only ``http`` and ``https`` URLs are fetched. Bodies are cut at ``max_bytes``; the HTTP status
is recorded but does not decide success (a 404 page is a page).

Fetch results must be written once before any reuse (a recomputed stage would fetch again):
``plans.archive_jobs.fetch_outcomes`` does that for the table transport, and callers of
``fetch_live`` should do the same.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstash.operators.archive import FETCHABLE_SCHEMES, url_scheme
from linkstash.operators.content import BODY_CAP_BYTES
from linkstash.session import ship_package

FETCH_SCHEMA = ("id long, url string, attempt int, ok boolean, http_status int, "
                "content_type string, body binary, body_bytes long, error string")
HOST_SALT = 4
TIMEOUT_SECONDS = 20
READ_BYTES = 65536


def read_body(response, deadline: float, max_bytes: int, clock=time.monotonic) -> bytes:
    """Up to ``max_bytes`` of a response as they come in; an error once ``deadline`` is past."""
    parts, left = [], max_bytes
    while left > 0 and (part := response.read1(min(left, READ_BYTES))):
        parts.append(part)
        left -= len(part)
        if clock() > deadline:
            raise TimeoutError("the answer takes too long")
    return b"".join(parts)


def urllib_transport(url: str, timeout: float, max_bytes: int):
    """GET ``url``: ``(status, content_type, body, total_bytes)``; raises on transport errors.

    ``timeout`` limits the whole request, so that a server that sends a byte now and then can't
    hold a task.
    """
    import urllib.error
    import urllib.request

    deadline = time.monotonic() + timeout
    request = urllib.request.Request(url, headers={"User-Agent": "linkstash-archiver"})
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as err:  # an error status still carries a page
        response = err
    with response:
        body = read_body(response, deadline, max_bytes + 1)
        length = response.headers.get("Content-Length")
        total = int(length) if length and length.isdigit() else len(body)
        return response.status, response.headers.get("Content-Type", ""), body, total


def _fetcher(transport, timeout: float, max_bytes: int):
    def run(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                rec = dict(id=row.id, url=row.url, attempt=row.attempt, ok=False,
                           http_status=None, content_type=None, body=None, body_bytes=None,
                           error=None)
                if not row.allowed:
                    rec["error"] = "unsupported protocol scheme"
                else:
                    try:
                        status, ctype, body, total = transport(row.url, timeout, max_bytes)
                        rec.update(ok=True, http_status=status, content_type=ctype,
                                   body=bytes(body[:max_bytes]), body_bytes=total)
                    except Exception as exc:  # any transport failure is a failed attempt
                        rec["error"] = f"{type(exc).__name__}: {exc}" or "transport error"
                out.append(rec)
            yield pd.DataFrame(out, columns=[c.split()[0] for c in FETCH_SCHEMA.split(", ")])

    return run


def fetch_live(queue: DataFrame, transport=urllib_transport, timeout: float = TIMEOUT_SECONDS,
               max_bytes: int = BODY_CAP_BYTES, partitions: int | None = None) -> DataFrame:
    """Fetch each queued row (``id, url, retrieval_attempt_count``) as its next attempt."""
    spark = queue.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = queue.select(
        "id", "url", (F.col("retrieval_attempt_count") + 1).cast("int").alias("attempt"),
        url_scheme(F.col("url")).isin(*FETCHABLE_SCHEMES).alias("allowed"),
        F.lower(F.coalesce(F.expr("try_parse_url(url, 'HOST')"), F.lit(""))).alias("host"))
    spread = rows.repartition(n, "host", F.pmod(F.xxhash64("url"), F.lit(HOST_SALT)))
    return spread.select("id", "url", "attempt", "allowed").mapInPandas(
        _fetcher(transport, timeout, max_bytes), FETCH_SCHEMA)
