"""The live fetcher, driven by a made-up in-process transport (no network, no server)."""

import io

import pytest

from linkstash.sources.web import fetch_live, read_body


def test_the_whole_answer_has_a_time_limit():
    class Slow(io.BytesIO):
        """A made-up answer that sends one byte at a time."""

        def read1(self, size=-1):
            return super().read1(1)

    assert read_body(Slow(b"abcdef"), 9, 4, clock=iter(range(99)).__next__) == b"abcd"
    with pytest.raises(TimeoutError):
        read_body(Slow(b"x" * 50), 9, 100, clock=iter(range(99)).__next__)


def test_fetch_live_with_a_fake_transport(spark):
    queue = spark.createDataFrame(
        [(1, "https://a.test/page", 0), (2, "ftp://a.test/file", 0), (3, "http://b.test/x", 2),
         (4, "https://down.test/", 1), (5, "HTTPS://a.test/big", 0)],
        "id long, url string, retrieval_attempt_count int")

    # Made-up answers for the test: a 404 page, a failing host and a large body.
    def transport(url, timeout, max_bytes):
        if "down.test" in url:
            raise ConnectionError("connection refused")
        if url.endswith("/big"):
            return 200, "text/html", b"x" * (max_bytes + 1), 5000
        return (404 if "b.test" in url else 200), "text/html", b"<p>hi</p>", 9

    got = {r["id"]: r.asDict() for r in fetch_live(queue, transport, max_bytes=100).collect()}
    assert got[1]["ok"] and got[1]["attempt"] == 1 and bytes(got[1]["body"]) == b"<p>hi</p>"
    assert not got[2]["ok"] and got[2]["error"] == "unsupported protocol scheme"
    assert got[3]["ok"] and got[3]["http_status"] == 404 and got[3]["attempt"] == 3
    assert not got[4]["ok"] and "connection refused" in got[4]["error"]
    assert got[5]["ok"] and len(got[5]["body"]) == 100 and got[5]["body_bytes"] == 5000
