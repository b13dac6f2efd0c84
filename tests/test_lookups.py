"""Exact lookups, user scans, field exclusion and export files read from storage."""

import json

from helpers import  bookmarks
from linkstash.operators import search
from linkstash.operators.postings import build_postings


def test_excluded_fields_do_not_match(spark):
    b = bookmarks(spark, [dict(id=1, url="https://go.test/", title="x"),
                          dict(id=2, url="https://a.test/", title="go")])
    req = spark.createDataFrame([(1, 1, ["go"], ["go"])],
                                "request_id long, user_id long, tokens array<string>, terms array<string>")
    got = search.match_all_terms(build_postings(b), req, exclude_fields=["url"])
    assert [r["id"] for r in got.collect()] == [2]
