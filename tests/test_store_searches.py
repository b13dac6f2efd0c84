"""Searches after changes, unfinished phrases, page walks, lookups and exports, replayed in Python."""

import os

import pytest

from linkstash.functions.text import py_tokenize
from linkstash.plans import  search_jobs, store_jobs
from linkstash.sources.tables import read_table

FIELDS = ("url", "title", "description", "tags")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, sf001):
    return sf001 if request.param == "sf0.01" else os.path.join(os.path.dirname(sf001), "odd")


def rows_of(spark, base, name):
    return read_table(spark, base, name).collect()


def searches(spark, base, bookmarks):
    """Each search with its tokens and the user's bookmarks with the tokens of every field."""
    by_user = {}
    for b in bookmarks:
        by_user.setdefault(b.user_id, []).append((b, {f: py_tokenize(b[f]) for f in FIELDS}))
    for request in rows_of(spark, base, "list_requests"):
        tokens = py_tokenize(request.search)
        if tokens:
            yield request.request_id, tokens, by_user.get(request.user_id, [])


def full_matches(spark, base, bookmarks, fields=FIELDS):
    return {(rid, b.id): b for rid, tokens, candidates in searches(spark, base, bookmarks)
            for b, found in candidates if set(tokens) <= {t for f in fields for t in found[f]}}


def test_search_outside_the_url(spark, base):
    got = [tuple(r) for r in search_jobs.match_outside_url(spark, base).collect()]
    assert sorted(got) == sorted(full_matches(spark, base, rows_of(spark, base, "bookmarks"), FIELDS[1:]))


def test_phrase_with_an_unfinished_last_word(spark, base):
    expected = set()
    for rid, phrase, candidates in searches(spark, base, rows_of(spark, base, "bookmarks")):
        n = len(phrase)
        for b, found in candidates:
            for field, tokens in found.items():
                expected |= {(rid, b.id, field, i, i + n - 1) for i in range(len(tokens) - n + 1)
                             if tokens[i:i + n - 1] == phrase[:-1] and tokens[i + n - 1].startswith(phrase[-1])}
    got = [tuple(r) for r in search_jobs.match_phrase_prefix(spark, base).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_page_walk_shows_every_match_but_ties(spark, base):
    by_request = {}
    for (rid, _), b in full_matches(spark, base, rows_of(spark, base, "bookmarks")).items():
        by_request.setdefault(rid, []).append(b)
    expected = set()
    for rid, found in by_request.items():
        left, page = sorted(found, key=lambda b: (b.created, b.id), reverse=True), 1
        while left:
            expected |= {(rid, b.id, b.created, page, k) for k, b in enumerate(left[:5], 1)}
            cursor = left[:5][-1].created
            expected |= {(rid, b.id, b.created, None, None) for b in left[5:] if b.created == cursor}
            left, page = [b for b in left if b.created < cursor], page + 1
    got = [tuple(r) for r in search_jobs.search_page_walk(spark, base, 5).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_lookups_and_scans_return_stored_rows(spark, base):
    stored = rows_of(spark, base, "bookmarks")
    by_key = {(b.user_id, b.url): b.id for b in stored}
    keys = {(e.user_id, e.url or "") for e in rows_of(spark, base, "edits")}
    got = store_jobs.lookup_bookmarks(spark, base).collect()
    assert len(got) == len(keys)
    assert {(r.user_id, r.url, r.found, r.bookmark_id) for r in got} == {
        (*key, key in by_key, by_key.get(key)) for key in keys}
    users = {r.user_id for r in rows_of(spark, base, "list_requests")}
    assert sorted(r.id for r in store_jobs.scan_user(spark, base).collect()) == sorted(
        b.id for b in stored if b.user_id in users)
