"""Search forms and highlighting against plain-Python evaluation over the whole tables."""

import os
import time

import pytest

from helpers import bookmarks, table
from highlight_oracle import highlight_phrase, highlight_terms
from linkstash.functions.text import py_tokenize
from linkstash.operators import search
from linkstash.plans import search_jobs
from linkstash.sources.tables import read_table


def _requests(spark, base):
    return read_table(spark, base, "list_requests").toPandas()


def _bookmarks(spark, base):
    return read_table(spark, base, "bookmarks").toPandas()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, sf001):
    return sf001 if request.param == "sf0.01" else os.path.join(os.path.dirname(sf001), "odd")


def test_search_terms_match_python_tokenizer(spark, base):
    got = {r["request_id"]: (r["tokens"], r["terms"])
           for r in search_jobs.search_terms(spark, base).collect()}
    for r in _requests(spark, base).itertuples():
        if r.search is None:
            assert r.request_id not in got
            continue
        toks = py_tokenize(r.search)
        assert got[r.request_id] == (toks, list(dict.fromkeys(toks)))


def _matches(b, req):
    """request_id -> list of bookmark rows holding every term (plain Python)."""
    out = {}
    by_user = {}
    for row in b.itertuples():
        toks = set()
        for f in ("url", "title", "description", "tags"):
            toks.update(py_tokenize(getattr(row, f)))
        by_user.setdefault(row.user_id, []).append((row, toks))
    for r in req.itertuples():
        terms = list(dict.fromkeys(py_tokenize(r.search or "")))
        if terms:
            out[r.request_id] = (terms, [row for row, toks in by_user.get(r.user_id, [])
                                         if all(t in toks for t in terms)])
    return out


def test_highlight_all_matches_equals_python(spark, base):
    b, req = _bookmarks(spark, base), _requests(spark, base)
    expected = set()
    for rid, (terms, rows) in _matches(b, req).items():
        for row in rows:
            expected.add((rid, row.id, row.url, highlight_terms(row.title, terms),
                          highlight_terms(row.description, terms), highlight_terms(row.tags, terms)))
    got = {tuple(r) for r in search_jobs.highlight_all_matches(spark, base).collect()}
    assert got == expected


def test_highlight_phrase_matches_equals_python(spark, base):
    b, req = _bookmarks(spark, base), _requests(spark, base)
    by_user = {}
    for row in b.itertuples():
        fields = [py_tokenize(getattr(row, f)) for f in ("url", "title", "description", "tags")]
        by_user.setdefault(row.user_id, []).append((row, fields))
    expected = set()
    for r in req.itertuples():
        phrase = py_tokenize(r.search or "")
        if not phrase:
            continue
        n = len(phrase)
        for row, fields in by_user.get(r.user_id, []):
            if any(toks[i:i + n] == phrase for toks in fields for i in range(len(toks))):
                expected.add((r.request_id, row.id, highlight_phrase(row.title, phrase),
                              highlight_phrase(row.description, phrase),
                              highlight_phrase(row.tags, phrase)))
    got = {tuple(r) for r in search_jobs.highlight_phrase_matches(spark, base).collect()}
    assert got == expected


def test_terms_may_stand_in_different_fields(spark, tmp_path):
    b = bookmarks(spark, [
        dict(id=4, url="https://tides.test/harbour", title="Moon and sea", tags="Tides"),
        dict(id=5, url="https://maps.test/", title="Harbour map", description="depth at low tide"),
        dict(id=6, url="https://maps.test/old", title="Harbours", user_id=2, tags="tides harbour")])
    req = table(spark, "list_requests", [dict(request_id=1, user_id=1, search="tides HARBOUR"),
                                         dict(request_id=2, user_id=1, search="harbour")])
    store = str(tmp_path)
    b.write.parquet(f"{store}/bookmarks.parquet")
    req.write.parquet(f"{store}/list_requests.parquet")
    rows = search_jobs.search_pages(spark, store).collect()
    assert sorted((r["request_id"], r["id"]) for r in rows) == [(1, 4), (2, 4), (2, 5)]
    assert {r["tags_html"] for r in rows if r["request_id"] == 1} == {"<mark>Tides</mark>"}


def test_phrase_never_spans_fields(spark, tmp_path):
    b = bookmarks(spark, [dict(title="alpha", description="beta gamma")])
    req = table(spark, "list_requests", [dict(request_id=1, user_id=1, search="alpha beta"),
                                         dict(request_id=2, user_id=1, search="beta gamma")])
    store = str(tmp_path)
    b.write.parquet(f"{store}/bookmarks.parquet")
    req.write.parquet(f"{store}/list_requests.parquet")
    rows = search_jobs.match_phrase_search(spark, store).collect()
    assert [(r["request_id"], r["field"], r["start"], r["end"]) for r in rows] == [
        (2, "description", 0, 1)]


def test_stored_postings_give_the_same_results(spark, sf001, tmp_path):
    from linkstash.operators.postings import build_postings, write_postings

    store = str(tmp_path / "store")
    for name in ("bookmarks", "list_requests"):
        read_table(spark, sf001, name).write.parquet(f"{store}/{name}.parquet")
    before = {tuple(r) for r in search_jobs.search_match_counts(spark, store).collect()}
    write_postings(build_postings(read_table(spark, store, "bookmarks")),
                   f"{store}/postings.parquet")
    after = {tuple(r) for r in search_jobs.search_match_counts(spark, store).collect()}
    assert before == after and before


def test_removing_marks_restores_the_text(spark, base):
    import html
    import re

    b = {row.id: row for row in _bookmarks(spark, base).itertuples()}
    for r in search_jobs.highlight_all_matches(spark, base).collect():
        for field in ("title", "description", "tags"):
            original = getattr(b[r["id"]], field) or ""
            if "{{mark}}" not in original and "{{endmark}}" not in original:
                assert html.unescape(re.sub(r"</?mark>", "", r[f"{field}_html"])) == original


def test_equal_searches_of_a_user_are_done_once(spark):
    from linkstash.operators import search
    from linkstash.operators.postings import token_lists

    index = token_lists(bookmarks(spark, [dict(title="An owl & a <b>"), dict(title="Owl", user_id=2)]))
    asked = search.request_terms(table(spark, "list_requests", [
        dict(request_id=i, user_id=1, search=text) for i, text in enumerate(("owl a", "A Owl", "owl owl a"))]))
    found = search._holding_all(search._bookmark_terms(index), asked)
    assert [sorted(r.request_ids) for r in found.collect()] == [[0, 1, 2]]
    marked = search.highlight_all(index, asked).select("request_id", "id", "title_html").collect()
    html = "An <mark>owl</mark> &amp; <mark>a</mark> &lt;b&gt;"
    assert sorted(map(tuple, marked)) == [(i, 1, html) for i in range(3)]


def test_very_many_searches_shuffle_no_words(spark, tmp_path, monkeypatch):
    store, words = str(tmp_path), ["reef", "dune", "fjord"]
    bookmarks(spark, [dict(id=10 * u + k, url=f"https://{u}.test/{k}", user_id=u, title=f"{words[k]} {words[k - 1]}")
                      for u in range(1, 9) for k in range(3)]).write.parquet(f"{store}/bookmarks.parquet")
    table(spark, "list_requests", [dict(request_id=10 * u + k, user_id=u, search=f"{words[k]} heath")
                                   for u in range(1, 9) for k in range(3)]).write.parquet(f"{store}/list_requests.parquet")
    monkeypatch.setattr(search, "SENT_SEARCHES", 10)
    found = search_jobs.match_any_terms(spark, store)
    assert sorted(map(tuple, found.collect())) == [
        (10 * u + k, 10 * u + i) for u in range(1, 9) for k in range(3) for i in range(3) if k in (i, (i - 1) % 3)]
    assert "SortMergeJoin" not in found._jdf.queryExecution().toString()


def test_phrases_in_long_texts_are_marked_in_linear_time(spark):
    from linkstash.operators.postings import token_lists

    words = " ".join(f"w{i}" for i in range(6000))
    index = token_lists(bookmarks(spark, [dict(title="Red & red fox", description=f"{words} red fox")]))
    asked = search.request_terms(table(spark, "list_requests", [dict(request_id=1, user_id=1, search="red fox")]))
    began = time.monotonic()
    found = search.highlight_phrases(index, asked).collect()
    assert time.monotonic() - began < 30
    assert [(r.title_html, r.description_html) for r in found] == [
        ("Red &amp; <mark>red fox</mark>", f"{words} <mark>red fox</mark>")]


def test_equal_searches_are_walked_once(spark, tmp_path, monkeypatch):
    store, walked, walk = str(tmp_path), [], search_jobs.paging.cursor_walk
    bookmarks(spark, [dict(id=k, url=f"https://owls.test/{k}", title="Barn owl", created=k) for k in (1, 2, 3)]).write.parquet(f"{store}/bookmarks.parquet")
    table(spark, "list_requests", [dict(request_id=k, user_id=1, search=text) for k, text in enumerate(
        ("barn owl", "Owl barn", "owl"))]).write.parquet(f"{store}/list_requests.parquet")
    monkeypatch.setattr(search_jobs.paging, "cursor_walk", lambda rows, n: walked.append(rows.count()) or walk(rows, n))
    found = search_jobs.search_page_walk(spark, store, 2).collect()
    assert walked == [6]
    assert sorted(map(tuple, found)) == [(r, k, k, *place) for r in range(3) for k, place in ((1, (2, 1)), (2, (1, 2)), (3, (1, 1)))]
