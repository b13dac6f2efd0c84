"""Archive states, candidates, pruning, the queue, fetching, recording and whole passes."""
from helpers import T0, as_dicts, bookmarks, table
from linkstash.operators import archive
from linkstash.sources.tables import read_table

CUTOFF = 1719792000


def rl(**kw):
    row = dict(id=1, user_id=1, bookmark_id=1, retrieval_attempt_count=0, retrieval_status=0)
    row.update(kw)
    return row


def test_states_and_feed_visibility(spark):
    rows = table(spark, "read_later", [
        rl(id=1), rl(id=2, retrieval_attempt_count=1, retrieval_status=1),
        rl(id=3, retrieval_attempt_count=3, retrieval_status=1),
        rl(id=4, retrieval_attempt_count=1, content="", retrieval_time=T0)])
    got = {r["id"]: (r["state"], r["queued"], r["in_feed"])
           for r in as_dicts(archive.archive_states(rows))}
    assert got == {1: ("pending", True, True), 2: ("retrying", True, False),
                   3: ("exhausted", False, False), 4: ("done", False, True)}


def test_cutoff_edges(spark):
    b = bookmarks(spark, [dict(id=1, readlater=True, created=CUTOFF - 1),
                          dict(id=2, readlater=True, created=CUTOFF),
                          dict(id=3, readlater=True, created=CUTOFF + 1),
                          dict(id=4, readlater=False, created=CUTOFF - 1)])
    existing = table(spark, "read_later", [rl(id=10, bookmark_id=1), rl(id=11, bookmark_id=2),
                                           rl(id=12, bookmark_id=4)])
    cands = [r["bookmark_id"] for r in as_dicts(archive.find_candidates(b, existing, CUTOFF))]
    assert cands == [3]
    survivors, removed = archive.prune(existing, b, CUTOFF)
    assert [r["id"] for r in as_dicts(removed)] == [10]
    assert sorted(r["id"] for r in as_dicts(survivors)) == [11, 12]
    _, new = archive.enqueue(existing, archive.find_candidates(b, existing, CUTOFF))
    assert [(r["id"], r["bookmark_id"], r["retrieval_attempt_count"]) for r in as_dicts(new)] == [
        (13, 3, 0)]


def test_queue_takes_the_twenty_lowest_ids_over_all_users(spark):
    b = bookmarks(spark, [dict(id=i, user_id=i % 3, private=i == 5) for i in range(1, 26)])
    rows = table(spark, "read_later", [rl(id=100 - i, user_id=i % 3, bookmark_id=i)
                                       for i in range(1, 26)])
    q = as_dicts(archive.download_queue(rows, b), "rank")
    assert [r["id"] for r in q] == list(range(75, 95))
    assert [r["rank"] for r in q] == list(range(1, 21))


def test_fetch_rules(spark):
    queue = spark.createDataFrame(
        [(1, "https://a.test/", 0), (2, "FTP://a.test/", 0), (3, "HTTP://b.test/", 1),
         (4, "https://c.test/", 2), (5, "https://d.test/", 0)],
        "id long, url string, retrieval_attempt_count int")
    pages = table(spark, "web_pages", [
        dict(url="https://a.test/", attempt=1, http_status=404, content_type="text/html",
             body=b"<p>x</p>"),
        dict(url="FTP://a.test/", attempt=1, http_status=200, body=b"x"),
        dict(url="HTTP://b.test/", attempt=2, http_status=200, body=b"a" * 10),
        dict(url="https://c.test/", attempt=3, error="connection reset")])
    got = {r["id"]: r for r in as_dicts(archive.fetch_from_answers(queue, pages, max_bytes=4))}
    assert got[1]["ok"] and got[1]["http_status"] == 404 and got[1]["body"] == bytearray(b"<p>x")
    assert got[1]["body_bytes"] == 8
    assert not got[2]["ok"] and got[2]["error"]
    assert got[3]["ok"] and got[3]["attempt"] == 2
    assert not got[4]["ok"] and got[4]["error"] == "connection reset"
    assert not got[5]["ok"] and got[5]["error"] == "no response"


def test_record_results(spark):
    rows = table(spark, "read_later", [rl(id=1), rl(id=2, retrieval_attempt_count=1,
                                                    retrieval_status=1), rl(id=3)])
    outcomes = spark.createDataFrame(
        [(1, True, "", "T", "", ""), (2, False, None, None, None, None)],
        "id long, success boolean, content_type string, title string, byline string, content string")
    got = {r["id"]: r for r in as_dicts(archive.record_results(rows, outcomes, T0))}
    assert (got[1]["retrieval_attempt_count"], got[1]["retrieval_status"], got[1]["content"],
            got[1]["retrieval_time"]) == (1, 0, "", T0)
    assert (got[2]["retrieval_attempt_count"], got[2]["retrieval_status"], got[2]["content"]) == (
        2, 1, None)
    assert got[3] == {**rl(id=3), "retrieval_time": None, "title": None, "byline": None,
                      "content": None, "content_type": None}


def _compare(got_df, expected):
    got = {r["id"]: r for r in as_dicts(got_df)}
    assert set(got) == set(expected)
    for i, x in expected.items():
        g = got[i]
        assert (g["retrieval_attempt_count"], g["retrieval_status"], g["retrieval_time"]) == (
            x["retrieval_attempt_count"], x["retrieval_status"], x["retrieval_time"])
        assert (g["content"] is None) == (x["content"] is None)
        if x["content"] is not None:
            assert g["content_type"] == x["content_type"]


def _tables(spark, base):
    return ([r.asDict() for r in read_table(spark, base, t).collect()]
            for t in ("bookmarks", "read_later", "web_pages"))
