"""Plain-Python archive passes, used as the test oracle for the archive jobs."""

from __future__ import annotations

import copy


def simulate(b, r, pages, passes, limit, cutoff_of, enqueue_each=True):
    """The archive rows by id after passes at the given times; content is only told from none."""
    rows = {x["id"]: copy.copy(x) for x in r}
    books = {x["id"]: x for x in b}
    answers = {}
    for p in pages:
        answers.setdefault((p["url"], p["attempt"]), p)
    for k, as_of in enumerate(passes):
        cutoff = cutoff_of(as_of)
        if enqueue_each or k == 0:
            have = {x["bookmark_id"] for x in rows.values()}
            nid = max(rows) if rows else 0
            for bid in sorted(x["id"] for x in b if x["readlater"] and x["created"] > cutoff
                              and x["id"] not in have):
                nid += 1
                rows[nid] = dict(id=nid, user_id=books[bid]["user_id"], bookmark_id=bid,
                                 retrieval_attempt_count=0, retrieval_status=0,
                                 retrieval_time=None, content_type=None, content=None)
        aged = {x["id"] for x in b if x["readlater"] and x["created"] < cutoff}
        rows = {i: x for i, x in rows.items() if x["bookmark_id"] not in aged}
        open_ids = sorted(i for i, x in rows.items() if x["content"] is None
                          and x["retrieval_attempt_count"] < 3 and x["bookmark_id"] in books)
        for i in open_ids[:limit] if limit else open_ids:
            x = rows[i]
            url = books[x["bookmark_id"]]["url"]
            scheme = url.split(":", 1)[0].lower() if ":" in url else ""
            a = answers.get((url, x["retrieval_attempt_count"] + 1))
            x["retrieval_attempt_count"] += 1
            if scheme in ("http", "https") and a is not None and a["error"] is None:
                x.update(retrieval_status=0, retrieval_time=as_of,
                         content_type=a["content_type"] or "", content="set")
            else:
                x["retrieval_status"] = 1
    return rows
