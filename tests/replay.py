"""Brute-force, one-edit-at-a-time replays used as test oracles for the edit-log jobs."""

from __future__ import annotations

import pandas as pd


def _clean(edits: pd.DataFrame) -> pd.DataFrame:
    e = edits.drop_duplicates(subset=["seq"]).sort_values("seq")
    return e


def _flag(v) -> bool:
    return v == "on"


def _text(v) -> str:
    return "" if v is None or (isinstance(v, float) and pd.isna(v)) else v


def replay(bookmarks: pd.DataFrame, edits: pd.DataFrame, base_id: int, isolated: bool = False):
    """Apply edits one by one. Returns (rows by key, effective delete seqs, removed stored ids,
    rejected list)."""
    rows = {}
    for r in bookmarks.to_dict("records"):
        key = (r["user_id"], r["url"]) if isolated else r["url"]
        rows[key] = dict(r)
    stored_ids = {r["id"] for r in rows.values()}
    removed, rejected = set(), []
    for e in _clean(edits).to_dict("records"):
        url = e["url"]
        if url is None or (isinstance(url, float) and pd.isna(url)) or url == "":
            rejected.append((e["seq"], "empty_url"))
            continue
        key = (e["user_id"], url) if isolated else url
        if e["op"] == "upsert":
            fields = dict(title=_text(e["title"]), description=_text(e["description"]),
                          tags=_text(e["tags"]), private=_flag(e["private"]),
                          readlater=_flag(e["readlater"]), updated=e["edited_at"])
            if key in rows:
                rows[key].update(fields)
            else:
                rows[key] = dict(id=base_id + e["seq"], user_id=e["user_id"], url=url,
                                 created=e["edited_at"], **fields)
        elif e["op"] == "delete":
            row = rows.get(key)
            if row is not None and row["user_id"] == e["user_id"]:
                if row["id"] in stored_ids:
                    removed.add(row["id"])
                del rows[key]
            else:
                rejected.append((e["seq"], "no_match"))
    return rows, removed, rejected


def overwrites(bookmarks: pd.DataFrame, edits: pd.DataFrame) -> list[tuple]:
    """Upserts on another user's row: (seq, url, user, owner, time, the five old values)."""
    rows = {r["url"]: [r["user_id"], _text(r["title"]), _text(r["description"]), _text(r["tags"]),
                       r["private"], r["readlater"]] for r in bookmarks.to_dict("records")}
    lost = []
    for e in _clean(edits).to_dict("records"):
        url, user = _text(e["url"]), e["user_id"]
        if url == "":
            continue
        if e["op"] == "delete":
            if url in rows and rows[url][0] == user:
                del rows[url]
            continue
        owner, *old = rows.get(url, [user])
        if owner != user:
            lost.append((e["seq"], url, user, owner, e["edited_at"], *old))
        rows[url] = [owner, _text(e["title"]), _text(e["description"]), _text(e["tags"]),
                     _flag(e["private"]), _flag(e["readlater"])]
    return lost
