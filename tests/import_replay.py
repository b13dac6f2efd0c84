"""A plain-Python reading of export files, used as the test oracle for the import jobs."""

from __future__ import annotations

import calendar
import json
import re

RFC3339 = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|([+-])(\d{2}):(\d{2}))\Z",
                     re.ASCII)
ZERO_TIME = -62135596800


def rfc3339(text):
    m = RFC3339.match(text) if isinstance(text, str) else None
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    if not (1 <= mo <= 12 and 1 <= d <= calendar.monthrange(y, mo)[1] if y > 0 else False):
        return None
    if h > 23 or mi > 59 or s > 59:
        return None
    off = 0
    if m.group(8) != "Z":
        oh, om = int(m.group(10)), int(m.group(11))
        if oh > 23 or om > 59:
            return None
        off = (oh * 3600 + om * 60) * (-1 if m.group(9) == "-" else 1)
    return calendar.timegm((y, mo, d, h, mi, s)) - off


def _pairs(pairs):
    return pairs


def read_file(body):
    """(elements as lists of (key, value) pairs, reason)."""
    try:
        doc = json.loads(body, object_pairs_hook=_pairs)
    except ValueError:
        return None, "malformed"
    if not isinstance(doc, list) or not all(isinstance(o, list) for o in doc):
        return None, "malformed"
    for obj in doc:
        times = [v for k, v in obj if k.lower() == "time"]
        if any(t is not None and (not isinstance(t, str) or rfc3339(t) is None) for t in times):
            return None, "bad_time"
    return doc, None


def _get(obj, name):
    vals = [v for k, v in obj if k.lower() == name]
    if not vals or vals[-1] is None:
        return None
    v = vals[-1]
    return v if isinstance(v, str) else json.dumps(v)


def elements(files):
    """files: iterable of (file_id, username, body). Yields mapped element dicts."""
    for file_id, username, body in sorted(files):
        doc, reason = read_file(body)
        if reason:
            continue
        for pos, obj in enumerate(doc):
            t = _get(obj, "time")
            created = rfc3339(t) if t is not None else ZERO_TIME
            yield dict(file_id=file_id, position=pos, username=username,
                       url=_get(obj, "href") or "", title=_get(obj, "description") or "",
                       description=re.sub(r"<[^>]*>", "", _get(obj, "extended") or "", flags=re.S),
                       tags=_get(obj, "tags") or "", private=_get(obj, "shared") == "no",
                       readlater=False, created=created, updated=created)


def failures(files):
    out = []
    for file_id, username, body in files:
        _, reason = read_file(body)
        if reason:
            out.append((file_id, username, reason))
    return sorted(out)


def import_all(files, stored_urls):
    loaded, rejects, seen = [], [], set()
    for el in elements(files):
        if el["url"] in stored_urls:
            rejects.append((el["file_id"], el["position"], el["url"], "stored"))
        elif el["url"] in seen:
            rejects.append((el["file_id"], el["position"], el["url"], "repeated"))
        else:
            seen.add(el["url"])
            loaded.append(el)
    return loaded, sorted(rejects)
