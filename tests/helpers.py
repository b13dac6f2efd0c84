"""Small helpers for building test tables and reading results."""

from __future__ import annotations

from linkstash import schemas

T0 = 1735689600  # 2025-01-01 00:00:00 UTC, the fixed "now" of the tests


def bookmarks(spark, rows):
    """rows: dicts with any bookmark columns; missing ones take simple defaults."""
    full = []
    for i, r in enumerate(rows, 1):
        base = dict(id=i, user_id=1, url=f"https://example.com/{i}", title=None,
                    description=None, tags=None, private=False, readlater=False,
                    created=T0, updated=T0)
        base.update(r)
        full.append(tuple(base[c] for c in schemas.BOOKMARK_COLUMNS))
    return spark.createDataFrame(full, schemas.BOOKMARKS)


def table(spark, name, rows):
    schema = schemas.TABLES[name]
    cols = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def as_dicts(df, key=None):
    out = [r.asDict() for r in df.collect()]
    return sorted(out, key=(lambda d: d[key])) if key else out
