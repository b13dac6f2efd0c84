import random

import pytest
from pyspark.sql import functions as F

from linkstash.llm.sharding import shard_by_size

SCHEMA = "doc_id long, source string, n_chars long, size long, shard string"


def rows_of(n, seed=3):
    draw = random.Random(seed)
    return [(i, draw.choice(["hot", "hot", "hot", "b", "c", None]), draw.randrange(2000), draw.randrange(1, 400), "old")
            for i in range(n)]


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_shards_are_near_equal_and_slots_have_no_gaps(spark, shards):
    rows = rows_of(3000)
    total = sum(r[3] for r in rows)
    found = shard_by_size(spark.createDataFrame(rows, SCHEMA), -(-total // shards), ["source", "n_chars"])
    assert found.columns == ["doc_id", "source", "n_chars", "size", "shard", "slot"]
    got = found.collect()
    assert sorted(r.doc_id for r in got) == list(range(3000))
    for shard in range(shards):
        inside = sorted((r for r in got if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in inside] == list(range(len(inside)))
        assert [r.doc_id for r in inside] == sorted(r.doc_id for r in inside)
        assert abs(sum(r.size for r in inside) - total / shards) < 3 * 400


def plain_cuts(rows, shards, first=0):
    """{doc_id: shard} by sorting whole lists of (doc_id, a, b, size); a and b range over 0 to 1."""
    if shards == 1 or not rows:
        return {r[0]: first for r in rows}
    widths = [max(r[d] for r in rows) - min(r[d] for r in rows) for d in (1, 2)]
    along = 1 if widths[0] >= widths[1] else 2
    total, reached, parts = sum(r[3] for r in rows), 0, ([], [])
    for row in sorted(rows, key=lambda r: (r[along], r[0])):
        reached += row[3]
        parts[(reached - row[3] / 2) * shards > total * (shards // 2)].append(row)
    return plain_cuts(parts[0], shards // 2, first) | plain_cuts(parts[1], shards - shards // 2, first + shards // 2)


def test_cuts_equal_those_of_sorted_lists(spark):
    draw = random.Random(8)
    rows = [(i, draw.random() ** 3, draw.choice([0.0, 0.5, 1.0]), draw.randrange(1, 50)) for i in range(498)]
    rows += [(498, 0.0, 0.0, 1), (499, 1.0, 1.0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, a double, b double, size long")
    found = shard_by_size(docs, -(-sum(r[3] for r in rows) // 7), ["a", "b"])
    assert {r.doc_id: r.shard for r in found.collect()} == plain_cuts(rows, 7)


def test_odd_rows(spark):
    rows = [(None, None, None, None, None)] * 3 + [(7, "a", 1, 10**9, "x")] + [(7, "a", 1, 5, "x")] * 4
    docs = spark.createDataFrame(rows, SCHEMA)
    found = shard_by_size(docs, 10**8, ["source", "n_chars", "size"]).collect()
    assert sorted(str(tuple(r)[:4]) for r in found) == sorted(str(r[:4]) for r in rows)
    assert len({(r.shard, r.slot) for r in found}) == len(rows)
    assert shard_by_size(docs.limit(0), 100, ["source"]).count() == 0
    assert shard_by_size(docs, 10**8, []).count() == len(rows)
    nan = docs.select("doc_id", "size", F.lit(float("nan")).alias("x"))
    assert shard_by_size(nan, 10**8, ["x"]).count() == len(rows)
