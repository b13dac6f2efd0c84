import random
from hashlib import sha256

from pyspark.sql import functions as F

from linkstash.llm.manifest import folded_root, leaf_digest, with_witnesses, witness_digest


def hashed(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves, branching):
    """The root and every leaf's siblings, level by level, as (before, after)."""
    level = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    witnesses = [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[i:i + branching] for i in range(0, len(level), branching)]
        for run in runs:
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    witnesses[leaf].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])))
        level = [(hashed("".join(d for d, _ in run)), [b for _, below in run for b in below]) for run in runs]
    return level[0][0], witnesses


def plain_manifest(rows, branching):
    """(id, leaf) -> (subroot, root, witness) for rows of (id, source, leaf)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    trees = [plain_tree([leaf for _, _, leaf in group], branching) for group in groups.values()]
    root, above = plain_tree([subroot for subroot, _ in trees], branching)
    return sorted((str(i), leaf, subroot, root, below + outer)
                  for group, (subroot, witnesses), outer in zip(groups.values(), trees, above)
                  for (i, _, leaf), below in zip(group, witnesses))


def test_witnesses_equal_those_of_a_plain_tree(spark):
    draw = random.Random(5)
    sizes = {"a": 1, "b": 3, "c": 9, "hot": 200, None: 10, "": 27, "é": 28}
    rows = [(i, source) for source, n in sizes.items() for i in draw.sample(range(10_000), n)]
    rows += [(None, "b"), (7, "b"), (7, "b")]
    docs = spark.createDataFrame([(i, s, "kept") for i, s in rows], "doc_id long, source string, root string")
    leaves = docs.withColumn("leaf", leaf_digest("doc_id", "source"))
    expected = plain_manifest([(r.doc_id, r.source, r.leaf) for r in leaves.collect()], 3)
    for height in (1, 2, 5):
        found = with_witnesses(leaves, branching=3, height=height)
        assert found.columns == ["doc_id", "source", "leaf", "witness", "subroot", "root"]
        got = found.select("*", folded_root(F.col("leaf"), F.col("witness")).alias("folded"),
                           witness_digest(F.col("witness")).alias("proof")).collect()
        assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.witness]) for r in got) == expected
        assert all(r.folded == r.root for r in got)
        assert all(r.proof == hashed("".join(b + a for b, a in r.witness)) for r in got)


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "'s' AS source", "concat('text ', id) AS text")
    leaves = docs.select("doc_id", "source", leaf_digest("text").alias("leaf"),
                         leaf_digest(F.concat("text", F.lit("."))).alias("changed"))
    found = with_witnesses(leaves).select(*(folded_root(F.col(c), F.col("witness")) == F.col("root")
                                            for c in ("leaf", "changed")))
    assert {tuple(r) for r in found.collect()} == {(True, False)}


def test_leaf_digests_tell_null_from_empty_and_keep_values_apart(spark):
    row = spark.sql("SELECT CAST(NULL AS STRING) a, '' b, 'é' c, 12L d").select(
        leaf_digest("a", "b", "c", "d"), leaf_digest("b", "a", "c", "d")).first()
    assert list(row) == [hashed("-0:2:é2:12"), hashed("0:-2:é2:12")]


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, "x")], "doc_id long, source string, leaf string")
    row = with_witnesses(one).first()
    assert (row.subroot, row.root, row.witness) == ("x", "x", [])
    assert with_witnesses(one.limit(0)).count() == 0
