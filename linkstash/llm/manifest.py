"""Merkle manifests: one digest for a whole dataset, and a proof for each of its rows.

Rows are leaves of a tree. In every group the leaves lie in the order of their ids, and runs of
``branching`` nodes are hashed into one node until a single one, the group's root, remains. The
groups' roots, in the order of the groups, are hashed in the same way into the root of the
dataset. A row's witness lists its siblings on every level, so that anyone who trusts the root
can check the row without the rest of the dataset.

Digests are appended in order, and witnesses grow with the tree: a completed run starts one for
its nodes, and whenever the siblings of a subtree are complete, they extend all witnesses under
it. Groups are cut into aligned blocks that tasks append to trees of their own. The blocks'
roots are appended in the same way, and so on, until each group has one root. No task holds more
than a block, so that a group of any size spreads over the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from linkstash.operators.ranking import rank_by_key
from linkstash.operators.scans import segmented_scan
from linkstash.session import cut_lineage, ship_package

#: Siblings of a node on one level, as hex digests joined before and after it.
STEPS = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column | str) -> Column:
    """The SHA-256 (hex) of values: each ``-`` if null, or else its UTF-8 length, ``:`` and itself."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf digest leads to with the siblings of its witness."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def witness_digest(witness: Column) -> Column:
    """The SHA-256 (hex) of all siblings, from the leaf's own run up to the root."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step.before, step.after)), ""), 256)


class GrowingTree:
    """A tree that digests are appended to; ``witnesses`` has one growing witness for every run of leaves."""

    def __init__(self, branching: int, height: int):
        self.branching = branching
        self.open = [[] for _ in range(height + 1)]
        self.witnesses = []

    def append(self, digest: str) -> None:
        self._add(0, digest, [])

    def _add(self, level: int, digest: str, below: list[list]) -> None:
        self.open[level].append((digest, below))
        if len(self.open[level]) == self.branching and level + 1 < len(self.open):
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        below = [witness for _, witnesses in run for witness in witnesses]
        if level == 0:
            below = [[]]
            self.witnesses += below
        for i, (_, witnesses) in enumerate(run):
            if witnesses:
                step = {"before": "".join(digests[:i]), "after": "".join(digests[i + 1:])}
                for witness in witnesses:
                    witness.append(step)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), below)

    def close(self, whole: bool) -> str:
        """Complete the open runs and return the root: that of the full height, or, if the tree is
        a ``whole`` one, the first node that is alone on its level."""
        for level, run in enumerate(self.open[:-1]):
            if whole and len(run) == 1 and not any(self.open[level + 1:]):
                return run[0][0]
            if self.open[level]:
                self._complete(level)
        return self.open[-1][0][0]


def _append_blocks(batches: Iterator[pa.RecordBatch], branching: int, height: int) -> Iterator[pa.RecordBatch]:
    """Append the sorted nodes of each block to a tree; give every run with its witness so far."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        keys = list(zip(rows["grp"].to_pylist(), rows["block"].to_pylist()))
        end = keys.index(keys[-1]) if keys else 0
        if end:
            yield _runs_of(rows.slice(0, end), keys[:end], branching, height)
        rest = rows.slice(end).combine_chunks().to_batches()[0] if keys else rest
    if rest is not None:
        yield _runs_of(pa.Table.from_batches([rest]), list(zip(rest["grp"].to_pylist(), rest["block"].to_pylist())),
                       branching, height)


def _runs_of(rows: pa.Table, keys: list[tuple], branching: int, height: int) -> pa.RecordBatch:
    digests = rows["digest"].to_pylist()
    out = {name: [] for name in ("grp", "block", "run", "hashed", "top", "steps")}
    offsets, start = [], 0
    while start < len(keys):
        tree, stop = GrowingTree(branching, height), start
        while stop < len(keys) and keys[stop] == keys[start]:
            tree.append(digests[stop])
            stop += 1
        # Blocks are aligned: one that isn't the first has the full height, and one that is
        # either holds its whole group or is full.
        top = tree.close(whole=keys[start][1] == 0)
        witnesses = tree.witnesses or [[]]
        out["grp"] += [keys[start][0]] * len(witnesses)
        out["block"] += [keys[start][1]] * len(witnesses)
        out["run"] += range(len(witnesses))
        out["hashed"] += [bool(tree.witnesses)] * len(witnesses)
        out["top"] += [top] * len(witnesses)
        out["steps"] += witnesses
        offsets += range(start, stop, branching)
        start = stop
    nodes = rows.to_struct_array().combine_chunks().field("node")
    types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string(),
             pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))]
    arrays = [pa.array(values, kind) for values, kind in zip(out.values(), types)]
    return pa.record_batch([*arrays, pa.ListArray.from_arrays(pa.array([*offsets, len(keys)], pa.int32()), nodes)],
                           [*out, "nodes"])


def _grow(nodes: DataFrame, branching: int, height: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Witnesses of ``nodes (grp, pos, digest, row)``, numbered from 0 in every group.

    ``above`` takes the groups' roots as ``(grp, pos, digest)`` and returns ``(grp, pos, witness,
    roots)``: their own siblings and what they lead to. The result has ``grp, pos, digest, row``
    and these two for every node.
    """
    blocks = nodes.select("grp", F.expr(f"pos DIV {branching ** height}").alias("block"), "pos", "digest",
                          F.struct("pos", "digest", "row").alias("node"))
    head = StructType.fromDDL(f"grp string, block long, run long, hashed boolean, top string, steps {STEPS}")
    schema = StructType([*head, StructField("nodes", ArrayType(blocks.schema["node"].dataType))])
    ship_package(nodes.sparkSession)
    runs = cut_lineage(
        blocks.repartition("grp", "block").sortWithinPartitions("grp", "block", "pos").mapInArrow(
            partial(_append_blocks, branching=branching, height=height), schema), "runs")
    tops = runs.filter("run = 0").select("grp", F.col("block").alias("pos"), F.col("top").alias("digest"))
    if tops.filter("pos > 0").isEmpty():
        outer = above(tops)
    else:
        outer = _grow(tops.withColumn("row", F.lit(True)), branching, height, above)
    outer = outer.select("grp", F.col("pos").alias("block"), F.col("witness").alias("outer"), "roots")
    joined = runs.join(outer, ["grp", "block"])
    each = joined.select("grp", "hashed", "steps", "outer", "roots", "nodes", F.posexplode("nodes").alias("i", "node"))
    digests = F.transform("nodes", lambda node: node.digest)
    own = F.struct(F.array_join(F.slice(digests, 1, F.col("i")), "").alias("before"),
                   F.array_join(F.slice(digests, F.col("i") + 2, F.lit(branching)), "").alias("after"))
    own = F.when(F.col("hashed"), F.array(own)).otherwise(F.array().cast(STEPS))
    return each.select("grp", "node.*", F.concat(own, "steps", "outer").alias("witness"), "roots")


def with_witnesses(rows: DataFrame, leaf_col: str = "leaf", group_col: str = "source", id_col: str = "doc_id",
                   branching: int = 16, height: int = 3) -> DataFrame:
    """Add to every row its ``witness``, its group's root ``subroot`` and the dataset's ``root``.

    ``leaf_col`` holds the rows' digests (see ``leaf_digest``). A witness is an array of
    ``(before, after)``, from the leaf's run up to the root. A block has ``branching ** height``
    rows. Other columns stay, except that those of the three names are replaced. Rows of one id
    are leaves of their own, in the order of their digests. Null ids and the null group come
    first. An empty table has no root and gives no rows. Only digests move between tasks, so
    select what you need of long columns first.
    """
    added = ("witness", "subroot", "root")
    kept = [rows[c] for c in rows.columns if c not in added]
    group = F.coalesce(F.concat(F.lit("="), rows[group_col].cast("string")), F.lit(""))
    leaves = rows.select(group.alias("grp"), rows[id_col].alias("id"), rows[leaf_col].alias("digest"),
                         F.struct(*kept).alias("row"))
    numbered = segmented_scan(leaves, ["grp"], ["id", "digest"], F.lit(1), "number")

    def root_of(tops: DataFrame) -> DataFrame:
        return tops.select("grp", "pos", F.array().cast(STEPS).alias("witness"), F.array("digest").alias("roots"))

    def groups_above(tops: DataFrame) -> DataFrame:
        ranked = rank_by_key(tops, "grp").select(F.lit("").alias("grp"), (F.col("rank") - 1).alias("pos"), "digest",
                                                 F.col("grp").alias("row"))
        return _grow(ranked, branching, height, root_of).select(
            F.col("row").alias("grp"), F.lit(0).cast("long").alias("pos"), "witness",
            F.concat(F.array("digest"), "roots").alias("roots"))

    nodes = numbered.select("grp", (F.col("number") - 1).alias("pos"), "digest", "row")
    found = _grow(nodes, branching, height, groups_above)
    return found.select("row.*", "witness", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"))
