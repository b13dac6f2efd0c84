"""Near duplicates by SimHash: texts whose fingerprints differ in a few bits.

A text's fingerprint has a bit set if more than half of its shingles' 64-bit hashes have it
set. Fingerprints within the bit distance are found by walking binary tries against
themselves: pairs of nodes descend together, each pair carries the bits that already differ,
and a pair is dropped as soon as those exceed the distance.

To spread the walk over a cluster, the 64 bits are cut into ``distance + 1`` or more blocks.
Two fingerprints within the distance agree on all but ``distance`` of the blocks, so each
choice of blocks deals the fingerprints into small tries and together the choices find every
link. Copies share a fingerprint and enter the tries once. Each trie gives back only enough
links to connect what it connects, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstash.llm.components import connected_components
from linkstash.llm.texts import shingle_hashes, utf8
from linkstash.session import cut_lineage, ship_package

#: Fingerprints that a trie of evenly spread fingerprints should hold at most.
TRIE_SIZE = 2048
#: Fingerprints and pairs of nodes that one task works on at a time.
ROWS_AT_ONCE = 1 << 17
PAIRS_AT_ONCE = 1 << 20
#: Flipping the sign bit turns the order of signed longs into that of unsigned ones.
SIGN = np.uint64(1 << 63)


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 for a text without words. Repeated shingles
    count each time."""
    votes, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, shingle_words):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a long; null texts count as empty."""

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array([text_fingerprint(t, shingle_words) for t in utf8(column)], pa.int64())

    return F.arrow_udf(fingerprints, "long")(text)


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the same label, in place; a label is the first row of its group."""
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels[:] = further


def link_tries(prints: np.ndarray, tries: np.ndarray, distance: int) -> np.ndarray:
    """Label rows so that fingerprints of one trie within ``distance`` bits share a label.

    ``prints`` are distinct unsigned fingerprints, ascending within each trie; ``tries`` holds
    the first row of each trie. A node is a range of rows that agree on the upper bits. The
    walk goes over the tries with smaller distances first: nodes whose rows are all in one
    group by then need no further visit, which keeps dense groups from costing all pairs.
    """
    n = len(prints)
    labels = np.arange(n)
    roots = np.stack([tries, np.append(tries[1:], n)] * 2)
    for errors in sorted({min(1, distance), min(2, distance), distance}):
        waiting = [(63, roots, np.zeros(len(tries), np.int8))]
        while waiting:
            bit, nodes, differ = waiting.pop()
            if nodes.shape[1] > PAIRS_AT_ONCE:
                half = nodes.shape[1] // 2
                waiting += [(bit, nodes[:, :half], differ[:half]), (bit, nodes[:, half:], differ[half:])]
                continue
            single = (nodes[1] - nodes[0] == 1) & (nodes[3] - nodes[2] == 1)
            if single.any():
                a, b = nodes[0, single], nodes[2, single]
                near = np.bitwise_count(prints[a] ^ prints[b]) <= errors
                _join_labels(labels, a[near], b[near])
                nodes, differ = nodes[:, ~single], differ[~single]
            breaks = np.append(np.flatnonzero(np.diff(labels)) + 1, n)
            group_end = np.repeat(breaks, np.diff(breaks, prepend=0))
            whole = group_end[nodes[::2]] >= nodes[1::2]
            open_ = ~(whole.all(axis=0) & (labels[nodes[0]] == labels[nodes[2]]))
            nodes, differ = nodes[:, open_], differ[open_]
            if not nodes.shape[1]:
                continue
            ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
            a0, a1, b0, b1 = nodes
            a_mid, b_mid = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
            apart = differ < errors
            crossed = apart & (a0 != b0)  # a node against itself needs its two halves once
            children = np.concatenate([
                [a0, a_mid, b0, b_mid], [a_mid, a1, b_mid, b1],
                np.stack([a0, a_mid, b_mid, b1])[:, apart], np.stack([a_mid, a1, b0, b_mid])[:, crossed]], axis=1)
            differ = np.concatenate([differ, differ, differ[apart] + 1, differ[crossed] + 1])
            filled = (children[0] < children[1]) & (children[2] < children[3])
            waiting.append((bit - 1, children[:, filled], differ[filled]))
    return labels


def _trie_links(distance: int):
    """A map over batches of ``(choice, trie, fingerprint)`` in that order to links."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for choice, trie, prints in _whole_tries(batches):
            first = np.flatnonzero(np.append(True, (np.diff(choice) != 0) | (np.diff(trie) != 0)))
            labels = link_tries(prints, first, distance)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.record_batch([pa.array((prints[rows] ^ SIGN).view(np.int64))
                                   for rows in (labels[linked], linked)], ["a", "b"])

    return links


def _whole_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Join batches into larger ones that end where a trie ends."""
    held: list[list[np.ndarray]] = []
    size = 0
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        held.append([columns[0], columns[1], columns[2].view(np.uint64) ^ SIGN])
        size += len(columns[0])
        if size < ROWS_AT_ONCE:
            continue
        rows = [np.concatenate(c) for c in zip(*held)]
        same = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
        end = len(same) - int(same.sum())
        if end:
            yield [c[:end] for c in rows]
        held = [[c[end:] for c in rows]]
        size = len(rows[0]) - end
    if size:
        yield [np.concatenate(c) for c in zip(*held)]


def _block_choices(distance: int, rows: int) -> list[int]:
    """Bit masks, one for each choice of blocks that two near fingerprints may agree on."""
    for blocks in range(distance + 1, 65):
        cuts = [64 * i // blocks for i in range(blocks + 1)]
        masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
        agreeing = blocks - distance
        if rows >> (64 // blocks * agreeing) <= TRIE_SIZE or agreeing == 3:
            return [sum(chosen) for chosen in combinations(masks, agreeing)]
    return [0]


def fingerprint_groups(prints: DataFrame, distance: int) -> DataFrame:
    """``(fingerprint, root)``: each distinct fingerprint with the one that names its group.

    ``prints`` has a long column ``fingerprint``. Fingerprints are in one group if steps of at
    most ``distance`` differing bits lead from one to the other.
    """
    ship_package(prints.sparkSession)
    distinct = cut_lineage(prints.select("fingerprint").distinct(), "fingerprints")
    masks = _block_choices(distance, distinct.count())
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = distinct.select(F.posexplode(F.array(*map(F.lit, signed))).alias("choice", "mask"), "fingerprint")
    tries = dealt.select("choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("trie"), "fingerprint")
    links = (tries.repartition("choice", "trie").sortWithinPartitions("choice", "trie", "fingerprint")
             .mapInArrow(_trie_links(distance), "a long, b long"))
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``text_key``, ``fingerprint``, ``root`` and ``component_id``.

    ``component_id`` is the smallest id among the documents reachable over links, the document
    itself included. ``root`` is the fingerprint that names the group and ``text_key`` a hash
    of the text, which tells rows with one id and different texts apart. Null and empty texts
    have fingerprint 0 and are linked like any other. A null id is kept and never the smallest.
    Other columns of ``docs`` are not looked at.
    """
    ship_package(docs.sparkSession)
    prints = cut_lineage(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
        fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint")), "simhash")
    groups = fingerprint_groups(prints, distance)
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(groups, "fingerprint")
    firsts = cut_lineage(firsts, "groups")
    smallest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    named = firsts.select("fingerprint", "root").join(smallest, "root")
    return prints.join(named, "fingerprint").select(
        F.col("doc_id").alias(id_col), "text_key", "fingerprint", "root", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The documents that stay when each group of near duplicates keeps its smallest id.

    Of rows that repeat that id, the one with the smallest ``text_key`` stays, once. Groups
    whose ids are all null keep one row too. All columns of ``docs`` are returned.
    """
    found = near_duplicates(docs, shingle_words, distance, id_col, text_col)
    keep = (found.filter(F.col(id_col).eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min("text_key").alias("kept_text"), F.min(id_col).alias("kept_id"))
            .select(F.xxhash64("kept_id").alias("kept_id"), "kept_text"))
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.xxhash64(id_col).alias("kept_id"),
                        F.xxhash64(text_col).alias("kept_text"))
    return keyed.join(keep, ["kept_id", "kept_text"]).dropDuplicates(["kept_id", "kept_text"]).select("doc.*")
