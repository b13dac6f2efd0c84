"""Mixing sources to target weights by Poisson replication.

A source's target share of the mixture fixes how often each of its documents should appear on
average. Every document draws its own number of copies from a Poisson distribution with that
mean, by inverting it at a number hashed from the document, so the draw needs no coordination,
is the same on every run and meets the shares in expectation at any size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstash.llm.literals import literal_table

#: Larger means are drawn as the sum of several Poisson numbers with smaller ones.
LARGEST_MEAN = 16.0


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> dict[str | None, int]:
    """Characters of each source; a document counts one more than its text has."""
    size = F.sum(F.coalesce(F.length(text_col), F.lit(0)) + 1)
    return {r[0]: r[1] for r in docs.groupBy(F.col(source_col).cast("string")).agg(size).collect()}


def repetition_rates(sizes: dict[str | None, int], weights: dict[str | None, float]) -> dict[str | None, float]:
    """Mean copies per document under which sources get shares of the characters in proportion
    to their weights while the whole keeps its size. Weights of absent sources are left out."""
    present = {s: w for s, w in weights.items() if sizes.get(s) and w > 0}
    total, all_weights = sum(sizes[s] for s in present), sum(present.values())
    return {s: w / all_weights * total / sizes[s] for s, w in present.items()}


def poisson_steps(mean: float) -> list[float]:
    """The distribution function at 0, 1, ...; the count for ``u`` is how many steps are at most ``u``."""
    steps, term, reached = [], math.exp(-mean), 0.0
    while reached < 1 - 2 ** -53 and (term > 1e-18 or len(steps) <= mean):
        reached = min(1.0, reached + term)
        steps.append(reached)
        term *= mean / len(steps)
    return steps


def _uniform(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: dict[str | None, float], seed: int = 0, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", copy_col: str | None = None,
                place_col: str | None = None) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in a global random order.

    ``weights`` names the sources of the mixture; documents of others are not part of it. The
    columns stay as they are. ``copy_col`` adds (or replaces) a column that numbers the copies of
    a document from 1, and ``place_col`` one with the random numbers that the rows are in order
    of, for later steps that deal them out anew. Rows equal in id and text draw the same number.
    A null source is a source.
    """
    rates = repetition_rates(source_sizes(docs, source_col, text_col), weights)
    rows = [{"source": s, "draws": (n := max(1, math.ceil(r / LARGEST_MEAN))), "steps": poisson_steps(r / n)}
            for s, r in rates.items()]
    # One row per named source, so its size is bounded by the weights given.
    table = literal_table(docs.sparkSession, rows, "source string, draws int, steps array<double>")
    columns = [docs[c] for c in docs.columns if c not in (copy_col, place_col)]
    # The documents travel as one column, so that theirs may have any names.
    packed = docs.select(F.struct(*columns).alias("doc"), docs[source_col].cast("string").alias("of"),
                         F.xxhash64(docs[id_col], docs[text_col], F.lit(seed)).alias("key"))

    def drawn(total: Column, draw: Column) -> Column:
        return total + F.size(F.filter("steps", lambda step: step <= _uniform(F.col("key"), draw)))

    copies = F.aggregate(F.sequence(F.lit(1), "draws"), F.lit(0), drawn)
    drawn_docs = packed.join(F.broadcast(table), packed["of"].eqNullSafe(table["source"]))
    numbered = drawn_docs.select("doc", "key", copies.alias("copies"))
    repeated = numbered.filter("copies > 0").select("doc", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    placed = repeated.withColumn("place", F.xxhash64("key", "copy", F.lit("place")))
    shuffled = placed.repartition("place").sortWithinPartitions("place")
    added = {"copy": copy_col, "place": place_col}
    return shuffled.select("doc.*", *(F.col(c).alias(name) for c, name in added.items() if name))
