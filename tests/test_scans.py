"""Segmented scans equal plain windows, also when one key holds most of the rows."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkstash.operators.ranking import rank_by_key
from linkstash.operators.scans import segmented_scan


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 else rng.randint(2, 40)  # key 1 holds two thirds of the rows
        rows.append((key, i, rng.choice([None, rng.randint(0, 10_000)])))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "k long, seq long, v long")


@pytest.mark.parametrize("kind,backward,inclusive", [
    ("sum", False, True), ("sum", False, False), ("min", True, False), ("min", False, True)])
def test_segmented_scan_equals_window(spark, skewed, kind, backward, inclusive):
    got = segmented_scan(skewed, ["k"], ["seq"], F.col("v"), "acc", kind=kind,
                         backward=backward, inclusive=inclusive, partitions=7)
    order = F.col("seq").desc() if backward else F.col("seq")
    w = (Window.partitionBy("k").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1))
    agg = F.sum("v") if kind == "sum" else F.min("v")
    want = skewed.withColumn("acc", agg.over(w))
    if kind == "sum":
        want = want.withColumn("acc", F.coalesce("acc", F.lit(0)))
    g = {(r["k"], r["seq"]): r["acc"] for r in got.collect()}
    e = {(r["k"], r["seq"]): r["acc"] for r in want.collect()}
    assert g == e


def test_rank_by_key_is_dense(spark, skewed):
    ranked = rank_by_key(skewed.select("seq"), "seq").collect()
    assert sorted((r["seq"], r["rank"]) for r in ranked) == [(i, i + 1) for i in range(3000)]
