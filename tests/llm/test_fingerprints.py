import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from linkstash.llm.fingerprints import Sampler, fingerprint, likeness


def generalised_jaccard(a, b):
    return sum((a & b).values()) / sum((a | b).values())


def test_equal_samples_estimate_generalised_jaccard():
    rng = np.random.default_rng(0)
    sampler = Sampler(4096)
    for spread, heaviest in ((50, 1), (50, 40), (3000, 3), (5000, 1)):
        terms = rng.integers(0, 1 << 63, spread).astype(np.uint64) * np.uint64(2)
        a, b = (Counter({int(t): int(rng.integers(1, heaviest + 1)) for t in terms if rng.random() < 0.8}) for _ in "ab")
        drawn = [sampler.sample(np.array(sorted(c), np.uint64), np.array([c[t] for t in sorted(c)])) for c in (a, b)]
        assert abs((drawn[0] == drawn[1]).mean() - generalised_jaccard(a, b)) < 0.035


def test_fingerprints_of_texts(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    text = " ".join(rng.choice(words) for _ in range(800))
    half = " ".join(text.split()[:400] + [rng.choice(words) for _ in range(400)])
    rows = [(text, text), (text, text.upper().replace(" ", "\n")), (text, half), (text, " ".join(reversed(text.split()))),
            ("", None), ("", "one"), ("two words", "two words"), (text * 30, text * 30)]
    docs = spark.createDataFrame(rows, "a string, b string").withColumn("fingerprint", F.lit("clash"))
    prints = docs.select(fingerprint(spark, docs.a).alias("a"), fingerprint(spark, docs.b).alias("b"))
    got = [r[0] for r in prints.select(likeness(spark, F.col("a"), F.col("b"))).collect()]
    assert got[0] == got[1] == got[4] == got[6] == got[7] == 1
    assert abs(got[2] - 1 / 3) < 0.15 and got[3] < 0.05 and got[5] < 0.05
    assert docs.limit(0).select(fingerprint(spark, docs.a)).count() == 0
    assert prints.select(likeness(spark, F.col("a"), F.lit(None).cast("string"))).first()[0] is None


def test_long_texts_that_share_repeated_terms():
    rng = np.random.default_rng(3)
    shared, *own = (np.unique(rng.integers(0, 1 << 64, n, np.uint64)) for n in (5000, 600_000, 600_000))
    sampler, drawn = Sampler(1024), []
    for terms in own:
        both = np.concatenate([terms, shared])
        weights = np.repeat([1, 30], [len(terms), len(shared)])
        order = np.argsort(both)
        drawn.append(sampler.sample(both[order], weights[order]))
    assert abs((drawn[0] == drawn[1]).mean() - 150_000 / 1_350_000) < 0.035
