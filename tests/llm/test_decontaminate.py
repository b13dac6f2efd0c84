import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from linkstash.llm.decontaminate import TestSuffixes, benchmark_matches, remove_contaminated, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_matches(text, items, window):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        width = min(window, len(item))
        passages = {tuple(item[i:i + width]) for i in range(len(item) - width + 1)} if item else set()
        for i in range(len(doc) - width + 1):
            if tuple(doc[i:i + width]) in passages:
                hit.update(range(i, i + width))
                found.add("" if name is None else str(name))
    return len(doc), len(hit), sorted(found)


def plain_longest(text, items, window):
    """The longest run of words shared with an item that holds a window of it."""
    doc, best = words(text), 0
    for _, item in items:
        item = words(item)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n]:
                    n += 1
                best = max(best, n if n >= min(window, len(item)) else 0)
    return best


def made_up_tables():
    """Texts over few words, so that passages repeat within and across documents and items."""
    rng = random.Random(1)
    draw = lambda n, k=3: " ".join(rng.choice(["aa", "Bb", "çé", "d4"][:k]) for _ in range(n))
    items = [(i, draw(rng.choice([1, 5, 9, 30]), 4)) for i in range(12)]
    items += [(3, items[3][1]), (20, None), (21, " ,;"), (22, "aa " * 25), (None, "bb;çé bb-aa d4")]
    docs = [(i, draw(rng.choice([0, 3, 40, 90]), 4)) for i in range(40)]
    docs += [(100, f"unseen, {items[2][1]}! {items[7][1].upper()} unseen"), (101, None), (102, "aa " * 60), (102, "")]
    return docs, items


def test_matches_equal_brute_force(spark):
    docs, items = made_up_tables()
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_hit", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for window, sizes in ((4, {}), (10, {}), (10, {"block_bytes": 60, "shard_words": 50})):
        found = table.select("doc_id", "text", benchmark_matches(table.text, benchmark, window, **sizes).alias("m"))
        for row in found.collect():
            assert (row.m.n_words, row.m.n_hit, row.m["items"]) == plain_matches(row.text, items, window)
            assert row.m.longest == plain_longest(row.text, items, window)
    clean = remove_contaminated(table, benchmark, 10)
    assert clean.columns == table.columns
    assert sorted(clean.select("doc_id", "text").collect(), key=str) == sorted(
        (d for d in docs if not plain_matches(d[1], items, 10)[1]), key=str)


def test_longest_match(spark):
    docs = spark.createDataFrame([("x a b c d e f y a b c",)], "text string")
    benchmark = spark.createDataFrame([(1, "q a b c d e f g"), (2, "a b c z")], "item_id long, text string")
    assert docs.select(benchmark_matches(docs.text, benchmark, 3)["longest"]).first()[0] == 6


def test_repetitive_texts_take_little_time():
    """One word over and over, with and without another behind it (made up for the test)."""
    for end in (b"", b" b"):
        suffixes = TestSuffixes([("1", words_of(b"a " * 40_000 + end))], 10)
        text = np.array([suffixes.vocabulary.get(w, 0) for w in words_of(b"a " * 200_000 + end)])
        started = time.process_time()
        (longest, hit, items), = suffixes.match([text])
        assert time.process_time() - started < 10
        assert (longest, hit.all(), items) == (40_000 + len(end.split()), True, {0})


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert docs.select(benchmark_matches(docs.text, nothing).alias("m")).first().m.n_words == 2
    assert remove_contaminated(docs.limit(0), nothing).count() == 0
