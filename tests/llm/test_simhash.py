import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from linkstash.llm.simhash import keep_one_per_group, link_tries, near_duplicates, text_fingerprint


def plain_fingerprint(text, width):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """The smallest row reachable from each row, by comparing all pairs."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and group[j] != min(group[i], group[j]):
                    group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_fingerprint_of_odd_texts():
    for text in ["", "One", "one TWO", "a b c d", "a\xa0b c\x0bd e É é", "x " * 500, "Ünï " * 3 + "\u3000 z"]:
        assert text_fingerprint(text.encode(), 4) % (1 << 64) == plain_fingerprint(text, 4)


def test_tries_link_the_same_rows_as_all_pairs():
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(9))) & (1 << 64) - 1
              for c in centres for _ in range(12)}
    prints = sorted(prints)
    for distance in (0, 1, 3, 4):
        got = link_tries(np.array(prints, np.uint64), np.array([0]), distance)
        assert got.tolist() == plain_groups(prints, distance)


def odd_rows():
    """Made-up documents: copies, light edits, nulls, empty texts and a repeated row."""
    rng = random.Random(5)
    rows = []
    for i in range(30):
        words = [rng.choice(["river", "stone", "Lamp", "été", "forty", "green"]) + str(rng.randrange(50))
                 for _ in range(rng.choice([3, 40, 400]))]
        rows.append((10 * i, " ".join(words)))
        rows.append((10 * i + 1, "\n".join(words).upper()))
        words[len(words) // 2] = "changed"
        rows.append((10 * i + 2, " ".join(words)))
    return rows + [(500, None), (501, ""), (502, " \n"), (None, "no id"), (0, rows[0][1])]


def test_groups_match_brute_force(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("root", F.lit("clash"))
    got = sorted({(r.doc_id or -1, r.fingerprint % (1 << 64), r.component_id)
                  for r in near_duplicates(docs).collect()}, key=str)
    prints = [plain_fingerprint(t, 4) for _, t in rows]
    groups = plain_groups(prints, 4)
    least = {g: min((i for (i, _), h in zip(rows, groups) if h == g and i is not None), default=None)
             for g in groups}
    assert got == sorted({(i or -1, p, least[g]) for (i, _), p, g in zip(rows, prints, groups)}, key=str)

    docs = docs.withColumns({"kept_id": F.lit("clash"), "doc": F.lit("clash")})
    kept = keep_one_per_group(docs)
    assert {(r.kept_id, r.doc) for r in kept.collect()} == {("clash", "clash")}
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted(
        (i if i is not None else -1) or -1 for i in least.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    assert keep_one_per_group(docs).count() == 0
