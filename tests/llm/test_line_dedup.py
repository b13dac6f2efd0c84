import re
from collections import defaultdict

from pyspark.sql import functions as F

from linkstash.llm.line_dedup import drop_repeated_lines


def plain_result(rows, min_chars, min_documents):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    found = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            found[key(line)].add(-(1 << 63) if doc is None else doc)
    lost = {k: max(d) for k, d in found.items() if len(k) >= min_chars and len(d) >= min_documents}
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if lost.get(key(x), doc) == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_result_equals_brute_force(spark):
    """Made-up documents: shared lines in other case and spacing, repeats within a document,
    repeated and missing ids, near misses in length and count, and more than 64 lines."""
    menu, note = "Home | About | Contact | É", "all rights reserved by nobody"
    rows = [(i, f"text {i}\n{menu if i % 2 else '  ' + menu.replace('H', 'h') + chr(9)}\nend") for i in range(9)]
    rows += [(i + 20, f"{note}\n{note.upper()}\n") for i in range(5)] + [(i + 40, "only in four documents") for i in range(4)]
    rows += [(60, "\n".join(["x"] * 100 + [menu] + ["y"] * 70 + [menu])), (8, rows[8][1]), (8, menu), (None, menu)]
    rows += [(70, None), (71, ""), (72, "\n\n"), (73, menu.replace("É", "é")), (74, "short")] + [(80 + i, "short") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("keep", F.lit("clash"))
    for partitions in ("1", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        got = drop_repeated_lines(docs, 20, 5, counts_col="counts")
        assert got.columns == [*docs.columns, "counts"]
        assert sorted(((r.doc_id, r.text, *r.counts) for r in got.collect()), key=str) == plain_result(rows, 20, 5)


def test_line_of_most_documents_spreads_over_slices(spark):
    line = "a line that stands in every single document of the table"
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit(line + "\nown "), "id").alias("text"))
    got = drop_repeated_lines(docs, counts_col="counts")
    assert got.agg(F.sum("counts.n_dropped")).first()[0] == 2999
    assert got.filter("counts.n_dropped = 0").first().doc_id == 2999


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
