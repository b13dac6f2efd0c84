import math

from pyspark.sql import functions as F

from linkstash.llm.mixing import mix_sources, poisson_steps, repetition_rates


def test_steps_are_the_poisson_distribution():
    for mean in (0.0, 0.3, 4.0, 16.0):
        steps = poisson_steps(mean)
        exact = sum(math.exp(-mean) * mean ** k / math.factorial(k) for k in range(3))
        assert abs((steps + [1.0] * 3)[2] - exact) < 1e-12
        assert steps == sorted(steps) and steps[-1] > 1 - 1e-12


def test_shares_follow_the_weights(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 100 == 1, "rare").when(F.col("id") % 7 == 0, None)
        .otherwise("b").alias("source"), F.lit(1).alias("copies"))
    weights = {"a": 1.0, "rare": 2.0, None: 1.0, "absent": 5.0}
    mixed = mix_sources(docs, weights, copy_col="copy_no").persist()
    assert mixed.columns == [*docs.columns, "copy_no"]
    chars = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.length("text") + 1).alias("n")).collect()}
    assert set(chars) == {"a", "rare", None}
    total = sum(chars.values())
    assert abs(chars["a"] / total - 0.25) < 0.02 and abs(chars["rare"] / total - 0.5) < 0.03
    sizes = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum(F.length("text") + 1)).collect()}
    assert abs(total / (sizes["a"] + sizes["rare"] + sizes[None]) - 1) < 0.03
    # The copies of a document follow the Poisson distribution and are numbered without gaps.
    rate = repetition_rates(sizes, weights)["a"]
    copies = [r.n for r in mixed.filter("source = 'a'").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.max("copy_no").alias("last")).filter("n = last").collect()]
    n = docs.filter("source = 'a'").count()
    assert abs(len(copies) / n - (1 - math.exp(-rate))) < 0.02
    assert abs(copies.count(1) / n - rate * math.exp(-rate)) < 0.02
    order = [r.doc_id for r in mixed.limit(200).collect()]
    assert order != sorted(order)
    assert mix_sources(docs, weights).exceptAll(mixed.drop("copy_no")).isEmpty()


def test_large_rates_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "s"), (None, "", "s"), (2, "many words", "t")],
                                 "doc_id long, text string, source string")
    docs = docs.withColumns({name: F.lit("clash") for name in ("steps", "draws", "key", "copies", "of", "doc")})
    mixed = mix_sources(docs.union(docs.limit(0)), {"s": 1e-9, "t": 1.0})
    assert mixed.columns == docs.columns
    many = docs.union(spark.range(2000).selectExpr("id", "'long text of the other source'", "'u'", *["'clash'"] * 6))
    copies = mix_sources(many, {"s": 0.0, "t": 1.0, "u": 1.0}).filter("source = 't'").count()
    assert 2000 < copies < 4000
    assert mix_sources(docs.limit(0), {"s": 1.0}).count() == 0
    assert mix_sources(docs, {}).count() == 0
