import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from linkstash.llm import rans, token_files
from linkstash.session import scratch_path

tokenizers = pytest.importorskip("tokenizers")


def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 300), min_size=1, max_size=3000), st.integers(1, 9), st.integers(1, 20), st.data())
def test_coding_round_trip_from_any_checkpoint(ids, lanes, every, data):
    ids = np.array(ids)
    table = rans.Table.from_bytes(rans.Table.of_counts(np.bincount(ids)).to_bytes())
    block = rans.encode(ids, table, lanes, every)
    assert np.array_equal(rans.decode(block, table), ids)
    first = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(first, len(ids)))
    assert np.array_equal(rans.decode(block, table, first, stop), ids[first:stop])


def test_table_of_many_rare_symbols():
    counts = np.ones(50_000, np.int64)
    counts[7] = 10 ** 12
    table = rans.Table.of_counts(counts)
    assert table.frequencies.sum() == 1 << table.bits and table.frequencies.min() >= 1
    ids = np.random.default_rng(0).integers(0, 50_000, 20_000)
    assert np.array_equal(rans.decode(rans.encode(ids, table), table), ids)


def test_words_apart_give_the_ids_of_whole_texts():
    path = tokenizer_file()
    plain = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = token_files.TextEncoder(f.read(), words_apart=True)
    rng = random.Random(2)
    parts = ["don't", "it's.", "A", "é", "é", "́", "İ", "ß", ",", "...", "'", "'s", "'ve", " ", "  ", "\n",
             "\t", "\x1c", "\x85", "\xa0", "　", "9", "12", "…", "字", "한", "🙂", "<|endoftext|>", "<|", "|>", "_",
             "x‍", "ΟΔΟΣ", "\0", "word", "Word,", "word;", "\r\n", "²", "a"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_written_files_read_back(spark, monkeypatch):
    path = tokenizer_file()
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    monkeypatch.setattr(token_files, "RUN_TOKENS", 300)
    rows = [(i, "some words, more words " * (i % 7)) for i in range(60)] + [(7, "again"), (None, "no id"), (90, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("first", F.lit("clash"))
    out = scratch_path(spark, "tokens")
    token_files.write_tokens(docs.repartition(3), out, path, end_id=1, words_apart=True)
    plain = tokenizers.Tokenizer.from_file(path)
    expected, start = [], 0
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    got = [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in token_files.read_tokens(spark, out).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected

    spoiled = scratch_path(spark, "tokens")
    spark.read.parquet(out).withColumn("checksum", F.col("checksum") + 1).write.parquet(spoiled)
    with pytest.raises(Exception, match="damaged block"):
        token_files.read_tokens(spark, spoiled).collect()


def test_empty_table(spark):
    out = scratch_path(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), out, tokenizer_file())
    assert token_files.read_tokens(spark, out).count() == 0


def test_mixture_keeps_its_random_order(spark, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(tokenizer_file()))
    rows = [(i, "word " * (i % 9), "big" if i % 20 else "small") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "").cache()
    expected = [r.doc_id for r in sorted(mixed.collect(), key=lambda r: r.place)]
    index = corpus_pipeline.write_tokens(spark, mixed.repartition(3), "").collect()
    written = [r.doc_id for r in sorted(index, key=lambda r: r.start)]
    assert written == expected and len(set(written)) < len(written)
    # Hardly any copies side by side, and about half of the steps go to a smaller id.
    steps = np.diff(written)
    assert (steps == 0).sum() < len(steps) / 20 and 0.4 < (steps < 0).mean() < 0.6
