"""Corpus jobs over the tables of a store folder: ``(spark, store_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstash.llm import (chat_format, decontaminate, fingerprints, language_id, line_dedup, mixing, secret_scan, sharding,
                           simhash, token_files, whitening)
from linkstash.session import cut_lineage, scratch_path, ship_package
from linkstash.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, store_dir, "documents"), shingle_words=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def benchmark_contamination(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every document's words inside ten-word passages of the benchmark, and the items found."""
    docs, benchmark = (read_table(spark, store_dir, t) for t in ("documents", "benchmark"))
    found = docs.select("doc_id", decontaminate.benchmark_matches(docs["text"], benchmark, window=10).alias("m"))
    return found.select("doc_id", "m.n_words", "m.n_hit", F.size("m.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("m.items", ","), 256).alias("items_sha256"),
                        (F.col("m.n_hit") > 0).alias("contaminated"), F.col("m.longest").alias("longest_match"))


def write_document_tokens(docs: DataFrame, order_cols: Sequence[str] = ()) -> DataFrame:
    """Encode documents to coded token files in the shared scratch folder and index them.

    They are written in the order of ``order_cols``, or else of their ids.
    The files are read back: each document's place, number of ids and the checksum of its ids.
    """
    path = scratch_path(docs.sparkSession, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(docs, path, tokenizer, end_id=1, words_apart=True, order_cols=order_cols)
    tokens = token_files.read_tokens(docs.sparkSession, path)
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every document's ids in the coded token files written for the whole table."""
    return write_document_tokens(read_table(spark, store_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """Documents that no language model learns from: one in four, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every document's language, learned from the labelled documents that are not held out."""
    docs = read_table(spark, store_dir, "documents")
    model = language_id.fit(docs.filter(~held_out(docs["doc_id"])))
    found = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"),
                        language_id.language_of(spark, docs["text"], model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def tempered_mixture(docs: DataFrame, copy_col: str | None = None, place_col: str | None = None) -> DataFrame:
    """Mix sources by the square root of their sizes, which lifts small sources."""
    weights = {source: size ** 0.5 for source, size in mixing.source_sizes(docs).items()}
    return mixing.mix_sources(docs, weights, copy_col=copy_col, place_col=place_col)


def mixed_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    """The training mixture of all documents: each copy with its text, in random order."""
    return tempered_mixture(read_table(spark, store_dir, "documents"), copy_col="copy_no")


def documents_without_repeated_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every document's line counts and the hash of its text without lines that others share."""
    docs = read_table(spark, store_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs, min_chars=40, min_documents=5, counts_col="counts")
    return kept.select("doc_id", "counts.n_lines", "counts.n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, store_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document.

    ``base_sha256`` hashes the spans of the three general kinds; ``spans`` lists all of them.
    """
    docs = read_table(spark, store_dir, "documents")
    found = docs.select("doc_id", secret_scan.secrets_in(spark, docs["text"]).alias("found"))

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("found", lambda s: s.kind.isin(*kinds))

    base = ("assign", "access", "hex")
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in base]
    return found.select("doc_id", *counts, F.sha2(listed(of_kind(*base)), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chats given as ``(conv_id, turn, record)``, write them and read them back.

    Returns hashes and lengths per chat. A chat's turns are hashed one after the other in a
    sorted stream, so that a chat of any length needs little memory. Turns of one chat and number
    follow each other by role and text. A record that can't be read ends the job with an error.
    """
    spark = records.sparkSession
    unread = F.raise_error(F.format_string("chat %s has a record that can't be read", F.col("conv_id")))
    turns = chat_format.canonical_turns(records).filter(
        F.when(F.col("layout").isNull(), unread.cast("boolean")).otherwise(F.col("position").isNotNull()))
    written = cut_lineage(chat_format.format_turns(turns), "chats")
    read = chat_format.read_turns(written).select("conv_id", "turn", "position", "role", "text", "loss_text",
                                                  F.length("formatted").alias("chars"))
    order = ["conv_id", "turn", "position", "role", "text"]
    ship_package(spark)
    return read.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(
        _digest_chats, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                       "formatted_chars long")


def _digest_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    rows, current = [], None

    def finished() -> tuple:
        chat, n, turns, loss_chars, loss, chars = current
        return chat, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for chat, _, _, role, text, loss_text, chars in zip(*batch.columns):
            if current is None or current[0] != chat.as_py():
                if current:
                    rows.append(finished())
                current = [chat.as_py(), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            current[2].update(f"{role.as_py()}\n{text.as_py()}\n".encode())
            current[4].update(loss_text.as_py().encode())
            current[1] += 1
            current[3] += len(loss_text.as_py())
            current[5] += chars.as_py()
        if rows:
            yield batch_of(rows)
            rows = []
    if current:
        yield batch_of([finished()])


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited`` and how alike they are, other columns kept."""
    spark = docs.sparkSession
    both = docs.withColumns({"fingerprint": fingerprints.fingerprint(spark, docs["text"]),
                             "edited_fingerprint": fingerprints.fingerprint(spark, docs["edited"])}).drop("text", "edited")
    return both.withColumn("near_edited", fingerprints.likeness(spark, both["fingerprint"], both["edited_fingerprint"]))


def sharded_documents(spark: SparkSession, store_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard and slot; shards have near equal bytes and similar documents."""
    docs = read_table(spark, store_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = cut_lineage(docs.select("doc_id", "source", "lang", "n_chars", size.alias("size"),
                                   F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 1
    found = sharding.shard_by_size(rows, -(-total // shards), ["source", "lang", "n_chars"])
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every embedding along the four largest components, one row each."""
    found = whitening.whiten(read_table(spark, store_dir, "embeddings").select("vec_id", "embedding"), components=4)
    return found.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "found")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "found.whitened", "found.explained",
        "identity_error")
