"""Token ids of documents in compressed binary files, coded with a static range ANS.

The files are Parquet tables with one row per block. A task codes its documents in runs; all
blocks of a run share one frequency table, and each block can be decoded alone, whole or from
any of its checkpoints. A checksum guards the ids of every block. Documents stand in one order
over all parts, by default that of their ids, and no document is split between blocks.
"""

from __future__ import annotations

import gc
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkstash.llm import rans
from linkstash.llm.texts import strings
from linkstash.session import ship_package

RUN_TOKENS = 1 << 23
BLOCK_TOKENS = 1 << 20
TEXT_AT_ONCE = 1 << 22
#: Words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000
ASCII_WORD = frozenset("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
PUNCTUATION = "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"

BLOCKS = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("size", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("table", pa.binary()), ("words", pa.binary()),
    ("offsets", pa.list_(pa.int64())), ("states", pa.binary()), ("checksum", pa.int64())])
BLOCKS_DDL = ("part int, first long, size long, doc_ids array<long>, lengths array<long>, table binary, "
              "words binary, offsets array<long>, states binary, checksum long")


class TextEncoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library, given as its JSON text.

    ``words_apart`` says that the tokenizer drops white space and never joins characters across
    it. Then each distinct word is encoded once and its ids are remembered.
    """

    def __init__(self, spec: str, words_apart: bool = False):
        self.spec, self.words_apart, self.tokenizer = spec, words_apart, None

    def __getstate__(self):
        return {"spec": self.spec, "words_apart": self.words_apart, "tokenizer": None}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens around it."""
        if self.tokenizer is None:
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(self.spec)
            self._forget()
        if not self.words_apart:
            return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        if len(self.rows) > REMEMBERED_WORDS:
            self._forget()
        collecting = gc.isenabled()
        gc.disable()  # long lists of words have no cycles, but would be searched for them
        try:
            return self._encode_words(texts)
        finally:
            if collecting:
                gc.enable()

    def _encode_words(self, texts: list[str]) -> list[np.ndarray]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        words = list(chain.from_iterable(split))
        rows = np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))
        if len(new := np.flatnonzero(rows < 0)):
            new_words = [words[i] for i in new.tolist()]
            self._learn(list(dict.fromkeys(new_words)))
            rows[new] = np.fromiter(map(self.rows.__getitem__, new_words), np.int64, len(new_words))
        ids, sizes = self._gather(rows)
        text_stops = np.cumsum([len(s) for s in split])
        stops = np.append(0, np.cumsum(sizes))[text_stops]
        return np.split(ids, stops[:-1])

    def _forget(self) -> None:
        """Word ``w`` has the ids ``ids[stops[rows[w]]:stops[rows[w] + 1]]``."""
        self.rows = {"": 0}
        self.ids, self.stops = np.empty(0, np.int32), np.zeros(2, np.int64)

    def _gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words in these rows, end to end, and how many each word has."""
        starts = self.stops[rows]
        sizes = self.stops[rows + 1] - starts
        shift = starts - (np.cumsum(sizes) - sizes)
        return self.ids[np.arange(sizes.sum()) + np.repeat(shift, sizes)], sizes

    def _remember(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words))))
        self.ids = np.append(self.ids, ids).astype(np.int32)
        self.stops = np.append(self.stops, self.stops[-1] + np.cumsum(sizes))

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one text. Punctuation behind an ASCII letter or digit never joins
        it, so it is split off and ``word,`` costs little once ``word`` is known."""
        cores = [w.rstrip(PUNCTUATION) for w in words]
        ends = [(w, c, w[len(c):]) for w, c in zip(words, cores)
                if c and len(c) < len(w) and c[-1] in ASCII_WORD and "<|" not in w]
        whole = set(words).difference(w for w, _, _ in ends)
        new = [p for p in dict.fromkeys([*whole, *(p for _, core, end in ends for p in (core, end))]) if p not in self.rows]
        if new:
            encoded = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
            starts = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
            cuts = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in new]))
            self._remember(new, np.array(encoded.ids, np.int32), np.diff(cuts, prepend=0))
        if ends:
            ids, sizes = self._gather(np.array([self.rows[p] for _, core, end in ends for p in (core, end)]))
            self._remember([w for w, _, _ in ends], ids, sizes.reshape(-1, 2).sum(axis=1))


def _code_run(part: int, first: int, run: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """The blocks of one run of documents ``(id, ids)``, with a frequency table of their own."""
    table = rans.Table.of_counts(np.bincount(np.concatenate([ids for _, ids in run])))
    packed, at = table.to_bytes(), 0
    while at < len(run):
        end, size = at, 0
        while end < len(run) and size < BLOCK_TOKENS:
            size += len(run[end][1])
            end += 1
        ids = np.concatenate([x for _, x in run[at:end]])
        block = rans.encode(ids, table)
        row = (part, first, size, [d for d, _ in run[at:end]], [len(x) for _, x in run[at:end]], packed,
               block.words.astype("<u4").tobytes(), block.offsets.tolist(), block.states.astype("<u8").tobytes(),
               zlib.crc32(ids.astype("<u4").tobytes()))
        yield pa.record_batch([pa.array([v], f.type) for v, f in zip(row, BLOCKS)], schema=BLOCKS)
        at, first = end, first + size


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts, with a bounded amount of text at a time."""
    for batch in batches:
        docs, texts, size = [], [], 0
        for doc, text in zip(batch.column(0), strings(batch.column(1))):
            docs.append(doc.as_py())
            texts.append(text)
            size += len(text)
            if size >= TEXT_AT_ONCE:
                yield docs, texts
                docs, texts, size = [], [], 0
        if docs:
            yield docs, texts


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None,
                 words_apart: bool = False, id_col: str = "doc_id", text_col: str = "text",
                 order_cols: Sequence[str] = ()) -> None:
    """Encode every whole text, close it with ``end_id`` and write the blocks to ``path``.

    Documents are written in ascending order of ``order_cols``, then of their ids and texts; nulls
    come first. Without ``order_cols`` that is id order. A null text is an empty one. See
    ``TextEncoder`` for ``words_apart``. An empty table gives an empty set of blocks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = spark.sparkContext.broadcast(TextEncoder(f.read(), words_apart))
    end = np.array([] if end_id is None else [end_id], np.int32)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, run, size = TaskContext.get().partitionId(), 0, [], 0
        for docs, texts in _slices(batches):
            for doc, ids in zip(docs, encoder.value.encode(texts)):
                run.append((doc, np.append(ids, end)))
                size += len(run[-1][1])
                if size >= RUN_TOKENS:
                    yield from _code_run(part, first, run)
                    first, run, size = first + size, [], 0
        if run:
            yield from _code_run(part, first, run)

    places = {f"place_{i}": F.col(c) for i, c in enumerate(order_cols)}
    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                          *(c.alias(name) for name, c in places.items()))
    ordered = ordered.repartitionByRange(*(places or ["doc_id"])).sortWithinPartitions(*places, "doc_id", "text")
    ordered.select("doc_id", "text").mapInArrow(code, BLOCKS_DDL).write.parquet(path)


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packed, table = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["table"] != packed:
                packed, table = row["table"], rans.Table.from_bytes(row["table"])
            states = np.frombuffer(row["states"], "<u8").reshape(len(row["offsets"]), -1)
            block = rans.Block(row["size"], np.frombuffer(row["words"], "<u4"), np.array(row["offsets"]), states)
            ids = rans.decode(block, table).astype("<u4").tobytes()
            if zlib.crc32(ids) != row["checksum"]:
                raise ValueError(f"damaged block of tokens at {row['first']} in part {row['part']}")
            stops = np.cumsum([0, *row["lengths"]])
            yield pa.record_batch(
                [pa.array([row["part"]] * len(row["lengths"]), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(stops[:-1] + row["first"]), pa.array(row["lengths"], pa.int64()),
                 pa.array([ids[4 * i:4 * j] for i, j in zip(stops[:-1].tolist(), stops[1:].tolist())], pa.binary())],
                ["part", "doc_id", "first", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode written blocks: one row ``(doc_id, start, n_tokens, ids)`` per document.

    ``start`` counts the ids of all documents before it over all parts; ``ids`` are little-endian
    unsigned 32-bit integers. A block whose checksum does not fit raises an error.
    """
    ship_package(spark)
    blocks = spark.read.parquet(path)
    # One small row per written part, so one task can add them up.
    parts = blocks.groupBy("part").agg(F.sum("size").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    rows = blocks.mapInArrow(_decode_blocks, "part int, doc_id long, first long, n_tokens long, ids binary")
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")
