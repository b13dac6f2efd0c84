"""Removing lines that many documents share, such as menus and licence notes.

Lines travel as 128-bit hashes with their document and position. They are range-partitioned by
hash, document and position, so a line that stands in a third of all documents spreads over many
tasks. Each task streams its sorted slice, and only one small row per slice and line is carried
on to the next slices. What comes back is a bitmap per document of the lines to drop, compressed
to the 64-line words that drop any, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkstash.session import cut_lineage

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() is the quick way and the same for ASCII lines.
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def repeated_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Of ``(hash, doc, text_key, line)``, the rows to drop: those of hashes in at least
    ``min_documents`` documents, but for the document with the largest ``doc``."""
    order = ["doc", "text_key", "line"]
    ranged = cut_lineage(lines.repartitionByRange("hash", *order).withColumn("slice", F.spark_partition_id()), "lines")
    # In a slice the documents of a line come one after the other; each counts as it first appears.
    streamed = ranged.withColumn("before", F.lag("doc").over(Window.partitionBy("slice", "hash").orderBy(*order)))
    slices = streamed.groupBy("hash", "slice").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"),
        F.count_if(F.col("before").isNull() | (F.col("before") != F.col("doc"))).alias("documents"))
    # A document whose copies of the line reach over the end of a slice counts once.
    before = F.lag("last").over(Window.partitionBy("hash").orderBy("slice"))
    slices = slices.withColumn("again", F.when(F.col("first") == before, 1).otherwise(0))
    common = (slices.groupBy("hash").agg(F.sum(F.col("documents") - F.col("again")).alias("documents"),
                                         F.max("last").alias("keeper"))
              .filter(F.col("documents") >= min_documents))
    # Joined by slice too, so that the rows of a hot line stay spread over tasks.
    by_slice = slices.select("hash", "slice").join(common.select("hash", "keeper"), "hash")
    return ranged.join(by_slice, ["hash", "slice"]).filter("doc <> keeper").select(*order)


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_documents: int = 5, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc, text_key, keep)`` for every document that loses lines.

    A line is lost if its key has at least ``min_chars`` characters and stands in at least
    ``min_documents`` documents, of which the one with the largest id keeps its lines. ``keep``
    maps the number of a 64-line word to its bits, 1 for a line that stays; words that keep all
    their lines are left out. ``text_key`` hashes the text and tells rows with one id apart.
    Rows with one id count as one document, those without an id as one that is below all others.
    """
    # The smallest long stands for a missing id, so that ids compare without nulls.
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    lines = docs.select(doc.alias("doc"), F.xxhash64(text_col).alias("text_key"),
                        F.posexplode(text_lines(F.col(text_col))).alias("line", "content"))
    keyed = lines.select("doc", "text_key", "line", line_key(F.col("content")).alias("key"))
    hashed = keyed.filter(F.length("key") >= min_chars).select(
        F.unhex(F.md5("key")).alias("hash"), "doc", "text_key", "line")
    bit = F.expr("shiftleft(1L, line % 64)")
    words = repeated_lines(hashed, min_documents).groupBy("doc", "text_key", F.expr("line div 64").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return words.groupBy("doc", "text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5, id_col: str = "doc_id",
                        text_col: str = "text", counts_col: str | None = None) -> DataFrame:
    """The documents with only the lines that ``keep_bitmaps`` keeps, joined by line feeds.

    All columns stay. A null text becomes an empty one. ``counts_col`` adds (or replaces) a
    struct ``(n_lines, n_dropped)``.
    """
    bitmaps = keep_bitmaps(docs, min_chars, min_documents, id_col, text_col)
    same = ((F.coalesce(docs[id_col].cast("long"), F.lit(-(1 << 63))) == bitmaps["doc"])
            & (F.xxhash64(docs[text_col]) == bitmaps["text_key"]))
    joined = docs.join(bitmaps, same, "left")
    lines, keep = text_lines(docs[text_col]), bitmaps["keep"]

    def stays(_, line: Column) -> Column:
        return F.coalesce(F.getbit(keep[F.floor(line / 64)], (line % 64).cast("int")) == 1, F.lit(True))

    kept = F.when(keep.isNull(), F.coalesce(docs[text_col], F.lit(""))).otherwise(
        F.array_join(F.filter(lines, stays), "\n"))
    dropped = F.coalesce(F.aggregate(F.map_values(keep), F.lit(0), lambda n, bits: n + 64 - F.bit_count(bits)), F.lit(0))
    counts = F.struct(F.size(lines).cast("long").alias("n_lines"), dropped.cast("long").alias("n_dropped"))
    columns = [kept.alias(c) if c == text_col else docs[c] for c in docs.columns if c != counts_col]
    return joined.select(*columns, *([counts.alias(counts_col)] if counts_col else []))
