"""Importing export files as they arrive, with the batch import's result however they are split.

Each micro-batch of files is validated; failed files go to the quarantine; the elements of
importable files are appended to an element log bucketed by URL. Then only the URLs the
batch brings are re-decided from the whole element log of those URLs: the first occurrence
by ``(file_id, position)`` loads unless the URL was already stored. Each batch writes only
those URLs' decisions; ``loaded`` merges them on read. Unseen usernames get new
users and new URLs new bookmark ids, written once per batch so that they stay stable.
``write_store`` writes the bookmarks and users so far as a store that other jobs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkstash import schemas
from linkstash.operators import imports
from linkstash.operators.archive import max_id
from linkstash.operators.ranking import rank_by_key
from linkstash.operators.users import owners_by
from linkstash.schemas import BOOKMARK_COLUMNS
from linkstash.sources.exports import export_elements, parse_export_files
from linkstash.sources.tables import read_table, table_path
from linkstash.streaming.ledger import Ledger

URL_BUCKETS = 64
LOADED_ROWS = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("username", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("tags", T.StringType()), T.StructField("private", T.BooleanType()),
    T.StructField("readlater", T.BooleanType()), T.StructField("created", T.LongType()),
    T.StructField("updated", T.LongType()), T.StructField("batch_id", T.LongType())])
TOUCHED_SCHEMA = T.StructType([T.StructField("url", T.StringType()),
                               T.StructField("batch_id", T.LongType())])


BOOKMARK_IDS = T.StructType([T.StructField("url", T.StringType()), T.StructField("id", T.LongType())])


class ImportStream:
    def __init__(self, spark: SparkSession, store_dir: str, state_dir: str):
        self.spark = spark
        self.ledger = Ledger(spark, state_dir)
        self.base_bookmarks = read_table(spark, store_dir, "bookmarks")
        self.base_users = read_table(spark, store_dir, "users")

    def _committed(self, kind: str) -> list[str]:
        return [e["outputs"][kind] for e in self.ledger.entries() if kind in e["outputs"]]

    def users(self) -> DataFrame:
        paths = self._committed("new_users")
        if not paths:
            return self.base_users
        return self.base_users.unionByName(
            self.spark.read.schema(self.base_users.schema).parquet(*paths))

    def loaded(self) -> DataFrame:
        """Loaded elements so far: for each URL a batch touched, the rows of its last batch."""
        if self.ledger.last() is None:
            return self.spark.createDataFrame([], LOADED_ROWS).drop("batch_id")
        touched = self.ledger.read_partitioned("touched_urls", TOUCHED_SCHEMA)
        latest = touched.groupBy("url").agg(F.max("batch_id").alias("batch_id"))
        rows = self.ledger.read_partitioned("loaded", LOADED_ROWS)
        return rows.join(latest, ["url", "batch_id"], "left_semi").drop("batch_id")

    def bookmark_ids(self) -> DataFrame:
        """``(url, id)`` of every URL that the stream brought."""
        if self.ledger.last() is None:
            return self.spark.createDataFrame([], BOOKMARK_IDS)
        return self.ledger.read_partitioned("bookmark_ids", BOOKMARK_IDS)

    def bookmarks(self) -> DataFrame:
        """The stored bookmarks and those loaded so far, with their ids and owners."""
        stored = self.base_bookmarks.select(*BOOKMARK_COLUMNS)
        return stored.unionByName(self.loaded().join(self.bookmark_ids(), "url")
                                  .join(owners_by(self.users(), "username"), "username")
                                  .select(*BOOKMARK_COLUMNS))

    def write_store(self, out_dir: str) -> None:
        """Write the bookmarks and users so far as new table versions under ``out_dir``."""
        self.bookmarks().write.parquet(table_path(out_dir, "bookmarks"))
        self.users().write.parquet(table_path(out_dir, "users"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.is_committed(batch_id):
            return
        ledger, spark = self.ledger, self.spark
        outputs = {}
        parsed_path = ledger.attempt_dir("parsed", batch_id)
        parse_export_files(batch).write.parquet(parsed_path)
        parsed = spark.read.parquet(parsed_path)
        outputs["parsed"] = parsed_path
        outputs["quarantine"] = ledger.attempt_dir("quarantine", batch_id)
        parsed.filter(F.col("reason").isNotNull()).select("file_id", "username", "reason") \
            .write.parquet(outputs["quarantine"])

        users = self.users()
        owners = imports.resolve_import_users(parsed, users, max_id(users))
        outputs["new_users"] = ledger.attempt_dir("new_users", batch_id)
        imports.new_users_rows(owners).write.parquet(outputs["new_users"])

        outputs["elements"] = ledger.attempt_dir("elements", batch_id)
        mapped = export_elements(parsed).withColumn(
            "bucket", F.pmod(F.xxhash64("url"), F.lit(URL_BUCKETS)).cast("int"))
        mapped.write.partitionBy("bucket").parquet(outputs["elements"])
        arrived = spark.read.schema(mapped.schema).parquet(outputs["elements"])
        buckets = [r[0] for r in arrived.select("bucket").distinct().collect()]
        urls = arrived.select("url").distinct()
        elements = (ledger.read_partitioned("elements", mapped.schema, [outputs["elements"]])
                    .filter(F.col("bucket").isin(buckets)).drop("bucket")
                    .join(urls, "url", "left_semi"))
        fresh, _ = imports.split_elements(elements, self.base_bookmarks)
        # Only the touched URLs' decisions are written; ``loaded`` merges them on read.
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        outputs["touched_urls"] = ledger.attempt_dir("touched_urls", batch_id)
        urls.select("url", tag).write.parquet(outputs["touched_urls"])
        outputs["loaded"] = ledger.attempt_dir("loaded", batch_id)
        fresh.select(*[f.name for f in LOADED_ROWS.fields if f.name != "batch_id"], tag) \
            .write.parquet(outputs["loaded"])
        # A URL keeps its id when a later batch brings an earlier file that decides its values.
        known = self.bookmark_ids()
        unnumbered = (spark.read.schema(LOADED_ROWS).parquet(outputs["loaded"])
                      .join(known, "url", "left_anti").select("url", imports.order_key().alias("k")))
        base_id = max(max_id(self.base_bookmarks), max_id(known))
        outputs["bookmark_ids"] = ledger.attempt_dir("bookmark_ids", batch_id)
        rank_by_key(unnumbered, "k").select("url", (F.col("rank") + base_id).alias("id")) \
            .write.parquet(outputs["bookmark_ids"])
        ledger.commit(batch_id, outputs)


def run_import_stream(spark: SparkSession, store_dir: str, source_dir: str, state_dir: str,
                      file_glob: str = "*.parquet", files_per_batch: int = 1,
                      available_now: bool = True, processing_time: str = "1 minute"):
    """Import export-file tables arriving in ``source_dir``; returns the processor."""
    processor = ImportStream(spark, store_dir, state_dir)
    source = (spark.readStream.schema(schemas.EXPORT_FILES)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("pathGlobFilter", file_glob).parquet(source_dir))
    writer = (source.writeStream.foreachBatch(processor.process)
              .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return processor, query
