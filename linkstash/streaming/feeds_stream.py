"""Republishing feeds as archive rows change.

Changed archive rows arrive as a stream. Each micro-batch stores only the changed rows (the
archive state is merged on read, by id), finds the users whose rows changed, and rewrites
only those users' RSS documents into a new folder. A feed index ``(feed_id, user_id, path, items)`` records where each
feed's current document lives; it is replaced per batch for the affected feeds only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from linkstash import schemas
from linkstash.operators import feeds
from linkstash.schemas import READ_LATER_COLUMNS
from linkstash.sources.tables import read_table
from linkstash.streaming.ledger import Ledger


CHANGE_ROWS = T.StructType(schemas.READ_LATER.fields
                           + [T.StructField("batch_id", T.LongType())])


class FeedPublisher:
    def __init__(self, spark: SparkSession, store_dir: str, state_dir: str, base_url: str,
                 as_of: int):
        self.spark = spark
        self.ledger = Ledger(spark, state_dir)
        self.bookmarks = read_table(spark, store_dir, "bookmarks")
        self.users = feeds.feed_owners(read_table(spark, store_dir, "users"))
        self.base_url = base_url
        self.as_of = as_of

    def _last(self, kind: str) -> DataFrame | None:
        last = self.ledger.last()
        return self.spark.read.parquet(last["outputs"][kind]) if last else None

    def archive(self, extra: list[str] = ()) -> DataFrame:
        """The archive as seen so far: per id the row from the latest batch that changed it.

        Only changed rows are stored per batch; a grouped ``max_by`` merges them on read.
        """
        paths = [e["outputs"]["changes"] for e in self.ledger.entries()
                 if "changes" in e["outputs"]] + list(extra)
        if not paths:
            return self.spark.createDataFrame([], schemas.READ_LATER)
        rows = self.ledger.read_partitioned("changes", CHANGE_ROWS, extra)
        cols = [c for c in READ_LATER_COLUMNS if c != "id"]
        latest = rows.groupBy("id").agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
        return latest.select("id", *[F.col(f"r.{c}").alias(c) for c in cols])

    def index(self) -> DataFrame:
        found = self._last("index")
        return found if found is not None else self.spark.createDataFrame(
            [], "feed_id string, user_id long, items long, path string, batch_id long")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.is_committed(batch_id):
            return
        ledger, spark = self.ledger, self.spark
        outputs = {"changes": ledger.attempt_dir("changes", batch_id)}
        changes = batch.dropDuplicates(["id"])
        changes.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(
            outputs["changes"])
        archive = self.archive(extra=[outputs["changes"]])

        touched = changes.select("user_id").distinct()
        owners = self.users.join(touched.withColumnRenamed("user_id", "id"), "id", "left_semi")
        items = feeds.feed_items(feeds.feed_rows(archive, self.bookmarks), owners)
        lines = feeds.document_lines(items.join(touched, "user_id", "left_semi"), owners,
                                     self.base_url, self.as_of)
        outputs["documents"] = ledger.attempt_dir("documents", batch_id)
        feeds.write_documents(lines, outputs["documents"])
        written = feeds.written_documents(spark, outputs["documents"]).select("feed_id", "items", "path")
        fresh = (owners.select("feed_id", F.col("id").alias("user_id")).join(written, "feed_id")
                 .withColumn("batch_id", F.lit(batch_id).cast("long")))
        index = self.index().join(fresh.select("feed_id"), "feed_id", "left_anti").unionByName(fresh)
        outputs["index"] = ledger.attempt_dir("index", batch_id)
        index.write.parquet(outputs["index"])
        ledger.commit(batch_id, outputs)


def run_feed_stream(spark: SparkSession, store_dir: str, source_dir: str, state_dir: str,
                    base_url: str, as_of: int, file_glob: str = "*.parquet",
                    files_per_batch: int = 1, available_now: bool = True):
    """Republish feeds for archive-row files arriving in ``source_dir``."""
    publisher = FeedPublisher(spark, store_dir, state_dir, base_url, as_of)
    source = (spark.readStream.schema(schemas.READ_LATER)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("pathGlobFilter", file_glob).parquet(source_dir))
    query = (source.writeStream.foreachBatch(publisher.process)
             .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
             .trigger(availableNow=True) if available_now else
             source.writeStream.foreachBatch(publisher.process)
             .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
             .trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return publisher, query
