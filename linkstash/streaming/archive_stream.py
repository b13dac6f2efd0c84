"""Keeping the archive running as bookmarks arrive, with passes on a schedule.

Two independent loops share the state folder:

* arrivals: a Structured Streaming query appends arriving bookmarks to the bookmark state;
* passes: at each scheduled time an archive pass (enqueue, prune, download, record) runs over
  the bookmarks that have arrived and the current archive, and writes only its changes
  (added and changed rows, removed ids); the current archive is read by merging them.

Passes run whether or not bookmarks arrived, so retries and expiry keep moving on an idle
source. Each pass is committed in a ledger with the changes it wrote; a restarted service
skips committed passes, so no attempt is counted twice.

A pass never reads stored pages. What it needs of a row is kept apart: of finished rows, only that
they are; of open ones, everything, since they have no page yet.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkstash import schemas
from linkstash.functions.times import month_cutoff_value
from linkstash.operators import archive
from linkstash.plans.archive_jobs import PASS_INTERVAL_SECONDS, fetch_outcomes
from linkstash.schemas import READ_LATER_COLUMNS
from linkstash.session import cut_lineage
from linkstash.sources.tables import read_table
from linkstash.streaming.ledger import Ledger

PASS_ROWS = T.StructType(schemas.READ_LATER.fields
                         + [T.StructField("pass_index", T.IntegerType())])
PASS_GONE = T.StructType([T.StructField("id", T.LongType()),
                          T.StructField("pass_index", T.IntegerType())])


PASS_OUTPUTS = {"rows": PASS_ROWS, "states": PASS_ROWS, "gone": PASS_GONE}
PAGE_COLUMNS = ("title", "byline", "content_type")


def without_pages(rows: DataFrame) -> DataFrame:
    """Archive rows whose content, where there is any, is empty and whose page has no other text."""
    done = F.col("content").isNotNull()
    return rows.withColumns({"content": F.when(done, ""), **{c: F.when(~done, F.col(c)) for c in PAGE_COLUMNS}})


class ArchiveService:
    def __init__(self, spark: SparkSession, store_dir: str, state_dir: str, limit: int = 20):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.arrivals = Ledger(spark, f"{self.root}/arrivals")
        self.passes = Ledger(spark, f"{self.root}/passes")
        self.stored_state = Ledger(spark, f"{self.root}/stored-state")
        self.base_read_later = read_table(spark, store_dir, "read_later")
        self.web_pages = read_table(spark, store_dir, "web_pages")
        self.limit = limit

    def ingest(self, batch: DataFrame, batch_id: int) -> None:
        if self.arrivals.is_committed(batch_id):
            return
        path = self.arrivals.attempt_dir("bookmarks", batch_id)
        batch.write.parquet(path)
        self.arrivals.commit(batch_id, {"bookmarks": path})
        self.arrivals.merge({"bookmarks": schemas.BOOKMARKS})

    def bookmarks(self) -> DataFrame:
        found = self.arrivals.read_outputs("bookmarks", schemas.BOOKMARKS)
        return found if found is not None else self.spark.createDataFrame([], schemas.BOOKMARKS)

    def read_later(self) -> DataFrame:
        """The current archive: the stored table with every committed pass's changes applied."""
        return self._current(self.base_read_later, "rows")

    def queue_state(self) -> DataFrame:
        """The current archive without its pages: a finished row has an empty content.

        The stored table is read for it only once, when the first pass begins.
        """
        if self.stored_state.last() is None:
            path = self.stored_state.attempt_dir("states", 0)
            without_pages(self.base_read_later).write.parquet(path)
            self.stored_state.commit(0, {"states": path})
        return self._current(self.stored_state.read_outputs("states", schemas.READ_LATER), "states")

    def _current(self, base: DataFrame, kind: str) -> DataFrame:
        """``base`` with the changes of every pass, its outputs ``kind`` and ``gone``.

        Each pass records rows it added or changed and ids it removed; per id the event of
        the latest pass wins (a grouped ``max_by``, so no id's history meets in one task).
        """
        if self.passes.last() is None:
            return base
        rows = self.passes.read_partitioned(kind, PASS_ROWS)
        gone = self.passes.read_partitioned("gone", PASS_GONE)
        cols = [F.col(c) for c in READ_LATER_COLUMNS]
        events = (base.select(*cols, F.lit(-1).alias("pass_index"), F.lit(False).alias("removed"))
                  .unionByName(rows.select(*cols, "pass_index", F.lit(False).alias("removed")))
                  .unionByName(gone.select(
                      "id", *[F.lit(None).cast(f.dataType).alias(f.name)
                              for f in schemas.READ_LATER.fields if f.name != "id"],
                      "pass_index", F.lit(True).alias("removed"))))
        latest = events.groupBy("id").agg(
            F.max_by(F.struct(*[c for c in READ_LATER_COLUMNS if c != "id"], "removed"),
                     "pass_index").alias("e"))
        return (latest.filter(~F.col("e.removed"))
                .select("id", *[F.col(f"e.{c}").alias(c) for c in READ_LATER_COLUMNS if c != "id"]))

    def compact(self, path: str) -> str:
        """Write the current archive (snapshot plus every pass's changes) as one table."""
        self.read_later().write.mode("errorifexists").parquet(path)
        return path

    def run_pass(self, index: int, as_of: int) -> None:
        """Run pass ``index`` at ``as_of`` unless it is already committed.

        Same steps as ``plans.archive_jobs.archive_pass``, but only the changes are written:
        enqueued rows, rows whose attempt was recorded, and removed ids.
        """
        if self.passes.is_committed(index):
            return
        spark = self.spark
        workdir = self.passes.attempt_dir("pass", index)
        cutoff = month_cutoff_value(as_of)
        bookmarks, current = self.bookmarks(), cut_lineage(self.queue_state(), "archive-queue")
        candidates = archive.find_candidates(bookmarks, current, cutoff)
        new_rows = archive.new_archive_rows(candidates, archive.max_id(current))
        everything = current.unionByName(new_rows)
        survivors, removed = archive.prune(everything, bookmarks, cutoff)
        survivors = cut_lineage(survivors, "archive-survivors")
        queue = archive.download_queue(survivors, bookmarks, limit=self.limit)
        outcomes = fetch_outcomes(queue, self.web_pages, workdir)
        queued = survivors.join(queue.select("id"), "id", "left_semi")
        recorded = archive.record_results(queued, outcomes, as_of)
        changed = (new_rows.join(queue.select("id"), "id", "left_anti")
                   .unionByName(recorded).select(*READ_LATER_COLUMNS))
        tag = F.lit(index).alias("pass_index")
        outputs = {kind: self.passes.attempt_dir(kind, index) for kind in PASS_OUTPUTS} | {"as_of": as_of}
        changed.select(*READ_LATER_COLUMNS, tag).write.parquet(outputs["rows"])
        written = spark.read.schema(PASS_ROWS).parquet(outputs["rows"])
        without_pages(written).write.parquet(outputs["states"])
        removed.select("id", tag).write.parquet(outputs["gone"])
        self.passes.commit(index, outputs)
        self.passes.merge(PASS_OUTPUTS)

    def start_arrivals(self, source_dir: str, file_glob: str = "*.parquet",
                       available_now: bool = True):
        source = (self.spark.readStream.schema(schemas.BOOKMARKS)
                  .option("pathGlobFilter", file_glob).parquet(source_dir))
        writer = (source.writeStream.foreachBatch(self.ingest)
                  .option("checkpointLocation", f"{self.root}/arrivals-checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=f"{PASS_INTERVAL_SECONDS} seconds")
        return writer.start()

    def run_schedule(self, source_dir: str, pass_times: list[int], file_glob: str = "*.parquet"):
        """Deterministic run: take in what has arrived, then each pass at its scheduled time."""
        self.start_arrivals(source_dir, file_glob).awaitTermination()
        for index, as_of in enumerate(pass_times):
            self.run_pass(index, as_of)
        return self.read_later()

    def run_forever(self, source_dir: str, file_glob: str = "*.parquet",
                    interval: int = PASS_INTERVAL_SECONDS, clock=time.time, sleep=time.sleep):
        """Live run: arrivals stream continuously; a pass runs every ``interval`` seconds."""
        query = self.start_arrivals(source_dir, file_glob, available_now=False)
        last = self.passes.last()
        index = last["batch_id"] + 1 if last else 0
        while query.isActive:
            sleep(interval)
            self.run_pass(index, int(clock()))
            index += 1
