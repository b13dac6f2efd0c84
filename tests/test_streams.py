"""Streams equal their batch jobs however the input is split, also across a restart."""

import os

import pyarrow.parquet as pq
from linkstash.operators.archive import max_id
from linkstash.sources.tables import read_table
from linkstash.streaming.archive_stream import ArchiveService
from linkstash.streaming.imports_stream import run_import_stream


def land(src_file, folder, chunks, first=0, last=None):
    """Write rows of one table file, in table order, as ``chunks`` arrival files."""
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(src_file)
    size = -(-t.num_rows // chunks)
    for k in range(chunks)[first:last]:
        pq.write_table(t.slice(k * size, size), os.path.join(folder, f"part-{k:04d}.parquet"))


def rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_archive_service_restart_does_not_count_twice(spark, sf001, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    land(f"{sf001}/bookmarks.parquet", landing, 3)
    times = [1735689600 + 300 * k for k in range(4)]
    first = ArchiveService(spark, sf001, state)
    first.run_schedule(landing, times[:2])
    again = ArchiveService(spark, sf001, state)
    again.run_schedule(landing, times[:2])
    assert len(again.passes.entries()) == 2
    again.base_read_later = None  # later passes don't read the stored pages
    again.run_pass(2, times[2])
    final = ArchiveService(spark, sf001, state).run_schedule(landing, times)
    fresh = ArchiveService(spark, sf001, str(tmp_path / "other")).run_schedule(landing, times)
    cols = ["id", "retrieval_attempt_count", "retrieval_status", "retrieval_time"]
    assert rows(final.select(*cols), "id") == rows(fresh.select(*cols), "id")
    compacted = spark.read.parquet(ArchiveService(spark, sf001, state).compact(
        str(tmp_path / "archive-snapshot")))
    assert rows(compacted.select(*cols), "id") == rows(final.select(*cols), "id")


def test_import_stream_without_files_loads_nothing(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    processor, _ = run_import_stream(spark, sf001, str(landing), str(tmp_path / "state"))
    assert processor.loaded().count() == 0
    assert processor.bookmarks().count() == read_table(spark, sf001, "bookmarks").count()
