"""Tables written by an import or an edit log form a store that the next job can read."""

import json
import time

from helpers import bookmarks
from linkstash.operators.postings import build_postings, write_postings
from linkstash.plans import  search_jobs
from linkstash.sources.tables import read_table, table_path


def test_postings_older_than_the_bookmarks_are_not_used(spark, tmp_path):
    store = str(tmp_path)
    bookmarks(spark, [dict(title="heron")]).write.parquet(table_path(store, "bookmarks"))
    write_postings(build_postings(read_table(spark, store, "bookmarks")), table_path(store, "postings"))

    def terms():
        rows = search_jobs.postings_of(spark, store, read_table(spark, store, "bookmarks"))
        return {r.term for r in rows.filter("field = 'title'").collect()}

    assert terms() == {"heron"}
    time.sleep(0.1)
    bookmarks(spark, [dict(title="egret")]).write.mode("overwrite").parquet(table_path(store, "bookmarks"))
    assert terms() == {"egret"}
