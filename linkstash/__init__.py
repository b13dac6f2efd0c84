"""linkstash: saved links, full-text search, a read-later archive and RSS feeds as Spark jobs.

Every operator takes and returns DataFrames (or Columns) and handles all users at once.
Time, id generation and the web transport are arguments, so reruns give identical output.

Subpackages:

* ``functions``  Column expressions: token folding, tag stripping, HTML escaping, cutoffs.
* ``sources``    Readers: the stored tables, uploaded export files, web answers, old snapshots.
* ``operators``  DataFrame operators: postings, matching, paging, edits, archive, feeds.
* ``plans``      Whole jobs over a folder of tables, writing new table versions.
* ``streaming``  Structured Streaming jobs for edits, imports, archiving and feeds.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
