"""Declared schemas of the stored tables and of the frames the jobs exchange."""

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("last_update", T.LongType()),
    T.StructField("feed_id", T.StringType()),
])

BOOKMARKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("private", T.BooleanType()),
    T.StructField("readlater", T.BooleanType()),
    T.StructField("created", T.LongType()),
    T.StructField("updated", T.LongType()),
])

READ_LATER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("bookmark_id", T.LongType()),
    T.StructField("retrieval_attempt_count", T.IntegerType()),
    T.StructField("retrieval_status", T.IntegerType()),
    T.StructField("retrieval_time", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("byline", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("content_type", T.StringType()),
])

WEB_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

EDITS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("private", T.StringType()),
    T.StructField("readlater", T.StringType()),
    T.StructField("edited_at", T.LongType()),
])

LIST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("direction", T.StringType()),
    T.StructField("offset", T.StringType()),
    T.StructField("search", T.StringType()),
    T.StructField("if_modified_since", T.LongType()),
])

FEED_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("feed_id", T.StringType()),
    T.StructField("polled_at", T.LongType()),
])

CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("captured_at", T.LongType()),
])

EXPORT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("uploaded_at", T.LongType()),
    T.StructField("body", T.StringType()),
])

POSTINGS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("field", T.StringType()),
    T.StructField("pos", T.IntegerType()),
])

TABLES = {
    "users": USERS,
    "bookmarks": BOOKMARKS,
    "read_later": READ_LATER,
    "web_pages": WEB_PAGES,
    "edits": EDITS,
    "list_requests": LIST_REQUESTS,
    "feed_polls": FEED_POLLS,
    "captures": CAPTURES,
    "export_files": EXPORT_FILES,
    "postings": POSTINGS,
}

# Columns of a bookmarks row, in stored order.
BOOKMARK_COLUMNS = [f.name for f in BOOKMARKS.fields]
READ_LATER_COLUMNS = [f.name for f in READ_LATER.fields]
