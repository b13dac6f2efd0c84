"""Read-path jobs over a store folder: listing, paging, search and highlighting.

Each job takes a SparkSession and the folder holding the tables and returns a DataFrame; the
plan stays lazy so callers can write, count or page it. Search reads the store's ``postings``
table when it is no older than the bookmarks (the edit and import jobs write both); otherwise
the index is built from the same bookmarks snapshot the job reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstash.functions.params import PAGE_SIZE
from linkstash.operators import nearest, page_index, paging, search
from linkstash.operators.postings import FIELDS, build_postings, refresh_postings, token_lists, write_postings
from linkstash.session import cut_lineage, scratch_path
from linkstash.sources.tables import BUCKETS, bucket_of, read_buckets, read_table, table_path, write_buckets, written_at


def _load(spark: SparkSession, base_dir: str):
    bookmarks = read_table(spark, base_dir, "bookmarks")
    requests = read_table(spark, base_dir, "list_requests")
    return bookmarks, requests


def postings_of(spark: SparkSession, base_dir: str, bookmarks: DataFrame) -> DataFrame:
    """The stored postings of the store, or postings built from ``bookmarks``.

    Postings older than the stored bookmarks may miss some, so they are built anew.
    """
    if _has_postings(spark, base_dir):
        return read_table(spark, base_dir, "postings")
    return build_postings(bookmarks)


def _index_for(spark: SparkSession, base_dir: str, bookmarks: DataFrame, *columns: str) -> DataFrame:
    """The tokens of each bookmark, from the stored postings if there are any, with ``columns`` of ``bookmarks``."""
    if _has_postings(spark, base_dir):
        return stored_index(spark, base_dir, bookmarks, *columns)
    return token_lists(bookmarks.select("id", "user_id", *dict.fromkeys(FIELDS + columns))).select("id", "user_id", "texts", *columns)


def stored_index(spark: SparkSession, base_dir: str, bookmarks: DataFrame, *columns: str) -> DataFrame:
    """The tokens of each bookmark from the stored postings, with ``columns`` of ``bookmarks``."""
    tokens = token_lists(read_table(spark, base_dir, "postings"))
    return tokens.join(bookmarks.select("id", *columns), "id") if columns else tokens


def _has_postings(spark: SparkSession, base_dir: str) -> bool:
    stored = written_at(spark, base_dir, "postings")
    return stored is not None and stored >= (written_at(spark, base_dir, "bookmarks") or 0)


def write_next_postings(spark: SparkSession, base_dir: str, out_dir: str, bookmarks: DataFrame, changed: DataFrame,
                        removed_ids: DataFrame) -> None:
    """Write the postings of the store under ``out_dir``, whose ``bookmarks`` came from ``base_dir``.

    ``changed`` holds the bookmarks that are new or other than before and ``removed_ids`` those
    gone. If the old store has its postings in buckets, only buckets with such a bookmark are read
    and written, and the new table refers to the old folders of the others.
    """
    order = ["term", "user_id", "id", "field", "pos"]
    if _has_postings(spark, base_dir):
        touched = cut_lineage(changed.select("id").unionByName(removed_ids.select("id")).distinct(), "touched")
        buckets = [r[0] for r in touched.select(bucket_of("id")).distinct().collect()]  # at most BUCKETS
        old = read_buckets(spark, base_dir, "postings", buckets)
        if old is not None:
            write_buckets(refresh_postings(old, changed, touched), out_dir, "postings", "id", order, base_dir, buckets)
            return
    write_buckets(build_postings(bookmarks), out_dir, "postings", "id", order)


def rebuild_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings of every bookmark, one row per token occurrence, written sorted by term."""
    path = table_path(scratch_path(spark, "postings"), "postings")
    write_postings(build_postings(read_table(spark, base_dir, "bookmarks")), path)
    return spark.read.parquet(path)


def search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folded tokens and distinct terms of every request's search string."""
    return search.search_terms(read_table(spark, base_dir, "list_requests"))


def search_match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the user's bookmarks hold every term, per search request."""
    bookmarks, requests = _load(spark, base_dir)
    terms = search.request_terms(requests)
    matches = search.match_all_terms(_index_for(spark, base_dir, bookmarks), terms)
    return search.match_counts(matches, terms)


def match_any_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookmarks holding at least one term, per search request."""
    bookmarks, requests = _load(spark, base_dir)
    return search.match_any_terms(_index_for(spark, base_dir, bookmarks),
        search.request_terms(requests))


def match_without_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookmarks holding the first term and none of the others, per search request."""
    bookmarks, requests = _load(spark, base_dir)
    return search.match_without_terms(_index_for(spark, base_dir, bookmarks),
        search.request_terms(requests))


def match_phrase_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every place a request's full token sequence occurs within one field."""
    bookmarks, requests = _load(spark, base_dir)
    return search.match_phrase(_index_for(spark, base_dir, bookmarks),
        search.request_terms(requests))


def match_prefix_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches with the last search word taken as a prefix."""
    bookmarks, requests = _load(spark, base_dir)
    return search.match_prefix(_index_for(spark, base_dir, bookmarks),
        search.request_terms(requests))


def match_near_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields holding all the request's terms within ten tokens of each other."""
    bookmarks, requests = _load(spark, base_dir)
    return search.match_near(_index_for(spark, base_dir, bookmarks),
        search.request_terms(requests))


def match_tag_field_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches counting only the tags field."""
    bookmarks, requests = _load(spark, base_dir)
    return search.match_all_terms(_index_for(spark, base_dir, bookmarks),
        search.request_terms(requests),
                                  fields=["tags"])


def match_outside_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches by title, description and tags; terms that stand only in the URL don't count."""
    bookmarks, requests = _load(spark, base_dir)
    return search.match_all_terms(_index_for(spark, base_dir, bookmarks),
                                  search.request_terms(requests), exclude_fields=["url"])


def match_phrase_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every place of a request's phrase, whose last word may be unfinished."""
    bookmarks, requests = _load(spark, base_dir)
    return search.match_phrase_prefix(_index_for(spark, base_dir, bookmarks),
                                      search.request_terms(requests))


def match_initial_token(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches where a field starts with the first search word."""
    bookmarks, requests = _load(spark, base_dir)
    return search.match_initial_token(_index_for(spark, base_dir, bookmarks),
        search.request_terms(requests))


def highlight_all_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every match of every search request, with matched words marked, without paging."""
    bookmarks, requests = _load(spark, base_dir)
    return search.highlight_all(_index_for(spark, base_dir, bookmarks, *FIELDS), search.request_terms(requests))


def highlight_phrase_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookmarks holding the request's phrase, with each occurrence marked."""
    bookmarks, requests = _load(spark, base_dir)
    return search.highlight_phrases(_index_for(spark, base_dir, bookmarks, *FIELDS), search.request_terms(requests))


def _search_pages(spark: SparkSession, base_dir: str, bookmarks: DataFrame, requests: DataFrame, n: int):
    """Only matches near a request's cursor are found where they fill its page."""
    terms = search.request_terms(requests)
    parsed = paging.parse_requests(requests).join(terms.select("request_id", "terms"), "request_id")
    placed, asked = nearest.place_by_time(bookmarks, parsed.select("request_id", "user_id", "dir", "off", "terms"))
    matches = nearest.nearest_matches(_index_for(spark, base_dir, placed, "created", "block"), asked, n)
    rows, states = paging.search_page_rows(parsed, matches, bookmarks, n)
    return parsed, terms, rows, states


def write_page_index(spark: SparkSession, base_dir: str, out_dir: str,
                     block_rows: int = page_index.BLOCK_ROWS) -> None:
    """Write the store's index: the tables ``order_blocks``, ``term_blocks`` and ``user_terms``.

    The last is a dictionary of each user's terms. Terms lie in buckets by user and first letter,
    so that all terms with a given beginning are in one bucket, next to each other.
    """
    bookmarks = read_table(spark, base_dir, "bookmarks")
    order, terms = page_index.index_blocks(bookmarks, postings_of(spark, base_dir, bookmarks), block_rows)
    # Sorted by user, so that a lookup skips the row groups of others.
    (order.repartitionByRange("user_id", "block").sortWithinPartitions("user_id", "block")
     .write.parquet(table_path(out_dir, "order_blocks")))
    _write_by_term(terms, out_dir, "term_blocks", ["user_id", "term", "block"])
    written = spark.read.parquet(table_path(out_dir, "term_blocks"))
    _write_by_term(written.select("user_id", "term").distinct(), out_dir, "user_terms", ["user_id", "term"])


def _term_bucket() -> Column:
    return F.pmod(F.xxhash64("user_id", F.left("term", F.lit(1))), F.lit(BUCKETS)).cast("int")


def _write_by_term(df: DataFrame, out_dir: str, name: str, order: list[str]) -> None:
    (df.withColumn("bucket", _term_bucket()).repartitionByRange("bucket", *order).sortWithinPartitions("bucket", *order)
     .write.partitionBy("bucket").parquet(table_path(out_dir, name)))


def _indexed_terms(spark: SparkSession, index_dir: str, terms: DataFrame, *names: str) -> list[DataFrame]:
    """Tables of the index, cut down to the buckets that searches for ``terms`` can need."""
    wanted = terms.select("user_id", F.explode("terms").alias("term")).select(_term_bucket().alias("bucket")).distinct()
    buckets = [r.bucket for r in wanted.collect()]  # at most BUCKETS
    return [spark.read.parquet(table_path(index_dir, n)).filter(F.col("bucket").isin(buckets)).drop("bucket") for n in names]


def _index_of(spark: SparkSession, base_dir: str, index_dir: str | None) -> str:
    if index_dir is None:
        index_dir = scratch_path(spark, "page-index")
        write_page_index(spark, base_dir, index_dir)
    return index_dir


def indexed_search_pages(spark: SparkSession, base_dir: str, index_dir: str | None = None,
                         n: int = PAGE_SIZE) -> DataFrame:
    """The pages of ``search_pages``, found in the index of ``write_page_index`` under ``index_dir``.

    Only as many matches are looked up as the pages show. Without a folder the index is written first.
    """
    bookmarks, requests = _load(spark, base_dir)
    index_dir = _index_of(spark, base_dir, index_dir)
    terms = search.request_terms(requests)
    parsed = paging.parse_requests(requests).join(terms.select("request_id", "terms"), "request_id")
    term_blocks, = _indexed_terms(spark, index_dir, terms, "term_blocks")
    matches = page_index.first_matches(parsed.select("request_id", "user_id", "dir", "off", "terms"), bookmarks,
                                       read_table(spark, index_dir, "order_blocks"), term_blocks, n)
    rows, _ = paging.search_page_rows(parsed, matches, bookmarks, n)
    return _marked_pages(rows, bookmarks, terms)


def indexed_list_pages(spark: SparkSession, base_dir: str, index_dir: str | None = None,
                       n: int = PAGE_SIZE) -> DataFrame:
    """The pages of ``list_pages``, read from the blocks of the index that the cursors lie in.

    Bookmarks are not ordered again. Without a folder the index is written first.
    """
    bookmarks, requests = _load(spark, base_dir)
    order_blocks = read_table(spark, _index_of(spark, base_dir, index_dir), "order_blocks")
    parsed = paging.parse_requests(_plain_requests(requests))
    rows, _ = paging.search_page_rows(parsed, page_index.listed_rows(parsed, order_blocks, n), bookmarks, n)
    return paging.display_columns(rows, bookmarks)


def indexed_prefix_search(spark: SparkSession, base_dir: str, index_dir: str | None = None) -> DataFrame:
    """The matches of ``match_prefix_search``, found through the index's dictionary of terms.

    Of the dictionary and the matches, only the buckets of the searched words are read. Without a
    folder the index is written first.
    """
    terms = search.request_terms(read_table(spark, base_dir, "list_requests"))
    term_blocks, user_terms = _indexed_terms(spark, _index_of(spark, base_dir, index_dir), terms, "term_blocks", "user_terms")
    holding = term_blocks.select("user_id", "term", F.explode("ids").alias("id"))
    wanted = search.searched_postings(holding, terms, user_terms)
    # Blocks don't tell a term's field and place, and a search for words needs neither.
    return search.match_prefix(wanted.withColumns({"field": F.lit(""), "pos": F.lit(0)}), terms)


def _marked_pages(rows: DataFrame, bookmarks: DataFrame, terms: DataFrame) -> DataFrame:
    lit = search.highlight_matches(rows, bookmarks, terms)
    return lit.select("request_id", "rank", "id", F.col("url_text").alias("url"),
                      "title_html", "description_html", "tags_html", "created")


def _plain_requests(requests: DataFrame) -> DataFrame:
    terms = search.request_terms(requests)
    return requests.join(terms.select("request_id"), "request_id", "left_anti")


def search_pages(spark: SparkSession, base_dir: str, n: int = PAGE_SIZE) -> DataFrame:
    """Each search request's page of matches, newest first, with matched words marked."""
    bookmarks, requests = _load(spark, base_dir)
    _, terms, rows, _ = _search_pages(spark, base_dir, bookmarks, requests, n)
    return _marked_pages(rows, bookmarks, terms)


def list_pages(spark: SparkSession, base_dir: str, n: int = PAGE_SIZE) -> DataFrame:
    """Each plain listing request's page of the user's bookmarks, ready for display."""
    bookmarks, requests = _load(spark, base_dir)
    parsed = paging.parse_requests(_plain_requests(requests))
    windows, positions = paging.listing_windows(parsed, bookmarks, n)
    rows = paging.listing_page_rows(windows, positions)
    return paging.display_columns(rows, bookmarks)


def _all_pages(spark: SparkSession, base_dir: str, bookmarks: DataFrame, requests: DataFrame, n: int):
    """Page rows and page sizes for a mix of plain and search requests."""
    plain = paging.parse_requests(_plain_requests(requests))
    windows, positions = paging.listing_windows(plain, bookmarks, n)
    plain_rows = paging.listing_page_rows(windows, positions)
    plain_sizes = windows.select("request_id", "rows", "more")
    parsed_s, _, search_rows, search_sizes = _search_pages(spark, base_dir, bookmarks, requests, n)
    rows = plain_rows.unionByName(search_rows)
    sizes = plain_sizes.unionByName(search_sizes)
    parsed = plain.select("request_id", "dir", "off").unionByName(
        parsed_s.select("request_id", "dir", "off"))
    return parsed, rows, sizes


def page_info(spark: SparkSession, base_dir: str, n: int = PAGE_SIZE) -> DataFrame:
    """Previous/next flags and cursors of every listing or search request's page."""
    bookmarks, requests = _load(spark, base_dir)
    parsed, rows, sizes = _all_pages(spark, base_dir, bookmarks, requests, n)
    return paging.page_state(parsed, rows, sizes, n)


def conditional_list_pages(spark: SparkSession, base_dir: str, n: int = PAGE_SIZE) -> DataFrame:
    """The whole request log served: not-modified requests get nothing, others their page."""
    bookmarks, requests = _load(spark, base_dir)
    users = read_table(spark, base_dir, "users").select(
        F.col("id").alias("user_id"), "last_update")
    not_modified = (requests.filter(F.col("if_modified_since").isNotNull())
                    .join(users, "user_id")
                    .filter(F.col("if_modified_since") == F.col("last_update"))
                    .select("request_id"))
    served = requests.join(not_modified, "request_id", "left_anti")
    _, rows, _ = _all_pages(spark, base_dir, bookmarks, served, n)
    return rows.select("request_id", "rank", "id", "created")


def cursor_walk(spark: SparkSession, base_dir: str, n: int = PAGE_SIZE) -> DataFrame:
    """Every bookmark reached by following next-page cursors from each user's first page."""
    return paging.cursor_walk(read_table(spark, base_dir, "bookmarks"), n)


def search_page_walk(spark: SparkSession, base_dir: str, n: int = PAGE_SIZE) -> DataFrame:
    """Every match of every search request, with the page that shows it when a reader follows
    the next-page cursors; matches that the cursor skips have no page.

    Requests of a user for the same words have the same pages, so they are walked once.
    """
    bookmarks, requests = _load(spark, base_dir)
    shared = cut_lineage(search.shared_searches(search.request_terms(requests)), "searches")
    dated = cut_lineage(search.match_all_terms(_index_for(spark, base_dir, bookmarks, "created"), shared, keep=("created",)), "matches")
    # Each search's matches are walked like one user's collection.
    walk = paging.cursor_walk(dated.withColumnRenamed("request_id", "user_id"), n)
    pages = walk.select(F.col("user_id").alias("request_id"), "id", "page", "rank")
    paged = dated.join(pages, ["request_id", "id"], "left").join(shared.select("request_id", "request_ids"), "request_id")
    return paged.select(F.explode("request_ids").alias("request_id"), "id", "created", "page", "rank")
