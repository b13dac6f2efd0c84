"""Every job by name, and the SQL that states some of their results.

Each job is a function ``(spark, base_dir) -> DataFrame`` over a store folder. The SQL files
beside this module compute the same result as the job of the same name over the stored
tables (registered as views under their table names); they serve as independent tests.
"""

from __future__ import annotations

from pathlib import Path

from linkstash.plans import ( search_jobs,
                             store_jobs)

SQL_DIR = Path(__file__).parent / "sql"

JOBS = {
    # search and paging
    "rebuild_postings": search_jobs.rebuild_postings,
    "search_terms": search_jobs.search_terms,
    "search_match_counts": search_jobs.search_match_counts,
    "match_any_terms": search_jobs.match_any_terms,
    "match_without_terms": search_jobs.match_without_terms,
    "match_phrase_search": search_jobs.match_phrase_search,
    "match_prefix_search": search_jobs.match_prefix_search,
    "match_near_search": search_jobs.match_near_search,
    "match_tag_field_search": search_jobs.match_tag_field_search,
    "match_initial_token": search_jobs.match_initial_token,
    "highlight_all_matches": search_jobs.highlight_all_matches,
    "highlight_phrase_matches": search_jobs.highlight_phrase_matches,
    "search_pages": search_jobs.search_pages,
    "indexed_search_pages": search_jobs.indexed_search_pages,
    "indexed_list_pages": search_jobs.indexed_list_pages,
    "indexed_prefix_search": search_jobs.indexed_prefix_search,
    "list_pages": search_jobs.list_pages,
    "page_info": search_jobs.page_info,
    "conditional_list_pages": search_jobs.conditional_list_pages,
    "cursor_walk": search_jobs.cursor_walk,
    "match_outside_url": search_jobs.match_outside_url,
    "match_phrase_prefix": search_jobs.match_phrase_prefix,
    "search_page_walk": search_jobs.search_page_walk,
    # users, polls, captures, constraints
    "changed_users": store_jobs.changed_users,
    "resolve_feed_polls": store_jobs.resolve_feed_polls,
    "month_cutoffs": store_jobs.month_cutoffs,
    "prefill_captures": store_jobs.prefill_captures,
    "ensure_feed_ids": store_jobs.ensure_feed_ids,
    "check_constraints": store_jobs.check_constraints,
    "lookup_bookmarks": store_jobs.lookup_bookmarks,
    "scan_user": store_jobs.scan_user,
}


def result_sql(name: str) -> str:
    """The SQL that states job ``name``'s result over the stored tables."""
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
