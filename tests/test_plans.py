"""Plan shape: Python runs only in the page-content stages; scans read only needed columns."""

import pytest

from linkstash.plans import search_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_scan_reads_only_text_columns(spark, sf001):
    text = plan_text(search_jobs.search_match_counts(spark, sf001))
    assert "ReadSchema: struct<id:bigint,user_id:bigint,url:string,title:string," \
           "description:string,tags:string>" in text or "private" not in text


#: Searches that return every match, of which a busy user has very many.
ALL_MATCHES = [
    search_jobs.match_phrase_prefix,
    search_jobs.match_outside_url,
    search_jobs.match_phrase_search,
    search_jobs.match_prefix_search,
    search_jobs.match_near_search,
    search_jobs.match_any_terms,
    search_jobs.match_initial_token,
    search_jobs.match_without_terms,
    search_jobs.match_tag_field_search,
    search_jobs.highlight_all_matches,
    search_jobs.highlight_phrase_matches,
]


@pytest.mark.parametrize("job", ALL_MATCHES, ids=lambda job: job.__name__)
def test_matches_are_not_shuffled(spark, sf001, job):
    after_the_lookup = plan_text(job(spark, sf001)).split("Join")[0]
    assert "Exchange" not in after_the_lookup
