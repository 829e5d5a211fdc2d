"""Compare each deterministic query with its reference SQL or row-by-row model on sample, edge-case and empty tables."""

import pytest

from pagesheaf.plans import (
    classification,
    classification_sql,
    crawling,
    frontier,
    frontier_sql,
    learning,
    learning_sql,
    links,
    pages,
    pages_sql,
    quality,
    quality_sql,
    splitting,
    splitting_sql,
    store,
    store_sql,
)
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.fixtures import get_cached_model

SQL_REFERENCE_CASES = [
    pytest.param(getattr(query_module, name.lower()), sql, id=name.lower())
    for query_module, sql_module in [
        (classification, classification_sql),
        (frontier, frontier_sql),
        (learning, learning_sql),
        (pages, pages_sql),
        (quality, quality_sql),
        (splitting, splitting_sql),
        (store, store_sql),
    ]
    for name, sql in vars(sql_module).items()
    if isinstance(sql, str) and not name.startswith("_")
]

MODEL_REFERENCE_QUERIES = [
    crawling.crawl_articles,
    crawling.crawl_visit_log,
    crawling.crawl_resume,
    crawling.crawl_with_mirror,
    crawling.crawl_backfill,
    crawling.crawl_stop_at_cap,
    crawling.crawl_depth_yield,
    crawling.frontier_advance,
    crawling.daily_update_and_split,
    crawling.start_url_yield,
    crawling.curate_snapshot,
    crawling.curate_new_pages,
    crawling.refresh_stored_articles,
    pages.page_text,
    pages.page_content,
    pages.page_links,
    pages.page_language,
    pages.stale_article_check,
    pages.page_change_history,
    quality.quality_verdicts,
    quality.quality_reason_counts,
    quality.host_yield_report,
    quality.gate_overlap,
    quality.duplicate_groups,
    quality.known_content_lookup,
    links.dead_link_report,
    links.host_link_graph,
    links.whitelist_candidates,
    links.link_depths,
    links.host_trust_rank,
    links.article_identity_groups,
    store.article_upsert,
]


@pytest.mark.parametrize(("query", "sql"), SQL_REFERENCE_CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("query", MODEL_REFERENCE_QUERIES)
def test_query_matches_reference_model(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir), getattr(get_cached_model(data_dir), query.__name__)()
    )
