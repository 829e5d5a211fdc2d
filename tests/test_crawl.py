"""Tests for crawl crash recovery, resumption, limits and mirroring."""

from dataclasses import replace

import pytest

from pagesheaf.defaults import RUN_TIME
from pagesheaf.jobs.articles import reclassify
from pagesheaf.jobs.crawl import CrawlJob
from pagesheaf.jobs.mirror import mirror_new_articles
from pagesheaf.jobs.page_sources import ArchivePageSource
from pagesheaf.operators import fetch_log
from pagesheaf.plans import crawling, settings, store
from pagesheaf.schemas import (
    ARTICLES,
    FETCHES,
    MIRROR,
    MIRROR_BACKLOG,
    QUEUE,
    START_URLS,
    VISIT_LOG,
    VISITED,
)
from pagesheaf.sources.database import Database
from pagesheaf.sources.tables import InputTables
from tests.support.compare import assert_same_rows
from tests.support.faults import SimulatedCrash, fail_writes_to, crash_before_commit
from tests.support.model import Model
from tests.support.odd_tables import make_settings_tables, write_tables


@pytest.fixture
def crawl(tables):
    return CrawlJob(
        settings.build_quality_gate(tables),
        settings.taxonomy(tables),
        run_time=RUN_TIME,
    )


def run(job, tables, database, starts=True):
    return job.run(
        database,
        ArchivePageSource(tables.read(FETCHES)),
        tables.read(START_URLS) if starts else None,
    )


def test_crawl_resumed_after_repeated_crashes_matches_uninterrupted_run(
    spark, crawl, tables, model, tmp_path
):
    root = str(tables.start_database(str(tmp_path), QUEUE, VISITED, ARTICLES).root)
    for commit in (1, 2, 3, 3):
        with crash_before_commit(commit), pytest.raises(SimulatedCrash):
            run(crawl, tables, Database(spark, root))
    # Set the small-table threshold to zero to also exercise the large-table code paths.
    database = Database(spark, root, small_table_bytes=0)
    expected = model.crawl(saved=True)
    assert run(crawl, tables, database) == len(expected.stored)

    for _ in range(2):
        assert_same_rows(
            database.read(ARTICLES), [row[:-1] for row in model.crawl_resume()]
        )
        assert_same_rows(
            database.read(VISITED),
            zip(model.visited | {entry.url for entry, _ in expected.visits}),
        )
        assert_same_rows(
            database.read(VISIT_LOG).select("url", "reason"),
            [(e.url, reason) for e, reason in expected.visits],
        )
        assert database.read(QUEUE).isEmpty()
        assert run(crawl, tables, database) == 0


@pytest.mark.parametrize("cap", [0, 1, 7])
def test_crawl_resumed_after_article_limit_matches_full_run(crawl, tables, model, cap):
    database = tables.start_database(None)
    assert run(replace(crawl, max_articles=cap), tables, database) == cap
    expected = model.crawl(cap=cap)
    assert_same_rows(database.read(ARTICLES), expected.stored)
    assert [row["url"] for row in database.read(QUEUE).orderBy("id").collect()] == [
        row[0] for row in expected.queue
    ]

    run(crawl, tables, database)
    assert_same_rows(database.read(ARTICLES), model.crawl_articles())


@pytest.fixture
def large_waves(monkeypatch):
    """Lower the thresholds so that even a few URLs exceed the broadcast, single-bitmap and single-ID-range limits."""
    monkeypatch.setattr(fetch_log, "MAX_BROADCAST_IDS", 8)
    monkeypatch.setattr("pagesheaf.operators.ordering.SINGLE_RANGE_ROWS", 0)


def test_large_batch_parses_only_first_fetch_per_url(tables, model, large_waves):
    queued_urls = {row.url for row in model.table(QUEUE)}
    fetches_df = ArchivePageSource(tables.read(FETCHES)).fetches_of(tables.read(QUEUE))
    expected = [
        (fetch.fetch_id,)
        for url, fetch in model.first_fetches.items()
        if url in queued_urls
    ]
    assert len(expected) > 20
    assert_same_rows(fetches_df.select("fetch_id").distinct(), expected)


def test_large_batches_produce_same_articles(crawl, tables, model, large_waves):
    database = tables.start_database(None)
    run(crawl, tables, database)
    assert_same_rows(database.read(ARTICLES), model.crawl_articles())


def test_resumed_crawl_applies_language_length_and_depth_overrides(
    spark, odd_dir, model
):
    overrides = {"languages": ("en", "de"), "min_length": 20}
    new_articles_df = (
        crawling.crawl_resume(spark, odd_dir, max_depth=1, **overrides)
        .filter("is_new")
        .drop("is_new")
    )
    expected = Model(odd_dir, **overrides).crawl(saved=True, max_depth=1).stored
    assert len(expected) > len(model.crawl(saved=True, max_depth=1).stored)
    assert_same_rows(new_articles_df, expected)


def test_resumed_backfill_does_not_requeue_reprocessed_urls(
    spark, odd_dir, model, tmp_path
):
    with crash_before_commit(4), pytest.raises(SimulatedCrash):
        crawling.crawl_backfill(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        crawling.crawl_backfill(spark, odd_dir, str(tmp_path)), model.crawl_backfill()
    )


@pytest.mark.parametrize("max_depth", [0, 1])
def test_pages_at_max_depth_are_stored_without_following_links(
    crawl, tables, model, max_depth
):
    database = tables.start_database(None)
    run(replace(crawl, max_depth=max_depth), tables, database)
    assert_same_rows(database.read(ARTICLES), model.crawl(max_depth=max_depth).stored)


def test_failed_mirror_write_does_not_affect_articles_and_is_retried(
    crawl, tables, model, caplog
):
    crawl = replace(crawl, mirror=True)
    database = tables.start_database(None, QUEUE, VISITED, ARTICLES, MIRROR)
    with fail_writes_to(MIRROR):
        run(crawl, tables, database, starts=False)
    new_articles = model.crawl(saved=True, starts=False).stored
    assert "Could not write the category stores" in caplog.text
    assert set(new_articles) <= set(map(tuple, database.read(ARTICLES).collect()))
    assert_same_rows(database.read(MIRROR), tables.read(MIRROR))

    run(crawl, tables, database, starts=False)
    assert_same_rows(
        database.read(MIRROR), [row[:-1] for row in model.crawl_with_mirror()]
    )
    assert not database.has_data(MIRROR_BACKLOG)


def test_mirror_backlog_does_not_restore_stale_rows_after_rebuild(spark, tables):
    database = tables.start_database(None, ARTICLES, MIRROR)
    with fail_writes_to(MIRROR):
        mirror_new_articles(database, tables.read(ARTICLES))
    reclassify(database, settings.taxonomy(tables))
    mirror_new_articles(database)
    assert store.mirror_audit(spark, str(database.root)).isEmpty()


def test_url_queued_twice_is_visited_once(spark, crawl, tmp_path):
    url = "https://ok.test/a"
    fetch = (1, url, 1, RUN_TIME, 200, None, None, "the " * 40)
    rows_by_table = {"fetches": [fetch], "pending_urls": [(1, url, 3), (2, url, 0)]}
    tables = InputTables(spark, write_tables(tmp_path, rows_by_table))
    database = tables.start_database(None, QUEUE)
    run(crawl, tables, database)
    assert_same_rows(
        database.read(VISIT_LOG).select("id", "depth", "reason"), [(1, 3, "Accepted")]
    )


def test_replaced_article_hash_is_used_for_deduplication_until_run_ends(
    spark, crawl, tmp_path
):
    old_content = "the old " * 20 + "end"
    new_content = "the new " * 20
    html_by_url = {
        "https://ok.test/a": f"{new_content}<a href=b></a>",
        "https://ok.test/b": old_content,
    }
    rows_by_table = {
        **make_settings_tables(),
        "fetches": [
            (n, url, 1, RUN_TIME, 200, None, None, html)
            for n, (url, html) in enumerate(html_by_url.items())
        ],
        "start_urls": [(1, "https://ok.test/a")],
    }
    old_hash = (
        Model(write_tables(tmp_path / "draft", rows_by_table))
        .pages["https://ok.test/b"]
        .hash
    )
    rows_by_table["articles"] = [
        ("https://ok.test/a", "", old_content, None, None, old_hash)
    ]
    tables = InputTables(spark, write_tables(tmp_path / "inputs", rows_by_table))
    database = tables.start_database(None, ARTICLES)
    run(crawl, tables, database)
    assert_same_rows(
        database.read(VISIT_LOG).select("url", "reason"),
        zip(html_by_url, ["Accepted", "Duplicate"]),
    )
    assert_same_rows(
        database.read(ARTICLES).select("content"), [(new_content.strip(),)]
    )
