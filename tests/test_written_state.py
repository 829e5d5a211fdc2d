"""Tests for the tables that jobs persist and for rerunning jobs against that state."""

import pytest
from pyspark.sql.functions import col

from pagesheaf.plans import crawling, frontier, pages, splitting, store
from pagesheaf.schemas import (
    ARTICLE_COLUMNS,
    ARTICLES,
    MIRROR,
    QUARANTINE,
    QUEUE,
    REJECTED,
    VISIT_LOG,
    VISITED,
)
from pagesheaf.sources.database import Database
from tests.support.compare import assert_same_rows
from tests.support.faults import SimulatedCrash, crash_before_commit
from tests.support.model import apply_upserts, store_name


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def read_output_table(spark, output, table_name):
    return Database(spark, output).read(table_name)


def collect_sorted_urls(df):
    return sorted(row["url"] for row in df.collect())


@pytest.mark.parametrize(
    "query",
    [
        crawling.curate_snapshot,
        crawling.refresh_stored_articles,
        store.article_upsert,
        store.mirror_upsert,
        store.mirror_rebuild,
        store.revalidate_store,
        splitting.split_database,
        splitting.split_keyed_table,
        splitting.split_last_row_wins,
        splitting.split_into_existing_stores,
        splitting.export_category_databases,
    ],
)
def test_rerun_returns_same_result(spark, odd_dir, output, query):
    first_run_rows = query(spark, odd_dir, output).collect()
    assert_same_rows(query(spark, odd_dir, output), first_run_rows)


def test_only_rows_from_current_run_count_as_new_even_after_crash(
    spark, odd_dir, model, output
):
    with crash_before_commit(4), pytest.raises(SimulatedCrash):
        crawling.daily_update_and_split(spark, odd_dir, output)
    expected = model.daily_update_and_split()
    assert_same_rows(crawling.daily_update_and_split(spark, odd_dir, output), expected)
    assert_same_rows(
        crawling.daily_update_and_split(spark, odd_dir, output),
        [(*r[:2], 0, *r[3:]) for r in expected],
    )
    assert_same_rows(
        crawling.crawl_resume(spark, odd_dir, output),
        [(*r[:-1], False) for r in model.crawl_resume()],
    )
    assert_same_rows(
        read_output_table(spark, output, VISIT_LOG).select("run").distinct(), [(1,)]
    )


@pytest.mark.parametrize("query", [store.revalidate_store, store.reclassify_store])
def test_jobs_that_move_rows_require_explicit_settings(spark, tables, output, query):
    tables.start_database(output, ARTICLES)
    with pytest.raises(FileNotFoundError, match="lack the settings"):
        query(spark, output, output)


def test_new_pages_are_upserted_and_marked_visited(spark, odd_dir, model, output):
    crawling.curate_new_pages(spark, odd_dir, output)
    rerun_df = crawling.curate_new_pages(spark, odd_dir, output)
    assert {row["reason"] for row in rerun_df.collect()} == {"Visited"}
    new_articles = [model.article(url) for url in model.accepted(saved=True)]
    assert_same_rows(
        read_output_table(spark, output, ARTICLES),
        apply_upserts(model.articles, new_articles),
    )
    assert collect_sorted_urls(read_output_table(spark, output, VISITED)) == sorted(
        model.visited.union(model.first_fetches)
    )
    rejected_rows = [
        row
        for row in model.gate(saved=True).items()
        if row[1] not in ("Accepted", "Visited")
    ]
    assert_same_rows(
        read_output_table(spark, output, REJECTED).select("url", "reason"),
        rejected_rows,
    )


def test_snapshot_stores_usable_html_and_lists_failed_urls(
    spark, odd_dir, model, output
):
    states = dict(
        pages.page_snapshot(spark, odd_dir, output).select("url", "state").collect()
    )
    usable_pages = [
        (url, fetch.html)
        for url, fetch in model.first_fetches.items()
        if states[url] != "failed"
    ]
    assert_same_rows(
        read_output_table(spark, output, "page_snapshot").select("url", "html"),
        usable_pages,
    )
    assert collect_sorted_urls(
        read_output_table(spark, output, "failed_urls")
    ) == sorted(url for url in states if states[url] == "failed")


def test_adding_start_urls_is_idempotent_and_preserves_existing_ids(
    spark, odd_dir, tables, output
):
    frontier.frontier_add_start_urls(spark, odd_dir, output)
    assert (
        frontier.frontier_add_start_urls(spark, odd_dir, output)
        .filter("is_new")
        .isEmpty()
    )
    assert (
        tables.read(QUEUE).exceptAll(read_output_table(spark, output, QUEUE)).isEmpty()
    )


@pytest.mark.parametrize("small_batch", [0, 1000])
def test_batches_drain_queue_in_fifo_order(
    spark, odd_dir, model, output, monkeypatch, small_batch
):
    monkeypatch.setattr("pagesheaf.jobs.queue.SINGLE_RANGE_ROWS", small_batch)
    queue = sorted(model.table("pending_urls"))
    unvisited = [row for row in queue if row.url not in model.visited]
    batch_df = frontier.frontier_next_batch(spark, odd_dir, output, batch_size=9)
    assert collect_sorted_urls(batch_df) == sorted(row.url for row in unvisited[:9])
    assert collect_sorted_urls(read_output_table(spark, output, QUEUE)) == sorted(
        row.url for row in queue if row.id > unvisited[8].id
    )

    assert collect_sorted_urls(
        frontier.frontier_next_batch(spark, odd_dir, output)
    ) == sorted(row.url for row in unvisited[9:])
    assert read_output_table(spark, output, QUEUE).isEmpty()
    assert collect_sorted_urls(read_output_table(spark, output, VISITED)) == sorted(
        model.visited | {row.url for row in queue}
    )


def test_lost_urls_are_requeued_and_removed_from_visited(spark, sample_dir, output):
    lost_urls = set(
        collect_sorted_urls(frontier.requeue_lost_urls(spark, sample_dir, output))
    )
    queued_urls = collect_sorted_urls(read_output_table(spark, output, QUEUE))
    assert (
        lost_urls
        and lost_urls <= set(queued_urls)
        and len(queued_urls) == len(set(queued_urls))
    )
    assert not lost_urls & set(
        collect_sorted_urls(read_output_table(spark, output, VISITED))
    )
    assert frontier.requeue_lost_urls(spark, sample_dir, output).isEmpty()


def test_reclassify_updates_only_category_and_moves_mirror_rows(
    spark, odd_dir, model, output
):
    store.reclassify_store(spark, odd_dir, output)
    assert store.reclassify_store(spark, odd_dir, output).isEmpty()
    expected = [
        article._replace(category=model.category(article.content or ""))
        for article in model.articles
    ]
    assert_same_rows(read_output_table(spark, output, ARTICLES), expected)
    assert_same_rows(
        read_output_table(spark, output, MIRROR),
        [(store_name(article.category), *article) for article in expected],
    )


def test_union_of_valid_and_quarantined_articles_matches_input(
    spark, odd_dir, model, output
):
    store.revalidate_store(spark, odd_dir, output)
    quarantined_df = read_output_table(spark, output, QUARANTINE).select(
        *ARTICLE_COLUMNS
    )
    assert_same_rows(
        read_output_table(spark, output, ARTICLES).union(quarantined_df), model.articles
    )


def test_rebuilt_mirror_passes_audit(spark, odd_dir, output):
    store.mirror_rebuild(spark, odd_dir, output)
    assert store.mirror_audit(spark, output).isEmpty()


def test_frontier_advance_marks_all_previously_queued_urls_visited(
    spark, odd_dir, model, output
):
    crawling.frontier_advance(spark, odd_dir, output)
    queue = model.table("pending_urls")
    assert collect_sorted_urls(read_output_table(spark, output, VISITED)) == sorted(
        model.visited | {row.url for row in queue}
    )
    new_articles = model.crawl(saved=True, starts=False, max_taken=len(queue)).stored
    assert_same_rows(
        read_output_table(spark, output, ARTICLES),
        apply_upserts(model.articles, new_articles),
    )
    assert (
        read_output_table(spark, output, QUEUE)
        .filter(col("id") <= max(row.id for row in queue))
        .isEmpty()
    )
