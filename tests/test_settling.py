"""Tests for which folders of a large table are rewritten by end-of-run compaction."""

import pytest
from pyspark.sql.functions import concat, lit, md5

from pagesheaf.jobs.queue import dequeue_batch, exclude_existing_urls
from pagesheaf.schemas import ARTICLES, MIRROR, QUEUE, VISITED
from pagesheaf.sources import upserts
from pagesheaf.sources.database import Append, Database
from pagesheaf.sources.upserts import read_current_rows, compact_tables, upsert
from tests.support.compare import assert_same_rows
from tests.support.faults import SimulatedCrash, crash_before_commit
from tests.support.metrics import recorded


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that reopens the test database, treating every table as large."""
    return lambda: Database(
        spark, str(tmp_path / "it's 100% settled"), small_table_bytes=0
    )


def make_queue_df(spark, start, end):
    return spark.range(start, end).selectExpr(
        "id", "concat('https://ok.test/', md5(string(id))) AS url", "0 AS depth"
    )


def articles(spark, start, end, content="first"):
    df = make_queue_df(spark, start, end).select("url", lit(content).alias("content"))
    return df.withColumn("hash", md5(concat("url", "content")))


def with_store_name(store, df):
    return df.select(lit(store).alias("store_name"), "*")


def test_compaction_rewrites_only_folders_with_superseded_rows(spark, opened, tmp_path):
    database = opened()
    for start, end in [(0, 5000), (5000, 5100)]:
        database.write({ARTICLES: Append(articles(spark, start, end))})
    oldest_folder = database.folders(ARTICLES)[0]
    # The second upsert replaces one row in the previously compacted folder and one row added by the first upsert.
    for start, end, content in [(5098, 5100, "second"), (5097, 5099, "third")]:
        updates_df = articles(spark, start, end, content)
        database.write(upsert(database, ARTICLES, updates_df, updates_df.select("url")))
        with recorded(spark, tmp_path) as metrics:
            compact_tables(database)
        assert metrics.rows_read("content") <= 100

    database = opened()
    revised_df = articles(spark, 5097, 5099, "third").union(
        articles(spark, 5099, 5100, "second")
    )
    assert oldest_folder in database.folders(ARTICLES)
    assert_same_rows(
        spark.read.parquet(*database.folders(ARTICLES)),
        articles(spark, 0, 5097).union(revised_df),
    )
    hashes_df = articles(spark, 5096, 5100).union(revised_df).select("hash")
    matched_df = read_current_rows(database, ARTICLES, hashes_df).select("hash")
    assert_same_rows(
        matched_df, articles(spark, 5096, 5097).union(revised_df).select("hash")
    )


def test_crash_during_compaction_loses_no_data(spark, opened):
    database = opened()
    updates_df = articles(spark, 10, 20, "second")
    database.write({ARTICLES: Append(articles(spark, 10, 20))})
    database.write(upsert(database, ARTICLES, updates_df, updates_df.select("url")))
    with crash_before_commit(1), pytest.raises(SimulatedCrash):
        compact_tables(database)
    assert_same_rows(read_current_rows(opened(), ARTICLES), updates_df)
    compact_tables(opened())
    assert_same_rows(opened().read(ARTICLES), updates_df)


def test_small_batches_are_compacted_without_reading_large_folder(
    spark, opened, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_FOLDERS", 3)
    database = opened()
    for start, end in [(30, 9000), (0, 10), (10, 20), (20, 30)]:
        database.write(
            {VISITED: Append(make_queue_df(spark, start, end).select("url"))}
        )
    large_folder = database.folders(VISITED)[0]
    with recorded(spark, tmp_path) as metrics:
        compact_tables(database)
    assert metrics.rows_read("url") <= 60 and opened().folders(VISITED)[:-1] == [
        large_folder
    ]
    assert_same_rows(
        exclude_existing_urls(opened(), make_queue_df(spark, -5, 40), VISITED).select(
            "id"
        ),
        spark.range(-5, 0),
    )


def test_queue_compaction_preserves_cursor_and_order(spark, opened, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_FOLDERS", 3)
    database = opened()
    for start, end in [(1, 10), (10, 20), (20, 9000), (9000, 9010)]:
        database.write({QUEUE: Append(make_queue_df(spark, start, end))})
    database.advance(QUEUE, 5)
    compact_tables(database)
    assert len(opened().folders(QUEUE)) == 2 and opened().waiting(QUEUE) == range(
        6, 9010
    )
    assert_same_rows(dequeue_batch(opened(), 20).select("id"), spark.range(6, 26))
    assert_same_rows(opened().read(QUEUE), make_queue_df(spark, 26, 9010))


@pytest.mark.parametrize(
    "store", ["Öl & Fett: 100%", "é" * 150], ids=["escaped", "too long for a path"]
)
def test_large_store_compaction_skips_folders_without_superseded_rows(
    spark, opened, tmp_path, store
):
    database = opened()
    farm_df = with_store_name("Farm", articles(spark, 5000, 6000))
    database.write(
        {MIRROR: Append(with_store_name(store, articles(spark, 0, 5000)), "store_name")}
    )
    database.write(
        {
            MIRROR: Append(
                with_store_name(store, articles(spark, 5000, 5100)).union(farm_df)
            )
        }
    )
    unaffected_folders = {
        database.folders(MIRROR, store)[0],
        *database.folders(MIRROR, "Farm"),
    }
    updates_df = with_store_name(store, articles(spark, 5098, 5100, "second"))
    database.write(
        upsert(database, MIRROR, updates_df, updates_df.select("store_name", "url"))
    )
    with recorded(spark, tmp_path) as metrics:
        compact_tables(database)
    assert metrics.rows_read("content") <= 100 and unaffected_folders < set(
        opened().folders(MIRROR)
    )
    assert_same_rows(
        opened().read(MIRROR),
        with_store_name(store, articles(spark, 0, 5098))
        .union(updates_df)
        .union(farm_df),
    )


@pytest.mark.parametrize(
    ("small_table_bytes", "n_folders"), [(0, 2), (2**30, 1)], ids=["large", "small"]
)
def test_fragmented_store_is_compacted_independently(
    spark, tmp_path, monkeypatch, small_table_bytes, n_folders
):
    monkeypatch.setattr(upserts, "MAX_FOLDERS", 3)
    database = Database(spark, str(tmp_path / "stores"), small_table_bytes)
    initial_df = with_store_name("Mill", articles(spark, 30, 5000)).union(
        with_store_name("Farm", articles(spark, 0, 9000))
    )
    for batch_df in (
        initial_df,
        *(
            with_store_name("Mill", articles(spark, start, start + 10))
            for start in (0, 10, 20)
        ),
    ):
        database.write({MIRROR: Append(batch_df, "store_name")})
    farm_folders = database.folders(MIRROR, "Farm")
    with recorded(spark, tmp_path) as metrics:
        compact_tables(database)
    assert metrics.rows_read("content") <= (5000 if small_table_bytes else 30)
    assert (
        database.folders(MIRROR, "Farm") == farm_folders
        and len(database.folders(MIRROR, "Mill")) == n_folders
    )
    assert_same_rows(database.read_store(MIRROR, "Mill"), articles(spark, 0, 5000))


def test_compaction_drops_store_when_all_rows_are_deleted(spark, opened):
    database, mill_df, farm_df = opened(), *(
        with_store_name(store, articles(spark, 0, 10)) for store in ("Mill", "Farm")
    )
    database.write({MIRROR: Append(mill_df.union(farm_df), "store_name")})
    database.write(
        upsert(
            database,
            MIRROR,
            mill_df.filter("url = ''"),
            mill_df.select("store_name", "url"),
        )
    )
    compact_tables(database)
    assert opened().folders(MIRROR, "Mill") == []
    assert_same_rows(opened().read(MIRROR), farm_df)
