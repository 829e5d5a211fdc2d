"""Tests for how often micro-batches and stored tables are scanned. All URLs and pages are synthetic."""

import os
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from pagesheaf.defaults import RUN_TIME
from pagesheaf.jobs.curate import Curation
from pagesheaf.jobs.mirror import mirror_new_articles
from pagesheaf.jobs.queue import exclude_existing_urls
from pagesheaf.operators import skew
from pagesheaf.operators.pages import prefilter_first_fetches
from pagesheaf.plans import settings
from pagesheaf.schemas import (
    ARTICLES,
    DISCOVERED,
    FETCHES,
    MIRROR,
    REJECTED,
    SCHEMAS,
    VISITED,
)
from pagesheaf.sources import buckets
from pagesheaf.sources.database import Append, Database
from pagesheaf.sources.upserts import read_current_rows, upsert
from pagesheaf.streaming import pages
from pagesheaf.streaming.landing import Landing, await_and_compact
from tests.support.compare import assert_same_rows
from tests.support.faults import fail_writes_to
from tests.support.metrics import recorded
from tests.support.odd_tables import COLUMNS

N_STORED = 5000


def url(name):
    return name and f"https://ok.test/{name}"


def fetch(fetch_id, name, word, links=""):
    anchors = "".join(f'<a href="{url(target)}"></a>' for target in links)
    html = word and f"<p>{f'the {word} of the soil ' * 20}{anchors}"
    return {"fetch_id": fetch_id, "url": url(name), "http_status": 200, "html": html}


def make_landing_zone(folder, *files, files_per_batch=1):
    folder.mkdir()
    for index, fetches in enumerate(files):
        pq.write_table(
            pa.Table.from_pylist(fetches, pa.schema(COLUMNS[FETCHES])),
            folder / f"{index}.parquet",
        )
        os.utime(folder / f"{index}.parquet", (index + 1000, index + 1000))
    return Landing(str(folder), files_per_batch)


def articles(spark, *keys):
    rows = [
        (url(name), "title", None, "Farm", RUN_TIME, digest) for name, digest in keys
    ]
    return spark.createDataFrame(rows, SCHEMAS[ARTICLES]).coalesce(1)


def make_stored_articles(spark):
    return articles(spark, *((str(i), f"hash {i}") for i in range(N_STORED)))


def read_page_words(database, table_name):
    """Return each row's URL and the marker word that :func:`fetch` embedded in its page."""
    return [
        (row.url, row.content and row.content.split()[1])
        for row in database.read(table_name).collect()
    ]


def curate(tables, database, landing, mirror=False):
    curation = Curation(
        settings.build_quality_gate(tables), settings.taxonomy(tables), RUN_TIME, mirror
    )
    await_and_compact(database, pages.start_curation(database, landing, curation))


def discover(tables, database, landing):
    await_and_compact(
        database,
        pages.start_link_discovery(
            database, landing, settings.build_quality_gate(tables)
        ),
    )


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, str(tmp_path / "database"))


@pytest.fixture
def large_database(spark, tmp_path):
    return Database(spark, str(tmp_path / "database"), small_table_bytes=0)


def test_upsert_with_broadcastable_keys_finds_replaced_rows_without_shuffle(
    spark, large_database, tmp_path
):
    large_database.write({ARTICLES: Append(make_stored_articles(spark))})
    updates_df = articles(spark, ("7", "new"))
    (get_replaced,) = filter(
        callable,
        upsert(large_database, ARTICLES, updates_df, updates_df.select("url")).values(),
    )
    with recorded(spark, tmp_path) as metrics, mock.patch.object(
        buckets.KeyBuckets, "can_skip_for", return_value=False
    ):
        assert_same_rows(get_replaced().rows.select("url"), [(url("7"),)])
    assert metrics.rows_shuffled == 0


@pytest.mark.parametrize(
    ("small_table_bytes", "broadcast_bytes", "sorted_bytes"),
    [(2**30, 0, 0), (20_000, 2**20, 0), (20_000, 0, 2**20), (20_000, 0, 0)],
    ids=["small table", "few keys", "many keys", "too many keys"],
)
def test_upsert_with_null_and_duplicate_keys_replaces_only_matching_rows(
    spark, tmp_path, monkeypatch, small_table_bytes, broadcast_bytes, sorted_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(buckets, "_MAX_SORTED_BYTES", sorted_bytes)
    database = Database(spark, str(tmp_path), small_table_bytes)
    database.write({ARTICLES: Append(make_stored_articles(spark))})
    database.write(
        {
            ARTICLES: Append(
                articles(spark, ("a", "old a"), ("b", "old b"), (None, "old null"))
            )
        }
    )
    updates_df = articles(
        spark, ("7", "new 7"), ("a", "new a"), ("a", "new a"), (None, "new null")
    )
    for batch_df in (updates_df, updates_df.limit(0)):
        database.write(upsert(database, ARTICLES, batch_df, batch_df.select("url")))
    unchanged_df = (
        make_stored_articles(spark)
        .filter("hash != 'hash 7'")
        .union(articles(spark, ("b", "old b"), (None, "old null")))
    )
    assert_same_rows(
        read_current_rows(database, ARTICLES), unchanged_df.union(updates_df)
    )


def test_persisted_keys_are_not_rescanned_to_measure_size(spark, large_database):
    urls_df = articles(spark, ("a", "1"), ("b", "2"), ("c", "3"), (None, None)).select(
        "url"
    )
    large_database.write(
        {VISITED: Append(urls_df.limit(1)), DISCOVERED: Append(urls_df.limit(2))}
    )
    mirror_new_articles(
        large_database, articles(spark, ("a", "1"), ("b", "2"), ("c", "3"))
    )
    with mock.patch.object(skew, "measure", side_effect=skew.measure) as measure_spy:
        assert_same_rows(
            exclude_existing_urls(large_database, urls_df, VISITED, DISCOVERED),
            [(url("c"),), (None,)],
        )
        mirror_new_articles(large_database, articles(spark, ("a", "2")))
    assert_same_rows(
        read_current_rows(large_database, MIRROR).select("url", "hash"),
        [(url("a"), "2"), (url("c"), "3")],
    )
    measure_spy.assert_not_called()


def test_initial_hashes_are_scanned_once_per_batch(spark, tables, database, tmp_path):
    database.write({ARTICLES: Append(make_stored_articles(spark))})
    with recorded(spark, tmp_path) as metrics:
        curate(
            tables,
            database,
            make_landing_zone(
                tmp_path / "in", [fetch(1, "a", "one")], [fetch(2, "b", "two")]
            ),
        )
    assert database.read(ARTICLES).count() == N_STORED + 2
    # One scan to snapshot the hashes, plus one for each of the two batches.
    assert metrics.rows_read("hash") // N_STORED == 3


@pytest.mark.parametrize("settle_every", [1, 256])
def test_replaced_article_hash_is_still_used_for_deduplication(
    spark, tables, database, tmp_path, monkeypatch, settle_every
):
    monkeypatch.setattr("pagesheaf.streaming.landing.MAX_FOLDERS", settle_every)
    previous_db = Database(spark, str(tmp_path / "earlier"))
    curate(
        tables, previous_db, make_landing_zone(tmp_path / "old", [fetch(1, "a", "old")])
    )
    database.write({ARTICLES: Append(previous_db.read(ARTICLES))})
    curate(
        tables,
        database,
        make_landing_zone(
            tmp_path / "in", [fetch(2, "a", "new")], [fetch(3, "b", "old")]
        ),
    )
    assert_same_rows(database.read(REJECTED), [(url("b"), 3, "Duplicate")])
    assert [row.content.split()[1] for row in database.read(ARTICLES).collect()] == [
        "new"
    ]


@pytest.mark.parametrize("stream", [curate, discover])
@pytest.mark.parametrize(
    ("n_files", "large_log_rows", "n_passes"), [(1, 100, 1), (8, 100, 2), (8, 0, 2)]
)
def test_html_is_scanned_at_most_once_before_parsing(
    spark,
    tables,
    database,
    tmp_path,
    monkeypatch,
    stream,
    n_files,
    large_log_rows,
    n_passes,
):
    monkeypatch.setattr("pagesheaf.operators.pages.LARGE_LOG_ROWS", large_log_rows)
    files = [[fetch(fetch_id, "a", "one")] for fetch_id in range(n_files)]
    with recorded(spark, tmp_path) as metrics:
        stream(
            tables,
            database,
            make_landing_zone(tmp_path / "in", *files, files_per_batch=n_files),
        )
    assert_same_rows(database.read(VISITED), [(url("a"),)])
    assert metrics.rows_read("html") == n_passes * n_files


def test_skewed_batch_is_repartitioned(spark):
    batch_df = (
        spark.range(800, numPartitions=8)
        .filter("id < 100")
        .selectExpr("id AS fetch_id", "string(id) AS url")
    )
    repartitioned_df = prefilter_first_fetches(batch_df, streamed=True)
    assert (
        repartitioned_df.select(spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )


def test_large_batch_drops_refetches_but_keeps_null_urls_and_duplicate_first_fetches(
    spark, monkeypatch
):
    monkeypatch.setattr("pagesheaf.operators.pages.LARGE_LOG_ROWS", 0)
    expected = [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, None), (None, "a")]
    batch_df = spark.createDataFrame(
        expected + [(i, "a") for i in range(5, 50)], "fetch_id bigint, url string"
    )
    assert_same_rows(prefilter_first_fetches(batch_df, streamed=True), expected)


def test_link_discovery_scans_parsed_pages_once_for_validation_and_once_for_links(
    spark, tables, database, tmp_path
):
    with recorded(spark, tmp_path) as metrics:
        discover(
            tables,
            database,
            make_landing_zone(tmp_path / "in", [fetch(1, "a", "one", "x")]),
        )
    assert_same_rows(database.read(DISCOVERED).select("url"), [(url("x"),)])
    assert metrics.rows_read("fetch_id") - metrics.rows_read("html") == 2


def test_link_discovery_handles_null_duplicate_and_empty_input(
    spark, tables, database, tmp_path
):
    database.write(
        {
            VISITED: Append(
                spark.createDataFrame(
                    [(url("v"),), (url("v"),), (None,)], SCHEMAS[VISITED]
                )
            )
        }
    )
    parent_fetch = fetch(3, "b", "one", "abcvx")
    first_batch = [
        [fetch(1, "a", None)],
        [fetch(2, None, "two", "y")],
        [parent_fetch] * 2,
        [fetch(4, "c", None)],
    ]
    last_batch = [
        [parent_fetch],
        [fetch(5, "d", "three", "vxz")],
        [fetch(6, "v", "four", "y")],
        [],
    ]
    discover(
        tables,
        database,
        make_landing_zone(
            tmp_path / "in", *first_batch, *[[]] * 4, *last_batch, files_per_batch=4
        ),
    )
    discovered_df = database.read(DISCOVERED).select("url", "parent_fetch_id")
    assert_same_rows(discovered_df, [(url("c"), 3), (url("x"), 3), (url("z"), 5)])


@pytest.mark.parametrize("small_table_bytes", [0, 2**30])
def test_streaming_upsert_does_not_scan_its_own_output(
    spark, tables, tmp_path, small_table_bytes
):
    database = Database(spark, str(tmp_path / "database"), small_table_bytes)
    existing_df = articles(spark, ("b", "old b"), ("c", "old c"))
    database.write({ARTICLES: Append(existing_df)})
    mirror_new_articles(
        database, existing_df.withColumn("category", lit("farm trials/b"))
    )
    existing_folders = {*database.folders(ARTICLES), *database.folders(MIRROR)}
    scanned_folders = set()
    read_matching = Database.read_matching

    def record_scanned_folders(self, name, keys, *args, **kwargs):
        if name == MIRROR or (name, keys.columns) == (ARTICLES, ["url"]):
            scanned_folders.update(self.folders(name))
        return read_matching(self, name, keys, *args, **kwargs)

    with mock.patch.object(Database, "read_matching", record_scanned_folders):
        curate(
            tables,
            database,
            make_landing_zone(
                tmp_path / "in", [fetch(1, "a", "one")], [fetch(2, "b", "two")]
            ),
            mirror=True,
        )
    for name in (ARTICLES, MIRROR):
        assert_same_rows(
            read_page_words(database, name),
            [(url("a"), "one"), (url("b"), "two"), (url("c"), None)],
        )
    assert scanned_folders == existing_folders


def test_curation_keeps_one_row_per_url_with_null_duplicate_and_empty_input(
    tables, database, tmp_path
):
    first_batch = [
        fetch(1, "a", "one"),
        fetch(1, "a", "one"),
        fetch(2, None, "two"),
        fetch(3, "b", None),
    ]
    duplicate_id_batch = [fetch(4, "a", "three"), fetch(4, "c", "four")]
    curate(
        tables,
        database,
        make_landing_zone(
            tmp_path / "in", first_batch, [], first_batch, duplicate_id_batch
        ),
        mirror=True,
    )
    for name in (ARTICLES, MIRROR):
        assert_same_rows(
            read_page_words(database, name), [(url("a"), "three"), (url("c"), "four")]
        )


def test_later_batch_replaces_row_from_mirror_backlog(
    spark, tables, database, tmp_path
):
    with fail_writes_to(MIRROR):
        mirror_new_articles(
            database,
            articles(spark, ("b", "old b")).withColumn(
                "category", lit("farm trials/b")
            ),
        )
    # Skip the mirror catch-up at stream startup so that the first batch processes the backlog.
    with mock.patch.object(pages, "mirror_new_articles"):
        curate(
            tables,
            database,
            make_landing_zone(
                tmp_path / "in", [fetch(1, "a", "one")], [fetch(2, "b", "two")]
            ),
            mirror=True,
        )
    assert_same_rows(
        read_page_words(database, MIRROR), [(url("a"), "one"), (url("b"), "two")]
    )
