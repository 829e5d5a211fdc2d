"""Tests for batch lookups against large history tables with bucketed key indexes."""

import io
import random
import re
from contextlib import redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, md5

from pagesheaf.defaults import RUN_TIME
from pagesheaf.jobs.articles import apply_out_of_order_writes, find_stored_hashes
from pagesheaf.jobs.curate import Curation
from pagesheaf.jobs.page_sources import LiveWeb
from pagesheaf.jobs.queue import mark_visited, exclude_existing_urls
from pagesheaf.operators import skew
from pagesheaf.plans import settings
from pagesheaf.schemas import ARTICLE_WRITES, ARTICLES, FETCHES, QUEUE, VISITED
from pagesheaf.sources import buckets
from pagesheaf.sources.database import Append, Database, Replace
from pagesheaf.sources.upserts import read_current_rows
from tests.support.compare import assert_same_rows
from tests.support.faults import SimulatedCrash, crash_before_commit
from tests.support.metrics import recorded
from tests.support.model import apply_upserts


@pytest.fixture
def root(tmp_path):
    return tmp_path / "it's 100% history"


@pytest.fixture
def database(spark, root, monkeypatch):
    """Yield a database that treats every table as large, with broadcast joins disabled."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield Database(spark, str(root), small_table_bytes=0)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_urls_df(spark, start, end):
    return spark.range(start, end).selectExpr("concat('https://ok.test/', id) AS url")


def get_operators_above_bucket_scans(df):
    """Return the physical plan operators between each bucketed scan and its join."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    *plan_segments, _ = re.split(r"FileScan parquet \S*pagesheaf_", stdout.getvalue())
    return [
        re.findall(r"- (\w+)", segment.rpartition("Join")[2])
        for segment in plan_segments
    ]


@pytest.mark.parametrize(
    ("hashed_bytes", "steps"), [(2**20, ["Filter"]), (0, ["Sort", "Filter"])]
)
def test_large_batch_lookup_does_not_shuffle_visited_table(
    spark, database, root, monkeypatch, hashed_bytes, steps
):
    monkeypatch.setattr(buckets, "MAX_HASHED_BYTES", hashed_bytes)
    for start in range(0, 60_000, 20_000):
        database.write({VISITED: Append(make_urls_df(spark, start, start + 20_000))})
    with recorded(spark, root.parent) as metrics:
        new_urls_df = exclude_existing_urls(
            Database(spark, str(root), small_table_bytes=0),
            make_urls_df(spark, 59_900, 60_100),
            VISITED,
        )
        assert get_operators_above_bucket_scans(new_urls_df) == [steps]
        assert_same_rows(new_urls_df, make_urls_df(spark, 60_000, 60_100))
    assert metrics.rows_shuffled < 1000
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize("ids", [[], [None], [7, 7, None], [30_007, 50_000]])
def test_small_key_lookup_prunes_buckets(spark, root, monkeypatch, ids):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 1000)
    database = Database(spark, str(root), small_table_bytes=0)
    for start in (0, 20_000):
        database.write({VISITED: Append(make_urls_df(spark, start, start + 20_000))})
    keys_df = spark.createDataFrame(
        [(n and f"https://ok.test/{n}",) for n in ids], "url string"
    )
    with recorded(spark, root.parent) as metrics:
        matched_rows = database.read_matching(VISITED, keys_df).collect()
    assert matched_rows == [
        (f"https://ok.test/{n}",) for n in set(ids) if n and n < 40_000
    ]
    assert metrics.rows_read("url") <= 2300 * len(set(ids) - {None})


@pytest.mark.parametrize("ids", [[], [None, 7, 7], [*range(5, 50_000, 5000)]])
def test_broadcast_lookup_prunes_buckets(spark, root, monkeypatch, ids):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 500)
    monkeypatch.setattr(buckets, "MAX_LISTED_BYTES", -1)
    database = Database(spark, str(root), small_table_bytes=0)
    for start in (0, 20_000):
        database.write({VISITED: Append(make_urls_df(spark, start, start + 20_000))})
    keys_df = spark.createDataFrame(
        [(n and f"https://ok.test/{n}",) for n in ids], "url string"
    )
    with recorded(spark, root.parent) as metrics:
        matched_rows = database.read_matching(VISITED, keys_df).collect()
    assert sorted(matched_rows) == sorted(
        (f"https://ok.test/{n}",) for n in set(ids) if n and n < 40_000
    )
    assert (
        metrics.rows_read("url") <= 1200 * len(set(ids)) and metrics.rows_shuffled < 50
    )


def test_fetch_queue_does_not_shuffle_visited_table(spark, database, root, monkeypatch):
    queue_df = spark.range(29_990, 30_010).selectExpr(
        "id", "concat('https://ok.test/', id) AS url", "0 AS depth"
    )
    database.write(
        {VISITED: Append(make_urls_df(spark, 0, 30_000)), QUEUE: Append(queue_df)}
    )
    fetched_urls = []
    monkeypatch.setattr(
        LiveWeb, "fetch", lambda _, df: fetched_urls.extend(df.select("url").collect())
    )
    with recorded(spark, root.parent) as metrics:
        LiveWeb(database).fetch_queue()
    assert_same_rows(make_urls_df(spark, 30_000, 30_010), fetched_urls)
    assert metrics.rows_shuffled < 200


def test_hash_lookup_does_not_shuffle_stored_hashes_or_skewed_batch(
    spark, database, tmp_path
):
    articles_df = make_urls_df(spark, 0, 30_000).withColumns(
        {"hash": md5("url"), "content": lit("bulky")}
    )
    database.write({ARTICLES: Replace(articles_df)})
    pages_df = spark.range(30_000).selectExpr(
        "md5(concat('https://ok.test/', least(id, 3) * 10000)) AS hash"
    )
    with recorded(spark, tmp_path) as metrics:
        assert len(find_stored_hashes(database, pages_df).collect()) == 3
    assert metrics.rows_shuffled < 100 and metrics.rows_read("content") == 0


def test_append_does_not_rewrite_existing_bucket_files(spark, database, root):
    database.write({VISITED: Append(make_urls_df(spark, 0, 30_000))})
    existing_files = set(root.glob("*_keys-*/url/*.parquet"))
    with recorded(spark, root.parent) as metrics:
        mark_visited(database, make_urls_df(spark, 29_900, 30_100))
    assert metrics.rows_shuffled < 1500 and database.unused_folders() == []
    new_files = set(root.glob("*_keys-*/url/*.parquet")) - existing_files
    assert (
        len(new_files) == len(existing_files) == spark.sparkContext.defaultParallelism
    )


def test_rebuckets_only_when_table_outgrows_bucket_count(
    spark, database, root, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 100)
    for start, end in [(0, 400), (400, 1600), (1600, 2000), (2000, 3000)]:
        database.write({VISITED: Append(make_urls_df(spark, start, end))})
    folders = sorted(root.glob("*_keys-*"))
    assert [len(list(folder.glob("url/*.parquet"))) for folder in folders] == [
        4,
        4,
        20,
        20,
    ]
    assert [Path(folder).name for folder in database.unused_folders()] == [
        folder.name for folder in folders[:2]
    ]
    assert_same_rows(
        database.read_matching(VISITED, make_urls_df(spark, -5, 3005)),
        make_urls_df(spark, 0, 3000),
    )


def test_repeated_appends_are_compacted_without_rewriting_old_history(
    spark, database, root
):
    def make_articles_df(start, end):
        return make_urls_df(spark, start, end).withColumn("hash", md5("url"))

    database.write({ARTICLES: Replace(make_articles_df(0, 20_000))})
    (oldest_folder,) = root.glob("*_keys-*")
    with recorded(spark, root.parent) as metrics:
        for start in range(20_000, 20_600, 100):
            Database(spark, str(root), small_table_bytes=0).write(
                {ARTICLES: Append(make_articles_df(start, start + 100))}
            )
    assert metrics.rows_shuffled < 2500

    database = Database(spark, str(root), small_table_bytes=0)
    active_folders = {folder.name for folder in root.glob("*_keys-*")} - {
        Path(name).name for name in database.unused_folders()
    }
    assert len(active_folders) == 3 and oldest_folder.name in active_folders
    for join_key in ("url", "hash"):
        keys_df = make_articles_df(19_950, 20_650).select(join_key)
        matched_df = database.read_matching(ARTICLES, keys_df, with_file=True)
        assert get_operators_above_bucket_scans(matched_df) == [["Filter"]]
        assert_same_rows(
            matched_df,
            database.read(ARTICLES, with_file=True)
            .join(keys_df, join_key)
            .select(matched_df.columns),
        )


@pytest.mark.parametrize("batch_sizes", [[10**6], [10**5, 10**6, 10**8]])
def test_folder_count_and_write_amplification_grow_logarithmically(spark, batch_sizes):
    rng = random.Random(0)
    key_buckets = buckets.KeyBuckets()
    max_folders = 0
    rows_written = 0
    for batch_id in range(500):
        n_rows = key_buckets.n_rows + rng.choice(batch_sizes)
        retained = key_buckets.kept_at(spark, n_rows)
        key_buckets = retained.with_folder(str(batch_id), n_rows - retained.n_rows, [])
        max_folders = max(max_folders, len(key_buckets.folders))
        rows_written = rows_written + n_rows - retained.n_rows
    assert max_folders <= 20 and rows_written <= 6 * key_buckets.n_rows


def test_lookup_includes_small_appends_not_yet_bucketed(spark, database, root):
    database = Database(spark, str(root), small_table_bytes=10_000)
    for start, end in [(0, 5000), (5000, 5003), (5003, 5006)]:
        database.write({VISITED: Append(make_urls_df(spark, start, end).coalesce(1))})
    assert len(list(root.glob("*_keys-*"))) == 1
    assert_same_rows(
        exclude_existing_urls(database, make_urls_df(spark, 4990, 5010), VISITED),
        make_urls_df(spark, 5006, 5010),
    )


def test_buckets_reflect_latest_committed_table_state(spark, database):
    database.write({VISITED: Append(make_urls_df(spark, 0, 10))})
    database.write({VISITED: Replace(make_urls_df(spark, 5, 15))})
    with crash_before_commit(1), pytest.raises(SimulatedCrash):
        database.write({VISITED: Append(make_urls_df(spark, 15, 20))})
    assert_same_rows(
        database.read_matching(VISITED, make_urls_df(spark, 0, 20)),
        make_urls_df(spark, 5, 15),
    )


def test_bucketed_curation_matches_reference_model(database, tables, model):
    database.write({name: Replace(tables.read(name)) for name in (VISITED, ARTICLES)})
    job = Curation(
        settings.build_quality_gate(tables), settings.taxonomy(tables), RUN_TIME
    )
    verdicts_df = job.run(database, tables.read(FETCHES))
    assert_same_rows(
        verdicts_df.select("url", "reason"), model.gate(saved=True).items()
    )
    new_articles = [model.article(url) for url in model.accepted(saved=True)]
    assert_same_rows(
        database.read(ARTICLES), apply_upserts(model.articles, new_articles)
    )


def test_bucketed_out_of_order_writes_match_reference_model(database, tables, model):
    database.write({ARTICLES: Replace(tables.read(ARTICLES))})
    for batch_filter in ("write_id >= 80", "write_id < 80"):
        apply_out_of_order_writes(
            database, tables.read(ARTICLE_WRITES).filter(batch_filter)
        )
    assert_same_rows(read_current_rows(database, ARTICLES), model.article_upsert())
