"""Tests that writes neither read nor rewrite unaffected store partitions."""

import json
from pathlib import Path

import pytest

from pagesheaf.defaults import RUN_TIME
from pagesheaf.jobs.mirror import apply_writes_to_mirror, mirror_new_articles
from pagesheaf.jobs.split import SourceTable, split_source, split_tables
from pagesheaf.schemas import ARTICLE_WRITES, ARTICLES, MIRROR, SCHEMAS
from pagesheaf.sources.database import Database, Replace
from pagesheaf.sources.upserts import compact_tables
from tests.support.compare import assert_same_rows


def article(url, category, digest):
    return url, "title", "content", category, RUN_TIME, digest


def corrupt_store_files(database, table_name, store):
    """Corrupt the store's Parquet files so that any job reading them fails."""
    for folder in database.folders(table_name, store):
        for file in Path(folder.removeprefix("file:")).glob("*.parquet"):
            file.write_bytes(b"broken")


@pytest.fixture(params=[0, 2**20], ids=["large", "small"])
def mirror(request, spark, tmp_path):
    database = Database(spark, str(tmp_path), small_table_bytes=request.param)
    rows = [
        (store, *article(url, store, f"hash of {url}"))
        for store in ("Mill", "Farm", "Trade")
        for url in "abc"
    ]
    database.write(
        {MIRROR: Replace(spark.createDataFrame(rows, SCHEMAS[MIRROR]), "store_name")}
    )
    corrupt_store_files(database, MIRROR, "Trade")
    return database


def as_writes(database, articles):
    rows = [
        (i, url, title, text, category, digest, ts)
        for i, (url, title, text, category, ts, digest) in enumerate(articles)
    ]
    apply_writes_to_mirror(
        database, database.spark.createDataFrame(rows, SCHEMAS[ARTICLE_WRITES])
    )


def as_crawled(database, articles):
    mirror_new_articles(
        database, database.spark.createDataFrame(articles, SCHEMAS[ARTICLES])
    )
    compact_tables(database)


@pytest.mark.parametrize("write", [as_writes, as_crawled])
def test_only_stores_with_superseded_rows_are_rewritten(mirror, write):
    folders_before = {
        store: mirror.folders(MIRROR, store) for store in ("Mill", "Farm", "Trade")
    }
    updates = [
        article("a", "Mill", "hash of b"),
        article("d", "Farm", "hash of d"),
        article("a", "New", "hash of a"),
    ]
    write(mirror, updates)
    assert_same_rows(
        mirror.read_store(MIRROR, "Mill"),
        [updates[0], article("c", "Mill", "hash of c")],
    )
    assert_same_rows(mirror.read_store(MIRROR, "Farm").select("url"), zip("abcd"))
    assert_same_rows(mirror.read_store(MIRROR, "New"), [updates[2]])
    assert {*folders_before["Farm"], *folders_before["Trade"]} < set(
        mirror.folders(MIRROR)
    )
    stale_folders = [
        folder for folder in mirror.unused_folders() if "_store=" in folder
    ]
    assert stale_folders[:1] == folders_before["Mill"] and all(
        "_store=Mill" in folder for folder in stale_folders
    )


def test_incremental_split_and_report_skip_unaffected_stores(spark, tmp_path):
    def append_source(source, rows, columns):
        spark.createDataFrame(rows, columns).write.parquet(
            f"{tmp_path}/{source}/t.parquet"
        )
        return split_source(
            spark,
            f"{tmp_path}/{source}",
            f"{tmp_path}/out",
            keys={"t": [["id"]]},
            append=True,
        ).report

    append_source("first", [(1, "a,b,c"), (2, "a")], ["id", "tags"])
    corrupt_store_files(Database(spark, f"{tmp_path}/out"), "t", "c")
    assert_same_rows(
        append_source("second", [(1, "a", "new")], ["id", "tags", "note"]),
        [("a", "t", "tags", 1, 2)],
    )
    stored_df = Database(spark, f"{tmp_path}/out").read("t", stores=["a", "b"])
    assert_same_rows(
        stored_df, [("a", 1, "a", "new"), ("a", 2, "a", None), ("b", 1, "a,b,c", None)]
    )


def test_type_widening_rewrites_all_stores(spark, tmp_path):
    database = Database(spark, str(tmp_path))
    for row, size_type in (((1, 7, "a,b"), "bigint"), ((1, 0.5, "a"), "double")):
        df = spark.createDataFrame([row], f"id int, size {size_type}, tags string")
        split_tables(database, [SourceTable("t", df, (("id",),))])
    assert_same_rows(
        database.read("t").select("store_name", "size"), [("a", 0.5), ("b", 7.0)]
    )


def test_commit_listing_parent_folders_supports_per_store_reads(
    spark, mirror, tmp_path
):
    commit = json.loads((tmp_path / "_commits" / "00000001.json").read_text())
    metadata = {
        key: commit["tables"][MIRROR][key]
        for key in ("schema", "store_column", "folders", "size", "long_names")
    }
    commit["tables"][MIRROR] = metadata | {
        "folders": [metadata["folders"][0].partition("/")[0]]
    }
    (tmp_path / "_commits" / "00000002.json").write_text(json.dumps(commit))
    assert Database(spark, str(tmp_path)).read_store(MIRROR, "Mill").count() == 3
