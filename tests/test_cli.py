"""End-to-end tests for the command-line interface."""

import shutil
import sqlite3
from contextlib import closing

import pytest

from pagesheaf.cli import main, get_named_queries
from pagesheaf.schemas import ARTICLES, MIRROR, QUEUE, VISIT_LOG, VISITED
from pagesheaf.sources.database import Database
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture
def inputs(tmp_path):
    """Return an input directory with a fetch log and settings tables, but no saved crawl state."""
    table_names = ("fetches", "category_keywords", "trusted_hosts", "function_words")
    tables = generate_edge_case_tables(seed=1)
    return write_tables(
        tmp_path / "inputs", {name: tables[name] for name in table_names}
    )


def test_crawl_mirror_export_and_import(spark, inputs, model, tmp_path, capsys):
    start_urls = model.accepted()[5::-1]
    (tmp_path / "starts.txt").write_text("\n\n".join(start_urls))
    db_path = str(tmp_path / "crawl")
    start_list = str(tmp_path / "starts.txt")
    options = [
        "--inputs",
        inputs,
        "--start-list",
        start_list,
        "--mirror",
        "--max-depth",
        "0",
    ]
    assert main(["crawl", "--database", db_path, *options]) == 0
    assert main(["export", "--database", db_path, "--output", str(tmp_path)]) == 0
    assert (
        main(
            [
                "import",
                str(tmp_path / "export-00001"),
                "--database",
                str(tmp_path / "copy"),
            ]
        )
        == 0
    )
    assert main(["status", "--database", db_path]) == 0

    stdout = capsys.readouterr().out
    crawl_db = Database(spark, db_path)
    assert "Articles stored: 6" in stdout and "articles: 6 rows" in stdout
    assert [
        row["url"] for row in crawl_db.read(VISIT_LOG).orderBy("id").collect()
    ] == start_urls
    assert_same_rows(
        Database(spark, str(tmp_path / "copy")).read(MIRROR).drop("store_name"),
        crawl_db.read(ARTICLES),
    )


def test_curate_split_and_query(spark, inputs, model, tmp_path, capsys):
    db_path = str(tmp_path / "crawl")
    assert main(["curate", "--database", db_path, "--inputs", inputs]) == 0
    assert (
        main(
            [
                "split",
                db_path,
                "--output",
                str(tmp_path / "stores"),
                "--tables",
                ARTICLES,
                "--sqlite",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "query",
                "classify_articles",
                "--inputs",
                db_path,
                "--save",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert "Skipped tables: none" in capsys.readouterr().out
    assert (tmp_path / "stores" / "export-00001" / "Mill.db").exists()
    classified_df = spark.read.parquet(str(tmp_path / "result")).select(
        "url", "category"
    )
    assert_same_rows(
        classified_df,
        [(article.url, article.category) for article in model.curate_snapshot()],
    )


@pytest.mark.parametrize(
    ("kind", "source", "written"),
    [
        ("curate", "fetches", "articles"),
        ("links", "fetches", "discovered_urls"),
        ("urls", "fetches", "first_seen_urls"),
        ("health", "fetches", "fetch_health"),
        ("writes", "article_writes", "articles"),
        ("notes", "reader_notes", "reader_notes"),
    ],
)
def test_each_stream_populates_its_output_table(
    spark, inputs, odd_dir, tmp_path, kind, source, written
):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{odd_dir}/{source}.parquet", tmp_path / "landing")
    options = [
        "--landing",
        str(tmp_path / "landing"),
        "--inputs",
        inputs,
        "--database",
        str(tmp_path / "crawl"),
    ]
    assert main(["stream", kind, *options]) == 0
    assert not Database(spark, str(tmp_path / "crawl")).read(written).isEmpty()


def test_query_updates_database_in_place(spark, tables, tmp_path, capsys):
    tables.start_database(str(tmp_path), QUEUE, VISITED)
    options = [
        "--inputs",
        str(tmp_path),
        "--output",
        str(tmp_path),
        "--set",
        "batch_size=3",
    ]
    assert main(["query", "frontier_next_batch", *options]) == 0
    assert (
        Database(spark, str(tmp_path)).read(VISITED).count()
        == tables.read(VISITED).count() + 3
    )
    assert main(["query", "frontier_backlog", *options]) == 1
    assert "takes no batch_size, output_dir" in capsys.readouterr().err


def test_sqlite_files_are_split_and_merged(spark, tmp_path):
    source = tmp_path / "crawl.db"
    with closing(sqlite3.connect(source)) as connection:
        connection.execute(
            "CREATE TABLE articles AS SELECT 'a' AS url, 'x,x' AS category, '1' AS hash"
        )
    assert main(["split-sqlite", str(source), "--output", str(tmp_path / "files")]) == 0
    assert (
        main(
            [
                "split",
                str(source),
                "--output",
                str(tmp_path / "stores"),
                "--append",
                "--key",
                ARTICLES,
                "url",
            ]
        )
        == 0
    )
    assert main(["merge", str(tmp_path), "--database", str(tmp_path / "merged")]) == 0
    assert (tmp_path / "files" / "x.db").exists()
    assert_same_rows(
        Database(spark, str(tmp_path / "stores")).read(ARTICLES),
        [("x", "a", "x,x", "1")],
    )
    assert_same_rows(Database(spark, str(tmp_path / "merged")).read(VISITED), [("a",)])


def test_missing_source_exits_with_error_message(spark, tmp_path, capsys):
    assert (
        main(["split", str(tmp_path / "nowhere"), "--output", str(tmp_path / "stores")])
        == 1
    )
    assert "Source not found" in capsys.readouterr().err


def test_every_named_query_has_docstring():
    assert all(query.__doc__ for query in get_named_queries().values())
