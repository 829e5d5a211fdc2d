"""Tests for splitting each source type into stores, and for SQLite import and export."""

import sqlite3
from contextlib import closing
from datetime import datetime
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql.functions import array_contains, col, lit, repeat, when

from pagesheaf.jobs import exchange, split
from pagesheaf.schemas import (
    ARTICLE_KEYS,
    ARTICLES,
    ATTACHMENTS,
    MIRROR,
    QUEUE,
    VISITED,
)
from pagesheaf.sources import sqlite_tasks
from pagesheaf.sources.database import Database
from pagesheaf.sources.sqlite import SqliteFiles, StoredTable, write_store_files
from tests.support.compare import assert_same_rows

SYNTHETIC_DATABASE_SQL = """
PRAGMA journal_mode = WAL;
CREATE TABLE articles (
    url TEXT PRIMARY KEY, title, content TEXT, category TEXT, scraped_date TIMESTAMP, hash TEXT UNIQUE
);
INSERT INTO articles VALUES ('a', '', NULL, 'Mill, Farm', '2025-03-09 02:30:00', '1'), ('b', 7, 'ぬ🌱', NULL, NULL, '2');
CREATE TABLE pending_urls (id INTEGER PRIMARY KEY AUTOINCREMENT, url TEXT UNIQUE, depth INTEGER);
INSERT INTO pending_urls VALUES (5, 'c', 1);
CREATE TABLE "my ""list"".v2" ("a.b" INT, "n `o`" REAL, Tags TEXT, data BLOB, PRIMARY KEY ("a.b", Tags)) WITHOUT ROWID;
INSERT INTO "my ""list"".v2" VALUES (1, 2, 'Mill|Mill', x'00ff');
CREATE TABLE optional_key (code TEXT UNIQUE, tag TEXT);
INSERT INTO optional_key VALUES (NULL, 'Mill'), (NULL, 'Mill'), ('x', 'Mill');
"""


def query(path, sql):
    with closing(sqlite3.connect(path)) as connection:
        return connection.execute(sql).fetchall()


@pytest.fixture
def sqlite_file(tmp_path):
    path = tmp_path / "my crawl #1.db"
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(SYNTHETIC_DATABASE_SQL)
    return path


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        split.split_source(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError, match="nowhere"):
        exchange.import_stores(
            Database(spark, str(tmp_path / "out")), str(tmp_path / "nowhere")
        )


def test_split_writes_nothing_when_all_tables_are_skipped(spark, odd_dir, tmp_path):
    result = split.split_source(
        spark, odd_dir, str(tmp_path / "out"), names=[QUEUE, VISITED]
    )
    assert (result.skipped, result.n_stores, result.report.count()) == (
        [QUEUE, VISITED],
        0,
        0,
    )
    assert not (tmp_path / "out").exists()


def test_stores_preserve_source_schema_and_values(spark, odd_dir, tables, tmp_path):
    split.split_source(spark, odd_dir, str(tmp_path), names=[ATTACHMENTS, MIRROR])
    database = Database(spark, str(tmp_path))
    source_df = tables.discover(ATTACHMENTS)
    assert (
        spark.read.parquet(*database.folders(ATTACHMENTS, "Mill")).dtypes
        == source_df.dtypes
    )
    assert_same_rows(
        database.read_store(ATTACHMENTS, "Mill"),
        source_df.filter(array_contains("topics", "Mill")),
    )
    assert database.read_store(MIRROR, "Mill").dtypes == tables.discover(MIRROR).dtypes


def test_split_rejects_same_source_and_output_path(spark, tables, tmp_path):
    tables.start_database(str(tmp_path), ARTICLES)
    with pytest.raises(ValueError, match="folder of its own"):
        split.split_source(spark, str(tmp_path), str(tmp_path))


def test_sqlite_split_and_export_preserve_rows_and_keys(spark, sqlite_file, tmp_path):
    output = str(tmp_path / "out")
    for _ in range(2):
        result = split.split_source(
            spark, str(sqlite_file), output, include_uncategorized=True
        )
    export_uri = exchange.export_stores(
        spark, split.get_stored_tables(Database(spark, output)), output
    )
    export_dir = Path(export_uri.removeprefix("file:"))
    assert result.n_stores == 3
    assert sorted(path.name for path in export_dir.glob("*.db")) == [
        "Farm.db",
        "Mill.db",
        "Uncategorized.db",
    ]
    assert query(
        export_dir / "Farm.db", "SELECT name FROM sqlite_schema WHERE type = 'table'"
    ) == [("articles",)]
    article = ("a", "", None, "Mill, Farm", "2025-03-09 02:30:00", "1")
    assert query(export_dir / "Farm.db", "SELECT * FROM articles") == [article]
    assert query(export_dir / "Mill.db", 'SELECT * FROM "my ""list"".v2"') == [
        (1, 2.0, "Mill|Mill", b"\x00\xff")
    ]
    assert query(
        export_dir / "Mill.db", "SELECT code FROM optional_key ORDER BY code"
    ) == [(None,), (None,), ("x",)]
    assert query(export_dir / "Uncategorized.db", "SELECT * FROM pending_urls") == [
        (5, "c", 1)
    ]
    assert SqliteFiles.at(spark, export_uri).keys(ARTICLES) == ARTICLE_KEYS


def test_stores_preserve_sqlite_ddl_and_type_mismatched_values(spark, tmp_path):
    ddl = "CREATE TABLE loose (n INTEGER NOT NULL DEFAULT 7, at TIMESTAMP, untyped, tag TEXT CHECK (tag != ''))"
    rows = [
        (1, "yesterday", 5, "a"),
        ("n/a", "2025-01-01 00:00:00", None, "a"),
        (2.5, 1700000000, 6, "a"),
    ]
    with closing(
        sqlite3.connect(tmp_path / "source.db", autocommit=True)
    ) as connection:
        connection.execute(ddl)
        connection.executemany("INSERT INTO loose VALUES (?, ?, ?, ?)", rows)
    split.split_source(spark, str(tmp_path / "source.db"), str(tmp_path / "out"))
    exchange.export_stores(
        spark,
        split.get_stored_tables(Database(spark, str(tmp_path / "out"))),
        str(tmp_path),
    )
    assert query(
        tmp_path / "export-00001" / "a.db", "SELECT sql FROM sqlite_schema"
    ) == [(ddl,)]
    assert_same_rows(
        query(tmp_path / "export-00001" / "a.db", "SELECT * FROM loose"), rows
    )


def test_dates_declared_as_text_are_imported_as_timestamps(spark, tmp_path):
    query(
        tmp_path / "Mill.db",
        "CREATE TABLE articles AS SELECT 'a' AS url, '2025-03-09 02:30:00' AS scraped_date",
    )
    database = Database(spark, str(tmp_path / "out"))
    exchange.import_stores(database, str(tmp_path))
    assert_same_rows(
        database.read(MIRROR), [("Mill", "a", datetime(2025, 3, 9, 2, 30))]
    )


def test_sqlite_crawl_is_imported_in_resumable_state(spark, sqlite_file, tmp_path):
    database = Database(spark, str(tmp_path / "out"))
    exchange.import_crawl(database, str(sqlite_file))
    assert_same_rows(database.read(QUEUE), [(5, "c", 1, None, None)])
    expected = [
        ("a", "", None, "Mill, Farm", datetime(2025, 3, 9, 2, 30), "1"),
        ("b", "7", "ぬ🌱", None, None, "2"),
    ]
    assert_same_rows(database.read(ARTICLES), expected)
    assert [path.name for path in tmp_path.glob("*.db*")] == [sqlite_file.name]


def test_store_defaults_to_one_file_and_volumes_round_trip_with_range_reads(
    spark, tmp_path
):
    store_col = when(col("id") % 10 > 0, "_big_100%").otherwise("007")
    df = spark.range(3000).select(
        store_col.alias("store"), "id", repeat(lit("x"), 100).alias("text")
    )
    report_df = write_store_files(
        {"t": StoredTable(df, "store")}, str(tmp_path / "whole")
    )
    assert sorted(row["file"] for row in report_df.collect()) == [
        "007.db",
        "_big_100%.db",
    ]
    assert query(tmp_path / "whole" / "_big_100%.db", "SELECT count(*) FROM t") == [
        (2700,)
    ]

    write_store_files(
        {"t": StoredTable(df, "store", (("id",),))},
        str(tmp_path / "out"),
        bytes_per_volume=120_000,
    )
    file_names = sorted(path.name for path in (tmp_path / "out").glob("*.db"))
    assert file_names == [
        "007.db",
        "_big_100% (volume 2).db",
        "_big_100% (volume 3).db",
        "_big_100%.db",
    ]
    assert_same_rows(
        SqliteFiles.at(spark, str(tmp_path / "out"), bytes_per_task=30_000).read(
            "t", "store"
        ),
        df,
    )
    with pytest.raises(FileExistsError):
        write_store_files({"t": StoredTable(df, "store")}, str(tmp_path / "out"))


def test_read_merges_schemas_across_files(spark, tmp_path):
    query(tmp_path / "old.db", "CREATE TABLE t AS SELECT 'x' AS a")
    query(tmp_path / "new.db", "CREATE TABLE t AS SELECT 'z' AS b, 'y' AS a")
    df = SqliteFiles.at(spark, str(tmp_path)).read("t", "store")
    assert_same_rows(
        df.select("store", "a", "b"), [("old", "x", None), ("new", "y", "z")]
    )


def test_remote_file_is_opened_in_memory(sqlite_file, monkeypatch):
    remote_fs = SubTreeFileSystem(str(sqlite_file.parent.parent), LocalFileSystem())
    monkeypatch.setattr(sqlite_tasks, "locate", lambda folder: (remote_fs, folder))
    with closing(
        sqlite_tasks.open_file(sqlite_file.parent.name, sqlite_file.name)
    ) as connection:
        assert connection.execute("SELECT count(*) FROM articles").fetchone() == (2,)


def test_store_names_over_filename_limit_round_trip_without_collisions(spark, tmp_path):
    df = spark.createDataFrame(
        [("🌱" * 199 + suffix, suffix) for suffix in "ab"], "store string, value string"
    )
    write_store_files({"t": StoredTable(df, "store")}, str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/*.db"))) == 2
    assert_same_rows(
        SqliteFiles.at(spark, str(tmp_path / "out")).read("t", "store"), df
    )


def test_without_rowid_table_supports_range_reads(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "a.db")) as connection, connection:
        connection.execute("CREATE TABLE t (name TEXT PRIMARY KEY) WITHOUT ROWID")
        connection.executemany(
            "INSERT INTO t VALUES (?)", rows := [(f"name {i}",) for i in range(2001)]
        )
    assert_same_rows(
        SqliteFiles.at(spark, str(tmp_path / "a.db"), bytes_per_task=5000).read("t"),
        rows,
    )


def test_mixed_type_column_preserves_value_types(spark, tmp_path):
    values = [9007199254740993, 0.5, 7, "7", "text", b"text\0", None]
    with closing(sqlite3.connect(tmp_path / "source.db")) as connection, connection:
        connection.execute("CREATE TABLE mixed (value, tag)")
        connection.executemany(
            "INSERT INTO mixed VALUES (?, ?)",
            zip(values, [7, "7", b"7", 7, "7", b"7", "[7]"]),
        )
    split.split_source(spark, str(tmp_path / "source.db"), str(tmp_path / "out"))
    exchange.export_stores(
        spark,
        split.get_stored_tables(Database(spark, str(tmp_path / "out"))),
        str(tmp_path),
    )
    exchange.split_sqlite_file(
        spark, str(tmp_path / "source.db"), str(tmp_path / "direct")
    )
    for folder in ("export-00001", "direct"):
        exported_rows = query(tmp_path / folder / "7.db", "SELECT value FROM mixed")
        assert sorted(repr(value) for (value,) in exported_rows) == sorted(
            map(repr, values)
        )


def test_invalid_sqlite_file_raises_value_error(spark, tmp_path):
    (tmp_path / "a.db").write_text("made-up damage " * 100)
    with pytest.raises(ValueError, match="a.db is not a readable SQLite file"):
        exchange.split_sqlite_file(spark, str(tmp_path / "a.db"), str(tmp_path / "out"))


def test_second_source_upserts_keyed_tables_and_appends_to_keyless_tables(
    spark, tmp_path
):
    sources = {
        "first": [(1, "old", "a,a"), (2, "old", "b")],
        "second": [(1, "new", "a,c")],
    }
    output = str(tmp_path / "out")
    keys = {"keyed": [["id"]]}
    for name, rows in sources.items():
        for table in ("keyed", "keyless"):
            spark.createDataFrame(rows, ["id", "age", "tags"]).write.parquet(
                f"{tmp_path}/{name}/{table}.parquet"
            )
        split.split_source(spark, str(tmp_path / name), output, keys=keys, append=True)
    database = Database(spark, output)
    expected_keyed_rows = [("a", 1, "new"), ("b", 2, "old"), ("c", 1, "new")]
    assert_same_rows(database.read("keyed").drop("tags"), expected_keyed_rows)
    assert_same_rows(
        database.read("keyless").drop("tags"),
        [*expected_keyed_rows, ("a", 1, "old"), ("a", 1, "old")],
    )
    with pytest.raises(ValueError, match="key columns"):
        split.split_source(
            spark, str(tmp_path / "first"), output, keys={"keyed": [["nothing"]]}
        )


def test_invalid_utf8_text_preserves_bytes_and_type(spark, tmp_path):
    # The malformed text is synthetic test data.
    query(
        tmp_path / "source.db",
        "CREATE TABLE t AS SELECT CAST(x'61FF62' AS TEXT) AS value, 'a' AS tag",
    )
    split.split_source(spark, str(tmp_path / "source.db"), str(tmp_path / "out"))
    exchange.export_stores(
        spark,
        split.get_stored_tables(Database(spark, str(tmp_path / "out"))),
        str(tmp_path),
    )
    exchange.split_sqlite_file(
        spark, str(tmp_path / "source.db"), str(tmp_path / "direct")
    ).collect()
    for folder in ("export-00001", "direct"):
        assert query(
            tmp_path / folder / "a.db", "SELECT hex(value), typeof(value) FROM t"
        ) == [("61FF62", "text")]
