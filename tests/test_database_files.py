"""Tests for splitting and merging multiple SQLite databases, using row-by-row SQLite operations as the reference."""

import sqlite3
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pagesheaf.operators.stores import find_category_column
from pagesheaf.plans import crawling, splitting
from pagesheaf.schemas import SKIPPED_FILES
from pagesheaf.sources.database import Database
from tests.support.compare import assert_same_rows
from tests.support.model import parse_category_names, store_name

_STATE_TABLES_SQL = """
CREATE TABLE articles (url, title, content, category, scraped_date, hash);
CREATE TABLE visited_urls (url); CREATE TABLE pending_urls (id, url, depth);
"""
SYNTHETIC_DATABASES = {
    10: f"""{_STATE_TABLES_SQL}
        INSERT INTO articles VALUES ('a', 'ten', '', 'x', '2025-01-01 00:00:00', '1'),
            ('b', NULL, NULL, 7, 'soon', NULL), (NULL, NULL, NULL, NULL, '2026-01-01 00:00:00', '1');
        INSERT INTO pending_urls VALUES (1, 'q', 3), (2, 'c', 0), (3, 'r', 1), (4, NULL, 0);""",
    9: f"""{_STATE_TABLES_SQL}
        INSERT INTO articles VALUES ('a', 'nine', '', 'x', '2025-01-01 00:00:00', '2'), ('c', '', '', '', NULL, '2'),
            ('d', '', '', x'78ff2c79', '2025-02-30 00:00:00', NULL);
        INSERT INTO visited_urls VALUES ('v'), ('v'); INSERT INTO pending_urls VALUES (20, 'q', 2), (3, 's', 0);
        CREATE TABLE "order" (code UNIQUE, TAGS); INSERT INTO "order" VALUES (NULL, 'x,x'), (1, 'x,x');
        CREATE VIEW seen AS SELECT * FROM articles;""",
}


@pytest.fixture(scope="module")
def made_up_dir(tmp_path_factory):
    bodies = {1: b"", 2: b"made-up damage " * 100}
    for db_id, script in SYNTHETIC_DATABASES.items():
        bodies[db_id] = (
            sqlite3.connect(":memory:").executescript(script).connection.serialize()
        )
    bodies[3] = bodies[9][:5000]
    folder = tmp_path_factory.mktemp("databases")
    pq.write_table(
        pa.table({"db_id": list(bodies), "body": list(bodies.values())}),
        folder / "database_files.parquet",
    )
    return str(folder)


@pytest.fixture(params=["sample", "made_up"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def open_databases(folder):
    """Yield ``(db_id, connection, {table: ddl})`` for each readable database file, ordered by ``db_id``."""
    for file in (
        pq.read_table(f"{folder}/database_files.parquet").sort_by("db_id").to_pylist()
    ):
        db = sqlite3.connect(":memory:")
        try:
            db.deserialize(file["body"] or b"no bytes")
            yield file["db_id"], db, dict(
                db.execute("SELECT name, sql FROM sqlite_schema WHERE type = 'table'")
            )
        except sqlite3.DatabaseError:
            continue


def test_split_matches_sqlite_reference(spark, folder):
    expected = []
    for db_id, db, tables in open_databases(folder):
        for table, ddl in tables.items():
            columns = db.execute(
                "SELECT name, pk FROM pragma_table_info(?)", (table,)
            ).fetchall()
            column_names = [name for name, _ in columns]
            write_counts = Counter()
            store_cursors = {}
            if not (category_column := find_category_column(column_names)):
                continue
            for row in db.execute(f"SELECT * FROM `{table}`"):
                cell = row[column_names.index(category_column)]
                text = (
                    cell.decode(errors="ignore")
                    if isinstance(cell, bytes)
                    else "" if cell is None else str(cell)
                )
                for name in map(store_name, parse_category_names(text)):
                    if name not in store_cursors:
                        store_cursors[name] = sqlite3.connect(":memory:").execute(ddl)
                    store_cursors[name].execute(
                        f"REPLACE INTO `{table}` VALUES ({', '.join('?' * len(row))})",
                        row,
                    )
                    write_counts[name] += 1
            primary_key = ",".join(
                name
                for name, pk_index in sorted(columns, key=lambda column: column[1])
                if pk_index
            )
            for name, cursor in store_cursors.items():
                rows, by_type = cursor.execute(
                    f"SELECT * FROM `{table}`"
                ).fetchall(), defaultdict(list)
                for value in (value for row in rows for value in row):
                    by_type[type(value)].append(value)
                stats = (
                    sum(map(len, by_type[str])),
                    sum(map(len, by_type[bytes])),
                    max(by_type[int], default=None),
                )
                expected.append(
                    (
                        db_id,
                        name,
                        table,
                        primary_key,
                        write_counts[name],
                        len(rows),
                        *stats,
                    )
                )
    assert_same_rows(splitting.split_sqlite_database(spark, folder), expected)


def test_merge_deduplicates_rows_and_skips_corrupt_files(spark, made_up_dir, tmp_path):
    null_article_fields = (None,) * 5
    expected = [
        ("a", "stored", "ten", "", "x", datetime(2025, 1, 1), "1", None, None),
        ("b", "stored", None, None, "7", None, None, None, None),
        ("d", "stored", "", "", "x,y", None, None, None, None),
        ("c", "visited", *null_article_fields, None, None),
        ("v", "visited", *null_article_fields, None, None),
        ("s", "queued", *null_article_fields, 1, 0),
        ("q", "queued", *null_article_fields, 2, 2),
        ("r", "queued", *null_article_fields, 3, 1),
    ]
    assert_same_rows(
        crawling.merge_crawl_databases(spark, made_up_dir, str(tmp_path)), expected
    )
    assert_same_rows(
        Database(spark, str(tmp_path)).read(SKIPPED_FILES).select("file"), zip("123")
    )


def test_merging_samples_preserves_all_urls_and_crawl_can_resume(
    spark, sample_dir, tmp_path
):
    merged = crawling.merge_crawl_databases(spark, sample_dir, str(tmp_path)).collect()
    state_tables = {"articles", "visited_urls", "pending_urls"}
    tables = (
        (db, name)
        for _, db, names in open_databases(sample_dir)
        for name in state_tables.intersection(names)
    )
    cursors = (db.execute(f"SELECT url FROM {name}") for db, name in tables)
    assert sorted(row.url for row in merged) == sorted(
        {url for cursor in cursors for (url,) in cursor} - {None}
    )
    assert max(Counter(row.hash for row in merged if row.hash).values()) == 1
    assert not crawling.frontier_advance(spark, sample_dir, str(tmp_path)).isEmpty()
