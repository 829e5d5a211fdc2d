"""Tests for reports and small jobs, using a few synthetic rows and hand-computed expected results."""

import hashlib
from datetime import datetime, timedelta

import pytest

from pagesheaf.jobs.curate import curate_documents
from pagesheaf.operators.taxonomy import Taxonomy
from pagesheaf.operators.whitelist import Whitelist
from pagesheaf.plans import classification, learning, pages, quality, store
from pagesheaf.sources.database import Database
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import write_tables

KEYWORDS = [("Farm", "soil"), ("Farm", "leaf"), ("Mill", "press"), ("Mill", "unused")]


def at(offset_seconds):
    return datetime(2025, 3, 1) + timedelta(seconds=offset_seconds)


def fetch(fetch_id, url, site_id, offset_seconds):
    return fetch_id, url, site_id, at(offset_seconds), 200, None, None, ""


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    articles = [
        ("a", None, "soil press worm", "Farm", at(0), "1"),
        ("b", None, "impressive worm", "Mill", at(1), "2"),
        ("c", None, "soil leaf worm", "Farm", None, "3"),
        ("d", None, "worm", "Farm", at(3), "4"),
    ]
    fetches = [
        *[fetch(1, "https://www.ok.test/a", 7, 0)] * 2,
        fetch(2, "https://www.ok.test/a", 7, 0.25),
        fetch(3, "https://ok.test/a", 7, 61),
        fetch(4, "https://book.test/", 8, 0),
        fetch(5, "https://other.example/", None, 0),
    ]
    tables = {
        "articles": articles,
        "article_writes": [
            (1, "a", None, None, None, "2", at(10)),
            (2, "a", None, None, None, "2", at(5)),
        ],
        "mirror_articles": [
            ("Farm", "a", "old", None, None, at(0), "1"),
            ("Mill", "a", "new", None, None, at(9), "2"),
            ("Mill", "b", "same hash", None, None, None, "2"),
            ("Farm", "c", "alone", None, None, None, "3"),
        ],
        "fetches": fetches,
        "category_keywords": KEYWORDS,
        "trusted_hosts": [("ok.test",)],
    }
    return write_tables(tmp_path_factory.mktemp("by_hand"), tables)


EXPECTED = {
    store.article_version_history: [
        ("a", 1, None, "1", 1, "url", at(0), at(10)),
        ("a", 2, 1, "2", 2, "both", at(10), at(5)),
        ("a", 3, 2, "2", None, None, at(5), None),
        ("b", 1, None, "2", 1, "hash", at(1), at(10)),
        ("c", 1, None, "3", None, None, None, None),
        ("d", 1, None, "4", None, None, at(3), None),
    ],
    store.restore_from_mirrors: [
        ("a", "new", None, None, at(9), "2", "Mill"),
        ("c", "alone", None, None, None, "3", "Farm"),
    ],
    pages.fetch_pace_audit: [(7, 3, 1, 250_000, 2), (8, 1, 0, None, 1)],
    classification.keyword_hit_report: [
        ("Farm", "soil", 2, 2, 0),
        ("Farm", "leaf", 1, 1, 0),
        ("Mill", "press", 2, 1, 2),
        ("Mill", "unused", 0, 0, 0),
    ],
    classification.category_tie_report: [("Mill", "Farm", 1, 0.5)],
    quality.whitelist_gap_report: [
        ("www.ok.test", "ok.test", "www", 1, 2),
        ("book.test", "ok.test", "lookalike", 1, 1),
    ],
    learning.suggest_keywords: [("Farm", "worm", 1, 3, 1, (4 / 5) / (2 / 3))],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED[query])


def test_curate_documents_keeps_first_eligible_duplicate(spark, tmp_path):
    rows = [
        (1, "u1", "Good SOIL, here", "de", "good"),
        (2, "u2", "Good SOIL, here", "en", "bad"),
        (3, "u3", "Good  soil, here*", None, "GOOD"),
        (4, "u4", "good soil, here", "en", "good"),
        (5, "u5", "too short", "en", "good"),
        (6, "u6", "nothing of note", "en", "good"),
        (7, "u7", None, "en", None),
    ]
    documents_df = spark.createDataFrame(
        rows, ["doc_id", "url", "text", "lang", "source"]
    )
    settings = Whitelist.of(spark, [("good",)]), Taxonomy.of(spark, KEYWORDS)
    curated_df = curate_documents(
        Database(spark, str(tmp_path)), documents_df, *settings, min_length=10
    )
    expected = [
        (3, "u3", "good soil, here", "Farm"),
        (6, "u6", "nothing of note", "Uncategorized"),
    ]
    assert_same_rows(
        curated_df,
        [(*row, hashlib.md5(row[2].encode()).hexdigest()) for row in expected],
    )
