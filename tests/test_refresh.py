"""Tests for refreshing stored articles from newer fetches."""

import hashlib

import pytest

from pagesheaf.cli import main
from pagesheaf.defaults import RUN_TIME
from pagesheaf.plans.crawling import refresh_stored_articles
from pagesheaf.schemas import ARTICLES, MIRROR
from pagesheaf.sources.database import Database
from tests.support.compare import assert_same_rows
from tests.support.faults import SimulatedCrash, crash_before_commit
from tests.support.odd_tables import START_TIME, make_settings_tables, write_tables


def text(word):
    return " ".join(["the", word] * 20)


def compute_content_hash(word):
    return hashlib.md5(text(word).encode()).hexdigest()


def article(name):
    return (
        f"https://ok.test/{name}",
        None,
        text(name),
        None,
        START_TIME,
        compute_content_hash(name),
    )


# Article name -> (latest fetch status, latest fetch body, expected outcome, mirror stores after the refresh).
CASES = {
    "gone": (410, "", "gone", ""),
    "renewed": (200, text("purée"), "Accepted", "Mill"),
    "second": (200, text("purée"), "Duplicate", "Old"),
    "moved": (200, text("gone"), "Duplicate", "Old"),
    "same": (200, text("same"), "unchanged", "Old|Quiet"),
    "down": (503, "", "failed", "Old"),
    "german": (200, "der " * 40, "Language", "Old"),
    "stub": (200, "the end", "Short", "Old"),
}


@pytest.fixture
def inputs(tmp_path):
    fetches = [
        (n, article(name)[0], 1, RUN_TIME, case[0], None, None, case[1])
        for n, (name, case) in enumerate(CASES.items())
    ]
    late_fetch = (99, article("same")[0], 1, START_TIME, 404, None, None, "")
    mirror_rows = [
        *(("Old", *article(name)) for name in CASES),
        ("Quiet", *article("same")),
        ("Mill", *article("purée")),
    ]
    tables = {
        "fetches": [*fetches, fetches[1], late_fetch],
        ARTICLES: list(map(article, CASES)),
        MIRROR: mirror_rows,
    }
    return write_tables(tmp_path / "inputs", {**make_settings_tables(), **tables})


def test_refresh_is_idempotent_and_recovers_from_crash(spark, inputs, tmp_path):
    output_dir = str(tmp_path / "database")
    with crash_before_commit(2), pytest.raises(SimulatedCrash):
        refresh_stored_articles(spark, inputs, output_dir)
    assert_same_rows(Database(spark, output_dir).read(ARTICLES), map(article, CASES))
    unaffected_folders = Database(spark, output_dir).folders(MIRROR, "Quiet")

    updates = {
        "gone": [None] * 5,
        "renewed": ["", text("purée"), "Mill", RUN_TIME, compute_content_hash("purée")],
    }
    expected = [
        (article(name)[0], case[2], *updates.get(name, article(name)[1:]), case[3])
        for name, case in CASES.items()
    ]
    for _ in range(2):
        assert_same_rows(refresh_stored_articles(spark, inputs, output_dir), expected)
    assert_same_rows(
        Database(spark, output_dir).read_store(MIRROR, "Mill").select("url"),
        [article("renewed")[:1]],
    )
    assert Database(spark, output_dir).folders(MIRROR, "Quiet") == unaffected_folders


def test_refresh_command_prints_outcome_counts(spark, inputs, tmp_path, capsys):
    assert (
        main(["refresh", "--inputs", inputs, "--database", str(tmp_path / "database")])
        == 0
    )
    assert "|Duplicate|    2|" in capsys.readouterr().out
