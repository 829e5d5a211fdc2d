"""Tests for live HTTP fetching. All responses are mocked, so no network requests are made."""

import io
from email.message import Message
from http.client import HTTPResponse
from itertools import pairwise
from types import SimpleNamespace
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from pagesheaf.defaults import RUN_TIME
from pagesheaf.jobs.crawl import CrawlJob
from pagesheaf.jobs.page_sources import LiveWeb
from pagesheaf.plans import settings
from pagesheaf.schemas import ARTICLES, FETCHES, START_URLS
from pagesheaf.sources import web
from tests.support.compare import assert_same_rows
from tests.support.faults import SimulatedCrash, crash_before_commit


def headers(content_type):
    message = Message()
    message["Content-Type"] = content_type
    return message


def test_response_is_decoded_with_declared_charset(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.full_url, timeout) == ("https://ok.test/a%20%C3%B1%20?q=1", 10)
        return addinfourl(
            io.BytesIO(b"a\xf1o"),
            headers("text/html; charset=latin-1"),
            request.full_url,
            200,
        )

    monkeypatch.setattr(web.request, "urlopen", fake_urlopen)
    response = web.http_get("https://ok.test/a ñ%20?q=1", 10)
    assert (
        response["http_status"],
        response["html"],
        response["content_language"],
    ) == (200, "año", None)


@pytest.mark.parametrize(
    ("error", "status"),
    [
        (
            HTTPError(
                "https://ok.test",
                404,
                "",
                headers("text/html; charset=nonsense"),
                io.BytesIO(b"gone"),
            ),
            404,
        ),
        (URLError("no such host"), None),
        (TimeoutError(), None),
    ],
)
def test_failed_requests_return_rows_instead_of_raising(monkeypatch, error, status):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(web.request, "urlopen", failing_urlopen)
    assert web.http_get("https://ok.test", 10).get("http_status") == status


@pytest.mark.parametrize(
    ("rest", "expected"),
    [
        (b"Content-Length: 5\r\n\r\nwhole", (200, "whole")),
        (
            b"Transfer-Encoding: chunked\r\n\r\n2\r\nwh\r\n3\r\nole\r\n0\r\n\r\n",
            (200, "whole"),
        ),
        (b"Content-Length: 8\r\n\r\ntoo long", (200, None)),
        (b"\r\nof unknown length", (200, None)),
        (b"Content-Length: 5\r\n\r\ncut", (None, None)),
        (b"Transfer-Encoding: chunked\r\n\r\n5\r\ncut", (None, None)),
    ],
)
def test_body_is_logged_only_if_complete_and_within_size_limit(
    monkeypatch, rest, expected
):
    raw_response = HTTPResponse(
        SimpleNamespace(makefile=lambda mode: io.BytesIO(b"HTTP/1.1 200 OK\r\n" + rest))
    )
    raw_response.begin()
    monkeypatch.setattr(web.request, "urlopen", lambda request, timeout: raw_response)
    response = web.http_get("https://ok.test", 10, max_body_bytes=5)
    assert (response.get("http_status"), response.get("html")) == expected


def test_body_size_is_unlimited_unless_configured(monkeypatch):
    body = b"x" * (32 * 2**20 + 1)
    monkeypatch.setattr(
        web.request,
        "urlopen",
        lambda req, timeout: addinfourl(io.BytesIO(body), Message(), "", 200),
    )
    for limit, expected_html in ((None, body.decode()), (len(body) - 1, None)):
        client = web.WebClient(pause_seconds=0, max_body_bytes=limit)
        assert client._fetch_one({"url": "https://ok.test"})["html"] == expected_html


@pytest.mark.parametrize(
    "url", ["file:///etc/hostname", "ftp://ok.test/a", "", "http://[broken/"]
)
def test_only_http_urls_are_requested(monkeypatch, url):
    monkeypatch.setattr(
        web.request, "urlopen", lambda *_, **__: pytest.fail("requested")
    )
    assert web.http_get(url, 10) == {}


def test_fetch_is_ordered_and_rate_limited_per_site_and_resumes_after_crash(
    spark, tables
):
    urls = [
        f"https://{host}/{i}"
        for i in range(3)
        for host in ("ok.test", "WWW.ok.test:81")
    ]
    urls.append("https://b.test")
    queue_df = spark.createDataFrame(enumerate(urls), ["id", "url"])
    client = web.WebClient(
        get=lambda url, timeout: {"http_status": 200, "html": url}, pause_seconds=0.1
    )
    source = LiveWeb(tables.start_database(None), client, urls_per_site=4)
    with crash_before_commit(2), pytest.raises(SimulatedCrash):
        source.fetch(queue_df)
    assert source.database.read(FETCHES).count() == 5

    source.fetch(queue_df)
    fetches = source.database.read(FETCHES).orderBy("fetched_at").collect()
    assert sorted(row["html"] for row in fetches) == sorted(urls)
    assert len({row["fetch_id"] for row in fetches}) == len(urls)
    site_rows = [row for row in fetches if "ok.test" in row["url"]]
    assert [row["url"] for row in site_rows] == urls[:-1]
    assert all(
        (curr["fetched_at"] - prev["fetched_at"]).total_seconds() >= 0.1
        for prev, curr in pairwise(site_rows)
    )


def test_live_crawl_output_matches_archive_crawl(tables, model):
    responses = {
        url: {"http_status": row.http_status, "html": row.html}
        for url, row in model.first_fetches.items()
    }
    database = tables.start_database(None)
    source = LiveWeb(
        database,
        web.WebClient(get=lambda url, timeout: responses.get(url, {}), pause_seconds=0),
    )
    job = CrawlJob(
        settings.build_quality_gate(tables),
        settings.taxonomy(tables),
        run_time=RUN_TIME,
    )
    job.run(database, source, tables.read(START_URLS))
    assert_same_rows(database.read(ARTICLES), model.crawl_articles())
    assert_same_rows(
        database.read(FETCHES).select("url"),
        [(entry.url,) for entry, _ in model.crawl().visits],
    )
