"""Fetch pages over HTTP inside Spark tasks, with a crawl delay before every request to a site."""

import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from itertools import batched, zip_longest
from urllib import request
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from pagesheaf.defaults import FETCH_TIMEOUT_SECONDS, PAUSE_BEFORE_FETCH_SECONDS
from pagesheaf.schemas import FETCHES, SCHEMAS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USER_AGENT = "pagesheaf/0.1"

_URL_SAFE_CHARS = "!$%&'()*+,/:;=?@[]~"
_LOG_SCHEMA = pa.schema(
    {
        "fetch_id": pa.int64(),
        "url": pa.string(),
        "site_id": pa.int64(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "content_type": pa.string(),
        "content_language": pa.string(),
        "html": pa.string(),
    }
)


def http_get(url: str, timeout: float, max_body_bytes: int | None = None) -> dict:
    """Send a GET request and return the response as fetch log columns, or ``{}`` if it is missing or incomplete.

    By default the body is read with no size limit. Set ``max_body_bytes`` to guard against unbounded responses: a
    longer body is then logged as null, so that the page counts as failed and is never stored truncated.
    """
    try:
        parts = urlsplit(url)
        if parts.scheme not in ("http", "https"):
            return {}
        encoded = parts._replace(
            path=quote(parts.path, _URL_SAFE_CHARS),
            query=quote(parts.query, _URL_SAFE_CHARS),
        )
        try:
            http_request = request.Request(
                encoded.geturl(), headers={"User-Agent": USER_AGENT}
            )
            response = request.urlopen(http_request, timeout=timeout)
        except HTTPError as error_response:
            response = error_response
        with response:
            body = (
                response.read()
                if max_body_bytes is None
                else response.read(max_body_bytes + 1)
            )
            exceeds_limit = max_body_bytes is not None and len(body) > max_body_bytes
            bytes_remaining = getattr(response, "length", None)
    except (OSError, ValueError, HTTPException):
        return {}
    if bytes_remaining and not exceeds_limit:
        return {}
    try:
        html = body.decode(response.headers.get_content_charset("utf-8"), "replace")
    except (LookupError, ValueError):
        html = body.decode("utf-8", "replace")
    return {
        "http_status": response.status,
        "content_type": response.headers["Content-Type"],
        "content_language": response.headers["Content-Language"],
        "html": None if exceeds_limit else html,
    }


@dataclass(frozen=True)
class WebClient:
    """Rate-limited HTTP client. Each task crawls ``sites_at_once`` sites concurrently, one URL per site at a time.

    ``max_body_bytes`` is forwarded to ``get`` if it is set.
    """

    get: Callable[..., dict] = http_get
    pause_seconds: float = PAUSE_BEFORE_FETCH_SECONDS
    timeout_seconds: float = FETCH_TIMEOUT_SECONDS
    sites_at_once: int = 16
    max_body_bytes: int | None = None

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return fetch log rows for ``(fetch_id, url, site_id)`` rows. Every action on the result sends the requests.

        A single task fetches all of a site's URLs, so the caller must limit the URLs per site in each call.
        """
        sorted_requests = sort_array(collect_list(struct("fetch_id", "url", "site_id")))
        requests_by_site = requests.groupBy("site_id").agg(
            sorted_requests.alias("requests")
        )
        n_partitions = requests.sparkSession.sparkContext.defaultParallelism
        return requests_by_site.repartition(n_partitions).mapInArrow(
            self._fetch_sites, SCHEMAS[FETCHES]
        )

    def _fetch_sites(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch from sites round-robin, so that a task buffers only one response per site at a time."""
        site_queues = (
            requests.as_py() for batch in batches for requests in batch["requests"]
        )
        with ThreadPoolExecutor(self.sites_at_once) as pool:
            for active_queues in batched(site_queues, self.sites_at_once):
                for next_requests in zip_longest(*active_queues):
                    yield pa.RecordBatch.from_pylist(
                        list(pool.map(self._fetch_one, filter(None, next_requests))),
                        _LOG_SCHEMA,
                    )

    def _fetch_one(self, request_row: dict) -> dict:
        time.sleep(self.pause_seconds)
        fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
        kwargs = (
            {}
            if self.max_body_bytes is None
            else {"max_body_bytes": self.max_body_bytes}
        )
        return {
            **request_row,
            "fetched_at": fetched_at,
            **self.get(request_row["url"], self.timeout_seconds, **kwargs),
        }
