"""Page sources for a crawl: an archived fetch log or live HTTP requests."""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, regexp_replace, xxhash64

from pagesheaf.functions import responses, urls
from pagesheaf.jobs.queue import exclude_existing_urls
from pagesheaf.operators.fetch_log import FetchLog, Prepare, unchanged
from pagesheaf.operators.frontier import filter_unknown_urls
from pagesheaf.operators.ordering import OrderedGroups, with_position
from pagesheaf.operators.skew import (
    first_per_key,
    fits_broadcast,
    last_per_key,
    underutilizes_cores,
    prefilter_by_keys,
)
from pagesheaf.schemas import FETCHES, QUEUE, VISITED
from pagesheaf.scratch import bucketed, checkpoint
from pagesheaf.sources.database import Append, Database
from pagesheaf.sources.web import WebClient


class PageSource(Protocol):
    """Interface for supplying pages to a crawl."""

    def fetches_of(self, queue: DataFrame, prepare: Prepare = unchanged) -> DataFrame:
        """Return the selected fetch, if any, for each queue row with ``prepare`` applied. May contain duplicates."""

    def close(self) -> None:
        """Release resources held across the waves of a run. The source can be reused afterwards."""


class ArchivePageSource:
    """Page source backed by ``fetches``, a scan of a fetch log.

    The first fetch of each URL in a wave is located using narrow columns, and :mod:`~pagesheaf.operators.fetch_log`
    reads HTML only from the matching files and ranges. The first wave too large to broadcast builds a bucketed index
    of every URL's first fetch, so the log's URLs are shuffled at most once per run.
    """

    def __init__(self, fetches: DataFrame):
        self._log = FetchLog(fetches)
        self._scratch = ExitStack()
        self._index: DataFrame | None = None

    def fetches_of(self, queue: DataFrame, prepare: Prepare = unchanged) -> DataFrame:
        """Return the first fetch of each queued URL."""
        fetch_locations = self._first_fetches(queue.select("url"))
        cores = queue.sparkSession.sparkContext.defaultParallelism
        return self._log.pick(
            fetch_locations,
            lambda df: prepare(df.repartition(cores) if self._is_small else df),
        )

    def close(self) -> None:
        """Drop the bucketed index, if one was built."""
        self._index = None
        self._scratch.close()

    def _first_fetches(self, queued_urls: DataFrame) -> DataFrame:
        fetch_locations = self._log.located("url")
        if self._index is None:
            if self._is_small or fits_broadcast(queued_urls):
                matched = fetch_locations.join(
                    queued_urls if self._is_small else broadcast(queued_urls),
                    "url",
                    "left_semi",
                )
                return first_per_key(matched, ["url"], "fetch_id")
            self._index = self._scratch.enter_context(
                bucketed(first_per_key(fetch_locations, ["url"], "fetch_id"), "url")
            )
        return self._index.join(queued_urls, "url", "left_semi")

    @cached_property
    def _is_small(self) -> bool:
        return underutilizes_cores(self._log.scan)


@dataclass(frozen=True)
class LiveWeb:
    """Page source that fetches over HTTP and appends to the fetch log in ``database``.

    Requests to each site are sequential for politeness. To keep a large site from occupying one task for days,
    URLs are fetched in batches of up to ``urls_per_site`` per site until all have been requested.
    """

    database: Database
    client: WebClient = WebClient()
    urls_per_site: int = 200

    def fetch_queue(self) -> None:
        """Fetch the queued URLs that have not been visited yet."""
        self.fetch(
            checkpoint(
                exclude_existing_urls(self.database, self.database.read(QUEUE), VISITED)
            )
        )

    def fetch(self, queue: DataFrame) -> None:
        """Fetch queue rows in ``id`` order, committing after each batch.

        URLs with a non-transient response in the log are skipped, so an interrupted run resumes where it stopped.
        """
        fetch_log = self.database.read(FETCHES)
        completed = fetch_log.filter(~responses.is_transient_error(col("http_status")))
        pending = filter_unknown_urls(
            queue.select("id", "url"), prefilter_by_keys(completed, queue.select("url"))
        )
        pending = with_position(
            pending,
            ["id"],
            "fetch_id",
            (fetch_log.agg(F.max("fetch_id")).first()[0] or 0) + 1,
        )
        site = regexp_replace(
            urls.strip_userinfo_and_port(urls.host(col("url"))), r"^www\.", ""
        )
        by_site = OrderedGroups(
            pending.withColumn("site_id", xxhash64(site)), "site_id", ["fetch_id"]
        )
        ranked = checkpoint(by_site.with_row_number("turn").rows())
        for offset in range(
            0, ranked.agg(F.max("turn")).first()[0] or 0, self.urls_per_site
        ):
            requests = ranked.filter(
                col("turn").between(offset + 1, offset + self.urls_per_site)
            )
            self.database.write({FETCHES: Append(self.client.fetch(requests))})

    def fetches_of(self, queue: DataFrame, prepare: Prepare = unchanged) -> DataFrame:
        """Fetch a wave's URLs, then read the latest response for each from the log."""
        self.fetch(queue)
        fetch_log = FetchLog(self.database.read(FETCHES))
        matched = prefilter_by_keys(fetch_log.located("url"), queue.select("url")).join(
            queue.select("url"), "url", "left_semi"
        )
        return fetch_log.pick(last_per_key(matched, ["url"], "fetch_id"), prepare)

    def close(self) -> None:
        """Do nothing; the fetch log is the only state kept between waves."""
