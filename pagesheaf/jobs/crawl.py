"""Breadth-first crawl: dequeue URLs in FIFO order, store pages that pass the quality gate and follow their links.

The entire queue is processed as one batch, called a *wave*. Discovered links are appended to the end of
the queue, so the visit order is identical to that of a sequential crawler. A crawl to depth 3 takes
four waves, regardless of the number of pages. Each wave is one commit.

A wave parses only its own pages and determines only which of them are accepted. Rejection reasons are
computed once at the end of the run, when its visits are written to the visit log.
"""

import logging
from contextlib import closing
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, when

from pagesheaf import defaults
from pagesheaf.functions.timestamps import utc_now
from pagesheaf.jobs.articles import commit_accepted_articles, find_stored_hashes
from pagesheaf.jobs.mirror import mirror_new_articles
from pagesheaf.jobs.page_sources import PageSource
from pagesheaf.jobs.queue import (
    add_start_urls,
    build_queue_entries,
    requeue_unstored_urls,
    exclude_existing_urls,
)
from pagesheaf.operators import frontier, quality
from pagesheaf.operators.frontier import QUEUE_COLUMNS
from pagesheaf.operators.ordering import with_position
from pagesheaf.operators.quality import CHECK_COLUMNS, QualityGate
from pagesheaf.operators.skew import first_per_key
from pagesheaf.operators.taxonomy import Taxonomy
from pagesheaf.schemas import ARTICLES, OPEN_VISITS, QUEUE, VISIT_LOG, VISITED
from pagesheaf.scratch import checkpoint, staged
from pagesheaf.sources.database import Append, Database, Replace
from pagesheaf.sources.upserts import compact_tables

log = logging.getLogger(__name__)

_PROGRESS_METADATA_KEY = "unfinished_crawl"
_RUNS_METADATA_KEY = "finished_crawls"


@dataclass(frozen=True)
class _CrawlProgress:
    """Progress of a crawl run. A run that starts with no articles needs no upserts, as it visits each URL once."""

    may_replace: bool
    waves: int = 0
    stored: int = 0


@dataclass(frozen=True)
class CrawlJob:
    """A crawl job and its configuration.

    Without a ``taxonomy`` the crawl is a dry run: visits are logged, but no articles are stored.
    ``max_articles`` and ``max_waves`` stop a run early and leave the rest of the queue for the next run.
    With ``reopen``, a run first requeues all visited URLs that have no article, for example after relaxing the
    quality gate. Articles are timestamped with ``run_time``, which defaults to the time they are stored.
    """

    gate: QualityGate
    taxonomy: Taxonomy | None
    max_depth: int = defaults.MAX_DEPTH
    max_articles: int | None = None
    max_waves: int | None = None
    mirror: bool = False
    reopen: bool = False
    run_time: datetime | None = None

    def run(
        self,
        database: Database,
        source: PageSource,
        start_urls: DataFrame | None = None,
    ) -> int:
        """Crawl the saved queue followed by ``start_urls`` and return the number of articles stored.

        An interrupted run is resumed and produces the same tables as an uninterrupted one.
        """
        with database.transaction():
            database.create(QUEUE, VISITED, ARTICLES, VISIT_LOG, OPEN_VISITS)
            if _PROGRESS_METADATA_KEY not in database.notes:
                compact_tables(database)
                database.notes[_PROGRESS_METADATA_KEY] = asdict(
                    _CrawlProgress(may_replace=database.has_data(ARTICLES))
                )
                if self.reopen:
                    log.info(
                        "Reopened %d URLs", requeue_unstored_urls(database).count()
                    )
            if start_urls is not None:
                add_start_urls(database, start_urls)
        if self.mirror:
            mirror_new_articles(database)

        # Only the saved queue can contain visited or duplicate URLs; waves never enqueue them.
        progress = _CrawlProgress(**database.notes[_PROGRESS_METADATA_KEY])
        queue = database.read(QUEUE)
        batch = checkpoint(
            exclude_existing_urls(
                database, first_per_key(queue, ["url"], "id"), VISITED
            )
        )
        with closing(source):
            while self._may_go_on(progress) and database.has_data(QUEUE):
                progress = self._wave(
                    database, source.fetches_of(batch, self._checked), batch, progress
                )
                batch = database.read(QUEUE)
                log.info(
                    "%d articles stored after wave %d", progress.stored, progress.waves
                )

        self._finish(database)
        log.info("The crawl stored %d articles", progress.stored)
        return progress.stored

    def _may_go_on(self, progress: _CrawlProgress) -> bool:
        limits = (
            (self.max_articles, progress.stored),
            (self.max_waves, progress.waves),
        )
        return all(limit is None or count < limit for limit, count in limits)

    def _checked(self, fetches: DataFrame) -> DataFrame:
        payload_columns = ("links", "title", "content") if self.taxonomy else ("links",)
        checked = self.gate.checked_fetches(
            fetches, title=self.taxonomy is not None, links=True
        )
        return checked.select("url", *CHECK_COLUMNS, *payload_columns)

    def _wave(
        self,
        database: Database,
        checked_pages: DataFrame,
        batch: DataFrame,
        progress: _CrawlProgress,
    ) -> _CrawlProgress:
        """Process the queue entries in ``batch`` using their ``checked_pages``, stopping at ``max_articles``."""
        observation = Observation()
        metrics = (
            F.count("*").alias("pages"),
            F.sum(array_size("links")).alias("links"),
        )
        with (
            staged(checked_pages) as pages,
            staged(
                self._accepted(database, batch, pages).observe(observation, *metrics)
            ) as accepted,
            database.transaction(),
        ):
            n_accepted, pending, enqueued_ids = observation.get["pages"], None, range(0)
            if (
                self.max_articles is not None
                and progress.stored + n_accepted >= self.max_articles
            ):
                n_accepted = self.max_articles - progress.stored
                within_limit = col("id") <= _get_nth_id(accepted, n_accepted)
                batch, accepted = batch.filter(within_limit), accepted.filter(
                    within_limit
                )
                pending = database.read(QUEUE).filter(~within_limit)

            def build_next_queue() -> Replace:
                nonlocal enqueued_ids
                entries, enqueued_ids = self._follow_links(
                    database, accepted, observation.get["links"] or 0
                )
                return Replace(
                    entries
                    if pending is None
                    else pending.select(*QUEUE_COLUMNS).union(entries)
                )

            changes = {
                VISITED: Append(batch.select("url")),
                OPEN_VISITS: Append(_build_visit_events(batch, pages, accepted)),
            }
            if observation.get["links"] or pending is not None:
                changes[QUEUE] = build_next_queue
            if self.taxonomy is None:
                database.write(changes)
            else:
                articles = quality.as_articles(
                    accepted, self.taxonomy, self.run_time or utc_now()
                )
                commit_accepted_articles(
                    database, articles, changes, self.mirror, progress.may_replace
                )
            if pending is None and not enqueued_ids:
                database.clear(QUEUE)
            new_progress = replace(
                progress, waves=progress.waves + 1, stored=progress.stored + n_accepted
            )
            database.notes[_PROGRESS_METADATA_KEY] = asdict(new_progress)
        return new_progress

    def _accepted(
        self, database: Database, batch: DataFrame, pages: DataFrame
    ) -> DataFrame:
        """Return the first eligible page for each new hash, with its queue entry and the links to follow.

        A superseded article stays in the table until the run ends, so its hash still counts as stored mid-run.
        A dry run looks up the hashes it would have stored in the visit tables.
        """
        eligible = pages.filter("eligible")
        stored_hashes = find_stored_hashes(database, eligible)
        if self.taxonomy is None:
            stored_hashes = stored_hashes.union(
                quality.accepted(database.read(VISIT_LOG)).select("hash")
            )
            stored_hashes = stored_hashes.union(
                database.read(OPEN_VISITS).filter("accepted").select("hash")
            )
        candidates = eligible.join(batch.select(*QUEUE_COLUMNS), "url")
        candidates = candidates.withColumn(
            "links", when(col("depth") < self.max_depth, col("links"))
        )
        return first_per_key(candidates, ["hash"], "id").join(
            stored_hashes, "hash", "left_anti"
        )

    def _follow_links(
        self, database: Database, accepted: DataFrame, n_links: int
    ) -> tuple[DataFrame, range]:
        """Build queue entries for followable links on ``accepted`` pages, excluding queued and visited URLs."""
        parents = accepted.withColumnRenamed("id", "parent_id")
        discovered = frontier.get_first_discoveries(
            parents, "parent_id", self.gate.whitelist, "depth", "start_url"
        )
        new_links = exclude_existing_urls(
            database, discovered, QUEUE, VISITED
        ).withColumn("depth", col("depth") + 1)
        return build_queue_entries(
            database, new_links, ["parent_id", "link_pos"], at_most=n_links
        )

    def _finish(self, database: Database) -> None:
        """Write the run's visits and their reasons to the visit log, and drop superseded articles."""
        run_id = database.notes.get(_RUNS_METADATA_KEY, 0) + 1
        with database.transaction():
            if database.has_data(OPEN_VISITS):
                database.write(
                    {
                        VISIT_LOG: Append(
                            self._judged_visits(database).withColumn("run", lit(run_id))
                        )
                    }
                )
                database.clear(OPEN_VISITS)
            compact_tables(database)
            database.notes[_RUNS_METADATA_KEY] = run_id
            del database.notes[_PROGRESS_METADATA_KEY]

    def _judged_visits(self, database: Database) -> DataFrame:
        events = database.read(OPEN_VISITS)
        merged = events.groupBy("url").agg(
            *(F.max(name).alias(name) for name in events.columns if name != "url")
        )
        visits = checkpoint(merged.filter("id IS NOT NULL"))
        prior_hashes = find_stored_hashes(database, visits).join(
            visits.filter("accepted"), "hash", "left_anti"
        )
        if self.taxonomy is None:
            prior_hashes = prior_hashes.union(
                quality.accepted(database.read(VISIT_LOG)).select("hash")
            )
        return quality.with_verdicts(visits, "id", prior_hashes)


def get_last_run_visits(database: Database) -> DataFrame:
    """Return the visit log of the last completed run, including visits made before any interruptions."""
    return database.read(VISIT_LOG).filter(
        col("run") == database.notes.get(_RUNS_METADATA_KEY, 0)
    )


def _build_visit_events(
    batch: DataFrame, pages: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Union a wave's queue entries, check results and outcomes as separate rows to avoid a join."""
    checks = pages.select("url", *CHECK_COLUMNS)
    outcomes = accepted.select("url", "hash", lit(True).alias("accepted"))
    return batch.unionByName(checks, allowMissingColumns=True).unionByName(
        outcomes, allowMissingColumns=True
    )


def _get_nth_id(visits: DataFrame, n: int) -> int:
    return (
        with_position(visits.select("id"), ["id"], "place")
        .filter(col("place") == n)
        .first()["id"]
    )
