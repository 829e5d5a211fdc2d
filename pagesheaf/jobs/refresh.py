"""Refresh stored articles from later fetches of their URLs, which the crawl itself ignores."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pagesheaf.functions.timestamps import utc_now
from pagesheaf.jobs.articles import find_stored_hashes
from pagesheaf.jobs.mirror import mirror_new_articles, build_mirror_changes
from pagesheaf.operators import quality
from pagesheaf.operators.fetch_log import read_fetches_by_id
from pagesheaf.operators.pages import first_fetches
from pagesheaf.operators.quality import ACCEPTED, CHECK_COLUMNS, QualityGate
from pagesheaf.operators.refetches import (
    CHANGED,
    GONE,
    get_latest_fetches,
    with_refetch_findings,
)
from pagesheaf.operators.taxonomy import Taxonomy
from pagesheaf.schemas import ARTICLES, MIRROR, REFRESH_OUTCOMES
from pagesheaf.scratch import checkpoint, staged
from pagesheaf.sources.database import Database, Replace
from pagesheaf.sources.upserts import compact_tables, upsert

log = logging.getLogger(__name__)

_LAST_RUN_METADATA_KEY = "last_refresh"


@dataclass(frozen=True)
class RefreshJob:
    """Delete articles whose page is gone and replace those whose page has changed and passes the quality ``gate``.

    Changed pages are evaluated in ``fetch_id`` order, and every hash stored at the start counts as stored for the
    whole run. Other articles are left unchanged. ``run_time`` is the timestamp for replacements and defaults to now.
    """

    gate: QualityGate
    taxonomy: Taxonomy
    run_time: datetime | None = None

    def run(self, database: Database, fetches: DataFrame) -> DataFrame:
        """Refresh the articles and any category stores in a single commit, and return each article's ``outcome``.

        After the commit, rerunning with the same ``run_time`` and no new fetches just returns the saved outcomes.
        Re-evaluating would accept pages previously rejected as duplicates of hashes that the first run removed.
        """
        run_time = self.run_time or utc_now()
        idempotency_key = [
            run_time.isoformat(),
            fetches.agg(F.max("fetch_id")).first()[0],
        ]
        if database.notes.get(_LAST_RUN_METADATA_KEY) != idempotency_key:
            with database.transaction():
                mirror_new_articles(database)
                compact_tables(database)
                self._apply(database, fetches, run_time)
                compact_tables(database)
                database.notes[_LAST_RUN_METADATA_KEY] = idempotency_key
        outcomes = database.read(REFRESH_OUTCOMES)
        log.info(
            "Articles by outcome: %s",
            dict(sorted(outcomes.groupBy("outcome").count().collect())),
        )
        return outcomes

    def _apply(
        self, database: Database, fetches: DataFrame, run_time: datetime
    ) -> None:
        with staged(
            get_latest_fetches(fetches, database.read(ARTICLES), self._checked)
        ) as pages:
            database.write(
                {REFRESH_OUTCOMES: Replace(_compute_outcomes(database, pages))}
            )
            outcomes = database.read(REFRESH_OUTCOMES)
            accepted = outcomes.filter(col("outcome") == ACCEPTED)
            updated_pages = first_fetches(
                read_fetches_by_id(pages.filter("eligible"), accepted, accepted.count())
            )
            with staged(
                quality.as_articles(updated_pages, self.taxonomy, run_time)
            ) as articles:
                urls_to_delete = outcomes.filter(
                    col("outcome").isin(ACCEPTED, GONE)
                ).select("url")
                mirror_changes = (
                    build_mirror_changes(database, urls_to_delete, articles)
                    if MIRROR in database.names()
                    else {}
                )
                database.write(
                    {
                        **upsert(database, ARTICLES, articles, urls_to_delete),
                        **mirror_changes,
                    }
                )

    def _checked(self, fetches: DataFrame) -> DataFrame:
        checked = self.gate.checked_fetches(fetches, title=True)
        return checked.select(
            "url", "fetch_id", "http_status", "title", "content", *CHECK_COLUMNS
        )


def _compute_outcomes(database: Database, pages: DataFrame) -> DataFrame:
    """Return each article's outcome and ``fetch_id``: the gate's reason if the page changed, else the refetch finding."""
    findings = checkpoint(
        with_refetch_findings(
            database.read(ARTICLES), pages.drop("title", "content").distinct()
        )
    )
    changed = findings.filter(col("finding") == CHANGED)
    changed_outcomes = quality.with_verdicts(
        changed, "fetch_id", find_stored_hashes(database, changed)
    ).select("url", "reason", "fetch_id")
    other_outcomes = findings.filter(col("finding") != CHANGED).select(
        "url", "finding", "fetch_id"
    )
    return changed_outcomes.union(other_outcomes).withColumnRenamed("reason", "outcome")
