"""Batch curation of fetched pages or extracted text into articles, without following links."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_distinct, count_if, length, when

from pagesheaf import defaults
from pagesheaf.functions.text import content_hash, lower_case, normalize
from pagesheaf.functions.timestamps import utc_now
from pagesheaf.jobs.articles import commit_accepted_articles, find_stored_hashes
from pagesheaf.jobs.queue import exclude_existing_urls
from pagesheaf.operators import frontier, quality
from pagesheaf.operators.fetch_log import read_fetches_by_id
from pagesheaf.operators.language import passes_language
from pagesheaf.operators.quality import CHECK_COLUMNS, QualityGate
from pagesheaf.operators.skew import checkpoint_and_measure, first_per_key
from pagesheaf.operators.taxonomy import Taxonomy
from pagesheaf.operators.whitelist import Whitelist
from pagesheaf.schemas import (
    ACCEPTED_HASHES,
    ARTICLES,
    DISCOVERED,
    MIRROR,
    MIRROR_BACKLOG,
    QUEUE,
    REJECTED,
    VISITED,
)
from pagesheaf.scratch import checkpoint, staged
from pagesheaf.sources.database import Append, Changes, Database, Replace
from pagesheaf.sources.upserts import compact_tables

CURATED_DOCUMENTS = "curated_documents"


@dataclass
class ArticleWriter:
    """Writes the article batches of one run without scanning its own output for conflicting rows.

    This is safe because the quality gate rejects any URL or hash that the run has already stored.
    """

    own_folders: set[str] = field(default_factory=set)

    def store(
        self,
        database: Database,
        results: DataFrame,
        articles: DataFrame,
        extra_changes: Changes,
        mirror: bool,
    ) -> None:
        """Call :func:`commit_accepted_articles` for a batch's ``articles``, given its validation ``results``."""
        # A backlog may come from another run, and a page that shares an accepted page's fetch_id is stored with it.
        has_backlog = database.has_data(MIRROR_BACKLOG)
        if self.own_folders and (has_backlog or _has_duplicate_fetch_ids(results)):
            self.own_folders = set()
        other_folders = _get_article_folders(database) - self.own_folders
        commit_accepted_articles(
            database, articles, extra_changes, mirror, unaffected=self.own_folders
        )
        if not has_backlog:
            self.own_folders = _get_article_folders(database) - other_folders


@dataclass(frozen=True)
class Curation:
    """Validates fetched pages in ``fetch_id`` order and stores the accepted ones. ``run_time`` defaults to now."""

    gate: QualityGate
    taxonomy: Taxonomy
    run_time: datetime | None = None
    mirror: bool = False

    def run(self, database: Database, fetches: DataFrame) -> DataFrame:
        """Curate the unvisited URLs in ``fetches`` and return ``(url, fetch_id, hash, reason)`` for every input URL."""
        with database.transaction():
            compact_tables(database)
            results = self.run_batch(database, fetches)
            compact_tables(database)
        return results

    def run_batch(
        self,
        database: Database,
        fetches: DataFrame,
        *extra_tables: str,
        writer: ArticleWriter | None = None
    ) -> DataFrame:
        """Like :meth:`run`, but for one of several batches. The caller compacts the tables after the last batch.

        Articles, visited URLs and rejected URLs are committed atomically, so reruns are idempotent.
        Pages are deduplicated against the hashes in ``extra_tables`` as well as the articles table.
        Batches should share a ``writer`` as long as no other job writes to the database between them.
        """
        checked = self.gate.checked_pages(fetches, title=True)
        with staged(
            checked.select("url", "fetch_id", "title", "content", *CHECK_COLUMNS)
        ) as pages:
            results, n_accepted = _validate_unvisited_pages(
                database, pages, *extra_tables
            )
            new_visits = results.filter(col("reason") != quality.VISITED_BEFORE)
            rejected = new_visits.filter(col("reason") != quality.ACCEPTED).select(
                "url", "fetch_id", "reason"
            )
            accepted = _accepted(pages, results, n_accepted)
            articles = quality.as_articles(
                accepted, self.taxonomy, self.run_time or utc_now()
            )
            visit_changes = {
                VISITED: Append(new_visits.select("url")),
                REJECTED: Append(rejected),
            }
            (writer or ArticleWriter()).store(
                database, results, articles, visit_changes, self.mirror
            )
        return results


def discover_links(database: Database, fetches: DataFrame, gate: QualityGate) -> None:
    """Append the distinct followable links of newly accepted pages to the discovered URLs table.

    A link is skipped if its URL is queued, visited, or was fetched no later than its parent page.
    No articles are stored; accepted hashes are recorded so that links on later duplicate pages are ignored.
    """
    checked = gate.checked_pages(fetches, links=True)
    with staged(checked.select("url", "fetch_id", "links", *CHECK_COLUMNS)) as pages:
        results, n_accepted = _validate_unvisited_pages(
            database, pages, ACCEPTED_HASHES
        )
        new_visits = results.filter(col("reason") != quality.VISITED_BEFORE)
        parents = _accepted(pages, results, n_accepted).withColumnRenamed(
            "fetch_id", "parent_fetch_id"
        )
        discovered = frontier.get_first_discoveries(
            parents, "parent_fetch_id", gate.whitelist
        )
        discovered = discovered.join(
            new_visits.select("url", "fetch_id"), "url", "left"
        )
        unfetched = discovered.filter("fetch_id IS NULL OR fetch_id > parent_fetch_id")
        new_links = exclude_existing_urls(
            database, unfetched, VISITED, QUEUE, DISCOVERED
        )
        database.write(
            {
                DISCOVERED: Append(
                    new_links.select("url", "parent_url", "parent_fetch_id", "link_pos")
                ),
                VISITED: Append(new_visits.select("url")),
                ACCEPTED_HASHES: Append(quality.accepted(results).select("hash")),
            }
        )


def curate_documents(
    database: Database,
    documents: DataFrame,
    whitelist: Whitelist,
    taxonomy: Taxonomy,
    min_length: int = defaults.MIN_CONTENT_LENGTH,
) -> DataFrame:
    """Curate documents that are already extracted and language-tagged, and return the output table.

    ``documents`` has ``doc_id``, ``url``, ``text``, ``lang`` and ``source``; a document is trusted if its
    lowercased source is in ``whitelist``. Eligible documents are deduplicated by hash, keeping the lowest ``doc_id``.
    """
    candidates = whitelist.with_gates(
        documents.filter(passes_language(col("lang"))), lower_case(col("source"))
    )
    normalized = candidates.filter("trusted").select(
        "doc_id", "url", normalize(col("text")).alias("content")
    )
    # Duplicates have the same length, so filter on length after deduplication to avoid normalizing the text twice.
    deduplicated = first_per_key(
        normalized.withColumn("hash", content_hash(col("content"))), ["hash"], "doc_id"
    )
    curated = taxonomy.classify(deduplicated.filter(length("content") >= min_length))
    database.write(
        {
            CURATED_DOCUMENTS: Replace(
                curated.select("doc_id", "url", "content", "category", "hash")
            )
        }
    )
    return database.read(CURATED_DOCUMENTS)


def _get_article_folders(database: Database) -> set[str]:
    return {*database.folders(ARTICLES), *database.folders(MIRROR)}


def _has_duplicate_fetch_ids(pages: DataFrame) -> bool:
    return pages.agg(count_distinct("fetch_id") < count("fetch_id")).first()[0]


def _accepted(pages: DataFrame, results: DataFrame, n_accepted: int) -> DataFrame:
    return read_fetches_by_id(
        pages.filter("eligible"), quality.accepted(results), n_accepted
    )


def _validate_unvisited_pages(
    database: Database, pages: DataFrame, *extra_tables: str
) -> tuple[DataFrame, int]:
    """Return each page's validation result and the number of accepted pages.

    Previously visited pages are marked as such and excluded from hash deduplication.
    """
    visited = database.read_matching(VISITED, pages.select("url"))
    flagged = frontier.with_membership_flag(
        pages.select("url", "fetch_id", *CHECK_COLUMNS), visited, "visited"
    )
    is_unvisited = ~col("visited")
    flagged, hash_bytes = checkpoint_and_measure(
        flagged.withColumn("eligible", col("eligible") & is_unvisited), "hash"
    )
    validated = quality.with_verdicts(
        flagged,
        "fetch_id",
        find_stored_hashes(database, flagged, *extra_tables, key_bytes=hash_bytes),
    )
    reason = when(is_unvisited, col("reason")).otherwise(quality.VISITED_BEFORE)
    results = validated.select("url", "fetch_id", "hash", reason.alias("reason"))
    observation = Observation()
    observed = results.observe(
        observation, count_if(col("reason") == quality.ACCEPTED).alias("accepted")
    )
    return checkpoint(observed), observation.get["accepted"]
