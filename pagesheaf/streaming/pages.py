"""Streaming queries over incoming fetch log rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from pagesheaf.functions import responses, urls
from pagesheaf.functions.timestamps import hour_start
from pagesheaf.jobs.curate import ArticleWriter, Curation, discover_links
from pagesheaf.jobs.mirror import mirror_new_articles
from pagesheaf.jobs.queue import exclude_existing_urls
from pagesheaf.operators.pages import prefilter_first_fetches
from pagesheaf.operators.quality import QualityGate
from pagesheaf.schemas import (
    ARTICLES,
    COUNTED_FETCHES,
    FETCH_HEALTH,
    FETCHES,
    FIRST_SEEN,
    HASHES_BEFORE_STREAM,
    VISITED,
)
from pagesheaf.scratch import checkpoint
from pagesheaf.sources.database import Append, Database, Replace
from pagesheaf.sources.upserts import read_current_rows, upsert
from pagesheaf.streaming.landing import Landing


def start_curation(
    database: Database, landing: Landing, curation: Curation
) -> StreamingQuery:
    """Curate pages as they arrive in ``fetch_id`` order, with the same result as a single batch run.

    State is kept in the visited and articles tables, so no row is dropped for arriving late.
    Hashes present when the stream first started are still used for deduplication after their articles are replaced.
    """
    writer, snapshot_folders = ArticleWriter(), None
    if HASHES_BEFORE_STREAM not in database.names():
        database.write(
            {
                HASHES_BEFORE_STREAM: Replace(
                    read_current_rows(database, ARTICLES).select("hash")
                )
            }
        )
        snapshot_folders = set(database.folders(ARTICLES))
    if curation.mirror:
        mirror_new_articles(database)

    def curate_batch(batch: DataFrame) -> None:
        # Replaced articles stay in their folders until compaction, so the hash snapshot is redundant until then.
        is_snapshot_redundant = (
            snapshot_folders is not None
            and snapshot_folders.issubset(database.folders(ARTICLES))
        )
        extra_hash_tables = [] if is_snapshot_redundant else [HASHES_BEFORE_STREAM]
        curation.run_batch(
            database,
            prefilter_first_fetches(batch, streamed=True),
            *extra_hash_tables,
            writer=writer
        )

    return landing.start(
        landing.read(database.spark, FETCHES), database, "curation", curate_batch
    )


def read_streamed_articles(database: Database) -> DataFrame:
    """Read the articles written by :func:`start_curation`: those whose hash is not in its initial snapshot."""
    return read_current_rows(database, ARTICLES).join(
        database.read(HASHES_BEFORE_STREAM), "hash", "left_anti"
    )


def start_link_discovery(
    database: Database, landing: Landing, quality_gate: QualityGate
) -> StreamingQuery:
    """Append new links from accepted pages to the discovered URLs, as pages arrive in ``fetch_id`` order."""

    def discover_batch_links(batch: DataFrame) -> None:
        discover_links(
            database, prefilter_first_fetches(batch, streamed=True), quality_gate
        )

    return landing.start(
        landing.read(database.spark, FETCHES),
        database,
        "link_discovery",
        discover_batch_links,
    )


def start_url_deduplication(database: Database, landing: Landing) -> StreamingQuery:
    """Emit each unvisited URL once and mark it as visited. Rows may arrive in any order."""

    def deduplicate(batch: DataFrame) -> None:
        new_urls = checkpoint(
            exclude_existing_urls(database, batch.distinct(), VISITED)
        )
        database.write(
            {
                FIRST_SEEN: Append(new_urls.withColumn("host", urls.host(col("url")))),
                VISITED: Append(new_urls),
            }
        )

    return landing.start(
        landing.read(database.spark, FETCHES).select("url"),
        database,
        "first_sightings",
        deduplicate,
    )


def start_fetch_health(database: Database, landing: Landing) -> StreamingQuery:
    """Maintain counts of fetches, timeouts, errors and blocked requests per host and hour.

    Rows may arrive in any order. Processed fetch IDs are tracked in a table, so each row is counted once however
    late it arrives, and the query itself is stateless. Each batch upserts only the hours that it changes.
    """
    status = col("http_status")
    keys = ["host", "hour_start"]
    fetches = landing.read(database.spark, FETCHES).select(
        "fetch_id",
        status,
        urls.host(col("url")).alias("host"),
        hour_start(col("fetched_at")).alias("hour_start"),
    )
    metrics = {
        "n_fetches": count("*"),
        "n_no_answer": count_if(status.isNull()),
        "n_errors": count_if(responses.is_error(status)),
        "n_refused": count_if(responses.is_blocked(status)),
    }

    def update_counts(batch: DataFrame) -> None:
        deduplicated = checkpoint(batch.distinct())
        counted_ids = database.read_matching(
            COUNTED_FETCHES, deduplicated.select("fetch_id")
        )
        new_fetches = checkpoint(
            deduplicated.join(counted_ids, "fetch_id", "left_anti")
        )
        deltas = checkpoint(
            new_fetches.groupBy(*keys).agg(
                *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        existing = read_current_rows(database, FETCH_HEALTH, deltas.select(*keys)).join(
            deltas, keys, "left_semi"
        )
        totals = (
            deltas.unionByName(existing)
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in metrics))
        )
        changes = upsert(database, FETCH_HEALTH, totals, deltas.select(*keys))
        database.write(
            {**changes, COUNTED_FETCHES: Append(new_fetches.select("fetch_id"))}
        )

    return landing.start(fetches, database, "fetch_health", update_counts)
