"""Queries that crawl or curate the fetch log into an articles table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
)

from pagesheaf.defaults import LANGUAGES, MAX_DEPTH, MIN_CONTENT_LENGTH, RUN_TIME
from pagesheaf.functions.text import content_length
from pagesheaf.jobs.crawl import CrawlJob, get_last_run_visits
from pagesheaf.jobs.curate import Curation
from pagesheaf.jobs.exchange import merge_crawls
from pagesheaf.jobs.page_sources import ArchivePageSource
from pagesheaf.jobs.refresh import RefreshJob
from pagesheaf.jobs.split import SourceTable, split_tables
from pagesheaf.operators.frontier import with_membership_flag
from pagesheaf.operators.ordering import with_position
from pagesheaf.operators.quality import ACCEPTED, REASONS, QualityGate, accepted
from pagesheaf.operators.stores import (
    STORE_NAME_COLUMN,
    flag_new_articles,
    flag_new_copies,
)
from pagesheaf.plans import settings
from pagesheaf.schemas import (
    ARTICLE_COLUMNS,
    ARTICLE_KEYS,
    ARTICLES,
    DATABASE_FILES,
    FETCHES,
    MIRROR,
    QUEUE,
    REOPENED,
    START_URLS,
    VISIT_LOG,
    VISITED,
)
from pagesheaf.sources.database import Database
from pagesheaf.sources.sqlite import SqliteFiles
from pagesheaf.sources.tables import InputTables

_STATE_TABLES = (QUEUE, VISITED, ARTICLES)


@dataclass(frozen=True)
class Rules:
    """Settings that the queries in this module accept as keyword arguments.

    Setting ``known_languages`` enables the check that rejects text in any other language.
    """

    languages: Sequence[str] = LANGUAGES
    min_length: int = MIN_CONTENT_LENGTH
    max_depth: int = MAX_DEPTH
    run_time: datetime = RUN_TIME
    known_languages: Sequence[str] | None = None

    def gate(self, tables: InputTables) -> QualityGate:
        """Build the quality gate from these settings and those in ``tables``."""
        return settings.build_quality_gate(
            tables, None, self.languages, self.min_length, self.known_languages
        )


def crawl_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **rules
) -> DataFrame:
    """Crawl from the start URLs and store cleaned, categorised, deduplicated English articles from trusted hosts."""
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir)
    _run_crawl(tables, database, tables.read(START_URLS), Rules(**rules))
    return database.read(ARTICLES)


def crawl_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **rules
) -> DataFrame:
    """Resume the crawl from the saved queue, skipping visited URLs and stored content."""
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir, *_STATE_TABLES)
    _run_crawl(tables, database, tables.read(START_URLS), Rules(**rules))
    return flag_new_articles(
        database.read(ARTICLES), accepted(get_last_run_visits(database))
    )


def crawl_with_mirror(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **rules
) -> DataFrame:
    """Drain the saved queue, writing each new article to the main store and to its category's store."""
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir, *_STATE_TABLES, MIRROR)
    _run_crawl(tables, database, None, Rules(**rules), mirror=True)
    new_articles = database.read(ARTICLES).join(
        accepted(get_last_run_visits(database)), "url", "left_semi"
    )
    return flag_new_copies(database.read(MIRROR), new_articles)


def crawl_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    languages: Sequence[str] = ("en", "de"),
    min_length: int = 50,
    max_depth: int = 4,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Re-evaluate URLs that were visited but not stored under relaxed rules, and continue crawling from them."""
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir, *_STATE_TABLES)
    _run_crawl(
        tables,
        database,
        None,
        Rules(languages, min_length, max_depth, run_time),
        reopen=True,
    )
    visits = with_position(
        get_last_run_visits(database).select("id", "url", "depth", "reason"),
        ["id"],
        "visit_no",
    )
    visits = _with_category(
        with_membership_flag(visits, database.read(REOPENED), "reopened"), database
    )
    return visits.select("url", "visit_no", "depth", "reopened", "reason", "category")


def crawl_stop_at_cap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_articles: int | None = None,
    **rules,
) -> DataFrame:
    """Stop a crawl after ``max_articles`` and return the queue that the next run resumes from.

    The cap defaults to the number of start URLs.
    """
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir)
    start_urls = tables.read(START_URLS)
    cap = start_urls.count() if max_articles is None else max_articles
    _run_crawl(tables, database, start_urls, Rules(**rules), max_articles=cap)
    return _read_numbered_queue(database)


def frontier_advance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **rules
) -> DataFrame:
    """Process the saved queue once and return the next queue, so that fetching and curation can alternate."""
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir, *_STATE_TABLES)
    _run_crawl(tables, database, None, Rules(**rules), max_waves=1)
    return _read_numbered_queue(database)


def merge_crawl_databases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the SQLite databases of separate crawls into one saved crawl and return the state of each URL."""
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir)
    merge_crawls(
        database,
        SqliteFiles.of_table(tables.read(DATABASE_FILES)),
        col("file").cast("bigint"),
    )
    stored = database.read(ARTICLES).select(lit("stored").alias("state"), "*")
    visited = (
        database.read(VISITED).join(stored, "url", "left").fillna({"state": "visited"})
    )
    queued = (
        _read_numbered_queue(database)
        .drop("parent_url")
        .withColumn("state", lit("queued"))
    )
    return visited.unionByName(queued, allowMissingColumns=True)


def daily_update_and_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **rules
) -> DataFrame:
    """Update the saved crawl, split all its articles into fresh stores in ``<output_dir>/stores`` and summarise each."""
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir, *_STATE_TABLES)
    _run_crawl(tables, database, tables.read(START_URLS), Rules(**rules))
    stores = Database(spark, f"{database.root}/stores")
    with stores.transaction():
        stores.clear(ARTICLES)
        split_tables(
            stores,
            [
                SourceTable(
                    ARTICLES,
                    database.read(ARTICLES).select(*ARTICLE_COLUMNS),
                    ARTICLE_KEYS,
                )
            ],
        )
    stored = (
        stores.read(ARTICLES)
        .withColumn("length", content_length(col("content")))
        .drop("content")
    )
    return (
        flag_new_articles(stored, accepted(get_last_run_visits(database)))
        .groupBy(STORE_NAME_COLUMN)
        .agg(
            count("*").alias("n_articles"),
            count_if("is_new").alias("n_new"),
            F.sum("length").alias("n_chars"),
            F.max("scraped_date").alias("last_scraped"),
        )
    )


def crawl_visit_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **rules
) -> DataFrame:
    """List every URL visited by an initial crawl, with its parent URL and why it was accepted or rejected."""
    # An initial crawl skips no queued URL, so its queue ids match the visit order.
    visits = _run_trial_crawl(spark, data_dir, output_dir, Rules(**rules))
    return visits.select(
        "url", col("id").alias("visit_no"), "depth", "parent_url", "reason"
    )


def start_url_yield(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **rules
) -> DataFrame:
    """Count the visits and accepted articles attributed to each start URL in an initial crawl."""
    return (
        _run_trial_crawl(spark, data_dir, output_dir, Rules(**rules))
        .groupBy(col("start_url").alias("url"))
        .agg(
            count("*").alias("n_visited"),
            count_if(col("reason") == ACCEPTED).alias("n_accepted"),
            F.max("depth").alias("max_depth"),
        )
    )


def crawl_depth_yield(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **rules
) -> DataFrame:
    """Report visit counts by reason and the acceptance rate at each crawl depth."""
    reason_counts = [
        count_if(col("reason") == reason).alias(f"n_{reason.lower()}")
        for reason in REASONS
    ]
    visits = _run_trial_crawl(spark, data_dir, output_dir, Rules(**rules))
    depth_stats = visits.groupBy("depth").agg(
        count("*").alias("n_visited"), *reason_counts
    )
    return depth_stats.withColumn("accept_rate", col("n_accepted") / col("n_visited"))


def curate_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **rules
) -> DataFrame:
    """Build an articles table from a full archive of fetched pages, without following links."""
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir)
    _build_curation(tables, Rules(**rules)).run(database, tables.fetches_to_parse())
    return database.read(ARTICLES)


def curate_new_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **rules
) -> DataFrame:
    """Check unvisited pages against the quality gate and stored content, merge the accepted ones and report on all."""
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir, VISITED, ARTICLES)
    gate_results = _build_curation(tables, Rules(**rules)).run(
        database, tables.fetches_to_parse()
    )
    return _with_category(gate_results, database).select(
        "url", "fetch_id", "reason", "category"
    )


def refresh_stored_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **rules
) -> DataFrame:
    """Replace changed articles and delete removed ones in the main and category stores, and report each outcome."""
    tables = InputTables(spark, data_dir)
    crawl_rules = Rules(**rules)
    database = tables.start_database(output_dir, ARTICLES, MIRROR)
    job = RefreshJob(
        crawl_rules.gate(tables), settings.taxonomy(tables), crawl_rules.run_time
    )
    outcomes = job.run(database, tables.read(FETCHES)).select("url", "outcome")
    stores = array_join(sort_array(collect_set(STORE_NAME_COLUMN)), "|").alias("stores")
    report = outcomes.join(
        database.read(MIRROR).groupBy("url").agg(stores), "url", "left"
    ).fillna({"stores": ""})
    return report.join(database.read(ARTICLES), "url", "left").select(
        "url", "outcome", *ARTICLE_COLUMNS[1:], "stores"
    )


def _with_category(gate_results: DataFrame, database: Database) -> DataFrame:
    categories = database.read(ARTICLES).select(
        "url", lit(ACCEPTED).alias("reason"), "category"
    )
    return gate_results.join(categories, ["url", "reason"], "left")


def _build_curation(tables: InputTables, rules: Rules) -> Curation:
    return Curation(rules.gate(tables), settings.taxonomy(tables), rules.run_time)


def _run_crawl(
    tables: InputTables,
    database: Database,
    start_urls: DataFrame | None,
    rules: Rules,
    trial: bool = False,
    **options,
) -> None:
    taxonomy = None if trial else settings.taxonomy(tables)
    job = CrawlJob(
        rules.gate(tables),
        taxonomy,
        rules.max_depth,
        run_time=rules.run_time,
        **options,
    )
    job.run(database, ArchivePageSource(tables.read(FETCHES)), start_urls)


def _run_trial_crawl(
    spark: SparkSession, data_dir: str, output_dir: str | None, rules: Rules
) -> DataFrame:
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir)
    _run_crawl(tables, database, tables.read(START_URLS), rules, trial=True)
    return database.read(VISIT_LOG)


def _read_numbered_queue(database: Database) -> DataFrame:
    return with_position(database.read(QUEUE), ["id"], "queue_pos").select(
        "url", "queue_pos", "depth", "parent_url"
    )
