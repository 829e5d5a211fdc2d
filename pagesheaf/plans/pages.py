"""Queries that extract pages from the fetch log and track page changes and fetch rates over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    min_by,
    pmod,
    when,
)

from pagesheaf import defaults
from pagesheaf.functions.text import content_hash, normalize
from pagesheaf.functions.timestamps import MICROS_PER_SECOND, epoch_micros
from pagesheaf.operators.fetch_log import read_fetches_by_id
from pagesheaf.operators.language import passes_language
from pagesheaf.operators.ordering import OrderedGroups
from pagesheaf.operators.pages import (
    fetch_state,
    first_fetches,
    prepare_pages,
    page_edges,
    parse_pages,
    text_column,
    title_column,
)
from pagesheaf.operators.refetches import get_latest_fetches, with_refetch_findings
from pagesheaf.plans import settings
from pagesheaf.schemas import ARTICLES, DOCUMENTS, FETCHES
from pagesheaf.scratch import checkpoint_and_count
from pagesheaf.sources.database import Replace
from pagesheaf.sources.tables import InputTables


def page_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the fetch log to the first fetch per URL, marked as ``html``, ``pdf`` or ``failed``.

    Writes ``page_snapshot`` (the usable pages with their HTML) and ``failed_urls``.
    """
    tables = InputTables(spark, data_dir)
    fetches = tables.read(FETCHES)
    counts_by_url = fetches.groupBy("url", "fetch_id").count().groupBy("url")
    first_fetch_ids = counts_by_url.agg(
        F.min("fetch_id"), min_by("count", "fetch_id") > 1, count("*")
    )
    first_fetch_ids, n_urls = checkpoint_and_count(
        first_fetch_ids.toDF("url", "fetch_id", "repeated", "n_fetches")
    )
    # Select first fetches using only the key columns. HTML is shuffled only for the few with duplicate records.
    is_duplicated = col("repeated")
    unique_fetches, duplicate_fetches = (
        read_fetches_by_id(fetches, first_fetch_ids.filter(condition), n_urls)
        for condition in (~is_duplicated, is_duplicated)
    )
    pages = unique_fetches.unionByName(first_fetches(duplicate_fetches)).withColumn(
        "state", fetch_state()
    )

    columns = ["url", "fetch_id", "fetched_at", "http_status", "state"]
    database = tables.start_database(output_dir)
    database.write(
        {
            "page_snapshot": Replace(pages.filter("state != 'failed'")),
            "failed_urls": Replace(pages.filter("state = 'failed'").select(columns)),
        }
    )
    written_pages = (
        database.read("page_snapshot")
        .select(columns)
        .union(database.read("failed_urls"))
    )
    return written_pages.join(first_fetch_ids.select("url", "n_fetches"), "url")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and the readable text of every page."""
    prepared_pages = prepare_pages(InputTables(spark, data_dir).fetches_to_parse())
    parsed_pages = prepared_pages.withColumns(
        {"title": title_column(), "text": text_column()}
    )
    return first_fetches(parsed_pages).filter("usable").select("url", "title", "text")


def page_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's normalised content and hash, as used by the quality gate and the article store."""
    pages = first_fetches(
        parse_pages(InputTables(spark, data_dir).fetches_to_parse())
    ).filter("usable")
    return pages.select(
        "url", "fetch_id", "content", length("content").alias("content_length"), "hash"
    )


def page_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract, resolve and deduplicate the links of every page. Writes the edge table ``page_links``."""
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir)
    database.write({"page_links": Replace(page_edges(tables.fetches_to_parse()))})
    return database.read("page_links")


def page_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each page's language from its function words and flag whether it passes the English-only filter."""
    tables = InputTables(spark, data_dir)
    pages_with_lang = settings.function_words(tables).identify(
        parse_pages(tables.fetches_to_parse()), col("content")
    )
    pages = first_fetches(pages_with_lang).filter("usable")
    return pages.select(
        "url", "lang", "n_hits", passes_language(col("lang")).alias("passes")
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each document's text and compute the content hash used for deduplication."""
    documents = InputTables(spark, data_dir).read_spread(DOCUMENTS)
    contents = documents.select("doc_id", normalize(col("text")).alias("content"))
    return contents.withColumns(
        {"content_length": length("content"), "hash": content_hash(col("content"))}
    )


def stale_article_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored article with its latest fetch to detect changed or removed pages."""
    tables = InputTables(spark, data_dir)
    articles = tables.read(ARTICLES)

    def parse_fetches(fetches: DataFrame) -> DataFrame:
        return parse_pages(fetches).select(
            "url", "fetch_id", "fetched_at", "http_status", "usable", "hash"
        )

    pages = with_refetch_findings(
        articles,
        get_latest_fetches(tables.read(FETCHES), articles, parse_fetches).distinct(),
    )
    new_hash = when(col("usable"), col("hash")).alias("new_hash")
    return pages.select(
        "url", "finding", col("fetched_at").alias("checked_at"), new_hash
    )


def page_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the content of refetched pages changes, to help decide what to recrawl."""
    parsed_pages = parse_pages(InputTables(spark, data_dir).read_spread(FETCHES))
    usable_hash = when(col("usable"), col("hash"))
    deduped_fetches = parsed_pages.groupBy("url", "fetched_at", "fetch_id").agg(
        F.max(usable_hash).alias("hash")
    )
    ordered_fetches = OrderedGroups(
        deduped_fetches.filter("hash IS NOT NULL"), "url", ["fetched_at", "fetch_id"]
    )
    has_changed = col("hash") != col("previous_hash")
    history = (
        ordered_fetches.with_previous("hash", "previous_hash")
        .rows()
        .groupBy("url")
        .agg(
            count("*").alias("n_fetches"),
            count_distinct("hash").alias("n_versions"),
            count_if(has_changed).alias("n_changes"),
            F.max(when(has_changed, col("fetched_at"))).alias("last_changed_at"),
        )
    )
    return history.filter("n_fetches >= 2")


def fetch_pace_audit(
    spark: SparkSession,
    data_dir: str,
    pause_seconds: float = defaults.PAUSE_BEFORE_FETCH_SECONDS,
) -> DataFrame:
    """Check that the fetchers respected the crawl delay between requests to each site."""
    fetches = InputTables(spark, data_dir).read(FETCHES).filter("site_id IS NOT NULL")
    requests = fetches.select(
        "site_id", "fetch_id", epoch_micros(col("fetched_at")).alias("at")
    ).distinct()
    lagged_requests = (
        OrderedGroups(requests, "site_id", ["at", "fetch_id"])
        .with_previous("at", "previous_at")
        .rows()
    )
    gap_micros = col("at") - col("previous_at")
    minute_start = col("at") - pmod("at", lit(60 * MICROS_PER_SECOND))
    minute_stats = lagged_requests.groupBy("site_id", minute_start).agg(
        count("*").alias("n"),
        count_if(gap_micros < pause_seconds * MICROS_PER_SECOND).alias("n_too_fast"),
        F.min(gap_micros).alias("min_gap"),
    )
    return minute_stats.groupBy("site_id").agg(
        F.sum("n").alias("n_fetches"),
        F.sum("n_too_fast").alias("n_too_fast"),
        F.min("min_gap").alias("min_gap_us"),
        F.max("n").alias("peak_per_minute"),
    )
