"""Queries that run the quality gate over the fetch log and report on the results."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    length,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from pagesheaf.functions import urls
from pagesheaf.functions.text import normalize
from pagesheaf.operators.known_languages import OTHER
from pagesheaf.operators.pages import first_fetches, parse_pages
from pagesheaf.operators.quality import CHECK_COLUMNS, REASONS, with_verdicts
from pagesheaf.operators.skew import salted_join
from pagesheaf.plans import settings
from pagesheaf.schemas import ARTICLES, DOCUMENTS, FETCHES, VISITED
from pagesheaf.scratch import checkpoint
from pagesheaf.sources.database import Replace
from pagesheaf.sources.tables import InputTables

log = logging.getLogger(__name__)


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each page as accepted or with its first rejection reason. Writes the table ``quality_verdicts``."""
    tables = InputTables(spark, data_dir)
    verdicts = (
        _get_page_verdicts(tables)
        .filter("usable")
        .select("url", "fetch_id", "hash", "reason")
    )
    database = tables.start_database(output_dir)
    database.write({"quality_verdicts": Replace(verdicts)})
    return database.read("quality_verdicts")


def reject_unlisted_languages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    known_languages: Sequence[str] = ("en", "de"),
) -> DataFrame:
    """Run the quality gate, also rejecting pages that are not in a known language. Writes ``language_verdicts``."""
    tables = InputTables(spark, data_dir)
    verdicts = _get_page_verdicts(
        tables, "lang", known_languages=known_languages
    ).filter("usable")
    database = tables.start_database(output_dir)
    database.write(
        {"language_verdicts": Replace(verdicts.select("url", "hash", "lang", "reason"))}
    )
    written_verdicts = database.read("language_verdicts")
    log.info(
        "Rejected %d pages as being in no known language",
        written_verdicts.filter(col("lang") == OTHER).count(),
    )
    return written_verdicts


def quality_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of failed, rejected and accepted pages by reason."""
    verdicts = _get_page_verdicts(InputTables(spark, data_dir), "fetched_at")
    counts = verdicts.groupBy(
        col("fetched_at").cast("date").alias("day"), "reason"
    ).agg(F.count("*").alias("n_pages"))
    return _with_share(counts, "n_pages", "day")


def host_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each host's acceptance rate and page counts by verdict."""
    verdicts = _get_page_verdicts(InputTables(spark, data_dir))
    reason_counts = [
        count_if(col("reason") == reason).alias(f"n_{reason.lower()}")
        for reason in REASONS
    ]
    host_stats = verdicts.groupBy(urls.host(col("url")).alias("host")).agg(
        F.count("*").alias("n_urls"), *reason_counts
    )
    return host_stats.withColumn("accept_rate", col("n_accepted") / col("n_urls"))


def gate_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages by combination of failed checks, to show the impact of relaxing a check."""
    verdicts = _get_page_verdicts(InputTables(spark, data_dir)).filter("usable")
    return verdicts.groupBy(
        (~col("right_language")).alias("fails_language"),
        col("duplicate").alias("fails_duplicate"),
        (~col("trusted")).alias("fails_source"),
        (~col("long_enough")).alias("fails_length"),
    ).agg(F.count("*").alias("n_pages"), count_distinct("hash").alias("n_contents"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List groups of pages with identical content, with page and host counts and the URL kept by deduplication."""
    tables = InputTables(spark, data_dir)
    pages = (
        settings.build_quality_gate(tables)
        .checked_pages(tables.fetches_to_parse())
        .filter("usable")
    )
    groups = pages.groupBy("hash").agg(
        F.count("*").alias("n_pages"),
        count_distinct(urls.host(col("url"))).alias("n_hosts"),
        F.max("content_length").alias("content_length"),
        min_by("url", "fetch_id").alias("first_url"),
        min_by("url", when(col("eligible"), col("fetch_id"))).alias("kept_url"),
    )
    return groups.filter("n_pages >= 2")


def known_content_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pages to stored articles with the same content hash."""
    tables = InputTables(spark, data_dir)
    pages = checkpoint(
        first_fetches(parse_pages(tables.fetches_to_parse()))
        .filter("usable")
        .select("url", "hash")
    )
    articles = tables.read(ARTICLES).selectExpr(
        "hash", "url AS stored_url", "scraped_date AS stored_date"
    )
    same_url = (col("url") == col("stored_url")).alias("same_url")
    return salted_join(pages, articles, "hash", "url").select(
        "url", "hash", "stored_url", "stored_date", same_url
    )


def url_host_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the host of every visited URL against the whitelist, by exact and substring match."""
    tables = InputTables(spark, data_dir)
    hosts = tables.read(VISITED).withColumn("host", urls.host(col("url")))
    return settings.whitelist(tables).with_gates(hosts, col("host"))


def whitelist_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches wasted on followable but untrusted hosts, whose pages can never be stored."""
    tables = InputTables(spark, data_dir)
    whitelist = settings.whitelist(tables)
    host, entry = col("host"), col("entry")
    fetches = tables.read(FETCHES).select(
        "url", "fetch_id", urls.host(col("url")).alias("host")
    )
    untrusted_by_host = (
        whitelist.with_gates(fetches, host)
        .filter("followable AND NOT trusted")
        .groupBy("host")
    )
    host_stats = untrusted_by_host.agg(
        count_distinct("url").alias("n_urls"),
        count_distinct("fetch_id").alias("n_fetches"),
    )

    entry_sort_keys = transform(
        "entries.host", lambda name: struct(-length(name), name.alias("name"))
    )
    host_stats = whitelist.with_matches(host_stats, host, "entries").withColumn(
        "entry", array_min(entry_sort_keys)["name"]
    )
    hostname = urls.strip_userinfo_and_port(host)
    mismatch_type = (
        when(hostname == entry, "port_or_user")
        .when(hostname == concat(lit("www."), entry), "www")
        .when(hostname.endswith(concat(lit("."), entry)), "subdomain")
        .otherwise("lookalike")
    )
    return host_stats.select(
        "host", "entry", mismatch_type.alias("kind"), "n_urls", "n_fetches"
    )


def language_gate_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the function-word language detector against the document labels."""
    tables = InputTables(spark, data_dir)
    documents = tables.read_spread(DOCUMENTS).select(
        coalesce("lang", lit("unknown")).alias("labelled"), "text"
    )
    predictions = settings.function_words(tables).identify(
        documents, normalize(col("text"))
    )
    label_pairs = predictions.groupBy(
        "labelled", coalesce("lang", lit("unknown")).alias("detected")
    )
    return _with_share(
        label_pairs.agg(F.count("*").alias("n_docs")), "n_docs", "labelled"
    )


def _get_page_verdicts(
    tables: InputTables, *extra_cols: str, **gate_options
) -> DataFrame:
    """Return the verdict for each URL in the fetch log, assuming an empty article store. The HTML is parsed once."""
    pages = settings.build_quality_gate(tables, **gate_options).checked_pages(
        tables.fetches_to_parse()
    )
    return with_verdicts(
        checkpoint(pages.select("url", "fetch_id", *CHECK_COLUMNS, *extra_cols)),
        "fetch_id",
    )


def _with_share(counts: DataFrame, count: str, partition_col: str) -> DataFrame:
    """Add each row's share of its ``partition_col`` total. Expects ``counts`` pre-aggregated to a few rows per key."""
    return counts.withColumn(
        "share", col(count) / F.sum(count).over(Window.partitionBy(partition_col))
    )
