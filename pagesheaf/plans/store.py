"""Queries that update, audit and report on the main store and its per-category mirror."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from pagesheaf.defaults import LANGUAGES, MIN_CONTENT_LENGTH
from pagesheaf.functions import urls
from pagesheaf.functions.cells import store_name
from pagesheaf.functions.text import content_length
from pagesheaf.jobs import articles as article_jobs
from pagesheaf.jobs import mirror as mirror_jobs
from pagesheaf.operators.stores import STORE_NAME_COLUMN, with_mirror_store
from pagesheaf.operators.upsert import build_version_history
from pagesheaf.plans import settings
from pagesheaf.schemas import (
    ARTICLE_WRITES,
    ARTICLES,
    FUNCTION_WORDS,
    KEYWORDS,
    MIRROR,
    QUARANTINE,
    TRUSTED_HOSTS,
)
from pagesheaf.sources.tables import InputTables


def article_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming writes into the main store, replacing rows that match on either URL or content hash."""
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir)
    article_jobs.apply_writes(
        database, tables.read(ARTICLE_WRITES), tables.state(database, ARTICLES)
    )
    return database.read(ARTICLES)


def article_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history that upserts overwrite: each article version and the write that superseded it."""
    tables = InputTables(spark, data_dir)
    return build_version_history(tables.read(ARTICLES), tables.read(ARTICLE_WRITES))


def mirror_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming writes into the per-category stores. Copies in an article's previous store are not deleted."""
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir)
    initial_mirror_df = None if MIRROR in database.names() else tables.read(MIRROR)
    mirror_jobs.apply_writes_to_mirror(
        database, tables.read(ARTICLE_WRITES), initial_mirror_df
    )
    return database.read(MIRROR)


def mirror_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the per-category stores from the main store, fixing missing, outdated and misplaced copies."""
    database = InputTables(spark, data_dir).start_database(output_dir, ARTICLES)
    mirror_jobs.rebuild_mirror(database)
    return database.read(MIRROR)


def mirror_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every missing, outdated, misplaced or orphaned copy in the per-category stores."""
    tables = InputTables(spark, data_dir)
    # Compare rows by digest to avoid shuffling article content.
    digest = sha2(to_json(struct("title", "content", "category", "hash")), 256)
    expected_store = store_name(col("category"))
    articles_df = tables.read(ARTICLES).select(
        "url", expected_store.alias("home"), digest.alias("original")
    )
    mirror_df = tables.read(MIRROR).select(
        STORE_NAME_COLUMN, "url", digest.alias("copy")
    )
    mismatch_type = (
        when(col("home").isNull(), "orphan")
        .when(col("home") != col(STORE_NAME_COLUMN), "misplaced")
        .when(col("original") != col("copy"), "outdated")
    )
    audited_df = mirror_df.join(articles_df, "url", "left").select(
        STORE_NAME_COLUMN, "url", mismatch_type.alias("problem")
    )
    missing_df = articles_df.select(col("home").alias(STORE_NAME_COLUMN), "url").join(
        mirror_df, [STORE_NAME_COLUMN, "url"], "left_anti"
    )
    return audited_df.filter("problem IS NOT NULL").union(
        missing_df.withColumn("problem", lit("missing"))
    )


def restore_from_mirrors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the per-category stores back into one articles table, e.g. to recover a lost main store."""
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir)
    mirror_jobs.restore_articles(database, tables.read(MIRROR))
    return database.read(ARTICLES)


def reclassify_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reclassify stored articles after a taxonomy change and return those whose category changed."""
    tables = InputTables(spark, data_dir)
    settings.require_settings(tables, KEYWORDS)
    database = tables.start_database(output_dir)
    changed_df = article_jobs.reclassify(
        database, settings.taxonomy(tables), tables.state(database, ARTICLES)
    )
    return changed_df.withColumns(
        {
            f"{prefix}_store": store_name(col(f"{prefix}_category"))
            for prefix in ("old", "new")
        }
    )


def revalidate_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    languages: Sequence[str] = LANGUAGES,
    min_length: int = MIN_CONTENT_LENGTH,
) -> DataFrame:
    """Quarantine and return stored articles that fail the current quality rules or host whitelist."""
    tables = InputTables(spark, data_dir)
    settings.require_settings(tables, TRUSTED_HOSTS, FUNCTION_WORDS)
    database = tables.start_database(output_dir)
    quality_gate = settings.build_quality_gate(tables, None, languages, min_length)
    article_jobs.revalidate(database, quality_gate, tables.state(database, ARTICLES))
    return database.read(QUARANTINE).select("url", *article_jobs.QUARANTINE_FLAGS)


def category_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's daily article count, distinct host count, average content length and running total."""
    articles_df = with_mirror_store(
        InputTables(spark, data_dir).read(ARTICLES).filter("scraped_date IS NOT NULL")
    )
    daily_stats_df = articles_df.groupBy(
        STORE_NAME_COLUMN, col("scraped_date").cast("date").alias("day")
    ).agg(
        count("*").alias("n_articles"),
        count_distinct(urls.host(col("url"))).alias("n_hosts"),
        avg(content_length(col("content"))).alias("avg_chars"),
    )
    return daily_stats_df.withColumn(
        "running_total",
        F.sum("n_articles").over(Window.partitionBy(STORE_NAME_COLUMN).orderBy("day")),
    )
