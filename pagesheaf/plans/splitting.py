"""Queries that parse category values and partition tables into one store per category."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    posexplode,
)

from pagesheaf.defaults import UNCATEGORIZED
from pagesheaf.functions.text import content_length
from pagesheaf.jobs.exchange import export_stores, split_sqlite_files
from pagesheaf.jobs.split import (
    SourceTable,
    load_source_tables,
    split_source,
    split_tables,
)
from pagesheaf.operators.ordering import top_per_group
from pagesheaf.operators.skew import salted_join
from pagesheaf.operators.stores import (
    STORE_NAME_COLUMN,
    flag_copies,
    route_to_stores,
    row_categories,
)
from pagesheaf.schemas import (
    ARTICLE_KEYS,
    ARTICLE_WRITES,
    ARTICLES,
    ATTACHMENTS,
    DATABASE_FILES,
    FETCHES,
    KEYS,
    MIRROR,
    NOTES,
    QUEUE,
    VISITED,
)
from pagesheaf.scratch import checkpoint, new_scratch_path
from pagesheaf.sources.database import Database, Replace
from pagesheaf.sources.sqlite import SqliteFiles
from pagesheaf.sources.tables import InputTables

log = logging.getLogger(__name__)

CRAWL_TABLES = (ARTICLES, QUEUE, VISITED, NOTES, ATTACHMENTS)
INSPECTED_TABLES = (*CRAWL_TABLES, FETCHES, "embeddings", "labels", "events")


def split_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = CRAWL_TABLES,
) -> DataFrame:
    """Split tables with a category column into per-category stores and return row counts by store and table."""
    result = split_source(
        spark, data_dir, output_dir or new_scratch_path(spark, "stores"), names=names
    )
    return result.report.drop("category_column")


def split_database_all_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = CRAWL_TABLES,
) -> DataFrame:
    """Split a database by category, copying tables without a category column to the Uncategorized store."""
    output_dir = output_dir or new_scratch_path(spark, "stores")
    return split_source(
        spark, data_dir, output_dir, include_uncategorized=True, names=names
    ).report


def split_last_row_wins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split article writes and notes by category, deduplicating each store to the latest row per key.

    Row counts per store, including superseded rows, are written to the ``split_report`` table alongside the stores.
    """
    keys = {ARTICLE_WRITES: ARTICLE_KEYS, NOTES: (("note_id", "url"),)}
    order = {
        ARTICLE_WRITES: ("write_id",),
        NOTES: ("noted_at", "genre", "tags", "note_text"),
    }
    output_dir = output_dir or new_scratch_path(spark, "stores")
    result = split_source(
        spark, data_dir, output_dir, names=list(keys), keys=keys, order=order
    )
    stores = Database(spark, output_dir)
    stores.write({"split_report": Replace(result.report)})
    log.info(
        "The rows sent to each store are listed in %s", *stores.folders("split_report")
    )

    def read_stored_rows(name: str, id_column: str, *columns: str) -> DataFrame:
        df = stores.read(name).select(
            STORE_NAME_COLUMN, lit(name), id_column, "url", *columns
        )
        return df.toDF(
            STORE_NAME_COLUMN, "table_name", "row_id", "url", "cell", "body", "row_time"
        )

    writes_df = read_stored_rows(
        ARTICLE_WRITES, "write_id", "category", "content", "written_at"
    )
    return writes_df.union(
        read_stored_rows(NOTES, "note_id", "tags", "note_text", "noted_at")
    )


def split_report(
    spark: SparkSession, data_dir: str, names: Sequence[str] = CRAWL_TABLES
) -> DataFrame:
    """Dry-run a split and return row counts per category and table, per category, and in total."""
    categorized_tables = [
        table
        for table in load_source_tables(spark, data_dir, names)
        if table.category_column
    ]
    if not categorized_tables:
        raise ValueError(f"None of the tables {list(names)} has a category column")
    counts_df = checkpoint(
        reduce(
            DataFrame.union, (table.category_counts() for table in categorized_tables)
        )
    )
    aggregations = (
        coalesce(F.sum("n_sent"), lit(0)).alias("n_sent"),
        count_distinct("category").alias("n_categories"),
        count_distinct(STORE_NAME_COLUMN).alias("n_stores"),
    )
    grouping_sets = {
        "table": ["category", "table_name"],
        "category": ["category"],
        "total": [],
    }
    reports = [
        counts_df.groupBy(*keys)
        .agg(*aggregations)
        .select(lit(level).alias("level"), "*")
        for level, keys in grouping_sets.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )


def detect_category_columns(
    spark: SparkSession, data_dir: str, names: Sequence[str] = INSPECTED_TABLES
) -> DataFrame:
    """Profile tables before a split, returning each table's category column, column count and row count."""

    def profile_table(table: SourceTable) -> DataFrame:
        return table.rows.agg(
            lit(table.name).alias("table_name"),
            lit(table.category_column).cast("string").alias("category_column"),
            lit(len(table.rows.columns)).alias("n_columns"),
            count("*").alias("n_rows"),
        )

    return reduce(
        DataFrame.union, map(profile_table, load_source_tables(spark, data_dir, names))
    )


def parse_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode note tags (a single name, a delimited list or a JSON array) into one row per category name."""
    return _explode_category_names(
        InputTables(spark, data_dir).read(NOTES), "note_id", "tags"
    ).drop("column_name")


def parse_list_and_binary_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the attachments' array and binary category columns into one row per category name."""
    attachments_df = InputTables(spark, data_dir).read(ATTACHMENTS)
    return DataFrame.union(
        *(
            _explode_category_names(attachments_df, "file_id", column)
            for column in ("topics", "labels")
        )
    )


def category_store_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map note categories to store names and count the categories per store to expose name collisions."""
    categories_df = checkpoint(
        _read_source_table(InputTables(spark, data_dir), NOTES).category_counts()
    )
    store_counts_df = categories_df.groupBy(STORE_NAME_COLUMN).agg(
        count("*").alias("n_sharing")
    )
    return salted_join(
        categories_df, store_counts_df, STORE_NAME_COLUMN, "category"
    ).select("category", STORE_NAME_COLUMN, "n_sent", "n_sharing")


def split_keyless_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fan out each note to the stores for all its tags. The table has no key, so rows are not deduplicated."""
    tables = InputTables(spark, data_dir)
    return _split(tables, _read_source_table(tables, NOTES), output_dir)


def split_keyed_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split attachments by topic, preserving the primary key and the array, binary and struct columns."""
    tables = InputTables(spark, data_dir)
    stored_df = _split(tables, _read_source_table(tables, ATTACHMENTS), output_dir)
    labels_hex = F.hex("labels").alias("labels_hex")
    return stored_df.select(
        STORE_NAME_COLUMN,
        "file_id",
        "file_name",
        "topics",
        labels_hex,
        "details.size_bytes",
    )


def split_numeric_label(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split embeddings by their numeric category column."""
    tables = InputTables(spark, data_dir)
    stored_df = _split(
        tables, SourceTable("embeddings", tables.discover("embeddings")), output_dir
    )
    return stored_df.select(
        STORE_NAME_COLUMN, "vec_id", "label", array_size("embedding").alias("n_dims")
    )


def split_by_linked_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split articles by the tags of their notes, joined on URL. Articles without notes go to Uncategorized."""
    tables = InputTables(spark, data_dir)
    routed_notes_df = route_to_stores(
        tables.read(NOTES).select("note_id", "url", "tags"), "tags", keyed=False
    )
    note_counts_df = routed_notes_df.groupBy("url", STORE_NAME_COLUMN).agg(
        count_distinct("note_id").alias("n_notes")
    )
    articles_df = (
        tables.read(ARTICLES)
        .join(note_counts_df, "url", "left")
        .fillna({STORE_NAME_COLUMN: UNCATEGORIZED, "n_notes": 0})
    )
    stores = tables.start_database(output_dir)
    stores.write({ARTICLES: Replace(articles_df, STORE_NAME_COLUMN)})
    return stores.read(ARTICLES).select(STORE_NAME_COLUMN, "url", "hash", "n_notes")


def split_into_existing_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert articles into category stores already populated by mirror mode or a previous split."""
    tables = InputTables(spark, data_dir)
    stores = tables.start_database(output_dir)
    articles = _read_source_table(tables, ARTICLES)
    if ARTICLES in stores.names():
        split_tables(stores, [articles])
    else:
        stores.write({ARTICLES: articles.merged_into(tables.read(MIRROR))})
    return flag_copies(stores.read(ARTICLES), articles.routed().rows, "from_split")


def split_spot_check(
    spark: SparkSession, data_dir: str, sample_size: int = 5
) -> DataFrame:
    """Return the rows with the lowest hashes in each category store as a deterministic sample for manual review."""
    routed_df = _read_source_table(InputTables(spark, data_dir), ARTICLES).routed().rows
    sample_df = top_per_group(
        routed_df.select(STORE_NAME_COLUMN, "url", "title", "hash"),
        STORE_NAME_COLUMN,
        ["hash", "url"],
        sample_size,
        "pick_no",
    )
    store_counts_df = routed_df.groupBy(STORE_NAME_COLUMN).agg(
        count("*").alias("n_in_store")
    )
    return sample_df.join(store_counts_df, STORE_NAME_COLUMN).select(
        STORE_NAME_COLUMN, "pick_no", "url", "title", "n_in_store"
    )


def export_category_databases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export articles to one SQLite file per category and return per-store statistics read from those files."""
    routed_articles = _read_source_table(
        InputTables(spark, data_dir), ARTICLES
    ).routed()
    export_dir = export_stores(
        spark,
        {ARTICLES: routed_articles},
        output_dir or new_scratch_path(spark, "sqlite"),
    )
    files = SqliteFiles.at(spark, export_dir)
    exported_df = (
        files.read(ARTICLES, STORE_NAME_COLUMN)
        if files.names()
        else routed_articles.rows.limit(0)
    )
    return exported_df.groupBy(STORE_NAME_COLUMN).agg(
        count("*").alias("n_rows"),
        count("title").alias("n_titles"),
        F.sum(content_length(col("content"))).alias("n_chars"),
        F.min("hash").alias("min_hash"),
        F.max("scraped_date").alias("last_scraped"),
    )


def split_sqlite_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    include_uncategorized: bool = False,
) -> DataFrame:
    """Split each SQLite database into one file per category and return per-table statistics read from those files."""
    files = SqliteFiles.of_table(InputTables(spark, data_dir).read(DATABASE_FILES))
    report_df = split_sqlite_files(
        files, output_dir or new_scratch_path(spark, "sqlite"), include_uncategorized
    )
    return report_df.select(
        col("source").cast("bigint").alias("db_id"), *report_df.columns[1:]
    )


def _read_source_table(tables: InputTables, name: str) -> SourceTable:
    return SourceTable(name, tables.read(name), KEYS.get(name, ()))


def _split(
    tables: InputTables, table: SourceTable, output_dir: str | None
) -> DataFrame:
    stores = tables.start_database(output_dir)
    split_tables(stores, [table])
    return stores.read(table.name)


def _explode_category_names(
    table: DataFrame, id_column: str, category_column: str
) -> DataFrame:
    names = posexplode(row_categories(table, category_column)).alias(
        "item_pos", "category"
    )
    exploded_df = table.select(
        id_column, lit(category_column).alias("column_name"), names
    )
    return exploded_df.withColumn("item_pos", col("item_pos") + 1)
