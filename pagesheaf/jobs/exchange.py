"""SQLite import and export for crawl databases and category stores."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    explode_outer,
    length,
    lit,
    lower,
    regexp_extract,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from pagesheaf import defaults
from pagesheaf.files import SharedPath
from pagesheaf.functions.cells import (
    MIXED_TYPE_SCHEMA,
    category_names,
    mixed_as_text,
    store_name,
)
from pagesheaf.operators.frontier import filter_unknown_urls
from pagesheaf.operators.ordering import with_position
from pagesheaf.operators.skew import first_per_key
from pagesheaf.operators.stores import STORE_NAME_COLUMN
from pagesheaf.operators.upsert import deduplicate_writes
from pagesheaf.schemas import (
    ARTICLE_COLUMNS,
    ARTICLES,
    MIRROR,
    QUEUE,
    SCHEMAS,
    SKIPPED_FILES,
    VISITED,
)
from pagesheaf.scratch import checkpoint
from pagesheaf.sources.database import Database, Replace
from pagesheaf.sources.sqlite import (
    SqliteFiles,
    StoredTable,
    get_cell_at,
    get_column_positions,
    write_cells,
    write_store_files,
)
from pagesheaf.sources.tables import build_import_change

log = logging.getLogger(__name__)

_EXPORT_PREFIX = "export-"
_WHOLE_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_LOG_SAMPLE_SIZE = 10


def export_stores(
    spark: SparkSession,
    tables: Mapping[str, StoredTable],
    output_dir: str,
    bytes_per_volume: int | None = None,
) -> str:
    """Write one SQLite file per store to the next ``export-<number>`` folder in ``output_dir`` and return its path.

    Using a new folder avoids modifying files that may be in use and leaves no stale files for deleted stores.
    """
    root = SharedPath(spark, output_dir)
    suffixes = (
        name.removeprefix(_EXPORT_PREFIX)
        for name in root.names()
        if name.startswith(_EXPORT_PREFIX)
    )
    folder = f"{root}/{_EXPORT_PREFIX}{max(map(int, filter(str.isdecimal, suffixes)), default=0) + 1:05d}"
    write_store_files(tables, folder, bytes_per_volume)
    return folder


def import_stores(database: Database, folder: str) -> None:
    """Overwrite the mirror with the articles from a folder of per-category SQLite files, one store per file."""
    files = SqliteFiles.at(database.spark, folder)
    if ARTICLES in files.names():
        database.write(
            {
                MIRROR: Replace(
                    _cast_to_known_schema(
                        files.read(ARTICLES, STORE_NAME_COLUMN), MIRROR
                    ),
                    STORE_NAME_COLUMN,
                )
            }
        )
    else:
        log.warning(
            "No file in %s has a table %s; nothing was imported", folder, ARTICLES
        )


def import_crawl(database: Database, file: str) -> None:
    """Import all tables of a SQLite crawl database into an empty database so the crawl can be resumed."""
    _require_empty_database(database)
    source = SqliteFiles.at(database.spark, file)
    _write_state(
        database,
        {
            name: _cast_to_known_schema(source.read(name), name)
            for name in source.names()
        },
    )


def merge_crawls(
    database: Database, files: SqliteFiles, file_order: Column | str = "file"
) -> None:
    """Merge the state of several crawls into an empty database so they can be resumed as a single crawl.

    Articles are deduplicated by URL and by hash, keeping the most recently scraped; ties go to the later file.
    A URL visited by any crawl counts as visited, and the rest stay queued in file order. Unreadable files are
    recorded in the ``skipped_files`` table.
    """
    _require_empty_database(database)

    def read_table(name: str, *columns: str) -> DataFrame:
        df = files.rows(places=get_column_positions(*columns)).filter(
            lower("table") == name
        )
        text_columns = (
            mixed_as_text(get_cell_at(col("places")[index]))
            for index in range(len(columns))
        )
        return (
            df.select(file_order, *text_columns)
            .toDF("file_order", *columns)
            .filter("url IS NOT NULL")
        )

    scraped_date = when(
        col("scraped_date").rlike(_WHOLE_SECONDS),
        col("scraped_date").try_cast("timestamp_ntz"),
    )
    # Fall back to the URL so that articles with a null hash are not treated as duplicates of each other.
    content_key = coalesce(concat(lit("hash "), "hash"), concat(lit("url "), "url"))
    versions = read_table(ARTICLES, *ARTICLE_COLUMNS).withColumns(
        {"scraped_date": scraped_date, "content_key": content_key}
    )
    articles = deduplicate_writes(
        versions,
        (("url",), ("content_key",)),
        struct("scraped_date", "file_order", "url"),
    )
    visited = checkpoint(
        read_table(VISITED, "url")
        .select("url")
        .union(versions.select("url"))
        .distinct()
    )

    entries = _cast_to_known_schema(read_table(QUEUE, "id", "url", "depth"), QUEUE)
    pending = filter_unknown_urls(
        first_per_key(entries, ["url"], struct("file_order", "id")), visited
    )
    queue = with_position(
        pending.withColumnRenamed("id", "own_id"), ["file_order", "own_id", "url"], "id"
    )
    state = {
        ARTICLES: articles.select(*ARTICLE_COLUMNS),
        VISITED: visited,
        QUEUE: queue.select("id", "url", "depth"),
    }
    _write_state(database, {**state, SKIPPED_FILES: files.unreadable()})
    _log_count("Skipped %d unreadable files, such as %s", database.read(SKIPPED_FILES))


def split_sqlite_file(
    spark: SparkSession,
    source: str,
    output_dir: str,
    include_uncategorized: bool = False,
) -> DataFrame:
    """Run :func:`split_sqlite_files` on one file, writing its stores directly to the new folder ``output_dir``."""
    if not SharedPath(spark, source).is_file():
        raise FileNotFoundError(f"Source not found: {source}")
    report = split_sqlite_files(
        SqliteFiles.at(spark, source),
        output_dir,
        include_uncategorized,
        subfolders=False,
    )
    return report.drop("source")


def split_sqlite_files(
    files: SqliteFiles,
    output_dir: str,
    include_uncategorized: bool = False,
    subfolders: bool = True,
) -> DataFrame:
    """Split each file into per-category SQLite files in a subfolder named after it, using one job for all files.

    Table definitions and value types are preserved, and each table's own keys determine which rows are replaced.
    Tables without a category column are skipped, or go to the Uncategorized store if ``include_uncategorized`` is set.
    Returns the input row count and statistics read back from the output, per source, store and table.
    """
    category_position = _category_column_position()
    df = files.rows(
        place=category_position,
        subfolder=col("file") if subfolders else lit(None).cast("string"),
    )
    df = df.filter(lit(include_uncategorized) | col("place").isNotNull())
    categories = category_names(get_cell_at(col("place")), MIXED_TYPE_SCHEMA)
    routed = df.withColumn("store", explode_outer(transform(categories, store_name)))
    output_files = write_cells(routed, output_dir)

    _log_count("Skipped %d unreadable files, such as %s", files.unreadable())
    if not include_uncategorized:
        skipped = (
            files.tables().filter(category_position.isNull()).select("file", "table")
        )
        _log_count("Skipped %d tables without a category column, such as %s", skipped)
    _log_count("Wrote %d stores, such as %s", output_files)

    keys = ["source", STORE_NAME_COLUMN, "table_name"]
    input_counts = (
        routed.groupBy(coalesce("subfolder", lit("")), "store", "table")
        .count()
        .toDF(*keys, "n_sent")
    )
    stored = SqliteFiles.listed(output_files, output_dir).rows(
        source=regexp_extract("file", "^(.*)/", 1)
    )
    blob_bytes = aggregate(
        array_compact("cells.blob"), lit(0), lambda total, blob: total + length(blob)
    )
    output_stats = (
        stored.withColumnsRenamed({"store": STORE_NAME_COLUMN, "table": "table_name"})
        .groupBy(*keys, "primary_key")
        .agg(
            F.count("*").alias("n_stored"),
            F.sum(length(array_join("cells.text", ""))).alias("text_chars"),
            F.sum(blob_bytes).alias("blob_bytes"),
            F.max(array_max("cells.integer")).alias("max_integer"),
        )
    )
    metrics = ("n_sent", "n_stored", "text_chars", "blob_bytes", "max_integer")
    return output_stats.join(input_counts, keys).select(
        *keys, array_join("primary_key", ",").alias("primary_key"), *metrics
    )


def _category_column_position() -> Column:
    """Return the position of the highest-priority category column (case-insensitive); ties go to the last one."""

    def rank_column(column: Column, position: Column) -> Column:
        priority = array_position(
            lit(list(defaults.CATEGORY_COLUMN_NAMES)), lower(column)
        )
        return when(priority > 0, struct(-priority, position.alias("place")))

    return array_max(transform("columns", rank_column))["place"]


def _require_empty_database(database: Database) -> None:
    if database.names():
        raise FileExistsError(
            f"{database.root} holds tables already; import into a new folder"
        )


def _write_state(database: Database, tables: Mapping[str, DataFrame]) -> None:
    """Write ``tables``, adding missing columns to the crawl state tables and creating any that are not provided."""
    state_tables = (QUEUE, VISITED, ARTICLES)
    aligned_tables = {
        name: (
            database.read(name).unionByName(df, allowMissingColumns=True)
            if name in state_tables
            else df
        )
        for name, df in tables.items()
    }
    with database.transaction():
        database.write(
            {name: build_import_change(name, df) for name, df in aligned_tables.items()}
        )
        database.create(*state_tables)


def _cast_to_known_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Cast the columns of a known table to its schema, regardless of the types declared in the file."""

    def unwrap_column(column: str) -> Column:
        return (
            mixed_as_text(df[column])
            if df.schema[column].dataType == MIXED_TYPE_SCHEMA
            else df[column]
        )

    fields = StructType.fromDDL(SCHEMAS[table_name]) if table_name in SCHEMAS else []
    present_fields = [field for field in fields if field.name in df.columns]
    return df.withColumns(
        {
            field.name: unwrap_column(field.name).cast(field.dataType)
            for field in present_fields
        }
    )


def _log_count(message: str, df: DataFrame) -> None:
    if count := df.count():
        log.info(message, count, [tuple(row) for row in df.take(_LOG_SAMPLE_SIZE)])
