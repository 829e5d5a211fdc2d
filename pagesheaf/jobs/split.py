"""Split the tables of a database into one store per category."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from pagesheaf.files import SharedPath
from pagesheaf.functions.cells import store_name
from pagesheaf.operators.ordering import source_position
from pagesheaf.operators.stores import (
    STORE_NAME_COLUMN,
    find_category_column,
    unique_store_column_name,
    route_to_stores,
    row_categories,
    collect_store_names,
)
from pagesheaf.operators.upsert import (
    has_non_null_key,
    deduplicate_keep_last,
    scope_keys,
    drop_conflicting_rows,
)
from pagesheaf.schemas import ARTICLES, KEYS, MIRROR, Keys
from pagesheaf.scratch import checkpoint
from pagesheaf.session import run_concurrently
from pagesheaf.sources.database import Append, Change, Database, Replace
from pagesheaf.sources.sqlite import SqliteFiles, StoredTable
from pagesheaf.sources.tables import InputTables
from pagesheaf.sources.upserts import read_current_rows, upsert_stores

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "store_name string, table_name string, category_column string, n_sent bigint, n_stored bigint"
_SOURCES_METADATA_KEY = "split_sources"


@dataclass(frozen=True)
class SourceTable:
    """A table to be split; ``definition`` is its SQLite DDL.

    If ``order`` is None, rows must be unique on each of ``keys``. Otherwise duplicates are allowed and each store keeps
    the last row. Rows are sorted by the ``order`` columns (ascending, nulls first), then by source position, so an
    empty ``order`` sorts by file name and position in the file. A key containing a null never matches another key.
    """

    name: str
    rows: DataFrame
    keys: Keys = ()
    definition: str | None = None
    order: Sequence[str] | None = None

    @property
    def category_column(self) -> str | None:
        """The name of the category column, if there is one."""
        return find_category_column(self.rows.columns)

    @property
    def store_column(self) -> str:
        """A name for the store column that does not collide with this table's columns."""
        return unique_store_column_name(self.rows.columns)

    @property
    def keys_in_store(self) -> Keys:
        """The table's unique keys, scoped to each store."""
        return scope_keys(self.store_column, self.keys)

    def sent(self) -> DataFrame:
        """Route each row to its stores: once per store if it has a non-null key, otherwise once per category name."""
        return route_to_stores(
            self.rows,
            self.category_column,
            keyed=has_non_null_key(self.keys),
            store_column=self.store_column,
        )

    def routed(self) -> StoredTable:
        """Return the :meth:`sent` rows, keeping the last row per key in each store."""
        if self.order is None or not self.keys:
            return StoredTable(
                self.sent(), self.store_column, self.keys, self.definition
            )
        position_column = "_" * max(map(len, self.rows.columns)) + "position"
        table_with_position = replace(
            self, rows=self.rows.withColumn(position_column, source_position(self.rows))
        )
        deduplicated = deduplicate_keep_last(
            table_with_position.sent(), self.keys_in_store, self.order, position_column
        ).drop(position_column)
        return StoredTable(deduplicated, self.store_column, self.keys, self.definition)

    def merged_into(self, existing_rows: DataFrame) -> Replace:
        """Build a ``Replace`` change that upserts this keyed table's rows into ``existing_rows``."""
        unchanged_rows = drop_conflicting_rows(
            existing_rows, self.sent(), self.keys_in_store
        )
        return Replace(
            unchanged_rows.unionByName(self.routed().rows, allowMissingColumns=True),
            self.store_column,
        )

    def category_counts(self) -> DataFrame:
        """Return ``(category, table_name, store_name, n_sent)``, reading only the category column."""
        categories = self.rows.select(
            explode(row_categories(self.rows, self.category_column)).alias("category")
        )
        return categories.groupBy("category").agg(
            lit(self.name).alias("table_name"),
            store_name(col("category")).alias(STORE_NAME_COLUMN),
            count("*").alias("n_sent"),
        )


@dataclass(frozen=True)
class SplitResult:
    """Summary of a split. ``report`` holds the sent and stored row counts per store and table."""

    report: DataFrame
    skipped: list[str]
    n_stores: int


def load_source_tables(
    spark: SparkSession,
    source: str,
    names: Sequence[str] | None = None,
    keys: Mapping[str, Keys] | None = None,
    order: Mapping[str, Sequence[str]] | None = None,
) -> list[SourceTable]:
    """Load tables from a SQLite file, a crawl database or a folder of Parquet tables; by default all but the mirror.

    Entries in ``keys`` override the keys that SQLite or this library declares for a table. A table listed in ``keys``
    or ``order`` may contain duplicate keys, which are resolved as described in :class:`SourceTable`.
    """
    if SharedPath(spark, source).is_file():
        file = SqliteFiles.at(spark, source)
        names = file.names() if names is None else names
        tables = [
            SourceTable(name, file.read(name), file.keys(name), file.definition(name))
            for name in names
        ]
    else:
        folder = InputTables(spark, source)
        names = (
            [name for name in folder.names() if name != MIRROR]
            if names is None
            else names
        )
        dfs = run_concurrently(
            spark, (partial(folder.discover, name) for name in names)
        )
        tables = [
            SourceTable(name, df, KEYS.get(name, ())) for name, df in zip(names, dfs)
        ]
    keys = {
        name: tuple(map(tuple, table_keys)) for name, table_keys in (keys or {}).items()
    }
    columns = {table.name: table.rows.columns for table in tables}
    for name, table_keys in keys.items():
        if missing := {column for key in table_keys for column in key}.difference(
            columns.get(name, ())
        ):
            raise ValueError(
                f"The source has no table {name} with the key columns {sorted(missing)}"
            )
    order = {**dict.fromkeys(keys, ()), **(order or {})}
    for name, order_columns in order.items():
        if missing := set(order_columns).difference(columns.get(name, ())):
            raise ValueError(
                f"The source has no table {name} with the order columns {sorted(missing)}"
            )
    return [
        replace(
            table, keys=keys.get(table.name, table.keys), order=order.get(table.name)
        )
        for table in tables
    ]


def split_source(
    spark: SparkSession,
    source: str,
    output: str,
    include_uncategorized: bool = False,
    names: Sequence[str] | None = None,
    keys: Mapping[str, Keys] | None = None,
    append: bool = False,
    order: Mapping[str, Sequence[str]] | None = None,
) -> SplitResult:
    """Load tables with :func:`load_source_tables` and write them to the ``output`` database with :func:`split_tables`.

    A table without a category column is skipped unless ``include_uncategorized`` is set, in which case all its rows
    go to the Uncategorized store. If no tables remain, nothing is written.
    """
    tables = load_source_tables(spark, source, names, keys, order)
    selected = [
        table for table in tables if include_uncategorized or table.category_column
    ]
    skipped = [
        table.name
        for table in tables
        if not (include_uncategorized or table.category_column)
    ]
    report = spark.createDataFrame([], _REPORT_SCHEMA).limit(0)
    if selected:
        database = Database(spark, output)
        existing_tables = database.names()
        split_tables(database, selected, append)
        report = checkpoint(_build_report(database, selected, existing_tables))
    result = SplitResult(
        report, skipped, report.select(STORE_NAME_COLUMN).distinct().count()
    )
    log.info(
        "Split %d tables into %d stores; without a category column: %s",
        len(selected),
        result.n_stores,
        skipped,
    )
    return result


def split_tables(
    database: Database, tables: Sequence[SourceTable], append: bool = False
) -> None:
    """Write ``tables`` to their stores in a single commit.

    Keyed tables are upserted within each store; stores that receive no rows are neither read nor written. To keep the
    split idempotent, tables without a key are fully overwritten, as are existing rows with nulls in their keys. Set
    ``append`` when loading an additional source to append such rows instead.
    """

    def build_change(table: SourceTable) -> Change:
        routed = table.routed()
        if table.keys and database.has_data(table.name):
            return upsert_stores(
                database,
                table.name,
                routed.rows,
                table.sent(),
                table.keys_in_store,
                not append,
            )
        return (Append if append else Replace)(routed.rows, routed.store_column)

    for table in tables:
        if database.has_data(table.name) and database.store_column(table.name) is None:
            raise ValueError(
                f"{database.root} has an undivided table {table.name}; split into a folder of its own"
            )
        appends_to_existing = (
            append and not table.keys and database.has_data(table.name)
        )
        if appends_to_existing and set(table.rows.columns) - set(
            database.read(table.name).columns
        ):
            raise ValueError(
                f"Table {table.name} has columns that its copies in {database.root} lack"
            )
    with database.transaction():
        database.write({table.name: partial(build_change, table) for table in tables})
        source_metadata = database.notes.setdefault(_SOURCES_METADATA_KEY, {})
        source_metadata.update(
            {table.name: (table.keys, table.definition) for table in tables}
        )


def _build_report(
    database: Database, tables: Sequence[SourceTable], existing_tables: Sequence[str]
) -> DataFrame:
    def build_counts(table: SourceTable) -> DataFrame:
        sent_counts = table.category_counts().select(
            STORE_NAME_COLUMN, "n_sent", lit(0).alias("n_stored")
        )
        stored_rows = database.read(
            table.name,
            stores=(
                collect_store_names(sent_counts)
                if table.name in existing_tables
                else None
            ),
        )
        stored_counts = stored_rows.select(
            database.store_column(table.name), lit(0), lit(1)
        )
        labels = {
            "table_name": lit(table.name),
            "category_column": lit(table.category_column).cast("string"),
        }
        return sent_counts.union(stored_counts).withColumns(labels)

    grouped = reduce(DataFrame.union, map(build_counts, tables)).groupBy(
        STORE_NAME_COLUMN, "table_name", "category_column"
    )
    return grouped.agg(
        F.sum("n_sent").alias("n_sent"), F.sum("n_stored").alias("n_stored")
    ).filter("n_sent > 0")


def get_stored_tables(database: Database) -> dict[str, StoredTable]:
    """Return the tables that are partitioned by store. Within its stores, the mirror table is named articles."""
    tables = {}
    for name in filter(database.store_column, database.names()):
        store_table_name = (
            ARTICLES if name == MIRROR and not database.store_column(ARTICLES) else name
        )
        keys, definition = database.notes.get(_SOURCES_METADATA_KEY, {}).get(
            name, (KEYS.get(store_table_name, ()), None)
        )
        keys = tuple(map(tuple, keys))
        tables[store_table_name] = StoredTable(
            read_current_rows(database, name),
            database.store_column(name),
            keys,
            definition,
        )
    return tables
