"""Merge-on-read upserts that limit write amplification on large tables.

Each batch appends its rows to the table and the keys of the rows they supersede to a narrow delete log.
:func:`read_current_rows` filters out the superseded rows. A run ends with :func:`compact_tables`, which physically
removes them, so that the table can be read without the delete log again. For a large table, compaction rewrites only
the folders with superseded rows, unless those make up at least half of it.

For a table partitioned by store, only the stores affected by a write are read, and each is compacted independently.
A store is skipped unless it has superseded rows or is fragmented across many folders.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from pagesheaf.operators.skew import checkpoint_and_measure
from pagesheaf.operators.stores import collect_store_names
from pagesheaf.operators.upsert import find_conflicting_keys, anti_join_keys
from pagesheaf.schemas import Keys
from pagesheaf.scratch import checkpoint
from pagesheaf.sources.buckets import select_folders_to_merge
from pagesheaf.sources.database import (
    FILE_COLUMN,
    Append,
    Changes,
    Database,
    Replace,
    Rewrite,
)

MAX_FOLDERS = 256

_DELETE_KEYS_PREFIX = "_displaced_"


def upsert(
    database: Database,
    name: str,
    rows: DataFrame,
    replaced_keys: DataFrame,
    store_column: str | None = None,
    stores: Collection[str] | None = None,
) -> Changes:
    """Build the changes that append ``rows`` to a table and delete the existing rows matching ``replaced_keys``.

    If ``stores`` is given, only those stores are searched for rows to delete.
    """

    def build_delete_log_append() -> Append:
        keys, key_bytes = replaced_keys, None
        if database.is_large(name):
            keys, key_bytes = checkpoint_and_measure(keys, *keys.columns)
        matched_rows = database.read_matching(
            name, keys, True, stores, key_bytes=key_bytes, exact=True
        )
        return Append(
            matched_rows.select(*keys.columns, FILE_COLUMN).withColumnRenamed(
                FILE_COLUMN, "in_file"
            )
        )

    changes = {name: Append(rows, store_column)}
    return (
        {**changes, _DELETE_KEYS_PREFIX + name: build_delete_log_append}
        if database.has_data(name)
        else changes
    )


def upsert_stores(
    database: Database,
    name: str,
    rows: DataFrame,
    writes: DataFrame,
    keys: Keys,
    nulls_conflict: bool = False,
) -> Replace:
    """Build the change that upserts ``rows`` into their stores, replacing rows matching ``writes`` on any of ``keys``.

    ``rows`` may add new columns. All stores are rewritten only if the type of an existing column is widened.
    """
    store_column = database.store_column(name)
    existing_rows = read_current_rows(
        database, name, stores=collect_store_names(writes, store_column)
    )
    conflicting_keys = checkpoint(
        find_conflicting_keys(existing_rows, writes, keys, nulls_conflict)
    )
    types_unchanged = set(existing_rows.dtypes) <= set(
        existing_rows.unionByName(rows, allowMissingColumns=True).dtypes
    )
    stores_to_rewrite = (
        collect_store_names(conflicting_keys, store_column) if types_unchanged else None
    )
    retained_rows = anti_join_keys(
        read_current_rows(database, name, stores=stores_to_rewrite), conflicting_keys
    )
    return Replace(
        retained_rows.unionByName(rows, allowMissingColumns=True),
        store_column,
        stores_to_rewrite,
    )


def read_current_rows(
    database: Database,
    name: str,
    lookup_keys: DataFrame | None = None,
    stores: Collection[str] | None = None,
    key_bytes: int | None = None,
) -> DataFrame:
    """Read a table, or only the given ``stores``, excluding superseded rows.

    With ``lookup_keys``, the result contains every matching row but may also contain others.
    """
    if lookup_keys is None:
        rows = database.read(name, True, stores)
    else:
        rows = database.read_matching(
            name, lookup_keys, True, stores, key_bytes=key_bytes
        )
    return _exclude_superseded_rows(database, name, rows)


def compact_tables(database: Database) -> None:
    """Physically remove superseded rows and merge the folders of tables fragmented by many appends."""
    delete_logs = [
        name
        for name in database.names()
        if name.startswith(_DELETE_KEYS_PREFIX) and database.has_data(name)
    ]
    fragmented = {
        name
        for name in database.names()
        if name not in delete_logs and database.n_appends(name) > MAX_FOLDERS
    }
    with_deletes = {
        log.removeprefix(_DELETE_KEYS_PREFIX)
        for log in delete_logs
        if not database.read(log).isEmpty()
    }

    def build_compaction_change(name: str) -> Replace | Rewrite:
        if not (database.store_column(name) or database.is_large(name)):
            return Replace(read_current_rows(database, name))
        folders = _find_folders_to_compact(database, name)
        return Rewrite(
            _exclude_superseded_rows(
                database, name, database.read_folders(name, folders)
            ),
            folders,
        )

    if delete_logs or fragmented:
        with database.transaction():
            database.write(
                {
                    name: build_compaction_change(name)
                    for name in sorted(fragmented | with_deletes)
                }
            )
            for log in delete_logs:
                database.clear(log)


def _exclude_superseded_rows(
    database: Database, name: str, rows: DataFrame
) -> DataFrame:
    if not database.has_data(_DELETE_KEYS_PREFIX + name):
        return rows.drop(FILE_COLUMN)
    delete_keys = database.read(_DELETE_KEYS_PREFIX + name).withColumnRenamed(
        "in_file", FILE_COLUMN
    )
    return (
        rows.join(delete_keys, delete_keys.columns, "left_anti")
        .select(rows.columns)
        .drop(FILE_COLUMN)
    )


def _find_folders_with_superseded_rows(database: Database, name: str) -> set[str]:
    """Return the folders that contain superseded rows.

    The file list collected to the driver is no larger than the one Spark already holds for any scan.
    """
    if not database.has_data(_DELETE_KEYS_PREFIX + name):
        return set()
    delete_keys = database.read(_DELETE_KEYS_PREFIX + name)
    store_column = database.store_column(name)
    files = {file for (file,) in delete_keys.select("in_file").distinct().collect()}
    # A task uses the same file name in every store, so the name alone does not identify the affected stores.
    stores, depth = (
        (collect_store_names(delete_keys, store_column), 2)
        if store_column
        else (None, 1)
    )
    paths = (
        path.rsplit("/", depth + 1)
        for path in database.read(name, stores=stores).inputFiles()
    )
    return {"/".join(folder) for _, *folder, file in paths if file in files}


def _find_folders_to_compact(database: Database, name: str) -> set[str]:
    """Return the folders to rewrite in each store that has superseded rows or too many folders.

    An unpartitioned table is treated as a single store.
    """
    with_deletes = _find_folders_with_superseded_rows(database, name)
    to_compact = set()
    for folders in database.appends(name):
        if len(folders) > MAX_FOLDERS or not with_deletes.isdisjoint(folders):
            to_compact.update(
                _select_store_folders_to_compact(
                    database.folder_sizes(folders), with_deletes
                )
                if database.is_large(name)
                else folders
            )
    return to_compact


def _select_store_folders_to_compact(
    sizes: dict[str, int], folders_with_deletes: set[str]
) -> set[str]:
    """Select a store's folders with superseded rows, plus its small folders if it has too many.

    If these make up at least half of the store by size, select all its folders, which at most doubles the cost.
    """
    to_compact = folders_with_deletes.intersection(sizes)
    if len(sizes) > MAX_FOLDERS:
        to_compact.update(select_folders_to_merge(sizes, ratio=1))
    return (
        to_compact
        if 2 * sum(sizes[folder] for folder in to_compact) < sum(sizes.values())
        else set(sizes)
    )
