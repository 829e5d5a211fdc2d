"""A folder of Parquet tables with atomic multi-table commits.

A crawl must update its queue, visited list and articles atomically, which Parquet alone cannot guarantee.
Every write therefore goes to a new folder, and a small JSON commit file then lists the folders of each table::

    <root>/_commits/00000007.json
    <root>/00000007-articles-<id>/part-*.parquet
    <root>/00000007-mirror_articles-<id>/_store=Field_Care-<digest>/part-*.parquet

Each data folder is plain Parquet and is located under the root. Readers use the latest commit, so a job
that fails midway leaves the committed tables unchanged. A database supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import copy, deepcopy
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    left,
    length,
    lit,
    md5,
    substring,
    substring_index,
    to_json,
    translate,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from pagesheaf.files import SharedPath
from pagesheaf.functions.expressions import nested_literal
from pagesheaf.operators import skew
from pagesheaf.schemas import CURSOR_COLUMNS, LOOKUP_COLUMNS, LOOKUP_KEYS, SCHEMAS
from pagesheaf.session import run_concurrently
from pagesheaf.sources.buckets import KeyBuckets

COMMITS_FOLDER = "_commits"
SMALL_TABLE_BYTES = 16 * 2**20
FILE_COLUMN = "_file"

_STORE_FOLDER = "_store"
_MAX_ENCODED_NAME_LENGTH = 200
_DATA_FOLDER_PATTERN = re.compile(r"[0-9]{8}-.*-[0-9a-f]{12}")


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to a table, partitioned by ``store_column`` if given."""

    rows: DataFrame
    store_column: str | None = None


@dataclass(frozen=True)
class Replace:
    """Overwrite a table with ``rows``, in a single folder. With ``stores``, overwrite only those partitions."""

    rows: DataFrame
    store_column: str | None = None
    stores: Collection[str] | None = None


@dataclass(frozen=True)
class Rewrite:
    """Replace the given ``folders`` of a table, as returned by :meth:`Database.appends`, with ``rows``."""

    rows: DataFrame
    folders: Collection[str]
    store_column: str | None = None


Change = Append | Replace | Rewrite
Changes = Mapping[str, Change | Callable[[], Change]]


@dataclass(frozen=True)
class _TableMetadata:
    schema: dict
    store_column: str | None = None
    # A table partitioned by store lists each partition subfolder.
    folders: list[str] = field(default_factory=list)
    size: int = 0
    # Partition folder -> store name, for the few names that are too long to encode in a path.
    long_names: dict[str, str] = field(default_factory=dict)
    buckets: KeyBuckets = field(default_factory=KeyBuckets)
    # Queue tables only: the min and max sequence number of each folder, and the last sequence number dequeued.
    cursor_column: str | None = None
    spans: dict[str, list[int]] = field(default_factory=dict)
    cursor: int | None = None


class Database:
    """The tables in ``root`` as of the latest commit. The folder is created on first write.

    ``notes`` holds small JSON values that are committed along with the tables, such as job progress.
    """

    def __init__(
        self, spark: SparkSession, root: str, small_table_bytes: int = SMALL_TABLE_BYTES
    ):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self._small_table_bytes = small_table_bytes
        self._in_transaction = False
        # Opening a table lists its files, so reuse the DataFrame until the table metadata changes.
        self._scans: dict[str, tuple[_TableMetadata, DataFrame]] = {}

        commit_files = (
            name
            for name in (self.root / COMMITS_FOLDER).names()
            if name.endswith(".json")
        )
        self.version = max(
            (int(name.removesuffix(".json")) for name in commit_files), default=0
        )
        commit = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = commit.get("notes", {})
        self._tables = {
            name: self._loaded(table)
            for name, table in commit.get("tables", {}).items()
        }

    def names(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._tables)

    def read(
        self, name: str, with_file: bool = False, stores: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of a table, optionally with each row's file name. A declared but unwritten table is empty.

        With ``stores``, all other partitions are pruned before file listing. Later writes do not affect the result.
        For a table that a job is upserting into, see :mod:`.upserts`.
        """
        table = self._table(name, stores)
        cached_table, df = self._scans.get(name, (None, None))
        if cached_table != table:
            df = self._scan(table)
            self._scans[name] = table, df
        return df if with_file else df.drop(FILE_COLUMN)

    def read_matching(
        self,
        name: str,
        keys: DataFrame,
        with_file: bool = False,
        stores: Collection[str] | None = None,
        *,
        key_bytes: int | None = None,
        exact: bool = False,
    ) -> DataFrame:
        """Read a superset of the rows that match ``keys``, for joining a batch to a large history table.

        A large table is filtered during the scan: through its :mod:`.buckets` if some can be pruned or the keys are
        too large to broadcast, otherwise by a broadcast join. Tables eligible for bucketing return only the
        ``LOOKUP_COLUMNS``. The size of ``keys`` is computed unless ``key_bytes`` is given. With ``exact``, only
        matching rows are returned.
        """

        def filter_if_exact(unfiltered_df: DataFrame) -> DataFrame:
            return (
                unfiltered_df.join(keys, keys.columns, "left_semi")
                if exact
                else unfiltered_df
            )

        table = self._table(name)
        df = self.read(name, with_file, stores)
        bucket_keys = _get_bucket_keys(name, table)
        df = _select_lookup_columns(df) if bucket_keys else df
        if not self.is_large(name):
            return filter_if_exact(df)
        key_bytes = skew.measure(keys) if key_bytes is None else key_bytes
        buckets = table.buckets
        has_buckets = buckets.folders and keys.columns in ([key] for key in bucket_keys)
        if key_bytes <= skew.MAX_BROADCAST_BYTES:
            if not (has_buckets and buckets.can_skip_for(key_bytes)):
                return df.join(broadcast(keys), keys.columns, "left_semi")
            matched_df = buckets.matching_few(
                str(self.root), df.schema, keys, key_bytes
            )
        elif has_buckets and buckets.can_take(key_bytes):
            matched_df = buckets.matching(str(self.root), df.schema, keys, key_bytes)
        else:
            return filter_if_exact(df)
        return filter_if_exact(
            self._scan(_exclude_bucketed_folders(table)).select(df.columns)
        ).unionByName(_filter_after_cursor(table, matched_df))

    def read_store(self, name: str, store: str) -> DataFrame:
        """Read one store's partition of a table, without the store column. Other partitions are not opened."""
        return self.read(name, stores=[store]).drop(self.store_column(name))

    def read_folders(self, name: str, folders: Collection[str]) -> DataFrame:
        """Read the given folders of a table, with each row's file name."""
        return self._scan(replace(self._table(name), folders=sorted(folders)))

    def skipping(self, folders: Collection[str]) -> Database:
        """Return a view that skips the given :meth:`folders`, for lookups known to have no matches in them."""
        view = copy(self)
        view._tables = {
            name: replace(
                table,
                folders=[
                    folder
                    for folder in table.folders
                    if f"{self.root}/{folder}" not in folders
                ],
            )
            for name, table in self._tables.items()
        }
        return view

    def appends(self, name: str) -> list[list[str]]:
        """Return a table's folders relative to the root: one list per store, or a single list if unpartitioned."""
        folders_by_store = defaultdict(list)
        for folder in self._table(name).folders:
            folders_by_store[folder.partition("/")[2]].append(folder)
        return list(folders_by_store.values())

    def folder_sizes(self, folders: Iterable[str]) -> dict[str, int]:
        """Return the size in bytes of each folder, largest first. Paths are relative to the root."""
        return dict(
            Counter(
                {folder: self._size_of([folder]) for folder in folders}
            ).most_common()
        )

    def folders(self, name: str, store: str | None = None) -> list[str]:
        """Return the full folder paths of a table, or of one of its stores, for use by plain Parquet readers."""
        return [
            f"{self.root}/{folder}"
            for folder in self._table(name, None if store is None else [store]).folders
        ]

    def n_appends(self, name: str) -> int:
        """Return the number of folders in the table, or in its most fragmented store partition."""
        return max(map(len, self.appends(name)), default=0)

    def waiting(self, name: str) -> range:
        """Return the range of sequence numbers that may be pending in a queue. Dequeued rows stay in its folders."""
        table = self._table(name)
        if not table.folders:
            return range(0)
        starts, ends = zip(
            *(
                table.spans.get(folder, ()) or self._span(name, folder)
                for folder in table.folders
            )
        )
        return range(
            min(starts) if table.cursor is None else max(min(starts), table.cursor + 1),
            max(ends) + 1,
        )

    def store_column(self, name: str) -> str | None:
        """Return the store partition column, if any. Its values are encoded in folder names, not in the files."""
        return self._table(name).store_column

    def has_data(self, name: str) -> bool:
        """Return whether the table has any files, without running a Spark job."""
        return name in self._tables and bool(self._tables[name].folders)

    def is_large(self, name: str) -> bool:
        """Return whether the table is large enough to justify an extra job to avoid shuffling it."""
        return self._table(name).size > self._small_table_bytes

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from earlier commits or failed jobs, for the owner's retention policy to remove."""
        in_use = {
            folder
            for table in self._tables.values()
            for folder in (*table.folders, *table.buckets.folders)
        }
        partitioned = {folder.partition("/")[0] for folder in in_use} - in_use
        folders = filter(_DATA_FOLDER_PATTERN.fullmatch, self.root.names())
        paths = (
            path
            for folder in folders
            for path in (self._stores_in(folder) if folder in partitioned else [folder])
        )
        return [f"{self.root}/{path}" for path in paths if path not in in_use]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes and notes in the block atomically, or roll back if it raises."""
        if self._in_transaction:
            yield
            return
        self._in_transaction = True
        previous_state = dict(self._tables), deepcopy(self.notes)
        try:
            yield
            commit = {
                "tables": {name: asdict(table) for name, table in self._tables.items()},
                "notes": self.notes,
            }
            self._commit_file(self.version + 1).publish_text(json.dumps(commit))
            self.version += 1
        except BaseException:
            self._tables, self.notes = previous_state
            raise
        finally:
            self._in_transaction = False

    def write(self, changes: Changes) -> None:
        """Apply one change to each named table. The tables are written concurrently and committed atomically.

        A change that needs Spark jobs to compute can be passed as a callable, so those jobs also run concurrently.
        """
        with self.transaction():
            updated_tables = run_concurrently(
                self.spark,
                (partial(self._write, *change) for change in changes.items()),
            )
            self._tables.update(zip(changes, updated_tables))

    def create(self, *names: str) -> None:
        """Create empty tables with their declared schemas, unless they already exist."""
        with self.transaction():
            self._tables.update({name: self._table(name) for name in names})

    def clear(self, name: str) -> None:
        """Truncate a table, keeping its schema."""
        with self.transaction():
            table = self._table(name)
            self._tables[name] = _TableMetadata(table.schema, table.store_column)

    def advance(self, name: str, cursor: int) -> None:
        """Dequeue rows up to and including sequence number ``cursor``, without rewriting any data.

        Fully consumed folders are dropped from the table metadata.
        """
        with self.transaction():
            table = self._table(name)
            table = self._without(
                table,
                [folder for folder, (_, end) in table.spans.items() if end <= cursor],
            )
            self._tables[name] = replace(
                table, cursor_column=CURSOR_COLUMNS[name], cursor=cursor
            )
            if not self.waiting(name):
                self.clear(name)

    def _write(
        self, name: str, change: Change | Callable[[], Change]
    ) -> _TableMetadata:
        change = change() if callable(change) else change
        df = change.rows
        schema = change.rows.schema.toNullable().jsonValue()
        if name not in self._tables or (
            isinstance(change, Replace) and change.stores is None
        ):
            table = _TableMetadata(schema)
        elif isinstance(change, Replace):
            table = replace(
                self._without(
                    self._table(name), self._table(name, change.stores).folders
                ),
                schema=schema,
            )
        elif isinstance(change, Rewrite):
            table = self._without(self._table(name), change.folders)
            table = replace(table, buckets=table.buckets.untouched_by(change.folders))
        else:
            table = self._table(name)
            df = df.to(StructType.fromJson(self._table(name).schema))

        folder = self._new_folder(name)
        store_column = change.store_column or table.store_column
        path = f"{self.root}/{folder}"
        new_folders = [folder]
        if store_column is not None:
            long_names = table.long_names | _write_store_partitions(
                df, store_column, path
            )
            table = replace(table, store_column=store_column, long_names=long_names)
            new_folders = self._stores_in(folder)
        elif name in CURSOR_COLUMNS:
            spans = (
                {folder: span}
                if (span := _write_sorted(df, CURSOR_COLUMNS[name], path))
                else {}
            )
            table = replace(table, spans=table.spans | spans)
            new_folders = list(spans)
        else:
            df.write.parquet(path)
        size = table.size + self._size_of([folder])
        return self._with_buckets(
            name, replace(table, folders=[*table.folders, *new_folders], size=size)
        )

    def _with_buckets(self, name: str, table: _TableMetadata) -> _TableMetadata:
        """Add unbucketed rows to the table's buckets once their total size exceeds the small-table threshold."""
        keys = _get_bucket_keys(name, table)
        unbucketed = _exclude_bucketed_folders(table)
        threshold = self._small_table_bytes
        if (
            not keys
            or table.size <= threshold
            or self._size_of(unbucketed.folders) <= threshold
        ):
            return table
        n_rows = table.buckets.n_rows + self._scan(unbucketed).count()
        buckets = table.buckets.kept_at(self.spark, n_rows)
        unbucketed = _exclude_bucketed_folders(replace(table, buckets=buckets))
        df = _select_lookup_columns(self._scan(unbucketed))
        folder = self._new_folder(f"{name}_keys")
        run_concurrently(
            self.spark,
            (partial(buckets.write, df, key, f"{self.root}/{folder}") for key in keys),
        )
        return replace(
            table,
            buckets=buckets.with_folder(
                folder, n_rows - buckets.n_rows, unbucketed.folders
            ),
        )

    def _new_folder(self, name: str) -> str:
        return f"{self.version + 1:08d}-{re.sub('[^A-Za-z0-9_]', '_', name)[:100]}-{uuid.uuid4().hex[:12]}"

    def _size_of(self, folders: Iterable[str]) -> int:
        return sum((self.root / folder).size() for folder in folders)

    def _loaded(self, metadata: dict) -> _TableMetadata:
        """Deserialize table metadata. Legacy commits have no buckets or spans and do not list store partitions."""
        table = replace(
            _TableMetadata(**metadata),
            buckets=KeyBuckets(**metadata.get("buckets", {})),
        )
        if table.store_column is None or "buckets" in metadata:
            return table
        return replace(
            table,
            folders=[
                store for folder in table.folders for store in self._stores_in(folder)
            ],
        )

    def _span(self, name: str, folder: str) -> list[int]:
        df = self._scan(_TableMetadata(self._table(name).schema, folders=[folder]))
        column = CURSOR_COLUMNS[name]
        return [bound or 0 for bound in df.agg(F.min(column), F.max(column)).first()]

    def _stores_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in (self.root / folder).names()
            if name.startswith(f"{_STORE_FOLDER}=")
        ]

    def _without(
        self, table: _TableMetadata, folders: Collection[str]
    ) -> _TableMetadata:
        removed_folders = set(folders)
        remaining_folders = [
            folder for folder in table.folders if folder not in removed_folders
        ]
        spans = {
            folder: span
            for folder, span in table.spans.items()
            if folder not in removed_folders
        }
        return replace(
            table,
            folders=remaining_folders,
            spans=spans,
            size=table.size - self._size_of(removed_folders),
        )

    def _scan(self, table: _TableMetadata) -> DataFrame:
        schema = StructType.fromJson(table.schema).add(FILE_COLUMN, "string")
        if not table.folders:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = (f"{self.root}/{folder}" for folder in table.folders)
        df = self.spark.read.schema(_get_file_schema(table)).parquet(
            *paths, recursiveFileLookup=True
        )
        derived_columns = {FILE_COLUMN: col("_metadata.file_name")}
        if table.store_column is not None:
            derived_columns[table.store_column] = _decode_store_from_path(
                col("_metadata.file_path"), table.long_names
            )
        return _filter_after_cursor(table, df).withColumns(derived_columns).to(schema)

    def _table(
        self, name: str, stores: Collection[str] | None = None
    ) -> _TableMetadata:
        if name not in self._tables and name not in SCHEMAS:
            raise KeyError(f"No table {name} in {self.root}")
        table = self._tables.get(name) or _TableMetadata(
            StructType.fromDDL(SCHEMAS[name]).jsonValue()
        )
        if stores is None or not table.folders:
            return table
        if table.store_column is None:
            raise ValueError(f"Table {name} in {self.root} is not divided into stores")
        partitions = {
            f"{_STORE_FOLDER}={_encode_store_folder(store)}" for store in stores
        }
        return replace(
            table,
            folders=[
                folder
                for folder in table.folders
                if folder.partition("/")[2] in partitions
            ],
        )

    def _commit_file(self, version: int) -> SharedPath:
        return self.root / f"{COMMITS_FOLDER}/{version:08d}.json"


def _get_bucket_keys(name: str, table: _TableMetadata) -> list[str]:
    columns = [column["name"] for column in table.schema["fields"]]
    return [
        key
        for key in LOOKUP_KEYS.get(name, ())
        if key in columns and table.store_column is None
    ]


def _select_lookup_columns(df: DataFrame) -> DataFrame:
    return df.select(
        [column for column in df.columns if column in (*LOOKUP_COLUMNS, FILE_COLUMN)]
    )


def _filter_after_cursor(table: _TableMetadata, df: DataFrame) -> DataFrame:
    return (
        df
        if table.cursor is None
        else df.filter(col(table.cursor_column) > table.cursor)
    )


def _exclude_bucketed_folders(table: _TableMetadata) -> _TableMetadata:
    return replace(table, folders=table.buckets.lacking(table.folders))


def _get_file_schema(table: _TableMetadata) -> StructType:
    return StructType(
        [
            column
            for column in StructType.fromJson(table.schema)
            if column.name != table.store_column
        ]
    )


def _write_sorted(df: DataFrame, column: str, path: str) -> list[int]:
    """Write files sorted by ``column`` so Parquet statistics allow data skipping, and return its min and max."""
    observation = Observation()
    observed_df = df.observe(
        observation, F.min(column).alias("first"), F.max(column).alias("last")
    )
    observed_df.sortWithinPartitions(column).write.parquet(path)
    return sorted(bound for bound in observation.get.values() if bound is not None)


def _write_store_partitions(
    df: DataFrame, store_column: str, path: str
) -> dict[str, str]:
    """Write one partition per store, named as in :func:`_encode_store_folder`.

    Return a mapping from partition folder to full store name for names too long to encode in a path.
    """
    store = df[store_column]
    observation = Observation()
    escaped_name = F.replace(
        F.replace(url_encode(store), lit("+"), lit("%20")), lit("*"), lit("%2A")
    )
    encoded_name = substring(
        translate(escaped_name, "%", "~"), 1, _MAX_ENCODED_NAME_LENGTH
    )
    keyed_df = df.withColumn(
        _STORE_FOLDER, concat_ws("-", encoded_name, substring(md5(store), 1, 16))
    )
    long_name = when(
        length(_STORE_FOLDER) > _MAX_ENCODED_NAME_LENGTH, array(_STORE_FOLDER, store)
    )
    # Rebalance so that a small store gets one file and a large store is split across as many tasks as needed.
    rebalanced_df = keyed_df.hint("rebalance", _STORE_FOLDER)
    observed_df = rebalanced_df.observe(
        observation, to_json(collect_set(long_name)).alias("names")
    )
    observed_df.drop(store_column).write.partitionBy(_STORE_FOLDER).parquet(path)
    return dict(json.loads(observation.get["names"]))


def _encode_store_folder(store: str) -> str:
    """Percent-encode a store name using ``~`` for ``%``, and append a digest to avoid file system name collisions."""
    encoded_name = quote(store, safe="").replace("~", "%7E").replace("%", "~")
    return f"{encoded_name[:_MAX_ENCODED_NAME_LENGTH]}-{hashlib.md5(store.encode()).hexdigest()[:16]}"


def _decode_store_from_path(file_path: Column, long_names: dict[str, str]) -> Column:
    folder = substring_index(
        substring_index(file_path, f"/{_STORE_FOLDER}=", -1), "/", 1
    )
    decoded = url_decode(translate(left(folder, length(folder) - 17), "~", "%"))
    return (
        coalesce(nested_literal(long_names, "map<string, string>")[folder], decoded)
        if long_names
        else decoded
    )
