"""SQLite files as a source and sink for Spark jobs, without a database server.

Tasks only copy cells to or from a file. Type inference, row routing and file naming are done on DataFrames.
Every file is read once: in parallel row ranges on a mounted file system, otherwise in full by a single task.
SQLite allows one writer per file, so each store is written by one task unless the caller splits it into volumes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    format_string,
    get,
    left,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pagesheaf.files import SharedPath
from pagesheaf.functions.cells import MIXED_TYPE_SCHEMA
from pagesheaf.functions.expressions import quoted
from pagesheaf.operators.skew import join_small_lookup, repartition_if_small
from pagesheaf.schemas import Keys
from pagesheaf.scratch import checkpoint, ship_library, shuffle_partitions
from pagesheaf.sources import sqlite_tasks

SUFFIX = ".db"
BYTES_PER_TASK = 128 * 2**20

_MAX_STEM_BYTES = 230
_TRUNCATED_STEM_LENGTH = 45

# Patterns for inferring a value type from a declared column type. The first match takes precedence.
_DECLARED_TYPE_PATTERNS = {
    "integer": "INT|BOOL",
    "blob": "BLOB",
    "real": "REAL|FLOA|DOUB|NUMERIC|DECIMAL",
    "timestamp": "TIMESTAMP|DATETIME",
    "text": "",
}


@dataclass(frozen=True)
class StoredTable:
    """A table partitioned into stores by ``store_column``, which is not itself written.

    A table read from SQLite keeps its original DDL in ``definition``; otherwise it is built from the schema and keys.
    """

    rows: DataFrame
    store_column: str
    keys: Keys = ()
    definition: str | None = None


class SqliteFiles:
    """The contents of SQLite files, checkpointed once to shared storage. Tables with the same name are unioned."""

    def __init__(self, files_df: DataFrame, folder: str | None = None):
        ship_library(files_df.sparkSession)
        chunks_df = files_df.mapInArrow(
            partial(sqlite_tasks.unload, folder),
            from_arrow_schema(sqlite_tasks.CHUNK_SCHEMA),
        )
        store_from_file_name = regexp_replace(
            "file", rf"^.*/|( \(volume [0-9]+\))?{re.escape(SUFFIX)}\z", ""
        )
        self._chunks = checkpoint(
            chunks_df.withColumn("store", coalesce("store", store_from_file_name))
        )

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, bytes_per_task: int = BYTES_PER_TASK
    ) -> SqliteFiles:
        """Load one file, or all ``.db`` files in a folder. Raise if any is not a readable SQLite database."""
        path = SharedPath(spark, location)
        if not path.exists():
            raise FileNotFoundError(f"No SQLite file or folder at {location}")
        is_file = path.is_file()
        sizes = [
            (name, size)
            for name, size in path.file_sizes().items()
            if is_file or name.endswith(SUFFIX)
        ]
        folder = f"{str(path).rpartition('/')[0]}/" if is_file else location
        files = cls.listed(
            spark.createDataFrame(sizes, "file string, size bigint"),
            folder,
            bytes_per_task,
        )
        if failure := files.unreadable().first():
            raise ValueError(
                f"{failure.file} is not a readable SQLite file: {failure.error}"
            )
        return files

    @classmethod
    def listed(
        cls, files_df: DataFrame, folder: str, bytes_per_task: int = BYTES_PER_TASK
    ) -> SqliteFiles:
        """Load the files listed as ``(file, size)`` rows, with paths relative to ``folder``."""
        spark = files_df.sparkSession
        uri = SharedPath(files_df.sparkSession, folder).uri
        n_splits = (
            floor(col("size") / bytes_per_task) + 1
            if uri.startswith("file:")
            else lit(1)
        )
        splits_df = files_df.select(
            "file", explode(sequence(lit(0), n_splits - 1)), n_splits
        )
        # Range-partition the splits to preserve the row order of each file.
        splits_df = splits_df.toDF("file", "piece", "n_pieces")
        parallelism = spark.sparkContext.defaultParallelism
        return cls(
            splits_df.repartitionByRange(
                parallelism, "file", "piece"
            ).sortWithinPartitions("file", "piece"),
            uri,
        )

    @classmethod
    def of_table(cls, files_df: DataFrame) -> SqliteFiles:
        """Load whole files stored as ``(db_id, body)`` rows, using ``db_id`` as the file name."""
        return cls(
            repartition_if_small(
                files_df.select(col("db_id").cast("string").alias("file"), "body")
            )
        )

    def unreadable(self) -> DataFrame:
        """Return ``(file, error)`` for files that are not valid databases. These contribute no tables."""
        return self._chunks.where("error IS NOT NULL").select("file", "error")

    def tables(self) -> DataFrame:
        """Return ``(file, table, columns)`` for every table, including empty ones."""
        return (
            self._chunks.where("error IS NULL")
            .select("file", "table", "columns")
            .distinct()
        )

    def rows(self, **table_columns: Column) -> DataFrame:
        """Return every row's ``cells`` with its ``file``, ``store``, ``table`` and table metadata.

        The ``table_columns`` are computed from that metadata once per chunk rather than once per row.
        """
        return (
            self._chunks.withColumns(table_columns)
            .withColumn("cells", explode("rows"))
            .drop("rows", "error")
        )

    def names(self) -> list[str]:
        """Return the sorted table names across all files."""
        return sorted(self._layouts)

    def keys(self, name: str) -> Keys:
        """Return the primary key and unique keys of a table."""
        layout = self._layouts_of(name)[0]
        return tuple(
            tuple(key) for key in (layout.primary_key, *layout.unique_keys) if key
        )

    def definition(self, name: str) -> str:
        """Return a table's ``CREATE TABLE`` statement, including defaults and constraints."""
        return self._layouts_of(name)[0].definition

    def read(self, name: str, store_column: str | None = None) -> DataFrame:
        """Read a table from all files, optionally prepending each file's store name as ``store_column``.

        SQLite does not enforce declared types. A column whose values share one type gets that type; any other uses
        ``MIXED_TYPE_SCHEMA``, so no value is altered. A column missing from a file is null in that file's rows.
        """
        declared_types = dict(
            pair
            for layout in self._layouts_of(name)
            for pair in zip(layout.columns, layout.declared)
        )
        df = self.rows(places=get_column_positions(*declared_types)).where(
            col("table") == name
        )
        cells = [
            get_cell_at(col("places")[index]) for index in range(len(declared_types))
        ]
        observed_types = df.agg(
            *(collect_set(_infer_cell_type(cell)) for cell in cells)
        ).first()
        typed_values = (
            _to_typed_column(cell, declared, set(observed))
            for cell, declared, observed in zip(
                cells, declared_types.values(), observed_types
            )
        )
        columns = [
            value.alias(column) for value, column in zip(typed_values, declared_types)
        ]
        return (
            df.select(col("store").alias(store_column), *columns)
            if store_column
            else df.select(*columns)
        )

    @cached_property
    def _layouts(self) -> dict[str, list[Row]]:
        """The distinct schema definitions found across the files, by table name."""
        layouts_df = (
            self._chunks.where("error IS NULL")
            .drop("file", "store", "rows", "error")
            .distinct()
        )
        layouts_by_table = {}
        for layout in sorted(layouts_df.collect()):
            layouts_by_table.setdefault(layout.table, []).append(layout)
        return layouts_by_table

    def _layouts_of(self, name: str) -> list[Row]:
        if name not in self._layouts:
            raise ValueError(f"None of the SQLite files has a table {name}")
        return self._layouts[name]


def get_column_positions(*names: str) -> Column:
    """Return the zero-based positions of the named columns in :meth:`SqliteFiles.rows` cells, ignoring case."""
    columns = transform("columns", lambda column: lower(column))
    return array(
        *(array_position(columns, lower(lit(name))).cast("int") - 1 for name in names)
    )


def get_cell_at(position: Column) -> Column:
    """Return the ``MIXED_TYPE_SCHEMA`` value at a position from :func:`get_column_positions`.

    The result is null if the table has no such column.
    """
    return get("cells", position)


def write_store_files(
    tables: Mapping[str, StoredTable], folder: str, bytes_per_volume: int | None = None
) -> DataFrame:
    """Write typed tables and their key constraints to SQLite files using :func:`write_cells`."""
    df = reduce(
        DataFrame.union, (_to_cell_rows(name, table) for name, table in tables.items())
    )
    return write_cells(
        df.withColumn("subfolder", lit(None).cast("string")), folder, bytes_per_volume
    )


def write_cells(
    df: DataFrame, folder: str, bytes_per_volume: int | None = None
) -> DataFrame:
    """Write one ``<subfolder>/<store>.db`` per store into a new folder and return ``(file, size)`` for each.

    ``df`` must also have the ``table``, ``definition``, ``columns`` and ``cells`` of :meth:`SqliteFiles.rows`. If
    ``bytes_per_volume`` is given, larger stores are split into ``<store> (volume 2).db`` and so on. Names too long for
    a file are truncated and suffixed with a digest. A ``_SUCCESS`` file marks the folder as complete.
    """
    spark = df.sparkSession
    target = SharedPath(df.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    ship_library(spark)
    target_uri, store = target.uri, col("store")

    def write_file(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        file, recorded_store = (part.as_py() for part in key)
        yield pa.record_batch(
            {
                "file": [file],
                "size": [sqlite_tasks.load(target_uri, file, recorded_store, batches)],
            }
        )

    is_invalid_name = (
        (octet_length(store) > _MAX_STEM_BYTES)
        | store.contains("/")
        | store.contains("\0")
    )
    safe_name = concat_ws(
        "~",
        translate(left(store, lit(_TRUNCATED_STEM_LENGTH)), "/\0", "__"),
        md5(store),
    )
    stem = when(is_invalid_name, safe_name).otherwise(store)
    if bytes_per_volume is not None:
        df = _assign_volumes(df, bytes_per_volume)
        stem = when(
            col("volume") > 1, format_string("%s (volume %d)", stem, "volume")
        ).otherwise(stem)
    keys = {
        "file": concat_ws("/", "subfolder", concat(stem, lit(SUFFIX))),
        "recorded": when(is_invalid_name, store),
    }
    df = df.withColumns(keys).select(*keys, "table", "definition", "columns", "cells")
    grouped_by_file = df.repartition(shuffle_partitions(spark), *keys).groupBy(*keys)
    files_df = checkpoint(
        grouped_by_file.applyInArrow(write_file, "file string, size bigint")
    )
    (target / "_SUCCESS").publish_text("")
    return files_df


def _assign_volumes(df: DataFrame, bytes_per_volume: int) -> DataFrame:
    n_volumes = ceil(F.sum(octet_length(to_json("cells"))) / bytes_per_volume).alias(
        "n_volumes"
    )
    # A table without a key can have many duplicate rows. Salt with the partition ID to spread them across volumes.
    df = df.withColumn("lot", xxhash64("cells", spark_partition_id()))
    joined_df = join_small_lookup(
        df, df.groupBy("store").agg(n_volumes), "store", "lot"
    )
    return joined_df.withColumn("volume", pmod("lot", "n_volumes") + 1)


def _infer_cell_type(cell: Column) -> Column:
    """Return a value's SQLite storage class, or ``timestamp`` for text that round-trips through a timestamp cast."""
    is_timestamp = cell["text"].try_cast("timestamp_ntz").cast("string") == cell["text"]
    storage_classes = (
        when(cell[type_name].isNotNull(), type_name)
        for type_name in MIXED_TYPE_SCHEMA.names
    )
    return coalesce(when(is_timestamp, "timestamp"), *storage_classes)


def _to_typed_column(
    cell: Column, declared_type: str, observed_types: set[str]
) -> Column:
    expected_type = next(
        type_name
        for type_name, pattern in _DECLARED_TYPE_PATTERNS.items()
        if re.search(pattern, declared_type.upper())
    )
    if expected_type == "timestamp" and observed_types <= {expected_type}:
        return cell["text"].cast("timestamp_ntz")
    storage_classes = {
        "text" if type_name == "timestamp" else type_name
        for type_name in observed_types
    } or {expected_type}
    return cell[storage_classes.pop()] if len(storage_classes) == 1 else cell


def _to_cell_rows(name: str, table: StoredTable) -> DataFrame:
    fields = [field for field in table.rows.schema if field.name != table.store_column]
    declared_types, cells = zip(*map(_to_declared_type_and_cell, fields))
    clauses = [
        f"{sqlite_tasks.quoted(field.name)} {type_name}"
        for field, type_name in zip(fields, declared_types)
    ]
    for index, key in enumerate(table.keys):
        clauses.append(
            f"{'UNIQUE' if index else 'PRIMARY KEY'} ({', '.join(map(sqlite_tasks.quoted, key))})"
        )
    definition = (
        table.definition
        or f"CREATE TABLE {sqlite_tasks.quoted(name)} ({', '.join(clauses)})"
    )
    columns = lit([field.name for field in fields])
    df = table.rows.select(
        table.store_column, lit(name), lit(definition), columns, array(*cells)
    )
    return df.toDF("store", "table", "definition", "columns", "cells")


def _to_declared_type_and_cell(field: StructField) -> tuple[str, Column]:
    def build_cell(storage_class: str, value: Column) -> Column:
        columns = (
            (value if subfield.name == storage_class else lit(None))
            .cast(subfield.dataType)
            .alias(subfield.name)
            for subfield in MIXED_TYPE_SCHEMA
        )
        return struct(*columns)

    value = col(quoted(field.name))
    data_type = field.dataType
    if data_type == MIXED_TYPE_SCHEMA:
        return "", value
    if isinstance(data_type, (IntegralType, BooleanType)):
        return "INTEGER", build_cell("integer", value)
    if isinstance(data_type, (FloatType, DoubleType)):
        return "REAL", build_cell("real", value)
    if isinstance(data_type, BinaryType):
        return "BLOB", build_cell("blob", value)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return "TIMESTAMP", build_cell("text", value)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return "TEXT", build_cell("text", to_json(value))
    return "TEXT", build_cell("text", value)
