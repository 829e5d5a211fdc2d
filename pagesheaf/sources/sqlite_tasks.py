"""Task-side reading and writing of a single SQLite file. See :mod:`pagesheaf.sources.sqlite` for the rest.

A row is serialized as a list of cells. A cell has one field per SQLite storage class, of which at most one is set,
so every value keeps its type regardless of the declared column type. Text is transferred as raw bytes, since SQLite
does not require it to be valid UTF-8.
"""

import os
import re
import sqlite3
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem

# Metadata table that holds the full store name when the file name had to be truncated.
STORE_TABLE = "pagesheaf_store"

_CELL = pa.struct(
    {
        "integer": pa.int64(),
        "real": pa.float64(),
        "text": pa.string(),
        "blob": pa.binary(),
    }
)
_NAMES = pa.list_(pa.string())
CHUNK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("file", "error", "store", "table", "definition"), pa.string()),
        **dict.fromkeys(("columns", "declared", "primary_key"), _NAMES),
        "unique_keys": pa.list_(_NAMES),
        "rows": pa.list_(pa.list_(_CELL)),
    }
)

_ROWS_PER_CHUNK = 500
_VALUE_OR_TEXT = "coalesce(?, CAST(? AS TEXT))"
_PYTHON_TO_ARROW_TYPES = {
    int: pa.int64(),
    float: pa.float64(),
    bytearray: pa.binary(),
    bytes: pa.binary(),
}
_USER_TABLES_SQL = """
    SELECT name, sql, wr FROM pragma_table_list JOIN sqlite_schema USING (name, type)
    WHERE type = 'table' AND name NOT GLOB 'sqlite_*'
"""


def locate(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


def unload(
    folder: str | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield row chunks for ``(file, body)`` inputs or, if ``folder`` is given, ``(file, piece, n_pieces)`` inputs.

    Every table yields at least one chunk. A file that is not a valid database yields one row with ``error`` set.
    """
    for split in (row for batch in batches for row in batch.to_pylist()):
        try:
            conn = (
                open_image(split["body"])
                if folder is None
                else open_file(folder, split["file"])
            )
            tables = conn.execute(_USER_TABLES_SQL).fetchall()
        except sqlite3.DatabaseError as error:
            yield pa.RecordBatch.from_pylist(
                [{"file": split["file"], "error": str(error)}], CHUNK_SCHEMA
            )
            continue
        with closing(conn):
            has_store_table = any(table == STORE_TABLE for table, _, _ in tables)
            store = (
                _fetch_values(conn, f"SELECT name FROM {STORE_TABLE}")[0]
                if has_store_table
                else None
            )
            for table, ddl, without_row_ids in (
                entry for entry in tables if entry[0] != STORE_TABLE
            ):
                metadata = {
                    "file": split["file"],
                    "store": store,
                    "table": table,
                    "definition": ddl,
                }
                range_clause = _share(
                    conn,
                    table,
                    without_row_ids,
                    split.get("piece", 0),
                    split.get("n_pieces", 1),
                )
                yield from _chunks(
                    conn, metadata | _get_columns_and_keys(conn, table), range_clause
                )


def open_file(folder: str, file: str) -> sqlite3.Connection:
    """Open a database without modifying it: in place on a local file system, otherwise as an in-memory copy."""
    file_system, path = locate(folder)
    path = f"{path}/{file}"
    if isinstance(file_system, LocalFileSystem):
        access_mode = "mode=ro" if os.path.exists(f"{path}-wal") else "immutable=1"
        return sqlite3.connect(f"file:{quote(path)}?{access_mode}", uri=True)
    with file_system.open_input_stream(path) as stream:
        return open_image(stream.readall())


def open_image(body: bytes) -> sqlite3.Connection:
    """Deserialize a database file into memory and check its integrity."""
    conn = sqlite3.connect(":memory:")
    # In-memory databases do not support a write-ahead log, so disable WAL mode in these two header bytes.
    conn.deserialize(b"".join((body[:18], b"\x01\x01", memoryview(body)[20:])))
    if (check_result := _fetch_values(conn, "PRAGMA quick_check(1)")) != ["ok"]:
        raise sqlite3.DatabaseError(check_result[0])
    return conn


def load(
    folder: str, file: str, store: str | None, batches: Iterable[pa.RecordBatch]
) -> int:
    """Write ``(table, definition, columns, cells)`` rows to one SQLite file, recording ``store`` if given.

    The write is atomic, so a failed attempt is safe to retry. On a local file system the database is built directly
    in a temporary file; otherwise it has to be built in memory. Returns the file size in bytes.
    """
    file_system, root = locate(folder)
    parent = os.path.dirname(f"{root}/{file}")
    is_local = isinstance(file_system, LocalFileSystem)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent)
    with closing(sqlite3.connect(temp_path if is_local else ":memory:")) as conn:
        conn.executescript("PRAGMA journal_mode = OFF; PRAGMA synchronous = OFF")
        if store is not None:
            conn.execute(f"CREATE TABLE {STORE_TABLE} AS SELECT ? AS name", (store,))
        for batch in batches:
            for table in batch["table"].unique():
                _upsert_rows(conn, batch.filter(pc.equal(batch["table"], table)))
        conn.commit()
        if not is_local:
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(conn.serialize())
    file_system.move(temp_path, f"{root}/{file}")
    return file_system.get_file_info(f"{root}/{file}").size


def quoted(name: str) -> str:
    """Quote and escape a table or column name as a SQLite identifier."""
    return "`{}`".format(name.replace("`", "``"))


def _upsert_rows(conn: sqlite3.Connection, rows: pa.RecordBatch) -> None:
    table, ddl, columns = (
        rows[name][0].as_py() for name in ("table", "definition", "columns")
    )
    if not _fetch_values(conn, "SELECT name FROM pragma_table_list(?)", table):
        conn.execute(ddl)
    cells = rows["cells"].flatten()
    values = np.full((len(cells), 2), None, object)
    for field in cells.flatten():
        is_text = field.type in (pa.string(), pa.large_string())
        non_null = (
            field.drop_null().cast(pa.large_binary()) if is_text else field.drop_null()
        )
        values[np.flatnonzero(field.is_valid()), int(is_text)] = np.array(
            non_null.to_pylist(), object
        )
    target = f"{quoted(table)} ({', '.join(map(quoted, columns))})"
    placeholders = ", ".join([_VALUE_OR_TEXT] * len(columns))
    conn.executemany(
        f"REPLACE INTO {target} VALUES ({placeholders})",
        values.reshape(-1, 2 * len(columns)).tolist(),
    )


def _chunks(
    conn: sqlite3.Connection, metadata: dict, share: str
) -> Iterator[pa.RecordBatch]:
    cursor = conn.execute(
        f"SELECT {', '.join(map(quoted, metadata['columns']))} FROM {quoted(metadata['table'])} {share}"
    )
    metadata_arrays = pa.RecordBatch.from_pylist([metadata], CHUNK_SCHEMA).columns[:-1]
    while True:
        conn.text_factory = bytearray
        rows = cursor.fetchmany(_ROWS_PER_CHUNK)
        conn.text_factory = str
        values = [value for row in rows for value in row]
        arrays = (
            pa.array([v if type(v) is py_type else None for v in values], arrow_type)
            for py_type, arrow_type in _PYTHON_TO_ARROW_TYPES.items()
        )
        cells = pa.StructArray.from_arrays(
            [array.view(field.type) for array, field in zip(arrays, _CELL)], type=_CELL
        )
        chunk = pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * len(metadata["columns"]), cells
        )
        yield pa.record_batch(
            [*metadata_arrays, pa.ListArray.from_arrays([0, len(rows)], chunk)],
            schema=CHUNK_SCHEMA,
        )
        if len(rows) < _ROWS_PER_CHUNK:
            return


def _share(
    conn: sqlite3.Connection,
    table: str,
    without_row_ids: bool,
    split_index: int,
    n_splits: int,
) -> str:
    """Build the SQL clause that selects one of ``n_splits`` row ranges of a table."""
    if n_splits == 1:
        return ""
    if without_row_ids:
        split_size = (
            _fetch_values(conn, f"SELECT count(*) FROM {quoted(table)}")[0] // n_splits
            + 1
        )
        return f"LIMIT {split_size} OFFSET {split_size * split_index}"
    low, high = (
        _fetch_values(conn, f"SELECT {agg}(_rowid_) FROM {quoted(table)}")[0] or 0
        for agg in ("min", "max")
    )
    start, stop = (
        low + (high - low + 1) * boundary // n_splits
        for boundary in (split_index, split_index + 1)
    )
    return (
        f"WHERE _rowid_ BETWEEN {start} AND {stop - 1}" if start < stop else "LIMIT 0"
    )


def _get_columns_and_keys(conn: sqlite3.Connection, table: str) -> dict:
    index_sql = "SELECT name FROM pragma_index_list(?) WHERE [unique] AND NOT partial AND origin != 'pk' ORDER BY name"
    index_columns_sql = "SELECT name FROM pragma_index_info(?) ORDER BY seqno"
    unique_keys = [
        _fetch_values(conn, index_columns_sql, index)
        for index in _fetch_values(conn, index_sql, table)
    ]
    return {
        "columns": _fetch_values(conn, "SELECT name FROM pragma_table_info(?)", table),
        "declared": _fetch_values(conn, "SELECT type FROM pragma_table_info(?)", table),
        "primary_key": _fetch_values(
            conn, "SELECT name FROM pragma_table_info(?) WHERE pk ORDER BY pk", table
        ),
        "unique_keys": [key for key in unique_keys if None not in key],
    }


def _fetch_values(conn: sqlite3.Connection, query: str, *parameters: str) -> list:
    return [value for (value,) in conn.execute(query, parameters)]
