"""Helpers for the documents table, and the edge case handling shared by all operators.

Unless an operator documents otherwise:

* A null text is treated as empty, and a null language or source as a distinct value.
* Rows with a null ``doc_id`` cannot be referenced and are dropped.
* Rows are deduplicated by ``doc_id``, keeping the row whose text sorts first, with nulls last.
* Texts are never truncated, regardless of length.
* Empty input produces an empty result with the usual schema.
* Columns that an operator does not name are never read, so they cannot collide with its own columns.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    min_by,
    replace,
    size,
    split,
    struct,
    to_json,
    xxhash64,
    zip_with,
)

from pagesheaf.functions.expressions import let, quoted
from pagesheaf.operators.skew import fits_broadcast

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty strings."""
    for separator in "\t\n\x0b\x0c\r":
        text = replace(text, lit(separator), lit(" "))
    return array_remove(split(text, " "), "")


def window_hashes(hashes: Column, width: int) -> Column:
    """Hash every sliding window of ``width`` word ``hashes``. Shorter or empty input counts as one window.

    The window length doubles at each step, so the cost is logarithmic in the width.
    """

    def extend_windows(windows: Column, offset: int) -> Column:
        return zip_with(
            windows,
            F.slice(windows, offset + 1, size(windows)),
            lambda x, y: xxhash64(x, y),
        )

    def trim_windows(windows: Column) -> Column:
        return F.slice(
            concat(windows, array(lit(0))),
            1,
            greatest(size(windows) - width + 1, lit(1)),
        )

    for length in (2**step for step in range((width - 1).bit_length())):
        hashes = let(
            hashes, partial(extend_windows, offset=min(length, width - length))
        )
    return let(hashes, trim_windows)


def deduplicate_by_doc_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Return exactly one row per ``doc_id``, with the id and the given columns (all columns by default).

    The duplicate check shuffles only the ids. Texts are shuffled only if duplicates are found.
    """
    docs = (
        docs.select(*map(quoted, dict.fromkeys(("doc_id", *columns))))
        if columns
        else docs
    )
    docs = docs.withColumn("doc_id", col("doc_id").cast("bigint")).filter(
        col("doc_id").isNotNull()
    )
    if not docs.groupBy("doc_id").count().filter("count > 1").count():
        return docs
    row = struct(*map(quoted, docs.columns))
    sort_key = struct(col("text").isNull(), "text", to_json(row))
    return (
        docs.groupBy("doc_id").agg(min_by(row, sort_key).alias("row")).select("row.*")
    )


def join_metadata(
    docs: DataFrame, metadata: DataFrame, how: str = "inner", on: str = "doc_id"
) -> DataFrame:
    """Join narrow, materialized ``metadata`` on a unique key, broadcasting it if small to avoid shuffling texts."""
    return docs.join(
        broadcast(metadata) if fits_broadcast(metadata) else metadata, on, how
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
