"""Upsert (insert-or-replace) into a table with several unique keys.

Applied in order, each write permanently deletes every row that shares any key with it. A row is therefore
retained if and only if no later write shares a key with it, so no sequential replay is needed.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    least,
    lit,
    max_by,
    struct,
    when,
)

from pagesheaf.functions.expressions import quoted
from pagesheaf.operators.ordering import OrderedGroups
from pagesheaf.operators.skew import Lookup, fits_broadcast, last_per_key
from pagesheaf.schemas import ARTICLE_COLUMNS, Keys
from pagesheaf.scratch import checkpoint
from pagesheaf.session import run_concurrently


def deduplicate_writes(
    writes: DataFrame, keys: Keys, order_by: Column | str
) -> DataFrame:
    """Return the writes that are latest by ``order_by`` for all of ``keys``. Tied rows are assumed to be duplicates."""
    primary_key, *secondary_keys = keys
    ordered = writes.withColumn(
        "_order", col(order_by) if isinstance(order_by, str) else order_by
    )
    deduplicated = last_per_key(ordered, primary_key, "_order")
    for key in secondary_keys:
        latest = ordered.groupBy(*key).agg(F.max("_order").alias("_order"))
        deduplicated = deduplicated.join(latest, [*key, "_order"], "left_semi")
    return deduplicated.select(writes.columns)


def find_replaced_keys(existing: DataFrame, writes: DataFrame, keys: Keys) -> DataFrame:
    """Return primary keys covering every existing row that shares any of ``keys`` with a write. Reads key columns only."""
    primary_key, *secondary_keys = keys
    replaced_keys = writes.select(*map(quoted, primary_key)).distinct()
    for key in secondary_keys:
        conflicts = existing.join(
            writes.select(*map(quoted, key)).distinct(), list(key), "left_semi"
        )
        replaced_keys = replaced_keys.union(conflicts.select(*map(quoted, primary_key)))
    return replaced_keys


def drop_conflicting_rows(
    existing: DataFrame, writes: DataFrame, keys: Keys
) -> DataFrame:
    """Drop existing rows that share any of ``keys`` with a write. Keys are matched first, so rows shuffle at most once.

    The primary key comparison is null-safe, so reapplying the same writes is idempotent.
    """
    return anti_join_keys(
        existing, checkpoint(find_replaced_keys(existing, writes, keys))
    )


def find_conflicting_keys(
    existing: DataFrame, writes: DataFrame, keys: Keys, match_nulls: bool = False
) -> DataFrame:
    """Return all key columns of exactly those existing rows that share any of ``keys`` with a write.

    A key containing a null never matches. With ``match_nulls``, a write still replaces rows that are null-safe
    equal to it in all key columns, such as its own earlier copy.
    """
    key_cols = list(dict.fromkeys(quoted(column) for key in keys for column in key))
    existing = existing.select(key_cols)
    conflicts = []
    for key in keys:
        conflicts.append(
            existing.join(
                writes.select(*map(quoted, key)).distinct(), list(key), "left_semi"
            ).select(key_cols)
        )
    if match_nulls:
        no_complete_key = ~has_non_null_key(keys)
        conflicts.append(
            existing.filter(no_complete_key).intersect(
                writes.select(key_cols).filter(no_complete_key)
            )
        )
    return reduce(DataFrame.union, conflicts)


def anti_join_keys(existing: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``existing`` against the materialised ``keys_df`` on all its columns, using null-safe equality."""
    join_key = struct(*map(quoted, keys_df.columns))
    keys_df = keys_df.select(struct("*").alias("_displaced"))
    keys_df = broadcast(keys_df) if fits_broadcast(keys_df) else keys_df
    return existing.join(keys_df, join_key == col("_displaced"), "left_anti")


def has_non_null_key(keys: Keys) -> Column:
    """Return whether at least one of a row's ``keys`` contains no nulls."""
    return reduce(
        or_,
        (reduce(and_, (col(quoted(name)).isNotNull() for name in key)) for key in keys),
        lit(False),
    )


def deduplicate_keep_last(
    df: DataFrame, keys: Keys, order_by: Sequence[str], position_col: str
) -> DataFrame:
    """Drop rows that share a key with a later row, ordering by ``order_by`` and then the unique ``position_col``.

    A key containing a null never matches. Unlike :func:`deduplicate_writes`, this is for tables with few duplicate
    keys: these are found from the key and order columns alone, and full rows are not shuffled as long as they are few.
    """
    key_col = f"{position_col}_key"
    last_position_col = f"{position_col}_last"

    def find_duplicate_keys(key: Sequence[str]) -> Lookup:
        last_position = max_by(
            position_col, struct(*map(quoted, order_by), position_col)
        ).alias(last_position_col)
        groups = df.filter(has_non_null_key((key,))).groupBy(
            struct(*map(quoted, key)).alias(key_col)
        )
        return Lookup.of(
            groups.agg(last_position, count("*").alias("n")).filter("n > 1").drop("n")
        )

    deduplicated = df
    for key, duplicates in zip(
        keys,
        run_concurrently(
            df.sparkSession, (partial(find_duplicate_keys, key) for key in keys)
        ),
    ):
        if duplicates.size:
            keyed = deduplicated.withColumn(key_col, struct(*map(quoted, key)))
            joined = duplicates.join_to(keyed, key_col, position_col, "left")
            deduplicated = joined.filter(
                coalesce(last_position_col, position_col) == col(position_col)
            ).drop(key_col, last_position_col)
    return deduplicated


def scope_keys(column: str, keys: Keys) -> Keys:
    """Prefix each of ``keys`` with ``column``, so that uniqueness applies per value, e.g. per store."""
    return tuple((column, *key) for key in keys)


def writes_as_articles(writes: DataFrame) -> DataFrame:
    """Convert ``article_writes`` rows to the articles schema, keeping ``write_id``."""
    return writes.withColumnRenamed("written_at", "scraped_date").select(
        *ARTICLE_COLUMNS, "write_id"
    )


def build_version_history(articles: DataFrame, writes: DataFrame) -> DataFrame:
    """Return every version of every article, with the write that replaced it and the conflicting key."""
    columns = ["url", "hash", "scraped_date"]
    versions = writes_as_articles(writes).select(*columns, "write_id").distinct()
    versions = versions.unionByName(articles.select(*columns), allowMissingColumns=True)
    write = when(
        col("write_id").isNotNull(),
        struct("write_id", col("scraped_date").alias("written_at")),
    )
    versions = versions.withColumn("_write", write)
    by_url = (
        OrderedGroups(versions, "url", ["write_id"])
        .with_next("_write", "_same_url")
        .with_row_number("version_no")
    )

    # Existing rows sort first and never replace each other, so they are deduplicated to one row per hash.
    hash_versions = versions.select("hash", "write_id", "_write").distinct()
    by_hash = (
        OrderedGroups(hash_versions, "hash", ["write_id"])
        .with_next("_write", "_same_hash")
        .rows()
    )
    by_hash = by_hash.select(
        col("hash").alias("_hash"), col("write_id").alias("_write_id"), "_same_hash"
    )
    same_version = (col("hash") == col("_hash")) & col("write_id").eqNullSafe(
        col("_write_id")
    )

    next_write = least("_same_url", "_same_hash")
    on_url, on_hash = (
        col(f"{name}.write_id") == next_write["write_id"]
        for name in ("_same_url", "_same_hash")
    )
    return (
        by_url.rows()
        .join(by_hash, same_version)
        .select(
            "url",
            "version_no",
            "write_id",
            "hash",
            next_write["write_id"].alias("replaced_by"),
            when(on_url & on_hash, "both")
            .when(on_url, "url")
            .when(on_hash, "hash")
            .alias("clash"),
            col("scraped_date").alias("valid_from"),
            next_write["written_at"].alias("valid_to"),
        )
    )
