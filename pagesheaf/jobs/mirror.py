"""Maintain per-category stores that mirror the main articles table."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from pagesheaf.operators.skew import checkpoint_and_measure
from pagesheaf.operators.stores import (
    STORE_NAME_COLUMN,
    collect_store_names,
    with_mirror_store,
)
from pagesheaf.operators.upsert import (
    find_replaced_keys,
    deduplicate_writes,
    scope_keys,
    drop_conflicting_rows,
    writes_as_articles,
)
from pagesheaf.schemas import (
    ARTICLE_COLUMNS,
    ARTICLE_KEYS,
    ARTICLES,
    MIRROR,
    MIRROR_BACKLOG,
)
from pagesheaf.sources.database import Append, Changes, Database, Replace
from pagesheaf.sources.upserts import read_current_rows, upsert, upsert_stores

log = logging.getLogger(__name__)

MIRROR_KEYS = scope_keys(STORE_NAME_COLUMN, ARTICLE_KEYS)


def mirror_new_articles(
    database: Database,
    articles: DataFrame | None = None,
    skip_folders: Collection[str] = (),
) -> None:
    """Upsert newly stored ``articles`` and any backlog from earlier calls into their category stores.

    A mirroring failure must not affect the main store, so it is logged and the articles are added to the
    backlog for the next call to retry. Folders in ``skip_folders`` are not scanned for rows to replace.
    """
    has_backlog = database.has_data(MIRROR_BACKLOG)
    if articles is None and not has_backlog:
        return
    backlog = database.read(MIRROR_BACKLOG)
    new_articles = (
        backlog.limit(0)
        if articles is None
        else articles.withColumn("turn", lit(database.version).cast("bigint"))
    )
    with database.transaction():
        try:
            database.write(
                _upsert(
                    database.skipping(skip_folders),
                    backlog.unionByName(new_articles),
                    "turn" if has_backlog else None,
                )
            )
        except Exception:
            log.exception(
                "Could not write the category stores; the next run with mirroring will catch up"
            )
            database.write({MIRROR_BACKLOG: Append(new_articles)})
        else:
            if has_backlog:
                database.clear(MIRROR_BACKLOG)


def apply_writes_to_mirror(
    database: Database, writes: DataFrame, base_rows: DataFrame | None = None
) -> None:
    """Apply ``article_writes`` rows in ``write_id`` order, scoping each write to its category store.

    Only the stores being written to are read from the database. If ``base_rows`` is given, all stores are instead
    rebuilt by applying the writes to those rows.
    """
    routed = with_mirror_store(writes_as_articles(writes))
    deduplicated = deduplicate_writes(routed, MIRROR_KEYS, "write_id").select(
        STORE_NAME_COLUMN, *ARTICLE_COLUMNS
    )
    if base_rows is None and database.has_data(MIRROR):
        database.write(
            {MIRROR: upsert_stores(database, MIRROR, deduplicated, routed, MIRROR_KEYS)}
        )
    else:
        unchanged_rows = drop_conflicting_rows(
            database.read(MIRROR) if base_rows is None else base_rows,
            routed,
            MIRROR_KEYS,
        )
        database.write(
            {
                MIRROR: Replace(
                    unchanged_rows.unionByName(deduplicated, allowMissingColumns=True),
                    STORE_NAME_COLUMN,
                )
            }
        )


def build_mirror_changes(
    database: Database, urls_to_delete: DataFrame, articles: DataFrame
) -> Changes:
    """Build the changes that remove ``urls_to_delete`` from all stores and upsert ``articles`` into their stores.

    Every article's URL must be in ``urls_to_delete``. An article replaces rows with the same hash in its store.
    """
    routed = with_mirror_store(articles)
    deleted_keys = (
        read_current_rows(database, MIRROR, urls_to_delete)
        .join(urls_to_delete, "url", "left_semi")
        .select(STORE_NAME_COLUMN, "url")
    )
    replaced_keys = find_replaced_keys(
        read_current_rows(
            database, MIRROR, routed.select("hash"), collect_store_names(routed)
        ),
        routed,
        MIRROR_KEYS,
    )
    return upsert(
        database, MIRROR, routed, deleted_keys.union(replaced_keys), STORE_NAME_COLUMN
    )


def rebuild_mirror(database: Database) -> None:
    """Rebuild all stores from the articles table into a single new folder and clear any backlog."""
    mirrored = with_mirror_store(
        read_current_rows(database, ARTICLES).select(*ARTICLE_COLUMNS)
    )
    with database.transaction():
        database.write({MIRROR: Replace(mirrored, STORE_NAME_COLUMN)})
        if database.has_data(MIRROR_BACKLOG):
            database.clear(MIRROR_BACKLOG)


def restore_articles(database: Database, mirror_rows: DataFrame) -> None:
    """Rebuild the articles table from the rows of all stores, keeping the latest row on key conflicts.

    The table retains a ``store_name`` column recording which store each row was restored from.
    """
    deduplicated = deduplicate_writes(
        mirror_rows, ARTICLE_KEYS, struct("scraped_date", STORE_NAME_COLUMN, "url")
    )
    database.write(
        {ARTICLES: Replace(deduplicated.select(*ARTICLE_COLUMNS, STORE_NAME_COLUMN))}
    )


def _upsert(database: Database, articles: DataFrame, order_by: str | None) -> Changes:
    """Build the mirror upsert for ``articles``. ``order_by`` is required only if they may contain duplicate keys."""
    routed = with_mirror_store(articles)
    deduplicated = (
        routed
        if order_by is None
        else deduplicate_writes(routed, MIRROR_KEYS, order_by)
    )
    # Reading saved articles always loads their content, so checkpoint just the keys and reuse them across lookups.
    keys, hash_bytes = checkpoint_and_measure(
        routed.select(STORE_NAME_COLUMN, "url", "hash"), "hash"
    )
    target_stores = collect_store_names(keys)
    replaced_keys = find_replaced_keys(
        read_current_rows(
            database, MIRROR, keys.select("hash"), target_stores, hash_bytes
        ),
        keys,
        MIRROR_KEYS,
    )
    return upsert(
        database,
        MIRROR,
        deduplicated.select(STORE_NAME_COLUMN, *ARTICLE_COLUMNS),
        replaced_keys,
        STORE_NAME_COLUMN,
        target_stores,
    )
