"""Writes, reclassification and revalidation for the main articles table."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from pagesheaf.functions import urls
from pagesheaf.functions.text import content_hash, content_length, normalize
from pagesheaf.jobs.mirror import mirror_new_articles, rebuild_mirror
from pagesheaf.operators.language import passes_language
from pagesheaf.operators.quality import QualityGate
from pagesheaf.operators.skew import repartition_if_small
from pagesheaf.operators.taxonomy import Taxonomy
from pagesheaf.operators.upsert import (
    deduplicate_writes,
    drop_conflicting_rows,
    writes_as_articles,
)
from pagesheaf.schemas import ARTICLE_KEYS, ARTICLES, QUARANTINE, WRITE_LEDGER
from pagesheaf.scratch import checkpoint, staged
from pagesheaf.sources.database import Append, Changes, Database, Replace
from pagesheaf.sources.upserts import read_current_rows, upsert

QUARANTINE_FLAGS = ("bad_language", "bad_source", "too_short", "bad_hash")


def find_stored_hashes(
    database: Database,
    pages: DataFrame,
    *extra_tables: str,
    key_bytes: int | None = None
) -> DataFrame:
    """Look up the hashes of ``pages`` in the articles table and ``extra_tables``. May return other stored hashes too."""
    hashes = pages.select("hash")
    matches = (
        database.read_matching(name, hashes, key_bytes=key_bytes).select("hash")
        for name in (ARTICLES, *extra_tables)
    )
    return reduce(DataFrame.union, matches)


def commit_accepted_articles(
    database: Database,
    articles: DataFrame,
    extra_changes: Changes,
    mirror: bool,
    may_replace: bool = True,
    unaffected: Collection[str] = (),
) -> None:
    """Commit accepted articles and ``extra_changes`` atomically. With ``mirror``, also update the category stores.

    The quality gate rejects hashes that are already stored, so these articles can only conflict on URL. The caller
    compacts the tables at the end of its run. Folders in ``unaffected`` are not scanned for conflicting rows.
    """
    if mirror:
        articles = checkpoint(articles)
    upsert_changes = upsert(
        database.skipping(unaffected), ARTICLES, articles, articles.select("url")
    )
    with database.transaction():
        database.write(
            {
                **(upsert_changes if may_replace else {ARTICLES: Append(articles)}),
                **extra_changes,
            }
        )
        if mirror:
            mirror_new_articles(database, articles, unaffected)


def apply_writes(
    database: Database, writes: DataFrame, existing: DataFrame | None = None
) -> None:
    """Upsert ``article_writes`` rows in ``write_id`` order; each replaces any rows with the same URL or hash.

    The writes are merged into ``existing`` (default: the current articles), and the table is written once.
    """
    existing = read_current_rows(database, ARTICLES) if existing is None else existing
    incoming = writes_as_articles(writes)
    deduplicated = deduplicate_writes(incoming, ARTICLE_KEYS, "write_id")
    merged = drop_conflicting_rows(existing, incoming, ARTICLE_KEYS).unionByName(
        deduplicated, allowMissingColumns=True
    )
    database.write(
        {
            ARTICLES: Replace(merged),
            WRITE_LEDGER: Append(writes.select("write_id", "url", "hash")),
        }
    )


def track_write_ids(database: Database, existing: DataFrame | None = None) -> None:
    """Add a ``write_id`` column if missing, rewriting the table from ``existing`` (default: the current articles)."""
    if "write_id" not in database.read(ARTICLES).columns:
        existing = (
            read_current_rows(database, ARTICLES) if existing is None else existing
        )
        database.write(
            {
                ARTICLES: Replace(
                    existing.withColumn("write_id", lit(None).cast("bigint"))
                )
            }
        )


def apply_out_of_order_writes(database: Database, writes: DataFrame) -> None:
    """Like :func:`apply_writes`, but for batches that may arrive out of order or contain duplicate writes.

    A superseded write still takes precedence over older writes that arrive late. The ledger therefore records
    the keys of every write, and a write is stored only if it is newer than all ledger entries for its keys.
    """
    track_write_ids(database)
    keys = checkpoint(writes.select("write_id", "url", "hash").distinct())
    updates = deduplicate_writes(writes_as_articles(writes), ARTICLE_KEYS, "write_id")
    superseded_urls = []
    for (key,) in ARTICLE_KEYS:
        same_key = col(key) == col("_key")
        ledger_ids = _get_latest_write_ids(
            database.read_matching(WRITE_LEDGER, keys.select(key)), key
        )
        updates = updates.join(
            ledger_ids, same_key & (col("_newest") >= col("write_id")), "left_anti"
        )

        existing = read_current_rows(database, ARTICLES, keys.select(key))
        is_stale = expr("(write_id >= _newest) IS NOT TRUE")
        superseded_urls.append(
            existing.join(
                _get_latest_write_ids(keys, key), same_key & is_stale, "left_semi"
            ).select("url")
        )
    database.write(
        {
            **upsert(database, ARTICLES, updates, DataFrame.union(*superseded_urls)),
            WRITE_LEDGER: Append(keys),
        }
    )


def _get_latest_write_ids(writes: DataFrame, key: str) -> DataFrame:
    return writes.groupBy(col(key).alias("_key")).agg(
        F.max("write_id").alias("_newest")
    )


def reclassify(
    database: Database, taxonomy: Taxonomy, existing: DataFrame | None = None
) -> DataFrame:
    """Reclassify ``existing`` (default: the current articles) and rebuild the category stores.

    Returns ``(url, old_category, new_category)`` for articles whose category changed.
    """
    existing = read_current_rows(database, ARTICLES) if existing is None else existing
    with staged(
        taxonomy.classify(
            repartition_if_small(existing).withColumn("old_category", col("category"))
        )
    ) as classified:
        with database.transaction():
            database.write({ARTICLES: Replace(classified.select(existing.columns))})
            rebuild_mirror(database)
        changed = classified.filter(~col("category").eqNullSafe(col("old_category")))
        return checkpoint(
            changed.select("url", "old_category", col("category").alias("new_category"))
        )


def revalidate(
    database: Database, gate: QualityGate, existing: DataFrame | None = None
) -> None:
    """Quarantine ``existing`` articles that fail a ``gate`` check or whose hash no longer matches their content."""
    existing = read_current_rows(database, ARTICLES) if existing is None else existing
    content = col("content")
    annotated = gate.detector.identify(
        repartition_if_small(existing), normalize(content)
    )
    flags = (
        ~passes_language(col("lang"), gate.languages),
        ~col("trusted"),
        content_length(content) < gate.min_length,
        ~col("hash").eqNullSafe(content_hash(content)),
    )
    annotated = gate.whitelist.with_gates(annotated, urls.host(col("url")))
    flagged = annotated.withColumns(dict(zip(QUARANTINE_FLAGS, flags)))
    with staged(flagged.select(*existing.columns, *QUARANTINE_FLAGS)) as checked:
        is_invalid = greatest(*QUARANTINE_FLAGS)
        valid_articles = checked.filter(~is_invalid).select(existing.columns)
        database.write(
            {
                ARTICLES: Replace(valid_articles),
                QUARANTINE: Append(checked.filter(is_invalid)),
            }
        )
