"""Jobs that manage the persisted crawl queue and the visited list."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, min_by

from pagesheaf.functions import responses
from pagesheaf.operators import frontier
from pagesheaf.operators.ordering import SINGLE_RANGE_ROWS, with_position_and_count
from pagesheaf.operators.skew import checkpoint_and_measure
from pagesheaf.schemas import ARTICLES, QUEUE, REOPENED, VISITED
from pagesheaf.scratch import checkpoint, checkpoint_and_count
from pagesheaf.sources.database import Append, Database, Replace
from pagesheaf.sources.upserts import read_current_rows

_LAST_ID_METADATA_KEY = "last_queue_id"
_WINDOW_GROWTH_FACTOR = 4


def exclude_existing_urls(
    database: Database, df: DataFrame, *table_names: str
) -> DataFrame:
    """Return rows whose ``url`` is in none of the named tables. No large table is shuffled, whatever the input size."""
    url_bytes = None
    if any(map(database.is_large, table_names)):
        df, url_bytes = checkpoint_and_measure(df, "url")
    existing = (
        database.read_matching(name, df.select("url"), key_bytes=url_bytes)
        for name in table_names
    )
    return frontier.filter_unknown_urls(df, *existing)


def build_queue_entries(
    database: Database,
    candidates: DataFrame,
    order_by: Sequence[str],
    at_most: int | None = None,
) -> tuple[DataFrame, range]:
    """Return queue rows for ``candidates`` and their id range. Ids are never reused, even after the queue is drained.

    Call this inside the transaction that writes the rows.
    """
    last_id = _get_last_queue_id(database)
    numbered, count = with_position_and_count(
        candidates, order_by, "id", last_id + 1, at_most
    )
    database.notes[_LAST_ID_METADATA_KEY] = last_id + count
    return numbered.select(*frontier.QUEUE_COLUMNS), range(
        last_id + 1, last_id + 1 + count
    )


def add_start_urls(database: Database, start_urls: DataFrame) -> range:
    """Enqueue start URLs that are neither queued nor visited, in list order at depth 0, and return their ids."""
    candidates = exclude_existing_urls(
        database, frontier.deduplicate_start_urls(start_urls), QUEUE, VISITED
    )
    with database.transaction():
        entries, ids = build_queue_entries(database, candidates, ["list_pos"])
        if ids:
            database.write({QUEUE: Append(entries)})
    return ids


def dequeue_batch(database: Database, size: int) -> DataFrame:
    """Dequeue the ``size`` oldest unvisited URLs and mark them visited; ``batch_pos`` gives their order.

    Already visited URLs skipped while filling the batch are also dequeued. Only the head of the queue is read, and
    nothing is rewritten: the queue cursor advances past the batch.
    """
    if size < 1:
        raise ValueError("A batch must hold at least one URL")
    unvisited, count = _scan_unvisited_head(database, size)
    # limit() moves its rows to a single partition, so use it only for small batches.
    oldest = (
        unvisited.orderBy("id").limit(size) if size <= SINGLE_RANGE_ROWS else unvisited
    )
    batch = with_position_and_count(oldest, ["id"], "batch_pos", at_most=count)[
        0
    ].filter(col("batch_pos") <= size)
    with database.transaction():
        database.notes[_LAST_ID_METADATA_KEY] = _get_last_queue_id(database)
        database.write({VISITED: Append(batch.select("url"))})
        if count >= size:
            database.advance(QUEUE, batch.agg(F.max("id")).first()[0])
        else:
            database.clear(QUEUE)
    return batch


def mark_visited(database: Database, df: DataFrame) -> None:
    """Add the URLs in ``df`` to the visited list, skipping those already present."""
    database.write(
        {
            VISITED: Append(
                exclude_existing_urls(database, df.select("url").distinct(), VISITED)
            )
        }
    )


def requeue_transient_failures(database: Database, fetches: DataFrame) -> DataFrame:
    """Requeue visited URLs that have no article because their first fetch failed with a transient error.

    The URLs are removed from the visited list and, unless already queued, enqueued at depth 0 because their
    original depth is no longer known. Returns the URLs with a summary of their fetch history.
    """
    status = col("http_status")
    history = fetches.groupBy("url").agg(
        F.min("fetch_id").alias("fetch_id"),
        min_by(status, "fetch_id").alias("http_status"),
        count_distinct("fetch_id").alias("n_fetches"),
        (count_if(responses.is_success(status)) > 0).alias("recovered"),
    )
    retryable = history.filter(responses.is_transient_error(status)).join(
        database.read(VISITED), "url", "left_semi"
    )
    retryable = frontier.filter_unknown_urls(
        retryable, read_current_rows(database, ARTICLES)
    )
    retryable = checkpoint(
        frontier.with_membership_flag(retryable, database.read(QUEUE), "already_queued")
    )
    _requeue(database, retryable, "fetch_id")
    return retryable.drop("fetch_id")


def requeue_unstored_urls(database: Database) -> DataFrame:
    """Requeue every visited URL that has no article, in URL order at depth 0.

    Returns the ``reopened_urls`` table: all URLs removed from the visited list, including those already queued.
    """
    unstored = frontier.filter_unknown_urls(
        database.read(VISITED), read_current_rows(database, ARTICLES)
    )
    with database.transaction():
        database.write(
            {
                REOPENED: Replace(
                    frontier.with_membership_flag(
                        unstored, database.read(QUEUE), "already_queued"
                    )
                )
            }
        )
        _requeue(database, database.read(REOPENED), "url")
    return database.read(REOPENED)


def _requeue(database: Database, urls: DataFrame, order_by: str) -> None:
    """Remove ``urls`` from the visited list and enqueue those that are not ``already_queued``."""
    with database.transaction():
        entries, _ = build_queue_entries(
            database,
            frontier.as_start_entries(urls.filter("NOT already_queued")),
            [order_by],
        )
        database.write(
            {
                VISITED: Replace(
                    frontier.filter_unknown_urls(database.read(VISITED), urls)
                ),
                QUEUE: Append(entries),
            }
        )


def _get_last_queue_id(database: Database) -> int:
    if _LAST_ID_METADATA_KEY in database.notes or not database.has_data(QUEUE):
        return database.notes.get(_LAST_ID_METADATA_KEY, 0)
    return database.waiting(QUEUE).stop - 1


def _scan_unvisited_head(database: Database, size: int) -> tuple[DataFrame, int]:
    """Return unvisited rows and their count, scanning until at least ``size`` are found or the queue is exhausted.

    Scans from the head in exponentially growing id windows. Files are sorted by id, so data outside a window is skipped.
    """
    queue = database.read(QUEUE)
    ids = database.waiting(QUEUE)
    unvisited_dfs = [queue.limit(0)]
    count = 0
    start = ids.start
    window_size = _WINDOW_GROWTH_FACTOR * size
    while count < size and start < ids.stop:
        window = queue.filter(
            col("id").between(start, min(start + window_size, ids.stop) - 1)
        )
        unvisited, n_unvisited = checkpoint_and_count(
            exclude_existing_urls(database, window, VISITED)
        )
        unvisited_dfs.append(unvisited)
        count = count + n_unvisited
        start = start + window_size
        window_size = _WINDOW_GROWTH_FACTOR * window_size
    return reduce(DataFrame.unionByName, unvisited_dfs), count
