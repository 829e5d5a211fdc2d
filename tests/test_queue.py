"""Tests for dequeuing batches from a large queue."""

import pytest

from pagesheaf.jobs.queue import add_start_urls, requeue_unstored_urls, dequeue_batch
from pagesheaf.operators import skew
from pagesheaf.schemas import QUEUE, VISITED
from pagesheaf.sources.database import Append, Database
from pagesheaf.sources.tables import InputTables
from tests.support.compare import assert_same_rows
from tests.support.faults import SimulatedCrash, crash_before_commit
from tests.support.metrics import recorded


def make_queue_database(ids_df, folder, **options):
    """Create a database seeded from an input queue with the given IDs, written out of ID order."""
    queue_df = ids_df.selectExpr("id", "concat('u', id) AS url", "0 AS depth")
    queue_df.repartition(4, "url").sortWithinPartitions("url").write.parquet(
        f"{folder}/{QUEUE}.parquet"
    )
    InputTables(ids_df.sparkSession, str(folder)).start_database(
        f"{folder}/database", QUEUE
    )
    return Database(ids_df.sparkSession, f"{folder}/database", **options)


def taken(database, size):
    return [
        row["id"]
        for row in dequeue_batch(database, size).orderBy("batch_pos").collect()
    ]


def start_list(spark, *urls):
    return spark.createDataFrame(enumerate(urls), ["list_pos", "url"])


def test_dequeue_reads_only_queue_head_and_rewrites_no_files(spark, tmp_path):
    database = make_queue_database(spark.range(600_000), tmp_path)
    original_files = database.read(QUEUE).inputFiles()
    for start in (0, 100):
        with recorded(spark, tmp_path) as metrics:
            assert taken(database, 100) == list(range(start, start + 100))
        # A Parquet page holds 20,000 rows.
        assert 0 < metrics.rows_read("id") <= 20_000
    reloaded_df = Database(spark, str(database.root)).read(QUEUE)
    assert (reloaded_df.count(), sorted(reloaded_df.inputFiles())) == (
        599_800,
        sorted(original_files),
    )


def test_dequeue_scans_past_visited_urls_and_id_gaps(spark, tmp_path):
    database = make_queue_database(
        spark.range(-50, 50).union(spark.range(5000, 5010)), tmp_path
    )
    database.write(
        {VISITED: Append(spark.range(-49, 49).selectExpr("concat('u', id) AS url"))}
    )
    assert taken(database, 4) == [-50, 49, 5000, 5001]
    assert_same_rows(database.read(QUEUE).select("id"), zip(range(5002, 5010)))


def test_uncommitted_batch_is_dequeued_again_after_crash(spark, tmp_path):
    database = make_queue_database(spark.range(10), tmp_path)
    with crash_before_commit(1), pytest.raises(SimulatedCrash):
        dequeue_batch(database, 3)
    assert taken(database, 3) == [0, 1, 2]


def test_consumed_folders_are_released_and_ids_are_not_reused(spark, tmp_path):
    database = make_queue_database(spark.range(5), tmp_path)
    (first_folder,) = database.folders(QUEUE)
    add_start_urls(database, start_list(spark, "a", "b"))
    assert taken(database, 6) == [0, 1, 2, 3, 4, 5]
    assert database.unused_folders() == [first_folder]
    assert taken(database, 1) == [6] and not database.has_data(QUEUE)
    assert add_start_urls(database, start_list(spark, "a", "c")) == range(7, 8)
    assert taken(database, 5) == [7]


def test_dequeued_urls_can_be_requeued_while_still_in_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    database = make_queue_database(spark.range(4), tmp_path, small_table_bytes=0)
    add_start_urls(database, start_list(spark, "a"))
    assert taken(database, 1) == [0]
    assert_same_rows(requeue_unstored_urls(database), [("u0", False)])
    assert taken(database, 1) == [1]
    database.clear(VISITED)
    add_start_urls(database, start_list(spark, "u1", "u2"))
    assert_same_rows(
        database.read(QUEUE).select("id", "url"),
        enumerate(["u2", "u3", "a", "u0", "u1"], start=2),
    )
