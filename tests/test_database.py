"""Tests for crawl database commits, upserts and store partitions, and for scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit, md5

from pagesheaf import scratch
from pagesheaf.operators import skew
from pagesheaf.sources import upserts
from pagesheaf.sources.database import Append, Database, Replace
from pagesheaf.sources.tables import InputTables
from tests.support.compare import assert_same_rows


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "a database 100%")


def ids(df):
    return sorted(row["id"] for row in df.collect())


def test_failed_write_leaves_all_tables_unchanged(spark, root):
    database = Database(spark, root)
    database.write({"a": Replace(spark.range(2)), "b": Replace(spark.range(2))})
    failing_df = spark.range(9).filter(
        assert_true(col("id") < 8, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        database.write({"a": Append(spark.range(5)), "b": Replace(failing_df)})
    for reader in (database, Database(spark, root)):
        assert (ids(reader.read("a")), ids(reader.read("b")), reader.version) == (
            [0, 1],
            [0, 1],
            1,
        )


def test_transaction_is_isolated_and_rolls_back_on_failure(spark, root):
    database = Database(spark, root)
    with pytest.raises(KeyboardInterrupt), database.transaction():
        database.write({"a": Replace(spark.range(2))})
        database.notes["step"] = 1
        assert ids(database.read("a")) == [0, 1]
        assert Database(spark, root).names() == []
        raise KeyboardInterrupt
    assert (database.names(), database.notes) == ([], {})


def test_concurrent_writer_cannot_overwrite_commit(spark, root):
    first_writer = Database(spark, root)
    second_writer = Database(spark, root)
    first_writer.write({"a": Replace(spark.range(1))})
    with pytest.raises(FileExistsError):
        second_writer.write({"a": Replace(spark.range(5))})
    assert ids(Database(spark, root).read("a")) == [0]


def test_replace_writes_one_folder_and_lists_old_folders_as_unused(spark, root):
    database = Database(spark, root)
    database.write({"a": Replace(spark.range(1))})
    assert database.unused_folders() == []
    database.write({"a": Replace(spark.range(2))})
    assert [ids(spark.read.parquet(folder)) for folder in database.folders("a")] == [
        [0, 1]
    ]
    assert [
        ids(spark.read.parquet(folder)) for folder in database.unused_folders()
    ] == [[0]]


@pytest.mark.parametrize("small_table_bytes", [0, 2**20])
def test_upserts_defer_table_rewrite_until_compaction(spark, root, small_table_bytes):
    database = Database(spark, root, small_table_bytes)
    database.write(
        {"a": Replace(spark.range(0, 40, numPartitions=4).withColumn("batch", lit(0)))}
    )
    original_files = set(database.read("a").inputFiles())
    for batch in (2, 3, 5):
        updates_df = spark.range(0, 45, batch).withColumn("batch", lit(batch))
        database.write(
            upserts.upsert(database, "a", updates_df, updates_df.select("id"))
        )
    latest_batch_by_id = {
        i: max(batch for batch in (0, 2, 3, 5) if not batch or i % batch == 0)
        for i in range(45)
    }
    expected = [row for row in latest_batch_by_id.items() if row[0] < 40 or row[1]]
    assert original_files <= set(database.read("a").inputFiles())
    assert_same_rows(InputTables(spark, root).discover("a"), expected)

    upserts.compact_tables(database)
    (folder,) = database.folders("a")
    assert_same_rows(spark.read.parquet(folder), expected)
    database.write(
        upserts.upsert(database, "a", spark.range(50, 51), spark.range(50, 51))
    )
    upserts.compact_tables(database)
    assert database.folders("a")[0] == folder


def test_database_directory_is_self_contained(spark, root, tables, tmp_path):
    tables.start_database(root, "visited_urls", "mirror_articles")
    copied_db = Database(spark, str(shutil.copytree(root, tmp_path / "copy")))
    for name in copied_db.names():
        assert_same_rows(copied_db.read(name), tables.read(name))
        assert all("/copy/" in file for file in copied_db.read(name).inputFiles())


def test_large_multi_file_mirror_is_partitioned_by_store(spark, root, tmp_path):
    content_expr = "concat_ws('', transform(sequence(1, 8), n -> sha2(concat(id, '/', n), 512))) AS content"
    df = spark.range(0, 20_000, numPartitions=20).selectExpr(
        "concat('s', id % 3) AS store_name", content_expr
    )
    df.write.parquet(f"{tmp_path}/mirror_articles.parquet")
    database = InputTables(spark, str(tmp_path)).start_database(root, "mirror_articles")
    assert database.is_large("mirror_articles")
    store_dfs = [
        spark.read.parquet(*database.folders("mirror_articles", f"s{i}"))
        for i in range(3)
    ]
    assert [store_df.count() for store_df in store_dfs] == [6667, 6667, 6666]


def test_compaction_merges_fragmented_table_into_one_folder(spark, root, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_FOLDERS", 3)
    database = Database(spark, root)
    for i in range(4):
        database.write({"a": Append(spark.range(i, i + 1, numPartitions=1))})
    upserts.compact_tables(database)
    assert (ids(database.read("a")), len(database.folders("a"))) == ([0, 1, 2, 3], 1)


def test_read_matching_filters_large_table_only_with_broadcastable_keys(
    spark, root, monkeypatch
):
    database = Database(spark, root, small_table_bytes=0)
    database.write({"a": Replace(spark.range(10))})
    assert ids(database.read_matching("a", spark.range(8, 20))) == [8, 9]
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10)
    assert ids(database.read_matching("a", spark.range(8, 20))) == list(range(10))


def test_store_partitions_with_special_names_are_read_independently(spark, root):
    names = [
        "Drying",
        "drying",
        "007",
        "7",
        "..",
        "_x",
        "a=b%20",
        "a b+*~",
        "ぬ" * 200,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    database = Database(spark, root)
    database.write(
        {
            "../odd table": Replace(
                spark.createDataFrame(enumerate(names), ["id", "store"]), "store"
            )
        }
    )
    assert len(list(Path(root).glob("*/_store=*"))) == len(names)
    assert_same_rows(Database(spark, root).read("../odd table"), enumerate(names))
    for row_id, name in enumerate(names):
        assert_same_rows(database.read_store("../odd table", name), [(row_id,)])

    # Corrupt all other stores to verify that their files are never opened.
    for file in Path(root).glob("*/_store=[!D]*/*.parquet"):
        file.write_bytes(b"broken")
    assert_same_rows(Database(spark, root).read_store("../odd table", "Drying"), [(0,)])


def test_partitioned_input_preserves_partition_column(spark, root, tables, tmp_path):
    tables.read("mirror_articles").write.partitionBy("store_name").parquet(
        f"{tmp_path}/mirror_articles.parquet"
    )
    database = InputTables(spark, str(tmp_path)).start_database(root, "mirror_articles")
    assert_same_rows(database.read("mirror_articles"), tables.read("mirror_articles"))


def test_database_can_be_read_as_input_tables(spark, root, tables):
    tables.start_database(root, "articles", "trusted_hosts")
    inputs = InputTables(spark, root)
    assert inputs.names() == ["articles", "trusted_hosts"]
    assert_same_rows(inputs.read("articles"), tables.read("articles"))


def test_staged_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_SETTING))
    with scratch.staged(spark.range(3)) as staged_df, scratch.bucketed(
        spark.range(3), "id"
    ) as bucketed_df:
        assert ids(staged_df) == ids(bucketed_df) == [0, 1, 2]
        assert (
            len([*checkpoint_dir.glob("staged-*"), *checkpoint_dir.glob("bucketed-*")])
            == 2
        )
    assert not [*checkpoint_dir.glob("staged-*"), *checkpoint_dir.glob("bucketed-*")]
    assert spark.catalog.listTables() == []


def test_scratch_dir_falls_back_to_warehouse_dir():
    checkpoint_dirs = []
    mock_context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    mock_spark = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:/warehouse"}, sparkContext=mock_context
    )
    assert (
        [scratch.get_scratch_dir(mock_spark)]
        == checkpoint_dirs
        == ["hdfs:/warehouse/_scratch"]
    )


def test_scratch_dir_raises_on_cluster_without_shared_storage():
    mock_context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    mock_spark = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/home/warehouse"},
        sparkContext=mock_context,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(mock_spark)


def test_bucket_count_scales_with_data_size(spark):
    df = spark.range(20_000).withColumn("bulk", md5(col("id").cast("string")))
    with scratch.bucketed(df, "id", bucket_bytes=50_000) as bucketed_df:
        assert len(bucketed_df.inputFiles()) > 10
