"""Helpers for materializing intermediate results on shared storage so they survive executor loss.

All data is written under the directory set by ``spark.checkpoint.dir``.
"""

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from pagesheaf.files import SharedPath

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
BUCKET_BYTES = 64 * 2**20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LIBRARY_ARCHIVE = "pagesheaf-library.zip"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the session's scratch directory, defaulting to a subdirectory of the warehouse.

    On a cluster, the default is rejected if the warehouse is on local disk, which is not shared between nodes.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        scratch_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        if scratch_dir.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors. A package loaded from an archive is already distributed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if not package_dir.is_dir() or any(
        path.endswith(_LIBRARY_ARCHIVE) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    archive_path = (
        SharedPath(spark, new_scratch_path(spark, "library")) / _LIBRARY_ARCHIVE
    )
    archive_path.publish_bytes(buffer.getvalue())
    sc.addPyFile(archive_path.uri)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage for a job run without an output directory."""
    return str(SharedPath(spark, get_scratch_dir(spark)).new_child(label))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Intended for narrow DataFrames that are reused."""
    get_scratch_dir(rows.sparkSession)
    # toDF assigns new expression IDs, so the result can be joined back to its source without ambiguous columns.
    return rows.toDF(*rows.columns).checkpoint()


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return a :func:`checkpoint` of ``rows`` and its row count, computed in the same pass."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as a temporary Parquet table for the duration of the ``with`` block.

    Unlike a checkpoint, this supports column pruning and gives the optimizer accurate size statistics.
    Upstream shuffle files are cleaned up as soon as the write completes.
    """
    spark = rows.sparkSession
    with SharedPath(spark, get_scratch_dir(spark)).temporary_folder(
        "staged"
    ) as staging_dir:
        with _temporary_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.parquet(f"{staging_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{staging_dir}/rows")


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value != value:
            spark.conf.set(name, original_value)


@contextmanager
def bucketed(
    rows: DataFrame, key: str, bucket_bytes: int = BUCKET_BYTES
) -> Iterator[DataFrame]:
    """Stage ``rows`` like :func:`staged`, bucketed by ``key`` to avoid shuffling them in later joins on that key.

    Spark cannot split a bucket, so the data size is measured first to allocate one bucket per ``bucket_bytes``.
    """
    spark = rows.sparkSession
    name = f"pagesheaf_{uuid.uuid4().hex}"
    scratch_dir = SharedPath(spark, get_scratch_dir(spark))
    with scratch_dir.temporary_folder("bucketed") as bucketed_dir:
        with scratch_dir.temporary_folder("measured") as staging_dir:
            rows.write.parquet(f"{staging_dir}/rows")
            n_buckets = max(
                spark.sparkContext.defaultParallelism,
                staging_dir.size() // bucket_bytes + 1,
            )
            n_buckets = min(
                n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
            )
            repartitioned_df = (
                spark.read.schema(rows.schema)
                .parquet(f"{staging_dir}/rows")
                .repartition(n_buckets, key)
            )
            repartitioned_df.write.bucketBy(n_buckets, key).saveAsTable(
                name, "parquet", path=f"{bucketed_dir}/rows"
            )
        try:
            yield spark.table(name)
        finally:
            spark.sql(f"DROP TABLE {name}")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
