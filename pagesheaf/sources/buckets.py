"""Bucketed lookup keys for joining a batch to a large history table without shuffling the history.

Every batch is checked for visited URLs and stored hashes, and the history soon becomes much larger than any batch.
A large table therefore keeps a narrow projection for each lookup key, bucketed on that key. New rows are appended
to a new bucketed folder. A lookup shuffles only the batch and streams each bucket against the matching batch
partition. For a batch too small to hit every bucket, the buckets that none of its keys hash to are pruned.

A lookup opens a file in every folder, so recent folders are compacted once they outgrow the preceding folder.
The number of files per bucket and of rewrites per key then grows only logarithmically with the history size.
"""

import math
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod
from pyspark.sql.types import StructType

ROWS_PER_BUCKET = 1_000_000
MAX_HASHED_BYTES = 64 * 2**20
MAX_LISTED_BYTES = 64 * 2**10

# Rebucket only when buckets exceed their target size by this factor, so the amortized cost per row stays constant.
_BUCKET_GROWTH_FACTOR = 4
_MERGE_RATIO = 4
_MAX_SORTED_BYTES = 2**30
# About three URLs. At an average of three keys per bucket, only about 5% of the buckets can be pruned.
_SPARSE_BYTES_PER_BUCKET = 256
# Spark puts the bucket ID just before the extensions in the file name.
_BUCKET_ID_EXPR = "int(regexp_extract(_metadata.file_name, '_([0-9]+)[.]'))"


@dataclass(frozen=True)
class KeyBuckets:
    """Metadata for folders that contain one bucketed subfolder per lookup key.

    For each folder, ``sizes`` holds its row count and ``sources`` the table folders it was built from.
    """

    n_buckets: int = 0
    sizes: dict[str, int] = field(default_factory=dict)
    sources: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def sized_for(cls, spark: SparkSession, n_rows: int) -> "KeyBuckets":
        """Create an empty bucket layout sized for ``n_rows`` rows."""
        target_buckets = max(
            spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_BUCKET)
        )
        return cls(
            min(
                target_buckets,
                int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            )
        )

    @property
    def folders(self) -> list[str]:
        return list(self.sizes)

    @property
    def n_rows(self) -> int:
        return sum(self.sizes.values())

    def lacking(self, table_folders: Sequence[str]) -> list[str]:
        """Return the table folders that have not been bucketed yet."""
        bucketed_sources = set().union(*self.sources.values())
        return [folder for folder in table_folders if folder not in bucketed_sources]

    def kept_at(self, spark: SparkSession, n_rows: int) -> "KeyBuckets":
        """Return the layout to retain when the table grows to ``n_rows``.

        Rows outside the retained folders must be rebucketed together with the new rows.
        """
        target_layout = self.sized_for(spark, n_rows)
        if target_layout.n_buckets > _BUCKET_GROWTH_FACTOR * self.n_buckets:
            return target_layout
        return self._without(
            select_folders_to_merge(self.sizes, _MERGE_RATIO, n_rows - self.n_rows)
        )

    def untouched_by(self, table_folders: Collection[str]) -> "KeyBuckets":
        """Return the part of the layout that remains valid after ``table_folders`` are rewritten."""
        return self._without(
            [
                folder
                for folder, sources in self.sources.items()
                if set(sources) & set(table_folders)
            ]
        )

    def with_folder(self, folder: str, n_rows: int, sources: list[str]) -> "KeyBuckets":
        return KeyBuckets(
            self.n_buckets,
            self.sizes | {folder: n_rows},
            self.sources | {folder: sources},
        )

    def write(self, rows: DataFrame, key: str, folder: str) -> None:
        """Write ``rows`` under a new ``folder``, bucketed by ``key`` with one file per bucket."""
        with _temp_table_name(rows.sparkSession) as table_name:
            writer = (
                rows.repartition(self.n_buckets, key)
                .write.bucketBy(self.n_buckets, key)
                .sortBy(key)
            )
            writer.saveAsTable(table_name, "parquet", path=f"{folder}/{key}")

    def can_take(self, key_bytes: int) -> bool:
        """Return whether a batch of this size fits the per-task limit. If not, it is larger than the history."""
        return key_bytes <= _MAX_SORTED_BYTES * self.n_buckets

    def can_skip_for(self, key_bytes: int) -> bool:
        """Return whether a batch of this size is likely to be selective enough to benefit from data skipping."""
        return key_bytes <= max(
            MAX_LISTED_BYTES, _SPARSE_BYTES_PER_BUCKET * self.n_buckets
        )

    def matching(
        self, root: str, schema: StructType, keys: DataFrame, key_bytes: int
    ) -> DataFrame:
        """Semi-join the bucketed rows to ``keys``, a single-column DataFrame of size ``key_bytes``."""
        (key,) = keys.columns
        history_df = _read_bucketed_folders(
            keys.sparkSession, root, self.folders, schema, key, self.n_buckets
        )
        # If each batch partition fits in memory, a shuffled hash join also avoids sorting the history.
        join_hint = (
            "shuffle_hash"
            if key_bytes <= MAX_HASHED_BYTES * self.n_buckets
            else "merge"
        )
        return history_df.join(
            keys.distinct().repartition(self.n_buckets, key).hint(join_hint),
            key,
            "left_semi",
        )

    def matching_few(
        self, root: str, schema: StructType, keys: DataFrame, key_bytes: int
    ) -> DataFrame:
        """Like :meth:`matching`, but with bucket pruning, for key sets small enough to broadcast.

        Up to ``MAX_LISTED_BYTES``, the keys are pushed down as an IN filter, which also lets Parquet skip most of
        the data in the sorted files.
        """
        (key,) = keys.columns
        history_df = _read_bucketed_folders(
            keys.sparkSession, root, self.folders, schema, key, self.n_buckets
        )
        if key_bytes <= MAX_LISTED_BYTES:
            return history_df.filter(
                history_df[key].isin({value for (value,) in keys.collect()} - {None})
            )
        bucket_expr = pmod(
            F.hash(keys[key].cast(schema[key].dataType)), lit(self.n_buckets)
        )
        bucket_ids = ", ".join(
            str(bucket_id)
            for (bucket_id,) in keys.select(bucket_expr).distinct().collect()
        )
        return history_df.filter(f"{_BUCKET_ID_EXPR} IN ({bucket_ids or 'NULL'})").join(
            broadcast(keys), key, "left_semi"
        )

    def _without(self, folders: Collection[str]) -> "KeyBuckets":
        sizes = {
            folder: size for folder, size in self.sizes.items() if folder not in folders
        }
        return KeyBuckets(
            self.n_buckets, sizes, {folder: self.sources[folder] for folder in sizes}
        )


def select_folders_to_merge(
    sizes: Mapping[str, int], ratio: int, added: int = 0
) -> list[str]:
    """Return the trailing folders to compact.

    They start at the first folder for which all later folders plus ``added`` total at least ``ratio`` times its size.
    """
    remaining_size = sum(sizes.values()) + added
    for index, size in enumerate(sizes.values()):
        remaining_size -= size
        if remaining_size >= ratio * size:
            return list(sizes)[index:]
    return []


def _read_bucketed_folders(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    schema: StructType,
    key: str,
    n_buckets: int,
) -> DataFrame:
    location = f"{root}/{{{','.join(folders)}}}/{key}".replace("\\", "\\\\").replace(
        "'", "\\'"
    )
    storage_ddl = f"USING parquet CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) {storage_ddl}"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. Files and DataFrames remain usable after the table is dropped.
    """
    table_name = f"pagesheaf_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
