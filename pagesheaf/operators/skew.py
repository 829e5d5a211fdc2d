"""Scans, joins and per-key deduplication that stay balanced under data skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    explode,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    to_json,
)

from pagesheaf.functions.expressions import quoted
from pagesheaf.scratch import checkpoint

SALTS = 1024
MAX_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_BROADCAST_ROW = 48


def underutilizes_cores(scan: DataFrame, n_splits: int | None = None) -> bool:
    """Return whether a file scan uses at most half the cores. Pass ``n_splits`` (non-empty splits) to avoid a read."""
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    if n_splits is not None:
        return 2 * n_splits <= n_cores
    # Files are split by size but read by row group, so some splits may be empty. Counting the rest reads no columns.
    return (
        2 * len(scan.inputFiles()) <= n_cores
        and 2 * scan.select(spark_partition_id()).distinct().count() <= n_cores
    )


def repartition_if_small(scan: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores. A large scan is returned unchanged."""
    return (
        scan.repartition(scan.sparkSession.sparkContext.defaultParallelism)
        if underutilizes_cores(scan)
        else scan
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast. Triggers a Spark job."""
    return measure(rows) <= MAX_BROADCAST_BYTES


def measure(rows: DataFrame) -> int:
    """Estimate the size in bytes of ``rows`` as the build side of a hash join. Triggers a Spark job."""
    return rows.agg(_estimate_broadcast_bytes(rows)).first()[0]


def checkpoint_and_measure(rows: DataFrame, *keys: str) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and estimate the size of the ``keys`` columns (see :func:`measure`) in the same pass."""
    observation = Observation()
    return (
        checkpoint(
            rows.observe(observation, _estimate_broadcast_bytes(rows.select(*keys)))
        ),
        observation.get["bytes"],
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is expected to be small, checkpointed and measured in one pass for reuse across joins."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        observation = Observation()
        return cls(
            checkpoint(rows.observe(observation, _estimate_broadcast_bytes(rows))),
            observation.get["bytes"],
        )

    def join_to(
        self, rows: DataFrame, on: str, salt_by: Column | str, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the lookup, using a broadcast join if it fits and :func:`salted_join` otherwise."""
        if self.size <= MAX_BROADCAST_BYTES:
            coalesced = self.rows.coalesce(
                rows.sparkSession.sparkContext.defaultParallelism
            )
            return rows.join(broadcast(coalesced), on, how)
        return salted_join(rows, self.rows, on, salt_by, how)


def prefilter_by_keys(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the ``history`` rows that match ``keys``. ``keys`` should be cheap to read.

    If the keys can be broadcast, the history is filtered during the scan, so a subsequent join shuffles
    only matching rows. Otherwise it is returned unfiltered.
    """
    return (
        history.join(broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else history
    )


def join_small_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join to a ``lookup`` expected to be small, falling back to :func:`salted_join` if it is too large."""
    return Lookup.of(lookup).join_to(rows, on, salt_by, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``rows`` to ``lookup``, salting each join key across up to ``SALTS`` tasks.

    ``salt_by`` must vary among rows with the same key. A lookup row is replicated only for the salts that occur
    with its key, so rare keys add no overhead and hot keys need not be known in advance.
    ``rows`` is read twice and should be cheap to read.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(salt_by), lit(SALTS)))
    salts_per_key = salted.groupBy(on).agg(collect_set("_salt").alias("_salt"))
    replicated_lookup = lookup.join(salts_per_key, on).withColumn(
        "_salt", explode("_salt")
    )
    return salted.join(replicated_lookup, [on, "_salt"], how).drop("_salt")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Keep each key's row with the lowest ``order``, which must not be null. Each task shuffles one row per key."""
    return _pick_per_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Keep each key's row with the highest ``order``, which must not be null. Each task shuffles one row per key."""
    return _pick_per_key(rows, keys, order, max_by)


def _estimate_broadcast_bytes(rows: DataFrame) -> Column:
    row_bytes = (
        octet_length(to_json(struct(*map(quoted, rows.columns))))
        + _BYTES_PER_BROADCAST_ROW
    )
    return coalesce(F.sum(row_bytes), lit(0)).alias("bytes")


def _pick_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str, agg_func
) -> DataFrame:
    # Use one aggregate per column rather than a single struct, so that Spark can prune unused columns.
    aggregates = [
        agg_func(name, order).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*aggregates).select(rows.columns)
