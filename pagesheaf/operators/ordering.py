"""Row numbers, prefix sums and lag/lead without a window that moves a whole table or group into one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    url_decode,
)

from pagesheaf.functions.expressions import nested_literal
from pagesheaf.scratch import checkpoint, checkpoint_and_count

BLOCK_ROWS = 1024
SINGLE_RANGE_ROWS = 100_000


def file_metadata(scan: DataFrame) -> Column | None:
    """Return Spark's ``_metadata`` column, or None if the rows are not read directly from files."""
    try:
        return scan.metadataColumn("_metadata")
    except AnalysisException:
        return None


def source_position(scan: DataFrame) -> Column:
    """Return a unique sort key that orders rows by Parquet file path, then by row index within the file.

    The key is independent of how files are split among tasks. Rows from other sources must be saved in a fixed order.
    """
    if (metadata := file_metadata(scan)) is None:
        return monotonically_increasing_id()
    path = url_decode(replace(metadata["file_path"], lit("+"), lit("%2B")))
    return struct(path.alias("path"), metadata["row_index"].alias("place"))


def with_position(
    rows: DataFrame, order: Sequence[Column | str], output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in ``order``, beginning at ``start``."""
    return with_position_and_count(rows, order, output_column, start)[0]


def with_position_and_count(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_column: str,
    start: int = 1,
    at_most: int | None = None,
) -> tuple[DataFrame, int]:
    """Return the result of :func:`with_position` and the row count, which is computed as a by-product.

    The rows are range-partitioned, sorted and checkpointed. A row's number is its index in its partition plus the
    sizes of the preceding partitions, so the driver collects only one count per partition. If the upper bound
    ``at_most`` on the row count is small enough, a single partition is used, which avoids sampling and a shuffle.
    """
    # monotonically_increasing_id stores the row's index within its partition in the low 33 bits.
    row_index = monotonically_increasing_id() % 2**33
    if at_most is not None and at_most <= SINGLE_RANGE_ROWS:
        return checkpoint_and_count(
            rows.coalesce(1)
            .sortWithinPartitions(*order)
            .withColumn(output_column, row_index + start)
        )
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), output_column: row_index}
        )
    )
    sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))),
            initial=start,
        )
    )
    numbered = sorted_df.withColumn(
        output_column,
        col(output_column) + nested_literal(offsets, "array<bigint>")[col("_range")],
    )
    return numbered.drop("_range"), sum(sizes.values())


def with_prefix_sums(
    rows: DataFrame, order: Sequence[Column | str], sum_columns: Mapping[str, str]
) -> DataFrame:
    """For each ``name: column`` in ``sum_columns``, add ``name``, the column's exclusive prefix sum in ``order``.

    As in :func:`with_position_and_count`, partitions are summed independently and only their totals are collected.
    """
    helper_columns = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(rows.orderBy(*order).withColumns(helper_columns))
    sums = sorted_df.groupBy("_range").agg(
        *(F.sum(column).alias(name) for name, column in sum_columns.items())
    )
    partition_sums = {row["_range"]: row for row in sums.collect()}
    n_partitions = max(partition_sums, default=0) + 1
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {}
    for name, column in sum_columns.items():
        subtotals = (
            (partition_sums[index][name] or 0) if index in partition_sums else 0
            for index in range(n_partitions)
        )
        offsets = nested_literal(
            list(accumulate(subtotals, initial=0)),
            f"array<{sums.schema[name].dataType.simpleString()}>",
        )
        prefix_sums[name] = offsets[col("_range")] + coalesce(
            F.sum(column).over(preceding_window), lit(0)
        )
    return (
        sorted_df.repartitionById(n_partitions, "_range")
        .withColumns(prefix_sums)
        .drop(*helper_columns)
    )


class OrderedGroups:
    """Rows grouped by ``key``, sorted by ``order`` and split into blocks to distribute large groups across tasks.

    Chain the required window functions, then call :meth:`rows` for the result.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        order: Sequence[Column | str],
        block_rows: int = BLOCK_ROWS,
    ):
        self._key = key
        self._block_rows = block_rows
        self._positioned = with_position(rows, [key, *order], "_position")
        self._rows = self._positioned.withColumn(
            "_block", self._block(col("_position"))
        )

    def with_row_number(self, output_column: str) -> "OrderedGroups":
        """Add the 1-based row number within each group."""
        group_bounds = self._positioned.groupBy(self._key).agg(
            F.min("_position").alias("_first"), F.max("_position").alias("_last")
        )
        blocks = sequence(self._block(col("_first")), self._block(col("_last")))
        group_starts = group_bounds.select(
            self._key, explode(blocks).alias("_block"), "_first"
        )
        joined = self._rows.join(group_starts, [self._key, "_block"])
        self._rows = joined.withColumn(
            output_column, col("_position") - col("_first") + 1
        ).drop("_first")
        return self

    def with_previous(self, value: Column | str, output_column: str) -> "OrderedGroups":
        """Add the previous row's ``value`` (lag), or null for the first row of a group."""
        return self._with_neighbour(value, output_column, 1)

    def with_next(self, value: Column | str, output_column: str) -> "OrderedGroups":
        """Add the next row's ``value`` (lead), or null for the last row of a group."""
        return self._with_neighbour(value, output_column, -1)

    def rows(self) -> DataFrame:
        """Return the rows with the columns added so far."""
        return self._rows.drop("_position", "_block")

    def _with_neighbour(
        self, value: Column | str, output_column: str, offset: int
    ) -> "OrderedGroups":
        # Replicate boundary rows into the adjacent block so that lag/lead works across block boundaries.
        source_block = self._block(col("_position"))
        target_block = self._block(col("_position") + offset)
        overlapping = self._rows.withColumn(
            "_block", explode(array_distinct(array(source_block, target_block)))
        )
        window = Window.partitionBy(self._key, "_block").orderBy("_position")
        self._rows = overlapping.withColumn(
            output_column, lag(value, offset).over(window)
        ).filter(col("_block") == source_block)
        return self

    def _block(self, position: Column) -> Column:
        return floor(position / self._block_rows)


def top_per_group(
    rows: DataFrame,
    key: str,
    order: Sequence[Column | str],
    size: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``size`` rows of each group, ranked from 1. ``order`` must be a total order.

    Spark limits each group to ``size`` rows per task before the shuffle, so large groups are never shuffled in full.
    This applies up to ``spark.sql.optimizer.windowGroupLimitThreshold``; above it, rows are numbered in blocks.
    """
    if size <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            rank_column, row_number().over(Window.partitionBy(key).orderBy(*order))
        )
    else:
        ranked = OrderedGroups(rows, key, order).with_row_number(rank_column).rows()
    return ranked.filter(col(rank_column) <= size).withColumn(
        rank_column, col(rank_column).cast("int")
    )
