"""Document sharding using a k-d tree over metadata.

Each node is split at the byte-weighted median of its widest dimension. Shards are nearly equal in size, and each
covers a narrow range of languages, sources and lengths, so readers can prune most of them.
Each tree level takes one range sort of narrow rows across all of its nodes. Only column expressions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    crc32,
    element_at,
    lit,
    log,
    octet_length,
    shiftright,
    signum,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from pagesheaf.functions.expressions import quoted
from pagesheaf.llm.documents import join_metadata, deduplicate_by_doc_id, text_or_empty
from pagesheaf.operators.ordering import OrderedGroups, with_position, with_prefix_sums
from pagesheaf.operators.skew import join_small_lookup
from pagesheaf.scratch import checkpoint, staged

TARGET_BYTES = 256 * 2**20
DIMENSIONS = ("lang", "source")

# A duplicate group up to this fraction of a shard may straddle a split and go to the nearer side. Splits avoid larger ones.
_MAX_GROUP_SHARE = 0.05


def assign_shards(
    docs: DataFrame,
    target_bytes: int = TARGET_BYTES,
    n_shards: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Assign documents to shards of about ``target_bytes``, or to ``n_shards`` shards if given.

    Returns ``(doc_id, size, text_crc32, shard, slot, group_split)``.

    A document's size is its text length in bytes plus one; log size is a dimension alongside the named columns.
    Non-numeric columns are rank-encoded; nulls and NaNs sort first. Ties are broken by id, so one source may span many
    shards. Duplicate texts are co-located with their first occurrence. They are split, and flagged as ``group_split``,
    only if large duplicate groups overflow an entire side of a split. Slots are numbered from 0 in id order.
    A shard can be empty only if a document exceeds the target size. See :mod:`pagesheaf.llm.documents` for other
    edge cases.
    """
    if target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError("There must be at least one shard of at least one byte")
    text = text_or_empty()
    size = octet_length(text).cast("bigint") + 1
    values = [*(col(quoted(name)) for name in dimensions), log(size)]
    axes = [f"x{axis}" for axis in range(len(values))]
    metadata = deduplicate_by_doc_id(docs, "text", *dimensions).select(
        "doc_id", size, crc32(text), xxhash64(text), *values
    )
    with staged(metadata.toDF("doc_id", "size", "text_crc32", "digest", *axes)) as rows:
        total_bytes = rows.agg(F.sum("size")).first()[0] or 0
        n_shards = n_shards or max(math.ceil(total_bytes / target_bytes), 1)
        units = _with_assignment_units(
            rows, axes, _MAX_GROUP_SHARE * total_bytes / n_shards
        )
    points = units.filter("doc_id = unit").select(
        "unit", "first_id", "weight", "heavy", *axes
    )
    # Checkpoint so the root's shard id is not a literal, which the optimiser would constant-fold, leaving no join key.
    root = checkpoint(
        _with_scaled_coordinates(points, axes).withColumns(
            {"shard": lit(0), "end": lit(n_shards)}
        )
    )
    leaves = _bisect_into_shards(root, axes, n_shards, total_bytes)
    sharded = join_small_lookup(
        units.select("doc_id", "size", "text_crc32", "unit"), leaves, "unit", "doc_id"
    ).drop("unit")
    numbered = (
        OrderedGroups(sharded, "shard", ["doc_id"]).with_row_number("slot").rows()
    )
    return numbered.select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (col("slot") - 1).alias("slot"),
        "group_split",
    )


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write each shard of an :func:`assign_shards` result as one Parquet file in slot order, under a new directory.

    The output has a ``slot`` column and is partitioned by ``shard``; columns of ``docs`` with these names are replaced.
    """
    locations = checkpoint(assignment.select("doc_id", "shard", "slot"))
    n_shards = (locations.agg(F.max("shard")).first()[0] or 0) + 1
    sharded = join_metadata(
        deduplicate_by_doc_id(docs).drop("shard", "slot"), locations
    ).repartitionById(n_shards, "shard")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _with_assignment_units(
    rows: DataFrame, axes: Sequence[str], max_group_bytes: float
) -> DataFrame:
    """Add each document's assignment ``unit``: its duplicate group, or itself if the group exceeds ``max_group_bytes``."""
    groups = rows.groupBy("digest").agg(
        count("*").alias("n_copies"),
        F.min("doc_id").alias("first_id"),
        F.sum("size").alias("group_bytes"),
    )
    first_coords = rows.select(
        col("doc_id").alias("first_id"), struct(*axes).alias("first")
    )
    rows = join_small_lookup(
        rows,
        groups.filter("n_copies > 1").join(first_coords, "first_id"),
        "digest",
        "doc_id",
        "left",
    )
    has_duplicates = col("first_id").isNotNull()
    is_small_group = col("group_bytes") <= max_group_bytes
    return checkpoint(
        rows.select(
            "doc_id",
            "size",
            "text_crc32",
            when(is_small_group, col("first_id"))
            .otherwise(col("doc_id"))
            .alias("unit"),
            when(is_small_group, col("group_bytes"))
            .otherwise(col("size"))
            .alias("weight"),
            coalesce("first_id", "doc_id").alias("first_id"),
            (has_duplicates & ~is_small_group).alias("heavy"),
            *(
                when(has_duplicates, col("first")[axis])
                .otherwise(col(axis))
                .alias(axis)
                for axis in axes
            ),
        )
    )


def _with_scaled_coordinates(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Min-max scale every dimension to [0, 1] so that their widths are comparable."""
    for axis in axes:
        if not isinstance(points.schema[axis].dataType, NumericType):
            # Wrap the join key in a struct to make the join null-safe.
            points = points.withColumn("value", struct(axis)).drop(axis)
            ranks = with_position(points.select("value").distinct(), ["value"], axis)
            points = join_small_lookup(points, ranks, "value", "unit").drop("value")
    finite = {
        axis: when(F.abs(col(axis).cast("double")) < math.inf, col(axis).cast("double"))
        for axis in axes
    }
    bounds = points.agg(
        *(array(F.min(value), F.max(value)) for value in finite.values())
    ).first()
    scaled = {
        axis: (
            coalesce((value - low) / (high - low), lit(0.0))
            if low != high
            else lit(0.0)
        )
        for (axis, value), (low, high) in zip(finite.items(), bounds)
    }
    return points.withColumns(scaled)


def _bisect_into_shards(
    points: DataFrame, axes: Sequence[str], n_shards: int, total_bytes: int
) -> DataFrame:
    """Return ``(unit, shard, group_split)`` by repeatedly halving each node's shard range ``shard:end``.

    All nodes of a level are sorted consecutively, so a split falls where the global running byte total reaches a
    multiple of the target size. Errors from earlier splits therefore do not accumulate.
    """
    has_large_groups = not points.filter("heavy").isEmpty()
    shard = col("shard")
    end = col("end")
    middle = shiftright(shard + end, 1)
    offset_from_split = (
        col("before") + col("weight") / 2 - middle * (total_bytes / n_shards)
    )
    for _ in range(math.ceil(math.log2(n_shards))):
        widths = array(*(F.max(axis) - F.min(axis) for axis in axes))
        split_axes = points.groupBy("shard").agg(
            array_position(widths, array_max(widths)).cast("int").alias("axis")
        )
        sort_keys = ["shard", element_at(array(*axes), col("axis")), "first_id", "unit"]
        # Materialize to get accurate size statistics. Size estimates would otherwise multiply from level to level.
        with staged(split_axes) as split_axes:
            points = with_prefix_sums(
                join_small_lookup(points, split_axes, "shard", "unit"),
                sort_keys,
                {"before": "weight"},
            )
        if has_large_groups:
            points = _move_large_groups_to_ends(points, offset_from_split)
        is_right = (middle == shard) | (offset_from_split >= 0)
        child_range = {
            "shard": when(is_right, middle).otherwise(shard),
            "end": when(is_right, end).otherwise(middle),
        }
        points = points.withColumns(child_range).drop("axis", "before")
    if not has_large_groups:
        return points.select("unit", "shard", lit(False).alias("group_split"))
    groups = (
        points.filter("heavy")
        .groupBy("first_id")
        .agg((F.min(shard) < F.max(shard)).alias("group_split"))
    )
    return (
        join_small_lookup(points, groups, "first_id", "unit", "left")
        .select("unit", "shard", "group_split")
        .fillna(False)
    )


def _move_large_groups_to_ends(
    points: DataFrame, offset_from_split: Column
) -> DataFrame:
    """Move each large duplicate group to the end of its node on its majority side, so the split falls among other rows."""
    points = points.withColumn("group", struct("shard", "first_id"))
    side = when(F.sum(signum(offset_from_split)) > 0, 1).otherwise(-1).alias("side")
    with staged(points.filter("heavy").groupBy("group").agg(side)) as group_sides:
        points_with_side = join_small_lookup(
            points, group_sides, "group", "unit", "left"
        ).fillna(0, "side")
        return with_prefix_sums(
            points_with_side, ["shard", "side", "before"], {"before": "weight"}
        ).drop("group", "side")
