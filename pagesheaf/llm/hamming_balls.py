"""Find 64-bit fingerprints within a small Hamming distance using meet-in-the-middle ball hashing.

Two fingerprints within a given radius of each other share a *variant* that lies within half the radius of both.
Each fingerprint therefore emits all variants in that Hamming ball, equal variants are grouped, and fingerprints that
collide on a variant are verified as candidate pairs.

A ball of radius 2 has 2,081 variants, which takes more bytes than most texts, so variants are shuffled in bundles.
Variants are bucketed into *cells* by their low bits. A *bundle* is a single row that encodes all variants of one
fingerprint in one cell and is expanded after the shuffle. Oversized cells are split on additional bits. In the worst
case a cell holds a single variant, shared by at most one ball's worth of fingerprints, so task size is bounded
regardless of data skew.
"""

import math
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from pagesheaf.functions.expressions import nested_literal
from pagesheaf.llm.arrays import find_run_bounds
from pagesheaf.llm.components import build_spanning_forest
from pagesheaf.operators.skew import Lookup
from pagesheaf.scratch import checkpoint, ship_library

FINGERPRINT_BITS = 64
MAX_RADIUS = 6
MAX_VARIANTS_PER_CELL = 2**19

_MIN_CELL_BITS = 10
_BITS_PER_SPLIT = 18
_GROUPS_PER_TASK = 64


def find_hamming_edges(
    points: DataFrame, radius: int, max_cell_variants: int = MAX_VARIANTS_PER_CELL
) -> DataFrame:
    """Return star edges ``(doc_id, other_id)`` connecting all ``points`` within Hamming distance ``radius``.

    ``points`` must have one ``doc_id`` per distinct ``fingerprint``. It is read several times.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be from 0 to {MAX_RADIUS} bits")
    ship_library(points.sparkSession)
    half_radius = math.ceil(radius / 2)
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    n_groups = (
        points.count() * ball_size(FINGERPRINT_BITS, half_radius) // max_cell_variants
        + 1
    )
    n_partitions = max(parallelism, n_groups // _GROUPS_PER_TASK)
    cell_bits = max(_MIN_CELL_BITS, n_groups.bit_length() + 1)
    bundles = build_variant_bundles(
        points.repartition(n_partitions, "fingerprint"),
        half_radius,
        cell_bits,
        max_cell_variants,
    )
    grouped = (
        bundles.withColumn("cell", pmod("cell", lit(n_groups)))
        .repartition(n_partitions, "cell")
        .groupBy("cell")
    )
    verify_pairs = partial(_verify_candidate_pairs, radius=radius)
    return checkpoint(
        grouped.applyInArrow(
            lambda cells: verify_pairs(cells), "doc_id bigint, other_id bigint"
        )
    )


def build_variant_bundles(
    points: DataFrame, half_radius: int, cell_bits: int, max_cell_variants: int
) -> DataFrame:
    """Return variant bundles as ``(cell, doc_id, fingerprint, flips, n_fixed)``.

    Each row represents all variants within ``half_radius`` bits of the fingerprint whose low ``n_fixed`` bits differ
    from it by exactly ``flips``. Each cell holds at most ``max_cell_variants`` variants, or a single distinct variant.
    """
    initial_columns = {
        "flips": lit(0).cast("bigint"),
        "n_fixed": lit(0),
        "crowded": lit(True),
    }
    bundles, low, high = (
        points.select("doc_id", "fingerprint").withColumns(initial_columns),
        0,
        min(cell_bits, FINGERPRINT_BITS),
    )
    while True:
        bundles = _split_oversized_bundles(bundles, half_radius, low, high)
        if high == FINGERPRINT_BITS:
            return bundles
        ball_sizes = nested_literal(
            [
                ball_size(FINGERPRINT_BITS - high, n_flips)
                for n_flips in range(half_radius + 1)
            ],
            "array<bigint>",
        )
        cell_sizes = (
            bundles.filter(col("n_fixed") == high)
            .groupBy("cell")
            .agg(F.sum(ball_sizes[_remaining_flips(half_radius)]).alias("load"))
        )
        oversized_cells = Lookup.of(
            cell_sizes.filter(col("load") > max_cell_variants).select(
                "cell", lit(True).alias("crowded")
            )
        )
        if not oversized_cells.size:
            return bundles
        bundles = oversized_cells.join_to(bundles, "cell", "fingerprint", "left")
        low, high = high, min(high + _BITS_PER_SPLIT, FINGERPRINT_BITS)


def ball_size(n_bits: int, radius: int) -> int:
    """Return the number of ways to flip at most ``radius`` of ``n_bits`` bits."""
    return sum(math.comb(n_bits, n_flips) for n_flips in range(radius + 1))


@cache
def _generate_flip_masks(low: int, high: int, radius: int) -> np.ndarray:
    """Return all bitmasks with at most ``radius`` bits set in the range ``low:high``."""
    bit_combinations = (
        bits
        for n_flips in range(radius + 1)
        for bits in combinations(range(low, high), n_flips)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


def _remaining_flips(half_radius: int) -> Column:
    return half_radius - bit_count("flips")


def _split_oversized_bundles(
    bundles: DataFrame, half_radius: int, low: int, high: int
) -> DataFrame:
    """Split each bundle flagged as ``crowded`` on bits ``low:high`` of its variants."""
    masks = [
        _generate_flip_masks(low, high, n_flips).view(np.int64).tolist()
        for n_flips in range(half_radius + 1)
    ]
    bundle_masks = nested_literal(masks, "array<array<bigint>>")[
        when(col("crowded"), _remaining_flips(half_radius)).otherwise(0)
    ]
    flips = col("flips").bitwiseOR(col("mask"))
    n_fixed = when(col("crowded"), high).otherwise(col("n_fixed"))
    split_bundles = bundles.withColumn("mask", explode(bundle_masks)).withColumns(
        {"flips": flips, "n_fixed": n_fixed}
    )
    cell = xxhash64(
        "n_fixed", expr(f"shiftleft(fingerprint ^ flips, {FINGERPRINT_BITS} - n_fixed)")
    )
    return split_bundles.select(
        cell.alias("cell"), "doc_id", "fingerprint", "flips", "n_fixed"
    )


def _verify_candidate_pairs(bundles: pa.Table, radius: int) -> pa.Table:
    """Verify the distinct candidate pairs in a group of complete cells and return a spanning forest of the matches.

    Fingerprints that collide on a variant are paired only with the fingerprint nearest to that variant. If the variant
    lies halfway between two fingerprints, both are within the radius of the nearest one, so connectivity is preserved.
    """
    doc_ids, first_rows, row_to_doc = np.unique(
        bundles["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    fingerprints = bundles["fingerprint"].to_numpy().view(np.uint64)[first_rows]
    variants, row_indexes = _expand_variants(bundles, math.ceil(radius / 2))
    collision_indexes = _find_duplicate_indexes(variants)
    variants = variants[collision_indexes]
    doc_indexes = row_to_doc[row_indexes[collision_indexes]]
    order = np.lexsort(
        (doc_indexes, np.bitwise_count(variants ^ fingerprints[doc_indexes]), variants)
    )
    doc_indexes = doc_indexes[order]
    bounds = find_run_bounds(variants[order])
    nearest_indexes = np.repeat(doc_indexes[bounds[:-1]], np.diff(bounds))
    left, right = np.divmod(
        np.unique(nearest_indexes * len(doc_ids) + doc_indexes), len(doc_ids)
    )
    within_radius = np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
    return pa.table(
        build_spanning_forest(doc_ids, left[within_radius], right[within_radius])
    )


def _expand_variants(
    bundles: pa.Table, half_radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all variants encoded by ``bundles`` and the source row index of each."""
    fingerprints, flips = (
        bundles[name].to_numpy().view(np.uint64) for name in ("fingerprint", "flips")
    )
    group_keys = bundles["n_fixed"].to_numpy() * (half_radius + 1) + np.bitwise_count(
        flips
    )
    variants = []
    row_indexes = []
    for key in np.unique(group_keys).tolist():
        (n_fixed, n_flips), group_rows = divmod(key, half_radius + 1), np.flatnonzero(
            group_keys == key
        ).astype(np.int32)
        masks = _generate_flip_masks(n_fixed, FINGERPRINT_BITS, half_radius - n_flips)
        variants.append(
            np.bitwise_xor.outer(
                fingerprints[group_rows] ^ flips[group_rows], masks
            ).ravel()
        )
        row_indexes.append(np.repeat(group_rows, len(masks)))
    return np.concatenate(variants), np.concatenate(row_indexes)


def _find_duplicate_indexes(values: np.ndarray) -> np.ndarray:
    """Return the indexes of values that occur more than once. Duplicates are rare, so a plain sort is fastest."""
    sorted_values = np.sort(values)
    duplicates = pa.array(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])
    return pc.indices_nonzero(pc.is_in(values, duplicates)).to_numpy()
