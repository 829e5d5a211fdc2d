"""Pack documents into training sequences using best-fit decreasing bin packing and a swap-based local search.

Documents are split into pieces only if they exceed the sequence length. Pieces are sorted by length and distributed
round-robin across pools of bounded size, so all pools have the same length distribution. Each pool is packed in one
task. The least-filled sequences of several pools are then merged into a new pool and repacked, until one pool remains.
"""

import math
from bisect import bisect_left, insort
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)
from pyspark.sql.types import StructType

from pagesheaf.functions.expressions import quoted
from pagesheaf.llm.arrays import positions_within_runs, find_run_bounds
from pagesheaf.llm.documents import join_metadata
from pagesheaf.llm.tokens import ID_BYTES, TokenizerFile
from pagesheaf.operators.ordering import with_position_and_count
from pagesheaf.operators.skew import repartition_if_small
from pagesheaf.scratch import checkpoint, new_scratch_path, ship_library, staged

SEQUENCE_TOKENS = 2048
PIECES_PER_POOL = 20_000

_NO_PIECE = -1
_POOLS_PER_MERGE = 8


def split_into_pieces(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split it into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. The first piece holds the remainder and all others are full. A null
    or empty text yields only the EOS token. Unlike other operators, this keeps rows with duplicate or null ids, because
    source mixing repeats documents intentionally.
    """
    ids_with_eos = concat(
        tokenizer.ids("text"), lit(eos_token_id.to_bytes(ID_BYTES, "little"))
    )
    encoded = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", ids_with_eos.alias("ids")
    )
    n_tokens = (octet_length("ids") / ID_BYTES).cast("bigint")

    def slice_piece(end):
        start = greatest(end - capacity, lit(0))
        ids = substring("ids", start * ID_BYTES + 1, (end - start) * ID_BYTES)
        return struct(
            start.alias("start"), (end - start).alias("length"), ids.alias("ids")
        )

    pieces = transform(
        sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity)), slice_piece
    )
    return encoded.select(
        "doc_id", posexplode_outer(pieces).alias("piece", "cut")
    ).select("doc_id", "piece", "cut.*")


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``, ...) a ``sequence_id`` and an ``offset`` in that sequence.

    Lengths must be between 1 and ``capacity``. Ties are broken by id, so the result is independent of the input
    partitioning. Extra columns are passed through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    ship_library(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    with staged(
        pieces.select(struct(*map(quoted, pieces.columns)).alias("row"))
    ) as staged_pieces:
        ranked, n_pieces = with_position_and_count(
            staged_pieces,
            [desc("row.length"), "row.doc_id", "row.piece"],
            "rank",
            start=0,
        )
    n_pools = max(math.ceil(n_pieces / pool_pieces), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rank")
        lengths = (
            pool["row"].combine_chunks().field("length").to_numpy().astype(np.int64)
        )
        if not 0 < lengths.min() <= lengths.max() <= capacity:
            raise ValueError(f"Every piece must have 1 to {capacity} tokens")
        is_packed = "sequence_id" in pool.column_names
        bins = (
            np.unique(pool["sequence_id"], return_inverse=True)[1]
            if is_packed
            else best_fit(lengths, capacity)
        )
        bins = improve_by_swaps(lengths, bins, capacity, gather_room=is_packed)
        first_piece, offset = _compute_bin_layout(lengths, bins)
        needs_repack = _is_in_emptiest_bins(
            lengths, bins, capacity, pool_pieces // _POOLS_PER_MERGE
        )
        columns = [
            *pool.select(["row", "rank", "pool"]).columns,
            pool["rank"].take(first_piece),
            offset,
            needs_repack,
        ]
        return pa.table(columns, names=schema.names)

    packing_fields = StructType.fromDDL(
        "rank bigint, pool int, sequence_id bigint, offset bigint, left_over boolean"
    )
    schema = StructType([ranked.schema["row"], *packing_fields])
    pending = ranked.withColumn("pool", (col("rank") % n_pools).cast("int"))
    completed = []
    while True:
        packed = (
            pending.repartitionById(n_pools, "pool")
            .groupBy("pool")
            .applyInArrow(pack_pool, schema)
        )
        if n_pools == 1:
            return reduce(DataFrame.union, completed, packed).select(
                "row.*", "sequence_id", "offset"
            )
        packed = checkpoint(packed)
        n_pools = math.ceil(n_pools / _POOLS_PER_MERGE)
        completed.append(packed.filter("NOT left_over"))
        pending = packed.filter("left_over").withColumn("pool", col("pool") % n_pools)


def build_packing_plan(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids to avoid shuffling them."""
    pieces = split_into_pieces(docs, tokenizer, capacity)
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity)


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = PIECES_PER_POOL,
    ids_dir: str | None = None,
) -> DataFrame:
    """Return the :func:`build_packing_plan` columns plus each piece's ``ids``, as input for :func:`assemble_sequences`.

    Token ids are written once to a new Parquet table that backs the result, at ``ids_dir`` or in the session's shared
    scratch directory. Sorting and packing use only the lengths; the assignments are then joined back to that table.
    """
    spark = docs.sparkSession
    pieces_path = ids_dir or new_scratch_path(spark, "pieces")
    split_into_pieces(docs, tokenizer, capacity).withColumn(
        "key", monotonically_increasing_id()
    ).write.parquet(pieces_path)
    pieces = spark.read.parquet(pieces_path)
    assignments = pack(
        pieces.select("doc_id", "piece", "length", "key"), capacity, pool_pieces
    )
    packed = join_metadata(
        pieces, checkpoint(assignments.select("key", "sequence_id", "offset")), on="key"
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus the piece ``doc_ids`` and ``lengths`` for attention masks."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    grouped = packed.groupBy("sequence_id").agg(pieces)
    return grouped.select("sequence_id", ids, "pieces.doc_id", "pieces.length").toDF(
        "sequence_id", "ids", "doc_ids", "lengths"
    )


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each piece, in order, to the fullest bin it fits in, and return the bin indices."""
    open_bins, bins, n_bins = [], [], 0
    for length in lengths.tolist():
        best_idx = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(best_idx) if best_idx < len(open_bins) else (capacity, n_bins)
        )
        n_bins = max(n_bins, bin_id + 1)
        bins.append(bin_id)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return np.array(bins, np.int64)


def improve_by_swaps(
    lengths: np.ndarray, bins: np.ndarray, capacity: int, gather_room: bool = False
) -> np.ndarray:
    """Increase the sum of squared bin loads through moves, 1-for-1 swaps and 2-for-1 swaps between underfull bins.

    This shifts tokens from emptier to fuller bins until some become empty. Each pass applies swaps in descending order
    of gain, at most one per bin. The search stops when no swap improves the objective. It also stops at the lower bound
    on the bin count, unless ``gather_room`` is set to consolidate free space into a few bins for later pieces.
    """
    bins, rng = bins.copy(), np.random.default_rng(0)
    min_bins = max(
        math.ceil(lengths.sum() / capacity), np.count_nonzero(2 * lengths > capacity)
    )
    while True:
        loads = np.bincount(bins, lengths).astype(np.int64)
        if np.count_nonzero(loads % capacity) < 2 or (
            np.count_nonzero(loads) == min_bins and not gather_room
        ):
            return bins
        source_bin, pieces, sizes = _enumerate_swap_candidates(
            lengths, bins, loads < capacity
        )
        remaining_load, is_single = (
            loads[source_bin] - sizes,
            (pieces != _NO_PIECE).sum(axis=1) == 1,
        )
        # One side of a swap is always a single piece.
        mask_pairs = ((is_single, sizes > 0), (~is_single, is_single))
        outgoing, incoming = np.hstack(
            [
                _find_improving_swaps(
                    *masks, source_bin, sizes, remaining_load, capacity, rng
                )
                for masks in mask_pairs
            ]
        )
        if not len(outgoing):
            return bins
        gain_order = np.argsort(
            (sizes[outgoing] - sizes[incoming])
            * (remaining_load[outgoing] - remaining_load[incoming]),
            kind="stable",
        )
        swapped_bins = set()
        for idx_a, idx_b, bin_a, bin_b in (
            np.stack((outgoing, incoming, source_bin[outgoing], source_bin[incoming]))
            .T[gain_order]
            .tolist()
        ):
            if bin_a not in swapped_bins and bin_b not in swapped_bins:
                swapped_bins.update((bin_a, bin_b))
                for moved, target_bin in (
                    (pieces[idx_a], bin_b),
                    (pieces[idx_b], bin_a),
                ):
                    bins[moved[moved != _NO_PIECE]] = target_bin


def _enumerate_swap_candidates(
    lengths: np.ndarray, bins: np.ndarray, is_underfull: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the source bin, piece indices and total length of each subset of 0, 1 or 2 pieces of an underfull bin."""
    movable = np.flatnonzero(is_underfull[bins])
    sort_keys = bins[movable] * (lengths.max() + 1) + lengths[movable]
    order = np.argsort(sort_keys, kind="stable")
    # A third piece of the same length in the same bin would only add duplicate candidates.
    movable = movable[order][
        positions_within_runs(np.diff(find_run_bounds(sort_keys[order]))) < 2
    ]
    bounds = find_run_bounds(bins[movable])
    n_following = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(movable)) - 1
    first = np.repeat(np.arange(len(movable)), n_following)
    pairs = np.column_stack(
        (movable[first], movable[first + 1 + positions_within_runs(n_following)])
    )
    singles = np.column_stack((movable, np.full(len(movable), _NO_PIECE)))
    pieces = np.concatenate((np.full((len(bounds) - 1, 2), _NO_PIECE), singles, pairs))
    source_bin = bins[np.concatenate((movable[bounds[:-1]], movable, pairs[:, 0]))]
    return (
        source_bin,
        pieces,
        np.where(pieces == _NO_PIECE, 0, lengths[pieces]).sum(axis=1),
    )


def _find_improving_swaps(
    outgoing_mask: np.ndarray,
    incoming_mask: np.ndarray,
    source_bin: np.ndarray,
    sizes: np.ndarray,
    remaining_load: np.ndarray,
    capacity: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Pair each outgoing candidate with the longest candidate from another bin that fits and improves the objective.

    ``remaining_load`` is the load of a candidate's bin without that candidate. Swapping in a longer candidate is an
    improvement if and only if its remaining load is less than the outgoing candidate's. Ties in length are broken
    randomly so that many swaps can be applied in one pass.
    """
    candidates = np.flatnonzero(incoming_mask)[
        np.lexsort(
            (
                source_bin[incoming_mask],
                remaining_load[incoming_mask],
                sizes[incoming_mask],
            )
        )
    ]
    sort_keys = sizes[candidates] * capacity + remaining_load[candidates]
    # Sparse table: min_load[k][t] is the minimum remaining load among candidates with a length in (t - 2 ** k, t].
    min_load = [np.concatenate(([-1], np.full(capacity, capacity)))]
    np.minimum.at(min_load[0], sizes[candidates], remaining_load[candidates])
    for k in range(capacity.bit_length()):
        min_load.append(
            np.minimum(
                min_load[k], min_load[k][np.maximum(np.arange(capacity + 1) - 2**k, 0)]
            )
        )

    outgoing = np.flatnonzero(outgoing_mask)
    max_size = capacity - remaining_load[outgoing_mask]
    swaps = []
    while len(outgoing):
        for k in reversed(range(len(min_load))):
            max_size -= (min_load[k][max_size] >= remaining_load[outgoing]) * 2**k
        outgoing, max_size = (
            outgoing[max_size > sizes[outgoing]],
            max_size[max_size > sizes[outgoing]],
        )
        start, end = np.searchsorted(
            sort_keys,
            (max_size * capacity, max_size * capacity + remaining_load[outgoing]),
        )
        incoming = candidates[rng.integers(start, end)]
        # A bin's candidates are contiguous, so if the range includes another bin, its first or last entry is from one.
        for fallback in (candidates[start], candidates[end - 1]):
            incoming = np.where(
                source_bin[incoming] == source_bin[outgoing], fallback, incoming
            )
        is_same_bin = source_bin[incoming] == source_bin[outgoing]
        swaps.append((outgoing[~is_same_bin], incoming[~is_same_bin]))
        outgoing = outgoing[is_same_bin]
        max_size = max_size[is_same_bin] - 1
    return np.hstack(swaps)


def _is_in_emptiest_bins(
    lengths: np.ndarray, bins: np.ndarray, capacity: int, max_pieces: int
) -> np.ndarray:
    """Return a mask of the pieces in the emptiest underfull bins, selecting whole bins up to ``max_pieces`` pieces."""
    loads = np.bincount(bins, lengths)
    order = np.argsort(loads, kind="stable")
    return np.isin(
        bins,
        order[
            (loads[order] < capacity)
            & (np.cumsum(np.bincount(bins)[order]) <= max_pieces)
        ],
    )


def _compute_bin_layout(
    lengths: np.ndarray, bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each piece, the index of the first piece in its bin and its own token offset within the bin."""
    order = np.argsort(bins, kind="stable")
    bounds = find_run_bounds(bins[order])
    bin_start = np.repeat(bounds[:-1], np.diff(bounds))
    prefix_sums = np.cumsum(lengths[order]) - lengths[order]
    first_piece = np.empty_like(order)
    offset = np.empty_like(order)
    first_piece[order], offset[order] = (
        order[bin_start],
        prefix_sums - prefix_sums[bin_start],
    )
    return first_piece, offset
