"""Substring deduplication using fixed-block anchors.

A *window* is a sequence of ``window`` consecutive words in one document. It is a *repeat* if the same words occur
earlier: in a document with a smaller id, or at a smaller offset in the same one. All words in a repeat are removed.

1. **Index.** Split each document into non-overlapping blocks of half a window, so every window contains a full block.
2. **Probe.** Look up every block-length n-gram, at any offset, in the block index. A repeat and its first occurrence
   therefore always produce a *hit*. Only 32 bits of each hash are shuffled, since false positives are harmless.
3. **Extend.** Expand each hit to its surrounding windows and group them by more than 96 bits of their hash. A passage
   in a million documents costs a million rows and no pairwise comparisons. Adjacent repeats merge into maximal spans.

Both shuffles move packed arrays in hash buckets of bounded size. Duplicates within a chunk of texts are resolved
locally and their hash is emitted once, so a very common passage does not skew its bucket.

A chunk that wrote to a million buckets would need a row for every word. Instead it writes to at most ``FAN_OUT``
intermediate buckets, one per bucket range, and each of those redistributes its contents to narrower ranges.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    octet_length,
    sort_array,
    struct,
    zip_with,
)

from pagesheaf.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    splitmix64_finalize,
    find_run_bounds,
    hash_ngrams,
    iter_text_chunks,
)
from pagesheaf.llm.documents import (
    join_metadata,
    deduplicate_by_doc_id,
    unique_column_name,
)
from pagesheaf.operators.skew import repartition_if_small
from pagesheaf.scratch import checkpoint, ship_library, shuffle_partitions, staged

WINDOW_WORDS = 20
TEXT_BYTES_PER_BUCKET = 12 * 2**20
FAN_OUT = 4096

_BUCKETS_PER_TASK = 2
# Roles of packed positions: index entries, index lookups, and positions already resolved within their chunk.
_INDEXED, _PROBE, _SETTLED = range(3)
_FIELDS = {"key": np.uint32, "check": np.uint64, "doc_id": np.int64, "start": np.int32}
_COLUMNS = {**_FIELDS, "target": np.int32}
_PACKED_SCHEMA = "bucket int, role int, " + ", ".join(
    f"{name} binary" for name in _COLUMNS
)


class _ShuffleStage(NamedTuple):
    """A shuffle that routes each position to the range of ``width`` buckets, out of ``n_buckets``, containing its target."""

    n_buckets: int
    width: int


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    bucket_bytes: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for documents with repeats. Spans are maximal ``start:end`` ranges of repeated words.

    See :mod:`pagesheaf.llm.documents` for edge-case handling. A text shorter than a window has no repeats.
    """
    return _compute_repeated_spans(
        deduplicate_by_doc_id(docs, "text"), window, bucket_bytes
    )


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    drop_emptied: bool = False,
    bucket_bytes: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove repeated spans from ``text`` and add ``n_words`` (the original word count) and ``n_removed``.

    Each word is removed with its trailing whitespace; the rest of the text is unchanged, and nulls stay null.
    Other columns are preserved, unless they share a name with one of the two new ones. ``drop_emptied`` drops
    documents that had words and lost all of them.
    """
    docs = deduplicate_by_doc_id(docs)
    spans_col = unique_column_name(docs, "spans")
    result_col = unique_column_name(docs, "cut")
    doc_spans = _compute_repeated_spans(
        docs.select("doc_id", "text"), window, bucket_bytes
    ).toDF("doc_id", spans_col)
    # Marked nondeterministic only so that a filter on the result does not make Spark evaluate the UDF twice.
    remove_spans_udf = arrow_udf(
        _remove_spans, "text string, n_words bigint, n_removed bigint"
    ).asNondeterministic()
    rows = join_metadata(repartition_if_small(docs), doc_spans, "left").withColumn(
        result_col, remove_spans_udf("text", spans_col)
    )
    rows = rows.withColumns(
        {name: col(result_col)[name] for name in ("text", "n_words", "n_removed")}
    ).drop(spans_col, result_col)
    return rows.filter("n_removed = 0 OR n_removed < n_words") if drop_emptied else rows


def _compute_repeated_spans(
    docs: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window has at least one word")
    spark = docs.sparkSession
    ship_library(spark)
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    stages = _plan_shuffle_stages(
        max(shuffle_partitions(spark), math.ceil(text_bytes / bucket_bytes))
    )
    docs = repartition_if_small(docs)
    block = (window + 1) // 2

    with staged(
        _find_positions(
            docs, partial(_emit_anchors, block=block), stages, _probe_bucket
        )
    ) as hits:
        emit_candidates = partial(_emit_candidate_windows, window=window, block=block)
        repeats = _find_positions(
            docs.join(hits, "doc_id"), emit_candidates, stages, _find_repeat_occurrences
        )
        with staged(
            repeats.select(
                "doc_id", _merge_windows(col("starts"), window).alias("spans")
            )
        ) as spans:
            return checkpoint(spans)


def _plan_shuffle_stages(n_buckets: int) -> list[_ShuffleStage]:
    """Plan the fewest shuffle stages needed to reach ``n_buckets``, all with the same fan-out."""
    n_stages = next(n_stages for n_stages in count(1) if FAN_OUT**n_stages >= n_buckets)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**n_stages >= n_buckets)
    return [
        _ShuffleStage(n_buckets, fan_out**n_remaining)
        for n_remaining in reversed(range(n_stages))
    ]


def _find_positions(
    docs: DataFrame, emit: Callable, stages: list[_ShuffleStage], search: Callable
) -> DataFrame:
    """Bucket the positions from ``emit``, run ``search`` on each bucket, and collect sorted ``starts`` per document."""
    n_tasks = max(
        shuffle_partitions(docs.sparkSession), stages[0].n_buckets // _BUCKETS_PER_TASK
    )

    def apply_per_bucket(
        rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            rows.repartitionById(n_tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(lambda table: func(table), schema)
        )

    # The positions a chunk resolves locally depend on row order, so sort to keep task retries deterministic.
    packed = docs.sortWithinPartitions("doc_id").mapInArrow(
        partial(emit, hop=stages[0]), _PACKED_SCHEMA
    )
    for stage in stages[1:]:
        packed = apply_per_bucket(
            packed, partial(_rebucket_positions, width=stage.width), _PACKED_SCHEMA
        )
    positions = apply_per_bucket(packed, search, "doc_id bigint, start int")
    return positions.groupBy("doc_id").agg(
        sort_array(collect_list("start")).alias("starts")
    )


def _merge_windows(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows at the sorted ``starts`` into maximal word ranges."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            starts,
            lambda pos, i: coalesce(
                F.abs(get(starts, i + step) - pos) > window, lit(True)
            ),
        )

    def make_span(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + window).alias("end"))

    return zip_with(find_boundaries(-1), find_boundaries(1), make_span)


def _emit_anchors(
    batches: Iterator[pa.RecordBatch], block: int, hop: _ShuffleStage
) -> Iterator[pa.RecordBatch]:
    """Emit each n-gram of ``block`` words as an index entry if it is block-aligned, otherwise as a probe."""
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        text_idx, start = words.windows(block)
        hashes = hash_ngrams(words.hashes, words.first[text_idx] + start, block)
        is_aligned = start % block == 0
        pack = partial(
            _packed,
            hop,
            hashes,
            doc_id=chunk["doc_id"].to_numpy()[text_idx],
            start=start,
        )

        order = np.argsort(hashes)
        bounds = find_run_bounds(hashes[order])
        distinct_idx = order[bounds[:-1]]
        counts = np.diff(bounds)
        is_indexed = np.logical_or.reduceat(is_aligned[order], bounds[:-1])
        yield pack(_INDEXED, distinct_idx[is_indexed])
        yield pack(_PROBE, distinct_idx[~is_indexed])

        # In a run of consecutive hits, the endpoints and block-aligned hits extend to the same windows as the full run.
        hits = np.sort(order[np.repeat(counts > 1, counts)])
        positions = words.first[text_idx[hits]] + start[hits] + text_idx[hits]
        is_interior = (np.diff(positions, prepend=-2) == 1) & (
            np.diff(positions, append=-2) == 1
        )
        yield pack(_SETTLED, hits[~is_interior | is_aligned[hits]])


def _probe_bucket(bucket: pa.Table) -> pa.Table:
    """Find the probes that match a block, and the blocks that match a probe or another block."""
    block_keys = _unpack_column(bucket, _INDEXED, "key")
    probe_keys = _unpack_column(bucket, _PROBE, "key")
    unique_keys, inverse, counts = np.unique(
        block_keys, return_inverse=True, return_counts=True
    )
    match_idx = (
        pc.index_in(pa.array(probe_keys), pa.array(unique_keys))
        .fill_null(-1)
        .to_numpy()
    )
    is_hit = counts > 1
    is_hit[match_idx[match_idx >= 0]] = True
    return _select_positions(
        bucket, {_INDEXED: is_hit[inverse], _PROBE: match_idx >= 0}
    )


def _emit_candidate_windows(
    batches: Iterator[pa.RecordBatch], window: int, block: int, hop: _ShuffleStage
) -> Iterator[pa.RecordBatch]:
    """Emit the windows whose first full block could start at a hit."""
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        hits = (
            np.repeat(words.first[:-1], chunk["starts"].value_lengths())
            + chunk["starts"].flatten().to_numpy()
        )
        hits_before = np.cumsum(np.bincount(hits + 1, minlength=len(words.starts) + 1))
        text_idx, start = words.windows(window)
        word_idx = words.first[text_idx] + start
        near_hit = hits_before[word_idx + block] > hits_before[word_idx]
        word_idx, doc_id, start = (
            word_idx[near_hit],
            chunk["doc_id"].to_numpy()[text_idx[near_hit]],
            start[near_hit],
        )

        hashes, check = (
            hash_ngrams(word_hashes, word_idx, window)
            for word_hashes in (words.hashes, splitmix64_finalize(words.hashes))
        )
        is_repeat = _has_earlier_occurrence(hashes, check, doc_id, start)
        pack = partial(_packed, hop, hashes, doc_id=doc_id, start=start)
        yield pack(_INDEXED, np.flatnonzero(~is_repeat), check=check)
        yield pack(_SETTLED, np.flatnonzero(is_repeat))


def _find_repeat_occurrences(bucket: pa.Table) -> pa.Table:
    is_repeat = _has_earlier_occurrence(
        *(_unpack_column(bucket, _INDEXED, name) for name in _FIELDS)
    )
    return _select_positions(bucket, {_INDEXED: is_repeat})


def _has_earlier_occurrence(
    key: np.ndarray, check: np.ndarray, doc_id: np.ndarray, start: np.ndarray
) -> np.ndarray:
    order = np.lexsort((start, doc_id, key, check))
    earlier, later = order[:-1], order[1:]
    has_earlier = np.zeros(len(order), bool)
    has_earlier[later] = (check[earlier] == check[later]) & (key[earlier] == key[later])
    return has_earlier


def _packed(
    hop: _ShuffleStage,
    hashes: np.ndarray,
    role: int,
    chosen: np.ndarray,
    **fields: np.ndarray,
) -> pa.RecordBatch:
    """Pack the ``chosen`` positions into one row per bucket. A hash's high 32 bits select the bucket; the low 32 are the key."""
    if role == _SETTLED:
        hashes = splitmix64_finalize(fields["doc_id"].view(np.uint64))
    else:
        fields["key"] = hashes
    # Restore document order so that equal ids are contiguous and compress well.
    chosen = np.sort(chosen)
    targets = (hashes[chosen] >> np.uint64(32)).astype(np.int64) % hop.n_buckets
    salt = int(splitmix64_finalize(fields["doc_id"][:1].view(np.uint64)).sum())
    return _rows(role, targets, hop.width, salt, fields, chosen)


def _rebucket_positions(stop: pa.Table, width: int) -> pa.Table:
    """Repack the positions in the intermediate bucket ``stop`` for ranges of ``width`` buckets."""
    batches = []
    for role in pc.unique(stop["role"]).to_pylist():
        fields = {
            name: values
            for name in _FIELDS
            if len(values := _unpack_column(stop, role, name))
        }
        targets = _unpack_column(stop, role, "target").astype(np.int64)
        batches.append(
            _rows(
                role,
                targets,
                width,
                stop["bucket"][0].as_py(),
                fields,
                np.arange(len(targets)),
            )
        )
    return pa.Table.from_batches(batches)


def _rows(
    role: int,
    targets: np.ndarray,
    width: int,
    salt: int,
    fields: dict,
    chosen: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per range of ``width`` targets. ``salt`` selects the bucket within each range to balance the load."""
    ranges, order = np.divmod(
        np.sort(targets // width << 32 | np.arange(len(targets))), 2**32
    )
    bounds, chosen = find_run_bounds(ranges), chosen[order]
    values = {name: field[chosen] for name, field in fields.items()} | (
        {"target": targets[order]} if width > 1 else {}
    )
    buckets = (ranges[bounds[:-1]] * width + salt % width).astype(np.int32)
    columns = {"bucket": buckets, "role": np.full(len(buckets), role, np.int32)}
    nulls = pa.nulls(len(buckets), pa.binary())
    for name, dtype in _COLUMNS.items():
        columns[name] = (
            to_binary_array(values[name].astype(dtype), bounds)
            if name in values
            else nulls
        )
    return pa.record_batch(columns)


def _unpack_column(bucket: pa.Table, role: int, name: str) -> np.ndarray:
    buffers = bucket[name].filter(pc.equal(bucket["role"], role)).drop_null()
    return np.frombuffer(b"".join(buffers.to_pylist()), _COLUMNS[name])


def _select_positions(bucket: pa.Table, chosen: dict[int, np.ndarray]) -> pa.Table:
    """Return ``(doc_id, start)`` for the positions selected by each role's mask in ``chosen``, plus all ``_SETTLED`` ones."""
    chosen = {**chosen, _SETTLED: slice(None)}
    return pa.table(
        {
            name: np.concatenate(
                [
                    _unpack_column(bucket, role, name)[mask]
                    for role, mask in chosen.items()
                ]
            )
            for name in ("doc_id", "start")
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts, n_words, n_removed = [], [], []
    for chunk in iter_text_chunks([pa.record_batch({"text": texts, "spans": spans})]):
        words = TokenizedTexts(chunk["text"])
        n_words += words.counts.tolist()
        for text_idx, text_spans in enumerate(chunk["spans"].to_pylist()):
            begin, end = (
                words.text_offsets[text_idx],
                words.text_offsets[text_idx + 1] - 1,
            )
            bounds = [
                word_idx
                for span in text_spans or ()
                for word_idx in (span["start"], span["end"])
            ]
            starts = words.starts[words.first[text_idx] : words.first[text_idx + 1]]
            offsets = [
                begin,
                *(
                    starts[word_idx] if word_idx < len(starts) else end
                    for word_idx in bounds
                ),
                end,
            ]
            cleaned_texts.append(
                b"".join(words.data[a:b] for a, b in zip(offsets[0::2], offsets[1::2]))
            )
            n_removed.append(sum(bounds[1::2]) - sum(bounds[0::2]))
    cleaned_texts = pc.if_else(
        texts.is_valid(), pa.array(cleaned_texts, pa.binary()).view(pa.string()), None
    )
    counts = [pa.array(values, pa.int64()) for values in (n_words, n_removed)]
    return pa.StructArray.from_arrays(
        [cleaned_texts, *counts], ["text", "n_words", "n_removed"]
    )
