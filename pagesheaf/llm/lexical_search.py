"""Exact BM25 search over a Parquet inverted index, using MaxScore pruning with term-pair upper bounds.

The index is partitioned by document into *segments* of bounded size, each built by the task that scans it. This avoids
shuffling text and keeps each posting list short, even for a term that occurs in every document. An index folder holds:

* ``postings``: one row per segment and term. The row for the empty term stores the segment's documents and lengths.
* ``pairs``: one row per segment and selected term pair, with the joint maximum impacts of their intersection.

Queries are processed in blocks of bounded size. Each block is joined to the posting lists it needs and grouped by
segment. :mod:`pagesheaf.llm.max_score` ranks each segment's documents, and the per-segment top hits are then merged.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    ln,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from pagesheaf.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    bytes_and_offsets,
    find_run_bounds,
    iter_text_chunks,
)
from pagesheaf.llm.documents import deduplicate_by_doc_id, text_or_empty
from pagesheaf.llm.max_score import (
    Postings,
    find_top_documents,
    build_clauses,
    compute_joint_maxima,
)
from pagesheaf.operators.ordering import top_per_group
from pagesheaf.operators.skew import join_small_lookup, repartition_if_small
from pagesheaf.scratch import checkpoint, checkpoint_and_count, ship_library

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEGMENT_BYTES = 32 * 2**20
BLOCK_TERMS = 100_000

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_ALL_DOCUMENTS_TERM = ""
_SEGMENT_DOCUMENTS = 2**16
_CHUNK_BYTES = 2**21
_PILOT_SAMPLE_MODULUS = 16
_POSTINGS_SCHEMA = "segment bigint, term string, df bigint, n_uses bigint, docs binary, counts binary, doc_ids binary"
_PAIRS_SCHEMA = "segment bigint, term string, partner string, maxima binary"
_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"

# Fixed-point BM25: k1 in tenths, b in percent, term weights in thousandths and impacts in millionths.
_K1 = 12
_B = 25
_WEIGHT_UNIT = 1000
_IMPACT_UNIT = 10**6


@dataclass(frozen=True)
class CorpusSize:
    """Corpus statistics for BM25: the number of documents with at least one term, and total term occurrences."""

    n_documents: int
    n_terms: int

    def weight(self, doc_freq: Column) -> Column:
        return floor(
            _WEIGHT_UNIT * ln(lit(2 * self.n_documents + 2) / (2 * doc_freq + 1))
        )

    def impacts(
        self, term_freqs: np.ndarray, doc_indexes: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Compute the BM25 impact of each posting. ``doc_indexes`` are indexes into ``doc_lengths``."""
        norms = np.array(
            [
                100 - _B + _B * n * self.n_documents // self.n_terms
                for n in doc_lengths.tolist()
            ],
            np.int64,
        )
        return (
            1000
            * _IMPACT_UNIT
            * term_freqs
            // (1000 * term_freqs + _K1 * norms[doc_indexes])
        )


class SearchIndex:
    """A BM25 search index stored in ``folder``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Documents and queries (keyed
    by ``item_id``) follow the input rules in :mod:`pagesheaf.llm.documents`. Documents without terms are excluded from
    statistics and results. A query returns no results if none of its terms is indexed or the index is empty.
    """

    def __init__(
        self, spark: SparkSession, folder: str, block_terms: int = BLOCK_TERMS
    ):
        ship_library(spark)
        self._spark = spark
        self._folder = folder
        self._block_terms = block_terms
        self.postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(
            f"{folder}/postings"
        )

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        query_log: DataFrame,
        segment_bytes: int = SEGMENT_BYTES,
        block_terms: int = BLOCK_TERMS,
    ) -> "SearchIndex":
        """Index all terms of ``docs`` in a new folder and precompute joint maxima for term pairs in ``query_log``.

        ``query_log`` has ``item_id`` and ``text`` columns. It only affects pruning, never the search results.
        """
        ship_library(docs.sparkSession)
        build_segments = partial(_build_segments, segment_bytes=segment_bytes)
        repartition_if_small(deduplicate_by_doc_id(docs, "text")).mapInArrow(
            build_segments, _POSTINGS_SCHEMA
        ).write.parquet(f"{folder}/postings")
        index = cls(docs.sparkSession, folder, block_terms)
        index._pair_lists(query_log).write.parquet(f"{folder}/pairs")
        return index

    @cached_property
    def pairs(self) -> DataFrame:
        return self._spark.read.schema(_PAIRS_SCHEMA).parquet(f"{self._folder}/pairs")

    @cached_property
    def size(self) -> CorpusSize:
        totals = (
            self.postings.filter(col("term") == _ALL_DOCUMENTS_TERM)
            .agg(F.sum("df"), F.sum("n_uses"))
            .first()
        )
        return CorpusSize(*(total or 0 for total in totals))

    def search(self, queries: DataFrame, depth: int = 20) -> DataFrame:
        """Return ``(item_id, rank, doc_id, score)`` for each query's top ``depth`` documents with a positive score.

        ``queries`` has ``item_id`` and ``text`` columns. Repeated query terms count once per occurrence, and ties are
        broken by ascending ``doc_id``. A sample of segments is searched first to set the initial score threshold for
        the remaining segments.
        """
        if depth < 1:
            raise ValueError("A search must ask for at least one document")
        terms = self._in_blocks(self._weighted_terms(queries), "item_id")
        index_rows = self.postings.unionByName(self.pairs, allowMissingColumns=True)
        is_pilot = pmod(xxhash64("segment"), lit(_PILOT_SAMPLE_MODULUS)) == 0
        pilot_hits = checkpoint(
            _select_top_hits(
                self._hits(
                    index_rows.filter(is_pilot),
                    terms.withColumn("floor", lit(1)),
                    depth,
                ),
                depth,
            )
        )
        thresholds = pilot_hits.filter(col("rank") == depth).select(
            "item_id", col("score").alias("floor")
        )
        remaining_hits = self._hits(
            index_rows.filter(~is_pilot),
            terms.join(thresholds, "item_id", "left").fillna(1, "floor"),
            depth,
        )
        return checkpoint(
            _select_top_hits(
                pilot_hits.drop("rank").union(remaining_hits), depth
            ).select("item_id", "rank", "doc_id", "score")
        )

    def _weighted_terms(self, queries: DataFrame) -> DataFrame:
        """Return ``(item_id, term, factor)`` for indexed terms with positive IDF.

        ``factor`` is the IDF weight times the term's frequency in the query.
        """
        unique_queries = deduplicate_by_doc_id(
            queries.select(col("item_id").alias("doc_id"), "text")
        )
        lowercase_text = translate(
            text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
        )
        tokens = unique_queries.select(
            "doc_id", explode(regexp_extract_all(lowercase_text, lit(TERM), 0))
        ).toDF("item_id", "term")
        term_counts = checkpoint(tokens.groupBy("item_id", "term").count())
        matched_postings = join_small_lookup(
            self.postings, term_counts.select("term").distinct(), "term", "segment"
        )
        weights = (
            matched_postings.groupBy("term")
            .agg(self.size.weight(F.sum("df")).alias("weight"))
            .filter("weight > 0")
        )
        return join_small_lookup(term_counts, weights, "term", "item_id").selectExpr(
            "item_id", "term", "weight * count AS factor"
        )

    def _in_blocks(self, rows: DataFrame, *key_columns: str) -> DataFrame:
        rows, n_rows = checkpoint_and_count(rows)
        return rows.withColumn(
            "block",
            pmod(
                xxhash64(*key_columns),
                lit(max(math.ceil(n_rows / self._block_terms), 1)),
            ),
        )

    def _pair_lists(self, query_log: DataFrame) -> DataFrame:
        """Build ``pairs`` from query terms that are adjacent in factor order, since MaxScore skips them together."""
        next_term = lead("term").over(
            Window.partitionBy("item_id").orderBy("factor", "term")
        )
        adjacent_terms = (
            self._weighted_terms(query_log)
            .withColumn("next", next_term)
            .filter("next IS NOT NULL")
        )
        pairs = (
            adjacent_terms.select(least("term", "next"), greatest("term", "next"))
            .toDF("one", "other")
            .distinct()
        )
        required_term = explode(array("one", "other", lit(_ALL_DOCUMENTS_TERM))).alias(
            "term"
        )
        partners = collect_list(when(col("term") == col("one"), col("other"))).alias(
            "partners"
        )
        term_lookup = (
            self._in_blocks(pairs, "one", "other")
            .select("*", required_term)
            .groupBy("block", "term")
            .agg(partners)
        )
        intersect = partial(_intersect_postings, size=self.size)
        segments = join_small_lookup(
            self.postings, term_lookup, "term", "segment"
        ).groupBy("block", "segment")
        return segments.applyInArrow(lambda lists: intersect(lists), _PAIRS_SCHEMA)

    def _hits(self, lists: DataFrame, terms: DataFrame, depth: int) -> DataFrame:
        """Return the top hits per segment and query, joining each index row to a block's queries that use its term."""
        term_queries = collect_list(struct("item_id", "floor", "factor")).alias(
            "askers"
        )
        sentinel_terms = terms.select(
            "block", lit(_ALL_DOCUMENTS_TERM).alias("term")
        ).distinct()
        term_lookup = (
            terms.groupBy("block", "term")
            .agg(term_queries)
            .unionByName(sentinel_terms, allowMissingColumns=True)
        )
        rank_segment = partial(_rank_segment, size=self.size, depth=depth)
        segments = join_small_lookup(lists, term_lookup, "term", "segment").groupBy(
            "block", "segment"
        )
        return segments.applyInArrow(lambda rows: rank_segment(rows), _HITS_SCHEMA)


def _select_top_hits(hits: DataFrame, depth: int) -> DataFrame:
    return top_per_group(hits, "item_id", [desc("score"), "doc_id"], depth, "rank")


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``postings`` rows. Terms are counted per chunk, so only a segment's counts are buffered, not its text."""
    step = _SEGMENT_DOCUMENTS
    slices = (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    )
    term_counts, n_bytes, n_documents = [], 0, 0
    for chunk in iter_text_chunks(slices, min(_CHUNK_BYTES, segment_bytes)):
        if n_bytes >= segment_bytes or n_documents + len(chunk) > _SEGMENT_DOCUMENTS:
            yield from _build_inverted_index(term_counts)
            term_counts, n_bytes, n_documents = [], 0, 0
        term_counts.append(_count_terms(chunk))
        n_bytes = n_bytes + chunk["text"].nbytes
        n_documents = n_documents + len(chunk)
    yield from _build_inverted_index(term_counts)


def _count_terms(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Return term frequencies as ``(doc_id, term, count)``, grouped by document."""
    words = TokenizedTexts(chunk["text"], _SEPARATORS, fold_case=True)
    token_bytes = np.frombuffer(words.data.translate(None, _SEPARATORS), np.uint8)
    tokens = to_binary_array(
        token_bytes, np.concatenate(([0], np.cumsum(words.ends - words.starts)))
    ).dictionary_encode()
    keys = np.sort(
        (np.repeat(np.arange(len(chunk)), words.counts) << 32)
        + tokens.indices.to_numpy()
    )
    bounds = find_run_bounds(keys)
    distinct_keys = keys[bounds[:-1]]
    terms = pa.DictionaryArray.from_arrays(
        distinct_keys.astype(np.int32), tokens.dictionary
    )
    counts = np.diff(bounds).astype(np.uint32)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(distinct_keys >> 32),
            "term": terms,
            "count": counts,
        }
    )


def _build_inverted_index(
    term_counts: list[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the posting lists of one segment, using its first ``doc_id`` as the segment ID."""
    if not any(map(len, term_counts)):
        return
    doc_ids, terms, counts = (
        column.combine_chunks() for column in pa.Table.from_batches(term_counts).columns
    )
    doc_ids, counts, term_ids = (
        doc_ids.to_numpy(),
        counts.to_numpy(),
        terms.indices.to_numpy(),
    )
    doc_bounds = find_run_bounds(doc_ids)
    doc_indexes = np.arange(len(doc_bounds) - 1).astype(np.uint16)

    def encode_postings(
        vocabulary: pa.Array,
        bounds: np.ndarray,
        docs: np.ndarray,
        term_freqs: np.ndarray,
        encoded_ids: pa.Array,
    ) -> pa.RecordBatch:
        segment_ids = np.full(len(vocabulary), doc_ids[0])
        totals = np.add.reduceat(term_freqs, bounds[:-1], dtype=np.int64)
        columns = [
            segment_ids,
            vocabulary,
            np.diff(bounds),
            totals,
            to_binary_array(docs, bounds),
            to_binary_array(term_freqs, bounds),
            encoded_ids,
        ]
        return pa.record_batch(
            columns, names=[column.split()[0] for column in _POSTINGS_SCHEMA.split(",")]
        )

    doc_lengths = np.add.reduceat(counts, doc_bounds[:-1], dtype=np.uint32)
    encoded_ids = doc_ids[doc_bounds[:-1]].tobytes()
    yield encode_postings(
        pa.array([_ALL_DOCUMENTS_TERM]),
        np.array([0, len(doc_indexes)]),
        doc_indexes,
        doc_lengths,
        pa.array([encoded_ids]),
    )
    order = np.sort(
        (term_ids.astype(np.int64) << 32) + np.arange(len(term_ids))
    ).astype(np.uint32)
    vocabulary = terms.dictionary.view(pa.string())
    docs = np.repeat(doc_indexes, np.diff(doc_bounds))
    yield encode_postings(
        vocabulary,
        find_run_bounds(term_ids[order]),
        docs[order],
        counts[order],
        pa.nulls(len(vocabulary), pa.binary()),
    )


def _decode_postings(
    lists: pa.Table, size: CorpusSize
) -> tuple[np.ndarray, list[Postings]]:
    """Return a segment's document IDs and the decoded posting list, with impacts, for each input row."""
    docs, offsets = bytes_and_offsets(lists["docs"].combine_chunks())
    docs, bounds = np.frombuffer(docs, np.uint16), offsets // 2
    counts = np.frombuffer(
        bytes_and_offsets(lists["counts"].combine_chunks())[0], np.uint32
    ).astype(np.int64)
    sentinel_row = pc.index(lists["term"], _ALL_DOCUMENTS_TERM).as_py()
    impacts = size.impacts(
        counts, docs, counts[bounds[sentinel_row] : bounds[sentinel_row + 1]]
    )
    spans = zip(
        pairwise(bounds.tolist()), np.maximum.reduceat(impacts, bounds[:-1]).tolist()
    )
    postings = [
        Postings(docs[start:end], impacts[start:end], max_impact)
        for (start, end), max_impact in spans
    ]
    return np.frombuffer(lists["doc_ids"][sentinel_row].as_py(), np.int64), postings


def _intersect_postings(lists: pa.Table, size: CorpusSize) -> pa.Table:
    """Return a ``pairs`` row for each term and each of its ``partners`` that occurs in the same segment."""
    _, postings = _decode_postings(lists, size)
    terms = lists["term"].combine_chunks()
    partners = lists["partners"].combine_chunks()
    pair_indexes = pa.table(
        {
            "one": pc.list_parent_indices(partners),
            "other": pc.index_in(partners.flatten(), terms),
        }
    )
    left, right = pair_indexes.drop_null().columns
    maxima = [
        compute_joint_maxima(postings[a], postings[b]).tobytes()
        for a, b in zip(left.to_pylist(), right.to_pylist())
    ]
    key_columns = {
        "segment": lists["segment"].take(left),
        "term": terms.take(left),
        "partner": terms.take(right),
    }
    return pa.table({**key_columns, "maxima": pa.array(maxima, pa.binary())})


def _rank_segment(rows: pa.Table, size: CorpusSize, depth: int) -> pa.Table:
    """Return one segment's top documents for each query in a block."""
    posting_rows = rows.filter(rows["partner"].is_null())
    pair_rows = rows.filter(rows["partner"].is_valid())
    doc_ids, postings = _decode_postings(posting_rows, size)
    pair_indexes = (
        pc.index_in(
            pair_rows[column], posting_rows["term"].combine_chunks()
        ).to_pylist()
        for column in ("term", "partner")
    )
    pair_maxima = defaultdict(dict)
    for left, right, maxima in zip(*pair_indexes, pair_rows["maxima"].to_pylist()):
        pair_maxima[left][right] = (
            np.frombuffer(maxima, np.int64).reshape(-1, 2).tolist()
        )

    term_queries = posting_rows["askers"].combine_chunks()
    query_entries = zip(
        *(
            column.to_pylist()
            for column in (
                *term_queries.flatten().flatten(),
                pc.list_parent_indices(term_queries),
            )
        )
    )
    hits = [np.empty((3, 0), np.int64)]
    for (item_id, threshold), entries in groupby(
        sorted(query_entries), lambda entry: entry[:2]
    ):
        terms = {row: (postings[row], factor) for _, _, factor, row in entries}
        query_pairs = (
            (left, right, pair_maxima[left][right])
            for left in terms
            for right in pair_maxima[left].keys() & terms.keys()
        )
        ranking = find_top_documents(
            build_clauses(terms, query_pairs), doc_ids, depth, threshold
        )
        hits.append(
            np.stack(
                (np.full(len(ranking.scores), item_id), ranking.doc_ids, ranking.scores)
            )
        )
    return pa.table(
        list(np.concatenate(hits, axis=1)), names=["item_id", "doc_id", "score"]
    )
