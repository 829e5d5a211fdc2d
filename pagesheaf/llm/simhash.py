"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints.

Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002). Texts are read once and never
shuffled. Fingerprints are deduplicated before :mod:`pagesheaf.llm.hamming_balls` links them, so a group of exact
duplicates costs no more to search than a single document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from xxhash import xxh64_intdigest

from pagesheaf.llm.arrays import (
    TokenizedTexts,
    positions_within_runs,
    find_run_bounds,
    iter_text_chunks,
)
from pagesheaf.llm.components import find_connected_components
from pagesheaf.llm.documents import join_metadata, deduplicate_by_doc_id
from pagesheaf.llm.hamming_balls import (
    FINGERPRINT_BITS,
    MAX_VARIANTS_PER_CELL,
    find_hamming_edges,
)
from pagesheaf.operators.skew import join_small_lookup, repartition_if_small
from pagesheaf.scratch import checkpoint, ship_library, staged

_CHUNK_BYTES = 2**20
# Bits are counted four at a time in the 16-bit lanes of a uint64. The cap on shingles per step prevents lane overflow.
_LANE_BITS = 16
_LANE_ONES = np.uint64(0x0001_0001_0001_0001)
_SHINGLES_PER_STEP = 2**15


@dataclass(frozen=True)
class SimHash:
    """Links two documents if their 64-bit fingerprints differ in at most ``radius`` bits.

    A fingerprint bit is set if it is set in more than half of the text's shingle hashes, counting duplicates. A shingle
    is ``shingle_words`` words joined by spaces, ASCII-lowercased and hashed with XXH64 using ``seed``. A shorter text
    forms a single shingle. A null text, or one without words, has fingerprint zero and is linked like any other.
    See :mod:`pagesheaf.llm.documents` for how empty tables and other edge cases are handled.
    """

    radius: int = 4
    shingle_words: int = 4
    seed: int = 42
    cell_variants: int = MAX_VARIANTS_PER_CELL

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, fingerprint)``, with each fingerprint as a signed 64-bit integer."""
        return self._fingerprints(deduplicate_by_doc_id(docs, "text"))

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, fingerprint, component_id, kept)``. Each group's smallest id is kept and identifies it."""
        return self._grouped(self.fingerprints(docs))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each group, preserving all columns."""
        docs = deduplicate_by_doc_id(docs)
        duplicate_ids = (
            self._grouped(self._fingerprints(docs)).filter("NOT kept").select("doc_id")
        )
        return join_metadata(docs, duplicate_ids, "left_anti")

    def group_fingerprints(self, fingerprints: DataFrame) -> DataFrame:
        """Like :meth:`groups`, but for precomputed :meth:`fingerprints`, e.g. of a corpus plus an incremental batch.

        Rows with a null id are dropped. Each id uses its minimum fingerprint, or zero if all of them are null.
        """
        rows = fingerprints.select(
            col("doc_id").cast("bigint"), col("fingerprint").cast("bigint")
        )
        min_fingerprint = coalesce(F.min("fingerprint"), lit(0)).alias("fingerprint")
        return self._grouped(
            rows.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(min_fingerprint)
        )

    def _grouped(self, fingerprints: DataFrame) -> DataFrame:
        with staged(fingerprints) as rows:
            distinct = rows.groupBy("fingerprint").agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("n_copies")
            )
            with staged(distinct) as points:
                roots = find_connected_components(
                    find_hamming_edges(points, self.radius, self.cell_variants)
                )
                root_lookup = points.join(roots, "doc_id", "left").filter(
                    "n_copies > 1 OR root != doc_id"
                )
                root_lookup = root_lookup.select(
                    "fingerprint", coalesce("root", "doc_id").alias("root")
                )
                rows_with_root = join_small_lookup(
                    rows, root_lookup, "fingerprint", "doc_id", "left"
                )
            component_id = coalesce("root", "doc_id").alias("component_id")
            groups = checkpoint(
                rows_with_root.select("doc_id", "fingerprint", component_id)
            )
        return groups.withColumn("kept", col("doc_id") == col("component_id"))

    def _fingerprints(self, docs: DataFrame) -> DataFrame:
        def fingerprint_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "fingerprint": self._majority_bits(chunk["text"]),
                    }
                )

        ship_library(docs.sparkSession)
        return repartition_if_small(docs.select("doc_id", "text")).mapInArrow(
            fingerprint_batches, "doc_id bigint, fingerprint bigint"
        )

    def _majority_bits(self, texts: pa.Array) -> np.ndarray:
        # Collapse whitespace to single spaces so that every shingle is a contiguous slice of its text.
        normalized = [
            b" ".join(text.split())
            for text in texts.fill_null("").cast(pa.binary()).to_pylist()
        ]
        words = TokenizedTexts(pa.array(normalized, pa.binary()), fold_case=True)
        widths = np.minimum(words.counts, self.shingle_words)
        n_shingles = np.where(words.counts > 0, words.counts - widths + 1, 0)
        text_indices = np.repeat(np.arange(len(texts)), n_shingles)
        first_words = words.first[text_indices] + positions_within_runs(n_shingles)
        bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
        for i in range(0, len(text_indices), _SHINGLES_PER_STEP):
            text_idx = text_indices[i : i + _SHINGLES_PER_STEP]
            word_idx = first_words[i : i + _SHINGLES_PER_STEP]
            spans = zip(
                words.starts[word_idx].tolist(),
                words.ends[word_idx + widths[text_idx] - 1].tolist(),
            )
            shingles = [words.data[start:end] for start, end in spans]
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)),
                np.uint64,
                len(text_idx),
            )
            run_starts = find_run_bounds(text_idx)[:-1]
            bit_counts[text_idx[run_starts]] += _count_set_bits(hashes, run_starts)
        return (
            np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
            .view("<i8")
            .ravel()
        )


def _count_set_bits(hashes: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Count how often each bit is set within each run of ``hashes``, as delimited by ``run_starts``."""
    counts = np.empty((len(run_starts), FINGERPRINT_BITS), np.uint16)
    for shift in range(_LANE_BITS):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANE_ONES, run_starts)
        counts[:, shift::_LANE_BITS] = lanes.view("<u2").reshape(len(run_starts), -1)
    return counts
