"""Exact matching and pruning rules for a large family of similar documents, such as edited copies of one original.

A family's *centroid* is the set of shingles present in most documents of one of its blocks. A document's *deviations*
are the symmetric difference between its shingles and the centroid. Two documents differ in exactly the deviations
they do not share. So at a threshold of ``p`` percent, with

    excess = (100 + p) * deviations - (100 - p) * size,

they match if and only if their excesses sum to at most ``2 * (100 + p)`` per shared deviation. This resolves most
documents without generating pairs. It holds for any centroid; a poor one just resolves fewer documents.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from pagesheaf.llm.arrays import shingle_sets
from pagesheaf.llm.documents import join_metadata
from pagesheaf.operators.skew import join_small_lookup
from pagesheaf.scratch import checkpoint, staged

_COMPARISON_SCHEMA = (
    "doc_id bigint, hood bigint, size bigint, n_deviations bigint, added array<bigint>"
)
_DEVIATIONS_SCHEMA = "doc_id bigint, hood bigint, size bigint, deviations array<bigint>"


@dataclass(frozen=True)
class Families:
    """Per-member ``doc_id``, ``hood`` (family id), ``excess`` and ``n_shared`` (potentially shared deviation count)."""

    members: DataFrame
    centres: DataFrame
    shingle_words: int
    min_percent: int

    @classmethod
    def measure(
        cls, docs: DataFrame, blocks: DataFrame, shingle_words: int, min_percent: int
    ) -> "Families":
        """Compare documents with their centroids. ``blocks`` assigns each to a family (``hood``) and a ``block``."""
        blocks = checkpoint(blocks)
        samples = join_metadata(docs, blocks.where("block = 0")).groupBy("hood")
        centroids = samples.applyInArrow(
            lambda block: _compute_centroid(block, shingle_words),
            "hood bigint, centre binary",
        )
        centroids = checkpoint(centroids)
        cogrouped = _cogroup_with_centroids(docs, blocks, centroids)
        comparisons = cogrouped.applyInArrow(
            lambda block, centroid: _compare(block, centroid, shingle_words),
            _COMPARISON_SCHEMA,
        )
        with staged(comparisons) as rows:
            added = rows.select("hood", "doc_id", explode("added").alias("shingle"))
            doc_freqs = added.groupBy("hood", "shingle").agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("n")
            )
            unique_counts = (
                doc_freqs.where("n = 1")
                .groupBy("doc_id")
                .agg(count("*").alias("n_own"))
            )
            excess = (100 + min_percent) * col("n_deviations") - (
                100 - min_percent
            ) * col("size")
            n_shared = col("n_deviations") - coalesce("n_own", lit(0))
            members = rows.join(unique_counts, "doc_id", "left").select(
                "doc_id", "hood", excess, n_shared
            )
            members = checkpoint(members.toDF("doc_id", "hood", "excess", "n_shared"))
        return cls(members, centroids, shingle_words, min_percent)

    def deviations(self, docs: DataFrame, blocks: DataFrame) -> DataFrame:
        """Return ``(doc_id, hood, size, deviations)`` for a subset of members, specified as in :meth:`measure`."""
        cogrouped = _cogroup_with_centroids(docs, checkpoint(blocks), self.centres)
        shingle_words = self.shingle_words
        return cogrouped.applyInArrow(
            lambda block, centroid: _compute_deviations(block, centroid, shingle_words),
            _DEVIATIONS_SCHEMA,
        )

    def central_links(self) -> DataFrame:
        """Return ``(doc_id, other_id)`` for members guaranteed to match their family's lowest-excess member.

        ``other_id`` is the minimum id among those members of the family.
        """
        min_excess = self.members.groupBy("hood").agg(
            F.min("excess").alias("least_excess")
        )
        matched = join_small_lookup(self.members, min_excess, "hood", "doc_id").where(
            "excess + least_excess <= 0"
        )
        min_ids = matched.groupBy("hood").agg(F.min("doc_id").alias("other_id"))
        return join_small_lookup(matched, min_ids, "hood", "doc_id").select(
            "doc_id", "other_id"
        )

    def unlinkable(self, among: DataFrame | None = None) -> DataFrame:
        """Return the ``doc_id`` of members that cannot match any family member, whichever deviations they share.

        If ``among`` is given, only members whose ``doc_id`` is in it count as candidates. A task sees one row per
        distinct ``n_shared`` value, so its input is bounded by the text lengths.
        """
        join_key = struct("hood", "n_shared")
        allowance = 2 * (100 + self.min_percent) * col("n_shared")
        members, excess = self.members, col("excess")
        if among is not None:
            members = members.join(
                among.select("doc_id", lit(True).alias("is_partner")), "doc_id", "left"
            )
            excess = when(col("is_partner"), excess)
        candidates = members.groupBy("hood", "n_shared").agg(
            F.min(excess).alias("excess")
        )
        family_window = Window.partitionBy("hood")
        limit_from_fewer = F.max(allowance - col("excess")).over(
            family_window.orderBy("n_shared")
        )
        limit_from_more = allowance - F.min("excess").over(
            family_window.orderBy(desc("n_shared"))
        )
        limits = candidates.select(
            join_key.alias("kind"),
            greatest(limit_from_fewer, limit_from_more).alias("max_excess"),
        )
        with_limits = join_small_lookup(
            self.members.withColumn("kind", join_key), limits, "kind", "doc_id"
        )
        return with_limits.where("excess > max_excess").select("doc_id")


def _cogroup_with_centroids(
    docs: DataFrame, blocks: DataFrame, centroids: DataFrame
) -> PandasCogroupedOps:
    block_centroids = checkpoint(
        join_small_lookup(
            blocks.select("hood", "block").distinct(), centroids, "hood", "block"
        )
    )
    return (
        join_metadata(docs, blocks)
        .groupBy("hood", "block")
        .cogroup(block_centroids.groupBy("hood", "block"))
    )


def _compute_centroid(block: pa.Table, shingle_words: int) -> pa.Table:
    shingles, counts = np.unique(
        shingle_sets(block["text"].combine_chunks(), shingle_words)[0],
        return_counts=True,
    )
    return pa.table(
        {
            "hood": block["hood"][:1],
            "centre": [shingles[2 * counts > len(block)].tobytes()],
        }
    )


def _compare(block: pa.Table, centroid: pa.Table, shingle_words: int) -> pa.Table:
    shingles, bounds = shingle_sets(block["text"].combine_chunks(), shingle_words)
    centroid_shingles = np.frombuffer(
        b"".join(centroid["centre"].to_pylist()), np.uint64
    )
    added = np.flatnonzero(~np.isin(shingles, centroid_shingles))
    sizes = np.diff(bounds)
    added_bounds = np.searchsorted(added, bounds)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "hood": block["hood"],
            "size": sizes,
            "n_deviations": len(centroid_shingles) - sizes + 2 * np.diff(added_bounds),
            "added": pa.ListArray.from_arrays(
                added_bounds.astype(np.int32), shingles[added].view(np.int64)
            ),
        }
    )


def _compute_deviations(
    block: pa.Table, centroid: pa.Table, shingle_words: int
) -> pa.Table:
    shingles, bounds = shingle_sets(block["text"].combine_chunks(), shingle_words)
    shingles, centroid_shingles = shingles.view(np.int64), np.frombuffer(
        b"".join(centroid["centre"].to_pylist()), np.int64
    )
    deviations = [
        np.setxor1d(shingles[start:end], centroid_shingles, assume_unique=True)
        for start, end in pairwise(bounds)
    ]
    columns = [
        block["doc_id"],
        block["hood"],
        np.diff(bounds),
        pa.array(deviations, pa.list_(pa.int64())),
    ]
    return pa.table(columns, names=["doc_id", "hood", "size", "deviations"])
