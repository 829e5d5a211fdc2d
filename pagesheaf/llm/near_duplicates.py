"""Near-duplicate document detection using a Chosen Path similarity join on word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. A :class:`~pagesheaf.llm.chosen_path.ChosenPathForest` generates candidate edges, whose connected components are
   called *neighbourhoods*.
3. Edges are verified against the full sets. Each neighbourhood's texts are shuffled to one task, which returns a
   spanning forest, so neither the shuffled text nor the output grows with the number of pairs.
4. A neighbourhood too large for one task is partitioned into blocks. Overlapping blocks merge most of a large group
   of near-duplicates into one *core* component at linear cost.
5. If more than one block of documents remains outside the core, :mod:`~pagesheaf.llm.families` resolves the
   guaranteed matches and prunes documents that cannot match, also at linear cost.
6. If many are still unresolved (e.g. pages from one template), :mod:`~pagesheaf.llm.deviation_trees` partitions them
   by their differences. Documents whose mutual edges are found this way are then treated like a core.
7. If both the core and the remainder are large (e.g. copies of several similar originals), the core is compared only
   with documents that could match it, and the remainder is processed recursively as its own neighbourhood. Any
   documents still unresolved are compared with all others, block by block.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from pagesheaf.llm.arrays import (
    to_binary_array,
    splitmix64_finalize,
    shingle_sets,
    iter_text_chunks,
)
from pagesheaf.llm.chosen_path import ChosenPathForest
from pagesheaf.llm.components import find_connected_components, build_spanning_forest
from pagesheaf.llm.deviation_trees import DeviationTrees
from pagesheaf.llm.documents import join_metadata, deduplicate_by_doc_id
from pagesheaf.llm.families import Families
from pagesheaf.operators.skew import Lookup, join_small_lookup, repartition_if_small
from pagesheaf.scratch import checkpoint, ship_library, staged

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
BLOCK_SHINGLES = 2**19

_OVERLAPPING_BLOCK_DOCUMENTS = 64
_PAIRED_BLOCK_DOCUMENTS = 1024
_LENT_ONE_IN = 6
# Splitting off a core costs two passes over its neighbourhood, so it must save more than that and shrink the
# neighbourhood by a fixed fraction.
_SPLIT_CONDITION = "n_core * n_rest > 2 * (n_core + n_rest) AND 8 * n_core >= n_rest"
_MATRIX_CELLS = 2**22
_SKETCH_CHUNK_BYTES = 2**20


class NearDuplicateDetector:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    Each set holds the 64-bit hashes of the distinct ``shingle_words``-word n-grams, after ASCII lowercasing. A shorter
    text forms a single shingle, and a text with no words matches nothing. See :mod:`pagesheaf.llm.documents` for other
    edge cases. ``forest_options``, such as ``recall``, are passed to :class:`ChosenPathForest`.
    """

    def __init__(
        self,
        min_percent: int = MIN_JACCARD_PERCENT,
        shingle_words: int = SHINGLE_WORDS,
        block_shingles: int = BLOCK_SHINGLES,
        **forest_options,
    ):
        self.min_percent = min_percent
        self.shingle_words = shingle_words
        self.block_shingles = block_shingles
        self.forest = ChosenPathForest(min_percent / 100, **forest_options)
        self.deviation_trees = DeviationTrees(
            min_percent, self.forest.recall, self.forest.leaf_size, block_shingles
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, kept)``. Each group's minimum id identifies it and is kept."""
        return self._groups(deduplicate_by_doc_id(docs, "text"))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the document with the minimum id in each group, with all its columns."""
        docs = deduplicate_by_doc_id(docs)
        duplicates = (
            self._groups(docs.select("doc_id", "text"))
            .filter("NOT kept")
            .select("doc_id")
        )
        return join_metadata(docs, duplicates, "left_anti")

    def _groups(self, docs: DataFrame) -> DataFrame:
        ship_library(docs.sparkSession)
        raw_sketches = repartition_if_small(docs).mapInArrow(
            self._sketch, "doc_id bigint, size bigint, digest binary, tokens binary"
        )
        with staged(raw_sketches) as sketches:
            duplicates = (
                sketches.filter("size > 0")
                .groupBy("digest")
                .agg(F.min("doc_id").alias("first_id"), count("*"))
            )
            duplicates = (
                duplicates.toDF("digest", "first_id", "n_copies")
                .filter("n_copies > 1")
                .drop("n_copies")
            )
            sketches = join_small_lookup(
                sketches, duplicates, "digest", "doc_id", "left"
            )
            sketches = sketches.withColumn("first_id", coalesce("first_id", "doc_id"))
            with staged(
                sketches.filter("doc_id = first_id AND size > 0").select(
                    "doc_id", "size", "tokens"
                )
            ) as distinct_sets:
                roots = self._confirmed(docs, self._neighbourhoods(distinct_sets)).toDF(
                    "first_id", "root"
                )
            joined = join_small_lookup(
                sketches.select("doc_id", "size", "first_id"),
                roots,
                "first_id",
                "doc_id",
                "left",
            )
            groups = joined.select("doc_id", "size", coalesce("root", "first_id"))
            groups = checkpoint(groups.toDF("doc_id", "n_shingles", "component_id"))
        return groups.withColumn("kept", col("doc_id") == col("component_id"))

    def _neighbourhoods(self, distinct_sets: DataFrame) -> DataFrame:
        """Return ``(doc_id, hood, size)`` for each shingle set with at least one candidate match."""
        members = find_connected_components(
            self.forest.candidate_links(distinct_sets)
        ).toDF("doc_id", "hood")
        return checkpoint(
            members.join(distinct_sets, "doc_id").select("doc_id", "hood", "size")
        )

    def _weight(self, docs_per_block: int) -> Column:
        """Return the fraction of a block that a shingle set occupies."""
        return least(
            greatest(col("size") / self.block_shingles, lit(1 / docs_per_block)),
            lit(0.5),
        )

    def _confirmed(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Verify edges within each neighbourhood and map each non-root document to its component's minimum id."""
        n_blocks = ceil(F.sum(self._weight(_OVERLAPPING_BLOCK_DOCUMENTS))).alias("n")
        large_hoods = Lookup.of(members.groupBy("hood").agg(n_blocks).filter("n > 1"))
        members = large_hoods.join_to(members, "hood", "doc_id", "left")
        # Blocks form a binary tree, and each block replicates a sample of its documents to its parent.
        block = _hash_block_id(coalesce("n", lit(1)))
        is_replicated = pmod(F.hash("doc_id"), lit(_LENT_ONE_IN)) == 0
        blocks = array_distinct(
            array(block, when(is_replicated, shiftright(block, 1)).otherwise(block))
        )
        edges = self._links_within(
            docs, members, transform(blocks, lambda b: array("hood", b, b))
        )
        if not large_hoods.size:
            return edges
        roots = find_connected_components(edges)
        members = _with_component_roots(
            members.filter(col("n").isNotNull()).withColumn("block", block), roots
        )
        fragmented_hoods = Lookup.of(
            self._cores(members).filter("n_rest > 1").select("hood")
        )
        if fragmented_hoods.size:
            blocks = fragmented_hoods.join_to(members, "hood", "doc_id").select(
                "doc_id", "hood", "block"
            )
            families = Families.measure(
                docs, blocks, self.shingle_words, self.min_percent
            )
            roots = find_connected_components(families.central_links().union(roots))
            members = _with_component_roots(
                members.join(families.unlinkable(), "doc_id", "left_anti"), roots
            )
            unresolved_hoods = Lookup.of(
                self._cores(members).filter("n_rest > 2").select("hood", "core")
            )
            if unresolved_hoods.size:
                non_core = (
                    unresolved_hoods.join_to(members, "hood", "doc_id")
                    .filter("root != core")
                    .select(blocks.columns)
                )
                edges, searched = self.deviation_trees.search(
                    families.deviations(docs, non_core)
                )
                roots = roots.union(edges)
                members = _assign_shared_root(members, searched)
            split_hoods = Lookup.of(self._cores(members).filter(_SPLIT_CONDITION))
            if split_hoods.size:
                joined = checkpoint(
                    split_hoods.join_to(members, "hood", "doc_id", "left")
                )
                non_core_roots = self._confirmed(
                    docs, joined.filter("root != core").select("doc_id", "hood", "size")
                )
                roots = roots.union(non_core_roots).union(
                    self._links_into_cores(docs, joined.filter("core IS NOT NULL"))
                )
                members = joined.filter("core IS NULL").select(members.columns)
        return find_connected_components(
            self._links_outside_cores(docs, members).union(roots)
        )

    def _cores(self, members: DataFrame) -> DataFrame:
        """Return each neighbourhood's largest component by weight as ``core``, with core and non-core block counts."""
        components = members.groupBy("hood", "root").agg(
            F.sum(self._weight(_PAIRED_BLOCK_DOCUMENTS)).alias("weight")
        )
        return components.groupBy("hood").agg(
            F.max(struct("weight", "root"))["root"].alias("core"),
            ceil(F.max("weight")).alias("n_core"),
            ceil(F.sum("weight") - F.max("weight")).alias("n_rest"),
        )

    def _links_into_cores(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Compare each core with the members near its centre. ``members`` must include the :meth:`_cores` columns."""
        blocks = members.select("doc_id", "hood", _paired_block_id().alias("block"))
        families = Families.measure(docs, blocks, self.shingle_words, self.min_percent)
        unmatchable = families.unlinkable(among=members.filter("root = core"))
        candidates = checkpoint(
            members.join(unmatchable, "doc_id", "left_anti").drop("n_rest")
        )
        n_rest = ceil(F.sum(self._weight(_PAIRED_BLOCK_DOCUMENTS))).alias("n_rest")
        candidates = join_small_lookup(
            candidates,
            candidates.filter("root != core").groupBy("hood").agg(n_rest),
            "hood",
            "doc_id",
        )
        return self._links_between_blocks(docs, candidates, col("n_core"))

    def _links_outside_cores(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Compare each non-core block with every block in its neighbourhood."""
        members = join_small_lookup(
            members, self._cores(members).filter("n_rest > 0"), "hood", "doc_id"
        )
        return self._links_between_blocks(docs, members, col("n_core") + col("n_rest"))

    def _links_between_blocks(
        self, docs: DataFrame, members: DataFrame, n_target_blocks: Column
    ) -> DataFrame:
        """Compare each non-core block (see :func:`_paired_block_id`) with the first ``n_target_blocks`` blocks."""
        block = _paired_block_id()
        n_core = col("n_core")
        non_core_blocks = sequence(n_core, n_core + col("n_rest") - 1)
        other_blocks = when(block < n_core, non_core_blocks).otherwise(
            sequence(lit(0), n_target_blocks - 1)
        )
        tiles = transform(
            other_blocks,
            lambda other: array("hood", least(block, other), greatest(block, other)),
        )
        return self._links_within(docs, members, tiles)

    def _links_within(
        self, docs: DataFrame, members: DataFrame, tiles: Column
    ) -> DataFrame:
        """Shuffle each member's text to its ``tiles`` (block pairs) and link it to the minimum connected id in each."""
        texts = join_metadata(
            docs, checkpoint(members.select("doc_id", tiles.alias("tiles")))
        )
        texts = texts.select("doc_id", "text", explode("tiles").alias("tile"))
        verify_tile = partial(
            _confirm, shingle_words=self.shingle_words, min_percent=self.min_percent
        )
        edges = texts.groupBy("tile").applyInArrow(
            lambda tile: verify_tile(tile), "doc_id bigint, other_id bigint"
        )
        return checkpoint(edges)

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each shingle set's size, a 128-bit digest for detecting identical sets, and its MinHash tokens."""
        for chunk in iter_text_chunks(batches, _SKETCH_CHUNK_BYTES):
            shingles, bounds = shingle_sets(chunk["text"], self.shingle_words)
            prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
            np.cumsum(
                np.column_stack((shingles, splitmix64_finalize(shingles))),
                axis=0,
                out=prefix_sums[1:],
            )
            digest = to_binary_array(
                np.diff(prefix_sums[bounds], axis=0).ravel(), np.arange(len(bounds)) * 2
            )
            tokens = self.forest.minwise_tokens(shingles, bounds)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "size": np.diff(bounds),
                    "digest": digest,
                    "tokens": tokens,
                }
            )


def _with_component_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Set ``root`` to the root of each member's current component, defaulting to its own id."""
    joined = members.drop("root").join(roots, "doc_id", "left")
    return checkpoint(joined.withColumn("root", coalesce("root", "doc_id")))


def _assign_shared_root(members: DataFrame, searched: DataFrame) -> DataFrame:
    """Give all ``searched`` members a sentinel ``root``: a null, wrapped in a struct so it compares equal to itself."""
    flagged = members.join(
        searched.withColumn("is_searched", lit(True)), "doc_id", "left"
    )
    root = struct(when(col("is_searched").isNull(), col("root")).alias("doc_id"))
    return checkpoint(flagged.withColumn("root", root).drop("is_searched"))


def _confirm(tile: pa.Table, shingle_words: int, min_percent: int) -> pa.Table:
    """Return a spanning forest of the document pairs in ``tile`` that meet the Jaccard threshold.

    Pairwise intersection sizes are the product of the document-shingle incidence matrix and its transpose.
    """
    tile = tile.sort_by("doc_id")
    shingles, bounds = shingle_sets(tile["text"].combine_chunks(), shingle_words)
    sizes = np.diff(bounds)
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    row = np.repeat(np.arange(len(tile)), sizes)[is_shared]
    column = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    n_columns = np.count_nonzero(counts > 1)
    step = max(_MATRIX_CELLS // len(tile), 1)
    intersections = np.zeros((len(tile), len(tile)), np.int64)
    for start in range(0, n_columns, step):
        in_chunk = (column >= start) & (column < start + step)
        incidence = np.zeros((len(tile), min(step, n_columns - start)), np.float32)
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    is_match = np.triu(
        (100 + min_percent) * intersections
        >= np.add.outer(min_percent * sizes, min_percent * sizes),
        1,
    )
    return pa.table(
        build_spanning_forest(tile["doc_id"].to_numpy(), *np.nonzero(is_match))
    )


def _hash_block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _paired_block_id() -> Column:
    """Hash a neighbourhood's core members into its first ``n_core`` blocks and the others into the next ``n_rest``."""
    n_core, n_rest = col("n_core"), col("n_rest")
    return when(col("root") == col("core"), _hash_block_id(n_core)).otherwise(
        n_core + _hash_block_id(n_rest)
    )
