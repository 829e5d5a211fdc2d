"""Candidate generation for a set similarity join using Chosen Path trees.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is represented by
its MinHash tokens. Every tree node samples a few short paths of token positions, and a set is assigned to one child
per path, keyed by its tokens at those positions. The probability that two sets collide rises steeply with their
similarity. Nodes are split until they are small, and small nodes are compared exhaustively. Independent trees are
added until a pair exactly at the threshold is found with the target recall.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from pagesheaf.llm.arrays import to_binary_array, splitmix64_finalize
from pagesheaf.llm.components import build_spanning_forest
from pagesheaf.operators.skew import Lookup, join_small_lookup
from pagesheaf.scratch import checkpoint, staged

N_TOKENS = 128

_TOKEN_BYTES = 2
_PATH_TOKENS = 4
_LEVELS = 3
# Each level replicates the sets, so splitting only pays off if at most this fraction of their pairs remains.
_REMAINING_PAIRS_RATIO = 0.25
_SAMPLED_TOKENS = 32
_MEMBERS_PER_BATCH = 2**17


@dataclass(frozen=True)
class ChosenPathForest:
    """Trees in which two sets of Jaccard similarity ``threshold`` collide with probability at least ``recall``."""

    threshold: float
    recall: float = 0.9999
    leaf_size: int = 64
    seed: int = 0

    def __post_init__(self):
        if not (
            0.3 <= self.threshold <= 1 and 0 < self.recall < 1 and self.leaf_size > 1
        ):
            raise ValueError(
                "Expected a threshold from 0.3 to 1, a recall below 1 and leaves of at least two sets"
            )

    @cached_property
    def fan_out(self) -> int:
        """Paths per node: enough for a pair at the threshold to share more than one child on average."""
        return math.ceil(1.2 / self.threshold**_PATH_TOKENS)

    @cached_property
    def min_equal_tokens(self) -> int:
        """Minimum matching tokens for a candidate pair. This filter uses up to half of the false negative budget."""
        cdf = accumulate(self._chances_of_equal_tokens())
        return next(
            n_equal for n_equal, prob in enumerate(cdf) if prob > (1 - self.recall) / 2
        )

    @cached_property
    def n_trees(self) -> int:
        return next(
            n_trees for n_trees in count(1) if self.recall_with(n_trees) >= self.recall
        )

    def recall_with(self, n_trees: int) -> float:
        """Return the worst-case recall for a pair at the threshold, with all its nodes split to the last level."""
        recall = 0.0
        for n_equal, prob in list(enumerate(self._chances_of_equal_tokens()))[
            self.min_equal_tokens :
        ]:
            collision_prob = 1.0
            for _ in range(_LEVELS):
                collision_prob = (
                    1
                    - (1 - (n_equal / N_TOKENS) ** _PATH_TOKENS * collision_prob)
                    ** self.fan_out
                )
            recall += prob * (1 - (1 - collision_prob) ** n_trees)
        return recall

    def minwise_tokens(self, elements: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Compute MinHash tokens for each set of hashed ``elements`` delimited by ``bounds``. Empty sets get zeros."""
        factors = (
            splitmix64_finalize(
                np.arange(1, N_TOKENS + 1, dtype=np.uint64) + np.uint64(self.seed << 32)
            )
            | 1
        ).astype(np.uint32)
        elements = elements.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(bounds))
        tokens = np.zeros((len(bounds) - 1, N_TOKENS), np.uint16)
        starts = bounds[non_empty]
        for position, factor in enumerate(factors):
            tokens[non_empty, position] = np.minimum.reduceat(elements * factor, starts)
        return to_binary_array(tokens.ravel(), np.arange(len(bounds)) * N_TOKENS)

    def candidate_links(self, sets: DataFrame) -> DataFrame:
        """Return edges ``(doc_id, other_id)`` that connect every candidate pair, without enumerating all pairs.

        ``sets`` must have ``doc_id``, ``size`` and ``tokens``, and is read several times. Splitting is ineffective
        for a *dense* node, whose sets have a high mean similarity. Dense nodes, and nodes that are still oversized at
        the last level, are not split further: all their sets become candidates for each other.
        """
        roots = transform(
            sequence(lit(1), lit(self.n_trees)),
            lambda tree: xxhash64(lit(self.seed), tree),
        )
        frontier = sets.select("doc_id", "tokens", explode(roots).alias("node"))
        leaves = []
        edges = []
        with ExitStack() as stack:
            for level in range(1, _LEVELS + 1):
                members = frontier.select(
                    "doc_id",
                    "tokens",
                    explode(self._children(col("node"))).alias("node"),
                )
                oversized_nodes = Lookup.of(
                    members.groupBy("node")
                    .count()
                    .filter(col("count") > self.leaf_size)
                )
                if not oversized_nodes.size:
                    leaves.append(members.select("node", "doc_id"))
                    break
                # Stage each level so later steps do not recompute its paths. Only oversized nodes keep their tokens.
                members, is_oversized = (
                    oversized_nodes.join_to(members, "node", "doc_id", "left"),
                    col("count").isNotNull(),
                )
                members = stack.enter_context(
                    staged(
                        members.withColumn("tokens", when(is_oversized, col("tokens")))
                    )
                )
                leaves.append(members.filter(~is_oversized).select("node", "doc_id"))
                classified = self._with_density(
                    members.filter(is_oversized), level == _LEVELS
                )
                edges.append(classified.filter("is_dense").select("doc_id", "other_id"))
                frontier = classified.filter("NOT is_dense")
            return reduce(
                DataFrame.union,
                edges,
                self._links_in_leaves(reduce(DataFrame.union, leaves), sets),
            )

    def _with_density(self, members: DataFrame, is_last_level: bool) -> DataFrame:
        """Add each node's ``is_dense`` flag and minimum id (``other_id``) to its members."""
        is_dense = lit(is_last_level) | (
            self.fan_out * _estimate_mean_similarity() ** _PATH_TOKENS
            > _REMAINING_PAIRS_RATIO
        )
        nodes = members.groupBy("node").agg(
            F.min("doc_id").alias("other_id"), is_dense.alias("is_dense")
        )
        return checkpoint(join_small_lookup(members, nodes, "node", "doc_id"))

    def _links_in_leaves(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        members = members.withColumn(
            "n_sets", F.count("*").over(Window.partitionBy("node"))
        )
        candidates = members.filter("n_sets > 1").join(sets, "doc_id")
        leaves = candidates.groupBy("node").agg(
            collect_list(struct("doc_id", "size", "tokens")).alias("sets")
        )
        # A leaf's spanning edges depend on row order, so checkpoint to keep a task retry from mixing in different ones.
        return checkpoint(
            leaves.select("sets").mapInArrow(
                self._compare_leaves, "doc_id bigint, other_id bigint"
            )
        )

    def _chances_of_equal_tokens(self) -> list[float]:
        p_match = self.threshold
        return [
            math.comb(N_TOKENS, n) * p_match**n * (1 - p_match) ** (N_TOKENS - n)
            for n in range(N_TOKENS + 1)
        ]

    def _children(self, node: Column) -> Column:
        def hash_path(path: int) -> Column:
            step_hashes = (
                xxhash64(node, lit(path), lit(step)) for step in range(_PATH_TOKENS)
            )
            offsets = (
                pmod(step_hash, lit(N_TOKENS)).cast("int") * _TOKEN_BYTES + 1
                for step_hash in step_hashes
            )
            return xxhash64(
                node,
                lit(path),
                *(substring("tokens", offset, _TOKEN_BYTES) for offset in offsets),
            )

        return array(*map(hash_path, range(self.fan_out)))

    def _compare_leaves(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare the sizes and tokens of all sets within each leaf, vectorized over batches of leaves."""
        step = max(_MEMBERS_PER_BATCH // self.leaf_size, 1)
        for leaves in (
            batch["sets"][i : i + step]
            for batch in batches
            for i in range(0, len(batch), step)
        ):
            doc_id, size, tokens = leaves.flatten().flatten()
            size = size.to_numpy()
            n_sets = leaves.value_lengths().to_numpy()
            tokens = np.frombuffer(b"".join(tokens.to_pylist()), np.uint16).reshape(
                -1, N_TOKENS
            )
            ids, doc_idx = np.unique(doc_id.to_numpy(), return_inverse=True)
            leaf_end = np.repeat(np.cumsum(n_sets), n_sets)
            left = np.arange(len(size))
            edges = []
            for offset in range(1, n_sets.max()):
                left = left[left + offset < leaf_end[left]]
                right = left + offset
                is_match = (
                    np.count_nonzero(tokens[left] == tokens[right], axis=1)
                    >= self.min_equal_tokens
                )
                is_match &= np.minimum(
                    size[left], size[right]
                ) + 1 > self.threshold * np.maximum(size[left], size[right])
                edges.append((doc_idx[left[is_match]], doc_idx[right[is_match]]))
            yield build_spanning_forest(ids, *np.concatenate(edges, axis=1))


def _estimate_mean_similarity() -> Column:
    """Return an aggregate expression that estimates the mean pairwise similarity of the sets in a group.

    Each token is hashed to a random sign. The squared mean sign at a position approximates the fraction of pairs
    that have the same token there.
    """
    tokens = (
        f"substring(tokens, {i * _TOKEN_BYTES + 1}, {_TOKEN_BYTES})"
        for i in range(_SAMPLED_TOKENS)
    )
    return (
        expr(
            " + ".join(
                f"pow(sum(sign(hash({token}))) / count(*), 2)" for token in tokens
            )
        )
        / _SAMPLED_TOKENS
    )
