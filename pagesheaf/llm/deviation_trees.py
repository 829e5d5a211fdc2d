"""Chosen Path trees within a family of similar documents, such as pages generated from one template.

Trees over full shingle sets cannot partition such a family, since most tokens come from the template. These trees
split on the *deviations* from the family's centroid (:mod:`pagesheaf.llm.families`) instead. Two sets have the same
symmetric difference as their deviations, so a match can be verified exactly without reading the texts.

At a threshold of ``p`` percent, a set's *slack* is ``(100 - p) / (100 + p)`` times its size. Two sets match if the
size of their symmetric difference is at most their combined slack. A member's *surplus* in a node is the number of its
deviations that are rare in that node, minus its slack. The overlap of two matching members is at least the mean of
their surpluses. Each member is therefore assigned to one child per rare deviation whose hash is below a cutoff, chosen
so that any matching pair is expected to share several children.

Nodes are split across the cluster until they fit in a task, then within the task until they reach leaf size.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    transform,
    xxhash64,
)

from pagesheaf.llm.arrays import (
    splitmix64_finalize,
    positions_within_runs,
    find_run_bounds,
)
from pagesheaf.operators.skew import Lookup, join_small_lookup
from pagesheaf.scratch import checkpoint, staged

_RARITY_DIVISOR = 4
# A member whose surplus is below this fraction of its rare deviations would be replicated to too many children.
_MIN_SURPLUS = 1 / 8
# Expected number of children a matching pair shares per node, and the resulting minimum probability of reaching a leaf.
_SHARED_CHILDREN, _SURVIVAL = 2, 0.796
_SAMPLED_MEMBERS = 256
_MIN_LOAD = 32
_GROUPS_PER_TASK = 8
_SKETCH_BITS_PER_DEVIATION = 8
_WORDS_PER_BATCH = 2**17
_DRAWS = 2**32


@dataclass(frozen=True)
class DeviationTrees:
    """Finds each match with probability at least ``recall``. A task holds about ``task_deviations`` at a time."""

    min_percent: int
    recall: float
    leaf_size: int
    task_deviations: int

    def search(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return star edges ``(doc_id, other_id)`` built from verified matches, and the ``doc_id`` of resolved members.

        ``members`` must have ``doc_id``, ``hood``, ``size`` and ``deviations``. Resolved members need no further
        comparison with each other. A member with too little surplus to branch in a node too large for one task stays
        unresolved and must be handled by the caller.
        """
        n_shared = -math.log(1 - self.recall) / _SURVIVAL
        task_inputs = []
        skipped = []
        with ExitStack() as stack:
            rows = members = stack.enter_context(
                staged(members.withColumnRenamed("hood", "node"))
            )
            nodes_to_split = Lookup.of(rows.groupBy("node").count())
            while nodes_to_split.size:
                frontier = stack.enter_context(
                    staged(
                        self._with_surplus(
                            nodes_to_split.join_to(rows, "node", "doc_id")
                        )
                    )
                )
                skipped.append(frontier.filter("NOT branches").select("doc_id"))
                rows, n_shared = (
                    _children(frontier.filter("branches"), n_shared),
                    _SHARED_CHILDREN,
                )
                loads = rows.groupBy("node").agg(
                    count("*").alias("count"), F.sum(self._load()).alias("load")
                )
                nodes_to_split = Lookup.of(loads.filter("load > 1").drop("load"))
                task_inputs.append(
                    nodes_to_split.join_to(rows, "node", "doc_id", "left")
                    .filter("count IS NULL")
                    .drop("count")
                )
            edges = self._links(
                reduce(DataFrame.unionByName, task_inputs, members.limit(0))
            )
            unresolved = reduce(
                DataFrame.union, skipped, members.select("doc_id").limit(0)
            )
            return edges, checkpoint(
                members.select("doc_id").join(unresolved, "doc_id", "left_anti")
            )

    def slack(self, size: Column | np.ndarray) -> Column | np.ndarray:
        return size * (100 - self.min_percent) / (100 + self.min_percent)

    def _load(self) -> Column:
        return least(
            greatest(F.size("deviations"), lit(_MIN_LOAD)) / self.task_deviations,
            lit(0.5),
        )

    def _with_surplus(self, rows: DataFrame) -> DataFrame:
        """Add ``surplus``, sampling each node to find ``rare`` deviations. Sampling error affects speed, not recall."""
        sample_interval = ceil(col("count") / _SAMPLED_MEMBERS)
        sample = rows.filter(pmod(xxhash64("node", "doc_id"), sample_interval) == 0)
        exploded = sample.select(
            "node",
            (sample_interval / col("count")).alias("share"),
            explode("deviations").alias("held"),
        )
        common = (
            exploded.groupBy("node", "held")
            .agg(F.sum("share").alias("share"))
            .filter(f"share * {_RARITY_DIVISOR} > 1")
        )
        common = common.groupBy("node").agg(collect_list("held").alias("common"))
        rare = coalesce(array_except("deviations", "common"), "deviations").alias(
            "rare"
        )
        rows = join_small_lookup(rows, common, "node", "doc_id", "left").select(
            "node", "doc_id", "size", "deviations", rare
        )
        rows = rows.withColumn("surplus", F.size("rare") - self.slack(col("size")))
        return rows.withColumn(
            "branches", col("surplus") > _MIN_SURPLUS * F.size("rare")
        )

    def _links(self, rows: DataFrame) -> DataFrame:
        n_groups = math.ceil(rows.agg(F.sum(self._load())).first()[0] or 1)
        n_tasks = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            n_groups // _GROUPS_PER_TASK,
        )
        grouped = rows.withColumn(
            "group", pmod(xxhash64("node"), lit(n_groups))
        ).repartition(n_tasks, "group")
        schema = "doc_id bigint, other_id bigint"
        return checkpoint(
            grouped.groupBy("group").applyInArrow(
                lambda nodes: _NodeBatch(self, nodes).links(), schema
            )
        )


def _children(rows: DataFrame, n_shared: float) -> DataFrame:
    rows = join_small_lookup(
        rows,
        rows.groupBy("node").agg(F.min("surplus").alias("least")),
        "node",
        "doc_id",
    )
    cutoff = 2 * n_shared * _DRAWS / (col("surplus") + col("least"))
    children = transform("rare", lambda deviation: xxhash64("node", deviation))
    selected = F.filter(children, lambda child: pmod(child, lit(_DRAWS)) < cutoff)
    return rows.select(explode(selected).alias("node"), "doc_id", "size", "deviations")


class _NodeBatch:
    """A batch of complete nodes processed within one task. Documents are indexed in ascending id order."""

    def __init__(self, trees: DeviationTrees, rows: pa.Table):
        self.trees = trees
        self.nodes = rows["node"].to_numpy().view(np.uint64)
        self.ids, first_idx, self.members = np.unique(
            rows["doc_id"].to_numpy(), return_index=True, return_inverse=True
        )
        deviations = rows["deviations"].take(first_idx).combine_chunks()
        self.deviations = deviations.flatten().to_numpy().view(np.uint64)
        self.counts = deviations.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.sizes = rows["size"].to_numpy()[first_idx]
        self.roots = np.arange(len(self.ids))
        # Each deviation flips one bit, so the sketches' Hamming distance is a lower bound on the symmetric difference.
        n_words = int(self.counts.mean() * _SKETCH_BITS_PER_DEVIATION) // 64 + 1
        word, bit = np.divmod(self.deviations % np.uint64(64 * n_words), np.uint64(64))
        self.sketches = np.zeros((len(self.ids), n_words), np.uint64)
        np.bitwise_xor.at(
            self.sketches,
            (np.repeat(self.roots, self.counts), word),
            np.uint64(1) << bit,
        )

    def links(self) -> pa.Table:
        stack = [self._crowds(self.nodes, self.members)]
        while stack:
            if oversized_node := next(stack[-1], None):
                stack.append(self._crowds(*self._branched(*oversized_node)))
            else:
                stack.pop()
        non_roots = np.flatnonzero(self.roots != np.arange(len(self.ids)))
        return pa.table(
            {"doc_id": self.ids[non_roots], "other_id": self.ids[self.roots[non_roots]]}
        )

    def _crowds(
        self, nodes: np.ndarray, members: np.ndarray
    ) -> Iterator[tuple[np.uint64, np.ndarray]]:
        """Compare all pairs within leaf nodes, and yield each oversized node with its members."""
        order = np.argsort(nodes)
        nodes, members, bounds = (
            nodes[order],
            members[order],
            find_run_bounds(nodes[order]),
        )
        sizes = np.diff(bounds)
        is_leaf = sizes <= self.trees.leaf_size
        self._compare(
            members,
            (np.repeat(sizes, sizes) - 1 - positions_within_runs(sizes))
            * np.repeat(is_leaf, sizes),
        )
        for start, end in zip(bounds[:-1][~is_leaf], bounds[1:][~is_leaf]):
            yield nodes[start], members[start:end]

    def _branched(
        self, node: np.uint64, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a node's children and their members. Members that do not branch are compared with all the others."""
        counts = self.counts[members]
        member_idx = np.repeat(np.arange(len(members)), counts)
        encoded = pa.array(
            self.deviations[
                self.starts[members][member_idx] + positions_within_runs(counts)
            ]
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        children = splitmix64_finalize(
            splitmix64_finalize(encoded.dictionary.to_numpy()) + node
        )
        is_rare = (_RARITY_DIVISOR * np.bincount(codes) <= len(members))[codes]
        n_rare = np.bincount(member_idx[is_rare], minlength=len(members))
        surplus = n_rare - self.trees.slack(self.sizes[members])
        can_branch = surplus > _MIN_SURPLUS * n_rare
        cutoff = np.zeros(len(members))
        cutoff[can_branch] = (
            2
            * _SHARED_CHILDREN
            * _DRAWS
            / (surplus[can_branch] + surplus[can_branch].min(initial=np.inf))
        )
        selected = np.flatnonzero(
            is_rare
            & ((children % np.uint64(_DRAWS)).astype(float)[codes] < cutoff[member_idx])
        )
        if (np.bincount(codes[selected]) ** 2).sum() >= np.count_nonzero(
            can_branch
        ) ** 2:
            can_branch[:], selected = False, selected[:0]
        order = np.argsort(can_branch)
        self._compare(
            members[order], np.arange(len(members))[::-1] * ~can_branch[order]
        )
        return children[codes[selected]], members[member_idx[selected]]

    def _compare(self, members: np.ndarray, n_candidates: np.ndarray) -> None:
        """Compare each member with the next ``n_candidates`` members, and merge the components of matching pairs."""
        active = np.flatnonzero(n_candidates)
        batch_ids = (
            np.cumsum(n_candidates[active]) * self.sketches.shape[1] // _WORDS_PER_BATCH
        )
        for start, end in pairwise(find_run_bounds(batch_ids)):
            counts = n_candidates[active[start:end]]
            positions = np.repeat(active[start:end], counts)
            left = members[positions]
            right = members[positions + 1 + positions_within_runs(counts)]
            roots_differ = self.roots[left] != self.roots[right]
            left = left[roots_differ]
            right = right[roots_differ]
            diff_bits = np.bitwise_count(
                self.sketches.take(left, axis=0) ^ self.sketches.take(right, axis=0)
            )
            may_match = self._within_slack(
                diff_bits.sum(axis=1, dtype=np.int64), left, right
            )
            for pair in zip(left[may_match].tolist(), right[may_match].tolist()):
                self._confirm(*pair)

    def _confirm(self, left: int, right: int) -> None:
        min_root, max_root = sorted((self.roots[left], self.roots[right]))
        if min_root != max_root:
            deviation_sets = (
                self.deviations[self.starts[member] :][: self.counts[member]]
                for member in (left, right)
            )
            if self._within_slack(
                len(np.setxor1d(*deviation_sets, assume_unique=True)), left, right
            ):
                self.roots[self.roots == max_root] = min_root

    def _within_slack(self, n_different, left, right):
        percent = self.trees.min_percent
        return (100 + percent) * n_different <= (100 - percent) * (
            self.sizes[left] + self.sizes[right]
        )
