"""Mix sources according to target weights, using subset sum to match word budgets exactly.

Each source's target is met with full epochs plus a sample for the remainder. The sample is stratified by exact
document length: most of it is allocated proportionally across lengths, and a bounded knapsack over the remaining
counts fills the rest of the budget. A seeded hash determines which documents of each length are selected.

Each task sees only one source's length histogram, which has at most ``sqrt(2 * n_words)`` entries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from pagesheaf.llm.arrays import positions_within_runs
from pagesheaf.llm.documents import (
    join_metadata,
    deduplicate_by_doc_id,
    text_or_empty,
    unique_column_name,
    split_words,
)
from pagesheaf.operators.ordering import with_position, with_prefix_sums
from pagesheaf.operators.skew import join_small_lookup, repartition_if_small
from pagesheaf.scratch import checkpoint, ship_library, staged

# Progressively larger parts of the budget are reserved for the knapsack until it finds an exact fit.
_KNAPSACK_BUDGETS = (2**13, 2**16, 2**19, 2**22)


@dataclass(frozen=True)
class SourceMixer:
    """Samples ``share`` of the total corpus size, allocated across sources by weight.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence of weights is instead assigned round-robin
    to the sources in code point order, nulls last. Each source is capped at ``max_epochs`` epochs, and any excess is
    redistributed to the other sources by weight. Sizes are word counts unless a method is given a ``size`` column,
    such as token counts, in which null and negative values are treated as 0. See :mod:`pagesheaf.llm.documents` for
    how nulls and duplicate IDs are handled.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share) < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mix needs weights, a share that is not negative and at least one epoch"
            )

    def plan(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        """Return the sampling plan as ``(doc_id, source, size, source_size, target, copies, taken, shortfall)``.

        ``copies`` is the number of times the document is sampled. ``shortfall`` is the source's rounded target minus
        its sampled size, and is negative on overshoot. It is 0 unless the documents, or those left to the knapsack,
        have no subset of the required size.
        """
        return self._plan(
            (
                deduplicate_by_doc_id(docs, "text", "source")
                if size is None
                else deduplicate_by_doc_id(docs)
            ),
            size,
        )

    def apply(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        """Return the mixed dataset, with all input columns and one row per sampled copy of each document."""
        docs = deduplicate_by_doc_id(docs)
        copies_column = unique_column_name(docs, "copies")
        copy_counts = checkpoint(
            self._plan(docs, size)
            .filter("copies > 0")
            .select("doc_id", col("copies").alias(copies_column))
        )
        return (
            join_metadata(docs, copy_counts)
            .withColumn(copies_column, explode(sequence(lit(1), copies_column)))
            .drop(copies_column)
        )

    def _plan(self, docs: DataFrame, size: Column | None) -> DataFrame:
        ship_library(docs.sparkSession)
        size = (
            F.size(split_words(text_or_empty()))
            if size is None
            else greatest(size, lit(0))
        )
        doc_sizes = repartition_if_small(docs).select(
            "doc_id", "source", size.cast("bigint").alias("size")
        )
        with staged(doc_sizes) as rows:
            sort_keys = ["source", "size", xxhash64(lit(self.seed), "doc_id"), "doc_id"]
            rows = with_position(rows, sort_keys, "rank")
        # Wrap the source in a struct to make the join key null-safe.
        histogram = rows.groupBy(struct("source").alias("origin"), "size").agg(
            count("*"), F.min("rank")
        )
        histogram = checkpoint(histogram.toDF("origin", "size", "count", "first_rank"))
        histogram = join_small_lookup(
            histogram, self._targets(histogram), "origin", "size"
        )
        allocations = histogram.withColumns(
            dict.fromkeys(("epochs", "quota", "shortfall"), lit(0).cast("bigint"))
        )
        allocations = histogram.groupBy("origin").applyInArrow(
            lambda group: self._fit(group), allocations.schema
        )

        quotas = allocations.withColumn("kind", struct("origin.source", "size")).drop(
            "origin", "size", "count"
        )
        rows = join_small_lookup(
            rows.withColumn("kind", struct("source", "size")), quotas, "kind", "doc_id"
        )
        copies = col("epochs") + (col("rank") < col("first_rank") + col("quota")).cast(
            "bigint"
        )
        sampled_size = (copies * col("size")).alias("taken")
        columns = (
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
            sampled_size,
            "shortfall",
        )
        return rows.select(*columns)

    def _targets(self, histogram: DataFrame) -> DataFrame:
        """Compute per-source targets by water-filling and return ``(origin, source_size, target)``.

        Each target is the source's weight times a common scale factor, capped at the source's limit. Sources saturate
        in order of limit per weight, so the scale is the maximum ratio of remaining budget to remaining weight over
        all prefixes of that order.
        """
        sources = self._weighted(
            histogram.groupBy("origin").agg(
                F.sum(expr("size * count")).alias("source_size")
            )
        )
        sources = checkpoint(
            sources.withColumn("limit", self.max_epochs * col("source_size"))
        )
        total_size, total_weight = (
            total or 0
            for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
        )
        sort_keys = [try_divide("limit", "weight"), "origin"]
        ranked = with_prefix_sums(
            sources.filter("weight > 0"),
            sort_keys,
            {"spent": "limit", "weight_spent": "weight"},
        )
        candidate_scales = try_divide(
            self.share * total_size - col("spent"), total_weight - col("weight_spent")
        )
        scale = ranked.agg(F.max(candidate_scales)).first()[0] or 0.0
        return sources.select(
            "origin",
            "source_size",
            least("limit", scale * col("weight")).alias("target"),
        )

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            weight_rows = [
                ((source,), float(weight)) for source, weight in self.weights.items()
            ]
            weights = sources.sparkSession.createDataFrame(
                weight_rows, "origin struct<source: string>, weight double"
            )
            return sources.join(weights, "origin", "left").fillna(0.0, "weight")
        weight_index = (col("turn") % len(self.weights)).cast("int")
        ranked = with_position(
            sources, [asc_nulls_last("origin.source")], "turn", start=0
        )
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in self.weights])[weight_index]
        ).drop("turn")

    def _fit(self, histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        epochs, budget = divmod(
            round(histogram["target"][0].as_py()),
            histogram["source_size"][0].as_py() or 1,
        )
        quota = fit_budget(
            histogram["size"].to_numpy(),
            histogram["count"].to_numpy(),
            budget,
            self.seed,
        )
        allocations = histogram.append_column(
            "epochs", [np.full(len(histogram), epochs)]
        ).append_column("quota", [quota])
        return allocations.append_column(
            "shortfall",
            [np.full(len(histogram), budget - quota @ histogram["size"].to_numpy())],
        )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each size to select so that their total size is closest to ``budget``.

    ``sizes`` is sorted in ascending order, and ``counts`` holds the number of documents available for each size.
    """
    rng, candidates = np.random.default_rng(seed), []
    for knapsack_budget in _KNAPSACK_BUDGETS:
        base_quota = _allocate_proportionally(
            sizes, counts, max(budget - knapsack_budget, 0), rng
        )
        candidates.append(
            base_quota
            + _solve_knapsack(
                sizes, counts - base_quota, budget - int(base_quota @ sizes), rng
            )
        )
        if candidates[-1] @ sizes == budget or knapsack_budget >= budget:
            break
    return min(candidates, key=lambda quota: abs(quota @ sizes - budget))


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Allocate the same fraction of documents for every length, without exceeding ``budget``.

    Fractional counts use randomized rounding so that rare lengths are not underrepresented.
    """
    expected_counts = counts * (budget / max(int(counts @ sizes), 1))
    quota = expected_counts.astype(np.int64)
    remaining = budget - int(quota @ sizes)
    fractional = np.flatnonzero(expected_counts > quota)
    for size_index in fractional[
        np.argsort(rng.random(len(fractional)) / (expected_counts - quota)[fractional])
    ].tolist():
        if sizes[size_index] <= remaining:
            quota[size_index] += 1
            remaining -= sizes[size_index]
    return quota


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-size counts for the bounded subset sum closest to ``budget``, preferring the smaller sum on ties.

    Binary splitting turns each count into items of 1, 2, 4, ... documents. The DP table records the item that first
    reached each sum. Items are processed in seeded random order to avoid bias towards any length.
    """
    usable_counts = np.where(
        sizes > 0, np.minimum(counts, 2 * budget // np.maximum(sizes, 1)), 0
    )
    n_items = np.frexp(usable_counts)[1]
    size_indexes = np.repeat(np.arange(len(sizes)), n_items)
    powers = 2 ** positions_within_runs(n_items)
    docs_per_item = np.minimum(powers, usable_counts[size_indexes] - powers + 1)
    item_sizes = docs_per_item * sizes[size_indexes]

    reachable = np.zeros(2 * budget + 1, bool)
    backpointers = np.zeros(2 * budget + 1, np.int32)
    reachable[0] = True
    for item in rng.permutation(len(item_sizes)).tolist():
        if reachable[budget]:
            break
        new_sums = (
            np.flatnonzero(
                reachable[: -item_sizes[item]] > reachable[item_sizes[item] :]
            )
            + item_sizes[item]
        )
        reachable[new_sums], backpointers[new_sums] = True, item

    sums = np.flatnonzero(reachable)
    quota = np.zeros(len(sizes), np.int64)
    remaining = sums[np.argmin(np.abs(sums - budget))]
    while remaining:
        quota[size_indexes[backpointers[remaining]]] += docs_per_item[
            backpointers[remaining]
        ]
        remaining -= item_sizes[backpointers[remaining]]
    return quota
