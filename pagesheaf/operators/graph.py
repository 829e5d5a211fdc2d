"""Iterative link graph algorithms. Steps are checkpointed to shared storage to truncate lineage and allow recovery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
    when,
)

from pagesheaf.operators.skew import join_small_lookup, prefilter_by_keys, salted_join
from pagesheaf.scratch import bucketed, checkpoint, staged

EDGES_PER_SLICE = 100_000
LARGE_VISITED_THRESHOLD = 1_000_000

_LEVELS_PER_MERGE = 16
_STEPS_PER_CHECKPOINT = 4
_RESTART_NODE = "\x00restart"


def shortest_depths(
    start_urls: DataFrame,
    edges: DataFrame,
    visited_threshold: int = LARGE_VISITED_THRESHOLD,
) -> DataFrame:
    """Return ``(url, depth, via_url)`` for URLs reachable from ``start_urls`` (``url``) via ``edges`` (``src``, ``dst``).

    ``via_url`` is the smallest predecessor on a shortest path. Runs a breadth-first search until the frontier is
    empty. Edges are bucketed once and never reshuffled. Once ``visited_threshold`` URLs have been visited, the
    visited set is also only scanned, not shuffled, for the small frontiers in the graph's long tail.
    """
    null_url = lit(None).cast("string")
    frontier = checkpoint(
        start_urls.select("url")
        .distinct()
        .withColumns({"depth": lit(0), "via_url": null_url})
    )
    visited, n_visited, depth = frontier, 0, 0
    with bucketed(edges.select("src", "dst"), "src") as links:
        while n_new := frontier.count():
            n_visited, depth = n_visited + n_new, depth + 1
            if depth % _LEVELS_PER_MERGE == 0:
                visited = checkpoint(visited.hint("rebalance"))
            out_edges = links.join(
                frontier.select(col("url").alias("src")), "src", "left_semi"
            )
            by_target = out_edges.groupBy(col("dst").alias("url"))
            targets, known_urls = (
                by_target.agg(lit(depth).alias("depth"), F.min("src").alias("via_url")),
                visited,
            )
            if n_visited >= visited_threshold:
                targets = checkpoint(targets)
                known_urls = prefilter_by_keys(visited, targets.select("url"))
            frontier = checkpoint(targets.join(known_urls, "url", "left_anti"))
            visited = visited.union(frontier)
    return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the two-column ``edges``; a root is its component's minimum.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
    until each component is a star. The number of steps is logarithmic in the length of a chain.
    """
    endpoint_cols = edges.columns
    pairs = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    pairs = checkpoint(pairs.filter("node != root").distinct())
    while not _is_star_forest(pairs):
        large_star = _with_min_root(pairs, "root", "node").select(
            "node", coalesce("_lowest", "root").alias("root")
        )
        # Stage as a table: checkpoints propagate size estimates, which self-joins would square.
        with staged(large_star.distinct()) as pairs:
            neighbor = when(col("root") == col("_lowest"), col("node")).otherwise(
                col("root")
            )
            small_star = (
                _with_min_root(pairs, "node", "root")
                .select(neighbor, "_lowest")
                .toDF("node", "root")
            )
            pairs = checkpoint(small_star.distinct())
    return pairs


def _with_min_root(pairs: DataFrame, join_key: str, salt_col: str) -> DataFrame:
    min_roots = (
        pairs.groupBy("node")
        .agg(F.min("root").alias("_lowest"))
        .withColumnRenamed("node", join_key)
    )
    return salted_join(pairs, min_roots, join_key, salt_col, "left")


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = pairs.select(posexplode(array("node", "root")).alias("is_root", "end"))
    return (
        endpoints.groupBy("end")
        .agg(((F.min("is_root") == 0) & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def personalized_pagerank(
    edges: DataFrame,
    personalization: DataFrame,
    iterations: int,
    damping: float,
    edges_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Return ``(node, score)`` after ``iterations`` PageRank steps that start and restart from ``personalization``.

    ``edges`` has ``src``, ``dst`` and ``weight`` and is read several times. ``personalization`` has ``node`` and a
    ``share`` that sums to 1. Dangling nodes redistribute their entire score via restart. Unreached nodes are omitted.
    """
    transitions = _slice_hub_edges(
        checkpoint(_build_transitions(edges, personalization, damping)), edges_per_slice
    )
    with bucketed(transitions, "slice") as bucketed_edges:

        def propagate_scores(scored_edges: DataFrame) -> DataFrame:
            incoming_score = F.sum(col("score") * col("share")).alias("score")
            return scored_edges.groupBy(col("dst").alias("node"), "n_slices").agg(
                incoming_score
            )

        slice_keys = transform(
            sequence(lit(1), "n_slices"), lambda number: concat_ws(" ", "node", number)
        )
        scores = propagate_scores(
            bucketed_edges.filter(col("slice").startswith(_RESTART_NODE)).withColumn(
                "score", lit(1.0)
            )
        )
        for step in range(1, iterations + 1):
            if step % _STEPS_PER_CHECKPOINT == 0:
                scores = checkpoint(scores)
            scores = propagate_scores(
                bucketed_edges.join(
                    scores.select(explode(slice_keys).alias("slice"), "score"), "slice"
                )
            )
        return checkpoint(
            scores.filter(col("node") != _RESTART_NODE).select("node", "score")
        )


def _build_transitions(
    edges: DataFrame, personalization: DataFrame, damping: float
) -> DataFrame:
    """Build ``(src, dst, share)`` transitions with a virtual node that holds the restart probability mass.

    Every contribution to a node also credits the virtual node with the fraction that will restart in the next
    step. Each step then needs only one join and one sum, with no global aggregation in between.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    link_transitions = salted_join(edges, out_weights, "src", "dst").select(
        "src", "dst", (damping * col("weight") / col("total")).alias("share")
    )
    transitions = checkpoint(
        link_transitions.union(
            personalization.select(lit(_RESTART_NODE), "node", "share")
        )
    )
    with_dst_weights = salted_join(
        transitions, out_weights.withColumnRenamed("src", "dst"), "dst", "src", "left"
    )
    restart_share = col("share") * when(col("total").isNull(), 1.0).otherwise(
        1 - damping
    )
    return transitions.union(
        with_dst_weights.groupBy("src").agg(lit(_RESTART_NODE), F.sum(restart_share))
    )


def _slice_hub_edges(transitions: DataFrame, edges_per_slice: int) -> DataFrame:
    """Salt the outgoing edges of high-degree nodes into slices, and add each edge's target slice count."""
    slice_counts = transitions.groupBy("src").agg(
        ceil(count("*") / edges_per_slice).alias("n_slices")
    )
    hubs = slice_counts.filter("n_slices > 1")
    n_slices = coalesce("n_slices", lit(1))
    slice_key = concat_ws(" ", "src", pmod(F.hash("dst"), n_slices) + 1)
    by_source = join_small_lookup(transitions, hubs, "src", "dst", "left").select(
        slice_key.alias("slice"), "dst", "share"
    )
    by_target = join_small_lookup(
        by_source, hubs.withColumnRenamed("src", "dst"), "dst", "slice", "left"
    )
    return by_target.withColumn("n_slices", n_slices)
