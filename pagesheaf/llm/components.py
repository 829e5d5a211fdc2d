"""Connected components of documents, computed by merging the star graphs produced by separate tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, coalesce, collect_set, explode

from pagesheaf.operators.graph import connected_components
from pagesheaf.operators.skew import join_small_lookup
from pagesheaf.scratch import checkpoint

BRIDGES_PER_TASK = 1_000_000


def build_spanning_forest(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    """Link each non-root id to its component's minimum id. Edges ``(src, dst)`` index into the ascending ``ids``."""
    root = np.arange(len(ids))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    non_roots = np.flatnonzero(root != np.arange(len(ids)))
    return pa.record_batch({"doc_id": ids[non_roots], "other_id": ids[root[non_roots]]})


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(doc_id, root)`` for every document in ``edges``, where ``root`` is its component's minimum id.

    ``edges`` holds star graphs as produced by :func:`build_spanning_forest`. Most documents belong to one star and
    inherit the root of its centre. Documents in several stars create *bridges* between centres, and only that much
    smaller graph is searched: in a single task if its edge count is small enough, otherwise iteratively.
    """
    endpoints = edges.select(
        explode(array("doc_id", "other_id")).alias("doc_id"), "other_id"
    )
    members = checkpoint(
        endpoints.groupBy("doc_id").agg(collect_set("other_id").alias("centres"))
    )
    members = members.withColumn("centre", array_min("centres"))
    bridges = members.select(explode("centres").alias("other"), "centre").filter(
        "other != centre"
    )
    bridges = checkpoint(bridges.distinct())
    if bridges.count() <= BRIDGES_PER_TASK:
        roots = (
            bridges.coalesce(1)
            .groupBy()
            .applyInArrow(_search, "doc_id bigint, other_id bigint")
        )
    else:
        roots = connected_components(bridges)
    with_roots = join_small_lookup(
        members, roots.toDF("centre", "root"), "centre", "doc_id", "left"
    )
    return with_roots.select("doc_id", coalesce("root", "centre").alias("root"))


def _search(bridges: pa.Table) -> pa.Table:
    ids, endpoints = np.unique(
        [column.to_numpy() for column in bridges.columns], return_inverse=True
    )
    return pa.table(build_spanning_forest(ids, *endpoints.reshape(2, -1)))
