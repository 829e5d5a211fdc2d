"""Pair each document with its successor in id order, without a global sort of the texts."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lead,
    octet_length,
    posexplode,
    shiftright,
    struct,
)

from pagesheaf.functions.expressions import quoted
from pagesheaf.llm.documents import join_metadata
from pagesheaf.operators.ordering import with_position_and_count
from pagesheaf.scratch import checkpoint, shuffle_partitions

TASK_BYTES = 32 * 2**20

_BLOCK_BITS = 7


def with_next(docs: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Return each row as ``own`` and the row with the next ``doc_id`` as ``next``, wrapping around after the last.

    ``docs`` must have a ``text`` column and unique ids. Rows are shuffled once, in blocks of adjacent ids, into
    partitions of about ``task_bytes`` of text. The first row of each block is replicated to the previous block.
    Empty input produces empty output.
    """
    block = shiftright("doc_id", _BLOCK_BITS)
    text_bytes = F.sum(octet_length("text")).alias("bytes")
    block_stats = docs.groupBy(block.alias("block")).agg(
        F.min("doc_id").alias("doc_id"), text_bytes
    )
    block_stats, n_blocks = with_position_and_count(
        block_stats, ["block"], "turn", start=0
    )
    prev_blocks = block_stats.select(
        col("block").alias("lent_to"),
        ((col("turn") + 1) % max(n_blocks, 1)).alias("turn"),
    )
    boundary_ids = checkpoint(
        block_stats.join(prev_blocks, "turn").select("doc_id", "lent_to")
    )
    n_tasks = math.ceil((block_stats.agg(F.sum("bytes")).first()[0] or 0) / task_bytes)

    df = join_metadata(
        docs.select("doc_id", struct(*map(quoted, docs.columns)).alias("own")),
        boundary_ids,
        "left",
    )
    df = df.select(
        "doc_id",
        "own",
        posexplode(array_compact(array(block, "lent_to"))).alias("lent", "block"),
    )
    df = df.repartition(max(shuffle_partitions(docs.sparkSession), n_tasks), "block")
    next_row = lead("own").over(Window.partitionBy("block").orderBy("lent", "doc_id"))
    return df.withColumn("next", next_row).filter("lent = 0").select("own", "next")
