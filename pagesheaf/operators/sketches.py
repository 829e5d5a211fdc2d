"""Sketches for approximate set membership and frequency counts on data too large to track exactly."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

BITS_PER_KEY = 14

_LANES = ("bits0", "bits1", "bits2", "bits3")
_BLOCK_BITS = 64 * len(_LANES)
_SPARE_BLOCKS = 16
_BLOCKS_PER_FILE = 2**20
_BLOCK_SCHEMA = ", ".join(f"{name} bigint" for name in ("block", *_LANES, "n_blocks"))


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. It has no false negatives, and about 0.3% false positives at 14 bits per key.

    Each key maps to eight bits in one 256-bit block, and each block is a table row. The filter is therefore built
    with one aggregation and probed with one equi-join, and it never has to fit on a single machine.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, df: DataFrame, key: str, bits_per_key: int = BITS_PER_KEY
    ) -> BloomFilter:
        """Build a filter from the values of the ``key`` column."""
        n_blocks = df.count() * bits_per_key // _BLOCK_BITS + _SPARE_BLOCKS
        lanes = [
            bit_or(mask).alias(lane) for lane, mask in zip(_LANES, _lane_masks(key))
        ]
        return cls(
            df.groupBy(_block(key, n_blocks).alias("block")).agg(*lanes), n_blocks
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BloomFilter:
        """Load the filter that :meth:`save` wrote to ``path``."""
        blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
        first_row = blocks.select("n_blocks").first()
        return cls(
            blocks.drop("n_blocks"), first_row[0] if first_row else _SPARE_BLOCKS
        )

    def save(self, path: str) -> None:
        """Write the filter to a new directory. Block ids are sorted and delta-encoded, so they take almost no space."""
        write_options = {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
        }
        partitioned = self.blocks.repartitionByRange(
            self.n_blocks // _BLOCKS_PER_FILE + 1, "block"
        )
        output_df = partitioned.sortWithinPartitions("block").withColumn(
            "n_blocks", lit(self.n_blocks).cast("bigint")
        )
        output_df.write.options(**write_options).parquet(path)

    def with_membership(self, df: DataFrame, key: str, flag_column: str) -> DataFrame:
        """Add a flag that is true for every ``key`` in the set, with occasional false positives."""
        probed = df.withColumn("block", _block(key, self.n_blocks)).join(
            self.blocks, "block", "left"
        )
        all_bits_set = reduce(
            and_,
            (
                col(lane).bitwiseAND(mask) == mask
                for lane, mask in zip(_LANES, _lane_masks(key))
            ),
        )
        return probed.select(
            *df.columns, coalesce(all_bits_set, lit(False)).alias(flag_column)
        )


def _block(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _lane_masks(key: str) -> list[Column]:
    """Return a two-bit mask per lane. Shifts use the low six bits of the distance, so each bit needs six hash bits."""
    digest = xxhash64(lit(1), key)

    def bit_mask(index: int) -> Column:
        shift = shiftrightunsigned(digest, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), shift)

    return [
        bit_mask(2 * lane).bitwiseOR(bit_mask(2 * lane + 1))
        for lane in range(len(_LANES))
    ]


def frequent_counts(df: DataFrame, key: str, counters: int) -> DataFrame:
    """Return ``(key, count)`` rows that undercount by at most ``N / (counters + 1)``; the null-key row holds ``N``.

    Each task keeps a Misra-Gries summary of at most ``counters`` keys, and only summaries are shuffled.
    Their errors add up to the stated bound (Agarwal et al., "Mergeable Summaries", 2012).
    """

    def summarize_partition(batches: Iterator) -> Iterator:
        import pandas as pd

        summary, total = pd.Series(dtype="int64"), 0
        for batch in batches:
            counts = batch[key].value_counts()
            total += int(counts.sum())
            summary = summary.add(counts, fill_value=0)
            if len(summary) > counters:
                summary -= summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > 0]
        yield pd.DataFrame(
            {key: [*summary.index, None], "count": [*summary.astype("int64"), total]}
        )

    summaries = df.select(key).mapInPandas(
        summarize_partition, f"{key} string, count bigint"
    )
    return summaries.groupBy(key).agg(F.sum("count").alias("count"))
