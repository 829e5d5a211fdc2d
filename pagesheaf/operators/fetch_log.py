"""Filter a fetch log at scan time to avoid shuffling HTML and minimize the data read.

Fetches are first selected using narrow columns, including each row's source file. The HTML scan is then pruned to those
files and to the ``fetch_id`` ranges that contain a selected fetch. Logs are written in id order, so Parquet
statistics allow all other row groups and pages to be skipped.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_set,
    expr,
    shiftleft,
    shiftright,
)

from pagesheaf.operators.ordering import file_metadata, with_position_and_count
from pagesheaf.scratch import checkpoint

# Broadcasting this many ids, or 64-bit bitmap words, takes about 100 MB per executor.
MAX_BROADCAST_IDS = 3_000_000
MAX_RANGES = 64

_ID_BLOCK_BITS = 12
_WORD_BITS = 6

Prepare = Callable[[DataFrame], DataFrame]


def unchanged(fetches: DataFrame) -> DataFrame:
    return fetches


@dataclass(frozen=True)
class FetchLog:
    """Wraps a ``scan`` of rows with a ``fetch_id``. Only range pruning applies unless it is a direct file scan."""

    scan: DataFrame

    def located(self, *columns: str) -> DataFrame:
        """Select ``fetch_id``, a hash of the source file path as ``file``, and ``columns``."""
        return self.scan.select("fetch_id", expr(self._file).alias("file"), *columns)

    def pick(self, selected: DataFrame, prepare: Prepare = unchanged) -> DataFrame:
        """Read the ``selected`` fetches, given as rows from :meth:`located`, and apply ``prepare`` to them.

        If there are too many ids to broadcast, they are packed into 64-bit bitmaps. If those also exceed the limit,
        files are processed in batches so that each is still read once. Only a batch's prepared rows are checkpointed.
        """
        selected, count, pruned = self._pruned(
            selected.select("fetch_id", "file"), self._stretch_bits
        )
        if count <= MAX_BROADCAST_IDS:
            return prepare(
                pruned.join(
                    broadcast(selected.select("fetch_id")), "fetch_id", "left_semi"
                )
            )
        words = selected.groupBy("file", _word().alias("_word")).agg(
            bit_or(_fetch_id_bitmask()).alias("_bits")
        )
        words, n_words = with_position_and_count(
            words, ["file", "_word"], "place", start=0
        )
        batch_filters = [
            col("place").between(offset, offset + MAX_BROADCAST_IDS - 1)
            for offset in range(0, n_words, MAX_BROADCAST_IDS)
        ]
        prepared = (
            prepare(self._in_bitmap(words.filter(batch_filter)))
            for batch_filter in batch_filters
        )
        return reduce(
            DataFrame.union,
            map(checkpoint, prepared) if len(batch_filters) > 1 else prepared,
        )

    def _in_bitmap(self, words: DataFrame) -> DataFrame:
        first_ids = words.withColumn("fetch_id", shiftleft("_word", _WORD_BITS))
        words, _, pruned = self._pruned(first_ids, max(self._stretch_bits, _WORD_BITS))
        with_file_hash = pruned.withColumn("_in_file", expr(self._file))
        is_set = (
            (col("_word") == _word())
            & expr("file = _in_file")
            & (col("_bits").bitwiseAND(_fetch_id_bitmask()) != 0)
        )
        return with_file_hash.join(
            broadcast(words.select("file", "_word", "_bits")), is_set, "left_semi"
        ).drop("_in_file")

    def _pruned(
        self, selected: DataFrame, block_bits: int
    ) -> tuple[DataFrame, int, DataFrame]:
        """Return ``selected`` checkpointed, its row count, and the scan pruned to its files and id blocks.

        The collected file list is no larger than the one Spark already holds for any scan of the log.
        """
        observation = Observation()
        block = shiftright("fetch_id", block_bits)
        metrics = (
            F.count("*").alias("n"),
            collect_set("file").alias("files"),
            collect_set(block).alias("ids"),
        )
        selected = checkpoint(selected.observe(observation, *metrics))
        count, files, blocks = map(observation.get.get, ("n", "files", "ids"))
        if not count:
            return selected, 0, self.scan.limit(0)
        file_filter = f"{self._file} IN ({', '.join(f'{file}L' for file in files)})"
        range_filter = " OR ".join(
            f"fetch_id >= {a}L AND fetch_id <= {b}L"
            for a, b in compute_id_ranges(blocks, block_bits)
        )
        return selected, count, self.scan.filter(file_filter).filter(range_filter)

    @cached_property
    def _file(self) -> str:
        return (
            "0L"
            if file_metadata(self.scan) is None
            else "xxhash64(_metadata.file_path)"
        )

    @cached_property
    def _stretch_bits(self) -> int:
        """Number of low bits to drop to map an id to its block, chosen so the log spans a few thousand blocks."""
        min_id, max_id = self.scan.agg(F.min("fetch_id"), F.max("fetch_id")).first()
        return (
            0
            if min_id is None
            else max((max_id - min_id).bit_length() - _ID_BLOCK_BITS, 0)
        )


def read_fetches_by_id(
    log: DataFrame, ids: DataFrame, at_most: int, prepare: Prepare = unchanged
) -> DataFrame:
    """Read fetches whose ``ids`` are scattered across the log and apply ``prepare``. ``at_most`` bounds the id count."""
    ids = ids.select("fetch_id")
    if at_most <= MAX_BROADCAST_IDS:
        return prepare(log.join(broadcast(ids), "fetch_id", "left_semi"))
    return FetchLog(log).pick(
        FetchLog(log).located().join(ids, "fetch_id", "left_semi"), prepare
    )


def compute_id_ranges(blocks: Iterable[int], block_bits: int) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` inclusive id ranges that cover ``blocks`` and exclude the widest gaps."""
    sorted_blocks = sorted(blocks)
    gaps = [
        (before, after)
        for before, after in pairwise(sorted_blocks)
        if after > before + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = [
        sorted_blocks[0],
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        sorted_blocks[-1],
    ]
    return [
        (first << block_bits, ((last + 1) << block_bits) - 1)
        for first, last in zip(bounds[::2], bounds[1::2])
    ]


def _word() -> Column:
    return shiftright("fetch_id", _WORD_BITS)


def _fetch_id_bitmask() -> Column:
    return expr(f"shiftleft(1L, int(fetch_id & {2**_WORD_BITS - 1}))")
