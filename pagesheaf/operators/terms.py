"""Matching text against a table of settings, such as keywords or trusted hosts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property, reduce
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
)

from pagesheaf.functions.expressions import nested_literal, let
from pagesheaf.operators.automata import (
    AUTOMATON_BYTES,
    TermAutomaton,
    estimate_automaton_bytes,
)
from pagesheaf.operators.ordering import with_position_and_count, with_prefix_sums
from pagesheaf.operators.skew import salted_join
from pagesheaf.scratch import checkpoint

MAX_INLINE_ENTRIES = SLICE_ENTRIES = 5_000


class TermTable:
    """A set of entries, each with a term to match in text. The matching strategy depends on the measured table size.

    Up to ``max_inline`` entries are inlined as query literals. Larger tables are compiled into an automaton if it fits
    in ``max_automaton_bytes``. In both cases, matching is a projection in a single scan with no shuffle.
    Still larger tables are split across several automata, each requiring one pass over the distinct texts.
    """

    COLUMNS: ClassVar[tuple[str, ...]]
    TERM: ClassVar[str]
    MAX_INLINE: ClassVar[int] = MAX_INLINE_ENTRIES

    def __init__(
        self,
        table: DataFrame,
        max_inline: int | None = None,
        max_automaton_bytes: int = AUTOMATON_BYTES,
    ):
        table = table.select(*self.COLUMNS).dropna()
        max_inline = self.MAX_INLINE if max_inline is None else max_inline
        head = table.limit(max_inline + 1).collect()
        self.table = table.distinct()
        self.inline_entries = (
            sorted(set(map(tuple, head))) if len(head) <= max_inline else None
        )
        self._max_automaton_bytes = max_automaton_bytes

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        entries: Iterable[tuple[str, ...]],
        max_inline: int | None = None,
    ) -> Self:
        """Create a table from ``entries``, each a tuple in the order of ``COLUMNS``."""
        return cls(
            spark.range(1, numPartitions=1).select(inline(cls._as_array(entries))),
            max_inline,
        )

    def with_matches(
        self, df: DataFrame, text: Column, output_column: str
    ) -> DataFrame:
        """Add a sorted array of the entries whose term is a literal substring of ``text``, treating null as empty."""
        text = coalesce(text, lit(""))
        if self.inline_entries is not None:
            return df.withColumn(
                output_column, self._found_in(text, self.inline_entries)
            )
        if self._automaton is not None:
            return df.withColumn(output_column, self._automaton.found_in(text))
        keyed_df, texts = deduplicate_texts(df, text)
        entries = sort_array(collect_set(struct(*self.COLUMNS))).alias(output_column)
        matches = (
            self._matching_entries(checkpoint(texts)).groupBy("_text_key").agg(entries)
        )
        return join_by_text_key(keyed_df, matches).withColumn(
            output_column, coalesce(output_column, self._as_array([]))
        )

    @cached_property
    def _automaton(self) -> TermAutomaton | None:
        estimated_bytes = self.table.agg(
            F.sum(estimate_automaton_bytes(self.COLUMNS, self.TERM))
        ).first()[0]
        return (
            TermAutomaton(self.table, self.TERM)
            if estimated_bytes <= self._max_automaton_bytes
            else None
        )

    def _matching_entries(self, texts: DataFrame) -> DataFrame:
        """Return the ``_text_key`` and entry of every match, batching a table too large for one automaton."""
        sizes_df = self.table.withColumn(
            "_bytes", estimate_automaton_bytes(self.COLUMNS, self.TERM)
        )
        offsets_df = with_prefix_sums(
            sizes_df, [self.TERM, *self.COLUMNS], {"_before": "_bytes"}
        )
        batch_expr = floor(col("_before") / self._max_automaton_bytes)
        match_dfs = []
        for (batch_id,) in offsets_df.select(batch_expr).distinct().collect():
            automaton = TermAutomaton(
                offsets_df.filter(batch_expr == batch_id).select(*self.COLUMNS),
                self.TERM,
            )
            hits = texts.select(
                "_text_key", automaton.found_in(col("_text")).alias("hits")
            )
            match_dfs.append(checkpoint(hits.select("_text_key", inline("hits"))))
        return reduce(DataFrame.union, match_dfs)

    def _found_in(self, text: Column, entries: Iterable[tuple[str, ...]]) -> Column:
        entries = self._as_array(entries)
        return let(
            text,
            lambda text_value: F.filter(
                entries, lambda entry: text_value.contains(entry[self.TERM])
            ),
        )

    @classmethod
    def _as_array(cls, entries: Iterable[tuple[str, ...]]) -> Column:
        fields = ", ".join(f"{column}: string" for column in cls.COLUMNS)
        return nested_literal(
            [dict(zip(cls.COLUMNS, entry)) for entry in entries],
            f"array<struct<{fields}>>",
        )


def iter_slices(settings: DataFrame) -> Iterator[list[Row]]:
    """Yield the sorted rows of a settings table in batches of at most ``SLICE_ENTRIES``."""
    numbered, n_rows = with_position_and_count(
        settings, settings.columns, "_place", start=0
    )
    for start in range(0, n_rows, SLICE_ENTRIES):
        yield numbered.filter(
            col("_place").between(start, start + SLICE_ENTRIES - 1)
        ).drop("_place").collect()


def deduplicate_texts(df: DataFrame, text: Column) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a ``_text_key`` join key, and the distinct texts as ``(_text_key, _text)``."""
    keyed_df = checkpoint(
        df.withColumns(
            {"_text_key": sha2(text, 256), "_row": monotonically_increasing_id()}
        )
    )
    return keyed_df, keyed_df.select("_text_key", text.alias("_text")).dropDuplicates(
        ["_text_key"]
    )


def join_by_text_key(keyed_df: DataFrame, results: DataFrame) -> DataFrame:
    """Join one result per ``_text_key`` back to the keyed rows from :func:`deduplicate_texts`."""
    return salted_join(keyed_df, results, "_text_key", "_row", "left").drop(
        "_text_key", "_row"
    )
