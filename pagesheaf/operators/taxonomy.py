"""Keyword-based content classification."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    get,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from pagesheaf import defaults
from pagesheaf.functions.expressions import nested_literal, let
from pagesheaf.operators.terms import TermTable, iter_slices


class Taxonomy(TermTable):
    """Categories and their keywords. A keyword counts once if it occurs anywhere, even inside a longer word."""

    COLUMNS = ("category", "keyword")
    TERM = "keyword"
    # Each inlined keyword costs one pass over the text. Above this limit, a single automaton pass is faster.
    MAX_INLINE = 200

    @classmethod
    def default(cls, spark: SparkSession) -> "Taxonomy":
        """Return the built-in agronomy taxonomy."""
        return cls.of(
            spark,
            [
                (category, word)
                for category, keywords in defaults.TAXONOMY.items()
                for word in keywords
            ],
        )

    def with_hits(self, df: DataFrame) -> DataFrame:
        """Add ``hits``, the sorted ``(category, keyword)`` entries that occur in ``content``."""
        return self.with_matches(df, col("content"), "hits")

    def classify(self, df: DataFrame) -> DataFrame:
        """Set ``category`` to the top-scoring category of ``content`` and ``score`` to its matched keyword count."""
        scored = self.with_hits(df).withColumn("_best", best_category(col("hits")))
        return scored.withColumns(
            {name: col("_best")[name] for name in ("category", "score")}
        ).drop("hits", "_best")

    def categories(self) -> DataFrame:
        """Return the distinct ``category`` values."""
        return self.table.select("category").distinct()

    def for_each_category(self, df: DataFrame) -> DataFrame:
        """Cross join ``df`` with every ``category`` without shuffling it, by exploding one batch of names at a time."""
        if self.inline_entries is None:
            batches = [
                [row.category for row in batch]
                for batch in iter_slices(self.categories())
            ]
        else:
            batches = [sorted({category for category, _ in self.inline_entries})]
        exploded_dfs = (
            df.withColumn("category", explode(nested_literal(names, "array<string>")))
            for names in batches
        )
        return reduce(DataFrame.union, exploded_dfs)


def category_scores(hits: Column) -> Column:
    """Count the sorted ``hits`` per category as ``array<struct<score, category>>``, omitting categories with none."""

    def run_length_encode(names: Column) -> Column:
        def score_runs(run_ends: Column) -> Column:
            scores = transform(
                run_ends,
                lambda end, index: end - coalesce(get(run_ends, index - 1), lit(-1)),
            )
            return zip_with(
                scores,
                run_ends,
                lambda n, end: struct(n.alias("score"), names[end].alias("category")),
            )

        end_indices = transform(
            names,
            lambda name, index: when(~name.eqNullSafe(get(names, index + 1)), index),
        )
        return let(F.filter(end_indices, lambda index: index.isNotNull()), score_runs)

    return let(hits["category"], run_length_encode)


def best_category(hits: Column) -> Column:
    """Return the top ``struct<score, category>``, breaking ties by greatest name, or Uncategorized without hits."""
    uncategorized = struct(
        lit(0).alias("score"), lit(defaults.UNCATEGORIZED).alias("category")
    )
    return coalesce(array_max(category_scores(hits)), uncategorized)
