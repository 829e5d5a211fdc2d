"""A substring join between texts and a set of terms too large to fit on one machine.

A text that contains a term also contains all of the term's q-grams (substrings of length q). Each term is therefore
indexed by just one of them, its *signature*: the q-gram shared with the fewest other terms. The q-grams of the texts
are equi-joined to the signatures, and the few candidate pairs are verified exactly. A text produces up to one row per
character for each width in use, regardless of the number of terms or their lengths.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    flatten,
    length,
    lit,
    struct,
    substr,
    transform,
    when,
)

from pagesheaf.operators.skew import Lookup, salted_join

# Each term uses the largest q-gram width that does not exceed its length.
GRAM_WIDTHS = (8, 4, 1, 0)


@dataclass(frozen=True)
class Signatures:
    """A q-gram index: entries with a ``term`` and its signature ``_gram``, plus the ``widths`` of those q-grams."""

    entries: Lookup
    term: str
    widths: list[int]

    @classmethod
    def of(cls, entries: DataFrame, term_column: str) -> "Signatures":
        """Select and checkpoint the signature of each entry. ``entries`` must be distinct."""
        width = coalesce(
            *(when(length(term_column) >= width, width) for width in GRAM_WIDTHS)
        )
        grams = entries.withColumn(
            "_gram", explode(_char_ngrams(col(term_column), width))
        )
        gram_counts = salted_join(
            grams,
            grams.groupBy("_gram").agg(count("*").alias("_n_terms")),
            "_gram",
            term_column,
        )
        rarest_grams = gram_counts.groupBy(entries.columns).agg(
            F.min(struct("_n_terms", "_gram"))["_gram"].alias("_gram")
        )
        signatures = Lookup.of(rarest_grams)
        return cls(
            signatures,
            term_column,
            [
                row[0]
                for row in signatures.rows.select(length("_gram")).distinct().collect()
            ],
        )

    def probes(self, df: DataFrame, text_column: str) -> DataFrame:
        """Explode each row into one row per distinct ``_gram`` of ``text_column``."""
        grams = array(
            *(_char_ngrams(col(text_column), lit(width)) for width in self.widths)
        ).cast("array<array<string>>")
        return df.withColumn("_gram", explode(flatten(grams)))

    def candidates(self, df: DataFrame, text_column: str) -> DataFrame:
        """Join each row to the entries whose signature occurs in ``text_column``. Frequent q-grams cause no skew."""
        return self.entries.join_to(
            self.probes(df, text_column), "_gram", text_column
        ).drop("_gram")

    def contained_in(self, df: DataFrame, text_column: str) -> DataFrame:
        """Join each row to the entries whose term is a substring of ``text_column``."""
        return self.candidates(df, text_column).filter(
            col(text_column).contains(col(self.term))
        )


def _char_ngrams(text: Column, width: Column) -> Column:
    placeholders = array_repeat(lit(0), length(text) - width + 1)
    return array_distinct(
        transform(placeholders, lambda _, start: substr(text, start + 1, width))
    )
