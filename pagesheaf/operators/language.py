"""Language identification by counting function words."""

from collections import defaultdict
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    lit,
    size,
    struct,
)

from pagesheaf import defaults
from pagesheaf.functions.expressions import let
from pagesheaf.functions.text import tokenize
from pagesheaf.operators.skew import salted_join
from pagesheaf.operators.terms import TermTable, join_by_text_key, deduplicate_texts


class LanguageDetector(Protocol):
    """Detector interface for the quality gate: word lists, ``KnownLanguages`` or a trained ``TextClassifier``."""

    def identify(self, df: DataFrame, content: Column) -> DataFrame:
        """Set ``lang`` to the language of normalised ``content``, or null if it is unknown."""


class FunctionWords(TermTable):
    """Function words (stop words) used to identify each language. A word may belong to several languages."""

    COLUMNS = ("lang", "word")
    TERM = "word"

    @classmethod
    def default(cls, spark: SparkSession) -> "FunctionWords":
        """Return the built-in word lists for German, English, Spanish and French."""
        return cls.of(
            spark,
            [
                (lang, word)
                for lang, words in defaults.FUNCTION_WORDS.items()
                for word in words
            ],
        )

    def identify(self, df: DataFrame, content: Column) -> DataFrame:
        """Set ``lang`` to the language with the most matches in normalised ``content`` and ``n_hits`` to their count.

        Ties are broken by the lowest language code. If no function word matches, ``lang`` is null and ``n_hits`` is 0.
        """
        if self.inline_entries is None:
            ranked = self._rank_by_join(df, content)
        else:
            ranked = df.withColumn("_leader", self._leader(content))
        result_columns = {
            "lang": col("_leader.lang"),
            "n_hits": coalesce(-col("_leader.minus_hits"), lit(0)),
        }
        return ranked.withColumns(result_columns).drop("_leader")

    def _leader(self, content: Column) -> Column:
        words_by_lang = defaultdict(list)
        for lang, word in self.inline_entries:
            words_by_lang[lang].append(word)

        def build_sort_key(hits: Column, lang: str) -> Column:
            return _language_sort_key(
                size(F.filter(hits, lambda word: word.isin(words_by_lang[lang]))),
                lit(lang),
            )

        unknown_key = _language_sort_key(lit(0), lit(None).cast("string"))
        vocabulary = sorted({word for _, word in self.inline_entries if word})
        return let(
            F.filter(tokenize(content), lambda word: word.isin(vocabulary)),
            lambda hits: array_min(
                array(
                    unknown_key, *(build_sort_key(hits, lang) for lang in words_by_lang)
                )
            ),
        )

    def _rank_by_join(self, df: DataFrame, content: Column) -> DataFrame:
        keyed_df, texts = deduplicate_texts(df, coalesce(content, lit("")))
        words = texts.select(
            "_text_key", explode(tokenize(col("_text"))).alias("word")
        ).filter("word != ''")
        scores = (
            salted_join(words, self.table, "word", "_text_key")
            .groupBy("_text_key", "lang")
            .count()
        )
        top_language = F.min(_language_sort_key(col("count").cast("int"), col("lang")))
        return join_by_text_key(
            keyed_df, scores.groupBy("_text_key").agg(top_language.alias("_leader"))
        )


def passes_language(
    lang: Column, allowed_languages: Sequence[str] = defaults.LANGUAGES
) -> Column:
    """Return whether text in ``lang`` may be stored. An unknown (null) language passes the check."""
    return coalesce(lang.isin(*allowed_languages), lit(True))


def _language_sort_key(n_hits: Column, lang: Column) -> Column:
    """Build a sort key: hit count descending, then language code. A null language sorts first among zero counts."""
    return struct((-n_hits).alias("minus_hits"), lang.alias("lang"))
