"""Open-set language identification: rejects unknown languages without needing word lists or labels for them.

Plain function word counting picks the best listed language however poor the match, and accepts texts with no matches.
Here a language matches only if the text is mostly in its script and its function words occur at a frequency typical
of ordinary prose.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform_values,
    when,
)

from pagesheaf.functions.expressions import nested_literal, let
from pagesheaf.functions.scripts import count_letters, detect_scripts
from pagesheaf.functions.text import tokenize
from pagesheaf.operators.language import FunctionWords
from pagesheaf.operators.skew import salted_join
from pagesheaf.operators.terms import join_by_text_key, deduplicate_texts

log = logging.getLogger(__name__)

OTHER = "other"

# Languages with a nearly unique script, which can be identified without a word list.
UNIQUE_SCRIPTS = {
    "el": "Greek",
    "he": "Hebrew",
    "hy": "Armenian",
    "ka": "Georgian",
    "ko": "Hangul",
    "th": "Thai",
}


class KnownLanguages:
    """Classifies text as one of ``known_langs`` or as ``other``. Function words of other languages are ignored.

    A language's fifteen most common words make up about a quarter of its prose; at least ``min_share`` of a text's
    words must be listed function words. Short words also occur by chance in other languages (``a`` in Spanish and
    Hungarian, for example), so each word's contribution is capped at ``max_word_share``.
    """

    def __init__(
        self,
        function_words: FunctionWords,
        known_langs: Sequence[str],
        min_share: float = 0.08,
        max_word_share: float = 0.04,
    ):
        self._words = function_words
        self._min_share = min_share
        self._max_word_share = max_word_share
        self._table = function_words.table.filter(
            col("lang").isin(*known_langs) & (col("word") != "")
        )
        lang_scripts = self._table.select(
            "lang", explode(detect_scripts(col("word"))).alias("script")
        )
        self._listed = dict(
            lang_scripts.groupBy("lang")
            .agg(sort_array(collect_set("script")))
            .collect()
        )
        self._scripts = {
            lang: [UNIQUE_SCRIPTS[lang]]
            for lang in known_langs
            if lang in UNIQUE_SCRIPTS
        } | self._listed
        if missing := sorted(set(known_langs) - self._scripts.keys()):
            log.warning(
                "No text can be recognised as %s, for lack of function words",
                " or ".join(missing),
            )

    def identify(self, df: DataFrame, content: Column) -> DataFrame:
        """Set ``lang`` to the known language that best matches normalized ``content``, or ``other`` if none matches.

        ``lang`` is null if and only if the content has no letters. Ties go to the smallest language code.
        """
        content = coalesce(content, lit(""))
        script_sets = {" ".join(scripts): scripts for scripts in self._scripts.values()}
        counts = (
            count_letters(content, scripts).alias(name)
            for name, scripts in {"all": None, **script_sets}.items()
        )
        df = self._with_shares(df, content).withColumn("_letters", struct(*counts))
        letter_counts = col("_letters")

        def rank_language(lang: str) -> Column:
            share = (
                col("_shares")[lang] if lang in self._listed else lit(self._min_share)
            )
            is_match = (
                2 * letter_counts[" ".join(self._scripts[lang])] >= letter_counts["all"]
            ) & (share >= self._min_share)
            return when(
                is_match, struct((-share).alias("rank"), lit(lang).alias("lang"))
            )

        fallback = struct(lit(1.0).alias("rank"), lit(OTHER).alias("lang"))
        best_lang = array_min(array(fallback, *map(rank_language, self._scripts)))[
            "lang"
        ]
        return df.withColumn("lang", when(letter_counts["all"] > 0, best_lang)).drop(
            "_letters", "_shares"
        )

    def _with_shares(self, df: DataFrame, content: Column) -> DataFrame:
        """Add ``_shares``, a map from each listed language to its function word share, capped per word."""
        if self._words.inline_entries is None:
            return self._shares_by_join(df, content)
        words_by_lang = {
            lang: [
                word
                for word_lang, word in self._words.inline_entries
                if word_lang == lang
            ]
            for lang in self._listed
        }

        def compute_shares(words: Column) -> Column:
            def score_matches(matches: Column) -> Column:
                def add_word_share(acc: Column, word: Column) -> Column:
                    return acc + self._share(
                        size(matches) - size(array_remove(matches, word)), size(words)
                    )

                word_map = nested_literal(words_by_lang, "map<string, array<string>>")
                return transform_values(
                    word_map,
                    lambda _, lang_words: F.round(
                        aggregate(lang_words, lit(0.0), add_word_share), 12
                    ),
                )

            return let(
                F.filter(
                    words,
                    lambda word: word.isin(
                        *sorted(set().union(*words_by_lang.values()))
                    ),
                ),
                score_matches,
            )

        return df.withColumn(
            "_shares", let(array_remove(tokenize(content), ""), compute_shares)
        )

    def _shares_by_join(self, df: DataFrame, content: Column) -> DataFrame:
        keyed_df, texts = deduplicate_texts(df, content)
        texts = texts.withColumn("words", array_remove(tokenize(col("_text")), ""))
        occurrences = texts.select(
            "_text_key", size("words").alias("n_words"), explode("words").alias("word")
        )
        matches = salted_join(
            occurrences.groupBy(occurrences.columns).count(),
            self._table,
            "word",
            "_text_key",
        )
        share = F.round(F.sum(self._share(col("count"), col("n_words"))), 12).alias(
            "share"
        )
        shares = map_from_entries(collect_list(struct("lang", "share"))).alias(
            "_shares"
        )
        return join_by_text_key(
            keyed_df,
            matches.groupBy("_text_key", "lang")
            .agg(share)
            .groupBy("_text_key")
            .agg(shares),
        )

    def _share(self, count: Column, n_words: Column) -> Column:
        return least(count / greatest(n_words, lit(1)), lit(self._max_word_share))
