"""Quality filtering: fixed length and repetition thresholds, then robust outlier detection within peer groups.

A peer group is the set of documents with the same language and source. Its mean and covariance are estimated with the
minimum covariance determinant (MCD), so low-quality documents do not inflate the estimated spread. Everything is
implemented with column expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    asin,
    col,
    explode,
    first,
    get,
    lag,
    least,
    length,
    lit,
    log,
    log1p,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from pagesheaf.functions.expressions import let
from pagesheaf.llm.documents import (
    WORD_PATTERN,
    join_metadata,
    deduplicate_by_doc_id,
    text_or_empty,
    window_hashes,
    split_words,
)
from pagesheaf.llm.robust_covariance import average_estimates, fit_mcd, squared_distance
from pagesheaf.operators.skew import join_small_lookup, repartition_if_small
from pagesheaf.scratch import checkpoint, staged

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8

_DIGITS_AND_PUNCTUATION = r"[!-@\[-`{-~]"

# Minimum standard deviation of each feature in _build_features. Clean prose has almost no symbols or repetition, so
# without a floor a single occurrence would produce an infinite distance.
_MIN_FEATURE_SCALES = (0.04, 0.025, 0.025, 0.03, 0.045, 0.15)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute the per-document counts used by the quality rules, keeping ``doc_id``, ``lang`` and ``source``.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts lines that contain a word and duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by repeated 8-grams, including the first occurrence.
    """
    return _compute_statistics(deduplicate_by_doc_id(docs, "text", "lang", "source"))


def _compute_statistics(docs: DataFrame) -> DataFrame:
    text, words, hashes, marks = map(col, ("text", "words", "hashes", "marks"))
    df = repartition_if_small(
        docs.select("doc_id", "text", "lang", "source")
    ).withColumn("text", text_or_empty())
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _count_ascii(marks, SYMBOLS),
        "n_dup_lines": let(
            lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(words, hashes),
        "n_distinct_words": size(array_distinct(hashes)),
        "n_capitals": _count_ascii(marks, "[A-Z]"),
        "n_nonletters": _count_ascii(marks, _DIGITS_AND_PUNCTUATION),
    }
    columns = [count.cast("bigint").alias(name) for name, count in counts.items()]
    # Strip lowercase letters and whitespace once, so the counts of rarer characters scan a much shorter string.
    df = df.withColumns(
        {"words": split_words(text), "marks": regexp_replace(text, "[^!-`{-~]+", "")}
    )
    df = df.withColumn("hashes", transform(words, lambda word: xxhash64(word)))
    return df.select("doc_id", "lang", "source", *columns)


@dataclass(frozen=True)
class QualityRules:
    """Rejects documents that are too short, too repetitive, or further than ``max_distance`` from their peer group.

    The Mahalanobis distance uses an estimate fitted to the most concentrated ``support`` fraction of the peers that
    pass the fixed thresholds. Small groups give unreliable estimates, so each is shrunk towards the language estimate,
    which in turn is shrunk towards the corpus estimate. A group of ``n`` peers has weight
    ``n**2 / (n**2 + half_weight_peers**2)``. Text statistics have much heavier tails than a normal distribution, so the
    default ``max_distance`` is well above the usual chi-square quantiles.

    Edge cases are handled as described in :mod:`pagesheaf.llm.documents`, so a null or empty text fails as too short.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_distance: float = 10.0
    support: float = 0.75
    half_weight_peers: float = 50

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return :func:`compute_text_statistics` plus ``base_failed``, ``kept``, ``distance`` and ``peer_weight``.

        ``distance`` is null if and only if the document fails the fixed thresholds.
        """
        return self._verdicts(deduplicate_by_doc_id(docs, "text", "lang", "source"))

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass the quality rules, with all their columns."""
        docs = deduplicate_by_doc_id(docs)
        return join_metadata(
            docs, self._verdicts(docs).filter("NOT kept").select("doc_id"), "left_anti"
        )

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        too_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        with staged(_compute_statistics(docs)) as statistics:
            flagged = statistics.withColumn(
                "base_failed",
                (col("n_words") < max(self.min_words, 1)) | too_repetitive,
            )
            estimates = self._estimates(flagged.filter("NOT base_failed"))
            scored = join_small_lookup(
                flagged.withColumn("peers", _peer_group_ids()[0]),
                estimates,
                "peers",
                "doc_id",
                "left",
            )
            scored = scored.withColumn(
                "features", when(~col("base_failed"), _build_features())
            )
            scored = scored.withColumn(
                "distance", sqrt(squared_distance(len(_MIN_FEATURE_SCALES)))
            )
            is_kept = ~col("base_failed") & (col("distance") <= self.max_distance)
            return checkpoint(
                scored.select(
                    *flagged.columns, is_kept.alias("kept"), "distance", "peer_weight"
                )
            )

    def _estimates(self, statistics: DataFrame) -> DataFrame:
        """Fit an estimate per language and source, and shrink it towards the language and corpus estimates."""
        points = statistics.select(
            "doc_id",
            explode(_peer_group_ids()).alias("group"),
            _build_features().alias("features"),
        )
        with staged(points) as points:
            estimates = fit_mcd(points, "doc_id", _MIN_FEATURE_SCALES, self.support)
        peer_counts = statistics.groupBy("lang", "source").count()
        levels = peer_counts.select(
            _peer_group_ids()[0].alias("peers"),
            "count",
            posexplode(_peer_group_ids()).alias("width", "group"),
        )
        weight = (1 / (1 + (self.half_weight_peers / F.sum("count")) ** 2)).alias(
            "weight"
        )
        levels = checkpoint(levels)
        levels = join_small_lookup(
            levels,
            levels.groupBy("group").agg(weight).join(estimates, "group"),
            "group",
            "peers",
        )
        # Each level's weight applies to the share not assigned to finer levels. The corpus level gets the remainder.
        level_window = Window.partitionBy("peers").orderBy("width")
        remaining_share = (1 - lag("weight", 1, 0.0).over(level_window)) * (
            1 - lag("weight", 2, 0.0).over(level_window)
        )
        share = remaining_share * when(col("width") < 2, col("weight")).otherwise(1.0)
        weighted = levels.withColumns(
            {"share": share, "peer_weight": first("weight").over(level_window)}
        )
        return average_estimates(
            weighted, ["peers", "peer_weight"], len(_MIN_FEATURE_SCALES)
        )


def _peer_group_ids() -> Column:
    """Return the document's group ids from finest to coarsest: language and source, language, and corpus."""
    group_keys = (array("lang", "source"), array("lang"), array().cast("array<string>"))
    return array(*(xxhash64(to_json(key)) for key in group_keys))


def _build_features() -> Column:
    """Build features: log-scaled mean word length and vocabulary, and arcsine-sqrt ratios to stabilize variance."""
    n_chars = col("word_chars")
    n_words = col("n_words")
    ratios = [
        col(name) / n_chars for name in ("n_symbols", "n_capitals", "n_nonletters")
    ]
    ratios.append(col("n_repeat_words") / n_words)
    lexical_diversity = log1p("n_distinct_words") / log1p(n_words)
    return array(
        log(n_chars / n_words),
        lexical_diversity,
        *(asin(sqrt(ratio)) for ratio in ratios)
    )


def _count_ascii(text: Column, pattern: str) -> Column:
    return octet_length(text) - octet_length(regexp_replace(text, pattern, ""))


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count words covered by repeated n-grams. A fast hash check rules out most texts before the exact comparison."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def build_ngram(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("words"),
            start.alias("start"),
        )

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, i - 1)["words"], get(ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    exact_count = let(
        let(sort_array(transform(starts, build_ngram)), find_repeated_starts),
        count_covered_words,
    )
    all_distinct = (
        size(array_distinct(window_hashes(hashes, REPEAT_WINDOW)))
        == size(words) - REPEAT_WINDOW + 1
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(all_distinct, 0)
        .otherwise(exact_count)
    )
