"""The quality gate, which checks language, duplicate content, source and length, in that order."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, when

from pagesheaf import defaults
from pagesheaf.functions import urls
from pagesheaf.functions.timestamps import timestamp_literal
from pagesheaf.operators.language import LanguageDetector, passes_language
from pagesheaf.operators.pages import (
    first_fetches,
    links_column,
    parse_pages,
    title_column,
)
from pagesheaf.operators.skew import salted_join
from pagesheaf.operators.taxonomy import Taxonomy
from pagesheaf.operators.whitelist import Whitelist
from pagesheaf.schemas import ARTICLE_COLUMNS

VISITED_BEFORE = "Visited"
FAILED = "Failed"
LANGUAGE = "Language"
DUPLICATE = "Duplicate"
SOURCE = "Source"
SHORT = "Short"
ACCEPTED = "Accepted"
REASONS = (FAILED, LANGUAGE, DUPLICATE, SOURCE, SHORT, ACCEPTED)

# The page columns required by with_verdicts().
CHECK_COLUMNS = (
    "hash",
    "usable",
    "right_language",
    "trusted",
    "long_enough",
    "eligible",
)

_MIN_ORDER_VALUE = -(2**63)


@dataclass(frozen=True)
class QualityGate:
    """Row-level quality checks that do not depend on other pages."""

    whitelist: Whitelist
    detector: LanguageDetector
    min_length: int = defaults.MIN_CONTENT_LENGTH
    languages: Sequence[str] = defaults.LANGUAGES

    def checked_pages(
        self, fetches: DataFrame, *, title: bool = False, links: bool = False
    ) -> DataFrame:
        """Apply :meth:`checked_fetches` and keep the first fetch of each URL."""
        return first_fetches(self.checked_fetches(fetches, title=title, links=links))

    def checked_fetches(
        self, fetches: DataFrame, *, title: bool = False, links: bool = False
    ) -> DataFrame:
        """Parse every fetch and add the ``CHECK_COLUMNS``, ``lang`` and ``content_length``.

        A page is ``eligible`` if it passes all checks apart from deduplication. Ineligible pages are never stored or
        used for links, so only eligible ones keep their ``content`` and get ``title`` and ``links`` when requested.
        """
        pages = self.detector.identify(parse_pages(fetches), col("content"))
        pages = self.whitelist.with_gates(pages, urls.host(col("url")))
        pages = pages.withColumn("content_length", length("content")).select(
            "*",
            passes_language(col("lang"), self.languages).alias("right_language"),
            (col("content_length") >= self.min_length).alias("long_enough"),
        )
        pages = pages.withColumn(
            "eligible", expr("usable AND right_language AND trusted AND long_enough")
        )
        payload_columns = {"content": col("content")}
        if title:
            payload_columns["title"] = title_column()
        if links:
            payload_columns["links"] = links_column()
        pages = pages.withColumns(
            {
                name: when(col("eligible"), value)
                for name, value in payload_columns.items()
            }
        )
        return pages.drop("html", "title_source", "n_hits", "followable")


def with_verdicts(
    pages: DataFrame, order: str, stored_hashes: DataFrame | None = None
) -> DataFrame:
    """Add ``duplicate`` and ``reason`` as if the pages were checked sequentially in ``order``.

    Only accepted pages count for deduplication, and the first eligible page per hash is accepted unless the hash
    is in ``stored_hashes``. A page is thus a duplicate exactly if it follows the first stored or eligible occurrence,
    which one aggregation finds. Rows with null ``CHECK_COLUMNS`` count as failed. ``pages`` is read three times.
    """
    occurrences = pages.filter("eligible").select(
        "hash", col(order).alias("_claimed_at")
    )
    if stored_hashes is not None:
        occurrences = occurrences.unionByName(
            stored_hashes.select("hash", lit(_MIN_ORDER_VALUE).alias("_claimed_at"))
        )
    first_occurrences = occurrences.groupBy("hash").agg(
        F.min("_claimed_at").alias("_claimed_at")
    )

    is_duplicate = coalesce(col("_claimed_at") < col(order), lit(False))
    reason = (
        when(expr("usable IS NOT TRUE"), FAILED)
        .when(~col("right_language"), LANGUAGE)
        .when(is_duplicate, DUPLICATE)
        .when(~col("trusted"), SOURCE)
        .when(~col("long_enough"), SHORT)
        .otherwise(ACCEPTED)
    )
    joined = salted_join(pages, first_occurrences, "hash", order, "left")
    return joined.withColumns({"duplicate": is_duplicate, "reason": reason}).drop(
        "_claimed_at"
    )


def accepted(verdicts: DataFrame) -> DataFrame:
    """Return the rows that :func:`with_verdicts` marked as accepted."""
    return verdicts.filter(col("reason") == ACCEPTED)


def as_articles(pages: DataFrame, taxonomy: Taxonomy, run_time: datetime) -> DataFrame:
    """Convert accepted pages to the articles schema. Only these are classified, as no check depends on the category."""
    return (
        taxonomy.classify(pages)
        .withColumn("scraped_date", timestamp_literal(run_time))
        .select(*ARTICLE_COLUMNS)
    )
