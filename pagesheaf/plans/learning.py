"""Queries that learn languages, categories and keywords from the data. Models are saved to ``output_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_extract, size, when

from pagesheaf.defaults import MIN_CONTENT_LENGTH
from pagesheaf.functions.text import content_hash, lower_case, normalize, strip_space
from pagesheaf.jobs.learn import train_and_predict
from pagesheaf.operators.language import passes_language
from pagesheaf.operators.pages import first_fetches, parse_pages
from pagesheaf.operators.skew import join_small_lookup
from pagesheaf.operators.text_classifier import LETTER_GROUPS, WORDS
from pagesheaf.operators.themes import cluster_themes, find_distinctive_words
from pagesheaf.plans import settings
from pagesheaf.schemas import ARTICLES, DOCUMENTS
from pagesheaf.sources.tables import InputTables


def learn_language_id(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a language detector on labelled documents and predict the language of every document."""
    documents = InputTables(spark, data_dir).read_spread(DOCUMENTS)
    texts = documents.select("doc_id", "lang", normalize(col("text")).alias("content"))
    texts = texts.withColumn("hash", content_hash(col("content")))
    predictions = train_and_predict(
        texts, "lang", LETTER_GROUPS, output_dir, MIN_CONTENT_LENGTH
    )
    return predictions.select(
        "doc_id", "held_out", _language_unless_empty().alias("predicted")
    )


def learn_page_language_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the English-only filter on Content-Language labels, to cover languages without a function-word list."""
    pages = first_fetches(
        parse_pages(InputTables(spark, data_dir).fetches_to_parse())
    ).filter("usable")
    primary_lang = lower_case(
        strip_space(regexp_extract("content_language", "^[^-,]*", 0))
    )
    texts = pages.select(
        "url", nullif(primary_lang, lit("")).alias("header_lang"), "content", "hash"
    )
    predictions = train_and_predict(
        texts, "header_lang", LETTER_GROUPS, output_dir, MIN_CONTENT_LENGTH
    )
    predictions = predictions.select(
        "url", "header_lang", "held_out", _language_unless_empty().alias("predicted")
    )
    return predictions.withColumn("passes", passes_language(col("predicted")))


def learn_article_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the stored articles and predict a category for every article."""
    tables = InputTables(spark, data_dir)
    known_categories = (
        settings.taxonomy(tables)
        .categories()
        .withColumn("known_category", col("category"))
    )
    articles = join_small_lookup(
        tables.read_spread(ARTICLES), known_categories, "category", "url", "left"
    )
    texts = articles.select("url", "known_category", "content", "hash")
    predictions = train_and_predict(texts, "known_category", WORDS, output_dir)
    return predictions.select("url", "known_category", "held_out", "predicted")


def suggest_keywords(
    spark: SparkSession, data_dir: str, per_category: int = 20
) -> DataFrame:
    """Suggest the most distinctive terms for each category that are not yet in the taxonomy."""
    tables = InputTables(spark, data_dir)
    return find_distinctive_words(
        tables.read_spread(ARTICLES), settings.taxonomy(tables), per_category
    )


def cluster_uncategorized(
    spark: SparkSession, data_dir: str, n_themes: int = 8
) -> DataFrame:
    """Cluster the articles that match no keyword, to find candidates for new categories."""
    tables = InputTables(spark, data_dir)
    articles = settings.taxonomy(tables).with_hits(tables.read(ARTICLES))
    return cluster_themes(articles.filter(size("hits") == 0), n_themes)


def _language_unless_empty() -> Column:
    """Return the predicted language, or null for empty content, where it would only reflect the model's prior."""
    return when(col("content_length") > 0, col("predicted"))
