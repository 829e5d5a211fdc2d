"""Queries that classify stored articles by keywords and evaluate the taxonomy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    size,
)

from pagesheaf.functions.text import mark_word_boundaries
from pagesheaf.operators.taxonomy import Taxonomy, best_category, category_scores
from pagesheaf.plans import settings
from pagesheaf.schemas import ARTICLES
from pagesheaf.sources.tables import InputTables


def classify_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored article its highest-scoring category in the configured taxonomy."""
    tables = InputTables(spark, data_dir)
    return (
        settings.taxonomy(tables)
        .classify(tables.read_spread(ARTICLES))
        .select("url", "category", "score")
    )


def classify_default_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored article its highest-scoring category in the built-in taxonomy."""
    articles = InputTables(spark, data_dir).read_spread(ARTICLES)
    return Taxonomy.default(spark).classify(articles).select("url", "category", "score")


def keyword_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored article against every category and list the keywords that matched."""
    tables = InputTables(spark, data_dir)
    taxonomy = settings.taxonomy(tables)
    scored = taxonomy.for_each_category(
        taxonomy.with_hits(tables.read_spread(ARTICLES)).select("url", "hits")
    )
    category_hits = F.filter("hits", lambda hit: hit["category"] == col("category"))
    return scored.withColumn("keywords", category_hits["keyword"]).select(
        "url",
        "category",
        size("keywords").alias("score"),
        array_join("keywords", "|").alias("matched"),
    )


def keyword_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles in which each keyword matches, matches as a whole word, and determines the category."""
    tables = InputTables(spark, data_dir)
    taxonomy = settings.taxonomy(tables)
    articles = taxonomy.with_hits(tables.read_spread(ARTICLES))
    articles = articles.withColumn("winner", best_category(col("hits"))["category"])
    articles = articles.withColumn("marked", mark_word_boundaries(col("content")))
    # An inner explode would make Spark repeat the keyword search, just to drop articles without a hit.
    hits = articles.select(
        "marked", "hits", "winner", explode_outer("hits").alias("hit")
    )
    winner_without_hit = best_category(
        F.filter("hits", lambda other: other != col("hit"))
    )["category"]
    counts = hits.groupBy("hit.category", "hit.keyword").agg(
        count("*").alias("n_articles"),
        count_if(
            col("marked").contains(mark_word_boundaries(col("hit.keyword")))
        ).alias("n_whole_word"),
        count_if(winner_without_hit != col("winner")).alias("n_decisive"),
    )
    return taxonomy.table.join(counts, ["category", "keyword"], "left").fillna(0)


def category_tie_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles classified by tie-break for each pair of winning and losing categories."""
    tables = InputTables(spark, data_dir)
    articles = settings.taxonomy(tables).with_hits(tables.read_spread(ARTICLES))
    scored = articles.select(category_scores(col("hits")).alias("scores")).withColumn(
        "best", array_max("scores")
    )
    top_categories = F.filter(
        "scores", lambda entry: entry["score"] == col("best.score")
    )["category"]
    # The winner is one of the top categories, so its self-pair holds its total number of wins.
    pairs = scored.select(
        col("best.category").alias("winner"), explode(top_categories).alias("loser")
    )
    counts = pairs.groupBy("winner", "loser").agg(count("*").alias("n_articles"))
    total_wins = F.max("n_articles").over(Window.partitionBy("winner"))
    # Use a null-safe comparison, or Spark would infer a not-null filter and repeat the keyword search for it.
    return counts.withColumn("share_of_wins", col("n_articles") / total_wins).filter(
        "winner IS DISTINCT FROM loser"
    )
