"""Approximate queries that use fixed-size sketches with a small, known error."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
)

from pagesheaf.functions import urls
from pagesheaf.functions.text import content_length
from pagesheaf.operators.pages import page_edges
from pagesheaf.operators.sketches import BloomFilter, frequent_counts
from pagesheaf.operators.stores import STORE_NAME_COLUMN, with_mirror_store
from pagesheaf.schemas import ARTICLES, FETCHES, VISITED
from pagesheaf.scratch import checkpoint, new_scratch_path
from pagesheaf.sources.tables import InputTables


def approx_link_targets_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct link targets per host, with a standard error below 1%."""
    edges = page_edges(InputTables(spark, data_dir).fetches_to_parse())
    by_host = (
        edges.withColumn("host", urls.host(col("dst")))
        .filter("host != ''")
        .groupBy("host")
    )
    sketches = by_host.agg(
        count("*").alias("n_links"), hll_sketch_agg("dst", lgConfigK=14).alias("sketch")
    )
    return sketches.select(
        "host",
        "n_links",
        least("n_links", hll_sketch_estimate("sketch")).alias("est_targets"),
    )


def approx_length_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 10, 50, 90, 99)
) -> DataFrame:
    """Estimate article length quantiles per category, with a rank error of at most 0.1%."""
    articles = with_mirror_store(InputTables(spark, data_dir).read(ARTICLES))
    lengths = percentile_approx(
        content_length(col("content")), [percent / 100 for percent in percents], 1000
    )
    store_stats = articles.groupBy(STORE_NAME_COLUMN).agg(
        count("*").alias("n_articles"), lengths.alias("lengths")
    )
    quantiles = explode(map_from_arrays(lit(list(percents)), "lengths")).alias(
        "percent", "est_length"
    )
    return store_stats.select(STORE_NAME_COLUMN, "n_articles", quantiles).select(
        STORE_NAME_COLUMN, "percent", "n_articles", "est_length"
    )


def approx_visited_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the fetched URLs against a Bloom filter of the visited URLs, saved in under two bytes per URL."""
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "visited-filter")
    BloomFilter.build(tables.read(VISITED), "url").save(output_dir)
    fetched_urls = tables.read(FETCHES).select("url").distinct()
    return BloomFilter.load(spark, output_dir).with_membership(
        fetched_urls, "url", "maybe_visited"
    )


def approx_frequent_targets(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the URLs that receive at least ``share`` of all links (heavy hitters), without counting every URL.

    Counts are underestimated by at most a quarter of that share, and no URL below three quarters of it is returned.
    """
    edges = page_edges(InputTables(spark, data_dir).fetches_to_parse())
    counts = checkpoint(frequent_counts(edges, "dst", counters=ceil(4 / share)))
    n_links = counts.filter("dst IS NULL").agg(F.sum("count")).first()[0] or 0
    frequent = counts.filter(
        col("dst").isNotNull() & (col("count") >= 0.75 * share * n_links)
    )
    return frequent.withColumnRenamed("count", "est_links")
