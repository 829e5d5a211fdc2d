"""Graph queries on pages, hosts and articles connected by links or shared content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
)

from pagesheaf.functions import responses, urls
from pagesheaf.operators.graph import (
    connected_components,
    personalized_pagerank,
    shortest_depths,
)
from pagesheaf.operators.ordering import with_position
from pagesheaf.operators.pages import first_fetches, link_edges, page_edges
from pagesheaf.operators.skew import first_per_key, salted_join
from pagesheaf.plans import settings
from pagesheaf.schemas import ARTICLE_WRITES, ARTICLES, FETCHES, START_URLS
from pagesheaf.scratch import checkpoint
from pagesheaf.sources.tables import InputTables


def dead_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dead link targets with the number of pages and hosts that still link to them."""
    tables = InputTables(spark, data_dir)
    statuses = first_fetches(tables.read(FETCHES)).select(
        col("url").alias("dst"), "http_status"
    )
    # Aggregate to one row per target first, so that a heavily linked target does not skew the join.
    targets = (
        page_edges(tables.fetches_to_parse())
        .groupBy("dst")
        .agg(
            count("*").alias("n_pages"),
            count_distinct(urls.host(col("src"))).alias("n_hosts"),
            F.min("src").alias("first_src"),
        )
    )
    return statuses.filter(responses.is_gone(col("http_status"))).join(targets, "dst")


def host_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page links into a weighted host graph."""
    edges = _with_hosts(page_edges(InputTables(spark, data_dir).fetches_to_parse()))
    return (
        edges.filter("src_host != '' AND dst_host != ''")
        .groupBy("src_host", "dst_host")
        .agg(
            count("*").alias("n_links"),
            count_distinct("src").alias("n_pages"),
            count_distinct("dst").alias("n_targets"),
        )
    )


def whitelist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the non-whitelisted hosts that accepted articles link to, as candidates for the whitelist."""
    tables = InputTables(spark, data_dir)
    quality_gate = settings.build_quality_gate(tables)
    pages = quality_gate.checked_pages(tables.fetches_to_parse(), links=True)
    edges = _with_hosts(
        link_edges(first_per_key(pages.filter("eligible"), ["hash"], "fetch_id"))
    )
    unlisted_edges = quality_gate.whitelist.with_gates(edges, col("dst_host")).filter(
        "dst_host != '' AND NOT followable"
    )
    host_stats = unlisted_edges.groupBy(col("dst_host").alias("host")).agg(
        count_distinct("src_host").alias("n_linking_hosts"),
        count_distinct("src").alias("n_linking_pages"),
        count_distinct("dst").alias("n_targets"),
    )
    return with_position(
        host_stats,
        [desc("n_linking_hosts"), desc("n_linking_pages"), "host"],
        "rank_no",
    )


def link_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reachable URL's minimum link depth from the start URLs, to help choose a depth limit."""
    tables = InputTables(spark, data_dir)
    edges = settings.whitelist(tables).keep_followable(
        page_edges(tables.fetches_to_parse()), urls.host(col("dst"))
    )
    return shortest_depths(tables.read(START_URLS), edges)


def host_trust_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run personalised PageRank on the host graph, seeded from the whitelist, to score unreviewed hosts."""
    trusted_hosts = settings.whitelist(InputTables(spark, data_dir)).table
    graph = host_link_graph(spark, data_dir).filter("src_host != dst_host")
    edges = checkpoint(
        graph.select("src_host", "dst_host", "n_links").toDF("src", "dst", "weight")
    )
    seed_weights = trusted_hosts.select(
        col("host").alias("node"), lit(1 / max(trusted_hosts.count(), 1)).alias("share")
    )
    scores = personalized_pagerank(edges, seed_weights, iterations, damping)
    hosts = (
        trusted_hosts.select(
            "host", lit(True).alias("trusted"), lit(0.0).alias("score")
        )
        .union(edges.select(explode(array("src", "dst")), lit(False), lit(0.0)))
        .union(scores.select("node", lit(False), "score"))
    )
    return hosts.groupBy("host").agg(
        bool_or("trusted").alias("trusted"), F.sum("score").alias("score")
    )


def article_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs connected by current or past content hashes, to trace moved and copied articles."""
    tables = InputTables(spark, data_dir)
    url_hashes = DataFrame.union(
        *(
            tables.read(name).select("url", "hash")
            for name in (ARTICLES, ARTICLE_WRITES)
        )
    )
    url_hashes = checkpoint(url_hashes.distinct())
    # Linking each URL to the minimum URL for its hash gives the same connected components as linking all pairs.
    min_urls = url_hashes.groupBy("hash").agg(F.min("url").alias("anchor"))
    edges = checkpoint(
        salted_join(url_hashes, min_urls, "hash", "url").select("url", "anchor")
    )
    components = connected_components(edges).toDF("url", "group_url")

    members = edges.groupBy("url").agg(
        count_if(col("url") == col("anchor")).alias("n_anchored")
    )
    members = checkpoint(
        members.join(components, "url", "left").withColumn(
            "group_url", coalesce("group_url", "url")
        )
    )
    groups = members.groupBy("group_url").agg(
        count("*").alias("n_urls"), F.sum("n_anchored").alias("n_hashes")
    )
    return salted_join(members, groups, "group_url", "url").select(
        "url", "group_url", "n_urls", "n_hashes"
    )


def _with_hosts(edges: DataFrame) -> DataFrame:
    return edges.withColumns(
        {f"{url_col}_host": urls.host(col(url_col)) for url_col in ("src", "dst")}
    )
