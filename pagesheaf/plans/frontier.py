"""Queries on the crawl frontier: start URLs, the queue and visited URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    size,
    translate,
    when,
)

from pagesheaf.defaults import MAX_DEPTH
from pagesheaf.functions import urls
from pagesheaf.functions.text import lower_case
from pagesheaf.jobs import queue as queue_jobs
from pagesheaf.operators.frontier import (
    build_polite_schedule,
    filter_unknown_urls,
    with_membership_flag,
)
from pagesheaf.operators.ordering import with_position
from pagesheaf.plans import settings
from pagesheaf.schemas import ARTICLES, FETCHES, QUEUE, START_URLS, VISITED
from pagesheaf.sources.tables import InputTables


def frontier_add_start_urls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the start URLs into the saved queue, skipping URLs that are already visited or queued."""
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir, QUEUE, VISITED)
    added_ids = queue_jobs.add_start_urls(database, tables.read(START_URLS))
    queue = with_position(
        database.read(QUEUE).select("id", "url", "depth"), ["id"], "queue_pos"
    )
    return queue.select(
        "url", "queue_pos", "depth", (col("id") >= added_ids.start).alias("is_new")
    )


def frontier_next_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = 100,
) -> DataFrame:
    """Dequeue the oldest unvisited URLs as the next batch to fetch."""
    database = InputTables(spark, data_dir).start_database(output_dir, QUEUE, VISITED)
    batch = queue_jobs.dequeue_batch(database, batch_size)
    return batch.select("url", "id", "depth", col("batch_pos").cast("int"))


def visited_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark every fetched URL as visited, regardless of the fetch outcome."""
    tables = InputTables(spark, data_dir)
    database = tables.start_database(output_dir, VISITED)
    previously_visited = database.read(VISITED)
    queue_jobs.mark_visited(database, tables.read(FETCHES))
    return with_membership_flag(
        database.read(VISITED), previously_visited, "known"
    ).select("url", (~col("known")).alias("is_new"))


def requeue_lost_urls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Requeue URLs that were marked visited but failed with a transient fetch error."""
    tables = InputTables(spark, data_dir)
    return queue_jobs.requeue_transient_failures(
        tables.start_database(output_dir, QUEUE, VISITED, ARTICLES),
        tables.read(FETCHES),
    )


def frontier_backlog(
    spark: SparkSession, data_dir: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Report the queue backlog per host, including how many unvisited URLs are below the depth limit."""
    tables = InputTables(spark, data_dir)
    queue = with_membership_flag(tables.read(QUEUE), tables.read(VISITED), "visited")
    is_unvisited = ~col("visited")
    host_stats = queue.groupBy(urls.host(col("url")).alias("host")).agg(
        count("*").alias("n_pending"),
        count_if(is_unvisited).alias("n_open"),
        count_if(is_unvisited & (col("depth") < max_depth)).alias("n_expandable"),
        min_by("url", when(is_unvisited, col("id"))).alias("oldest_open_url"),
    )
    flagged_hosts = settings.whitelist(tables).with_gates(host_stats, col("host"))
    return flagged_hosts.select(
        "host", "trusted", "n_pending", "n_open", "n_expandable", "oldest_open_url"
    )


def frontier_polite_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule queued URLs for parallel fetching while respecting the per-host crawl delay."""
    tables = InputTables(spark, data_dir)
    unvisited_urls = filter_unknown_urls(
        tables.read(QUEUE).select("id", "url"), tables.read(VISITED)
    )
    return build_polite_schedule(unvisited_urls).select(
        "url", "host", "host_pos", "start_after_s"
    )


def frontier_topic_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select queued URLs that contain a taxonomy keyword after the host, so they can be prioritised."""
    tables = InputTables(spark, data_dir)
    url_text = translate(lower_case(urls.strip_origin(col("url"))), "-_", "  ")
    matched = settings.taxonomy(tables).with_matches(
        tables.read(QUEUE), url_text, "hits"
    )
    n_keywords = size(array_distinct("hits.keyword")).alias("n_keywords")
    return matched.select("url", "id", "depth", n_keywords).filter("n_keywords > 0")


def start_url_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the start URLs before a run, reporting which can never become articles and why."""
    tables = InputTables(spark, data_dir)
    entries = tables.read(START_URLS)
    first_occurrences = entries.groupBy("url").agg(F.min("list_pos").alias("list_pos"))
    # Join back on the unique list_pos so that a heavily duplicated URL does not skew the join.
    first_occurrences = with_membership_flag(
        first_occurrences, tables.read(VISITED), "visited"
    ).drop("url")
    entries = entries.join(first_occurrences, "list_pos", "left").withColumn(
        "host", urls.host(col("url"))
    )
    finding = (
        when(col("visited").isNull(), "repeat")
        .when(col("host") == "", "no_host")
        .when(col("visited"), "visited")
        .when(~col("trusted"), "untrusted")
        .when(urls.is_pdf(col("url")), "pdf")
        .otherwise("ok")
    )
    flagged_entries = settings.whitelist(tables).with_gates(entries, col("host"))
    return flagged_entries.select("list_pos", "url", "host", finding.alias("finding"))


def crawl_state_audit(
    spark: SparkSession, data_dir: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Find inconsistencies between the queue, visited URLs, articles and whitelist. A valid state yields no rows."""
    tables = InputTables(spark, data_dir)
    queue = settings.whitelist(tables).with_gates(
        tables.read(QUEUE), urls.host(col("url"))
    )
    url_flags = queue.select(
        "url",
        lit(True).alias("queued"),
        ((col("depth") > 0) & ~col("followable")).alias("stray"),
        (~col("depth").between(0, max_depth)).alias("bad_depth"),
    )
    for table, flag in ((VISITED, "visited"), (ARTICLES, "stored")):
        url_flags = url_flags.unionByName(
            tables.read(table).select("url", lit(True).alias(flag)),
            allowMissingColumns=True,
        )
    url_states = (
        url_flags.fillna(False)
        .groupBy("url")
        .agg(*(bool_or(flag).alias(flag) for flag in url_flags.columns[1:]))
    )
    problem_conditions = {
        "queued_and_visited": "queued AND visited",
        "queued_and_stored": "queued AND stored",
        "stored_not_visited": "stored AND NOT visited",
        "queued_not_followable": "stray",
        "bad_depth": "bad_depth",
    }
    problems = array(
        *(
            when(expr(condition), problem)
            for problem, condition in problem_conditions.items()
        )
    )
    return url_states.select("url", explode(problems).alias("problem")).filter(
        "problem IS NOT NULL"
    )
