"""Parsing of the fetch log into pages: state, title, text, content and links."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    sha2,
    size,
    spark_partition_id,
    unhex,
    when,
)

from pagesheaf.functions import markup, responses, urls
from pagesheaf.functions.entities import decode_entities
from pagesheaf.functions.expressions import built_once
from pagesheaf.functions.foreign_content import normalize_foreign_content
from pagesheaf.functions.text import (
    collapse_space,
    content_hash,
    normalize,
    strip_space,
)
from pagesheaf.operators.skew import first_per_key, underutilizes_cores
from pagesheaf.scratch import checkpoint

MAX_REFETCHED_URLS = 1_000_000
LARGE_LOG_ROWS = 250_000


def prefilter_first_fetches(scan: DataFrame, *, streamed: bool = False) -> DataFrame:
    """Prepare a fetch log scan for parsing by a job that needs only the first fetch of each URL.

    A small log is repartitioned across all cores. In a large log, refetches of the most frequent URLs are
    dropped before parsing. Each such URL has at least a millionth of all rows, so there are at most a million
    fixed-size entries to broadcast. :func:`first_fetches` deduplicates the remaining URLs afterwards.

    Every job on a ``streamed`` batch reads all its columns, including HTML, so it is measured in at most one pass.
    """
    keys, n_splits, n_fetches = _measure_batch(scan) if streamed else (scan, None, None)
    if underutilizes_cores(scan, n_splits):
        return scan.repartition(scan.sparkSession.sparkContext.defaultParallelism)
    n_fetches = scan.count() if n_fetches is None else n_fetches
    if n_fetches < LARGE_LOG_ROWS:
        return scan
    url_key = unhex(sha2("url", 256))
    url_stats = keys.groupBy(url_key.alias("_url_key")).agg(
        F.min("fetch_id").alias("_first"), count("*").alias("_n")
    )
    hot_urls = checkpoint(
        url_stats.filter(col("_n") >= max(2, n_fetches / MAX_REFETCHED_URLS))
    )
    is_refetch = (url_key == col("_url_key")) & (col("fetch_id") > col("_first"))
    return scan.join(broadcast(hot_urls), is_refetch, "left_anti")


def fetch_state() -> Column:
    """Classify a fetch log row as ``failed``, ``pdf`` or ``html``."""
    status = col("http_status")
    return (
        when(status.isNull() | responses.is_error(status), "failed")
        .when(urls.is_pdf(col("url")), "pdf")
        .when(col("html").isNull(), "failed")
        .otherwise("html")
    )


def prepare_pages(fetches: DataFrame) -> DataFrame:
    """Add ``usable`` and normalise ``html``, setting it to an empty string for PDFs and unusable fetches.

    A fetch is unusable if it failed or its title element is empty. The ``*_column`` functions apply to
    the result. Use them before :func:`first_fetches` to avoid shuffling raw HTML.
    """
    state = fetch_state()
    pages = fetches.withColumns(
        {"usable": state != "failed", "html": when(state == "html", _plain_html())}
    )
    pages = pages.withColumn(
        "title_source", markup.title_source(col("html"), plain=True)
    )
    is_usable = col("usable") & ~col("title_source").eqNullSafe("")
    return pages.withColumns(
        {"usable": is_usable, "html": coalesce(when(is_usable, col("html")), lit(""))}
    )


def parse_pages(fetches: DataFrame) -> DataFrame:
    """Apply :func:`prepare_pages`, then add each page's normalised ``content`` and its ``hash``."""
    pages = prepare_pages(fetches).withColumn("content", content_column())
    return pages.withColumn("hash", content_hash(col("content")))


@built_once
def title_column() -> Column:
    """Return the decoded and trimmed title, or an empty string if the page has none."""
    return strip_space(decode_entities(coalesce("title_source", lit(""))))


@built_once
def text_column() -> Column:
    """Return the readable text with whitespace collapsed."""
    return collapse_space(markup.readable_text(col("html"), plain=True))


@built_once
def content_column() -> Column:
    """Return the normalised readable text."""
    return normalize(markup.readable_text(col("html"), plain=True))


@built_once
def links_column() -> Column:
    """Return the page's distinct link targets as ``array<struct<dst, link_pos>>``."""
    return urls.distinct_links(col("url"), markup.hrefs(col("html"), plain=True))


def _measure_batch(batch: DataFrame) -> tuple[DataFrame, int, int | None]:
    """Return a batch's checkpointed ``url`` and ``fetch_id``, its non-empty split count and its row count.

    A batch with too few splits to use the cores is not read, since it is repartitioned regardless of its contents.
    """
    keys = batch.select("url", "fetch_id")
    n_splits = batch.rdd.getNumPartitions()
    if underutilizes_cores(batch, n_splits):
        return keys, n_splits, None
    observation = Observation()
    metrics = (size(collect_set("_split")).alias("splits"), count("*").alias("rows"))
    keys = checkpoint(
        keys.withColumn("_split", spark_partition_id())
        .observe(observation, *metrics)
        .drop("_split")
    )
    return keys, observation.get["splits"], observation.get["rows"]


@built_once
def _plain_html() -> Column:
    return normalize_foreign_content(col("html"))


def first_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate by URL, keeping the lowest ``fetch_id`` even if a later fetch had a better result."""
    return first_per_key(fetches, ["url"], "fetch_id")


def link_edges(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode the ``links`` of ``pages`` into ``(src, dst, link_pos)`` rows, keeping ``extra_columns``."""
    return pages.select(col("url").alias("src"), inline("links"), *extra_columns)


def page_edges(fetches: DataFrame) -> DataFrame:
    """Return the link edges from the first fetch of each URL."""
    return link_edges(
        first_fetches(prepare_pages(fetches).withColumn("links", links_column()))
    )
