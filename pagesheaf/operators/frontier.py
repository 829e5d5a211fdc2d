"""The crawl frontier: a FIFO queue ordered by ``id`` and deduplicated by URL."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pagesheaf import defaults
from pagesheaf.functions import urls
from pagesheaf.operators.ordering import OrderedGroups
from pagesheaf.operators.pages import link_edges
from pagesheaf.operators.skew import first_per_key
from pagesheaf.operators.whitelist import Whitelist

QUEUE_COLUMNS = ("id", "url", "depth", "parent_url", "start_url")


def filter_unknown_urls(df: DataFrame, *known_tables: DataFrame) -> DataFrame:
    """Return the rows whose ``url`` is not in any of the ``known_tables``."""
    return df.join(
        reduce(DataFrame.union, (table.select("url") for table in known_tables)),
        "url",
        "left_anti",
    )


def with_membership_flag(
    df: DataFrame, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a flag indicating whether each row's ``url`` is in ``lookup_df``, which must have unique URLs."""
    return df.join(
        lookup_df.select("url", lit(True).alias(flag_col)), "url", "left"
    ).fillna({flag_col: False})


def as_start_entries(df: DataFrame) -> DataFrame:
    """Add the queue columns for start URLs: depth 0, no parent, and ``url`` as the ``start_url``."""
    return df.withColumns(
        {
            "depth": lit(0),
            "parent_url": lit(None).cast("string"),
            "start_url": col("url"),
        }
    )


def deduplicate_start_urls(start_urls: DataFrame) -> DataFrame:
    """Deduplicate start URLs, keeping the lowest ``list_pos``. URLs are not normalized or validated."""
    return as_start_entries(
        start_urls.groupBy("url").agg(F.min("list_pos").alias("list_pos"))
    )


def get_first_discoveries(
    parents: DataFrame, order_col: str, whitelist: Whitelist, *passthrough_cols: str
) -> DataFrame:
    """Return each followable link target in ``parents`` with the first page that links to it.

    The result has ``url``, ``parent_url``, ``link_pos`` and that parent's ``order_col`` and ``passthrough_cols``.
    """
    edges = whitelist.keep_followable(
        link_edges(parents, order_col, *passthrough_cols), urls.host(col("dst"))
    )
    return first_per_key(edges, ["dst"], order_col).withColumnsRenamed(
        {"dst": "url", "src": "parent_url"}
    )


def build_polite_schedule(
    queue: DataFrame,
    pause_before: int = defaults.PAUSE_BEFORE_FETCH_SECONDS,
    pause_after: int = defaults.PAUSE_AFTER_FETCH_SECONDS,
) -> DataFrame:
    """Add ``host``, the per-host position ``host_pos``, and ``start_after_s``, assuming hosts are fetched in parallel."""
    by_host = OrderedGroups(
        queue.withColumn("host", urls.host(col("url"))), "host", ["id"]
    )
    start_delay = col("host_pos") * (pause_before + pause_after) - pause_after
    return (
        by_host.with_row_number("host_pos")
        .rows()
        .withColumn("start_after_s", start_delay)
    )
