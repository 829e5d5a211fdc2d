"""Change detection between stored articles and the latest fetch of their URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from pagesheaf.functions import responses
from pagesheaf.operators.fetch_log import Prepare, read_fetches_by_id
from pagesheaf.scratch import checkpoint_and_count

NOT_FETCHED = "not_fetched"
GONE = "gone"
FAILED = "failed"
UNCHANGED = "unchanged"
CHANGED = "changed"


def get_latest_fetches(
    fetch_log: DataFrame, articles: DataFrame, prepare: Prepare
) -> DataFrame:
    """Apply ``prepare`` to the latest fetch (by time, then id) of each article URL. The result may contain duplicates.

    Few fetches qualify, so they are selected using a narrow projection and parsed afterwards.
    """
    fetch_times = fetch_log.select("url", "fetched_at", "fetch_id").join(
        articles.select("url"), "url", "left_semi"
    )
    latest_id = F.max(struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id")
    return read_fetches_by_id(
        fetch_log,
        *checkpoint_and_count(fetch_times.groupBy("url").agg(latest_id).drop("url")),
        prepare
    )


def with_refetch_findings(articles: DataFrame, pages: DataFrame) -> DataFrame:
    """Left join each article's ``url`` to the parsed ``pages`` and add the change status as ``finding``."""
    finding = (
        when(col("fetch_id").isNull(), NOT_FETCHED)
        .when(responses.is_gone(col("http_status")), GONE)
        .when(~col("usable"), FAILED)
        .when(col("hash") == col("stored_hash"), UNCHANGED)
        .otherwise(CHANGED)
    )
    stored_hashes = articles.select("url", col("hash").alias("stored_hash"))
    return (
        stored_hashes.join(pages, "url", "left")
        .withColumn("finding", finding)
        .drop("stored_hash")
    )
