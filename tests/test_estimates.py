"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter
from pathlib import Path

from pyspark.sql.functions import avg, col, concat, lit, when

from pagesheaf.operators.sketches import BloomFilter, frequent_counts
from pagesheaf.plans import estimates
from tests.support.fixtures import get_cached_model
from tests.support.model import group_by_key, store_name
from tests.support.plain_text import host


def get_folder_size(folder):
    return sum(path.stat().st_size for path in Path(folder).iterdir())


def test_approx_distinct_targets_within_error_bound(spark, data_dir):
    by_host = group_by_key(
        (edge[1] for edge in get_cached_model(data_dir).page_links() if host(edge[1])),
        host,
    )
    rows = estimates.approx_link_targets_per_host(spark, data_dir).collect()
    assert {row["host"]: row["n_links"] for row in rows} == {
        name: len(targets) for name, targets in by_host.items()
    }
    for name, _, estimate in rows:
        exact = len(set(by_host[name]))
        assert abs(estimate - exact) <= 0.05 * exact


def test_approx_length_quantiles_within_error_bound(spark, data_dir):
    by_store = group_by_key(
        get_cached_model(data_dir).articles,
        lambda article: store_name(article.category),
    )
    rows = estimates.approx_length_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (store, p) for store in by_store for p in (1, 10, 50, 90, 99)
    )
    for store, percentile, n, estimate in rows:
        lengths = [len(article.content or "") for article in by_store[store]]
        assert n == len(lengths) and estimate in lengths
        assert (
            100 * sum(length <= estimate for length in lengths) >= (percentile - 1) * n
        )
        assert (
            100 * sum(length < estimate for length in lengths) <= (percentile + 1) * n
        )


def test_approx_visited_filter_within_size_and_error_bounds(spark, data_dir, tmp_path):
    model = get_cached_model(data_dir)
    membership = dict(
        estimates.approx_visited_filter(
            spark, data_dir, str(tmp_path / "filter")
        ).collect()
    )
    unvisited = membership.keys() - model.visited
    assert membership.keys() == model.first_fetches.keys()
    assert all(membership[url] for url in membership.keys() & model.visited)
    assert sum(membership[url] for url in unvisited) <= 0.01 * len(unvisited) + 5
    assert get_folder_size(tmp_path / "filter") <= 2 * len(model.visited) + 4096


def test_large_bloom_filter_within_size_and_error_bounds(spark, tmp_path):
    keys_df = spark.range(400_000).withColumn(
        "url", concat(lit("https://ok.test/"), "id")
    )
    BloomFilter.build(keys_df.filter("id % 2 = 0"), "url").save(
        str(tmp_path / "filter")
    )
    membership_df = BloomFilter.load(spark, str(tmp_path / "filter")).with_membership(
        keys_df, "url", "maybe"
    )
    positive_rates = dict(
        membership_df.groupBy(col("id") % 2)
        .agg(avg(col("maybe").cast("int")))
        .collect()
    )
    assert positive_rates[0] == 1 and positive_rates[1] < 0.005
    assert get_folder_size(tmp_path / "filter") <= 2 * 200_000


def test_approx_frequent_targets_within_error_bound(spark, data_dir):
    exact = Counter(edge[1] for edge in get_cached_model(data_dir).page_links())
    estimated = dict(estimates.approx_frequent_targets(spark, data_dir).collect())
    n = exact.total()
    assert {
        target for target, count in exact.items() if count >= 0.002 * n
    } <= estimated.keys()
    for target, count in estimated.items():
        assert exact[target] >= 0.001 * n and abs(count - exact[target]) <= 0.001 * n


def test_frequent_counts_within_size_and_error_bounds(spark):
    key = (
        when(col("id") % 3 == 0, "hot")
        .when(col("id") % 30 == 1, "warm")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(0, 90_000, numPartitions=2).select(key.alias("key"))
    counts = dict(frequent_counts(df, "key", counters=99).collect())
    assert counts[None] == 90_000 and len(counts) <= 2 * 99 + 1
    assert (
        30_000 - 900 <= counts["hot"] <= 30_000 and 3000 - 900 <= counts["warm"] <= 3000
    )
