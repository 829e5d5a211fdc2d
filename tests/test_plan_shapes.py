"""Tests for physical plan properties that determine whether queries scale to large datasets."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id

from pagesheaf.operators import skew
from pagesheaf.operators.taxonomy import Taxonomy
from pagesheaf.plans import (
    classification,
    learning,
    links,
    pages,
    quality,
    splitting,
    store,
)
from pagesheaf.schemas import ARTICLES, FETCHES, KEYWORDS
from pagesheaf.scratch import bucketed
from pagesheaf.sources.tables import InputTables
from tests.support.compare import assert_same_rows

MARKUP_PASS = "(?<text>"
HREF_PASS = "(?!href"
KEYWORD_PASS = ".keyword), lambda"


def plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_shuffled_columns(df):
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan(df))


@pytest.fixture(scope="module")
def many_files_dir(spark, odd_dir, tmp_path_factory):
    """Write a fetch log with more input splits than cores to simulate a large dataset."""
    folder = tmp_path_factory.mktemp("many_files")
    InputTables(spark, odd_dir).read(FETCHES).repartition(12).write.parquet(
        f"{folder}/{FETCHES}.parquet"
    )
    return str(folder)


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    ("query", "text_passes", "link_passes"),
    [
        (pages.page_text, 1, 0),
        (pages.page_content, 1, 0),
        (pages.page_language, 1, 0),
        (quality.duplicate_groups, 1, 0),
        (links.host_link_graph, 0, 1),
        (links.dead_link_report, 0, 1),
    ],
)
def test_html_is_parsed_once_and_never_shuffled(
    spark, many_files_dir, query, text_passes, link_passes
):
    result_df = query(spark, many_files_dir)
    assert (plan(result_df).count(MARKUP_PASS), plan(result_df).count(HREF_PASS)) == (
        text_passes,
        link_passes,
    )
    assert "min_by(html" not in plan(result_df) and "html#" not in "".join(
        get_shuffled_columns(result_df)
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan(result_df))


@pytest.mark.parametrize("max_urls", [10, 1_000_000])
def test_refetched_urls_are_deduplicated_without_losing_pages(
    spark, many_files_dir, model, monkeypatch, max_urls
):
    monkeypatch.setattr("pagesheaf.operators.pages.MAX_REFETCHED_URLS", max_urls)
    monkeypatch.setattr("pagesheaf.operators.pages.LARGE_LOG_ROWS", 0)
    tables = InputTables(spark, many_files_dir)
    assert tables.fetches_to_parse().count() <= tables.read(FETCHES).count() - 90
    assert_same_rows(pages.page_content(spark, many_files_dir), model.page_content())


def test_repartitions_only_when_scan_underutilizes_cores(spark, tables, many_files_dir):
    assert get_shuffled_columns(skew.repartition_if_small(tables.read(FETCHES)))
    assert not get_shuffled_columns(
        skew.repartition_if_small(InputTables(spark, many_files_dir).read(FETCHES))
    )


@pytest.mark.parametrize(
    "query",
    [
        classification.classify_articles,
        classification.keyword_scores,
        classification.keyword_hit_report,
        classification.category_tie_report,
    ],
)
def test_keyword_search_runs_once_and_prunes_title_column(spark, odd_dir, query):
    physical_plan = plan(query(spark, odd_dir))
    assert physical_plan.count(KEYWORD_PASS) == 1
    assert "title" not in "".join(re.findall("ReadSchema: .*", physical_plan))


@pytest.mark.parametrize(
    "query", [splitting.split_spot_check, learning.suggest_keywords]
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan(query(spark, odd_dir)))


def test_mirror_audit_does_not_shuffle_content(spark, odd_dir, without_broadcasts):
    shuffled_columns = get_shuffled_columns(store.mirror_audit(spark, odd_dir))
    assert shuffled_columns and "content#" not in "".join(shuffled_columns)


def test_stale_article_check_does_not_shuffle_html(spark, odd_dir, without_broadcasts):
    shuffled_columns = get_shuffled_columns(pages.stale_article_check(spark, odd_dir))
    assert shuffled_columns and "html#" not in "".join(shuffled_columns)


def test_large_taxonomy_uses_single_scan_without_shuffle_or_explode(tables):
    classified_df = Taxonomy(tables.read(KEYWORDS), max_inline=0).classify(
        tables.read(ARTICLES)
    )
    physical_plan = plan(classified_df.filter("score > 0").select("url", "category"))
    nodes = re.findall(r"^\(\d+\) (\w+)", physical_plan, re.MULTILINE)
    assert nodes.count("Scan") == nodes.count("ArrowEvalPython") == 1 and not {
        "Exchange",
        "Generate",
    } & set(nodes)
    assert "title" not in "".join(re.findall("ReadSchema: .*", physical_plan))


def test_join_does_not_shuffle_bucketed_table(spark, without_broadcasts):
    with bucketed(
        spark.range(100).withColumn("bulk", col("id") * 2).repartition("id"), "id"
    ) as bucketed_df:
        (shuffled_columns,) = get_shuffled_columns(
            bucketed_df.join(spark.range(10), "id")
        )
    assert "bulk#" not in shuffled_columns


def test_salted_join_distributes_hot_key_evenly(spark, without_broadcasts):
    skewed_df = spark.range(30_000).withColumn("key", least("id", lit(0)))
    joined_df = skew.salted_join(skewed_df, spark.range(1).toDF("key"), "key", "id")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 12_000
