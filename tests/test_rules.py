"""Tests for taxonomy classification, whitelisting, language detection and quality check precedence."""

import pytest
from pyspark.sql.functions import col

from pagesheaf import schemas
from pagesheaf.functions import urls
from pagesheaf.operators.language import FunctionWords
from pagesheaf.operators.quality import QualityGate, with_verdicts
from pagesheaf.operators.taxonomy import Taxonomy
from pagesheaf.operators.terms import MAX_INLINE_ENTRIES
from pagesheaf.operators.whitelist import Whitelist
from pagesheaf.scratch import checkpoint
from tests.support.compare import assert_same_rows

parametrize_inline_and_join = pytest.mark.parametrize(
    "max_inline", [MAX_INLINE_ENTRIES, 0], ids=["inlined", "joined"]
)


def make_content_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "content string")


@parametrize_inline_and_join
def test_classification(spark, max_inline):
    examples = [
        (None, "Uncategorized", 0),
        ("Soil", "Uncategorized", 0),
        ("a million", "Processing", 1),
        ("a million", "Processing", 1),
        ("planting and refining", "Processing", 1),
        ("🌱oil extraction", "Processing", 2),
        ("soil soil soil planting growth", "Cultivation", 2),
    ]
    taxonomy = Taxonomy(Taxonomy.default(spark).table, max_inline)
    assert_same_rows(
        taxonomy.classify(make_content_df(spark, [example[0] for example in examples])),
        examples,
    )
    assert taxonomy.categories().count() == 5


@parametrize_inline_and_join
def test_whitelist_host_matching(spark, max_inline):
    examples = [
        ("https://EOS.com/a", True, True),
        ("https://www.eos.com", False, True),
        ("https://videos.com", False, True),
        ("https://eosxcom.test/eos.com", False, False),
        ("eos.com", False, False),
    ]
    whitelist = Whitelist(Whitelist.default(spark).table, max_inline)
    df = make_content_df(spark, [example[0] for example in examples])
    assert_same_rows(whitelist.with_gates(df, urls.host(col("content"))), examples)


@parametrize_inline_and_join
def test_language_identification(spark, max_inline):
    examples = [
        (None, None, 0),
        ("xyz", None, 0),
        ("the, the. der", "en", 2),
        ("the der", "de", 1),
        ("de la", "es", 2),
    ]
    words_df = FunctionWords.default(spark).table
    function_words = FunctionWords(
        words_df.union(words_df.filter("lang = 'en'")), max_inline
    )
    df = make_content_df(spark, [example[0] for example in examples])
    assert_same_rows(function_words.identify(df, col("content")), examples)


def test_empty_settings_match_nothing(spark):
    df = make_content_df(spark, ["the soil"])
    content = col("content")
    assert_same_rows(
        Taxonomy.of(spark, []).classify(df), [("the soil", "Uncategorized", 0)]
    )
    assert_same_rows(
        Whitelist.of(spark, []).with_gates(df, content), [("the soil", False, False)]
    )
    assert_same_rows(
        FunctionWords.of(spark, []).identify(df, content), [("the soil", None, 0)]
    )


def test_quality_gate_with_joined_settings_matches_reference_model(tables, model):
    whitelist = Whitelist(tables.read(schemas.TRUSTED_HOSTS), max_inline=0)
    gate = QualityGate(
        whitelist, FunctionWords(tables.read(schemas.FUNCTION_WORDS), max_inline=0)
    )
    verdicts_df = with_verdicts(
        checkpoint(gate.checked_pages(tables.read(schemas.FETCHES))), "fetch_id"
    )
    assert_same_rows(verdicts_df.select("url", "reason"), model.gate().items())


def test_duplicates_are_detected_only_against_earlier_accepted_pages(spark):
    long_text = "the " * 40
    examples = [
        ("https://bad.test/1", long_text, "Source"),
        ("https://ok.test/2", long_text, "Accepted"),
        ("https://bad.test/3", long_text, "Duplicate"),
        ("https://ok.test:443/4", "b" * 100, "Source"),
        ("https://OK.test/5", "c" * 99, "Short"),
        ("https://ok.test/6", "c" * 99, "Short"),
        ("https://ok.test/7", "𠮷" * 100, "Accepted"),
        ("https://bad.test/8", "der", "Language"),
        ("https://ok.test/9.pdf", long_text, "Short"),
        ("https://ok.test/10", f"<title></title>{long_text}", "Failed"),
    ]
    rows = [
        (fetch_id, url, 200, html) for fetch_id, (url, html, _) in enumerate(examples)
    ]
    fetches_df = spark.createDataFrame(
        rows, "fetch_id bigint, url string, http_status int, html string"
    )
    gate = QualityGate(
        Whitelist.of(spark, [("ok.test",)]), FunctionWords.default(spark)
    )
    verdicts_df = with_verdicts(checkpoint(gate.checked_pages(fetches_df)), "fetch_id")
    assert_same_rows(
        verdicts_df.select("url", "reason"),
        [(url, reason) for url, _, reason in examples],
    )


def test_large_taxonomy_is_matched_in_chunks_without_size_limit(spark, monkeypatch):
    monkeypatch.setattr("pagesheaf.operators.terms.SLICE_ENTRIES", 40_000)
    keywords_df = spark.range(100_001).selectExpr(
        "concat('c', id) AS category", "concat('<', id, '>') AS keyword"
    )
    taxonomy = Taxonomy(keywords_df)
    df = make_content_df(spark, ["<0> <99999> <50000>"])
    assert_same_rows(
        taxonomy.with_hits(df).select("hits.category"), [(["c0", "c50000", "c99999"],)]
    )
    assert taxonomy.for_each_category(df).count() == 100_001
