"""Tests for text classification and clustering, with classifier accuracy measured on held-out rows."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit, substring, when

from pagesheaf.jobs.learn import EVALUATION_FILE, HELD_OUT_PREFIXES, train_and_predict
from pagesheaf.operators.text_classifier import WORDS, TextClassifier
from pagesheaf.operators.themes import cluster_themes
from pagesheaf.plans import learning, settings
from pagesheaf.schemas import ARTICLES
from pagesheaf.sources.tables import InputTables
from tests.support.compare import assert_same_rows
from tests.support.fixtures import get_cached_model
from tests.support.plain_text import normalized


def accuracy(pairs):
    assert len(pairs) >= 50
    return sum(label == predicted for label, predicted in pairs) / len(pairs)


def test_language_detector_meets_accuracy_threshold_and_reports_metrics(
    spark, sample_dir, tmp_path
):
    predictions = {
        row["doc_id"]: row
        for row in learning.learn_language_id(
            spark, sample_dir, str(tmp_path)
        ).collect()
    }
    documents = get_cached_model(sample_dir).table("documents")
    test_docs = [
        doc
        for doc in documents
        if predictions[doc.doc_id]["held_out"] and len(normalized(doc.text)) >= 100
    ]
    test_accuracy = accuracy(
        [(doc.lang, predictions[doc.doc_id]["predicted"]) for doc in test_docs]
    )
    assert test_accuracy >= 0.9
    reported_metrics = json.loads((tmp_path / EVALUATION_FILE).read_text())
    assert reported_metrics == {
        "n_test": len(test_docs),
        "accuracy": pytest.approx(test_accuracy),
    }

    unseen_df = spark.createDataFrame([("der und die das mit",)], ["content"])
    assert_same_rows(
        TextClassifier.load(spark, str(tmp_path)).predict(unseen_df), [("de",)]
    )


def test_page_language_gate_rejects_non_english_pages(spark, sample_dir):
    pages = get_cached_model(sample_dir).pages
    rows = learning.learn_page_language_gate(spark, sample_dir).collect()
    test_rows = [
        row
        for row in rows
        if row["held_out"]
        and row["header_lang"]
        and len(pages[row["url"]].content) >= 100
    ]
    assert (
        accuracy([(row["header_lang"], row["predicted"]) for row in test_rows]) >= 0.9
    )
    non_english_results = [
        row["passes"] for row in test_rows if row["header_lang"] != "en"
    ]
    assert len(non_english_results) >= 10 and non_english_results.count(
        False
    ) >= 0.7 * len(non_english_results)


def test_trained_gate_rejects_languages_not_covered_by_word_lists(
    spark, sample_dir, tmp_path
):
    predictions_df = learning.learn_page_language_gate(spark, sample_dir, str(tmp_path))
    tables = InputTables(spark, sample_dir)
    checked_df = (
        settings.build_quality_gate(tables, str(tmp_path))
        .checked_pages(tables.fetches_to_parse())
        .filter("usable")
    )
    assert_same_rows(
        checked_df.select("url", "right_language"),
        predictions_df.select("url", "passes"),
    )
    accepted_by_word_lists = {
        row[0] for row in get_cached_model(sample_dir).page_language() if row[-1]
    }
    assert accepted_by_word_lists & {
        row["url"]
        for row in predictions_df.filter("header_lang = 'el' AND NOT passes").collect()
    }


def test_category_classifier_tolerates_label_noise(spark, sample_dir):
    test_df = learning.learn_article_category(spark, sample_dir).filter(
        "held_out AND known_category IS NOT NULL"
    )
    assert accuracy(test_df.select("known_category", "predicted").collect()) >= 0.75


def test_edge_case_pages_get_language_prediction_only_when_non_empty(
    spark, odd_dir, model
):
    rows = learning.learn_page_language_gate(spark, odd_dir).collect()
    assert {row["url"] for row in rows} == model.pages.keys()
    assert {row["header_lang"] for row in rows} == {None, "en", "de"}
    for url, _, held_out, predicted, passes in rows:
        assert held_out == (model.pages[url].hash[0] in HELD_OUT_PREFIXES)
        assert (predicted is None) == (model.pages[url].content == "")
        assert passes == (predicted in ("en", None))


def test_held_out_labels_do_not_leak_into_training(tables):
    label = when(col("category").isin("Mill", "Farm"), col("category"))
    articles_df = tables.read(ARTICLES).withColumn("label", label)
    is_held_out = substring("hash", 1, 1).isin(*HELD_OUT_PREFIXES)
    relabeled_df = articles_df.withColumn(
        "label", when(is_held_out, "Aaa").otherwise(col("label"))
    )
    predictions = [
        train_and_predict(df, "label", WORDS).select("url", "predicted")
        for df in (articles_df, relabeled_df)
    ]
    assert_same_rows(*predictions)


@pytest.mark.parametrize("label", [None, "only"])
def test_null_or_single_label_yields_constant_prediction(tables, label):
    articles_df = tables.read(ARTICLES).withColumn("label", lit(label).cast("string"))
    assert_same_rows(
        train_and_predict(articles_df, "label", WORDS).select("predicted").distinct(),
        [(label,)],
    )


@pytest.mark.parametrize(
    "query",
    [
        learning.learn_language_id,
        learning.learn_page_language_gate,
        learning.learn_article_category,
    ],
)
def test_empty_tables_yield_no_predictions(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_clustering_recovers_synthetic_themes_and_top_terms(spark):
    rng = random.Random(0)
    theme_sizes = {"bee": 60, "dam": 40, "tax": 20}

    def generate_text(theme):
        words = (
            rng.choice(
                [f"{theme}{rng.randrange(12)}", f"noise{rng.randrange(300)}", "the"]
            )
            for _ in range(60)
        )
        return " ".join(words)

    rows = [
        (f"{theme}/{i}", generate_text(theme))
        for theme, size in theme_sizes.items()
        for i in range(size)
    ]
    clustered_rows = cluster_themes(
        spark.createDataFrame([*rows, ("blank/0", None)], ["url", "content"]),
        n_themes=3,
    ).collect()
    summary = {
        (row["url"].split("/")[0], row["theme_no"], row["n_articles"])
        for row in clustered_rows
    }
    assert summary == {
        ("bee", 1, 60),
        ("dam", 2, 40),
        ("tax", 3, 20),
        ("blank", None, None),
    }
    assert all(
        term.startswith(row["url"][:3])
        for row in clustered_rows
        for term in (row["terms"] or "").split()
    )


def test_clustering_finds_rare_theme_in_large_vocabulary(spark):
    common_text = " ".join(f"w{i}" for i in range(66_000))
    rows = [(f"common/{n}", common_text) for n in range(12)] + [
        (f"rare/{n}", "bee hive honey wax") for n in range(5)
    ]
    clustered_df = cluster_themes(
        spark.createDataFrame(rows, ["url", "content"]), n_themes=2, n_terms=4
    )
    assert_same_rows(
        clustered_df.filter("url LIKE 'rare%'").drop("url"),
        [(2, 5, "bee hive honey wax")] * 5,
    )


def test_clustering_finds_dominant_theme(spark):
    texts = ["bee hive honey"] * 14 + ["dam lake water"] * 6
    rows = [(str(i), f"{text} own{i}") for i, text in enumerate(texts)]
    clustered_df = cluster_themes(
        spark.createDataFrame(rows, ["url", "content"]), n_themes=2, n_terms=3
    )
    assert_same_rows(
        clustered_df.drop("url").distinct(),
        [(1, 14, "bee hive honey"), (2, 6, "dam lake water")],
    )


def test_classifier_handles_high_cardinality_labels(spark):
    rows = [
        (f"label{n % 300}", f"word{n % 300} term{n % 300} the", "f") for n in range(600)
    ]
    predictions_df = train_and_predict(
        spark.createDataFrame(rows, ["label", "content", "hash"]), "label", WORDS
    )
    assert_same_rows(
        predictions_df.select("label", "predicted"),
        [(label, label) for label, _, _ in rows],
    )


def test_table_backed_model_matches_in_memory_predictions(spark, monkeypatch):
    rng = random.Random(0)
    texts = (
        " ".join(f"w{rng.randrange(400)}" for _ in range(rng.randrange(1, 30)))
        for _ in range(200)
    )
    rows = [(i, rng.choice([*"aaabbcde", None]), text) for i, text in enumerate(texts)]
    features_df = WORDS.add_to(
        spark.createDataFrame(rows, "id int, label string, content string")
    )
    in_memory_predictions = (
        TextClassifier.train(features_df, "label", WORDS).predict(features_df).collect()
    )
    monkeypatch.setattr("pagesheaf.operators.text_classifier.MAX_LABELS_IN_MEMORY", 2)
    assert_same_rows(
        TextClassifier.train(features_df, "label", WORDS).predict(features_df),
        in_memory_predictions,
    )


def test_clusters_exactly_the_uncategorized_articles(spark, data_dir):
    model = get_cached_model(data_dir)
    expected = [
        (row.url,)
        for row in model.articles
        if model.category(row.content or "") == "Uncategorized"
    ]
    assert_same_rows(
        learning.cluster_uncategorized(spark, data_dir).select("url"), expected
    )
