"""Tests for per-source targets, the knapsack solver and source mixing."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pagesheaf.llm.mixing import SourceMixer, fit_budget
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_doc_ids,
    make_dirty_documents_df,
)
from tests.support.compare import assert_same_rows


def test_fit_budget_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    for _ in range(200):
        sizes, counts = np.sort(rng.choice(60, 4, replace=False)), rng.integers(1, 5, 4)
        budget = int(rng.integers(sizes @ counts))
        selected_counts = fit_budget(sizes, counts, budget)
        min_error = min(
            abs(sizes @ candidate - budget)
            for candidate in product(*(range(count + 1) for count in counts))
        )
        assert (
            abs(sizes @ selected_counts - budget) == min_error
            and (0 <= selected_counts).all()
            and (selected_counts <= counts).all()
        )


def test_large_budget_is_met_exactly_with_uniform_sampling_across_sizes():
    sizes = np.arange(1, 3000)
    counts = 10**10 // sizes
    budget = int(sizes @ counts) // 3 + 1
    selected_counts = fit_budget(sizes, counts, budget)
    assert (
        sizes @ selected_counts == budget
        and selected_counts / counts == pytest.approx(1 / 3, abs=1e-3)
    )


def test_caps_upsampling_of_small_sources_and_redistributes_remainder(
    spark, either_join
):
    rng = random.Random(0)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS[:5],
            *["a b c"] * 300,
            *("w " * rng.randrange(90) for _ in range(600)),
        ]
    )
    sources = {
        doc_id: rng.choice(["hot"] * 60 + ["é", "🌱", "￿", None] * 6 + ["B"])
        for doc_id in texts
    }
    sources[next(iter(texts))] = "wordless"
    docs = make_dirty_documents_df(spark, texts, source=sources.get)
    source_sizes = Counter()
    sampled_sizes = Counter()
    plan = SourceMixer().plan(docs).collect()
    for row in plan:
        assert (
            row.size == len(brute_force.split_words(texts[row.doc_id]))
            and row.taken == row.copies * row.size
        )
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = brute_force.compute_mix_targets(source_sizes)
    assert targets["B"] == 3 * source_sizes["B"] and len(plan) == len(texts)
    assert all(
        (r.source_size, r.target)
        == (source_sizes[r.source], pytest.approx(targets[r.source]))
        for r in plan
    )
    assert sampled_sizes == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    assert all(
        abs(row.copies - row.target / row.source_size) < 1
        for row in plan
        if row.source_size
    )

    mixed = SourceMixer().apply(docs.repartition(5))
    assert mixed.columns == docs.columns
    assert_same_rows(
        mixed.select("doc_id"),
        [(row.doc_id,) for row in plan for _ in range(row.copies)],
    )


def test_explicit_weights_exclude_unlisted_sources(spark):
    docs = make_documents_df(
        spark,
        {doc_id: "a b" for doc_id in range(300)},
        source=lambda n: ["x", None, "z"][n % 3],
    )
    mixed = SourceMixer({"x": 0.2, None: 0.1}, share=0.1).apply(docs)
    assert_same_rows(mixed.groupBy("source").count(), [("x", 20), (None, 10)])


def test_accepts_token_count_column_as_size(spark):
    docs = make_documents_df(
        spark, {doc_id: "a" for doc_id in range(120)}, source=lambda n: "xy"[n % 2]
    )
    docs = docs.withColumn(
        "n_tokens", expr("CASE WHEN doc_id < 100 THEN 7 WHEN doc_id < 110 THEN -1 END")
    )
    plan = SourceMixer({"x": 3, "y": 1}).plan(docs, col("n_tokens"))
    assert_same_rows(
        plan.groupBy("source").agg(F.sum("taken")), [("x", 525), ("y", 175)]
    )


def test_reports_shortfall_for_unreachable_target(spark):
    docs = make_dirty_documents_df(
        spark, dict(enumerate(EDGE_CASE_TEXTS)), source=lambda _: None
    )
    sizes = [len(brute_force.split_words(text)) for text in EDGE_CASE_TEXTS]
    plan = SourceMixer(share=0.1).plan(docs).orderBy("doc_id").collect()
    assert [row.size for row in plan] == sizes and sum(
        row.taken for row in plan
    ) == sum(sizes) - max(sizes)
    assert {row.shortfall for row in plan} == {
        round(0.1 * sum(sizes)) - sum(row.taken for row in plan)
    }


def test_single_source_is_sampled_once_including_longest_texts(spark):
    texts = dict(enumerate(EDGE_CASE_TEXTS))
    sizes = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    plan = (
        SourceMixer()
        .plan(make_dirty_documents_df(spark, texts))
        .select("doc_id", "size", "taken")
    )
    assert_same_rows(plan, [(doc_id, size, size) for doc_id, size in sizes.items()])
