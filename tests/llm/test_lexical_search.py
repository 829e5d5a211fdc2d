"""Tests for BM25 search against exhaustive scoring, and for pruning with term-pair upper bounds."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagesheaf.llm import queries, queries_sql
from pagesheaf.llm.lexical_search import SearchIndex
from pagesheaf.llm.max_score import (
    Postings,
    find_top_documents,
    build_clauses,
    compute_joint_maxima,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_doc_ids,
    generate_prose,
    make_dirty_documents_df,
)
from tests.support.compare import assert_matches_sql, assert_same_rows


def to_items_df(docs):
    return docs.withColumnRenamed("doc_id", "item_id")


def random_postings(rng, n_documents, density):
    docs = np.union1d(
        np.flatnonzero(rng.random(n_documents) < density),
        rng.integers(n_documents, size=1),
    )
    impacts = 1000 * rng.geometric(0.6, len(docs))
    return Postings(docs.astype(np.uint16), impacts, int(impacts.max()))


def score_all_documents(terms, n_documents):
    scores = np.zeros(n_documents, np.int64)
    for postings, weight in terms:
        scores[postings.docs] += weight * postings.impacts
    return scores


def test_benchmark_search_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_search(spark, sample_dir),
        queries_sql.BENCHMARK_SEARCH,
        sample_dir,
    )


@pytest.mark.parametrize(("segment_bytes", "block_terms"), [(2**20, 10**5), (1500, 60)])
def test_rankings_match_brute_force_on_dirty_input(
    spark, tmp_path, either_join, segment_bytes, block_terms
):
    rng = random.Random(1)
    texts = [
        f"every {generate_prose(rng, rng.choice((3, 40, 200)))}" for _ in range(250)
    ]
    texts = assign_doc_ids([*texts, *["tied Text_42"] * 45, *EDGE_CASE_TEXTS, "?!"])
    query_texts = [generate_prose(rng, n_words) for n_words in (1, 2, 5, 30, 30, 400)]
    query_texts = assign_doc_ids(
        [*query_texts, "every", "TIED tied 42", "éé", "unheard", *EDGE_CASE_TEXTS],
        seed=1,
    )
    query_log = to_items_df(
        make_documents_df(spark, dict(list(query_texts.items())[::2]))
    )
    index = SearchIndex.build(
        make_dirty_documents_df(spark, texts),
        str(tmp_path),
        query_log,
        segment_bytes,
        block_terms,
    )
    assert not index.pairs.isEmpty()
    assert_same_rows(
        index.search(to_items_df(make_dirty_documents_df(spark, query_texts))),
        brute_force.rank_documents(texts, query_texts),
    )
    reopened_results = SearchIndex(spark, str(tmp_path)).search(
        to_items_df(make_documents_df(spark, query_texts)), depth=2
    )
    assert_same_rows(
        reopened_results, brute_force.rank_documents(texts, query_texts, depth=2)
    )


def test_splits_posting_list_of_high_frequency_term(spark, tmp_path):
    docs = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "concat('all w', id % 35000) AS text"
    )
    docs = docs.union(
        make_documents_df(spark, {-n: "few" for n in range(1, 9)}).select(docs.columns)
    )
    items = {1: "w34999 w0"}
    index = SearchIndex.build(
        docs, str(tmp_path), to_items_df(make_documents_df(spark, items))
    )
    assert index.postings.agg(F.max("df")).first()[0] <= 2**16
    assert_same_rows(
        index.search(to_items_df(make_documents_df(spark, items))),
        brute_force.rank_documents(dict(docs.collect()), items),
    )


@pytest.mark.parametrize(
    ("texts", "asked"),
    [({}, {1: "a b"}), ({1: None, 2: "?"}, {1: "a b"}), ({1: "a b"}, {})],
)
def test_empty_index_or_query_set_returns_no_results(spark, tmp_path, texts, asked):
    items = to_items_df(make_documents_df(spark, asked))
    assert (
        SearchIndex.build(make_documents_df(spark, texts), str(tmp_path), items)
        .search(items)
        .collect()
        == []
    )


def test_pair_bound_equals_max_combined_score():
    rng = np.random.default_rng(0)
    for _ in range(300):
        terms = {
            term: (
                random_postings(rng, 200, rng.random() ** 3),
                int(rng.integers(1, 9)),
            )
            for term in (0, 1)
        }
        clauses = build_clauses(
            terms, [(0, 1, compute_joint_maxima(terms[0][0], terms[1][0]).tolist())]
        )
        assert (
            sum(clause.bound for clause in clauses)
            == score_all_documents(terms.values(), 200).max()
        )


def test_pair_bounds_prune_more_than_single_term_bounds_with_same_results():
    rng = np.random.default_rng(1)
    n_documents = 20_000
    visit_counts = np.zeros(3, int)
    doc_ids = rng.permutation(n_documents)
    for _ in range(20):
        densities = np.sort(rng.random(12) ** 4) / 2
        terms = dict(
            enumerate(
                (random_postings(rng, n_documents, d), int(-10 * np.log(d)))
                for d in densities
            )
        )
        pairs = [
            (a, b, compute_joint_maxima(terms[a][0], terms[b][0]).tolist())
            for a, b in pairwise(terms)
        ]
        scores = score_all_documents(terms.values(), n_documents)
        top_indices = np.lexsort((doc_ids, -scores))[:10]
        rankings = [
            find_top_documents(build_clauses(terms, pair_bounds), doc_ids, 10, 1)
            for pair_bounds in (pairs, [])
        ]
        for ranking in rankings:
            assert (
                ranking.doc_ids.tolist() == doc_ids[top_indices].tolist()
                and (ranking.scores == scores[top_indices]).all()
            )
        visit_counts += [
            *(ranking.n_visited for ranking in rankings),
            sum(len(postings.docs) for postings, _ in terms.values()),
        ]
    with_pairs, without_pairs, exhaustive = visit_counts
    assert with_pairs < without_pairs < exhaustive


def test_long_disjoint_posting_lists_are_pruned_only_with_pair_bound():
    doc_ids = np.arange(10_000, dtype=np.uint16)
    rare, even, odd = (
        Postings(docs, np.ones(len(docs), int), 1)
        for docs in (doc_ids[:10], doc_ids[::2], doc_ids[1::2])
    )
    terms = {0: (rare, 3), 1: (even, 2), 2: (odd, 2)}
    pairs = [(1, 2, compute_joint_maxima(even, odd).tolist())]
    with_pairs, without_pairs = (
        find_top_documents(build_clauses(terms, pair_bounds), doc_ids, 10, 1)
        for pair_bounds in (pairs, [])
    )
    assert with_pairs.scores.tolist() == without_pairs.scores.tolist() == [5] * 10
    assert (with_pairs.n_visited, without_pairs.n_visited) == (
        10 + 2 * 10,
        10 + 5000 + 5005,
    )
