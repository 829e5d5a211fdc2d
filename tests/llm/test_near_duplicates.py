"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pagesheaf.llm.arrays import shingle_sets
from pagesheaf.llm.chosen_path import ChosenPathForest
from pagesheaf.llm.near_duplicates import NearDuplicateDetector
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    assign_doc_ids,
    generate_prose,
    make_dirty_documents_df,
)
from tests.support.compare import assert_same_rows


def test_groups_match_brute_force_for_borderline_pairs_chains_and_edge_cases(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "éé",
        "ÉÉ",
        "a b c d",
        "A  b\nc d",
        "a b c d e",
    ]
    for _ in range(150):
        text = generate_prose(rng, rng.randrange(55, 140))
        texts += [text, apply_random_edits(rng, text, rng.choice((1, 2)))]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    # Sharing 17 of 20 shingles is exactly at the Jaccard threshold; 16 of 19 is just below it.
    for prefix, sizes in (("x", (21, 24)), ("y", (20, 23))):
        texts += [" ".join(f"{prefix}{n}" for n in range(size)) for size in sizes]
    texts = assign_doc_ids(texts)
    assert_same_rows(
        NearDuplicateDetector(85).groups(make_dirty_documents_df(spark, texts)),
        brute_force.find_near_duplicate_groups(texts, 85),
    )


def test_cluster_exceeding_leaf_and_task_limits_stays_connected(spark, either_join):
    rng = random.Random(1)
    page = generate_prose(rng, 150)
    passage = generate_prose(rng, 80)
    texts = [page] * 30 + [
        apply_random_edits(rng, page, rng.choice((1, 1, 1, 2, 3, 5)))
        for _ in range(250)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-40:]] + [
        f"{passage} {generate_prose(rng, n % 40)}" for n in range(80)
    ]
    texts = assign_doc_ids(texts)
    detector = NearDuplicateDetector(80, block_shingles=5000, leaf_size=8)
    assert_same_rows(
        detector.groups(make_documents_df(spark, texts)),
        brute_force.find_near_duplicate_groups(texts, 80),
    )


def test_deduplicate_keeps_one_document_per_group_and_preserves_columns(spark):
    docs = make_dirty_documents_df(
        spark, {4: "a b", 2: "A B", 3: "c", 1: None, 0: None}
    )
    deduplicated = NearDuplicateDetector().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 1, 2, 3]


def test_minhash_collision_rate_matches_jaccard_similarity():
    texts = [
        " ".join(f"{pair}/{n}" for n in range(size + 4))
        for pair in range(400)
        for size in (80, 100)
    ]
    tokens = ChosenPathForest(0.8).minwise_tokens(*shingle_sets(pa.array(texts), 5))
    tokens = np.array([np.frombuffer(row, np.uint16) for row in tokens.to_pylist()])
    collision_rates = (tokens[0::2] == tokens[1::2]).mean(axis=1)
    assert collision_rates.mean() == pytest.approx(0.8, abs=0.006)
    assert collision_rates.std() == pytest.approx(
        (0.8 * 0.2 / tokens.shape[1]) ** 0.5, rel=0.15
    )


def test_higher_recall_requires_more_trees():
    forests = [ChosenPathForest(0.8, recall) for recall in (0.9, 0.9999)]
    assert forests[0].n_trees < forests[1].n_trees
    assert all(
        forest.recall_with(forest.n_trees) >= forest.recall for forest in forests
    )
