"""Tests for pairing each document with its successor, using a sorted list as the reference."""

import random

import pytest

from pagesheaf.llm.documents import deduplicate_by_doc_id
from pagesheaf.llm.neighbours import with_next
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_dirty_documents_df,
)
from tests.support.compare import assert_same_rows


def test_pairs_successors_across_blocks_and_sizes_partitions_by_bytes(
    spark, either_join
):
    ids = sorted(
        random.Random(0).sample(
            [*range(-300, 300), *range(10**12, 10**13, 10**12)], 308
        )
    )
    texts = dict(zip(ids, [*EDGE_CASE_TEXTS, *map(str, range(300))]))
    pairs = with_next(
        deduplicate_by_doc_id(make_dirty_documents_df(spark, texts)), task_bytes=10_000
    )
    expected = [
        (doc_id, texts[doc_id], next_id, texts[next_id])
        for doc_id, next_id in zip(ids, ids[1:] + ids[:1])
    ]
    assert_same_rows(
        pairs.selectExpr(
            "own.doc_id AS a", "own.text AS b", "next.doc_id", "next.text"
        ),
        expected,
    )
    assert pairs.rdd.getNumPartitions() == -(
        -sum(len((text or "").encode()) for text in texts.values()) // 10_000
    )


@pytest.mark.parametrize("texts", [{}, {5: None}])
def test_single_document_is_its_own_successor(spark, texts):
    assert [
        (row.own.doc_id, row.next.doc_id)
        for row in with_next(make_documents_df(spark, texts)).collect()
    ] == [(doc_id, doc_id) for doc_id in texts]
