"""Tests for tokenization, document chunking and sequence packing."""

import os
import random
import struct
from collections import defaultdict

import numpy as np
import pytest

from pagesheaf.llm import packing
from pagesheaf.llm.tokens import DEFAULT_TOKENIZER, TokenizerFile
from tests.llm.brute_force import compute_min_bin_count, tokenize_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    needs_tokenizers,
    generate_prose,
)
from tests.support.compare import assert_same_rows, evaluate_column_function


def as_ids(packed):
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


@needs_tokenizers
@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    fragments = [
        *"    \n\n\t\r,.,.'aZ7é×ß語🌱\xa0\x85 　\x1c",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)),
    ]
    tokenizer = TokenizerFile(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert list(
        map(as_ids, evaluate_column_function(spark, tokenizer.ids, texts))
    ) == tokenize_texts(texts, name)


@needs_tokenizers
def test_every_row_round_trips_through_packed_sequences(spark, either_join):
    rng, capacity = random.Random(0), 64
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(generate_prose(rng, rng.randrange(60)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, "no id")]
    docs = make_documents_df(spark, rows).selectExpr("*", "1 AS ids", "1 AS key")
    packed = packing.pack_documents(
        docs, TokenizerFile(spark), capacity, pool_pieces=200
    )
    sequences = {
        row.sequence_id: as_ids(row.ids)
        for row in packing.assemble_sequences(packed).collect()
    }

    chunks_by_doc = defaultdict(dict)
    for row in packed.collect():
        assert row.piece == 0 or row.length == capacity
        chunks_by_doc[row.doc_id][row.start] = sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    expected = [[*ids, 0] for ids in tokenize_texts(text for _, text in rows)]
    assert [
        sum(dict(sorted(chunks_by_doc[doc_id].items())).values(), [])
        for doc_id, _ in rows
    ] == expected
    n_tokens = sum(map(len, expected))
    assert (
        sum(map(len, sequences.values())) == n_tokens
        and max(map(len, sequences.values())) == capacity
    )
    assert len(sequences) <= 1.04 * n_tokens / capacity


def test_packing_is_independent_of_partitioning(spark):
    chunks = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "pmod(hash(id), 9) + 1 AS length", "0 AS offset"
    )
    assert_same_rows(
        *(
            packing.pack(chunks.repartition(n_partitions), 10, 100)
            for n_partitions in (1, 7)
        )
    )


@pytest.mark.parametrize("pool_pieces", [64, 100, 3000])
def test_repacks_underfilled_sequences_across_pools(spark, pool_pieces):
    chunks = spark.range(2030).selectExpr("id AS doc_id", "0 AS piece", "3 AS length")
    packed = packing.pack(chunks, 21, pool_pieces).collect()
    assert sorted(row.doc_id for row in packed) == list(range(2030))
    assert len({row.sequence_id for row in packed}) == 290
    assert (
        len(
            {
                (row.sequence_id, row.offset)
                for row in packed
                if row.offset in range(0, 21, 3)
            }
        )
        == 2030
    )


def test_packing_is_near_optimal_on_small_inputs():
    rng, extra_bins = np.random.default_rng(0), []
    for _ in range(300):
        lengths = -np.sort(-rng.integers(15, 60, 10))
        bins = packing.improve_by_swaps(lengths, packing.best_fit(lengths, 100), 100)
        assert np.bincount(bins, lengths).max() <= 100
        extra_bins.append(len(set(bins)) - compute_min_bin_count(lengths.tolist(), 100))
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 6


def test_swaps_reduce_best_fit_bin_count():
    lengths = np.array([5, 4, 4, 3, 2, 2])
    initial_bins = packing.best_fit(lengths, 10)
    assert (
        len(set(initial_bins)),
        len(set(packing.improve_by_swaps(lengths, initial_bins, 10))),
    ) == (3, 2)


def test_swaps_close_most_of_optimality_gap_when_perfect_packing_exists():
    length_pairs = np.random.default_rng(0).integers(600, 760, (1000, 2))
    lengths = -np.sort(
        -np.concatenate((length_pairs.ravel(), 2048 - length_pairs.sum(axis=1)))
    )
    initial_bins = packing.best_fit(lengths, 2048)
    improved_bins = packing.improve_by_swaps(lengths, initial_bins, 2048)
    assert np.bincount(improved_bins, lengths).max() <= 2048
    assert len(set(improved_bins)) - 1000 < (len(set(initial_bins)) - 1000) / 4
