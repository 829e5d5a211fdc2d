"""Tests for substring deduplication against a brute-force reference that tracks every window seen."""

import hashlib
import random

import pyarrow as pa
import pytest

from pagesheaf.llm import repeated_passages
from pagesheaf.llm.repeated_passages import remove_repeated_spans, find_repeated_spans
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    assign_doc_ids,
    generate_prose,
    make_dirty_documents_df,
)
from tests.support.compare import assert_same_rows


def to_digest_rows(rows):
    normalized_texts = (
        " ".join(brute_force.split_words(row.text)).encode() for row in rows
    )
    return [
        (r.doc_id, r.n_words, r.n_removed, hashlib.sha256(text).hexdigest())
        for r, text in zip(rows, normalized_texts)
    ]


@pytest.mark.parametrize(
    "fan_out", [repeated_passages.FAN_OUT, 3], ids=["one hop", "three hops"]
)
def test_removes_only_repeats_of_at_least_window_length_at_any_offset(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(repeated_passages, "FAN_OUT", fan_out)
    rng, texts = random.Random(0), list(EDGE_CASE_TEXTS) * 2
    for length in (19, 20, 21, 55):
        for offset in range(11):
            passage = generate_prose(rng, length)
            texts += [
                f"{generate_prose(rng, start)} {passage} {generate_prose(rng, start % 3)}"
                for start in (offset, rng.randrange(11))
            ]
    page = generate_prose(rng, 400)
    footer = generate_prose(rng, 30)
    texts += (
        [page] * 40
        + [apply_random_edits(rng, page, 9) for _ in range(9)]
        + [f"{generate_prose(rng, n)} {footer}" for n in range(60)]
    )
    texts = assign_doc_ids(texts)
    rows = remove_repeated_spans(
        make_dirty_documents_df(spark, texts), bucket_bytes=20_000
    ).collect()
    assert_same_rows(to_digest_rows(rows), brute_force.remove_repeated_passages(texts))
    assert all(row.text == texts[row.doc_id] for row in rows if not row.n_removed)
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)


@pytest.mark.parametrize("window", [1, 7, 12])
def test_removes_overlapping_repeats_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = assign_doc_ids(
        [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    )
    rows = remove_repeated_spans(make_documents_df(spark, texts), window).collect()
    assert_same_rows(
        to_digest_rows(rows), brute_force.remove_repeated_passages(texts, window)
    )


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    docs = make_documents_df(
        spark,
        {
            1: "a b c d e f",
            2: " x\ta b  c\nd e f\n\ny b c d",
            3: "b c d",
            4: " ",
            5: None,
        },
    )
    assert_same_rows(
        find_repeated_spans(docs, 3), [(2, [(1, 7), (8, 11)]), (3, [(0, 3)])]
    )
    deduplicated = remove_repeated_spans(docs, 3, drop_emptied=True).select(
        "doc_id", "text"
    )
    assert_same_rows(
        deduplicated, [(1, "a b c d e f"), (2, " x\ty "), (4, " "), (5, None)]
    )


@pytest.mark.parametrize("n_buckets", [10**6, 10**7])
def test_shuffle_stages_do_not_emit_a_row_for_every_bucket(n_buckets):
    rng, (first_stage, last_stage) = random.Random(
        0
    ), repeated_passages._plan_shuffle_stages(n_buckets)
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": [generate_prose(rng, 100_000)]})
        for doc_id in (1, 2)
    ]
    anchor_tables = [
        pa.Table.from_batches(repeated_passages._emit_anchors([batch], 10, first_stage))
        for batch in batches
    ]
    assert all(
        len(table) <= 2 * first_stage.width <= 2 * repeated_passages.FAN_OUT
        for table in anchor_tables
    )
    assert set(anchor_tables[0]["bucket"].to_pylist()).isdisjoint(
        anchor_tables[1]["bucket"].to_pylist()
    )

    intermediate_bucket = anchor_tables[0].slice(0, 1)
    rebucketed = repeated_passages._rebucket_positions(
        intermediate_bucket, last_stage.width
    )
    assert set(rebucketed["bucket"].to_numpy() // first_stage.width) == set(
        intermediate_bucket["bucket"].to_numpy() // first_stage.width
    )
    assert sum(map(len, rebucketed["start"].to_pylist())) == len(
        intermediate_bucket["start"][0].as_py()
    )
