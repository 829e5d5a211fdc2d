"""Tests for k-d tree sharding: balance, locality, duplicate groups and output files."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from pagesheaf.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    generate_prose,
    make_dirty_documents_df,
)
from tests.support.metrics import recorded


def test_shards_are_balanced_despite_source_skew_and_large_duplicate_group(
    spark, tmp_path, either_join
):
    rng = random.Random(0)
    duplicated_texts = [generate_prose(rng, 9) for _ in range(40)]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS[:5],
            *["copy " * 20] * 400,
            *duplicated_texts * 3,
            *(generate_prose(rng, n % 40) for n in range(700)),
        ]
    )
    sources = {
        doc_id: rng.choice(["hot", "hot", "hot", "a", "b", None]) for doc_id in texts
    }
    docs = make_dirty_documents_df(
        spark, texts, source=sources.get, lang=lambda doc_id: None
    )
    sizes = {doc_id: len((text or "").encode()) + 1 for doc_id, text in texts.items()}
    target_bytes = sum(sizes.values()) // 5 + 1
    assignment = assign_shards(docs, target_bytes)

    rows = assignment.collect()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(dict)
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard][row.slot] = row.doc_id
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    assert sorted(shard_sizes) == [0, 1, 2, 3, 4] and all(
        abs(size / target_bytes - 1) < 0.02 for size in shard_sizes.values()
    )
    assert (
        all(len(shards_by_text[text]) == 1 for text in duplicated_texts)
        and len(shards_by_text["copy " * 20]) > 1
    )
    assert all(
        row.group_split == (len(shards_by_text[texts[row.doc_id]]) > 1) for row in rows
    )

    write_shards(docs, assignment, str(tmp_path / "shards"))
    for shard, ids in slots_by_shard.items():
        (file,) = tmp_path.glob(f"shards/shard={shard}/*.parquet")
        assert pq.read_table(file)["doc_id"].to_pylist() == [
            ids[slot] for slot in range(len(ids))
        ]


@pytest.mark.parametrize("n_copies", [40, 60, 900])
def test_duplicates_at_split_boundary_are_colocated_if_they_fit_one_shard(
    spark, n_copies
):
    text_expr = f"IF(abs(id - 1999.5) < {n_copies / 2}, 'copy', string(id)) AS text"
    rows = assign_shards(
        spark.range(1000, 3000).selectExpr("id AS doc_id", text_expr),
        n_shards=2,
        dimensions=[],
    ).collect()
    assert (
        len({row.shard for row in rows if abs(row.doc_id - 1999.5) < n_copies / 2}) == 1
    )
    assert abs(sum(row.shard for row in rows) - 1000) <= 20 and not any(
        row.group_split for row in rows
    )


def test_oversized_document_gets_valid_shard_and_slot(spark):
    texts = dict(enumerate(EDGE_CASE_TEXTS))
    rows = (
        assign_shards(make_dirty_documents_df(spark, texts), n_shards=4)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.size for row in rows] == [
        len((text or "").encode()) + 1 for text in EDGE_CASE_TEXTS
    ]
    for shard, count in Counter(row.shard for row in rows).items():
        assert shard in range(4) and [
            row.slot for row in rows if row.shard == shard
        ] == list(range(count))


def test_splits_each_node_at_median_of_widest_dimension(spark):
    docs = spark.range(64).selectExpr(
        "id AS doc_id", "string(id + 10) AS text", "id % 8 AS x", "id div 8 AS y"
    )
    shards = dict(
        assign_shards(docs, n_shards=4, dimensions=["x", "y"])
        .select("doc_id", "shard")
        .collect()
    )
    assert shards == {
        doc_id: 2 * (doc_id % 8 >= 4) + (doc_id // 8 >= 4) for doc_id in range(64)
    }


def test_deep_tree_meets_target_size_in_every_leaf(spark):
    docs = spark.range(1000, 4000).selectExpr(
        "id AS doc_id", "string(id) AS text", "IF(id % 9 > 0, id % 7, NULL) AS x"
    )
    shard_counts = Counter(
        row.shard
        for row in assign_shards(docs, target_bytes=10, dimensions=["x"]).collect()
    )
    assert shard_counts == dict.fromkeys(range(1500), 2)


def test_oversized_document_is_not_split(spark):
    texts = dict(enumerate(EDGE_CASE_TEXTS))
    rows = sorted(
        assign_shards(make_dirty_documents_df(spark, texts), n_shards=4).collect()
    )
    encoded = [(text or "").encode() for text in texts.values()]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(data) + 1, zlib.crc32(data)) for data in encoded
    ]
    assert len({(row.shard, row.slot) for row in rows}) == len(texts) and {
        row.shard for row in rows
    } <= {0, 1, 2, 3}


def test_uses_only_equi_joins_including_at_root(spark, tmp_path):
    docs = spark.range(40).selectExpr(
        "id AS doc_id",
        "repeat('a', int(id)) AS text",
        "'en' AS lang",
        "'web' AS source",
    )
    with recorded(spark, tmp_path) as metrics:
        assert {row.shard for row in assign_shards(docs, n_shards=2).collect()} == {
            0,
            1,
        }
    plans = "".join(
        event.get("physicalPlanDescription", "") for event in metrics.events
    )
    assert (
        "HashJoin" in plans
        and "NestedLoopJoin" not in plans
        and "CartesianProduct" not in plans
    )
