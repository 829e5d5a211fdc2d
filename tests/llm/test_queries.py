"""Tests for the named queries and the corpus pipeline on sample and empty tables."""

import struct
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pagesheaf.llm import queries
from pagesheaf.llm.__main__ import main
from pagesheaf.llm.documents import DOCUMENT_COLUMNS, read_documents
from pagesheaf.scratch import get_scratch_dir
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    needs_tokenizers,
    make_dirty_documents_df,
)
from tests.support.compare import assert_same_rows


def compute_chunk_checksums(rows):
    """Return ``(doc_id, start, checksum)`` for each token chunk of the ``(doc_id, text)`` rows."""
    return [
        (
            doc_id,
            start,
            zlib.crc32(struct.pack(f"<{end - start}I", *[*ids, 0][start:end])),
        )
        for (doc_id, _), ids in zip(
            rows, brute_force.tokenize_texts(text for _, text in rows)
        )
        for start, end in pairwise([0, *range(len(ids) % 2048 + 1, len(ids) + 2, 2048)])
    ]


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def no_rows_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    make_documents_df(spark, {}).write.parquet(f"{data_dir}/documents.parquet")
    turns = spark.createDataFrame(
        [], "conv_id bigint, turn bigint, role string, text string"
    )
    turns.write.parquet(f"{data_dir}/conversations.parquet")
    return str(data_dir)


@needs_tokenizers
@pytest.mark.parametrize(
    "query",
    [
        queries.kd_tree_shards,
        queries.license_scan,
        queries.token_totals,
        queries.chat_transcripts,
    ],
)
def test_empty_tables_give_empty_results(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []


@needs_tokenizers
def test_pipeline_writes_empty_tables_for_empty_input_and_cleans_up_scratch(
    spark, no_rows_dir, tmp_path
):
    def list_scratch_tables():
        return {
            path
            for prefix in ("pieces", "staged")
            for path in Path(get_scratch_dir(spark)).glob(f"{prefix}-*")
        }

    tables_before = list_scratch_tables()
    corpus_pipeline.main([no_rows_dir, str(tmp_path)])
    assert list_scratch_tables() == tables_before
    output_tables = [
        spark.read.parquet(str(tmp_path / name)) for name in ("pieces", "sequences")
    ]
    assert all(table.isEmpty() and "ids" in table.columns for table in output_tables)


def test_substring_dedup_from_the_command_line(spark, sample_dir, texts, tmp_path):
    main(["substring_dedup", sample_dir, str(tmp_path / "result")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        brute_force.remove_repeated_passages(texts),
    )


def test_kd_tree_shards(spark, sample_dir, texts):
    rows = (
        read_documents(spark, sample_dir)
        .select("doc_id", "text", "lang", "source")
        .collect()
    )
    expected, shard_counts = [], Counter()
    for doc_id, shard in sorted(brute_force.assign_kd_tree_shards(rows, 8).items()):
        data = (texts[doc_id] or "").encode()
        expected.append(
            (
                doc_id,
                len(data) + 1,
                zlib.crc32(data),
                "bytes",
                shard,
                shard_counts[shard],
                None,
                False,
            )
        )
        shard_counts[shard] += 1
    assert_same_rows(queries.kd_tree_shards(spark, sample_dir), expected)


@needs_tokenizers
def test_sequence_packing(spark, sample_dir, texts):
    chunks = queries.sequence_packing(spark, sample_dir).orderBy("offset").collect()
    sequence_lengths = Counter()
    assert_same_rows(
        [(row.doc_id, row.start, row.ids_crc32) for row in chunks],
        compute_chunk_checksums(list(texts.items())),
    )
    for row in chunks:
        assert (row.offset, row.piece) == (
            sequence_lengths[row.sequence_id],
            -(-row.start // 2048),
        )
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) == 2048
        and len(sequence_lengths) <= sequence_lengths.total() // 2048 + 2
    )


def test_near_duplicate_groups(spark, sample_dir, texts):
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir),
        brute_force.find_near_duplicate_groups(texts, 85),
    )


def test_license_scan(spark, sample_dir, texts):
    rows = queries.license_scan(spark, sample_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        [(i, *brute_force.find_license_mentions(t)) for i, t in texts.items()],
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )


def test_quality_outliers_agree_with_low_quality_labels(spark, sample_dir):
    predictions = queries.quality_outliers(spark, sample_dir).filter("NOT base_failed")
    labelled = predictions.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).collect()
    confusion = Counter((row.quality, row.kept) for row in labelled)
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_chat_transcripts(spark, sample_dir):
    chats = defaultdict(list)
    for row in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        chats[row["conv_id"]].append((row["role"], row["text"]))
    transcripts = queries.chat_transcripts(spark, sample_dir).drop("trained_spans")
    assert_same_rows(transcripts, brute_force.find_maximal_conversations(chats))


@needs_tokenizers
def test_each_pipeline_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, tmp_path
):
    dirty_docs = make_dirty_documents_df(
        spark,
        dict(enumerate(EDGE_CASE_TEXTS, start=10**6)),
        source=lambda _: None,
        lang=lambda _: None,
    )
    docs = dirty_docs.unionByName(
        read_documents(spark, sample_dir), allowMissingColumns=True
    )
    stage_outputs = []
    assert set(CONFLICTING_COLUMNS) < set(docs.columns)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())
    *cleaning_outputs, mixed, chunks = stage_outputs
    assert all(
        tuple(rows[0].asDict()) == DOCUMENT_COLUMNS for rows in stage_outputs[:-1]
    )
    assert all(
        row.n_chars == len(row.text) for rows in stage_outputs[:-1] for row in rows
    )
    filtered, near_deduped, substring_deduped = (
        {row.doc_id: row.text for row in rows} for rows in cleaning_outputs
    )

    assert len(filtered) > 750 and not any(
        brute_force.compute_text_statistics(text)[-1] for text in filtered.values()
    )
    assert near_deduped == {
        row[0]: filtered[row[0]]
        for row in brute_force.find_near_duplicate_groups(filtered, 80)
        if row[-1]
    }
    expected_digests = {
        doc_id: digest
        for doc_id, n_words, n_removed, digest in brute_force.remove_repeated_passages(
            near_deduped
        )
        if n_removed < n_words
    }
    assert expected_digests == {
        i: sha256(" ".join(brute_force.split_words(text)).encode()).hexdigest()
        for i, text in substring_deduped.items()
    }

    source_sizes, sampled_sizes = Counter(), Counter()
    for totals, rows in ((source_sizes, cleaning_outputs[-1]), (sampled_sizes, mixed)):
        for row in rows:
            totals[row.source] += len(brute_force.split_words(row.text))
    assert dict(sampled_sizes) == pytest.approx(
        brute_force.compute_mix_targets(source_sizes), abs=25
    )

    expected = compute_chunk_checksums([(row.doc_id, row.text) for row in mixed])
    assert_same_rows(
        [(row.doc_id, row.start, row.ids_crc32) for row in chunks], expected
    )
    assert all(zlib.crc32(row.ids) == row.ids_crc32 for row in chunks)


@needs_tokenizers
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_dirty_input_in_isolation(spark, name, stage):
    texts = dict(enumerate(EDGE_CASE_TEXTS))
    result = stage(
        spark,
        make_dirty_documents_df(
            spark, texts, source=lambda _: None, lang=lambda _: None
        ),
        "",
    )
    assert {row.doc_id for row in result.collect()} == texts.keys() | (
        {None} if name == "packing" else set()
    )
    assert name == "packing" or tuple(result.columns) == DOCUMENT_COLUMNS
