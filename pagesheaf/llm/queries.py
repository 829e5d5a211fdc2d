"""Queries that take ``(spark, data_dir)`` and run the operators on full tables with production settings."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from pagesheaf.files import SharedPath
from pagesheaf.llm.chat import format_conversations
from pagesheaf.llm.documents import read_documents, text_or_empty, split_words
from pagesheaf.llm.lexical_search import SearchIndex
from pagesheaf.llm.license_templates import MENTION
from pagesheaf.llm.licenses import format_match_labels, scan_licenses
from pagesheaf.llm.mixing import SourceMixer
from pagesheaf.llm.near_duplicates import NearDuplicateDetector
from pagesheaf.llm.packing import build_packing_plan
from pagesheaf.llm.quality import QualityRules
from pagesheaf.llm.repeated_passages import remove_repeated_spans
from pagesheaf.llm.sharding import assign_shards
from pagesheaf.llm.simhash import SimHash
from pagesheaf.llm.token_ledger import TokenLedger
from pagesheaf.llm.tokens import TokenizerFile
from pagesheaf.llm.vector_codes import ProductQuantizer
from pagesheaf.operators.skew import join_small_lookup
from pagesheaf.scratch import checkpoint, new_scratch_path, get_scratch_dir


def kd_tree_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Partition documents into shards of nearly equal byte size, clustered by language, source and length.

    Shards are balanced by bytes rather than fixed by key, so ``grown_shard`` cannot be predicted and is always null.
    """
    shards = assign_shards(read_documents(spark, data_dir), n_shards=n_shards)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "group_split",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 20 or more words that occur earlier in the corpus, and return a digest of the remaining text."""
    kept_sha256 = sha2(array_join(split_words(text_or_empty()), " "), 256).alias(
        "kept_sha256"
    )
    return remove_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_sha256
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into as few 2,048-token sequences as possible, and return each piece's assignment."""
    return build_packing_plan(
        read_documents(spark, data_dir), TokenizerFile(spark, tokenizer_path)
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against fixed thresholds and by its distance from its language and source peer group."""
    results = QualityRules().verdicts(read_documents(spark, data_dir))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance", "peer_weight"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license texts, notices and mentions in every document. The ``base`` columns summarize mentions only."""
    matches = col("matches")
    mentions = F.filter(matches, lambda match: match["score"] == MENTION)
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("bigint").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        format_match_labels(mentions).alias("base_labels"),
        format_match_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, min_percent: int = 85
) -> DataFrame:
    """Group documents by the Jaccard similarity of their 5-word shingles, and mark the first of each group as kept."""
    return NearDuplicateDetector(min_percent).groups(read_documents(spark, data_dir))


def token_totals(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None = None,
    batch_id: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Sync a token ledger (a new one by default) with the documents and return its totals.

    An existing ledger is updated incrementally, processing only documents added, changed or removed since the last run.
    """
    ledger = TokenLedger(spark, ledger_dir or new_scratch_path(spark, "ledger"))
    ledger.sync(
        batch_id or uuid.uuid4().hex,
        read_documents(spark, data_dir),
        TokenizerFile(spark, tokenizer_path),
    )
    return ledger.totals()


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, dropping those that are earlier snapshots of longer ones."""
    return format_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix with source weights 5, 2 and 1."""
    plan = SourceMixer().plan(read_documents(spark, data_dir))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "shortfall",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints over 4-word shingles differ in at most 4 of their 64 bits."""
    groups = SimHash().groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-quantize each embedding to 16 bytes, and report the quantization error per vector and per label."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codebooks = ProductQuantizer().fit(embeddings)
    # Wrap the label in a struct to make the join null-safe.
    codes = checkpoint(codebooks.encode(embeddings, "vec_id", "label")).withColumn(
        "label", struct("label")
    )
    label_errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    code = lower(F.hex("code")).alias("code")
    digest = lit(codebooks.sha256()).alias("codebooks_sha256")
    return join_small_lookup(codes, label_errors, "label", "vec_id").select(
        "vec_id", code, "error", "label_error", digest
    )


def benchmark_search(
    spark: SparkSession, data_dir: str, index_dir: str | None = None, depth: int = 20
) -> DataFrame:
    """Rank all documents by BM25 for each benchmark item. The index is kept only if ``index_dir`` is given."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    with SharedPath(spark, get_scratch_dir(spark)).temporary_folder(
        "index"
    ) as temp_dir:
        index = SearchIndex.build(
            read_documents(spark, data_dir), index_dir or str(temp_dir), query_log=items
        )
        return index.search(items, depth)
