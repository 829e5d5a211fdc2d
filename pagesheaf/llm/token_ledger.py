"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

Each batch of changes produces signed entries: positive for a document's new count, negative for its previous count.
Totals are additive, so they are updated by adding the batch's entries, and only new or changed texts are tokenized.

Each batch writes to a new folder and commits by publishing a small marker file, named after the batch, that points to
it. Commits are atomic and idempotent: an interrupted or redelivered batch does not affect the totals. Periodically a
batch also writes a snapshot of all entries so far (the ``balance`` table), so later batches can skip older entries.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    grouping,
    lit,
    octet_length,
    split_part,
    to_json,
    xxhash64,
)

from pagesheaf.files import SharedPath
from pagesheaf.functions.expressions import nested_literal
from pagesheaf.llm.documents import join_metadata, deduplicate_by_doc_id, text_or_empty
from pagesheaf.llm.tokens import ID_BYTES, TokenizerFile
from pagesheaf.operators.skew import prefilter_by_keys, repartition_if_small
from pagesheaf.scratch import checkpoint

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
SNAPSHOT_INTERVAL = 32

_SNAPSHOT_SUFFIX = "-balance"
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint, n_bytes bigint"
_ENTRIES_SCHEMA = f"doc_id bigint, digest bigint, {_TOTALS_SCHEMA}"


class TokenLedger:
    """A ledger of token counts stored in ``folder``. Supports only one writer at a time.

    Methods that take a ``batch_id`` are no-ops and return ``False`` if that batch is already committed.
    Edge cases follow :mod:`pagesheaf.llm.documents`: a null text counts as a document with zero tokens, and a null
    source or language forms its own group. A snapshot is written every ``balance_every`` batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, balance_every: int = SNAPSHOT_INTERVAL
    ):
        self._spark = spark
        self._balance_every = balance_every
        self._folder = SharedPath(spark, folder)
        self._markers = self._folder / "committed"

    def totals(self) -> DataFrame:
        """Return document, token and byte counts for each non-empty (source, language, tokenizer version) group."""
        return self._read("totals", _TOTALS_SCHEMA, self._markers_in_order()[-1:])

    def history(self) -> DataFrame:
        """Return the :meth:`totals` as of each committed ``batch``, numbered from 0."""
        markers = self._markers_in_order()
        batch_numbers = {
            (self._markers / marker).read_text(): number
            for number, marker in enumerate(markers)
        }
        folder = split_part(col("_metadata.file_path"), lit("/"), lit(-3))
        batch = nested_literal(batch_numbers, "map<string, int>")[folder].alias("batch")
        return self._read("totals", _TOTALS_SCHEMA, markers).select(batch, "*")

    def rollup(self) -> DataFrame:
        """Return the :meth:`totals` with per-tokenizer subtotals, flagged by ``all_sources`` and ``all_langs``."""
        grouping_sets = [
            ["tokenizer", *columns]
            for columns in (["source", "lang"], ["source"], ["lang"], [])
        ]
        flags = (
            grouping(name).cast("boolean").alias(f"all_{name}s")
            for name in ("source", "lang")
        )
        return (
            self.totals()
            .groupingSets(grouping_sets, *GROUP_COLUMNS)
            .agg(*flags, *(F.sum(name).alias(name) for name in MEASURES))
        )

    def counts(self) -> DataFrame:
        """Return the current counts for each document and tokenizer version."""
        return _aggregate_net_totals(self._entries(), "doc_id", "digest").drop("digest")

    def upsert(self, batch_id: str, docs: DataFrame, tokenizer: TokenizerFile) -> bool:
        """Insert counts for new ``docs`` and update those whose text, source or language has changed."""
        return self._commit(
            batch_id, lambda: self._changes(docs, tokenizer, is_whole_corpus=False)
        )

    def sync(self, batch_id: str, docs: DataFrame, tokenizer: TokenizerFile) -> bool:
        """Run :meth:`upsert` on the full corpus and delete this tokenizer's counts for documents not in ``docs``."""
        return self._commit(
            batch_id, lambda: self._changes(docs, tokenizer, is_whole_corpus=True)
        )

    def delete(self, batch_id: str, doc_ids: DataFrame) -> bool:
        """Remove documents by ``doc_id`` from the totals of all tokenizers. Unknown ids are ignored."""
        return self._commit(
            batch_id,
            lambda: _negate_measures(
                _aggregate_net_totals(
                    _filter_by_doc_ids(self._entries(), doc_ids), "doc_id", "digest"
                )
            ),
        )

    def _changes(
        self, docs: DataFrame, tokenizer: TokenizerFile, is_whole_corpus: bool
    ) -> DataFrame:
        docs = deduplicate_by_doc_id(docs, "text", "source", "lang").withColumn(
            "text", text_or_empty()
        )
        docs = docs.withColumn(
            "digest", xxhash64("text", to_json(array("source", "lang")))
        )
        if not self._markers_in_order():
            return _count_tokens(docs, tokenizer)
        versions = checkpoint(docs.select("doc_id", "digest"))
        entries = self._entries().filter(col("tokenizer") == tokenizer.version)
        existing = checkpoint(
            _aggregate_net_totals(
                entries if is_whole_corpus else _filter_by_doc_ids(entries, versions),
                "doc_id",
                "digest",
            )
        )
        changed_ids = checkpoint(
            versions.join(existing, ["doc_id", "digest"], "left_anti").select("doc_id")
        )
        outdated = existing.join(versions, ["doc_id", "digest"], "left_anti")
        return _count_tokens(
            join_metadata(docs, changed_ids, "left_semi"), tokenizer
        ).unionByName(_negate_measures(outdated))

    def _commit(self, batch_id: str, make_entries: Callable[[], DataFrame]) -> bool:
        batch_hash = hashlib.sha256(batch_id.encode()).hexdigest()
        markers = self._markers_in_order()
        if any(marker.endswith(batch_hash) for marker in markers):
            return False
        batch_dir = self._folder.new_child("batch")
        make_entries().write.parquet(f"{batch_dir}/entries")
        entries = self._spark.read.schema(_ENTRIES_SCHEMA).parquet(
            f"{batch_dir}/entries"
        )
        suffix = ""
        totals = self._read("totals", _TOTALS_SCHEMA, markers[-1:]).unionByName(
            entries.select(*GROUP_COLUMNS, *MEASURES)
        )
        _aggregate_net_totals(totals).write.parquet(f"{batch_dir}/totals")
        if (len(markers) + 1) % self._balance_every == 0:
            _aggregate_net_totals(
                self._entries().unionByName(entries), "doc_id", "digest"
            ).write.parquet(f"{batch_dir}/balance")
            suffix = _SNAPSHOT_SUFFIX
        if self._markers_in_order() != markers:
            raise FileExistsError(
                f"Another job has committed to {self._folder} in the meantime"
            )
        (self._markers / f"{len(markers):010}{suffix}-{batch_hash}").publish_text(
            str(batch_dir).rpartition("/")[2]
        )
        return True

    def _markers_in_order(self) -> list[str]:
        return [name for name in self._markers.names() if "." not in name]

    def _entries(self) -> DataFrame:
        """Read the latest snapshot and all entries committed after it."""
        markers = self._markers_in_order()
        n_compacted = max(
            (n for n, marker in enumerate(markers, 1) if _SNAPSHOT_SUFFIX in marker),
            default=0,
        )
        snapshot = self._read("balance", _ENTRIES_SCHEMA, markers[:n_compacted][-1:])
        return snapshot.union(
            self._read("entries", _ENTRIES_SCHEMA, markers[n_compacted:])
        )

    def _read(self, table: str, schema: str, markers: list[str]) -> DataFrame:
        paths = [
            f"{self._folder}/{(self._markers / marker).read_text()}/{table}"
            for marker in markers
        ]
        return self._spark.read.schema(schema).parquet(*paths)


def _count_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    measures = (
        lit(1),
        octet_length(tokenizer.ids("text")) / ID_BYTES,
        octet_length("text"),
    )
    measures = (
        measure.cast("bigint").alias(name) for name, measure in zip(MEASURES, measures)
    )
    version = lit(tokenizer.version).alias("tokenizer")
    return repartition_if_small(docs).select(
        "doc_id", "digest", "source", "lang", version, *measures
    )


def _filter_by_doc_ids(entries: DataFrame, docs: DataFrame) -> DataFrame:
    ids = checkpoint(docs.select(col("doc_id").cast("bigint")).distinct())
    return prefilter_by_keys(entries, ids).join(ids, "doc_id", "left_semi")


def _aggregate_net_totals(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures by ``keys`` and ``GROUP_COLUMNS``, dropping groups whose document count nets to zero."""
    return (
        entries.groupBy(*keys, *GROUP_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
        .filter("n_docs != 0")
    )


def _negate_measures(entries: DataFrame) -> DataFrame:
    return entries.withColumns({name: -col(name) for name in MEASURES})
