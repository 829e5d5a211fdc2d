"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py INPUTS OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return only the ``documents`` columns. See :mod:`pagesheaf.llm.documents` for how irregular rows are handled.
"""

import argparse
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from pagesheaf.files import SharedPath
from pagesheaf.llm.documents import DOCUMENT_COLUMNS, read_documents
from pagesheaf.llm.mixing import SourceMixer
from pagesheaf.llm.near_duplicates import NearDuplicateDetector
from pagesheaf.llm.packing import pack_documents, assemble_sequences
from pagesheaf.llm.quality import QualityRules
from pagesheaf.llm.repeated_passages import remove_repeated_spans
from pagesheaf.llm.tokens import TokenizerFile
from pagesheaf.scratch import new_scratch_path, get_scratch_dir, staged
from pagesheaf.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive or outliers for their language and source."""
    return QualityRules().filter(docs.select(*DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (5-word shingle similarity of at least 0.8)."""
    return NearDuplicateDetector().deduplicate(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans of 20 or more words, and drop any document this leaves empty."""
    deduplicated_df = remove_repeated_spans(
        docs.select(*DOCUMENT_COLUMNS), drop_emptied=True
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return deduplicated_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights cycling through 5, 2, 1. Upsampled documents appear as duplicate rows."""
    return SourceMixer().apply(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, ids_dir: str | None = None
) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. Return one row per piece with its token IDs."""
    return pack_documents(docs, TokenizerFile(spark), ids_dir=ids_dir)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and write the result to ``output_dir``, which must not exist.

    Each stage's output is staged as Parquet on shared storage, so losing an executor only recomputes part of one
    stage. Staged data is deleted once the next stage is written, leaving no text or token IDs outside the output.
    """
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    output_dir = output_dir or new_scratch_path(spark, "sequences")
    with ExitStack() as staging_stack:
        for _, stage in cleaning_stages:
            with staging_stack.pop_all():
                docs = staging_stack.enter_context(staged(stage(spark, docs, sf_dir)))
        with SharedPath(spark, get_scratch_dir(spark)).temporary_folder(
            "pieces"
        ) as scratch_dir:
            last_stage(spark, docs, sf_dir, ids_dir=f"{scratch_dir}/ids").write.parquet(
                output_dir
            )
    return spark.read.parquet(output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean, mix and pack documents into training sequences."
    )
    parser.add_argument("inputs", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for the Parquet tables pieces and sequences"
    )
    args = parser.parse_args(argv)
    pieces_df = run(
        SparkSession.getActiveSession() or build_session(),
        args.inputs,
        f"{args.output}/pieces",
    )
    assemble_sequences(pieces_df).write.parquet(f"{args.output}/sequences")


if __name__ == "__main__":
    main()
