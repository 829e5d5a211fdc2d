"""Streaming queries that write to the articles table and the category stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from pagesheaf.jobs.articles import apply_out_of_order_writes
from pagesheaf.jobs.split import SourceTable
from pagesheaf.operators.stores import STORE_NAME_COLUMN
from pagesheaf.schemas import ARTICLE_WRITES, NOTES
from pagesheaf.sources.database import Append, Database
from pagesheaf.streaming.landing import Landing


def start_article_upserts(database: Database, landing: Landing) -> StreamingQuery:
    """Upsert incoming writes into the articles table, handling late, duplicate and out-of-order records."""
    writes = landing.read(database.spark, ARTICLE_WRITES)
    return landing.start(
        writes,
        database,
        "article_upserts",
        lambda batch: apply_out_of_order_writes(database, batch),
    )


def start_category_split(
    database: Database, landing: Landing, table: str = NOTES
) -> StreamingQuery:
    """Append each incoming row of a keyless table to the store for each of its categories."""

    def append_batch(batch: DataFrame) -> None:
        routed = SourceTable(table, batch).routed()
        database.write({table: Append(routed.rows, routed.store_column)})

    return landing.start(
        landing.read(database.spark, table), database, f"split_{table}", append_batch
    )


def build_note_store_report(database: Database) -> DataFrame:
    """Return the row count, distinct note count and latest note timestamp for each store."""
    return (
        database.read(NOTES)
        .groupBy(STORE_NAME_COLUMN)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("note_id").alias("n_notes"),
            F.max("noted_at").alias("last_noted_at"),
        )
    )
