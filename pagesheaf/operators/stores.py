"""Routing rows to per-category stores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    transform,
    when,
)

from pagesheaf import defaults
from pagesheaf.functions.cells import category_names, store_name
from pagesheaf.functions.expressions import let

STORE_NAME_COLUMN = "store_name"


def find_category_column(columns: Sequence[str]) -> str | None:
    """Find the highest-priority category column name, ignoring case. If several case variants exist, return the last."""
    known_names = defaults.CATEGORY_COLUMN_NAMES
    candidates = [
        column for column in reversed(columns) if column.lower() in known_names
    ]
    return min(
        candidates, key=lambda column: known_names.index(column.lower()), default=None
    )


def row_categories(df: DataFrame, category_column: str | None) -> Column:
    """Return each row's category names, or only Uncategorized if ``category_column`` is None."""
    if category_column is None:
        return array(lit(defaults.UNCATEGORIZED))
    return category_names(col(category_column), df.schema[category_column].dataType)


def route_to_stores(
    df: DataFrame,
    category_column: str | None,
    *,
    keyed: bool | Column,
    store_column: str = STORE_NAME_COLUMN,
) -> DataFrame:
    """Explode each row into one row per category, with the category's store name as the first column.

    Duplicates of a ``keyed`` row would overwrite each other, so its store names are deduplicated, without a shuffle.
    """
    stores = let(
        transform(row_categories(df, category_column), store_name),
        lambda stores: when(lit(keyed), array_distinct(stores)).otherwise(stores),
    )
    return df.select(explode(stores).alias(store_column), "*")


def collect_store_names(
    df: DataFrame, store_column: str = STORE_NAME_COLUMN
) -> list[str]:
    """Collect the distinct store names. Their count is bounded by the directories Spark lists to write or read them."""
    return [store for (store,) in df.select(store_column).distinct().collect()]


def with_mirror_store(articles: DataFrame) -> DataFrame:
    """Prepend a column with each article's mirror store, named after its full, unsplit category."""
    return articles.drop(STORE_NAME_COLUMN).select(
        store_name(col("category")).alias(STORE_NAME_COLUMN), "*"
    )


def unique_store_column_name(columns: Sequence[str]) -> str:
    """Return ``store_name``, prefixed with enough underscores to avoid a collision with ``columns``."""
    existing_names = {column.lower() for column in columns}
    name = STORE_NAME_COLUMN
    while name in existing_names:
        name = f"_{name}"
    return name


def flag_new_articles(articles: DataFrame, new_articles: DataFrame) -> DataFrame:
    """Add ``is_new``: whether the article's URL is in ``new_articles``, whose URLs must be distinct."""
    flagged = articles.join(
        new_articles.select("url", lit(True).alias("is_new")), "url", "left"
    )
    return flagged.fillna({"is_new": False}).select(*articles.columns, "is_new")


def flag_new_copies(mirror: DataFrame, new_articles: DataFrame) -> DataFrame:
    """Add ``is_new``: whether a ``mirror`` row is a copy of one of ``new_articles``."""
    return flag_copies(mirror, with_mirror_store(new_articles), "is_new")


def flag_copies(stores: DataFrame, copies: DataFrame, flag_column: str) -> DataFrame:
    """Add a flag that is true for rows that match ``copies`` on store name and URL."""
    flagged = stores.join(
        copies.select(STORE_NAME_COLUMN, "url", lit(True).alias(flag_column)),
        [STORE_NAME_COLUMN, "url"],
        "left",
    )
    return flagged.fillna({flag_column: False})
