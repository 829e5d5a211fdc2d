"""Helpers for order-independent result comparison and computing expected rows with DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows in any order, counting duplicates and allowing a float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left!r:.900} != {right!r:.900}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        cursor = connection.execute(sql)
        assert result_df.columns == [column[0] for column in cursor.description]
        assert_same_rows(result_df, cursor.fetchall())


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply ``function`` as a column expression to ``values`` and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"place int, value {data_type}"
    ).coalesce(1)
    return [
        result
        for _, result in sorted(df.select("place", function(df["value"])).collect())
    ]


def _sort_rows(rows):
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-15)
    return one == other
