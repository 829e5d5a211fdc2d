"""Test product quantisation against an integer-arithmetic reference implementation and SQL."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from pagesheaf.llm import queries, queries_sql
from pagesheaf.llm.vector_codes import Codebooks, ProductQuantizer
from tests.llm import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def random_vectors(count, size, seed=0):
    rng = random.Random(seed)
    return [[rng.gauss(0, 0.2) for _ in range(size)] for _ in range(count)]


def table(spark, vectors):
    return spark.createDataFrame(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)][::-1], SCHEMA
    )


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.vector_codes(spark, sample_dir), queries_sql.VECTOR_CODES, sample_dir
    )


def test_query_handles_edge_cases(spark, tmp_path, either_join):
    # Identical initial centroids tie for every vector, and small negative components round down, away from zero.
    vectors = [
        [0.0] * 32,
        [-0.0] * 32,
        [-1e-9] * 32,
        [1000.5, -1000.5] * 16,
        *random_vectors(150, 32),
    ]
    rows = [
        (3 * i - 9, vector, (None, 1, 1, 2)[i % 4]) for i, vector in enumerate(vectors)
    ]
    rows += [*[rows[-1]] * 80, (None, vectors[9], None)]
    invalid_vectors = [
        None,
        *([value, *vectors[5][1:]] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    df = spark.createDataFrame(
        [*rows[::-1], *((-99, vector, 1) for vector in invalid_vectors)], SCHEMA
    )
    conflicting_columns = (
        f"'own' AS {name}" for name in ("code", "error", "vector", "key", "column0")
    )
    df.selectExpr("*", *conflicting_columns).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )

    codebooks, codes = brute_force.quantize_vectors([vector for _, vector, _ in rows])
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    label_errors = Counter()
    for (_, _, label), (_, error) in zip(rows, codes):
        label_errors[label] += error
    expected = [
        (row[0], code.hex(), error, label_errors[row[2]], digest)
        for row, (code, error) in zip(rows, codes)
    ]
    assert_same_rows(queries.vector_codes(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("count", "n_entries", "n_rounds"),
    [(1, 64, 2), (5, 64, 2), (600, 256, 1), (9000, 3, 4)],
)
def test_codes_match_brute_force(spark, count, n_entries, n_rounds):
    vectors = random_vectors(count, 6)
    df = table(spark, vectors).coalesce(2)
    codebooks = ProductQuantizer(2, n_entries, n_rounds).fit(df)
    entries, codes = brute_force.quantize_vectors(vectors, 2, n_entries, n_rounds)
    assert codebooks.entries.tolist() == entries
    assert_same_rows(
        codebooks.encode(df, "vec_id"),
        [(vec_id, *encoded) for vec_id, encoded in enumerate(codes)],
    )


def test_short_vectors_are_padded_with_zeros(spark):
    vectors = [[], [0.5], *random_vectors(20, 5)]
    df = table(spark, vectors)
    _, codes = brute_force.quantize_vectors(
        [vector + [0] * (6 - len(vector)) for vector in vectors], 3, 4
    )
    encoded_df = ProductQuantizer(3, 4).fit(df).encode(df, "vec_id")
    assert_same_rows(
        encoded_df, [(vec_id, *encoded) for vec_id, encoded in enumerate(codes)]
    )


def test_reloaded_codebooks_decode_with_reported_error(spark, tmp_path):
    df = table(spark, random_vectors(400, 8))
    ProductQuantizer(4, 200).fit(df).save(spark, f"{tmp_path}/codebooks")
    codebooks = Codebooks.load(spark, f"{tmp_path}/codebooks")
    codes_df = codebooks.encode(df, "embedding")
    for vector, error, decoded in codes_df.select(
        "embedding", "error", codebooks.decode(codes_df["code"])
    ).collect():
        assert (
            sum(
                (math.floor(256 * x) - math.floor(256 * y)) ** 2
                for x, y in zip(vector, decoded)
            )
            == error
        )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_returns_no_codes_without_valid_vectors(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.vector_codes(spark, str(tmp_path)).collect() == []


def test_rejects_components_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="too large"):
        ProductQuantizer(1).fit(table(spark, [[1e30]]))
