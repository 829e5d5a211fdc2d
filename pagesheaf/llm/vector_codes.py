"""Compress vectors to one byte per subvector using product quantization in exact integer arithmetic.

Based on Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search" (2011). After scaling to
integers, a dimension has only a few hundred distinct values. Each dimension of a block of vectors is therefore
dictionary-encoded, and the squared difference between every distinct value and every centroid is precomputed.
Subvector distances are summed from these lookup tables, with no per-vector multiplication. Dictionaries are built per
block, so their size is bounded regardless of the cardinality of the full table.

Vectors are never shuffled. Each training iteration is one scan in which tasks emit only codebook-sized partial sums.

Edge cases: vectors that are null or contain a null, NaN or infinity are dropped. All vectors are zero-padded to the
maximum length, rounded up to a multiple of the subvector count. Duplicate rows are encoded and used in training. When
selecting seeds, ties on id are broken by vector and null ids sort last. With fewer vectors than centroids the codebooks
are smaller, and an empty table gives empty codebooks. Only the specified columns are read.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    conv,
    flatten,
    forall,
    size,
    substring,
    transform,
)
from pyspark.sql.types import StructType

from pagesheaf.functions.expressions import nested_literal, quoted
from pagesheaf.llm.arrays import to_binary_array
from pagesheaf.scratch import ship_library

_BLOCK_COMPONENTS = 2**18
_BLOCK_ROWS = 4096
_MODEL_SCHEMA = "scale int, entries array<array<array<bigint>>>"
_MAX_DISTANCE = 2**63 - 1


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer centroids (``entries``) indexed by subspace, centroid and dimension, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written to ``path`` by :meth:`save`."""
        scale, centroids = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        return cls(
            (
                np.array(centroids, np.int64)
                if centroids[0]
                else np.zeros((len(centroids), 0, 1), np.int64)
            ),
            scale,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new folder so that future vectors can be encoded consistently."""
        spark.createDataFrame(
            [(self.scale, self.entries.tolist())], _MODEL_SCHEMA
        ).coalesce(1).write.parquet(path)

    def sha256(self) -> str:
        """Hash the components as comma-separated decimals. The digest identifies the codebooks used for a code."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(
        self, df: DataFrame, *passthrough_cols: str, vector: str = "embedding"
    ) -> DataFrame:
        """Return ``passthrough_cols``, the ``code`` and the squared quantization ``error`` for each valid row.

        A code has one byte per subvector: the index of the nearest centroid, with ties going to the lowest index.
        """
        valid_df = _filter_finite_vectors(df, vector).select(
            *map(quoted, passthrough_cols), quoted(vector)
        )
        valid_df = valid_df.toDF(
            *(f"column{index}" for index in range(len(passthrough_cols))), "vector"
        )
        schema = (
            StructType(valid_df.schema.fields[:-1])
            .add("code", "binary")
            .add("error", "long")
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, subvectors in self._blocks(batches):
                nearest, errors = self._nearest(subvectors)
                codes = to_binary_array(
                    nearest.astype(np.uint8).ravel(),
                    np.arange(len(block) + 1) * len(self.entries),
                )
                yield pa.record_batch(
                    [*block.columns[:-1], codes, pa.array(errors)], names=schema.names
                )

        ship_library(df.sparkSession)
        return valid_df.mapInArrow(encode_batches, schema).toDF(
            *passthrough_cols, "code", "error"
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its ``code``, mapping each integer to the midpoint of its quantization interval."""
        midpoints = nested_literal(
            ((self.entries + 0.5) / self.scale).tolist(), "array<array<array<double>>>"
        )

        def lookup_centroid(centroids: Column, subspace: Column) -> Column:
            return centroids[
                conv(F.hex(substring(code, subspace + 1, 1)), 16, 10).cast("int")
            ]

        return flatten(transform(midpoints, lookup_centroid))

    def refined(self, vectors: DataFrame) -> "Codebooks":
        """Update each centroid to the floored mean of its assigned subvectors. Empty clusters keep their centroid."""
        ship_library(vectors.sparkSession)
        partial_sums = vectors.mapInArrow(
            self._sums, "component bigint, total bigint, n bigint"
        )
        merged = (
            partial_sums.groupBy("component").agg(F.sum("total"), F.sum("n")).toArrow()
        )
        component, total, count = (column.to_numpy() for column in merged.columns)
        centroids = self.entries.copy()
        centroids.flat[component] = total // count
        return Codebooks(centroids, self.scale)

    def _sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((2, self.entries.size), np.int64)
        n_subspaces, n_centroids, width = self.entries.shape
        for _, subvectors in self._blocks(batches):
            centroid_indices = (
                self._nearest(subvectors)[0] + np.arange(n_subspaces) * n_centroids
            )
            component = (
                centroid_indices[:, :, None] * width + np.arange(width)
            ).ravel()
            np.add.at(totals, component, subvectors.ravel())
            counts += np.bincount(component, minlength=len(counts))
        nonempty = np.flatnonzero(counts)
        yield pa.record_batch(
            {"component": nonempty, "total": totals[nonempty], "n": counts[nonempty]}
        )

    def _blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        n_subspaces, _, width = self.entries.shape
        block_size = min(
            math.ceil(_BLOCK_COMPONENTS / (n_subspaces * width)), _BLOCK_ROWS
        )
        for block in (
            batch.slice(start, block_size)
            for batch in batches
            for start in range(0, len(batch), block_size)
        ):
            yield block, _to_integer_subvectors(
                block["vector"], self.scale, n_subspaces, width
            )

    def _nearest(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid index for each subvector and the total squared distance for each vector."""
        if not self.entries.size:
            raise ValueError(
                "These codebooks were trained without any vector and cannot code one"
            )
        nearest = np.empty(subvectors.shape[:2], np.int64)
        errors = np.zeros(len(subvectors), np.int64)
        for subspace, centroids in enumerate(self.entries):
            distances = np.zeros((len(subvectors), len(centroids)), np.int64)
            for dim in range(centroids.shape[1]):
                encoded = pa.array(subvectors[:, subspace, dim]).dictionary_encode()
                distance_table = (
                    np.subtract.outer(encoded.dictionary.to_numpy(), centroids[:, dim])
                    ** 2
                )
                distances += distance_table.take(encoded.indices.to_numpy(), axis=0)
            nearest[:, subspace] = distances.argmin(axis=1)
            errors += distances[np.arange(len(subvectors)), nearest[:, subspace]]
        return nearest, errors


@dataclass(frozen=True)
class ProductQuantizer:
    """Trains a codebook of ``n_entries`` centroids for each of ``n_parts`` equal, contiguous subspaces.

    Training uses all vectors, with each component ``x`` quantized to ``floor(scale * x)``. Components large enough to
    overflow a 64-bit squared distance raise an error, because the result could not be exact.
    """

    n_parts: int = 16
    n_entries: int = 64
    n_rounds: int = 2
    scale: int = 256

    def __post_init__(self):
        if not (
            self.n_parts > 0
            and 0 < self.n_entries <= 256
            and self.n_rounds >= 0
            and self.scale > 0
        ):
            raise ValueError(
                "Expected at least one part, 1 to 256 entries, no negative rounds and a positive scale"
            )

    def fit(
        self, df: DataFrame, key: str = "vec_id", vector: str = "embedding"
    ) -> Codebooks:
        """Seed the codebooks from the vectors with the smallest ``key``, then run ``n_rounds`` k-means iterations."""
        valid_df = (
            _filter_finite_vectors(df, vector)
            .select(quoted(key), quoted(vector))
            .toDF("key", "vector")
        )
        vectors = valid_df.select("vector")
        width = max(
            math.ceil(
                (vectors.agg(F.max(size("vector"))).first()[0] or 0) / self.n_parts
            ),
            1,
        )
        seeds = (
            valid_df.orderBy(asc_nulls_last("key"), "vector")
            .limit(self.n_entries)
            .collect()
        )
        seeds = pa.array([seed["vector"] for seed in seeds], pa.list_(pa.float64()))
        codebooks = Codebooks(
            _to_integer_subvectors(seeds, self.scale, self.n_parts, width).swapaxes(
                0, 1
            ),
            self.scale,
        )
        for _ in range(self.n_rounds):
            codebooks = codebooks.refined(vectors)
        return codebooks


def _filter_finite_vectors(df: DataFrame, vector: str) -> DataFrame:
    # This also drops NaN, which Spark orders above infinity, and nulls, which make the predicate null.
    return df.filter(
        forall(quoted(vector), lambda component: F.abs(component) < math.inf)
    )


def _to_integer_subvectors(
    vectors: pa.Array, scale: int, n_subspaces: int, width: int
) -> np.ndarray:
    """Quantize and zero-pad vectors into an integer array of shape ``(len(vectors), n_subspaces, width)``."""
    lengths = vectors.value_lengths().to_numpy()
    n_dimensions = n_subspaces * width
    values = np.floor(vectors.flatten().cast(pa.float64()).to_numpy() * scale)
    if lengths.max(initial=0) > n_dimensions:
        raise ValueError(
            f"The codebooks are for vectors of at most {n_dimensions} components"
        )
    if np.abs(values).max(initial=0) > math.isqrt(_MAX_DISTANCE // n_dimensions) // 2:
        raise ValueError(
            f"At a scale of {scale}, some components are too large for exact distances in 64 bits"
        )
    padded = np.zeros((len(vectors), n_dimensions), np.int64)
    padded[np.arange(n_dimensions) < lengths[:, None]] = values
    return padded.reshape(len(vectors), n_subspaces, width)
