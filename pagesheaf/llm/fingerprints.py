"""Document fingerprints using one-permutation MinHash, implemented as column expressions.

Each shingle is hashed once. The hash's top bits select a bin, and every bin keeps its minimum hash (Li, Owen and
Zhang, 2012). Each empty bin probes the others in its own pseudo-random order and copies the first non-empty one
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only a few low-order bits of each
bin are stored, and comparisons correct for the resulting random collisions (Li and König, 2010).
"""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    get,
    lit,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from pagesheaf.functions.expressions import nested_literal, let
from pagesheaf.llm.documents import deduplicate_by_doc_id, window_hashes, split_words
from pagesheaf.operators.skew import repartition_if_small

_DIRECT_PROBES = 6


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Computes fingerprints of ``n_bins * bits`` bits from shingles of ``shingle_words`` words.

    A shorter text counts as one shingle, so all texts without words, including nulls, share one fingerprint. The
    standard error of :meth:`likeness` is about ``0.5 / sqrt(n_bins)``, and up to a third higher for very short texts.
    """

    n_bins: int = 128
    bits: int = 8
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            self.n_bins < 8
            or self.n_bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8)
            or self.shingle_words < 1
        ):
            raise ValueError(
                "Expected a power of two from 8 on as bins, 1, 2, 4 or 8 bits, and a word per shingle"
            )

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, fingerprint)``. See :mod:`pagesheaf.llm.documents` for null and duplicate handling."""
        return repartition_if_small(deduplicate_by_doc_id(docs, "text")).select(
            "doc_id", self.fingerprint(col("text")).alias("fingerprint")
        )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of ``text`` as a bit-packed binary value."""
        word_hashes = transform(
            split_words(coalesce(text, lit(""))),
            lambda word: xxhash64(lit(self.seed), word),
        )
        shingle_hashes = sort_array(window_hashes(word_hashes, self.shingle_words))
        return let(
            let(let(shingle_hashes, self._least_per_bin), self._densified), self._packed
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingles from their fingerprints, between 0 and 1."""

        def count_equal_in_byte(xor_byte: Column) -> Column:
            lanes = (
                shiftright(xor_byte, shift).bitwiseAND(2**self.bits - 1)
                for shift in range(0, 8, self.bits)
            )
            return sum((lane == 0).cast("int") for lane in lanes)

        def get_byte(packed: Column, pos: Column) -> Column:
            return conv(F.hex(substring(packed, pos, lit(1))), 16, 10).cast("int")

        def count_equal_bins(pair: Column) -> Column:
            positions = sequence(lit(1), lit(self.n_bins * self.bits // 8))
            xor_bytes = transform(
                positions,
                lambda pos: get_byte(pair[0], pos).bitwiseXOR(get_byte(pair[1], pos)),
            )
            return aggregate(
                xor_bytes,
                lit(0),
                lambda acc, xor_byte: acc + count_equal_in_byte(xor_byte),
            )

        collision_prob = 2.0**-self.bits
        estimate = (
            let(array(left, right), count_equal_bins) / self.n_bins - collision_prob
        ) / (1 - collision_prob)
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _bin(self, hash_value: Column) -> Column:
        """Return the bin index of a signed hash. The index is non-decreasing in the hash."""
        return (
            shiftright(hash_value, 65 - self.n_bins.bit_length()) + self.n_bins // 2
        ).cast("int")

    def _least_per_bin(self, hashes: Column) -> Column:
        return F.filter(
            hashes, lambda h, i: ~self._bin(h).eqNullSafe(self._bin(get(hashes, i - 1)))
        )

    def _densified(self, minima: Column) -> Column:
        """Return a hash for every bin, filling empty bins from non-empty ones.

        Bin ``i`` probes ``offset[i] + attempt * stride[i]``, which visits all bins since strides are odd. If the first
        few probes miss, the stride's modular inverse gives the earliest attempt to hit one of the few non-empty bins.
        """
        rng = random.Random(self.seed)
        strides = [rng.randrange(1, self.n_bins, 2) for _ in range(self.n_bins)]
        offsets = [rng.randrange(self.n_bins) for _ in strides]
        tables = (
            offsets,
            strides,
            [pow(stride, -1, self.n_bins) for stride in strides],
        )
        offset, stride, inverse = (
            nested_literal(table, "array<int>") for table in tables
        )
        mask = self.n_bins - 1
        null_hash = lit(None).cast("bigint")

        def pad_empty_bins(min_hash: Column, i: Column) -> Column:
            gap = self._bin(min_hash) - coalesce(
                self._bin(get(minima, i - 1)) + 1, lit(0)
            )
            return concat(array_repeat(null_hash, gap), array(min_hash))

        def fill_empty_bins(bins: Column) -> Column:
            def get_bin_hash(i: Column) -> Column:
                hit_attempts = transform(
                    minima,
                    lambda h: ((self._bin(h) - offset[i]) * inverse[i]).bitwiseAND(
                        mask
                    ),
                )
                attempts = (*range(_DIRECT_PROBES), array_min(hit_attempts))
                probes = (
                    get(bins, (offset[i] + attempt * stride[i]).bitwiseAND(mask))
                    for attempt in attempts
                )
                # Rehash copied values so that random collisions in their low bits are not correlated across bins.
                return coalesce(get(bins, i), xxhash64(coalesce(*probes), i))

            return transform(sequence(lit(0), lit(mask)), get_bin_hash)

        return let(flatten(transform(minima, pad_empty_bins)), fill_empty_bins)

    def _packed(self, bins: Column) -> Column:
        bins_per_byte = 8 // self.bits

        def pack_byte(pos: Column) -> Column:
            low_bits = (
                bins[pos * bins_per_byte + lane].bitwiseAND(2**self.bits - 1)
                for lane in range(bins_per_byte)
            )
            return lpad(
                F.hex(
                    sum(
                        shiftleft(bits, lane * self.bits)
                        for lane, bits in enumerate(low_bits)
                    )
                ),
                2,
                "0",
            )

        return unhex(
            array_join(
                transform(
                    sequence(lit(0), lit(self.n_bins // bins_per_byte - 1)), pack_byte
                ),
                "",
            )
        )
