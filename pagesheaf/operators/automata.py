"""Single-pass multi-pattern string matching with an Aho-Corasick automaton on Arrow batches.

Based on Aho and Corasick, "Efficient String Matching" (1975). Search time depends on text length and match count,
not on the number of terms. Overlapping and nested matches are all found.
"""

from collections import defaultdict
from functools import cached_property
from itertools import chain
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, concat, length, octet_length
from pyspark.sql.types import ArrayType

from pagesheaf.scratch import ship_library

# Automaton memory budget per Python worker, enough for about 250,000 terms of typical length.
AUTOMATON_BYTES = 256 * 2**20

_BYTES_PER_STATE = 56
_BYTES_PER_ENTRY = 200


def estimate_automaton_bytes(columns: tuple[str, ...], term: str) -> Column:
    """Return an upper bound on an entry's automaton memory: one state per character of its term, plus its values."""
    return (
        _BYTES_PER_STATE * length(term).cast("bigint") + octet_length(concat(*columns))
    ) + _BYTES_PER_ENTRY


class TermAutomaton:
    """A broadcast matcher for distinct ``entries``. Callers must bound their :func:`estimate_automaton_bytes`."""

    def __init__(self, entries: DataFrame, term: str):
        spark = entries.sparkSession
        ship_library(spark)
        sorted_entries = entries.toArrow().sort_by(
            [(column, "ascending") for column in entries.columns]
        )
        matcher = spark.sparkContext.broadcast(
            _Matcher(sorted_entries.to_struct_array().combine_chunks(), term)
        )

        @arrow_udf(ArrayType(entries.schema.toNullable()))
        def matching_entries(texts: pa.Array) -> pa.Array:
            return matcher.value.matches(texts)

        # Mark the UDF as nondeterministic so Spark does not re-evaluate it for every filter on the result.
        self._search = matching_entries.asNondeterministic()

    def found_in(self, text: Column) -> Column:
        """Return the sorted entries whose term is a literal substring of ``text``, which must not be null."""
        return self._search(text)


class _Matcher:
    """Builds the automaton lazily. Workers cache broadcast values, so it is built once and reused across tasks."""

    def __init__(self, entries: pa.StructArray, term: str):
        self._entries = entries
        self._term = term

    def matches(self, texts: pa.Array) -> pa.Array:
        automaton, indices_by_term = self._compiled
        matched_indices = []
        for text in texts:
            terms = (
                set(map(itemgetter(1), automaton.iter(text.as_py())))
                if len(automaton)
                else ()
            )
            matched_indices.append(
                sorted(
                    chain(indices_by_term.get("", ()), *map(indices_by_term.get, terms))
                )
            )
        indices = pa.array(matched_indices, pa.list_(pa.int32()))
        return pa.ListArray.from_arrays(
            indices.offsets, self._entries.take(indices.values)
        )

    @cached_property
    def _compiled(self) -> tuple[ahocorasick.Automaton, dict[str, list[int]]]:
        automaton = ahocorasick.Automaton()
        indices_by_term = defaultdict(list)
        for index, term in enumerate(self._entries.field(self._term).to_pylist()):
            automaton.add_word(term, term)
            indices_by_term[term].append(index)
        automaton.make_automaton()
        return automaton, indices_by_term
