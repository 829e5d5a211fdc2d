"""License detection by template matching.

Each text is scanned once, without a shuffle. Vectorized operations locate the anchors of all templates in a batch of
texts, and each template's automaton runs only on the words around its anchor.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_join, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagesheaf.llm.arrays import TokenizedTexts, iter_text_chunks
from pagesheaf.llm.documents import deduplicate_by_doc_id
from pagesheaf.llm.license_templates import TEMPLATES, Template
from pagesheaf.llm.template_automata import SEPARATORS, TemplateAutomaton
from pagesheaf.operators.skew import repartition_if_small
from pagesheaf.scratch import ship_library

_SCAN_RESULT_SCHEMA = "doc_id bigint, n_words bigint, matches array<struct<start:bigint, end:bigint, label:string, score:double>>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Match license templates against ``docs`` and return ``(doc_id, n_words, matches)``.

    Each match has the word range ``start:end`` and its template's label and score. Words are runs of ASCII letters,
    digits and characters of other scripts, with A-Z lowercased. Matches are sorted by start position, and matches from
    different templates may overlap. Documents without matches get an empty list. See :mod:`pagesheaf.llm.documents`
    for how nulls and duplicate IDs are handled.
    """
    ship_library(docs.sparkSession)
    automata = {template: TemplateAutomaton(template.markup) for template in templates}
    schema = StructType.fromDDL(_SCAN_RESULT_SCHEMA)
    scan = partial(_scan, automata=automata, schema=to_arrow_schema(schema))
    return repartition_if_small(deduplicate_by_doc_id(docs, "text")).mapInArrow(
        scan, schema
    )


def format_match_labels(matches: Column) -> Column:
    """Return the distinct labels of ``matches`` as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches["label"])), ",")


def _scan(
    batches: Iterator[pa.RecordBatch],
    automata: dict[Template, TemplateAutomaton],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    anchors = TokenizedTexts(
        pa.array(
            [b" ".join(automaton.anchor).decode() for automaton in automata.values()],
            pa.string(),
        )
    )
    first_word_hashes = pa.array(anchors.hashes[anchors.first[:-1]])
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts(chunk["text"], SEPARATORS, fold_case=True)
        candidate_starts = np.flatnonzero(
            pc.is_in(pa.array(words.hashes), first_word_hashes)
        )
        matches = [[] for _ in range(len(chunk))]
        for (template, automaton), anchor in zip(
            automata.items(), np.split(anchors.hashes, anchors.first[1:-1])
        ):
            positions = candidate_starts[
                candidate_starts + len(anchor) <= len(words.hashes)
            ]
            for offset, expected_hash in enumerate(anchor):
                positions = positions[words.hashes[positions + offset] == expected_hash]
            for doc_index, window_start, window_end in _iter_context_windows(
                words, positions, automaton.max_words
            ):
                window_offset = window_start - words.first[doc_index]
                for start, end in automaton.matches(
                    words.between(window_start, window_end)
                ):
                    matches[doc_index].append(
                        (
                            start + window_offset,
                            end + window_offset,
                            template.label,
                            template.score,
                        )
                    )
        yield pa.record_batch(
            [
                chunk["doc_id"],
                words.counts,
                [sorted(doc_matches) for doc_matches in matches],
            ],
            schema=schema,
        )


def _iter_context_windows(
    words: TokenizedTexts, positions: np.ndarray, radius: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(doc_index, start, end)`` for the words within ``radius`` of each position, merging overlapping windows.

    ``positions`` must be sorted in ascending order.
    """
    doc_indexes = np.searchsorted(words.first, positions, side="right") - 1
    is_new_window = (np.diff(doc_indexes, prepend=-1) != 0) | (
        np.diff(positions, prepend=0) > 2 * radius
    )
    for start, end in pairwise([*np.flatnonzero(is_new_window), len(positions)]):
        doc_index = doc_indexes[start]
        yield doc_index, max(positions[start] - radius, words.first[doc_index]), min(
            positions[end - 1] + radius, words.first[doc_index + 1]
        )
