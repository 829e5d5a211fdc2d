"""Helpers for building small test corpora. All words, texts and chat turns are synthetic."""

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ÉÉ 🌱 a\xa0b c \x1c \0",
    "x" * 70_000,
    "la " * 3000,
    "a\n\n \na\na",
]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "size",
    "count",
    "spans",
    "cut",
    "copies",
    "words",
    "row",
    "kept",
    "weight",
    "tiles",
    "a.b",
    "rank",
)

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def generate_prose(rng, n_words):
    """Generate random sentences from a skewed vocabulary of synthetic words."""
    syllables = "ta re mi so ka lu ne or an is".split()
    words = (
        "".join(rng.choices(syllables, k=rng.choice((1, 2, 2, 3, 3, 4))))
        for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", "", ",", ".", ".\n"])
        for word in words
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def generate_templated_pages(rng, n_pages, n_words=300, n_fields=12, n_values=20):
    """Generate pages that differ only in evenly spaced fields, each set to one of ``n_values`` words."""
    words = generate_prose(rng, n_words).split()
    pages = []
    for _ in range(n_pages):
        for field in range(n_fields):
            words[(2 * field + 1) * n_words // (2 * n_fields)] = (
                f"value{rng.randrange(n_values)}"
            )
        pages.append(" ".join(words))
    return pages


def assign_doc_ids(texts, seed=0):
    """Return ``{doc_id: text}`` with random ids that are non-contiguous, unordered and possibly negative."""
    return dict(zip(random.Random(seed).sample(range(-500, 10**6), len(texts)), texts))


def make_documents_df(
    spark, texts, source=lambda doc_id: "web", lang=lambda doc_id: "en"
):
    """Build a documents DataFrame from ``{doc_id: text}`` or from ``(doc_id, text)`` pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [
        (
            doc_id,
            text,
            lang(doc_id),
            source(doc_id),
            None if text is None else len(text),
        )
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(rows, SCHEMA)


def make_dirty_documents_df(spark, texts, **column_funcs):
    """Like :func:`make_documents_df`, but add duplicate rows and ids, a null id and conflicting columns.

    Once cleaned, the documents are equivalent to ``texts``.
    """
    non_empty = [(doc_id, text) for doc_id, text in texts.items() if text]
    dirty_rows = [
        non_empty[0],
        non_empty[0],
        (non_empty[1][0], None),
        (non_empty[2][0], non_empty[2][1] + " later"),
        (None, "no id"),
    ]
    docs = make_documents_df(spark, [*dirty_rows, *texts.items()], **column_funcs)
    return docs.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))
