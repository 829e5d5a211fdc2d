"""Whitespace handling and text normalization for storing and comparing article content."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    collate,
    concat,
    length,
    lit,
    lower,
    md5,
    regexp_replace,
    split,
    trim,
)

# Unicode White_Space and the four ASCII separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]++"

# Single spaces between words need no replacement; skipping them halves the cost on prose.
_IRREGULAR_WHITESPACE_PATTERN = rf"(?![!-~]| [!-~]){WHITESPACE_PATTERN}"
_SENTENCE_PUNCTUATION = ".,!?"
_MAY_START, _MAY_END = "\x02", "\x03"


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_space(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "))


def lower_case(text: Column) -> Column:
    """Lowercase using full Unicode case mapping; plain ``lower`` depends on each executor's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def normalize(text: Column) -> Column:
    """Normalize text for storage: lowercase it and keep only letters, numbers, ``_``, spaces and ``. , ! ?``.

    Whitespace is collapsed before other characters are removed, so ``A - B`` keeps two spaces.
    Content hashes depend on this order. Null becomes the empty string.
    """
    collapsed = collapse_space(coalesce(text, lit("")))
    return lower_case(
        trim(
            regexp_replace(
                collapsed, rf"[^\p{{L}}\p{{N}}_ {_SENTENCE_PUNCTUATION}]", ""
            )
        )
    )


def content_hash(content: Column) -> Column:
    """Return the deduplication key: the hex MD5 of the content's UTF-8 bytes, treating null as empty."""
    return md5(coalesce(content, lit("")))


def content_length(content: Column) -> Column:
    """Return the length in code points, or 0 for null."""
    return coalesce(length(content), lit(0))


def tokenize(content: Column) -> Column:
    """Remove sentence punctuation from normalized content and split on spaces. Tokens may be empty."""
    return split(
        regexp_replace(coalesce(content, lit("")), f"[{_SENTENCE_PUNCTUATION}]", ""),
        " ",
    )


def distinct_words(content: Column) -> Column:
    """Return the distinct non-empty tokens of normalized content (see :func:`tokenize`)."""
    return array_except(tokenize(content), array(lit("")))


def mark_word_boundaries(text: Column) -> Column:
    """Insert word boundary markers at both ends and around any character that is not a letter, number or underscore.

    A phrase is a whole-word match if and only if the marked text contains the marked phrase, which avoids
    building a regex for each phrase.
    """
    marked = regexp_replace(text, r"[^\p{L}\p{N}_]", f"{_MAY_END}$0{_MAY_START}")
    return concat(lit(_MAY_START), marked, lit(_MAY_END))
