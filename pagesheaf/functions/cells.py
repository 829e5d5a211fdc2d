"""Parse category names from table cells and map them to store names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    decode,
    encode,
    from_json,
    get,
    initcap,
    lit,
    md5,
    nullif,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from pagesheaf.defaults import UNCATEGORIZED
from pagesheaf.functions.expressions import let
from pagesheaf.functions.text import WHITESPACE_PATTERN, strip_space

MAX_STORE_NAME_LENGTH = 200

# Represents a value from a mixed-type SQLite column. At most one field is non-null.
MIXED_TYPE_SCHEMA = (
    StructType()
    .add("integer", "long")
    .add("real", "double")
    .add("text", "string")
    .add("blob", "binary")
)

# Category delimiters, and characters that are not allowed in file names.
_DELIMITER = "[,|;/]"
_FORBIDDEN_CHARS_PATTERN = r'[\\/:*?"<>|]+'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a well-formed multi-byte UTF-8 sequence (RFC 3629).
_UTF8_SEQUENCE = (
    r"(?:[\xC2-\xDF]|\xE0[\xA0-\xBF]|\xED[\x80-\x9F]"
    r"|(?:[\xE1-\xEC\xEE\xEF]|\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF])[\x80-\xBF]"
)


def category_names(cell: Column, cell_type: DataType = StringType()) -> Column:
    """Return the trimmed, non-empty category names in a cell, or ``['Uncategorized']`` if there are none.

    Order and duplicates are preserved. Each element of an array is one name. Other types are converted to a string,
    which is parsed as a JSON array if valid and otherwise split on ``, | ; /``.
    """
    if isinstance(cell_type, ArrayType):
        items = cell.cast("array<string>")
    else:
        cell = mixed_as_text(cell) if cell_type == MIXED_TYPE_SCHEMA else cell
        text = (
            decode_utf8(cell)
            if isinstance(cell_type, BinaryType)
            else cell.cast("string")
        )
        items = let(
            strip_space(text),
            lambda trimmed: coalesce(
                _parse_json_array(trimmed), split(trimmed, _DELIMITER)
            ),
        )
    return let(
        F.filter(transform(items, strip_space), lambda name: name != ""),
        lambda names: when(size(names) > 0, names).otherwise(array(lit(UNCATEGORIZED))),
    )


def store_name(category: Column) -> Column:
    """Return a category's store name, sanitized for use as a file name. Several categories may share a name."""
    sanitized = regexp_replace(
        strip_space(category), f"{WHITESPACE_PATTERN}|{_FORBIDDEN_CHARS_PATTERN}", "_"
    )
    return coalesce(
        nullif(substring(sanitized, 1, MAX_STORE_NAME_LENGTH), lit("")),
        lit(UNCATEGORIZED),
    )


def mixed_as_text(cell: Column) -> Column:
    """Convert a ``MIXED_TYPE_SCHEMA`` value to text, using decimal for numbers and :func:`decode_utf8` for blobs."""
    numeric_strings = (cell[field].cast("string") for field in ("integer", "real"))
    return coalesce(cell["text"], *numeric_strings, decode_utf8(cell["blob"]))


def decode_utf8(data: Column) -> Column:
    """Decode binary data as UTF-8, dropping invalid bytes. A correctly encoded U+FFFD is preserved."""
    valid_bytes = regexp_replace(
        decode(data, "ISO-8859-1"), rf"({_UTF8_SEQUENCE})|[\x80-\xFF]", "$1"
    )
    return encode(valid_bytes, "ISO-8859-1").cast("string")


def _parse_json_array(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON array, or return null. JSON literals become "None", "True" and "False"."""
    # from_json ignores trailing content after a complete value, so append a sentinel to verify there is none.
    sentinel = md5(text)
    wrapped = concat(lit("["), text, lit(',["'), sentinel, lit('"]]'))

    def format_literals(items: Column) -> Column:
        # Variants distinguish literals from strings, but fail on objects with duplicate keys.
        # In that case, fall back to the items as parsed.
        return zip_with(
            items,
            coalesce(from_json(text, "array<variant>"), array().cast("array<variant>")),
            lambda item, variant: when(item.isNull(), "None")
            .when(schema_of_variant(variant) == "BOOLEAN", initcap(item))
            .otherwise(item),
        )

    parsed = let(
        from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS),
        lambda pair: when(
            get(get(pair, 1), 0) == sentinel, format_literals(get(pair, 0))
        ),
    )
    return when(text.startswith("["), parsed)
