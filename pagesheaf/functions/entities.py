"""Decode HTML character entities such as ``&amp;``, ``&#233;`` and ``&#x2019;``."""

from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    conv,
    decode,
    length,
    lit,
    lpad,
    regexp_extract,
    split,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from pagesheaf.functions.expressions import nested_literal, let

_SEPARATOR = "\x01"
_REPLACEMENT_CHARACTER = chr(0xFFFD)
_LAST_CODE_POINT = 0x10FFFF

# Store all named entities in one string of "&name;text" entries, which is far cheaper to send to tasks than
# a 2,000-entry map. Lookups scan from the end, so the common HTML 4 names are sorted last.
_ENTITY_NAMES = sorted(
    (name for name in html5 if name.endswith(";")),
    key=lambda name: name[:-1] in name2codepoint,
)
_ENTITY_LOOKUP = "".join(f"{_SEPARATOR}&{name}{html5[name]}" for name in _ENTITY_NAMES)

# Fast path: these cover nearly all entities on real pages and are checked before scanning _ENTITY_LOOKUP.
_COMMON_ENTITIES = (
    "amp;",
    "nbsp;",
    "quot;",
    "lt;",
    "gt;",
    "copy;",
    "middot;",
    "rsquo;",
    "ndash;",
    "mdash;",
    "hellip;",
)

_COMPLETE_ENTITY = r"^(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z0-9]++;)"
_NAME_WITHOUT_SEMICOLON = "^(?:{})".format(
    "|".join(name for name in html5 if not name.endswith(";"))
)

# Browsers interpret numeric entities 128 to 159 as Windows-1252 bytes.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(0x80, 0xA0)
)


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode HTML entities in a single pass, so ``&amp;lt;`` becomes ``&lt;``.

    Legacy named entities may omit the semicolon, unless they are in an attribute value and followed by a
    letter, digit or ``=``, as in ``?a=1&copy=2``. Anything else after an ampersand is left unchanged.
    """
    legacy_name_pattern = _NAME_WITHOUT_SEMICOLON + (
        "(?![=A-Za-z0-9])" if in_attribute else ""
    )

    def decode_leading_entity(segment: Column) -> Column:
        def append_remainder(decoded: Column, entity: Column) -> Column:
            return concat(decoded, substr(segment, length(entity) + 1))

        return coalesce(
            let(
                regexp_extract(segment, _COMPLETE_ENTITY, 0),
                lambda entity: append_remainder(
                    when(entity.startswith("#"), _decode_numeric_entity(entity)).when(
                        entity != "", _decode_named_entity(entity)
                    ),
                    entity,
                ),
            ),
            let(
                regexp_extract(segment, legacy_name_pattern, 0),
                lambda name: append_remainder(
                    when(name != "", _decode_named_entity(concat(name, lit(";")))), name
                ),
            ),
            concat(lit("&"), segment),
        )

    segments = split(text, "&")
    return array_join(
        transform(
            segments,
            lambda segment, i: when(i > 0, decode_leading_entity(segment)).otherwise(
                segment
            ),
        ),
        "",
    )


def _decode_named_entity(name: Column) -> Column:
    """Decode a named entity such as ``amp;``, or return null if it is unknown."""
    after_name = call_function(
        "substring_index", lit(_ENTITY_LOOKUP), concat(lit("&"), name), lit(-1)
    )
    lookup_result = let(
        substring_index(after_name, _SEPARATOR, 1),
        lambda decoded: when(decoded != "", decoded),
    )
    return coalesce(
        nested_literal(
            {entity: html5[entity] for entity in _COMMON_ENTITIES}, "map<string,string>"
        )[name],
        lookup_result,
    )


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a numeric entity such as ``#233;`` or ``#xE9;``, or return U+FFFD for an invalid code point."""
    digits = regexp_extract(entity, "^#[xX]?0*([^;]*)", 1)
    code_point = (
        when(entity.rlike("^#[xX]"), conv(digits, 16, 10)).otherwise(digits).cast("int")
    )
    return let(
        when(length(digits).between(1, 7), code_point),
        lambda code: when(
            code.between(0x80, 0x9F), substr(lit(_WINDOWS_1252), code - 0x7F, lit(1))
        )
        .when(
            (code <= _LAST_CODE_POINT) & ~code.between(0xD800, 0xDFFF),
            _code_point_to_char(code),
        )
        .otherwise(_REPLACEMENT_CHARACTER),
    )


def _code_point_to_char(code_point: Column) -> Column:
    byte_order_mark = lit("0000FEFF")
    return decode(
        unhex(concat(byte_order_mark, lpad(F.hex(code_point), 8, "0"))), "UTF-32"
    )
