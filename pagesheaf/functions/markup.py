"""Extract the title, text and links of an HTML page, each in a single regex pass.

Tokenization follows HTML5, so it correctly handles a ``>`` in a quoted attribute, tags inside scripts and truncated
pages. Each function first applies :func:`~pagesheaf.functions.foreign_content.normalize_foreign_content`, unless
``plain=True`` indicates that the page is already normalized.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
)

from pagesheaf.functions.entities import decode_entities
from pagesheaf.functions.expressions import let
from pagesheaf.functions.foreign_content import normalize_foreign_content
from pagesheaf.functions.html_syntax import (
    ATTRIBUTE_OR_SEPARATOR,
    ATTRIBUTES,
    END_OF_NAME,
    EQUALS,
    RCDATA_TAGS,
    TAG_NAME,
    NOT_MARKUP_START,
    PLAINTEXT,
    NON_TEXT_MARKUP,
    SPACE,
    TEXT_ELEMENT,
    opening,
    until_end_tag,
)

_MARKUP = "|".join([TEXT_ELEMENT, PLAINTEXT, NON_TEXT_MARKUP])
_TEXT_OR_MARKUP = rf"(?i)(?<text>(?:[^<]++|<{NOT_MARKUP_START})++|<{TEXT_ELEMENT}|<{PLAINTEXT})|<(?:{NON_TEXT_MARKUP})"

_HREF_VALUE = rf"""["']?+((?<=")[^"]*+|(?<=')[^']*+|(?<!["'])[^{SPACE}>]*+)["']?+"""
_FIRST_HREF = (
    rf"(?:(?!href[{SPACE}/>=]){ATTRIBUTE_OR_SEPARATOR})*+href{EQUALS}{_HREF_VALUE}"
)
_ANCHOR = rf"a{END_OF_NAME}{_FIRST_HREF}{ATTRIBUTES}>"

_BEFORE_TITLE = rf"(?:[^<]++|<(?!title{END_OF_NAME})(?:{_MARKUP})?+)*+"
_FIRST_TITLE = rf"(?i)\A{_BEFORE_TITLE}<{opening('title')}(>{until_end_tag('title')})"
_FIRST_TITLE_GROUP = 2


def title_source(html: Column, plain: bool = False) -> Column:
    """Return the undecoded content of the first ``title`` element, or null if there is none."""
    return let(
        regexp_extract(
            html if plain else normalize_foreign_content(html),
            _FIRST_TITLE,
            _FIRST_TITLE_GROUP,
        ),
        lambda title_match: when(
            title_match.startswith(">"), substr(title_match, lit(2))
        ),
    )


def readable_text(html: Column, plain: bool = False) -> Column:
    """Extract and decode all text outside tags, comments, scripts and styles.

    Tokens are joined without a separator and null characters are removed. Each token is decoded separately,
    so ``&am<b>p;`` is not mistaken for an entity.
    """
    tokens = array_remove(
        regexp_extract_all(
            html if plain else normalize_foreign_content(html), lit(_TEXT_OR_MARKUP), 1
        ),
        "",
    )
    segments = transform(
        tokens,
        lambda token: when(token.startswith("<"), _extract_inner_text(token)).otherwise(
            token
        ),
    )
    decoded = transform(
        segments,
        lambda segment: when(segment.contains("&"), decode_entities(segment)).otherwise(
            segment
        ),
    )
    return replace(array_join(decoded, ""), lit("\x00"))


def hrefs(html: Column, plain: bool = False) -> Column:
    """Return the decoded, non-empty ``href`` values of all complete ``a`` tags, in document order."""
    html = html if plain else normalize_foreign_content(html)
    raw_hrefs = array_remove(
        regexp_extract_all(html, lit(f"(?i)<(?:{_ANCHOR}|{_MARKUP})"), 1), ""
    )
    return transform(
        raw_hrefs,
        lambda href: when(
            href.contains("&"), decode_entities(href, in_attribute=True)
        ).otherwise(href),
    )


def _extract_inner_text(token: Column) -> Column:
    """Strip the token's start tag, if any. Raw text is escaped so that entity decoding restores the original."""
    inner_text = regexp_replace(token, f"(?i)^<{TAG_NAME}{ATTRIBUTES}>", "")
    is_raw_text = token.rlike(f"(?i)^<(?!{'|'.join(RCDATA_TAGS)})[a-z]")
    return when(is_raw_text, replace(inner_text, lit("&"), lit("&amp;"))).otherwise(
        inner_text
    )
