"""Normalize embedded SVG and MathML so that they parse correctly under plain HTML rules.

In foreign content, ``<![CDATA[`` starts text, ``<title/>`` and ``<style/>`` are self-closing, and there are no raw
text elements. Whether a token is in foreign content depends on all preceding markup, which a regex cannot track.
Pages with foreign content are therefore tokenized, and a fold over the tokens tracks the parser state.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    right,
    rtrim,
    sequence,
    size,
    struct,
    transform,
    when,
)

from pagesheaf.functions.expressions import let
from pagesheaf.functions.html_syntax import (
    END_OF_NAME,
    RCDATA_TAGS,
    TAG_NAME,
    RAW_TEXT_TAGS,
    NON_TEXT_MARKUP,
    TEXT_ELEMENT,
    opening,
)

_FOREIGN_ROOT_TAGS = ("svg", "math")
# Per the HTML standard: foreign elements that can contain HTML, and HTML elements that end foreign content.
_INTEGRATION_POINTS = ("foreignobject", "desc", "mi", "mo", "mn", "ms", "mtext")
_BREAKOUT_TAGS = (
    "b",
    "big",
    "blockquote",
    "body",
    "br",
    "center",
    "code",
    "dd",
    "div",
    "dl",
    "dt",
    "em",
    "embed",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "head",
    "hr",
    "i",
    "img",
    "li",
    "listing",
    "menu",
    "meta",
    "nobr",
    "ol",
    "p",
    "pre",
    "ruby",
    "s",
    "small",
    "span",
    "strike",
    "strong",
    "sub",
    "sup",
    "table",
    "tt",
    "u",
    "ul",
    "var",
)
_TEXT_ONLY_TAGS = ("script", "style", "plaintext", *RCDATA_TAGS, *RAW_TEXT_TAGS)

# A token is markup that may change the parser state or is context-dependent, or the longest run of other content.
_CDATA_START = r"(?-i:!\[CDATA\[)"
_CDATA_TEXT = r"(?:[^\]]++|\](?!\]>))*+"
_STANDALONE_TAG = (
    rf"{opening(f'(?:{"|".join(_TEXT_ONLY_TAGS)})')}(?<=/)>|{opening('plaintext')}>"
)
_BOUNDARY = opening(f"/?(?:{'|'.join(_FOREIGN_ROOT_TAGS + _INTEGRATION_POINTS)})") + ">"
_BREAKOUT = rf"(?:{'|'.join(_BREAKOUT_TAGS)}){END_OF_NAME}"
_SPECIAL_MARKUP = rf"{_CDATA_START}|{_STANDALONE_TAG}|{_BOUNDARY}|{opening(f'(?:{"|".join(RCDATA_TAGS + RAW_TEXT_TAGS)})')}>"
_TOKEN = "|".join(
    [
        rf"(?i)<(?:{_CDATA_START}{_CDATA_TEXT}(?:\]\]>)?+|{_STANDALONE_TAG}|{_BOUNDARY}|{TEXT_ELEMENT})",
        rf"(?=<{_BREAKOUT})(?:[^<]++|<(?!{_SPECIAL_MARKUP})(?:{NON_TEXT_MARKUP})?+)++",
        rf"(?:[^<]++|<(?!{_SPECIAL_MARKUP}|{_BREAKOUT})(?:{NON_TEXT_MARKUP})?+)++",
    ]
)
_INNER_TOKEN = (
    rf"(?i)<{_CDATA_START}{_CDATA_TEXT}(?:\]\]>)?+|<(?:{NON_TEXT_MARKUP})?+|[^<]++"
)

# Most pages with an icon or a formula have no context-dependent markup and can skip normalization.
_SIMPLE_START_TAG_TAIL = r"""(?:[^<>"']++|"[^<"]*+"|'[^<']*+')*+(?<!/)>"""
_NEEDS_NORMALIZATION_PATTERN = (
    rf"(?i)<(?:{_CDATA_START}|plaintext|(?:script|style)(?!{_SIMPLE_START_TAG_TAIL})"
    rf"|({'|'.join(RCDATA_TAGS + RAW_TEXT_TAGS)})(?!{_SIMPLE_START_TAG_TAIL}[^<]*+</\1{END_OF_NAME}))"
)

# The state's path is a stack with one marker per open foreign root (F), integration point (I), or integration point
# containing HTML elements (H). As in browsers, nesting is tracked to a depth of 512.
_FOREIGN, _INTEGRATED, _HTML = "F", "I", "H"
_MAX_DEPTH = 512
_EMPTY_COMMENT = "<!>"
_TOKENS_PER_CHUNK = 512


def normalize_foreign_content(html: Column) -> Column:
    """Rewrite markup that parses differently in foreign content, preserving the page's title, text and links."""
    needs_normalization = html.rlike(
        f"(?i)<(?:{'|'.join(_FOREIGN_ROOT_TAGS)})"
    ) & html.rlike(_NEEDS_NORMALIZATION_PATTERN)
    return when(
        needs_normalization, let(regexp_extract_all(html, lit(_TOKEN), 0), _fold_tokens)
    ).otherwise(html)


def _fold_tokens(tokens: Column) -> Column:
    """Fold tokens into normalized HTML, working in chunks because each step copies the accumulated output."""

    def fold_chunk(state: Column, start: Column) -> Column:
        def merge_state(chunk_state: Column) -> Column:
            return _build_parser_state(
                chunk_state["path"],
                chunk_state["raw"],
                concat(state["html"], chunk_state["html"]),
            )

        chunk = F.slice(tokens, start, _TOKENS_PER_CHUNK)
        return aggregate(
            transform(chunk, _with_tag_name),
            _build_parser_state(state["path"], state["raw"], lit("")),
            _process_token,
            merge_state,
        )

    chunk_starts = sequence(lit(1), size(tokens), lit(_TOKENS_PER_CHUNK))
    return aggregate(chunk_starts, _build_parser_state(*[lit("")] * 3), fold_chunk)[
        "html"
    ]


def _build_parser_state(path: Column, raw_tag: Column, html: Column) -> Column:
    """Build the state struct. ``raw_tag`` names an HTML element that uses self-closing syntax but is still open."""
    return struct(path.alias("path"), raw_tag.alias("raw"), html.alias("html"))


def _with_tag_name(source: Column) -> Column:
    return struct(
        source.alias("source"),
        lower(regexp_extract(source, f"(?i)^<({TAG_NAME})", 1)).alias("name"),
    )


def _process_token(state: Column, token: Column) -> Column:
    path = state["path"]
    raw_tag = state["raw"]
    source = token["source"]
    tag_name = token["name"]
    is_foreign = path.endswith(_FOREIGN)
    is_cdata = source.startswith("<![CDATA[")
    closes_raw_tag = (raw_tag != "plaintext") & regexp_like(
        source, concat(lit("(?i)</"), raw_tag, lit(END_OF_NAME))
    )
    next_raw_tag = (
        when(raw_tag != "", when(closes_raw_tag, "").otherwise(raw_tag))
        .when(~is_foreign & source.rlike(f"(?i)^<(?:{_STANDALONE_TAG})"), tag_name)
        .otherwise("")
    )
    needs_rewrite = (is_foreign & tag_name.isin(*_TEXT_ONLY_TAGS)) | (
        is_cdata & (is_foreign | path.endswith(_INTEGRATED))
    )
    output = when(
        (raw_tag == "") & needs_rewrite, _rewrite_foreign_token(source, tag_name)
    ).otherwise(source)
    next_path = when(raw_tag == "", _next_path(path, source, tag_name)).otherwise(path)
    return _build_parser_state(next_path, next_raw_tag, concat(state["html"], output))


def _next_path(path: Column, source: Column, tag_name: Column) -> Column:
    def push(marker: str) -> Column:
        return right(concat(path, lit(marker)), lit(_MAX_DEPTH))

    def pop(stack: Column) -> Column:
        return left(stack, octet_length(stack) - 1)

    is_open = ~source.endswith("/>")
    enclosing_path = rtrim(path, lit(_FOREIGN))
    return (
        when(tag_name.isin(*_FOREIGN_ROOT_TAGS) & is_open, push(_FOREIGN))
        .when(
            tag_name.isin(*_INTEGRATION_POINTS) & is_open & path.endswith(_FOREIGN),
            push(_INTEGRATED),
        )
        .when(
            tag_name.isin(*_BREAKOUT_TAGS),
            regexp_replace(enclosing_path, f"{_INTEGRATED}$", _HTML),
        )
        .when(
            tag_name.isin([f"/{tag}" for tag in _FOREIGN_ROOT_TAGS]),
            pop(rtrim(path, lit(_INTEGRATED + _HTML))),
        )
        .when(
            tag_name.isin([f"/{tag}" for tag in _INTEGRATION_POINTS])
            & (enclosing_path != ""),
            pop(enclosing_path),
        )
        .otherwise(path)
    )


def _rewrite_foreign_token(source: Column, tag_name: Column) -> Column:
    """Escape a foreign token's character data and replace its tags with empty comments, preserving title elements."""

    def to_escaped_text(segment: Column) -> Column:
        cdata = regexp_extract(segment, f"^<{_CDATA_START}({_CDATA_TEXT})", 1)
        escaped = replace(replace(cdata, lit("&"), lit("&amp;")), lit("<"), lit("&lt;"))
        return (
            when(segment == "<", "&lt;")
            .when(segment.startswith("<"), escaped)
            .otherwise(segment)
        )

    def join_segments(segments: Column) -> Column:
        title_html = concat(lit("<title>"), array_join(segments, ""), lit("</title>"))
        text_html = concat_ws(_EMPTY_COMMENT, lit(""), segments, lit(""))
        return when(
            (tag_name == "title") & ~source.rlike(f"(?i)^<(?:{_STANDALONE_TAG})"),
            title_html,
        ).otherwise(text_html)

    is_ordinary_markup = source.rlike(f"(?i)^<(?!{_SPECIAL_MARKUP})")
    segments = transform(
        regexp_extract_all(source, lit(_INNER_TOKEN), 0), to_escaped_text
    )
    return when(is_ordinary_markup, source).otherwise(let(segments, join_segments))
