"""Regex patterns for HTML5 tokens. Each omits the leading ``<`` and should be matched case-insensitively.

Any token may be terminated by the end of the input. Quantifiers are possessive, so matching takes linear time and
constant stack space on any input.
"""

SPACE = r"\t\n\f\r "
END_OF_NAME = rf"(?=[{SPACE}/>])"
EQUALS = rf"[{SPACE}]*+=[{SPACE}]*+"
_ATTRIBUTE_VALUE = rf"""(?:"[^"]*+"?+|'[^']*+'?+|[^{SPACE}>]*+)"""
ATTRIBUTE_OR_SEPARATOR = (
    rf"(?:[{SPACE}/]++|[^>][^{SPACE}/>=]*+(?:{EQUALS}{_ATTRIBUTE_VALUE})?+)"
)
ATTRIBUTES = rf"{ATTRIBUTE_OR_SEPARATOR}*+"
TAG_NAME = rf"/?[a-z][^{SPACE}/>]*+"

# Text-only elements. Entities are decoded in RCDATA elements, but not in raw text elements.
RCDATA_TAGS = ("title", "textarea")
RAW_TEXT_TAGS = ("xmp", "iframe", "noframes", "noembed")


def opening(tag_pattern: str) -> str:
    """Return a pattern matching a start tag up to, but not including, its ``>``."""
    return rf"{tag_pattern}{END_OF_NAME}{ATTRIBUTES}"


def until_end_tag(tag_pattern: str) -> str:
    """Return a pattern matching everything before the given end tag."""
    return rf"(?:[^<]++|<(?!/{tag_pattern}{END_OF_NAME}))*+"


# Between "<!--" and "-->", a script may contain a nested script whose end tag does not close the outer one.
_NOT_SCRIPT_END = rf"<(?!/script{END_OF_NAME})"
_INNER_SCRIPT = (
    rf"<script{END_OF_NAME}(?:[^<-]++|-(?!->)|{_NOT_SCRIPT_END})*+(?:</script)?+"
)
_SCRIPT_COMMENT = rf"<!(?=--)(?:[^<-]++|-(?!->)|{_INNER_SCRIPT}|{_NOT_SCRIPT_END})*+"

_COMMENT = r"!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?+)"
_SCRIPT = rf"{opening('script')}(?:[^<]++|{_SCRIPT_COMMENT}|{_NOT_SCRIPT_END})*+"
_STYLE = opening("style") + until_end_tag("style")
_TAG = rf"{TAG_NAME}{ATTRIBUTES}>?+"
_DECLARATION = r"(?:[!?]|/(?!\z))[^>]*+>?+"

# Lookahead asserting that the preceding "<" is literal text.
NOT_MARKUP_START = r"(?![a-z!?]|/(?!\z))"
TEXT_ELEMENT = (
    opening(f"(?<name>{'|'.join(RCDATA_TAGS + RAW_TEXT_TAGS)})")
    + ">"
    + until_end_tag(r"\k<name>")
)
PLAINTEXT = opening("plaintext") + ">(?s:.*+)"
# Markup with no text content. This also matches the start tags of TEXT_ELEMENT and PLAINTEXT, so try those first.
NON_TEXT_MARKUP = "|".join([_COMMENT, _SCRIPT, _STYLE, _TAG, _DECLARATION])
