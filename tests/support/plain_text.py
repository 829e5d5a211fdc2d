"""Pure-Python reference implementations of text, HTML and URL parsing, used to verify the column expressions."""

import html
import re
import string
from dataclasses import dataclass, field
from html.entities import html5

WHITESPACE = "\t\n\f\r "


def normalized(text):
    valid_chars = (
        c for c in " ".join((text or "").split()) if c.isalnum() or c in "_ .,!?"
    )
    return "".join(valid_chars).strip(" ").lower()


def split_words(content):
    return [
        word
        for word in content.translate(dict.fromkeys(map(ord, ".,!?"))).split(" ")
        if word
    ]


def split_url(url):
    """Return the scheme, authority, path and query per RFC 3986 appendix B, with None for missing components."""
    return re.match(
        r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?", url
    ).groups()


def host(url):
    return (split_url(url)[1] or "").lower()


def resolve_url(base_url, href):
    """Resolve ``href`` against ``base_url`` following RFC 3986 section 5.2."""
    scheme, authority, path, query = split_url(href.lstrip(" "))
    base_scheme, base_authority, base_path, base_query = split_url(base_url)
    if scheme is not None or authority is not None:
        path = _remove_dot_segments(path)
    else:
        authority = base_authority
        if not path:
            path = base_path
            query = base_query if query is None else query
        elif path.startswith("/"):
            path = _remove_dot_segments(path)
        else:
            base_dir = (
                "/"
                if base_authority is not None and not base_path
                else base_path[: base_path.rfind("/") + 1]
            )
            path = _remove_dot_segments(base_dir + path)
    scheme = scheme or base_scheme
    prefix = (f"{scheme}:" if scheme else "") + (
        "" if authority is None else f"//{authority}"
    )
    return prefix + path + ("" if query is None else f"?{query}")


def _remove_dot_segments(path):
    segments = []
    while path:
        if path.startswith(("../", "./")):
            path = path.split("/", 1)[1]
        elif path.startswith("/./") or path == "/.":
            path = "/" + path[3:]
        elif path.startswith("/../") or path == "/..":
            path, segments = "/" + path[4:], segments[:-1]
        elif path in (".", ".."):
            path = ""
        else:
            end = path.find("/", 1) % (len(path) + 1)
            segments.append(path[:end])
            path = path[end:]
    return "".join(segments)


def links(url, hrefs):
    """Map each distinct target URL to the 1-based position of its first link."""
    targets = {}
    for position, href in enumerate(hrefs, start=1):
        target = resolve_url(url, href)
        if ("[" in host(target)) == ("]" in host(target)):
            targets.setdefault(target, position)
    return targets


@dataclass
class Markup:
    title: str | None = None
    text: str = ""
    hrefs: list = field(default_factory=list)


def parse_markup(source):
    """Extract a page's title, text and hrefs following the HTML5 tokenizer rules."""
    page, pos, text_start = Markup(), 0, 0
    while (pos := source.find("<", pos)) >= 0:
        lookahead = source[pos + 1 : pos + 3]
        if (
            not lookahead
            or lookahead == "/"
            or lookahead[0] not in string.ascii_letters + "/!?"
        ):
            pos += 1
            continue
        page.text += html.unescape(source[text_start:pos])
        if source.startswith("<!--", pos):
            terminators = (("-->", 2), ("--!>", 4))
            ends = [
                index + len(end)
                for end, offset in terminators
                if (index := source.find(end, pos + offset)) >= 0
            ]
            pos = min(ends, default=len(source))
        elif lookahead.removeprefix("/")[0] in string.ascii_letters:
            pos = _parse_element(source, pos, page)
        else:
            pos = source.find(">", pos) + 1 or len(source)
        text_start = pos
    page.text += html.unescape(source[text_start:])
    return page


def _parse_element(source, start, page):
    pos = _skip(source, start + 2, lambda c: c not in WHITESPACE + "/>")
    tag_name = source[start + 1 : pos].lower()
    attributes = {}
    while (pos := _skip(source, pos, lambda c: c in WHITESPACE + "/")) < len(
        source
    ) and source[pos] != ">":
        key_end = _skip(source, pos + 1, lambda c: c not in WHITESPACE + "/>=")
        key, value = source[pos:key_end].lower(), ""
        pos = _skip(source, key_end, lambda c: c in WHITESPACE)
        if source.startswith("=", pos):
            pos = _skip(source, pos + 1, lambda c: c in WHITESPACE)
            quote = source[pos] if source.startswith(("'", '"'), pos) else ""
            end = _skip(
                source, pos + len(quote), lambda c: c not in (quote or WHITESPACE + ">")
            )
            value = source[pos + len(quote) : end]
            pos = end + len(quote)
        attributes.setdefault(key, value)
    if pos >= len(source):
        return len(source)
    if tag_name == "a" and attributes.get("href"):
        page.hrefs.append(_decode_attribute(attributes["href"]))
    if tag_name not in ("script", "style", "title", "textarea"):
        return pos + 1
    closing_tag = re.compile(f"</{tag_name}[{WHITESPACE}/>]", re.IGNORECASE).search(
        source, pos
    )
    end = closing_tag.start() if closing_tag else len(source)
    if tag_name in ("title", "textarea"):
        page.text += html.unescape(source[pos + 1 : end])
    if tag_name == "title" and page.title is None:
        page.title = source[pos + 1 : end]
    return end


def _decode_attribute(value):
    def decode_entity(entity):
        name = entity[0][1:]
        is_complete = name.endswith(";") or not value.startswith("=", entity.end())
        return (
            html.unescape(entity[0])
            if name.startswith("#") or (name in html5 and is_complete)
            else entity[0]
        )

    return re.sub(r"&#?[A-Za-z0-9]+;?", decode_entity, value)


def _skip(source, pos, predicate):
    while pos < len(source) and predicate(source[pos]):
        pos += 1
    return pos
