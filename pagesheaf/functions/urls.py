"""URL host extraction and link resolution. URLs are treated as plain strings, so malformed input never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    get,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from pagesheaf.functions.expressions import let
from pagesheaf.functions.text import lower_case

_SCHEME = r"(?:[A-Za-z][A-Za-z0-9+.-]*+:)"
_ORIGIN = rf"{_SCHEME}?+(?://[^/?#]*+)?+"
_DOT_SEGMENT = r"\.(?<![^/:]\.)\.?(?:[/?]|\z)"


def host(url: Column) -> Column:
    """Return the lowercased authority, including userinfo and port, or an empty string if the URL has none."""
    return lower_case(_extract_authority(url))


def strip_userinfo_and_port(authority: Column) -> Column:
    """Remove the userinfo and port from a URL authority."""
    return regexp_replace(substring_index(authority, "@", -1), r":[0-9]+\z", "")


def strip_origin(url: Column) -> Column:
    """Return the path, query and fragment, or the whole URL if it has no host."""
    return regexp_replace(url, rf"^{_SCHEME}?//[^/?#]+", "")


def is_pdf(url: Column) -> Column:
    """Check whether the full URL ends in ``.pdf`` (case-insensitive)."""
    return url.rlike(r"(?i)\.pdf\z")


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url`` per RFC 3986 and drop the fragment.

    Only dot segments are normalized; case, ports and percent-encoding are preserved.
    """

    def extract_base_prefix(pattern: str) -> Column:
        return regexp_extract(base_url, f"^{pattern}", 0)

    base_directory = when(
        base_url.rlike(rf"^{_SCHEME}?+//[^/?#]*+(?!/)"),
        concat(extract_base_prefix(_ORIGIN), lit("/")),
    ).otherwise(extract_base_prefix(rf"{_ORIGIN}(?:[^?#]*/)?"))

    def resolve_link(link: Column) -> Column:
        prefix = (
            when(link.startswith("//"), extract_base_prefix(f"{_SCHEME}?"))
            .when(link.startswith("/"), extract_base_prefix(_ORIGIN))
            .when(link.rlike(f"^{_SCHEME}"), "")
            .otherwise(base_directory)
        )
        return (
            when(link == "", substring_index(base_url, "#", 1))
            .when(link.startswith("?"), concat(extract_base_prefix("[^?#]*"), link))
            .otherwise(let(concat(prefix, link), _remove_dot_segments))
        )

    return let(substring_index(ltrim(href), "#", 1), resolve_link)


def distinct_links(base_url: Column, hrefs: Column) -> Column:
    """Resolve and deduplicate ``hrefs`` into ``array<struct<dst, link_pos>>``, keeping each URL's first position.

    Deduplicating within the row avoids a shuffle when building an edge table. Links with a
    malformed host are dropped without renumbering the others.
    """
    indexed = transform(
        hrefs,
        lambda href, i: struct(
            resolve_url(base_url, href).alias("dst"), (i + 1).alias("link_pos")
        ),
    )
    return let(
        sort_array(indexed),
        lambda links: F.filter(
            links,
            lambda link, i: ~link["dst"].eqNullSafe(get(links, i - 1)["dst"])
            & ~_has_unmatched_bracket(link["dst"]),
        ),
    )


def _extract_authority(url: Column) -> Column:
    return regexp_extract(url, rf"^{_SCHEME}?//([^/?#]*)", 1)


def _has_unmatched_bracket(url: Column) -> Column:
    has_unmatched = regexp_replace(_extract_authority(url), r"\[[^\[\]]*\]", "").rlike(
        r"[\[\]]"
    )
    return (url.contains("[") | url.contains("]")) & has_unmatched


def _remove_dot_segments(url: Column) -> Column:
    url_pattern = rf"(?s)^({_ORIGIN})(?:\.\.?(?:/|(?=\?)|\z))*+([^?]*+)(.*)"
    origin, path, query = (
        regexp_extract(url, url_pattern, group) for group in (1, 2, 3)
    )
    segments = regexp_extract_all(
        regexp_replace(path, r"/\.\.?\z", "$0/"), lit("/[^/]*|[^/]+"), 0
    )

    def merge_segment(acc: Column, segment: Column) -> Column:
        """Accumulate segments right to left; each ``..`` drops the nearest remaining non-dot segment to its left."""
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", acc.withField("ups", acc["ups"] + 1))
            .when(acc["ups"] > 0, acc.withField("ups", acc["ups"] - 1))
            .otherwise(acc.withField("kept", concat(segment, acc["kept"])))
        )

    resolved = aggregate(
        reverse(segments),
        struct(lit(0).alias("ups"), lit("").alias("kept")),
        merge_segment,
    )
    return when(
        url.rlike(_DOT_SEGMENT), concat(origin, resolved["kept"], query)
    ).otherwise(url)
