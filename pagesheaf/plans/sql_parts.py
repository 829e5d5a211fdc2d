"""Shared fragments of the DuckDB reference SQL that defines expected query results independently of Spark.

The full statements are in the ``*_sql`` modules next to their queries. They are used only by tests, never by jobs.
"""

_SPACE = r"[\t-\r\x1c-\x1f\x85\pZ]"
_JSON_SPACE = r"[ \t\n\r]*"
_JSON_SCALAR = (
    rf'{_JSON_SPACE}("([^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*"'
    rf"|-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?|true|false|null){_JSON_SPACE}"
)


def lowered(text: str) -> str:
    """Build SQL for full Unicode lowercasing; DuckDB's ``lower`` mishandles the dotted capital I and final sigma."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    ignorable = r".\p{Lm}"
    final_sigma = (
        rf"([{cased}][{ignorable}]*)Σ([{ignorable}]*([^{cased}{ignorable}]|$))"
    )
    return rf"lower(replace(regexp_replace({text}, '{final_sigma}', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))"


def stripped(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def normalized(text: str) -> str:
    single_spaced = f"regexp_replace(coalesce({text}, ''), '{_SPACE}+', ' ', 'g')"
    return lowered(
        rf"trim(regexp_replace({single_spaced}, '[^\pL\pN_ .,!?]', '', 'g'))"
    )


def words(content: str) -> str:
    return f"list_filter(string_split(regexp_replace({content}, '[.,!?]', '', 'g'), ' '), lambda w: w != '')"


def host(url: str) -> str:
    return lowered(
        f"regexp_extract({url}, '^([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 2)"
    )


def trusted(host_name: str) -> str:
    return f"({host_name} IN (SELECT t.host FROM trusted_hosts t))"


def followable(host_name: str) -> str:
    return f"EXISTS (SELECT 1 FROM (SELECT host AS entry FROM trusted_hosts) WHERE contains({host_name}, entry))"


def store_name(category: str) -> str:
    underscored = f"regexp_replace({stripped(category)}, '{_SPACE}+', '_', 'g')"
    sanitized = rf"""regexp_replace({underscored}, '[\\/:*?"<>|]+', '_', 'g')"""
    return f"coalesce(nullif(left({sanitized}, 200), ''), 'Uncategorized')"


def list_names(list_expr: str) -> str:
    names = f"list_filter(list_transform({list_expr}, lambda item: {stripped('item')}), lambda name: name != '')"
    return f"coalesce(nullif({names}, []), ['Uncategorized'])"


def text_names(text_expr: str) -> str:
    """Build SQL to parse category names from text. Nested JSON is unsupported because its serialization varies."""
    trimmed = stripped(text_expr)
    scalar_as_string = (
        "CASE coalesce(j::VARCHAR, 'null') WHEN 'null' THEN 'None' WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' "
        "ELSE json_extract_string(j, '$') END"
    )
    return list_names(
        rf"CASE WHEN regexp_full_match({trimmed}, '\[({_JSON_SPACE}|{_JSON_SCALAR}(,{_JSON_SCALAR})*)\]') "
        f"THEN list_transform(try(json_extract({trimmed}, '$[*]')), lambda j: {scalar_as_string}) "
        f"ELSE regexp_split_to_array({trimmed}, '[,|;/]') END"
    )


def scores(table: str, keywords_table: str = "category_keywords") -> str:
    """Build a subquery returning ``(url, category, score, matched)`` for a relation with ``url`` and ``content``."""
    return f"""(
        SELECT url, k.category, count(*) FILTER (contains(coalesce(content, ''), keyword))::INT AS score,
               coalesce(string_agg(keyword, '|' ORDER BY keyword) FILTER (contains(coalesce(content, ''), keyword)), '')
                   AS matched
        FROM {table}, (SELECT DISTINCT * FROM {keywords_table}) k
        GROUP BY url, k.category
    )"""


def classified(table: str, keywords_table: str = "category_keywords") -> str:
    """Build a subquery returning ``(url, category, score)`` for a relation with ``url`` and ``content``."""
    return f"""(
        SELECT url, if(score = 0, 'Uncategorized', s.category) AS category, score
        FROM {scores(table, keywords_table)} s
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY score DESC, s.category DESC) = 1
    )"""


def languages(table: str, key: str, text: str) -> str:
    """Build a subquery returning ``(key, lang)`` for the rows of ``table`` whose text contains a function word."""
    return f"""(
        SELECT {key}, lang
        FROM (SELECT {key}, unnest({words(normalized(text))}) AS word FROM {table})
        JOIN (SELECT DISTINCT * FROM function_words) USING (word)
        GROUP BY {key}, lang
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, lang) = 1
    )"""


def not_superseded(versions: str, scope: str = "true") -> str:
    """Build a predicate on alias ``v``: no row of ``versions`` with a higher ``turn`` has the same URL or hash."""
    return " AND ".join(
        f"NOT EXISTS (SELECT 1 FROM {versions} later WHERE later.{key} = v.{key} AND later.turn > v.turn AND {scope})"
        for key in ("url", "hash")
    )
