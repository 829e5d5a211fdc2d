"""DuckDB reference SQL defining the expected results of the splitting queries."""

from pagesheaf.defaults import CATEGORY_COLUMN_NAMES
from pagesheaf.plans.splitting import INSPECTED_TABLES
from pagesheaf.plans.sql_parts import list_names, not_superseded, store_name, text_names


def _route_to_stores_sql(table: str, names: str) -> str:
    """Build a subquery that explodes ``table`` on ``names``, adding ``item_pos``, ``name`` and ``store_name``."""
    return f"""(
        SELECT *, {store_name("name")} AS store_name
        FROM (
            SELECT * EXCLUDE (names), unnest(names) AS name, generate_subscripts(names, 1)::INT AS item_pos
            FROM (SELECT *, {names} AS names FROM {table})
        )
    )"""


_COLUMNS = "url, title, content, category, scraped_date, hash"
_ROUTED_ARTICLES = _route_to_stores_sql("articles", text_names("category"))
_ROUTED_NOTES = _route_to_stores_sql("reader_notes", text_names("tags"))
_ATTACHMENTS_BY_TOPIC = _route_to_stores_sql("attachments", list_names("topics"))
_ATTACHMENTS_BY_LABEL = _route_to_stores_sql(
    "attachments", text_names("decode(labels, 'ignore')")
)
_STORED_ARTICLES = f"(SELECT DISTINCT store_name, {_COLUMNS} FROM {_ROUTED_ARTICLES})"

PARSE_TEXT_CELLS = f"SELECT note_id, item_pos, name AS category FROM {_ROUTED_NOTES}"

PARSE_LIST_AND_BINARY_CELLS = f"""
SELECT file_id, 'topics' AS column_name, item_pos, name AS category FROM {_ATTACHMENTS_BY_TOPIC}
UNION ALL SELECT file_id, 'labels', item_pos, name FROM {_ATTACHMENTS_BY_LABEL}
"""

CATEGORY_STORE_NAMES = f"""
SELECT name AS category, store_name, count(*) AS n_sent, count(*) OVER (PARTITION BY store_name) AS n_sharing
FROM {_ROUTED_NOTES} GROUP BY name, store_name
"""

SPLIT_KEYLESS_TABLE = f"SELECT store_name, note_id, url, genre, tags, note_text, noted_at FROM {_ROUTED_NOTES}"

SPLIT_KEYED_TABLE = f"""
SELECT DISTINCT store_name, file_id, file_name, topics, hex(labels) AS labels_hex, details.size_bytes AS size_bytes
FROM {_ATTACHMENTS_BY_TOPIC}
"""

SPLIT_NUMERIC_LABEL = """
SELECT coalesce(label::VARCHAR, 'Uncategorized') AS store_name, vec_id, label, len(embedding)::INT AS n_dims
FROM embeddings
"""

SPLIT_DATABASE_ALL_TABLES = f"""
SELECT store_name, 'articles' AS table_name, 'category' AS category_column, count(*) AS n_sent,
       count(DISTINCT url) AS n_stored
FROM {_ROUTED_ARTICLES} GROUP BY store_name
UNION ALL SELECT store_name, 'reader_notes', 'tags', count(*), count(*) FROM {_ROUTED_NOTES} GROUP BY store_name
UNION ALL SELECT store_name, 'attachments', 'topics', count(*), count(DISTINCT file_id) FROM {_ATTACHMENTS_BY_TOPIC} GROUP BY 1
UNION ALL SELECT 'Uncategorized', 'pending_urls', NULL, count(*), count(*) FROM pending_urls HAVING count(*) > 0
UNION ALL SELECT 'Uncategorized', 'visited_urls', NULL, count(*), count(*) FROM visited_urls HAVING count(*) > 0
"""

SPLIT_DATABASE = f"""
SELECT store_name, table_name, n_sent, n_stored FROM ({SPLIT_DATABASE_ALL_TABLES}) WHERE category_column IS NOT NULL
"""

SPLIT_LAST_ROW_WINS = f"""
WITH writes AS (
    SELECT *, row_number() OVER (ORDER BY write_id) AS turn FROM {_route_to_stores_sql("article_writes", text_names("category"))}
)
SELECT store_name, 'article_writes' AS table_name, write_id AS row_id, url, category AS cell, content AS body,
       written_at AS row_time
FROM writes v WHERE {not_superseded("writes", "later.store_name = v.store_name")}
UNION ALL
SELECT store_name, 'reader_notes', note_id, url, tags, note_text, noted_at FROM {_ROUTED_NOTES}
QUALIFY url IS NULL OR row_number() OVER (
    PARTITION BY store_name, note_id, url ORDER BY noted_at DESC, genre DESC, tags DESC, note_text DESC
) = 1
"""

SPLIT_REPORT = f"""
SELECT CASE grouping(name, table_name) WHEN 0 THEN 'table' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       name AS category, table_name, count(*) AS n_sent, count(DISTINCT name) AS n_categories,
       count(DISTINCT store_name) AS n_stores
FROM (
    SELECT name, store_name, 'articles' AS table_name FROM {_ROUTED_ARTICLES}
    UNION ALL SELECT name, store_name, 'reader_notes' FROM {_ROUTED_NOTES}
    UNION ALL SELECT name, store_name, 'attachments' FROM {_ATTACHMENTS_BY_TOPIC}
)
GROUP BY ROLLUP (name, table_name)
"""

DETECT_CATEGORY_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name,
           arg_min(name, [list_position({list(CATEGORY_COLUMN_NAMES)}, lower(name)), -cid])
               FILTER (lower(name) IN {CATEGORY_COLUMN_NAMES}) AS category_column,
           count(*)::INT AS n_columns, (SELECT count(*) FROM {table}) AS n_rows
    FROM pragma_table_info('{table}')
    """ for table in INSPECTED_TABLES)

SPLIT_BY_LINKED_TAGS = f"""
SELECT coalesce(n.store_name, 'Uncategorized') AS store_name, url, hash, count(DISTINCT note_id) AS n_notes
FROM articles LEFT JOIN {_ROUTED_NOTES} n USING (url)
GROUP BY 1, url, hash
"""

SPLIT_INTO_EXISTING_STORES = f"""
WITH versions AS (
    SELECT store_name, {_COLUMNS}, 0 AS turn FROM mirror_articles UNION ALL SELECT *, 1 FROM {_STORED_ARTICLES}
)
SELECT store_name, {_COLUMNS}, turn = 1 AS from_split
FROM versions v WHERE {not_superseded("versions", "later.store_name = v.store_name")}
"""

SPLIT_SPOT_CHECK = f"""
SELECT store_name, (row_number() OVER (PARTITION BY store_name ORDER BY hash))::INT AS pick_no, url, title,
       count(*) OVER (PARTITION BY store_name) AS n_in_store
FROM {_STORED_ARTICLES}
QUALIFY pick_no <= 5
"""

EXPORT_CATEGORY_DATABASES = f"""
SELECT store_name, count(*) AS n_rows, count(title) AS n_titles, sum(length(coalesce(content, '')))::BIGINT AS n_chars,
       min(hash) AS min_hash, max(scraped_date) AS last_scraped
FROM {_STORED_ARTICLES} GROUP BY store_name
"""
