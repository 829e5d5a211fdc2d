"""DuckDB reference SQL defining the expected results of the main store and mirror queries."""

from pagesheaf.plans.sql_parts import (
    classified,
    host,
    languages,
    not_superseded,
    store_name,
    trusted,
)

_COLUMNS = "url, title, content, category, scraped_date, hash"
_WRITES = "(SELECT DISTINCT * RENAME (written_at AS scraped_date) FROM article_writes)"
_VERSIONS = f"""versions AS (
    SELECT *, dense_rank() OVER (ORDER BY write_id NULLS FIRST) AS turn
    FROM (
        SELECT {_COLUMNS}, NULL::BIGINT AS write_id FROM articles
        UNION ALL SELECT {_COLUMNS}, write_id FROM {_WRITES}
    )
)"""

ARTICLE_UPSERT = f"""
WITH {_VERSIONS}
SELECT {_COLUMNS}, write_id FROM versions v WHERE {not_superseded("versions")}
"""

ARTICLE_VERSION_HISTORY = f"""
WITH {_VERSIONS}
SELECT v.url, dense_rank() OVER (PARTITION BY v.url ORDER BY v.turn) AS version_no, v.write_id, v.hash,
       later.write_id AS replaced_by,
       CASE WHEN later.url = v.url AND later.hash = v.hash THEN 'both'
            WHEN later.url = v.url THEN 'url'
            WHEN later.hash = v.hash THEN 'hash' END AS clash,
       v.scraped_date AS valid_from, later.scraped_date AS valid_to
FROM versions v LEFT JOIN versions later ON later.turn > v.turn AND (later.url = v.url OR later.hash = v.hash)
QUALIFY row_number() OVER (PARTITION BY v.url, v.turn ORDER BY later.turn) = 1
"""

MIRROR_UPSERT = f"""
WITH versions AS (
    SELECT *, dense_rank() OVER (ORDER BY write_id NULLS FIRST) AS turn
    FROM (
        SELECT store_name, {_COLUMNS}, NULL::BIGINT AS write_id FROM mirror_articles
        UNION ALL SELECT {store_name("category")}, {_COLUMNS}, write_id FROM {_WRITES}
    )
)
SELECT store_name, {_COLUMNS} FROM versions v WHERE {not_superseded("versions", "later.store_name = v.store_name")}
"""

MIRROR_REBUILD = (
    f"SELECT {store_name('category')} AS store_name, {_COLUMNS} FROM articles"
)

MIRROR_AUDIT = f"""
SELECT store_name, url,
       CASE WHEN m.hash IS NULL THEN 'missing'
            WHEN a.hash IS NOT NULL THEN 'outdated'
            WHEN url IN (SELECT url FROM articles) THEN 'misplaced'
            ELSE 'orphan' END AS problem
FROM ({MIRROR_REBUILD}) a FULL JOIN mirror_articles m USING (store_name, url)
WHERE [a.title, a.content, a.category, a.hash] IS DISTINCT FROM [m.title, m.content, m.category, m.hash]
"""

RESTORE_FROM_MIRRORS = f"""
WITH versions AS (
    SELECT *, row_number() OVER (ORDER BY scraped_date NULLS FIRST, store_name, url) AS turn FROM mirror_articles
)
SELECT {_COLUMNS}, store_name FROM versions v WHERE {not_superseded("versions")}
"""

RECLASSIFY_STORE = f"""
SELECT url, a.category AS old_category, c.category AS new_category,
       {store_name("a.category")} AS old_store, {store_name("c.category")} AS new_store
FROM articles a JOIN {classified("articles")} c USING (url)
WHERE a.category IS DISTINCT FROM c.category
"""

REVALIDATE_STORE = f"""
SELECT * FROM (
    SELECT url, coalesce(lang, 'en') != 'en' AS bad_language, NOT {trusted(host("url"))} AS bad_source,
           length(coalesce(content, '')) < 100 AS too_short, hash != md5(coalesce(content, '')) AS bad_hash
    FROM articles LEFT JOIN {languages("articles", "url", "content")} USING (url)
)
WHERE bad_language OR bad_source OR too_short OR bad_hash
"""

CATEGORY_DAILY_GROWTH = f"""
SELECT store_name, day, count(*) AS n_articles, count(DISTINCT {host("url")}) AS n_hosts,
       avg(length(coalesce(content, ''))) AS avg_chars,
       (sum(count(*)) OVER (PARTITION BY store_name ORDER BY day))::BIGINT AS running_total
FROM (SELECT *, scraped_date::DATE AS day FROM ({MIRROR_REBUILD}) WHERE scraped_date IS NOT NULL)
GROUP BY store_name, day
"""
