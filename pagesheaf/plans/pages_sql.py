"""DuckDB reference SQL for the page queries that need no HTML parsing."""

from pagesheaf.plans.sql_parts import normalized

PAGE_SNAPSHOT = """
SELECT url, fetch_id, fetched_at, http_status,
       CASE WHEN http_status IS NULL OR http_status BETWEEN 400 AND 599 THEN 'failed'
            WHEN lower(url) LIKE '%.pdf' THEN 'pdf'
            WHEN html IS NULL THEN 'failed'
            ELSE 'html' END AS state,
       count(*) OVER (PARTITION BY url) AS n_fetches
FROM (SELECT DISTINCT * FROM fetches)
QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY url)
"""

NORMALIZE_TEXT = f"""
SELECT doc_id, content, length(content)::INT AS content_length, md5(content) AS hash
FROM (SELECT doc_id, {normalized("text")} AS content FROM documents)
"""

FETCH_PACE_AUDIT = """
SELECT site_id, count(*) AS n_fetches, count(*) FILTER (gap < 1000000) AS n_too_fast,
       min(gap) AS min_gap_us, max(in_minute) AS peak_per_minute
FROM (
    SELECT site_id,
           epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY site_id ORDER BY fetched_at) AS gap,
           count(*) OVER (PARTITION BY site_id, date_trunc('minute', fetched_at)) AS in_minute
    FROM (SELECT DISTINCT site_id, fetch_id, fetched_at FROM fetches WHERE site_id IS NOT NULL)
)
GROUP BY site_id
"""
