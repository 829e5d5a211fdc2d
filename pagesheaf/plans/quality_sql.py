"""DuckDB reference SQL for the quality queries that need no HTML parsing."""

from pagesheaf.plans.sql_parts import followable, host, languages, trusted

URL_HOST_GATES = f"""
SELECT url, host, {trusted("v.host")} AS trusted, {followable("v.host")} AS followable
FROM (SELECT url, {host("url")} AS host FROM visited_urls) v
"""

WHITELIST_GAP_REPORT = f"""
WITH hosts AS (
    SELECT {host("url")} AS name, count(DISTINCT url) AS n_urls, count(DISTINCT fetch_id) AS n_fetches
    FROM fetches GROUP BY name
),
gaps AS (
    SELECT h.*, w.host AS entry, regexp_replace(regexp_replace(name, '^.*@', ''), ':[0-9]+$', '') AS bare
    FROM hosts h JOIN trusted_hosts w ON contains(name, w.host)
    WHERE NOT {trusted("name")}
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY length(entry) DESC, entry) = 1
)
SELECT name AS host, entry,
       CASE WHEN bare = entry THEN 'port_or_user'
            WHEN bare = 'www.' || entry THEN 'www'
            WHEN ends_with(bare, '.' || entry) THEN 'subdomain'
            ELSE 'lookalike' END AS kind,
       n_urls, n_fetches
FROM gaps
"""

LANGUAGE_GATE_CONFUSION = f"""
SELECT labelled, detected, count(*) AS n_docs, count(*) / sum(count(*)) OVER (PARTITION BY labelled) AS share
FROM (
    SELECT coalesce(d.lang, 'unknown') AS labelled, coalesce(found.lang, 'unknown') AS detected
    FROM documents d LEFT JOIN {languages("documents", "doc_id", "text")} found USING (doc_id)
)
GROUP BY labelled, detected
"""
