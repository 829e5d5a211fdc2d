"""DuckDB reference SQL for the queries on start URLs, the queue and visited URLs."""

from pagesheaf.plans.sql_parts import followable, host, lowered, trusted

_VISITED = "(url IN (SELECT url FROM visited_urls))"
_QUEUED = "(url IN (SELECT url FROM pending_urls))"
_STORED = "(url IN (SELECT url FROM articles))"
_QUEUE_WITH_HOSTS = (
    f"(SELECT *, {host('url')} AS host, NOT {_VISITED} AS is_open FROM pending_urls)"
)
_TAIL = lowered("regexp_replace(url, '^([A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]+', '')")

FRONTIER_ADD_START_URLS = f"""
SELECT url, row_number() OVER (ORDER BY is_new, id) AS queue_pos, depth, is_new
FROM (
    SELECT url, id, depth, false AS is_new FROM pending_urls
    UNION ALL
    SELECT url, min(list_pos), 0, true FROM start_urls WHERE NOT {_VISITED} AND NOT {_QUEUED} GROUP BY url
)
"""

FRONTIER_NEXT_BATCH = f"""
SELECT url, id, depth, (row_number() OVER (ORDER BY id))::INT AS batch_pos
FROM pending_urls WHERE NOT {_VISITED}
QUALIFY batch_pos <= 100
"""

VISITED_MERGE = f"""
SELECT url, NOT {_VISITED} AS is_new FROM (SELECT url FROM visited_urls UNION SELECT url FROM fetches)
"""

REQUEUE_LOST_URLS = f"""
SELECT url, first_status AS http_status, n_fetches, recovered, {_QUEUED} AS already_queued
FROM (
    SELECT url, first(http_status ORDER BY fetch_id) AS first_status, count(DISTINCT fetch_id) AS n_fetches,
           count(*) FILTER (http_status BETWEEN 200 AND 299) > 0 AS recovered
    FROM fetches GROUP BY url
)
WHERE {_VISITED} AND NOT {_STORED} AND (first_status IS NULL OR first_status = 429 OR first_status BETWEEN 500 AND 599)
"""

FRONTIER_BACKLOG = f"""
SELECT host, {trusted("q.host")} AS trusted, count(*) AS n_pending, count(*) FILTER (is_open) AS n_open,
       count(*) FILTER (is_open AND depth < 3) AS n_expandable, arg_min(url, id) FILTER (is_open) AS oldest_open_url
FROM {_QUEUE_WITH_HOSTS} q
GROUP BY host
"""

FRONTIER_POLITE_SCHEDULE = f"""
SELECT url, host, row_number() OVER (PARTITION BY host ORDER BY id) AS host_pos, 3 * host_pos - 2 AS start_after_s
FROM {_QUEUE_WITH_HOSTS} WHERE is_open
"""

FRONTIER_TOPIC_FILTER = f"""
SELECT url, id, depth, count(DISTINCT keyword)::INT AS n_keywords
FROM pending_urls JOIN category_keywords ON contains(translate({_TAIL}, '-_', '  '), keyword)
GROUP BY url, id, depth
"""

START_URL_AUDIT = f"""
SELECT list_pos, url, host,
       CASE WHEN list_pos > min(list_pos) OVER (PARTITION BY url) THEN 'repeat'
            WHEN host = '' THEN 'no_host'
            WHEN {_VISITED} THEN 'visited'
            WHEN NOT {trusted("s.host")} THEN 'untrusted'
            WHEN lower(url) LIKE '%.pdf' THEN 'pdf'
            ELSE 'ok' END AS finding
FROM (SELECT *, {host("url")} AS host FROM start_urls) s
"""

CRAWL_STATE_AUDIT = f"""
SELECT url, 'queued_and_visited' AS problem FROM pending_urls WHERE {_VISITED}
UNION SELECT url, 'queued_and_stored' FROM pending_urls WHERE {_STORED}
UNION SELECT url, 'stored_not_visited' FROM articles WHERE NOT {_VISITED}
UNION SELECT url, 'queued_not_followable' FROM {_QUEUE_WITH_HOSTS} q WHERE depth > 0 AND NOT {followable("q.host")}
UNION SELECT url, 'bad_depth' FROM pending_urls WHERE depth NOT BETWEEN 0 AND 3
"""
