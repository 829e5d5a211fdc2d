"""DuckDB reference SQL for keyword suggestions. The trained models are tested on held-out accuracy instead."""

from pagesheaf.plans.sql_parts import words

SUGGEST_KEYWORDS = f"""
WITH used AS (
    SELECT category, content, count(*) OVER (PARTITION BY category) AS inside, count(*) OVER () - inside AS outside
    FROM articles WHERE category IN (SELECT category FROM category_keywords)
),
counts AS (
    SELECT category, term, inside, outside, count(*) AS n_inside,
           (sum(count(*)) OVER (PARTITION BY term) - count(*))::BIGINT AS n_outside
    FROM (SELECT category, inside, outside, unnest(list_distinct({words("content")})) AS term FROM used)
    GROUP BY category, term, inside, outside
)
SELECT category, term,
       (row_number() OVER (
           PARTITION BY category ORDER BY (n_inside + 1) / (n_outside + 1) DESC, n_inside DESC, term
       ))::INT AS rank_no,
       n_inside, n_outside, ((n_inside + 1) / (inside + 2)) / ((n_outside + 1) / (outside + 2)) AS lift
FROM counts
WHERE n_inside >= 3 AND term NOT IN (SELECT keyword FROM category_keywords)
QUALIFY rank_no <= 20
"""
