"""DuckDB SQL reference implementations of the classification queries."""

from pagesheaf.defaults import TAXONOMY
from pagesheaf.plans.sql_parts import classified, scores

_DEFAULT_TAXONOMY_VALUES = ", ".join(
    f"('{name}', '{word}')" for name, keywords in TAXONOMY.items() for word in keywords
)

KEYWORD_SCORES = f"SELECT * FROM {scores('articles')}"

CLASSIFY_ARTICLES = f"SELECT * FROM {classified('articles')}"

CLASSIFY_DEFAULT_TAXONOMY = f"""
WITH built_in(category, keyword) AS (VALUES {_DEFAULT_TAXONOMY_VALUES})
SELECT * FROM {classified("articles", "built_in")}
"""

KEYWORD_HIT_REPORT = rf"""
WITH entries AS (SELECT DISTINCT * FROM category_keywords),
hits AS (
    SELECT url, k.category, keyword,
           regexp_matches(content, '(^|[^\pL\pN_])' || regexp_escape(keyword) || '($|[^\pL\pN_])') AS whole
    FROM articles JOIN entries k ON contains(coalesce(content, ''), keyword)
),
rescored AS (
    SELECT h.*, s.category AS rival, s.score - (s.category = h.category)::INT AS rest
    FROM hits h JOIN {scores("articles")} s USING (url)
    QUALIFY row_number() OVER (PARTITION BY url, h.category, keyword ORDER BY rest DESC, rival DESC) = 1
),
judged AS (
    SELECT r.*, if(rest = 0, 'Uncategorized', rival) != c.category AS decisive
    FROM rescored r JOIN {classified("articles")} c USING (url)
)
SELECT category, keyword, count(url) AS n_articles, count(*) FILTER (whole) AS n_whole_word,
       count(*) FILTER (decisive) AS n_decisive
FROM entries LEFT JOIN judged USING (category, keyword)
GROUP BY category, keyword
"""

CATEGORY_TIE_REPORT = f"""
WITH wins AS (SELECT *, count(*) OVER (PARTITION BY category) AS n_wins FROM {classified("articles")} WHERE score > 0)
SELECT w.category AS winner, s.category AS loser, count(*) AS n_articles, count(*) / max(n_wins) AS share_of_wins
FROM wins w JOIN {scores("articles")} s USING (url, score)
WHERE s.category != w.category
GROUP BY winner, loser
"""
