"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from pagesheaf.llm.lexical_search import TERM


def _terms_sql(table: str, key: str) -> str:
    lowercased = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return f"SELECT {key}, unnest(regexp_extract_all({lowercased}, '{TERM}')) AS term FROM {table}"


BENCHMARK_SEARCH = f"""
WITH counts AS (SELECT doc_id, term, count(*) AS tf FROM ({_terms_sql("documents", "doc_id")}) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY ALL),
corpus AS (SELECT count(*) AS n_documents, sum(n) AS n_terms FROM lengths),
norms AS (SELECT doc_id, 100 - 25 + (25 * n * n_documents) // n_terms AS m FROM lengths, corpus),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term, n_documents
),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM ({_terms_sql("benchmark", "item_id")}) JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def _assignment_step_sql(step: int) -> str:
    return f"""
assigned{step} AS (
    SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS distance
    FROM components JOIN codebooks{step} USING (part, position) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)"""


def _update_step_sql(step: int) -> str:
    return f"""{_assignment_step_sql(step)},
codebooks{step + 1} AS (
    SELECT part, entry, position, coalesce(floor(sum(value) / count(value))::BIGINT, centre) AS centre
    FROM codebooks{step} LEFT JOIN (FROM components JOIN assigned{step} USING (vec_id, part))
        USING (part, entry, position)
    GROUP BY part, entry, position, centre
)"""


VECTOR_CODES = f"""
WITH kept AS (FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
components AS (
    SELECT vec_id, place // width AS part, place % width AS position, floor(256 * x::DOUBLE)::BIGINT AS value
    FROM (
        SELECT vec_id, len(embedding) // 16 AS width, unnest(embedding) AS x, unnest(range(len(embedding))) AS place
        FROM kept
    )
),
seeds AS (SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM kept QUALIFY entry < 64),
codebooks0 AS (SELECT part, entry, position, value AS centre FROM components JOIN seeds USING (vec_id)),
{_update_step_sql(0)}, {_update_step_sql(1)}, {_assignment_step_sql(2)},
codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM assigned2 GROUP BY ALL
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, position)) FROM codebooks2) AS codebooks_sha256
FROM codes JOIN kept USING (vec_id)
"""
