"""DuckDB SQL for lexical search and search request analysis."""

from undertone.plans.indexing_sql import ARTICLE_INDEX
from undertone.plans.text_sql import build_analysis_ctes

QUERY_ANALYSIS = build_analysis_ctes(
    "query", "SELECT query_id, query_text FROM test_queries"
)
REQUEST_ANALYSIS = build_analysis_ctes(
    "request", "SELECT DISTINCT request_id, query_text FROM search_requests"
)

_TOP_FIVE_HITS = """
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 5"""

KEYWORD_HITS = f"""
WITH {ARTICLE_INDEX}, {QUERY_ANALYSIS},
asked AS (
    SELECT id AS query_id, term, tf / sqrt(sum(tf * tf) OVER (PARTITION BY id)) AS share
    FROM query_counts WHERE term IN (SELECT term FROM postings)),
norms AS (SELECT doc_id, sqrt(sum(weight * weight)) AS norm FROM postings GROUP BY doc_id),
scores AS (
    SELECT query_id, doc_id, sum(share * weight) / norm AS score
    FROM asked JOIN postings USING (term) JOIN norms USING (doc_id)
    WHERE weight > 0 GROUP BY query_id, doc_id, norm)
{_TOP_FIVE_HITS}"""

BM25_HITS = f"""
WITH {ARTICLE_INDEX}, {QUERY_ANALYSIS},
scores AS (
    SELECT id AS query_id, doc_id,
           sum(ln(1 + (n - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE)) * 2.2 * tf
               / (tf + 1.2 * (0.25 + 0.75 * length / (SELECT avg(length) FROM lengths)))) AS score
    FROM query_terms JOIN postings USING (term) JOIN lengths USING (doc_id)
    GROUP BY id, doc_id)
{_TOP_FIVE_HITS}"""

BOOLEAN_MATCHES = f"""
WITH {ARTICLE_INDEX}, {QUERY_ANALYSIS},
asked AS (SELECT id AS query_id, term, count(*) OVER (PARTITION BY id) AS needed FROM query_counts)
SELECT query_id, doc_id, CAST(sum(tf) AS BIGINT) AS occurrences
FROM asked JOIN postings USING (term)
GROUP BY query_id, doc_id, needed HAVING count(*) = needed"""

REQUEST_TERM_COUNTS = f"""
WITH {ARTICLE_INDEX}, {REQUEST_ANALYSIS}
SELECT id AS request_id, term, tf FROM request_counts WHERE term IN (SELECT term FROM postings)"""

UNKNOWN_REQUEST_TERMS = f"""
WITH {ARTICLE_INDEX}, {REQUEST_ANALYSIS},
known AS (SELECT DISTINCT term AS offer, df FROM postings),
strangers AS (
    SELECT term, count(*) AS requests FROM request_counts WHERE term NOT IN (SELECT offer FROM known) GROUP BY term)
SELECT term, requests, first(offer ORDER BY df DESC, offer) AS suggestion
FROM strangers LEFT JOIN known ON abs(length(term) - length(offer)) <= 1 AND levenshtein(term, offer) = 1
GROUP BY term, requests"""
