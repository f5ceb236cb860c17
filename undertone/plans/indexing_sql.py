"""DuckDB SQL for the inverted index, term weights and index profiling."""

from undertone.plans.text_sql import build_analysis_ctes


def build_index_ctes(source_query: str) -> str:
    """Build the ``postings`` and ``lengths`` CTEs from a query that returns document IDs and texts."""
    return f"""
    corpus(doc_id, text) AS ({source_query}),
    {build_analysis_ctes("corpus", "SELECT * FROM corpus")},
    postings AS MATERIALIZED (
        SELECT *, tf * ln(n / df) AS weight
        FROM (SELECT term, id AS doc_id, tf,
                     count(*) OVER (PARTITION BY term) AS df, (SELECT count(*) FROM corpus) AS n
              FROM corpus_counts)),
    lengths AS (
        SELECT doc_id, CAST(coalesce(sum(tf), 0) AS BIGINT) AS length
        FROM corpus LEFT JOIN postings USING (doc_id) GROUP BY doc_id)"""


ARTICLE_INDEX = build_index_ctes("SELECT doc_id, description FROM articles")
_DOCUMENT_INDEX = build_index_ctes("SELECT doc_id, text FROM documents")

DENSE_DOC_IDS = """
SELECT doc_id, title, row_number() OVER (ORDER BY title NULLS LAST, doc_id) - 1 AS dense_id FROM articles"""

TERM_FREQUENCIES = f"WITH {_DOCUMENT_INDEX} SELECT term, doc_id, tf FROM postings"

DOCUMENT_FREQUENCIES = (
    f"WITH {_DOCUMENT_INDEX} SELECT DISTINCT term, df, ln(n / df) AS idf FROM postings"
)

DOCUMENT_COUNTS = f"""
WITH {_DOCUMENT_INDEX}
SELECT count(*) AS documents, count(*) FILTER (length > 0) AS indexed_documents FROM lengths"""

POSTINGS = f"WITH {ARTICLE_INDEX} SELECT term, doc_id, tf, df FROM postings"

INDEX_TOTALS = f"""
WITH {ARTICLE_INDEX}
SELECT (SELECT count(*) FROM articles) AS documents,
       count(DISTINCT doc_id) AS indexed_documents,
       count(DISTINCT term) AS terms,
       count(*) AS postings,
       CAST(coalesce(sum(tf), 0) AS BIGINT) AS occurrences
FROM postings"""

POSTING_LISTS = f"""
WITH {ARTICLE_INDEX}
SELECT term, block_no, df, list(struct_pack(doc_id, tf) ORDER BY doc_id) AS postings
FROM (SELECT *, CAST((row_number() OVER (PARTITION BY term ORDER BY doc_id) - 1) // 1000 AS INTEGER) AS block_no
      FROM postings)
GROUP BY term, block_no, df"""

VOCABULARY = f"""
WITH {ARTICLE_INDEX}
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id FROM postings GROUP BY term"""

TF_WEIGHTS = f"WITH {ARTICLE_INDEX} SELECT term, doc_id, CAST(tf AS DOUBLE) AS weight FROM postings"

TFIDF_WEIGHTS = (
    f"WITH {ARTICLE_INDEX} SELECT term, doc_id, tf, df, weight FROM postings"
)

CUSTOM_WEIGHTS = f"""
WITH {ARTICLE_INDEX}
SELECT term, doc_id, (1 + ln(tf)) * ln(n / df) AS sublinear, tf * (1 + ln((n + 1) / (df + 1))) AS smoothed
FROM postings"""

TERM_DOCUMENT_MATRIX = f"""
WITH {ARTICLE_INDEX},
numbered AS (SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS column_id FROM articles)
SELECT dense_rank() OVER (ORDER BY term) - 1 AS term_id, column_id, doc_id,
       CAST(tf AS DOUBLE) AS tf_weight, weight AS tfidf_weight
FROM postings JOIN numbered USING (doc_id)"""

JOURNAL_STATISTICS = f"""
WITH {ARTICLE_INDEX},
by_document AS (
    SELECT journal_id, count(*) AS documents, count(*) FILTER (length = 0) AS termless,
           CAST(sum(length) AS BIGINT) AS occurrences, max(length) AS longest
    FROM articles JOIN lengths USING (doc_id) GROUP BY journal_id),
by_term AS (SELECT journal_id, term, count(*) AS holders FROM articles JOIN postings USING (doc_id) GROUP BY ALL)
SELECT d.journal_id, documents, termless, occurrences,
       CAST(coalesce(sum(holders), 0) AS BIGINT) AS postings,
       count(term) AS terms,
       count(*) FILTER (holders = 1) AS single_terms,
       longest
FROM by_document d LEFT JOIN by_term t ON d.journal_id IS NOT DISTINCT FROM t.journal_id
GROUP BY ALL"""

STOP_WORD_CANDIDATES = f"""
WITH {ARTICLE_INDEX},
common AS (SELECT DISTINCT term, df FROM postings WHERE 10 * df >= n),
sources AS (SELECT term, token, count(*) AS uses FROM corpus_terms GROUP BY ALL)
SELECT term, df, CAST(sum(uses) AS BIGINT) AS occurrences,
       first(token ORDER BY uses DESC, token) AS top_token, bool_or(word IS NOT NULL) AS escaped
FROM common JOIN sources USING (term) LEFT JOIN stop_words ON word = token
GROUP BY term, df"""

DOCUMENT_KEYWORDS = f"""
WITH {ARTICLE_INDEX}
SELECT doc_id,
       CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term) AS INTEGER) AS rank,
       term, weight
FROM postings WHERE weight > 0 QUALIFY rank <= 5"""
