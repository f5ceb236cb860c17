"""DuckDB SQL for the corpus and index after applying all article changes."""

from undertone.plans.indexing_sql import build_index_ctes

MERGED_ARTICLES = """
WITH winners AS (
    SELECT * FROM article_changes WHERE doc_id IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT doc_id, journal_id, subject, title, description, change_id FROM winners WHERE change_kind = 'upsert'
UNION ALL
SELECT doc_id, journal_id, subject, title, description, NULL FROM articles ANTI JOIN winners USING (doc_id)"""

MERGED_INDEX = build_index_ctes(f"SELECT doc_id, description FROM ({MERGED_ARTICLES})")

UPDATED_WEIGHTS = (
    f"WITH {MERGED_INDEX} SELECT term, doc_id, tf, df, weight FROM postings"
)
