"""Check that every job expressible in SQL returns the same result as its reference query."""

import pytest

from tests.helpers import assert_matches_sql
from undertone.plans import (
    evaluation,
    evaluation_sql,
    indexing,
    indexing_sql,
    maintenance,
    maintenance_sql,
    retrieval,
    retrieval_sql,
    text,
    text_sql,
)

JOBS = {
    text.normalize_text: text_sql.NORMALIZED_TEXTS,
    text.tokenize: text_sql.TOKEN_LISTS,
    text.stem_tokens: text_sql.STEM_LISTS,
    text.remove_stop_words: text_sql.KEPT_AND_REMOVED_STEMS,
    text.analyze_text: text_sql.TERM_LISTS,
    text.term_occurrences: text_sql.TERM_OCCURRENCES,
    indexing.assign_doc_ids: indexing_sql.DENSE_DOC_IDS,
    indexing.term_frequencies: indexing_sql.TERM_FREQUENCIES,
    indexing.document_frequencies: indexing_sql.DOCUMENT_FREQUENCIES,
    indexing.document_counts: indexing_sql.DOCUMENT_COUNTS,
    indexing.save_index: indexing_sql.POSTINGS,
    indexing.load_index: indexing_sql.INDEX_TOTALS,
    indexing.inverted_index: indexing_sql.POSTING_LISTS,
    indexing.vocabulary: indexing_sql.VOCABULARY,
    indexing.tf_weights: indexing_sql.TF_WEIGHTS,
    indexing.tfidf_weights: indexing_sql.TFIDF_WEIGHTS,
    indexing.custom_weights: indexing_sql.CUSTOM_WEIGHTS,
    indexing.term_document_matrix: indexing_sql.TERM_DOCUMENT_MATRIX,
    indexing.index_statistics: indexing_sql.JOURNAL_STATISTICS,
    indexing.stop_word_candidates: indexing_sql.STOP_WORD_CANDIDATES,
    indexing.document_keywords: indexing_sql.DOCUMENT_KEYWORDS,
    retrieval.keyword_search: retrieval_sql.KEYWORD_HITS,
    retrieval.bm25_search: retrieval_sql.BM25_HITS,
    retrieval.boolean_search: retrieval_sql.BOOLEAN_MATCHES,
    retrieval.query_term_counts: retrieval_sql.REQUEST_TERM_COUNTS,
    retrieval.unknown_query_terms: retrieval_sql.UNKNOWN_REQUEST_TERMS,
    evaluation.judgment_audit: evaluation_sql.JUDGMENT_AUDIT,
    evaluation.attach_documents: evaluation_sql.HITS_WITH_ARTICLES,
    evaluation.top_k: evaluation_sql.TOP_HITS,
    evaluation.mean_average_precision: evaluation_sql.MEAN_AVERAGE_PRECISION,
    evaluation.ndcg_at: evaluation_sql.NDCG,
    evaluation.precision_recall_curve: evaluation_sql.PRECISION_RECALL_CURVE,
    evaluation.compare_runs: evaluation_sql.RUN_COMPARISONS,
    evaluation.judgment_pool: evaluation_sql.JUDGMENT_POOL,
    maintenance.merge_article_changes: maintenance_sql.MERGED_ARTICLES,
    maintenance.update_index: maintenance_sql.UPDATED_WEIGHTS,
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, folder, database, job):
    assert_matches_sql(job(spark, folder), database, JOBS[job])
