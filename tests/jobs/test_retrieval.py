from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.brute_force import (
    DenseModel,
    assert_exact_hits,
    assert_hit_scores_match,
    average_precision,
    cosine_scores,
    count_correct_hits,
    rank_by_score,
    term_counts,
)
from tests.helpers import assert_rows_equal, collect_by_key, get_query_plan, rows
from undertone.plans import retrieval


@pytest.fixture(scope="module")
def scores(dense, queries):
    return {query_id: dense.scores(query) for query_id, query in queries.items()}


@pytest.fixture(scope="module")
def requests(database):
    """Return the term counts and requested number of hits for each search request."""
    counts = term_counts(
        database, "SELECT DISTINCT request_id, query_text FROM search_requests"
    )
    depths = database.sql(
        "SELECT DISTINCT request_id, coalesce(top_n, 5) FROM search_requests"
    ).fetchall()
    return {request_id: (counts[request_id], depth) for request_id, depth in depths}


@pytest.fixture(scope="module")
def titles(database):
    return dict(database.sql("SELECT doc_id, title FROM articles").fetchall())


def test_search(spark, folder, scores, titles):
    hits = collect_by_key(retrieval.search(spark, folder), "query_id")
    for query_id, expected in scores.items():
        assert_exact_hits(hits[query_id], expected, 5)
        assert all(hit["title"] == titles[hit["doc_id"]] for hit in hits[query_id])


def test_cosine_scores_cover_every_pair(spark, folder, dense, scores):
    expected = [
        (query_id, doc_id, scores[query_id].get(doc_id))
        for query_id in scores
        for doc_id in dense.ids
    ]
    assert_rows_equal(retrieval.cosine_scores(spark, folder), expected, 1e-6)


def test_search_facets(spark, folder, database, scores):
    journals = dict(database.sql("SELECT doc_id, journal_id FROM articles").fetchall())
    matches = defaultdict(list)
    for query_id, doc_scores in scores.items():
        for doc_id in rank_by_score(
            {
                doc_id: score
                for doc_id, score in doc_scores.items()
                if round(score, 6) >= 0.5
            }
        ):
            matches[query_id, journals[doc_id]].append((doc_id, doc_scores[doc_id]))
    expected = [
        (*group_key, len(hits), *hits[0]) for group_key, hits in matches.items()
    ]
    assert_rows_equal(retrieval.search_facets(spark, folder), expected, 1e-6)


def test_feedback_search(spark, folder, dense, queries, scores):
    hits = collect_by_key(retrieval.feedback_search(spark, folder), "query_id")
    assert hits.keys() == {query_id for query_id in scores if scores[query_id]}
    for query_id, query_hits in hits.items():
        initial_ids, vector = rank_by_score(scores[query_id], 5), dense.project(
            dense.column(queries[query_id])
        )
        top_vectors = dense.v[[dense.ids.index(doc_id) for doc_id in initial_ids]]
        expanded_query = vector / np.linalg.norm(vector) + 0.75 * (
            top_vectors / np.linalg.norm(top_vectors, axis=1)[:, None]
        ).mean(axis=0)
        assert_exact_hits(
            query_hits, cosine_scores(expanded_query, dense.ids, dense.v), 5
        )
        initial_ranks = {doc_id: rank for rank, doc_id in enumerate(initial_ids, 1)}
        assert [hit["first_rank"] for hit in query_hits] == [
            initial_ranks.get(hit["doc_id"]) for hit in query_hits
        ]


def test_explain_hits(spark, folder, dense, queries, scores):
    expected = []
    for query_id, query in queries.items():
        query_norm = np.linalg.norm(dense.project(dense.column(query)))
        for rank, doc_id in enumerate(rank_by_score(scores[query_id], 5), 1):
            doc_vector = dense.v[dense.ids.index(doc_id)]
            for term in query.keys() & dense.row.keys():
                term_vector = query[term] * dense.u[dense.row[term]] / dense.sigma
                contribution = (
                    term_vector @ doc_vector / query_norm / np.linalg.norm(doc_vector)
                )
                expected.append(
                    (
                        query_id,
                        rank,
                        term,
                        doc_id,
                        contribution,
                        term in dense.documents[doc_id],
                    )
                )
    assert_rows_equal(retrieval.explain_hits(spark, folder), expected, 1e-6)


def test_related_terms(spark, folder, dense, queries):
    related = collect_by_key(retrieval.related_terms(spark, folder), "term")
    nonzero_terms = {
        term
        for term, norm in zip(dense.terms, np.linalg.norm(dense.u, axis=1))
        if norm >= 1e-9
    }
    assert related.keys() == nonzero_terms & set().union(*queries.values())
    candidates = [term for term in nonzero_terms if dense.df[term] >= 5]
    vectors = dense.u[[dense.row[term] for term in candidates]] * dense.sigma
    for term, hits in related.items():
        expected = cosine_scores(
            dense.u[dense.row[term]] * dense.sigma, candidates, vectors
        )
        expected.pop(term, None)
        assert_exact_hits(hits, expected, 10, "related_term")


def test_search_multilingual(spark, folder, database):
    def count_words(text: str | None) -> Counter:
        valid_chars = (
            c for c in text or "" if c.isalpha() or c in "0123456789_^- \t\n\x0b\f\r"
        )
        return Counter("".join(valid_chars).lower().split())

    documents = database.sql("SELECT doc_id, text, lang FROM documents").fetchall()
    model = DenseModel({doc_id: count_words(text) for doc_id, text, _ in documents}, 10)
    languages = {doc_id: lang for doc_id, _, lang in documents}
    hits = collect_by_key(retrieval.search_multilingual(spark, folder), "item_id")
    for item_id, text in database.sql("SELECT item_id, text FROM benchmark").fetchall():
        assert_exact_hits(hits[item_id], model.scores(count_words(text)), 5)
        assert all(hit["lang"] == languages[hit["doc_id"]] for hit in hits[item_id])


def test_hybrid_search(spark, folder, dense, queries, scores):
    hits = collect_by_key(retrieval.hybrid_search(spark, folder), "query_id")
    for query_id, latent in scores.items():
        keyword = dense.keyword_scores(queries[query_id])
        assert_exact_hits(
            hits[query_id],
            {key: (score + keyword.get(key, 0)) / 2 for key, score in latent.items()},
            5,
        )
        for hit in hits[query_id]:
            component_scores = latent[hit["doc_id"]], keyword.get(hit["doc_id"], 0)
            assert (hit["latent_score"], hit["keyword_score"]) == pytest.approx(
                component_scores, abs=1e-6
            )


def test_reranker_outperforms_latent_ranking_on_held_out_queries(
    spark, folder, scores, relevant
):
    reranked = collect_by_key(retrieval.learned_reranker(spark, folder), "query_id")
    for query_id, latent in scores.items():
        hits = reranked[query_id]
        assert [hit["rank"] for hit in hits] == list(range(1, len(hits) + 1))
        assert hits == sorted(
            hits, key=lambda hit: (-hit["probability"], hit["latent_rank"])
        )
        assert all(
            0 <= hit["probability"] <= 1 and hit["fold"] == query_id % 5 for hit in hits
        )
        candidate_scores = [
            latent[hit["doc_id"]]
            for hit in sorted(hits, key=lambda hit: hit["latent_rank"])
        ]
        assert candidate_scores == pytest.approx(
            sorted(latent.values(), reverse=True)[:100], abs=2e-6
        )
    baseline_ap = sum(
        average_precision(rank_by_score(scores[query_id], 100), relevant_ids)
        for query_id, relevant_ids in relevant.items()
    )
    reranked_ap = sum(
        average_precision([hit["doc_id"] for hit in reranked[key]], relevant_ids)
        for key, relevant_ids in relevant.items()
    )
    assert reranked_ap > baseline_ap


def test_fold_in(spark, folder, dense, requests):
    projections = sorted(
        rows(retrieval.fold_in(spark, folder)), key=lambda row: row["request_id"]
    )
    assert [row["request_id"] for row in projections] == sorted(requests)
    columns = [dense.column(requests[request_id][0]) for request_id in sorted(requests)]
    actual = np.array([row["vector"] for row in projections])
    expected = np.array(list(map(dense.project, columns)))
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-8
    )
    np.testing.assert_allclose(
        [row["norm"] for row in projections],
        np.linalg.norm(expected, axis=1),
        rtol=1e-6,
    )
    assert [row["known_terms"] for row in projections] == [
        column.sum() for column in columns
    ]


def test_search_saved_model(spark, folder, dense, requests, titles):
    hits = collect_by_key(retrieval.search_saved_model(spark, folder), "request_id")
    for request_id, (counts, depth) in requests.items():
        assert_exact_hits(hits[request_id], dense.scores(counts), depth)
        assert all(hit["title"] == titles[hit["doc_id"]] for hit in hits[request_id])


def test_approximate_search_has_high_recall(spark, folder, dense, requests):
    hits = collect_by_key(retrieval.approximate_search(spark, folder), "request_id")
    num_correct = 0
    for request_id, (counts, depth) in requests.items():
        expected = dense.scores(counts)
        assert_hit_scores_match(hits[request_id], expected, depth)
        num_correct += count_correct_hits(hits[request_id], expected)
    assert num_correct >= 0.95 * sum(map(len, hits.values()))


def test_related_documents_have_high_recall(spark, folder, dense):
    hits = collect_by_key(retrieval.related_documents(spark, folder), "doc_id")
    num_correct = 0
    for doc_id, vector in zip(dense.ids, dense.v):
        expected = cosine_scores(
            vector * (np.linalg.norm(vector) >= 1e-9), dense.ids, dense.v
        )
        expected.pop(doc_id, None)
        assert_hit_scores_match(hits[doc_id], expected, 5, "related_doc_id")
        num_correct += count_correct_hits(hits[doc_id], expected, "related_doc_id")
    assert num_correct >= 0.95 * sum(map(len, hits.values()))


def test_keyword_search_pushes_bucket_filter_down_to_postings_scan(spark, folder):
    assert "In(bucket, [" in get_query_plan(retrieval.keyword_search(spark, folder))
