from itertools import product
from statistics import mean

from tests.brute_force import (
    WEIGHTINGS,
    DenseModel,
    assert_exact_hits,
    average_precision,
    mean_metrics,
    rank_by_score,
    term_counts,
)
from tests.helpers import assert_rows_equal, collect_by_key
from undertone.plans import evaluation


def test_judged_run_depth_equals_relevant_count(
    spark, folder, dense, queries, relevant
):
    hits = collect_by_key(evaluation.judged_run(spark, folder), "query_id")
    assert hits.keys() <= relevant.keys()
    for query_id, relevant_ids in relevant.items():
        assert_exact_hits(
            hits[query_id], dense.scores(queries[query_id]), len(relevant_ids)
        )
        for hit in hits[query_id]:
            assert (hit["relevant"], hit["relevant_count"]) == (
                hit["doc_id"] in relevant_ids,
                len(relevant_ids),
            )


def test_evaluate_model(spark, folder, dense, queries, relevant):
    num_answered = sum(bool(dense.scores(queries[query_id])) for query_id in relevant)
    expected = (len(relevant), num_answered, *mean_metrics(dense, queries, relevant))
    assert_rows_equal(evaluation.evaluate_model(spark, folder), [expected])


def test_select_rank(spark, folder, articles, queries, relevant):
    model = DenseModel(articles, 200)
    ranks = (50, 100, 150, 200)
    expected = []
    ap = {
        (k, query_id): average_precision(
            rank_by_score(model.scores(queries[query_id], k), len(relevant_ids)),
            relevant_ids,
        )
        for k, (query_id, relevant_ids) in product(ranks, relevant.items())
    }
    for fold in range(5):
        test_ids = [query_id for query_id in relevant if query_id % 5 == fold]
        train_map = {
            k: mean(
                ap[k, query_id] for query_id in relevant if query_id not in test_ids
            )
            for k in ranks
        }
        (best_k,) = rank_by_score(train_map, 1, decimals=4)
        expected.append(
            (
                fold,
                len(test_ids),
                best_k,
                train_map[best_k],
                mean(ap[best_k, query_id] for query_id in test_ids),
            )
        )
    assert_rows_equal(evaluation.select_rank(spark, folder), expected)


def test_compare_weightings(spark, folder, articles, queries, relevant):
    expected = []
    for weighting in WEIGHTINGS:
        mean_ap, _, ndcg_10, *_ = mean_metrics(
            DenseModel(articles, 100, weighting), queries, relevant
        )
        expected.append((weighting, mean_ap, ndcg_10))
    assert_rows_equal(evaluation.compare_weightings(spark, folder), expected)


def test_compare_analyzers(spark, folder, database, relevant):
    expected = []
    for analyzer_flags in product((True, False), repeat=2):
        model = DenseModel(
            term_counts(
                database, "SELECT doc_id, description FROM articles", *analyzer_flags
            )
        )
        queries = term_counts(
            database, "SELECT query_id, query_text FROM test_queries", *analyzer_flags
        )
        mean_ap, _, ndcg_10, *_ = mean_metrics(model, queries, relevant)
        expected.append((*analyzer_flags, len(model.terms), mean_ap, ndcg_10))
    assert_rows_equal(evaluation.compare_analyzers(spark, folder), expected)


def test_latent_versus_keyword(spark, folder, dense, queries, relevant):
    expected = []
    for query_id, relevant_ids in relevant.items():
        query = queries[query_id]
        latent = rank_by_score(dense.scores(query), len(relevant_ids))
        keyword = rank_by_score(dense.keyword_scores(query), len(relevant_ids), 9)
        num_unmatched = sum(
            not query & dense.documents[doc_id]
            for doc_id in relevant_ids.intersection(latent)
        )
        precisions = average_precision(latent, relevant_ids), average_precision(
            keyword, relevant_ids
        )
        expected.append((query_id, len(relevant_ids), *precisions, num_unmatched))
    assert_rows_equal(evaluation.latent_versus_keyword(spark, folder), expected)
