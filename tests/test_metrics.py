import random

import pytest
from pyspark.ml.evaluation import RankingEvaluator

from tests.helpers import assert_rows_equal, rows, collect_sorted_rows
from tests.memos import make_queries
from undertone import GroundTruth, evaluate_model
from undertone.operators import runs
from undertone.operators.evaluation import (
    mean_metrics,
    precision_recall_curve,
    query_metrics,
)
from undertone.sources.tables import create_small_table


def make_ground_truth(
    spark, relevant_docs: dict[int, list[int]], texts=("human computer",) * 20
) -> GroundTruth:
    pairs = [
        (query_id, doc_id)
        for query_id, doc_ids in relevant_docs.items()
        for doc_id in doc_ids
    ]
    return GroundTruth(
        make_queries(spark, *texts),
        create_small_table(spark, pairs, "query_id bigint, doc_id bigint"),
    )


def make_run(spark, rankings: dict[int, list[int]]):
    hits = [
        (query_id, *hit)
        for query_id, doc_ids in rankings.items()
        for hit in enumerate(doc_ids, 1)
    ]
    return create_small_table(spark, hits, "query_id bigint, rank int, doc_id bigint")


def test_query_metrics_match_worked_examples(spark):
    ground_truth = make_ground_truth(
        spark, {1: [1, 2, 3, 3], 2: [4], 3: [5, 6], 4: [1, 2, 3, 4], 99: [1]}
    )
    run = make_run(spark, {1: [1, 9, 2], 2: [7], 3: [5, 6], 4: [8, 1], 5: [1], 99: [1]})
    expected = [
        (1, 3, 0.555556, 0.613147, 0.703918),
        (2, 1, 0.0, 0.0, 0.0),
        (3, 2, 1.0, 1.0, 1.0),
        (4, 4, 0.125, 0.386853, 0.246302),
    ]
    assert_rows_equal(
        query_metrics(ground_truth.mark(run), cutoffs=(2, 5)), expected, 1e-6
    )


def test_mean_metrics_match_spark_ml(spark, any_limits):
    rng = random.Random(0)
    relevant_docs = {
        query_id: rng.sample(range(80), rng.randint(1, 50)) for query_id in range(20)
    }
    rankings = {
        query_id: rng.sample(range(80), 4 * query_id) for query_id in relevant_docs
    }
    ground_truth = make_ground_truth(spark, relevant_docs)
    (metrics,) = rows(
        mean_metrics(ground_truth.mark(make_run(spark, rankings)), ground_truth)
    )

    pairs = zip(rankings.values(), relevant_docs.values())
    predictions_df = create_small_table(
        spark, pairs, "prediction array<double>, label array<double>"
    )
    assert (metrics["queries"], metrics["answered"]) == (20, 19)
    assert metrics["mean_ap"] == pytest.approx(
        RankingEvaluator().evaluate(predictions_df)
    )
    assert metrics["ndcg_20"] == pytest.approx(
        RankingEvaluator(metricName="ndcgAtK", k=20).evaluate(predictions_df)
    )


def test_depth_defaults_to_relevant_document_count(spark, memo_model):
    ground_truth = make_ground_truth(
        spark, {0: [2], 1: [2]}, texts=("human computer", "zzz")
    )
    assert_rows_equal(
        evaluate_model(memo_model, ground_truth).select(
            "queries", "answered", "mean_ap"
        ),
        [(2, 1, 0.0)],
    )
    assert_rows_equal(
        evaluate_model(memo_model, ground_truth, depth=5).select(
            "queries", "answered", "mean_ap"
        ),
        [(2, 1, 0.25)],
    )


def test_every_run_is_reported_when_no_queries_are_judged(spark):
    hit_rows = [("a", 1, 1, 0.5), ("b", 1, 1, None)]
    hits = create_small_table(
        spark, hit_rows, "run_name string, query_id long, doc_id long, score double"
    )
    ground_truth = make_ground_truth(spark, {})
    curve = precision_recall_curve(
        ground_truth.mark(runs.rank_runs(hits)), ground_truth, runs.run_names(hits)
    )
    assert collect_sorted_rows(runs.mean_average_precision(hits, ground_truth)) == [
        ("a", 0, None),
        ("b", 0, None),
    ]
    assert collect_sorted_rows(runs.ndcg_at(hits, ground_truth, [5])) == [
        ("a", 5, None, None),
        ("b", 5, None, None),
    ]
    assert [precision for _, _, precision in collect_sorted_rows(curve)] == [None] * 22
    assert collect_sorted_rows(runs.compare_runs(hits, ground_truth)) == [
        ("a", "b", 0, 0, 0, None, None)
    ]
    assert collect_sorted_rows(
        runs.compare_runs(hits, make_ground_truth(spark, {1: [1]}))
    ) == [("a", "b", 1, 0, 0, 1.0, None)]
