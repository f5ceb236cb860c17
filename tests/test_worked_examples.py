"""Tests of reports and metrics on small inputs with hand-computed expected values."""

from math import log

import pytest

from tests.helpers import assert_rows_equal
from tests.memos import make_queries
from undertone import Analyzer, GroundTruth, build_index
from undertone.operators import profiles, runs
from undertone.operators.evaluation import precision_recall_curve
from undertone.sources.tables import create_small_table

JUDGMENTS_SCHEMA = "query_id bigint, doc_id bigint"


@pytest.fixture(scope="module")
def corpus(spark):
    """Four documents with eight tokens after analysis: cat cat dog / cat wa / wa owl cat / (empty)."""
    rows = [
        (1, "x", "The cats cat dog"),
        (2, "x", "cats was"),
        (3, "y", "was owl cats"),
        (4, "y", "the"),
    ]
    return create_small_table(spark, rows, "doc_id bigint, shelf string, text string")


@pytest.fixture(scope="module")
def index(corpus, tmp_path_factory):
    return build_index(
        corpus, Analyzer(["the", "was"]), tmp_path_factory.mktemp("index")
    )


def make_hits(spark, **rankings: list[list[int]]):
    hits = [
        (run_name, query_id, doc_id, -float(rank))
        for run_name, ranked_lists in rankings.items()
        for query_id, doc_ids in enumerate(ranked_lists)
        for rank, doc_id in enumerate(doc_ids)
    ]
    return create_small_table(
        spark, hits, "run_name string, query_id bigint, doc_id bigint, score double"
    )


def test_index_statistics(corpus, index):
    expected = [("x", 2, 0, 5, 4, 3, 2, 3), ("y", 2, 1, 3, 3, 3, 3, 3)]
    assert_rows_equal(
        profiles.index_statistics(corpus, index.analyzer, "text", "shelf"), expected
    )


def test_stop_word_candidates(corpus, index):
    expected = [("cat", 3, 4, "cats", False), ("wa", 2, 2, "was", True)]
    assert_rows_equal(
        profiles.stop_word_candidates(index, corpus, "text", one_in=2), expected
    )


def test_document_keywords(index):
    expected = [
        (1, 1, "dog", log(4)),
        (1, 2, "cat", 2 * log(4 / 3)),
        (2, 1, "wa", log(2)),
        (2, 2, "cat", log(4 / 3)),
    ]
    assert_rows_equal(
        profiles.document_keywords(index, top=2),
        [*expected, (3, 1, "owl", log(4)), (3, 2, "wa", log(2))],
    )


def test_judgment_audit(spark, index):
    judgments = create_small_table(
        spark, [(0, 1), (0, 1), (0, 4), (0, 9), (7, 2)], JUDGMENTS_SCHEMA
    )
    expected = [
        (0, True, True, 3, 1, 1, 1),
        (1, True, False, 0, 0, 0, 0),
        (7, False, False, 1, 0, 0, 0),
    ]
    assert_rows_equal(
        profiles.audit_judgments(
            index, make_queries(spark, "owls", "the zebra"), judgments
        ),
        expected,
    )


def test_judgment_pool(spark, corpus):
    hits = make_hits(spark, a=[[1, 9, 2, 4], [1]], b=[[3, 2]])
    judgments = create_small_table(spark, [(0, 1)], JUDGMENTS_SCHEMA)
    pool = runs.build_judgment_pool(
        hits, make_queries(spark, "cat"), judgments, corpus.drop("text"), depth=3
    )
    assert_rows_equal(pool, [(0, 2, "x", 2, 2), (0, 3, "y", 1, 1)])


def test_precision_recall_curve(spark):
    # Each query has two relevant documents. Query 0 retrieves them at ranks 1 and 3; query 1 retrieves one at rank 2.
    truth = GroundTruth(
        make_queries(spark, "", ""),
        create_small_table(spark, [(0, 1), (0, 2), (1, 1), (1, 2)], JUDGMENTS_SCHEMA),
    )
    hits = make_hits(spark, a=[[1, 3, 2], [3, 1]])
    expected = [
        ("a", percent, (1 + 1 / 2) / 2 if percent <= 50 else (2 / 3) / 2)
        for percent in range(0, 101, 10)
    ]
    assert_rows_equal(
        precision_recall_curve(
            truth.mark(runs.rank_runs(hits)), truth, runs.run_names(hits)
        ),
        expected,
    )


def test_paired_t_statistic(spark):
    # The per-query differences are 1, 1, -1 and 0 (no hits in either run): mean 1/4 and variance 11/12.
    truth = GroundTruth(
        make_queries(spark, *"wxyz"),
        create_small_table(
            spark, [(query_id, 1) for query_id in range(4)], JUDGMENTS_SCHEMA
        ),
    )
    comparison = runs.compare_runs(
        make_hits(spark, a=[[1], [1], [2]], b=[[2], [], [1]]), truth
    )
    assert_rows_equal(
        comparison, [("a", "b", 2, 1, 1, 0.25, 0.25 / (11 / 12 / 4) ** 0.5)]
    )
