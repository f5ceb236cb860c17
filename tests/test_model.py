import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from tests.brute_force import DenseModel, assert_exact_hits
from tests.helpers import assert_rows_equal, collect_by_key, collect_sorted_rows
from tests.memos import MEMOS, make_corpus, make_queries, words
from undertone import (
    Analyzer,
    IncompleteError,
    build_index,
    fit_model,
    load_model,
    search,
    search_text,
)
from undertone.operators.model import load_or_fit_model
from undertone.sources.store import Store

EXPECTED_SINGULAR_VALUES = {
    "tf": [
        3.340884,
        2.541701,
        2.353944,
        1.644532,
        1.504832,
        1.306382,
        0.845903,
        0.560134,
        0.363677,
    ],
    "tfidf": [
        4.328503,
        3.387834,
        3.070249,
        2.359430,
        1.948046,
        1.755907,
        1.209114,
        0.706626,
        0.504133,
    ],
}

# Memo scores for the query "human computer" at rank 2, in descending order.
EXPECTED_SCORES = {
    "tf": {
        2: 0.997434,
        0: 0.996858,
        3: 0.978600,
        1: 0.894501,
        4: 0.846361,
        8: -0.043281,
        7: -0.156864,
    },
    "tfidf": {
        0: 0.986017,
        2: 0.976135,
        3: 0.927947,
        1: 0.437726,
        4: 0.205019,
        8: -0.154791,
        7: -0.359388,
    },
}


@pytest.mark.parametrize("weighting", ["tf", "tfidf"])
def test_model_truncated_to_rank_two_matches_reference_scores(
    spark, memo_index, tmp_path, weighting
):
    model = fit_model(memo_index, 50, tmp_path, weighting)
    assert model.rank == 9
    np.testing.assert_allclose(
        model.sigma, EXPECTED_SINGULAR_VALUES[weighting], atol=1e-6
    )
    expected = [
        (0, 2, rank, *hit)
        for rank, hit in enumerate(EXPECTED_SCORES[weighting].items(), 1)
    ]
    assert_rows_equal(
        search(model, make_queries(spark, "human computer"), top=7, ranks=[2]),
        expected,
        1e-6,
    )


def test_model_fitted_at_rank_two_matches_reference_scores(memo_model):
    expected = [
        (rank, *hit) for rank, hit in enumerate(EXPECTED_SCORES["tfidf"].items(), 1)
    ]
    assert_rows_equal(
        search_text(memo_model, "Computer, HUMAN! unheard", top=7), expected, 1e-6
    )


def test_search_handles_edge_case_documents_and_queries(spark, tmp_path):
    texts = {
        10**12 + 7 * i: text
        for i, text in enumerate([*MEMOS, MEMOS[2], "", None, "aloof"])
    }
    queries = ["human system", "system system graph", "zzz", "", None, "aloof"]
    index = build_index(
        make_corpus(spark, texts),
        Analyzer(stop_words=(), stemming=False),
        tmp_path / "index",
    )
    hits = collect_by_key(
        search(
            fit_model(index, 2, tmp_path / "model"),
            make_queries(spark, *queries),
            top=20,
        ),
        "query_id",
    )

    reference_model = DenseModel(
        {doc_id: words(text) for doc_id, text in texts.items()}, 2
    )
    assert {query_id: len(query_hits) for query_id, query_hits in hits.items()} == {
        0: 10,
        1: 10,
    }
    for query_id, query in enumerate(queries):
        assert_exact_hits(hits[query_id], reference_model.scores(words(query)), 20)


def test_term_in_every_document_does_not_affect_model(memos, tmp_path):
    corpus = memos.withColumn("text", concat("text", lit(" everywhere")))
    model = fit_model(
        build_index(corpus, Analyzer((), stemming=False), tmp_path / "index"),
        9,
        tmp_path / "model",
    )
    np.testing.assert_allclose(
        model.sigma, EXPECTED_SINGULAR_VALUES["tfidf"], atol=1e-6
    )
    assert collect_sorted_rows(search_text(model, "everywhere")) == []


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "?"}, {1: "alone"}, {1: "same", 2: "same"}]
)
def test_zero_weight_corpus_produces_empty_model(spark, tmp_path, texts):
    model = fit_model(
        build_index(make_corpus(spark, texts), Analyzer(()), tmp_path / "index"),
        5,
        tmp_path / "model",
    )
    assert model.rank == model.spectrum.count() == 0
    assert collect_sorted_rows(model.document_vectors) == [
        (doc_id, []) for doc_id in texts
    ]
    assert collect_sorted_rows(search_text(model, "same alone")) == []


def test_fit_model_rejects_rank_below_one(memo_index, tmp_path):
    with pytest.raises(ValueError, match="at least 1"):
        fit_model(memo_index, 0, tmp_path)


def test_save_overwrites_model_atomically(spark, memo_index, tmp_path, monkeypatch):
    with pytest.raises(IncompleteError):
        load_model(spark, tmp_path)
    original_hits = collect_sorted_rows(
        search_text(fit_model(memo_index, 2, tmp_path), "human")
    )
    with monkeypatch.context() as patcher, pytest.raises(AttributeError):
        patcher.delattr(Store, "publish")
        fit_model(memo_index, 3, tmp_path, "tf")
    assert (
        collect_sorted_rows(search_text(load_model(spark, tmp_path), "human"))
        == original_hits
    )
    assert load_or_fit_model(memo_index, 2, tmp_path).saved.number == 1

    load_or_fit_model(memo_index, 3, tmp_path, "tf")
    loaded = load_model(spark, tmp_path)
    assert (loaded.weighting, loaded.rank, loaded.corpus_size, loaded.analyzer) == (
        "tf",
        3,
        9,
        memo_index.analyzer,
    )
    assert [
        len(vector)
        for _, vector in collect_sorted_rows(loaded.term_vectors)
        + collect_sorted_rows(loaded.document_vectors)
    ] == [3] * 21
