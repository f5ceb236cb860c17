"""Operations on a saved model must not leave extra copies of its vectors or query matches on disk."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tests.helpers import (
    assert_rows_equal,
    collect_by_key,
    assert_no_large_shuffle_files_left,
    rows,
)
from tests.memos import make_queries
from undertone import Analyzer, build_index, fit_model
from undertone.operators import diagnostics
from undertone.operators.themes import cluster_documents


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    text_expr = "array_join(transform(sequence(1, 12), place -> concat('w', pmod(xxhash64(id, place), 30 * place))), ' ')"
    corpus = spark.range(3000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    return build_index(
        corpus,
        Analyzer(stop_words=(), stemming=False),
        tmp_path_factory.mktemp("index"),
    )


@pytest.fixture(scope="module")
def model(index, tmp_path_factory):
    return fit_model(index, 40, tmp_path_factory.mktemp("model"), tolerance=0.5)


@pytest.fixture(scope="module")
def searches(spark):
    return make_queries(
        spark, *(f"w{i % 30} w{i}" for i in range(30, 130)), "unknown", None
    )


@pytest.fixture(autouse=True)
def shuffled_joins(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def test_drift_is_aggregated_over_term_batches(spark, model, monkeypatch):
    monkeypatch.setattr(diagnostics, "JOINED_BYTES", 100_000)
    with assert_no_large_shuffle_files_left(spark, 10_000):
        assert_rows_equal(
            diagnostics.model_drift(model, model),
            [(angle, 1.0) for angle in range(1, 41)],
        )


def test_clustering_does_not_persist_copy_of_document_vectors(model, scratch_bytes):
    clusters = collect_by_key(cluster_documents(model, 3), "cluster_id")
    assert sorted(clusters) == [0, 1, 2] and sum(map(len, clusters.values())) == 3000
    assert scratch_bytes() == 0


def test_projection_shuffles_only_required_term_vectors(spark, index, model):
    is_first_doc = col("doc_id") == 0
    with assert_no_large_shuffle_files_left(spark, 20_000):
        projected = model.project(index.weights().filter(is_first_doc), "doc_id")
        (projected_row,) = rows(projected)
    assert projected_row["vector"] == pytest.approx(
        model.document_vectors.filter(is_first_doc).first().vector, abs=1e-9
    )


def test_scratch_usage_shrinks_as_term_vectors_are_saved(
    index, scratch_bytes, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    scratch_sizes = []

    def record_size_and_write(writer: DataFrameWriter, path: str, *args) -> None:
        if "/term_vectors-" in path:
            scratch_sizes.append(scratch_bytes())
        original_write(writer, path, *args)

    baseline_model = fit_model(index, 40, tmp_path / "whole", tolerance=0.5)
    monkeypatch.setattr("undertone.linalg.panels.SHARD_BYTES", 140_000)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_size_and_write)
    sharded_model = fit_model(index, 40, tmp_path / "portions", tolerance=0.5)
    assert scratch_sizes[-1] < 0.7 * scratch_sizes[0]
    for actual, expected in zip(
        *(
            rows(fitted_model.term_vectors.orderBy("term"))
            for fitted_model in (sharded_model, baseline_model)
        ),
        strict=True,
    ):
        assert actual == {
            "term": expected["term"],
            "vector": pytest.approx(expected["vector"], abs=1e-9),
        }
