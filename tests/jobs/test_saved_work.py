"""Jobs that load a saved index or model must not read the source texts it was built from."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, collect_sorted_rows
from undertone import IncompleteError
from undertone.plans import indexing, maintenance, modelling, retrieval
from undertone.plans.dataset import Dataset


def test_saved_artifacts_are_reused_without_source_texts_and_rejected_when_corrupted(
    spark, folder, tmp_path
):
    for name in ("articles", "article_changes", "search_requests", "stop_words"):
        pq.write_table(
            pq.read_table(f"{folder}/{name}.parquet")[:30], tmp_path / f"{name}.parquet"
        )
    model = Dataset(spark, tmp_path).model
    totals = collect_sorted_rows(indexing.load_index(spark, tmp_path))

    articles = pq.read_table(tmp_path / "articles.parquet").drop_columns("description")
    pq.write_table(
        articles.append_column("description", pa.nulls(30, pa.string())),
        tmp_path / "articles.parquet",
    )
    assert collect_sorted_rows(indexing.load_index(spark, tmp_path)) == totals
    assert collect_sorted_rows(indexing.import_index(spark, tmp_path)) == [
        (totals[0][1], *totals[0][1:])
    ]
    refitted_df = modelling.fit_from_index(spark, tmp_path).filter(
        "weighting = 'tfidf'"
    )
    assert_rows_equal(refitted_df.select("sigma"), zip(model.sigma))
    for job in (modelling.load_model, modelling.save_model):
        assert_rows_equal(
            job(spark, tmp_path).select("squares"), [(float(model.rank),)] * 2
        )
    assert (
        maintenance.update_index(spark, tmp_path)
        .join(model.document_vectors, "doc_id")
        .count()
        > totals[0][3] / 2
    )
    assert not retrieval.search_saved_model(spark, tmp_path).isEmpty()
    dataset = Dataset(spark, tmp_path)
    assert (dataset.saved_index.saved.number, dataset.saved_model.saved.number) == (
        1,
        1,
    )

    Path(model.term_vectors.inputFiles()[0].removeprefix("file://")).write_bytes(b"")
    with pytest.raises(IncompleteError):
        retrieval.search_saved_model(spark, tmp_path)
