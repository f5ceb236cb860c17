import numpy as np
import pytest

from tests.brute_force import DenseModel, assert_exact_hits, cosine_scores, term_counts
from tests.helpers import assert_rows_equal, collect_by_key, rows
from undertone.plans import maintenance
from undertone.plans.maintenance_sql import MERGED_ARTICLES


@pytest.fixture(scope="module")
def refitted(database):
    return DenseModel(
        term_counts(database, f"SELECT doc_id, description FROM ({MERGED_ARTICLES})")
    )


def test_folded_in_documents_are_searched_with_frozen_model(
    spark, folder, database, dense, refitted, queries
):
    vectors = np.array(
        [
            dense.project(dense.weigh(refitted.documents[doc_id]))
            for doc_id in refitted.ids
        ]
    )
    upserted = dict(
        database.sql(
            f"SELECT doc_id, change_id IS NOT NULL FROM ({MERGED_ARTICLES})"
        ).fetchall()
    )
    hits = collect_by_key(maintenance.fold_in_documents(spark, folder), "query_id")
    for query_id, query in queries.items():
        assert_exact_hits(
            hits[query_id],
            cosine_scores(dense.project(dense.column(query)), refitted.ids, vectors),
            5,
        )
        assert all(hit["folded"] == upserted[hit["doc_id"]] for hit in hits[query_id])


def test_updated_model_approximates_full_refit(spark, folder, refitted):
    spectrum = rows(maintenance.update_model(spark, folder).orderBy("component"))
    np.testing.assert_allclose(
        [row["sigma"] for row in spectrum], refitted.sigma, rtol=0.02
    )
    assert {(row["documents"], row["terms"]) for row in spectrum} == {
        (len(refitted.ids), len(refitted.terms))
    }


def test_model_drift(spark, folder, dense, refitted):
    shared_terms = [term for term in dense.terms if term in refitted.row]
    u_before, u_after = (
        model.u[[model.row[term] for term in shared_terms]]
        for model in (dense, refitted)
    )
    expected = np.linalg.svd(u_before.T @ u_after, compute_uv=False)
    assert_rows_equal(
        maintenance.model_drift(spark, folder), enumerate(expected, 1), 1e-6
    )
