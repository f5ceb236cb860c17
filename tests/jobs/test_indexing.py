from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import rows, collect_sorted_rows
from undertone.plans import indexing


def test_size_estimates_are_close_to_exact_counts(spark, folder, database, articles):
    groups = defaultdict(list)
    for doc_id, journal_id in database.sql(
        "SELECT doc_id, journal_id FROM articles"
    ).fetchall():
        groups[False, journal_id].append(articles[doc_id])
        groups[True, None].append(articles[doc_id])
    estimates = rows(indexing.estimate_index_size(spark, folder))
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row["overall"], row["journal_id"]]
        lengths = np.array([counts.total() for counts in group])
        assert row["documents"] == len(group)
        assert row["terms"] == pytest.approx(len(set().union(*group)), rel=0.05, abs=2)
        for quantile, length in (
            (0.5, row["median_length"]),
            (0.95, row["p95_length"]),
        ):
            assert length in lengths
            assert (
                (lengths < length).mean() - 0.01
                <= quantile
                <= (lengths <= length).mean() + 0.01
            )


def test_similar_term_pairs_have_exact_scores_and_high_recall(spark, folder, dense):
    terms = [term for term in dense.terms if 5 <= dense.df[term] < len(dense.ids)]
    unit_vectors = dense.matrix[[dense.row[term] for term in terms]]
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    expected = {
        (terms[a], terms[b]): cosines[a, b]
        for a, b in zip(*np.nonzero(cosines >= 0.5 - 1e-9))
    }

    actual = {
        (a, b): similarity
        for a, b, similarity in collect_sorted_rows(
            indexing.similar_term_pairs(spark, folder)
        )
    }
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= 0.99 * len(expected) > 0
