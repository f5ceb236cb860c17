"""Single-machine, brute-force reference implementations using dense NumPy arrays and Python loops."""

import math
from collections import Counter

import numpy as np
import pytest

from undertone.plans.text_sql import build_analysis_ctes

SCORE_TOLERANCE = 1e-6

WEIGHTINGS = {
    "tf": lambda tf, df, n: tf,
    "tfidf": lambda tf, df, n: tf * math.log(n / df),
    "sublinear": lambda tf, df, n: (1 + math.log(tf)) * math.log(n / df),
    "idf": lambda tf, df, n: math.log(n / df),
}


def term_counts(
    database, texts_sql: str, stemming: bool = True, stop_list: bool = True
) -> dict[int, Counter]:
    """Count the terms in each ``(id, text)`` row of a query. Analysis runs in SQL instead of through the library."""
    term_column = "term" if stemming else "token"
    predicate = (
        f"{term_column} NOT IN (SELECT word FROM stop_words)" if stop_list else "true"
    )
    counts = {key: Counter() for key, _ in database.sql(texts_sql).fetchall()}
    sql = f"WITH {build_analysis_ctes('given', texts_sql)} SELECT id, {term_column}, count(*) FROM given_stems WHERE {predicate} GROUP BY ALL"
    for key, term, count in database.sql(sql).fetchall():
        counts[key][term] = count
    return counts


class DenseModel:
    """Reference model: a full SVD of the dense term-document matrix, truncated to the requested rank."""

    def __init__(
        self, documents: dict[int, Counter], rank: int = 100, weighting: str = "tfidf"
    ):
        self.documents = documents
        self.ids = sorted(documents)
        self.df = Counter(term for counts in documents.values() for term in counts)
        self.terms = sorted(self.df)
        self.row = {term: row for row, term in enumerate(self.terms)}
        self._formula = WEIGHTINGS[weighting]
        self.matrix = np.array([self.weigh(documents[doc_id]) for doc_id in self.ids]).T
        u, self.spectrum, vt = np.linalg.svd(self.matrix, full_matrices=False)
        effective_rank = min(
            rank, int((self.spectrum > 1e-6 * self.spectrum.max(initial=0)).sum())
        )
        self.u, self.sigma, self.v = (
            u[:, :effective_rank],
            self.spectrum[:effective_rank],
            vt[:effective_rank].T,
        )
        self.lengths = np.linalg.norm(self.matrix, axis=0)

    def column(self, values: dict[str, float]) -> np.ndarray:
        column = np.zeros(len(self.terms))
        for term in values.keys() & self.row.keys():
            column[self.row[term]] = values[term]
        return column

    def weigh(self, counts: Counter) -> np.ndarray:
        num_docs = len(self.ids)
        return self.column(
            {
                t: self._formula(tf, self.df[t], num_docs)
                for t, tf in counts.items()
                if t in self.df
            }
        )

    def project(self, column: np.ndarray, k: int | None = None) -> np.ndarray:
        nonzero = np.flatnonzero(column)
        projection = column[nonzero] @ self.u[nonzero, :k]
        return projection / self.sigma[:k] * (np.linalg.norm(projection) >= 1e-9)

    def scores(self, query: Counter, k: int | None = None) -> dict[int, float]:
        return cosine_scores(
            self.project(self.column(query), k), self.ids, self.v[:, :k]
        )

    def keyword_scores(self, query: Counter) -> dict[int, float]:
        column = self.column(query)
        nonzero = np.flatnonzero(column)
        dots = column[nonzero] @ self.matrix[nonzero]
        return {
            self.ids[i]: dots[i] / self.lengths[i] / np.linalg.norm(column[nonzero])
            for i in np.flatnonzero(dots)
        }


def cosine_scores(query: np.ndarray, keys: list, vectors: np.ndarray) -> dict:
    """Return cosine similarities to the query by key, skipping near-zero vectors. A zero query yields no scores."""
    if not query.any():
        return {}
    norms = np.linalg.norm(vectors, axis=1)
    dots = vectors @ query / np.linalg.norm(query)
    return {
        key: dot / norm
        for key, dot, norm in zip(keys, dots.tolist(), norms.tolist())
        if norm >= 1e-9
    }


def rank_by_score(scores: dict, depth: int | None = None, decimals: int = 6) -> list:
    return sorted(scores, key=lambda key: (-round(scores[key], decimals), key))[:depth]


def assert_hit_scores_match(
    hits: list[dict], scores: dict, depth: int, id_column: str = "doc_id"
) -> None:
    """Assert that there are as many distinct hits as expected, sorted by score and matching the reference scores."""
    actual_scores = {hit[id_column]: hit["score"] for hit in hits}
    assert [hit["rank"] for hit in hits] == list(
        range(1, min(max(depth, 0), len(scores)) + 1)
    )
    assert [hit[id_column] for hit in hits] == rank_by_score(actual_scores)
    assert actual_scores == pytest.approx(
        {key: scores[key] for key in actual_scores}, abs=SCORE_TOLERANCE
    )


def count_correct_hits(
    hits: list[dict], scores: dict, id_column: str = "doc_id"
) -> int:
    """Count the hits that score at least as high as the last exact top-k result, within tolerance."""
    sorted_scores = sorted(scores.values(), reverse=True)
    return sum(
        scores[hit[id_column]] >= sorted_scores[len(hits) - 1] - 2 * SCORE_TOLERANCE
        for hit in hits
    )


def assert_exact_hits(
    hits: list[dict], scores: dict, depth: int, id_column: str = "doc_id"
) -> None:
    """Assert that the hits are the exact top-k results, with exact ties broken by lowest key."""
    assert_hit_scores_match(hits, scores, depth, id_column)
    assert count_correct_hits(hits, scores, id_column) == len(hits)
    if hits:
        last_key = hits[-1][id_column]
        tied_keys = {
            key
            for key, score in scores.items()
            if abs(score - scores[last_key]) < 1e-12 and key < last_key
        }
        assert tied_keys <= {hit[id_column] for hit in hits}


def average_precision(ranked: list, relevant: set) -> float:
    ranks = [rank for rank, doc_id in enumerate(ranked, 1) if doc_id in relevant]
    return sum(num_found / rank for num_found, rank in enumerate(ranks, 1)) / len(
        relevant
    )


def ndcg(ranked: list, relevant: set, cutoff: int) -> float:
    dcg = sum(
        1 / math.log2(rank + 1)
        for rank, doc_id in enumerate(ranked[:cutoff], 1)
        if doc_id in relevant
    )
    return dcg / sum(
        1 / math.log2(rank + 1) for rank in range(1, min(cutoff, len(relevant)) + 1)
    )


def mean_metrics(
    model: DenseModel, queries: dict, relevant: dict[int, set], k: int | None = None
) -> list[float]:
    """Return MAP and mean NDCG at 5, 10, 20 and 40, truncating each ranking to the size of its relevant set."""
    metrics = []
    for query_id, relevant_ids in relevant.items():
        ranked = rank_by_score(model.scores(queries[query_id], k), len(relevant_ids))
        metrics.append(
            [
                average_precision(ranked, relevant_ids),
                *(ndcg(ranked, relevant_ids, c) for c in (5, 10, 20, 40)),
            ]
        )
    return np.mean(metrics, axis=0).tolist()
