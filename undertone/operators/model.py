"""Latent semantic model: a truncated SVD of the weighted term-document matrix, persisted for search."""

from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from undertone.functions import vectors
from undertone.functions.weights import Weighting, weighting_name
from undertone.linalg.products import weighted_sums
from undertone.linalg.svd import (
    CONVERGED_TOLERANCE,
    Factors,
    validate_rank,
    truncated_svd,
)
from undertone.operators.analysis import Analyzer
from undertone.operators.index import Index, build_index
from undertone.sources.scratch import scratch_scope
from undertone.sources.store import Store, Version
from undertone.sources.tables import create_small_table


@dataclass(frozen=True)
class Model:
    """One saved version of a model ``A ~= U Sigma V^T``. It can be used without its index or corpus."""

    saved: Version

    @cached_property
    def analyzer(self) -> Analyzer:
        return Analyzer(**self.saved.properties["analyzer"])

    @property
    def weighting(self) -> str:
        return self.saved.properties["weighting"]

    @property
    def corpus_size(self) -> int:
        """The number of documents that the model was fitted on."""
        return self.saved.properties["corpus_size"]

    @property
    def folded_changes(self) -> int:
        """The number of upserts and deletes folded in since the model was fitted."""
        return self.saved.properties.get("folded_changes", 0)

    @property
    def sigma(self) -> np.ndarray:
        return np.array(self.saved.properties["sigma"])

    @property
    def rank(self) -> int:
        """The effective number of components: the requested rank, capped at the rank of the matrix."""
        return self.saved.properties["effective_rank"]

    @cached_property
    def spectrum(self) -> DataFrame:
        """``(component, sigma, inv_sigma)``, with components numbered from 1 by descending singular value."""
        return self.saved.read("spectrum")

    @cached_property
    def terms(self) -> DataFrame:
        """``(term, df)`` at fit time."""
        return self.saved.read("terms")

    @cached_property
    def term_vectors(self) -> DataFrame:
        """``(term, vector)``: the rows of U."""
        return self.saved.read("term_vectors")

    @cached_property
    def document_vectors(self) -> DataFrame:
        """``(doc_id, vector)``: the rows of V, not scaled by Sigma. Documents without terms have zero vectors."""
        return self.saved.read("document_vectors")

    def project(self, weights: DataFrame, key: str) -> DataFrame:
        """Compute ``Sigma^-1 U^T a`` per ``key`` of a ``(key, term, weight)`` table, as ``(key, vector, matched)``.

        ``matched`` is the total weight of in-vocabulary terms. Keys with no such terms are dropped, and a
        negligible ``U^T a`` produces an exact zero vector.
        """
        sums = weighted_sums(weights, self.term_vectors, key, "term", self.rank)
        scaled = vectors.multiply(col("vector"), vectors.vector_literal(1 / self.sigma))
        vector = when(vectors.norm(col("vector")) > 0, scaled).otherwise(
            vectors.zeros(self.rank)
        )
        return sums.withColumn("vector", vector)


def fit_model(
    index: Index,
    rank: int,
    path: str,
    weighting: Weighting = "tfidf",
    tolerance: float = CONVERGED_TOLERANCE,
    seed: int = 0,
    warm_start: Model | None = None,
) -> Model:
    """Fit a model from an index and save it at ``path``, fully replacing any existing model.

    A looser ``tolerance`` trades precision for fewer passes over the matrix. ``warm_start`` is a model of a
    similar corpus, used to initialize the SVD.
    """
    spark = index.saved.spark
    store = Store(spark, path)
    initial = warm_start and Factors(
        warm_start.sigma, warm_start.term_vectors, warm_start.document_vectors
    )
    with scratch_scope(), truncated_svd(
        index.weights(weighting), rank, index.shape, tolerance, seed, initial
    ) as svd:
        sigma = svd.sigma.tolist()
        empty_docs = index.documents.filter("length = 0").select(
            "doc_id", vectors.zeros(len(sigma))
        )
        spectrum = [
            (component, value, 1 / value) for component, value in enumerate(sigma, 1)
        ]
        first_batch, *other_batches = svd.document_portions
        # Write V first, so that its shuffle files and the matrix are released before U takes up space.
        draft = store.write(
            {
                "document_vectors": [
                    first_batch.union(empty_docs.hint("rebalance")),
                    *other_batches,
                ]
            }
        )
        svd.release_documents()
        tables = {
            "term_vectors": svd.drain_terms(),
            "terms": index.terms.select("term", "df"),
            "spectrum": create_small_table(
                spark, spectrum, "component int, sigma double, inv_sigma double"
            ).coalesce(1),
        }
        if (applied_changes := index.saved.read_if_saved("applied")) is not None:
            # Copy the index's log of applied changes, so that a stale, late-arriving change is not folded in.
            tables["applied"] = applied_changes
        draft = store.write(tables, draft)
    properties = _build_model_properties(index, rank, weighting, tolerance)
    return Model(
        store.publish(draft, **properties, effective_rank=len(sigma), sigma=sigma)
    )


def fit_corpus(
    corpus: DataFrame,
    analyzer: Analyzer,
    rank: int,
    index_path: str,
    model_path: str,
    weighting: Weighting = "tfidf",
    text_col: str = "text",
) -> Model:
    """Index a corpus, fit a model from the index, and save both."""
    validate_rank(rank)
    return fit_model(
        build_index(corpus, analyzer, index_path, text_col), rank, model_path, weighting
    )


def save_model(model: Model, path: str) -> Model:
    """Write a self-contained copy of a model that does not depend on its source store."""
    store = Store(model.saved.spark, path)
    version = model.saved
    return Model(
        store.publish(
            store.write({name: version.read(name) for name in version.tables}),
            **version.properties,
        )
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model. Raises ``IncompleteError`` if no complete model exists."""
    return Model(Store(spark, path).load("model"))


def load_or_fit_model(
    index: Index, rank: int, path: str, weighting: str = "tfidf"
) -> Model:
    """Load the model at ``path`` if it is a converged fit with the same corpus and settings, or fit a new one."""
    latest_version = Store(index.saved.spark, path).latest()
    properties = _build_model_properties(index, rank, weighting, CONVERGED_TOLERANCE)
    if (
        latest_version
        and isinstance(weighting, str)
        and properties.items() <= latest_version.properties.items()
    ):
        return Model(latest_version)
    return fit_model(index, rank, path, weighting)


def _build_model_properties(
    index: Index, rank: int, weighting: Weighting, tolerance: float
) -> dict[str, Any]:
    return {
        "kind": "model",
        "fingerprint": index.fingerprint,
        "corpus_size": index.corpus_size,
        "analyzer": index.analyzer.settings(),
        "weighting": weighting_name(weighting),
        "rank": rank,
        "tolerance": tolerance,
    }
