"""Diagnostics for fitted models: retained energy, reconstruction error, top terms per component and drift."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from undertone.functions import vectors
from undertone.functions.weights import Weighting
from undertone.linalg.arrays import to_matrix
from undertone.linalg.cosines import SCORE_DECIMALS, TIE_SLACK
from undertone.linalg.products import hash_to_block, sum_batch_matrices
from undertone.operators.index import Index
from undertone.operators.lexical import document_norms
from undertone.operators.model import Model
from undertone.operators.ranking import score_desc, top_n_per_group
from undertone.sources.tables import create_small_table

# Target chunk size and maximum number of chunks when joining two models' term vectors.
JOINED_BYTES = 512 << 20
MAX_CHUNKS = 8


def spectrum_energy(
    model: Model, index: Index, weighting: Weighting | None = None
) -> DataFrame:
    """Return ``(k, component_share, kept_share)``: the fraction of the squared Frobenius norm retained at each rank.

    ``weighting`` is only required if the model was fitted with a custom weighting formula.
    """
    weights = index.weights(weighting or model.weighting)
    energy = weights.agg(F.sum(col("weight") * col("weight")).alias("energy"))
    sigma_squared = model.sigma**2
    shares = arrays_zip(
        vectors.vector_literal(sigma_squared).alias("own"),
        vectors.vector_literal(sigma_squared.cumsum()).alias("kept"),
    )
    return energy.select("energy", posexplode(shares).alias("place", "share")).select(
        (col("place") + 1).alias("k"),
        (col("share.own") / col("energy")).alias("component_share"),
        least(col("share.kept") / col("energy"), lit(1.0)).alias("kept_share"),
    )


def reconstruction_error(
    model: Model, index: Index, weighting: Weighting | None = None
) -> DataFrame:
    """Return ``(doc_id, weight_norm, lost_share)``: the fraction of each document's energy outside the latent space.

    A document's projection ``U^T a`` equals ``Sigma`` times its stored vector, so U itself is not needed.
    """
    projection = vectors.multiply(col("vector"), vectors.vector_literal(model.sigma))
    projected_norms = model.document_vectors.select(
        "doc_id", vectors.length(projection).alias("kept")
    )
    joined = projected_norms.join(
        document_norms(index, weighting or model.weighting), "doc_id", "left"
    ).fillna(0.0)
    error = greatest(1 - (col("kept") / col("weight_norm")) ** 2, lit(0.0))
    return joined.select(
        "doc_id", "weight_norm", when(col("weight_norm") > 0, error).alias("lost_share")
    )


def concept_terms(model: Model, top: int = 10) -> DataFrame:
    """Return ``(component, rank, term, loading)`` for the top terms by absolute loading in each column of U."""
    return top_weighted_terms(model.term_vectors, top).toDF(
        "component", "rank", "term", "loading"
    )


def top_weighted_terms(term_vectors: DataFrame, top: int) -> DataFrame:
    """Return ``(entry, rank, term, weight)`` for the top terms by absolute weight in each dimension (one-based)."""

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.abs(to_matrix(batch["vector"]))
            k = min(top, len(batch))
            rows, cols = np.nonzero(
                weights >= np.partition(weights, -k, axis=0)[-k] - TIE_SLACK
            )
            dimensions = cols.astype(np.int32) + 1
            terms = batch["term"].take(rows)
            yield pa.record_batch(
                {"entry": dimensions, "term": terms, "weight": weights[rows, cols]}
            )

    candidates = term_vectors.mapInArrow(
        select_candidates, "entry int, term string, weight double"
    )
    ranked = top_n_per_group(
        candidates, ["entry"], [score_desc("weight", SCORE_DECIMALS), "term"], top
    )
    return ranked.select("entry", "rank", "term", "weight")


def model_drift(before: Model, after: Model) -> DataFrame:
    """Return ``(angle_no, cosine)`` for the principal angles between two models' term spaces; 1 means no drift."""
    spark = before.saved.spark
    joined = before.term_vectors.toDF("term", "before").join(
        after.term_vectors.toDF("term", "after"), "term"
    )
    total_bytes = sum(
        sum(model.saved.tables["term_vectors"].folder_bytes.values())
        for model in (before, after)
    )
    num_chunks = min(math.ceil(total_bytes / JOINED_BYTES), MAX_CHUNKS)
    overlap = sum(
        sum_batch_matrices(
            joined.filter(hash_to_block("term", num_chunks) == chunk_id).drop("term"),
            lambda batch: to_matrix(batch["before"]).T @ to_matrix(batch["after"]),
            (before.rank, after.rank),
        )
        for chunk_id in range(num_chunks)
    )
    cosines = np.linalg.svd(overlap, compute_uv=False).clip(0, 1).tolist()
    return create_small_table(
        spark, enumerate(cosines, 1), "angle_no int, cosine double"
    )
