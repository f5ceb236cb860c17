"""Batch search for free-text queries in a model's latent space.

A query table has a key column and ``query_text``. A query's vector is ``Sigma^-1 U^T q``, where q holds its raw term
counts regardless of the model's weighting. Documents are ranked by the cosine similarity between that vector and
their unscaled row of V.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, rint, struct

from undertone.functions import vectors
from undertone.linalg.cosines import SCORE_DECIMALS
from undertone.linalg.products import mean_vector
from undertone.operators.index import Index
from undertone.operators.joins import skew_join
from undertone.operators.model import Model
from undertone.operators.scoring import cosine_scores, find_nearest_neighbors
from undertone.sources.scratch import materialize
from undertone.sources.tables import create_small_table

DEFAULT_HITS = 5


def build_query_vectors(
    model: Model, queries: DataFrame, key: str = "query_id"
) -> DataFrame:
    """Return ``(key, vector, known_terms)`` for queries with at least one term in the model's vocabulary."""
    term_counts = model.analyzer.term_counts(
        queries, "query_text", [key]
    ).withColumnRenamed("tf", "weight")
    return model.project(term_counts, key).select(
        key, "vector", col("matched").cast("bigint").alias("known_terms")
    )


def search(
    model: Model,
    queries: DataFrame,
    top: int | Column = DEFAULT_HITS,
    key: str = "query_id",
    ranks: Sequence[int] | None = None,
) -> DataFrame:
    """Return ``(key, rank, doc_id, score)`` for each query's ``top`` documents; ``top`` may vary by query.

    Queries without in-vocabulary terms return no rows, and documents without terms never appear. If ``ranks``
    is set, a single scan runs the search with the model truncated to each rank ``k``. A truncated model is
    identical to a model fitted at that rank.
    """
    query_vectors = build_query_vectors(model, queries, key).drop("known_terms")
    if isinstance(top, Column):
        query_vectors = query_vectors.join(queries.select(key, top.alias("depth")), key)
    else:
        query_vectors = query_vectors.withColumn("depth", lit(top))
    return find_nearest_neighbors(
        (
            query_vectors
            if ranks is None
            else _truncate_to_ranks(model, query_vectors, ranks)
        ),
        model.document_vectors,
    )


def search_text(model: Model, text: str, top: int = DEFAULT_HITS) -> DataFrame:
    """Return ``(rank, doc_id, score)`` for a single query."""
    query = create_small_table(
        model.saved.spark, [(0, text)], "query_id bigint, query_text string"
    )
    return search(model, query, top).drop("query_id")


def score_all(model: Model, queries: DataFrame) -> DataFrame:
    """Return ``(query_id, doc_id, score)`` for all pairs; the score is null if either vector is near zero."""
    projected = build_query_vectors(model, queries)
    vector = coalesce("vector", vectors.zeros(model.rank)).alias("vector")
    query_vectors = (
        queries.select("query_id")
        .join(projected, "query_id", "left")
        .select("query_id", vector)
    )
    return cosine_scores(query_vectors, model.document_vectors)


def attach(hits: DataFrame, lookup: DataFrame, key: str = "doc_id") -> DataFrame:
    """Left join ``hits`` to a large lookup table that is unique on ``key``.

    The lookup table is first filtered with a semi join, so it is not shuffled when there are few hits.
    """
    hits = materialize(hits)
    matched_rows = lookup.join(hits.select(key).distinct(), key, "left_semi")
    return skew_join(hits, matched_rows, key, "left").select(
        *hits.columns, *lookup.drop(key).columns
    )


def facet_counts(
    model: Model, queries: DataFrame, facets: DataFrame, min_score: float
) -> DataFrame:
    """Count the ``matches`` scoring at least ``min_score`` and return the best match, per query and facet.

    ``facets`` has ``doc_id`` and the columns to group by.
    """
    matches = cosine_scores(
        build_query_vectors(model, queries).drop("known_terms"),
        model.document_vectors,
        min_score,
    )
    sort_key = struct(-rint(col("score") * 10.0**SCORE_DECIMALS), "doc_id", "score")
    groups = matches.join(facets, "doc_id").groupBy(
        "query_id", *facets.drop("doc_id").columns
    )
    facet_stats = groups.agg(count("*").alias("matches"), F.min(sort_key).alias("best"))
    return facet_stats.withColumns(
        {"best_doc_id": col("best.doc_id"), "best_score": col("best.score")}
    ).drop("best")


def feedback_search(
    model: Model,
    queries: DataFrame,
    top: int = DEFAULT_HITS,
    feedback_weight: float = 0.75,
) -> DataFrame:
    """Search with Rocchio-style pseudo-relevance feedback.

    The centroid of the initial hits' unit vectors, scaled by ``feedback_weight`` times the query's norm, is added
    to the query for a second search. ``first_rank`` is a hit's rank in the initial search, or null if it is new.
    """
    query_vectors = materialize(
        build_query_vectors(model, queries).select(
            "query_id", "vector", lit(top).alias("depth")
        )
    )
    initial_hits = materialize(
        find_nearest_neighbors(query_vectors, model.document_vectors)
    )
    hit_vectors = attach(initial_hits, model.document_vectors)
    centroids = hit_vectors.groupBy("query_id").agg(
        mean_vector(vectors.l2_normalize(col("vector"))).alias("centre")
    )
    query_norm = vectors.length(col("vector"))
    updated_vector = vectors.add(
        col("vector"), vectors.scale(col("centre"), feedback_weight * query_norm)
    )
    final_hits = find_nearest_neighbors(
        query_vectors.join(centroids, "query_id")
        .withColumn("vector", updated_vector)
        .drop("centre"),
        model.document_vectors,
    )
    initial_ranks = initial_hits.select(
        "query_id", "doc_id", col("rank").alias("first_rank")
    )
    return final_hits.join(initial_ranks, ["query_id", "doc_id"], "left").select(
        *final_hits.columns, "first_rank"
    )


def explain_hits(
    model: Model, index: Index, queries: DataFrame, top: int = DEFAULT_HITS
) -> DataFrame:
    """Decompose each hit's score into one ``contribution`` per in-vocabulary query term.

    ``in_document`` distinguishes a lexical match from a term that contributes only through the latent space.
    """
    query_vectors = materialize(
        build_query_vectors(model, queries).select(
            "query_id", "vector", lit(top).alias("depth")
        )
    )
    hits = attach(
        find_nearest_neighbors(query_vectors, model.document_vectors),
        model.document_vectors.toDF("doc_id", "document"),
    )
    query_norms = query_vectors.select(
        "query_id", vectors.length(col("vector")).alias("length")
    )
    term_counts = model.analyzer.term_counts(queries, "query_text", ["query_id"])
    terms = attach(term_counts, model.term_vectors, "term").filter(
        col("vector").isNotNull()
    )

    term_projection = vectors.multiply(
        col("vector"), vectors.vector_literal(1 / model.sigma)
    )
    contribution = (
        col("tf")
        * vectors.dot(term_projection, vectors.l2_normalize(col("document")))
        / col("length")
    )
    hit_terms = hits.join(query_norms, "query_id").join(terms, "query_id")
    hit_terms = materialize(
        hit_terms.select(
            "query_id", "rank", "term", "doc_id", contribution.alias("contribution")
        )
    )

    join_keys = ["term", "doc_id"]
    matched_postings = index.postings.join(
        hit_terms.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    return hit_terms.join(matched_postings, join_keys, "left").select(
        *hit_terms.columns, col("tf").isNotNull().alias("in_document")
    )


def _truncate_to_ranks(
    model: Model, query_vectors: DataFrame, ranks: Sequence[int]
) -> DataFrame:
    truncated = query_vectors.withColumn("k", explode(lit(list(ranks)))).withColumn(
        "vector", F.slice("vector", 1, "k")
    )
    sigma = F.slice(vectors.vector_literal(model.sigma), 1, "k")
    return truncated.filter(vectors.norm(vectors.multiply(col("vector"), sigma)) > 0)
