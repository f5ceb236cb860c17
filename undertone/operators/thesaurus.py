"""Term similarity based on latent vectors and on document co-occurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    log2,
    rint,
    sqrt,
    when,
    xxhash64,
)

from undertone.functions import vectors
from undertone.operators.index import Index
from undertone.operators.joins import lookup_join, skew_join
from undertone.operators.model import Model
from undertone.operators.neighbours import without_self
from undertone.operators.ranking import assign_dense_ids
from undertone.operators.scoring import find_nearest_neighbors
from undertone.sources.scratch import materialize

MIN_DOCUMENT_FREQUENCY = 5

# Upper bound on the expected number of postings sampled per term for candidate generation.
SAMPLE_SIZE = 48

# In documents with more sampled terms than this, a term is paired only if its posting cannot be safely pruned.
DENSE_DOCUMENT_THRESHOLD = 64


def related_terms(
    model: Model,
    queries: DataFrame,
    top: int = 10,
    min_doc_freq: int = MIN_DOCUMENT_FREQUENCY,
) -> DataFrame:
    """Return query expansions as ``(term, rank, related_term, score)``, by cosine similarity of rows of ``U Sigma``."""
    # Rescaling sigma to at least 1 preserves cosines and never shrinks a valid row of U to near zero.
    scale_factors = vectors.vector_literal(model.sigma / model.sigma.min(initial=1.0))
    vector = col("vector")
    scaled = when(
        vectors.norm(vector) > 0, vectors.multiply(vector, scale_factors)
    ).otherwise(vectors.zeros(model.rank))

    def get_scaled_vectors(terms: DataFrame) -> DataFrame:
        return model.term_vectors.join(terms, "term", "left_semi").withColumn(
            "vector", scaled
        )

    query_vectors = get_scaled_vectors(
        model.analyzer.term_counts(queries, "query_text", []).select("term").distinct()
    )
    candidates = get_scaled_vectors(model.terms.filter(col("df") >= min_doc_freq)).toDF(
        "related_term", "vector"
    )
    hits = find_nearest_neighbors(
        query_vectors.withColumn("depth", lit(top + 1)), candidates
    )
    return without_self(hits, "term", "related_term", top)


def similar_term_pairs(
    index: Index,
    min_similarity: float = 0.5,
    min_doc_freq: int = MIN_DOCUMENT_FREQUENCY,
    seed: int = 0,
) -> DataFrame:
    """Return ``(term_a, term_b, similarity)`` for nearly all term pairs that reach ``min_similarity``.

    Similarity is the cosine between rows of the term-document matrix. Pairing all terms in a document is
    quadratic in its length, so unbiased estimates are computed from a small coordinated sample of each term's
    postings (Daliri et al. 2024, "Sampling Methods for Inner Product Sketching"). Pairs that reach half the
    threshold are then verified against all postings of the rarer term, so every returned similarity is exact.
    """
    # IDF scales a term's whole row, so raw counts give the same cosine as TF-IDF weights.
    term_stats = index.postings.groupBy("term").agg(
        count("*").alias("df"), F.sum(expr("tf * tf")).alias("square")
    )
    eligible = materialize(
        term_stats.filter(col("df").between(min_doc_freq, index.corpus_size - 1))
    )
    terms = materialize(assign_dense_ids(eligible, ["df", "term"], "rarer"))
    normalized_tf = (col("tf") / sqrt("square")).alias("entry")
    entries = materialize(
        index.join_terms(terms).select("doc_id", "rarer", normalized_tf)
    )
    candidates = materialize(_find_candidate_pairs(entries, min_similarity, seed))

    rows_per_key = (
        candidates.join(terms, "rarer").groupBy("rarer").agg(F.sum("df").alias("count"))
    )
    candidate_entries = lookup_join(entries, candidates, "rarer", load=rows_per_key)
    cooccurrences = candidate_entries.join(
        _rename_for_self_join(entries).hint("shuffle_merge"), ["doc_id", "commoner"]
    )
    # Many pairs fall exactly on a threshold such as 0.5; round so that summation order cannot affect the result.
    similarity = least(
        rint(F.sum(col("entry") * col("partner_entry")) * 1e12) / 1e12, lit(1.0)
    )
    pairs = cooccurrences.groupBy("rarer", "commoner").agg(
        similarity.alias("similarity")
    )

    term_lookup = terms.select("rarer", "term")
    term_pairs = pairs.join(term_lookup, "rarer").join(
        term_lookup.toDF("commoner", "partner"), "commoner"
    )
    term_a = least("term", "partner").alias("term_a")
    term_b = greatest("term", "partner").alias("term_b")
    return term_pairs.select(term_a, term_b, "similarity").filter(
        col("similarity") >= min_similarity
    )


def _find_candidate_pairs(
    entries: DataFrame, min_similarity: float, seed: int
) -> DataFrame:
    """Return pairs of normalized rows whose cosine may reach ``min_similarity``.

    Larger entries have a higher sampling probability. Each row's ``tail`` is pruned: its entries in the densest
    documents, as long as their norm stays below the threshold. A pair that reaches the threshold must therefore
    also co-occur outside the tails, whose contribution to the cosine is bounded by the norms (Bayardo et al. 2007,
    "Scaling Up All Pairs Similarity Search").
    """

    def sampling_probability(entry: Column) -> Column:
        return least(lit(1.0), SAMPLE_SIZE * entry * entry)

    is_sampled = (
        xxhash64("doc_id", lit(seed)) / 2.0**63 + 1
    ) / 2 <= sampling_probability(col("entry"))
    dense_docs = (
        entries.filter(is_sampled)
        .groupBy("doc_id")
        .count()
        .filter(col("count") > DENSE_DOCUMENT_THRESHOLD)
    )
    dense_docs = materialize(
        dense_docs.select("doc_id", ceil(log2("count")).alias("crowding"))
    )
    tail_stats = _compute_tail_stats(entries, dense_docs, min_similarity)
    sampled_entries = (
        entries.filter(is_sampled)
        .join(dense_docs, "doc_id", "left")
        .join(tail_stats, "rarer", "left")
    )
    in_tail = coalesce(col("crowding") >= col("tail_from"), lit(False))
    pruned = materialize(
        sampled_entries.filter(~in_tail)
        .select("doc_id", "rarer", "entry", "tail", "crowded")
        .fillna(0.0)
    )

    rows_per_key = pruned.groupBy("doc_id").agg(
        (count("*") * count("*")).alias("count")
    )
    pruned_right = pruned.toDF(
        "doc_id", "commoner", "partner_entry", "partner_tail", "partner_crowded"
    )
    cooccurrences = skew_join(pruned, pruned_right, "doc_id", load=rows_per_key).filter(
        "rarer < commoner"
    )
    estimate = F.sum(
        col("entry")
        * col("partner_entry")
        / sampling_probability(least("entry", "partner_entry"))
    )
    tail_bound = F.max(expr("greatest(tail * partner_crowded, partner_tail * crowded)"))
    pairs = cooccurrences.groupBy("rarer", "commoner").agg(
        (2 * estimate + tail_bound).alias("hope")
    )
    return pairs.filter(col("hope") >= min_similarity).drop("hope")


def _compute_tail_stats(
    entries: DataFrame, dense_docs: DataFrame, min_similarity: float
) -> DataFrame:
    """Compute the pruning statistics for each matrix row.

    ``tail_from`` is the density level at which the tail starts, ``tail`` is the tail's norm, and ``crowded``
    is the row's norm over all dense documents.
    """
    density_levels = (
        entries.join(dense_docs, "doc_id")
        .groupBy("rarer", "crowding")
        .agg(F.sum(col("entry") ** 2).alias("square"))
    )
    cumulative_norm = sqrt(
        F.sum("square").over(Window.partitionBy("rarer").orderBy(desc("crowding")))
    )
    is_prunable = col("norm") < min_similarity - vectors.NORM_EPSILON
    return (
        density_levels.withColumn("norm", cumulative_norm)
        .groupBy("rarer")
        .agg(
            F.min(when(is_prunable, col("crowding"))).alias("tail_from"),
            F.max(when(is_prunable, col("norm"))).alias("tail"),
            F.max("norm").alias("crowded"),
        )
    )


def _rename_for_self_join(entries: DataFrame) -> DataFrame:
    return entries.toDF("doc_id", "commoner", "partner_entry")
