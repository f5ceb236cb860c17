"""Interpretable, non-negative topics using probabilistic latent semantic analysis (Hofmann 1999).

Each EM iteration is one pass over the blocks of the count matrix: each block infers its documents' topic
mixtures and returns the expected term-topic counts. Document mixtures stay local to their block, and
the term-topic table is sharded.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, lit, transform

from undertone.linalg.panels import MatrixSize, open_panels, random_vector
from undertone.linalg.sparse import Block
from undertone.operators.diagnostics import top_weighted_terms
from undertone.operators.index import Index
from undertone.sources.scratch import scratch_scope
from undertone.sources.store import Store, Version

# EM converges when an iteration reassigns less than this fraction of all term occurrences to another topic.
TOLERANCE = 0.01

# A mixture converges when no topic weight grows by more than this fraction, which bounds the log-likelihood
# loss per word.
MIXTURE_TOLERANCE = 0.02

# Additive smoothing for term-topic counts, so that no probability gets stuck at zero.
SMOOTHING = 1e-3


def fit_topics(
    index: Index,
    num_topics: int,
    path: str,
    tolerance: float = TOLERANCE,
    seed: int = 0,
) -> Version:
    """Fit a topic model to the term counts and save two tables of ``vector``s with one entry per topic.

    ``term_topics`` holds each term's probability under each topic. ``document_topics`` holds each document's
    topic mixture, which sums to 1 and is null for a document without terms.
    """
    store = Store(index.saved.spark, path)
    shape = index.shape
    counts = index.postings.select(lit(0), "doc_id", "term", col("tf").cast("double"))
    entries = counts.toDF("group", "row", "column", "weight")
    sizes = [MatrixSize(shape.entries, shape.terms)]

    def initialize_vectors(terms: DataFrame) -> DataFrame:
        return terms.withColumn(
            "vector",
            transform(random_vector(num_topics, seed), lambda noise: 1 + noise / 2),
        )

    with scratch_scope(), open_panels(
        entries, sizes, initialize_vectors, num_topics, 3 * num_topics
    ) as panels:
        m_step, should_continue = (
            partial(_with_probabilities, np.ones(num_topics)),
            shape.entries > 0,
        )
        while should_continue:
            totals, changes = panels.advance(
                m_step, _expected_counts, _totals_and_changes
            )[0]
            m_step, should_continue = (
                partial(_with_probabilities, totals),
                changes.sum() / 2 > tolerance * totals.sum(),
            )
        mixtures = (
            panels.row_vectors(m_step, _infer_topic_mixtures)
            .select("key", "vector")
            .toDF("doc_id", "vector")
        )
        tables = {
            "term_topics": panels.column_vectors(m_step)
            .select("key", "vector")
            .toDF("term", "vector"),
            "document_topics": mixtures.union(
                index.documents.filter("length = 0").select("doc_id", lit(None))
            ),
        }
        return store.publish(
            store.write(tables),
            kind="topics",
            topics=num_topics,
            analyzer=index.analyzer.settings(),
        )


def topic_terms(topic_model: Version, top: int = 10) -> DataFrame:
    """Return ``(topic, rank, term, weight)``, favoring terms that are likely in a topic and unlikely in the others.

    The weight is the term's probability in the topic times the topic's share of the term's total probability.
    """
    probabilities = col("vector")
    weights = aggregate(
        probabilities,
        lit(0.0),
        lambda acc, probability: acc + probability,
        lambda total: transform(
            probabilities, lambda probability: probability * probability / total
        ),
    )
    weighted = topic_model.read("term_topics").withColumn("vector", weights)
    return top_weighted_terms(weighted, top).withColumnRenamed("entry", "topic")


def _infer_topic_mixtures(block: Block, probabilities: np.ndarray) -> np.ndarray:
    """Infer topic mixtures. Convergence is checked per document, so a mixture is independent of the rest of its block."""
    documents = block.by_row
    num_topics = probabilities.shape[1]
    mixtures = np.full((len(documents.rows), num_topics), 1 / num_topics)
    unconverged = np.ones(len(documents.rows), bool)
    while (rows := documents.rows).size:
        update_factors = documents.ratio_product(mixtures, probabilities)[rows]
        update_factors /= (update_factors * mixtures[rows]).sum(axis=1, keepdims=True)
        mixtures[rows] *= update_factors
        unconverged[rows] = update_factors.max(axis=1) > 1 + MIXTURE_TOLERANCE
        documents = documents.only(unconverged)
    return mixtures


def _expected_counts(block: Block, probabilities: np.ndarray) -> np.ndarray:
    return probabilities * block.by_column.ratio_product(
        probabilities, _infer_topic_mixtures(block, probabilities)
    )


def _with_probabilities(
    totals: np.ndarray, group: int, panels: list[np.ndarray]
) -> list[np.ndarray]:
    """Return the latest counts, kept for the next convergence check, and their smoothed probabilities."""
    return [panels[-1], (panels[-1] + SMOOTHING) / totals]


def _totals_and_changes(panels: list[np.ndarray]) -> np.ndarray:
    previous_state, counts = panels
    previous_counts = previous_state[:, : counts.shape[1]]
    return np.vstack(
        [(counts + SMOOTHING).sum(axis=0), np.abs(counts - previous_counts).sum(axis=0)]
    )
