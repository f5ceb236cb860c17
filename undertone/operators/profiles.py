"""Profile a corpus, its index and its relevance judgments to plan model fitting and check data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    posexplode_outer,
    struct,
    when,
)

from undertone.functions.text import stem_all
from undertone.linalg.products import get_column_type
from undertone.operators.analysis import Analyzer, total_count
from undertone.operators.index import Index
from undertone.operators.lexical import SCORE_DECIMALS, query_term_counts
from undertone.operators.ranking import score_desc, top_n_per_group
from undertone.sources.tables import create_small_table

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def index_statistics(
    corpus: DataFrame, analyzer: Analyzer, text_col: str, by: str
) -> DataFrame:
    """Compute exact index statistics per group in a single pass, pre-aggregating by group and term."""
    entries = _build_group_entries(corpus, analyzer, text_col, by)
    term_stats = entries.groupBy(by, "term").agg(
        count("length").alias("documents"),
        count_if(col("length") == 0).alias("termless"),
        F.sum("tf").alias("occurrences"),
        count("term").alias("df"),
        F.max("length").alias("longest"),
    )
    return term_stats.groupBy(by).agg(
        F.sum("documents").alias("documents"),
        F.sum("termless").alias("termless"),
        coalesce(F.sum("occurrences"), lit(0)).alias("occurrences"),
        F.sum("df").alias("postings"),
        count("term").alias("terms"),
        count_if(col("df") == 1).alias("single_terms"),
        F.max("longest").alias("longest"),
    )


def estimate_index_size(
    corpus: DataFrame, analyzer: Analyzer, text_col: str, by: str
) -> DataFrame:
    """Estimate vocabulary size and document lengths per group and ``overall``. Only small sketches are shuffled."""
    length_percentiles = percentile_approx("length", [0.5, 0.95])
    estimates = (
        _build_group_entries(corpus, analyzer, text_col, by)
        .rollup(by)
        .agg(
            (grouping(by) == 1).alias("overall"),
            count("length").alias("documents"),
            hll_sketch_estimate(hll_sketch_agg("term", SKETCH_BITS)).alias("terms"),
            length_percentiles[0].alias("median_length"),
            length_percentiles[1].alias("p95_length"),
        )
    )
    if corpus.select().isEmpty():
        schema = f"overall boolean, `{by}` {get_column_type(corpus, by)}, documents bigint, terms bigint"
        zero_totals = create_small_table(
            corpus.sparkSession, [(True, None, 0, 0)], schema
        )
        estimates = estimates.unionByName(zero_totals, allowMissingColumns=True)
    return estimates.select(
        "overall", by, "documents", "terms", "median_length", "p95_length"
    )


def stop_word_candidates(
    index: Index, corpus: DataFrame, text_col: str, one_in: int = 10
) -> DataFrame:
    """Return terms that occur in at least ``1 / one_in`` of the documents, with their most frequent source token.

    ``escaped`` flags a term derived from a stop word whose stem is not in the stop word list.
    """
    analyzer = index.analyzer
    token_counts = (
        corpus.select(explode(analyzer.tokens(text_col)).alias("token"))
        .groupBy("token")
        .count()
    )
    term = explode(stem_all(array("token"))) if analyzer.stemming else col("token")
    common_terms = index.terms.filter(col("df") * one_in >= index.corpus_size)
    return (
        token_counts.withColumn("term", term)
        .join(common_terms, "term")
        .groupBy("term", "df", "occurrences")
        .agg(
            F.min(struct(-col("count"), "token"))["token"].alias("top_token"),
            bool_or(col("token").isin(*analyzer.stop_words)).alias("escaped"),
        )
    )


def document_keywords(index: Index, top: int = 5) -> DataFrame:
    """Return each document's top terms by TF-IDF weight as ``(doc_id, rank, term, weight)``."""
    weights = index.weights().filter("weight > 0")
    ranked = top_n_per_group(
        weights, ["doc_id"], [score_desc("weight", SCORE_DECIMALS), "term"], top
    )
    return ranked.select("doc_id", "rank", "term", "weight")


def audit_judgments(
    index: Index, queries: DataFrame, judgments: DataFrame
) -> DataFrame:
    """Report, per query id, whether the query exists and is answerable, and how many judgments are unusable.

    ``repeats`` counts duplicate rows. ``missing`` and ``termless`` count documents that can never be retrieved.
    """
    pairs = (
        judgments.groupBy("query_id", "doc_id")
        .count()
        .join(index.documents, "doc_id", "left")
    )
    counts = pairs.groupBy("query_id").agg(
        count("*").alias("relevant_count"),
        F.sum(col("count") - 1).alias("repeats"),
        count_if(col("length").isNull()).alias("missing"),
        count_if(col("length") == 0).alias("termless"),
    )
    answerable = (
        query_term_counts(index, queries)
        .select("query_id", lit(True).alias("answerable"))
        .distinct()
    )
    query_flags = queries.select("query_id", lit(True).alias("has_query")).join(
        answerable, "query_id", "left"
    )
    return query_flags.join(counts, "query_id", "full").fillna(False).fillna(0)


def _build_group_entries(
    corpus: DataFrame, analyzer: Analyzer, text_col: str, by: str
) -> DataFrame:
    """Return at least one ``(by, term, tf, length)`` row per document, with ``length`` set only on the first."""
    term_counts = corpus.select(by, analyzer.counts(text_col).alias("counts"))
    with_length = term_counts.withColumn("length", total_count(col("counts")))
    exploded = with_length.select(
        by, "length", posexplode_outer("counts").alias("place", "entry")
    )
    length = when(coalesce("place", lit(0)) == 0, col("length"))
    return exploded.select(by, "entry.term", "entry.tf", length.alias("length"))
