"""Evaluate results from external search engines, given as ``(run_name, query_id, doc_id, score)``."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    inline,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from undertone.operators.evaluation import (
    CUTOFFS,
    GroundTruth,
    mean_metrics,
    query_metrics,
    truncate_at_r,
)
from undertone.operators.joins import lookup_join
from undertone.operators.ranking import assign_dense_ids, number_rows, top_n_per_group
from undertone.sources.scratch import materialize

# Differences in average precision within this tolerance count as ties.
TIE_TOLERANCE = 1e-9


def run_names(hits: DataFrame) -> DataFrame:
    return hits.select("run_name").distinct()


def rank_runs(hits: DataFrame, depth: int | None = None) -> DataFrame:
    """Deduplicate hits, keeping the highest finite score, and add ``rank`` by descending score, then ``doc_id``."""
    keys = ["run_name", "query_id"]
    order = [desc("score"), "doc_id"]
    deduped = (
        hits.filter(F.abs("score") < math.inf)
        .groupBy(*keys, "doc_id")
        .agg(F.max("score").alias("score"))
    )
    return (
        number_rows(deduped, order, keys)
        if depth is None
        else top_n_per_group(deduped, keys, order, depth)
    )


def mean_average_precision(hits: DataFrame, truth: GroundTruth) -> DataFrame:
    """Return ``(run_name, queries, mean_ap)``, with every ranking truncated at R."""
    means = mean_metrics(
        truncate_at_r(truth.mark(rank_runs(hits, truth.deepest))),
        truth,
        run_names(hits),
        cutoffs=(),
    )
    return means.select("run_name", "queries", "mean_ap")


def ndcg_at(
    hits: DataFrame, truth: GroundTruth, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Return ``(run_name, cutoff, ndcg, ndcg_deep)``. ``ndcg`` truncates rankings at R; ``ndcg_deep`` does not."""
    deep_flags = explode(lit([False, True]))
    labeled_hits = truth.mark(rank_runs(hits, max(cutoffs))).withColumn(
        "deep", deep_flags
    )
    runs = run_names(hits).withColumn("deep", deep_flags)
    means = mean_metrics(
        labeled_hits.filter("deep OR rank <= relevant_count"), truth, runs, cutoffs
    )
    points = [
        struct(lit(cutoff).alias("cutoff"), col(f"ndcg_{cutoff}").alias("value"))
        for cutoff in cutoffs
    ]
    is_deep, value = col("deep"), col("value")
    by_cutoff = means.select("run_name", "deep", inline(array(*points))).groupBy(
        "run_name", "cutoff"
    )
    return by_cutoff.agg(
        F.max(when(~is_deep, value)).alias("ndcg"),
        F.max(when(is_deep, value)).alias("ndcg_deep"),
    )


def compare_runs(hits: DataFrame, truth: GroundTruth) -> DataFrame:
    """Compare average precision for each pair of runs: wins, losses, ties, mean difference and paired t-statistic.

    Queries with no hits in either run have no rows, and are counted as differences of 0.
    """
    labeled_hits = truncate_at_r(truth.mark(rank_runs(hits, truth.deepest)))
    query_ap = query_metrics(labeled_hits, ["run_name"], cutoffs=())
    signs = explode(create_map("run_a", lit(1), "run_b", lit(-1))).alias(
        "run_name", "sign"
    )
    pairs = materialize(_run_pairs(hits))
    signed_ap = lookup_join(query_ap, pairs.select("*", signs), "run_name").unionByName(
        pairs, allowMissingColumns=True
    )
    differences = signed_ap.groupBy("run_a", "run_b", "query_id").agg(
        F.sum(col("sign") * col("ap")).alias("d")
    )

    diff, n = col("d"), truth.size
    n_observed = count(diff)
    wins = count_if(diff > TIE_TOLERANCE)
    losses = count_if(diff < -TIE_TOLERANCE)
    sum_of_squares = n_observed * (
        var_pop(diff) + avg(diff) ** 2 * (n - n_observed) / max(n, 1)
    )
    stddev = sqrt(try_divide(sum_of_squares, lit(max(n - 1, 0))))
    return differences.groupBy("run_a", "run_b").agg(
        wins.alias("wins"),
        losses.alias("losses"),
        (n - wins - losses).alias("ties"),
        truth.mean("d").alias("mean_difference"),
        when(stddev >= TIE_TOLERANCE, truth.mean("d") / stddev * math.sqrt(n)).alias(
            "t_value"
        ),
    )


def build_judgment_pool(
    hits: DataFrame,
    queries: DataFrame,
    judgments: DataFrame,
    corpus: DataFrame,
    depth: int = 40,
) -> DataFrame:
    """Return unjudged query-document pairs in the top ``depth`` of any run, with the columns of ``corpus``.

    ``runs`` counts the runs that retrieved the pair, and ``best_rank`` is its minimum rank across them.
    """
    grouped_hits = rank_runs(hits, depth).groupBy("query_id", "doc_id")
    pool = grouped_hits.agg(count("*").alias("runs"), F.min("rank").alias("best_rank"))
    pool = pool.join(queries, "query_id", "left_semi")
    unjudged = pool.join(
        judgments.select("query_id", "doc_id").distinct(),
        ["query_id", "doc_id"],
        "left_anti",
    )
    return (
        materialize(unjudged)
        .join(corpus, "doc_id")
        .select("query_id", *corpus.columns, "runs", "best_rank")
    )


def _run_pairs(hits: DataFrame) -> DataFrame:
    """Return one row per pair of runs to compare, with ``run_a < run_b``."""
    numbered = assign_dense_ids(run_names(hits), ["run_name"], "run_no")
    preceding_ids = explode(sequence(lit(0), col("run_no") - 1))
    run_b_df = (
        numbered.filter("run_no > 0")
        .select("run_name", preceding_ids)
        .toDF("run_b", "run_no")
    )
    return (
        numbered.toDF("run_a", "run_no")
        .join(run_b_df, "run_no")
        .select("run_a", "run_b")
    )
