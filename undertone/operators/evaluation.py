"""Ranking quality metrics based on binary relevance judgments.

A run is a table of ``query_id``, 1-based ``rank`` and ``doc_id``. Additional grouping columns, listed in ``by``,
allow one table to hold several runs. R is the number of documents judged relevant to a query.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    expr,
    inline,
    least,
    lit,
    log2,
    pmod,
    struct,
    try_divide,
    when,
)

from undertone.functions.vectors import vector_literal
from undertone.limits import TASK_ROWS
from undertone.operators.joins import lookup_join
from undertone.operators.model import Model
from undertone.operators.ranking import number_rows
from undertone.operators.search import search
from undertone.sources.scratch import materialize

CUTOFFS = (5, 10, 20, 40)
RECALL_PERCENTS = tuple(range(0, 101, 10))
FOLDS = 5


class GroundTruth:
    """The judged ``queries``, each with R as ``relevant_count``, and the relevant query-document ``pairs``.

    A query is judged if it has at least one judgment. R includes judged documents missing from the corpus.
    """

    def __init__(self, queries: DataFrame, judgments: DataFrame):
        self.pairs = judgments.select("query_id", "doc_id").distinct()
        counts = self.pairs.groupBy("query_id").agg(count("*").alias("relevant_count"))
        self.queries = materialize(queries.join(counts, "query_id"))
        self.size, max_relevant_count = self.queries.agg(
            count("*"), F.max("relevant_count")
        ).first()
        self.deepest = max_relevant_count or 1

    def mark(self, hits: DataFrame) -> DataFrame:
        """Filter hits to judged queries and add the ``relevant`` and ``relevant_count`` columns."""
        judged = lookup_join(
            hits, self.queries.select("query_id", "relevant_count"), "query_id"
        )
        labeled = judged.join(
            self.pairs.withColumn("relevant", lit(True)), ["query_id", "doc_id"], "left"
        )
        return labeled.select(
            *hits.columns,
            col("relevant").isNotNull().alias("relevant"),
            "relevant_count",
        )

    def mean(self, metric: str) -> Column:
        """Return an aggregate that averages ``metric`` over all judged queries, counting missing ones as 0."""
        return try_divide(coalesce(F.sum(metric), lit(0.0)), lit(self.size))


def build_judged_run(
    model: Model,
    truth: GroundTruth,
    depth: int | None = None,
    ranks: Sequence[int] | None = None,
) -> DataFrame:
    """Retrieve the top ``depth`` hits (R by default) for each judged query and label their relevance."""
    return truth.mark(
        search(model, truth.queries, depth or col("relevant_count"), ranks=ranks)
    )


def truncate_at_r(labeled_hits: DataFrame) -> DataFrame:
    return labeled_hits.filter("rank <= relevant_count")


def query_metrics(
    labeled_hits: DataFrame, by: Sequence[str] = (), cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute average precision (``ap``) and ``ndcg_<cutoff>`` for each query that has hits.

    Average precision needs a running count of relevant hits by rank. To avoid sorting a very long result
    list in one task, hits are counted within rank bands, and each band's precision sum is then
    adjusted by the number of relevant hits in the preceding bands.
    """
    keys = [*by, "query_id", "relevant_count"]
    rank = col("rank")
    gain = col("relevant").cast("int")
    band = expr(f"rank div {TASK_ROWS.of(labeled_hits.sparkSession)}")
    hits = labeled_hits.filter(col("relevant") | (rank == 1)).withColumn("band", band)
    hits = hits.withColumn(
        "found", F.sum(gain).over(Window.partitionBy(*keys, "band").orderBy("rank"))
    )
    bands = hits.groupBy(*keys, "band").agg(
        F.sum(gain).alias("found"),
        F.sum(gain * col("found") / rank).alias("precisions"),
        F.sum(gain / rank).alias("reciprocals"),
        *(
            F.sum(when(rank <= k, gain / log2(rank + 1)).otherwise(0.0)).alias(
                f"dcg_{k}"
            )
            for k in cutoffs
        ),
    )
    preceding_relevant = F.sum("found").over(
        Window.partitionBy(*keys).orderBy("band")
    ) - col("found")
    bands = bands.withColumn(
        "precisions", col("precisions") + preceding_relevant * col("reciprocals")
    )
    return bands.groupBy(*keys).agg(
        (F.sum("precisions") / col("relevant_count")).alias("ap"),
        *((F.sum(f"dcg_{k}") / _ideal_dcg(k)).alias(f"ndcg_{k}") for k in cutoffs),
    )


def mean_metrics(
    labeled_hits: DataFrame,
    truth: GroundTruth,
    runs: DataFrame | None = None,
    cutoffs: Sequence[int] = CUTOFFS,
) -> DataFrame:
    """Compute ``queries``, ``answered``, ``mean_ap`` and ``ndcg_<cutoff>``. Means are null if there are no queries.

    Returns a single row, or one per row of ``runs``, whose columns identify the runs in ``labeled_hits``.
    """
    by = [] if runs is None else runs.columns
    metrics = query_metrics(labeled_hits, by, cutoffs)
    return (
        (runs.join(metrics, by, "left") if by else metrics)
        .groupBy(*by)
        .agg(
            lit(truth.size).cast("bigint").alias("queries"),
            count("ap").alias("answered"),
            truth.mean("ap").alias("mean_ap"),
            *(truth.mean(f"ndcg_{k}").alias(f"ndcg_{k}") for k in cutoffs),
        )
    )


def evaluate_model(
    model: Model, truth: GroundTruth, depth: int | None = None
) -> DataFrame:
    """Return a single row of ``mean_metrics`` for a model."""
    return mean_metrics(build_judged_run(model, truth, depth), truth)


def precision_recall_curve(
    labeled_hits: DataFrame, truth: GroundTruth, runs: DataFrame
) -> DataFrame:
    """Compute mean interpolated precision (the maximum at that recall or higher) per run and ``recall_percent``."""
    keys = [*runs.columns, "query_id"]
    relevant_hits = materialize(
        labeled_hits.filter("relevant").select(*keys, "rank", "relevant_count")
    )
    hits = number_rows(relevant_hits, ["rank"], keys, "found")
    interpolated_precisions = [
        F.max(
            expr(f"IF(100 * found >= {level} * relevant_count, found / rank, 0)")
        ).alias(f"at_{level}")
        for level in RECALL_PERCENTS
    ]
    curves = runs.join(
        hits.groupBy(*keys).agg(*interpolated_precisions), runs.columns, "left"
    )
    points = [
        struct(
            lit(level).alias("recall_percent"),
            truth.mean(f"at_{level}").alias("mean_precision"),
        )
        for level in RECALL_PERCENTS
    ]
    return (
        curves.groupBy(*runs.columns)
        .agg(array(*points).alias("points"))
        .select(*runs.columns, inline("points"))
    )


def assign_fold(key: str) -> Column:
    return pmod(key, lit(FOLDS)).cast("int")


def _ideal_dcg(cutoff: int) -> Column:
    gains = accumulate(1 / math.log2(rank + 1) for rank in range(1, cutoff + 1))
    return element_at(
        vector_literal(gains), least("relevant_count", lit(cutoff)).cast("int")
    )
