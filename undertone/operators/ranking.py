"""Rank and number rows without moving an entire table or group to a single partition."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    rint,
    row_number,
    spark_partition_id,
    struct,
)

from undertone.sources.scratch import materialize
from undertone.sources.tables import create_small_table

Order = Sequence[Column | str]

# Up to this depth, Spark's window group limit optimization truncates each group before the shuffle.
SHALLOW_DEPTH = 1000


def score_desc(score_col: str, decimals: int) -> Column:
    """Sort by rounded score in descending order, so that floating-point noise does not break ties."""
    return rint(col(score_col) * 10.0**decimals).desc()


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Order, n: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in the integer column ``name``."""
    if n <= SHALLOW_DEPTH:
        ranked = df.withColumn(
            name, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked = number_rows(df, order, by, name)
    return ranked.filter(col(name) <= n).withColumn(name, col(name).cast("int"))


def number_rows(
    df: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    name: str = "rank",
    first: int = 1,
) -> DataFrame:
    """Compute ``row_number`` over groups of any size, or over the whole table. ``order`` must have no ties.

    Range partitioning distributes the sorted rows evenly, splitting large groups. A row's number is its position
    within its group in that partition plus the group's row count in preceding partitions. The partitions are
    materialized first, because their boundaries are sampled and differ between executions.
    """
    sort_keys = [*by, *order]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*by, "_slice").agg(
        count("*").alias("_rows"), F.min("_place").alias("_start")
    )
    offsets = _with_partition_offsets(partition_stats, by).select(
        struct(*by, "_slice").alias("_extent"),
        (col("_earlier") - col("_start") + first).alias("_shift"),
    )
    join_cond = reduce(
        and_, [col(key).eqNullSafe(col("_extent")[key]) for key in (*by, "_slice")]
    )
    return partitioned.join(offsets, join_cond).select(
        *df.columns, (col("_place") + col("_shift")).alias(name)
    )


def assign_dense_ids(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Assign consecutive 0-based ids to all rows."""
    return number_rows(df, order, name=name, first=0)


def _with_partition_offsets(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Given one row per group and partition, add ``_earlier``: the group's row count in preceding partitions."""
    if by:
        running_total = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_slice"))
        return stats.withColumn("_earlier", running_total - col("_rows"))
    partitions = sorted(stats.collect())
    offsets = accumulate((partition["_rows"] for partition in partitions), initial=0)
    rows = [(*partition, offset) for partition, offset in zip(partitions, offsets)]
    return create_small_table(
        stats.sparkSession,
        rows,
        "_slice int, _rows bigint, _start bigint, _earlier bigint",
    )
