"""Equi-joins that handle data skew by broadcasting small tables or salting hot keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from undertone.limits import BROADCAST_BYTES, TASK_ROWS, estimate_row_bytes
from undertone.sources.tables import create_small_table

# Only this many of the most frequent keys are salted; each remaining key has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000

# Maximum number of keys to push down to the Parquet reader.
MAX_PUSHDOWN_KEYS = 2000


def push_down_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Push a single column of distinct join ``keys`` down to a stored table's scan, unless there are too many."""
    values = [value for (value,) in keys.take(MAX_PUSHDOWN_KEYS + 1)]
    return (
        table
        if len(values) > MAX_PUSHDOWN_KEYS
        else table.filter(col(keys.columns[0]).isin(values))
    )


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a stored table with the distinct ``keys``, which should also be materialized.

    The table is never sorted, and is shuffled only if the keys are estimated to be too large to broadcast.
    """
    strategy = (
        "broadcast" if _fits_broadcast(table.sparkSession, keys) else "shuffle_hash"
    )
    return push_down_keys(table, keys).join(
        keys.hint(strategy), keys.columns, "left_semi"
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    load: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if ``table`` fits the broadcast limit, and fall back to ``skew_join`` otherwise.

    ``table`` is scanned once to estimate its size, so it should be materialized or cheap to compute.
    """
    if _fits_broadcast(rows.sparkSession, table):
        return rows.join(broadcast(table), key, how)
    return skew_join(rows, table, key, how, load)


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    load: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join with salting: split each hot key's ``rows`` across tasks and replicate its ``table`` rows.

    ``load`` is a ``(key, count)`` table of the workload per join key, and defaults to the key counts of
    ``rows``. The salt is a hash of the row's values, so it is deterministic across task retries.
    """
    rows, table, salt_cols = _salt_hot_keys(rows, table, key, "_salt", load)
    return rows.join(table, [key, *salt_cols], how).drop(*salt_cols)


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two tables, salting keys that are skewed on either or both sides."""
    left_counts = left.groupBy(key).count()
    right_counts = right.groupBy(key).count()
    left, right, left_salt_cols = _salt_hot_keys(
        left, right, key, "_left_salt", left_counts
    )
    right, left, right_salt_cols = _salt_hot_keys(
        right, left, key, "_right_salt", right_counts
    )
    return left.join(right, [key, *left_salt_cols, *right_salt_cols]).drop(
        *left_salt_cols, *right_salt_cols
    )


def _fits_broadcast(spark: SparkSession, table: DataFrame) -> bool:
    return (
        table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0
    ) <= BROADCAST_BYTES.of(spark)


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    salt_col: str,
    load: DataFrame | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    spark = skewed_df.sparkSession
    load = skewed_df.groupBy(key).count() if load is None else load
    salts_per_key = ceil(col("count") / TASK_ROWS.of(spark)).alias("_pieces")
    skewed_keys = (
        load.select(xxhash64(key), salts_per_key)
        .filter("_pieces > 1")
        .orderBy(desc("_pieces"))
    )
    salt_counts = dict(skewed_keys.take(MAX_HOT_KEYS))
    if not salt_counts:
        return skewed_df, other_df, []

    hot_keys = broadcast(
        create_small_table(spark, salt_counts.items(), "_hash bigint, _pieces bigint")
    )
    num_salts = coalesce("_pieces", lit(1))

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined = df.join(hot_keys, xxhash64(key) == col("_hash"), "left")
        return joined.select(*df.columns, salt_expr.alias(salt_col))

    row_salt = pmod(xxhash64(*skewed_df.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return add_salt(skewed_df, row_salt), add_salt(other_df, all_salts), [salt_col]
