"""Test that joins and rankings return complete results and spread work across tasks under key skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc_nulls_last, row_number, spark_partition_id

from tests.helpers import get_query_plan, collect_sorted_rows
from undertone.operators.joins import lookup_join, many_to_many_join, skew_join
from undertone.operators.ranking import assign_dense_ids, number_rows, top_n_per_group
from undertone.sources.tables import create_small_table


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    keys = ["hot"] * 300 + [None] * 20 + [f"cold {i % 30}" for i in range(80)]
    rows = [(key, i, rng.choice([None, 1, 1, 1, 2])) for i, key in enumerate(keys)]
    return create_small_table(
        spark, rng.sample(rows, len(rows)), "key string, id bigint, value int"
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [("hot", label) for label in range(12)] + [
        (None, 0),
        ("cold 3", 1),
        ("unused", 2),
    ]
    return create_small_table(spark, rows, "key string, label int")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [skew_join, lookup_join])
def test_joins_match_builtin_join(skewed, labels, any_limits, join, how):
    assert collect_sorted_rows(join(skewed, labels, "key", how)) == collect_sorted_rows(
        skewed.join(labels, "key", how)
    )


def test_many_to_many_join_handles_skew_on_both_sides(skewed, labels, tight_limits):
    assert collect_sorted_rows(
        many_to_many_join(skewed, labels, "key")
    ) == collect_sorted_rows(skewed.join(labels, "key"))


def test_skew_join_spreads_hot_key_across_partitions(
    skewed, labels, tight_limits, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    joined_df = skew_join(skewed, labels, "key").select("key", spark_partition_id())
    rows_per_partition = Counter(
        partition_id
        for key, partition_id in collect_sorted_rows(joined_df)
        if key == "hot"
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_lookup_join_broadcasts_only_small_tables(skewed, labels, tight_limits):
    unskewed_df = skewed.filter("key LIKE 'cold%'")
    assert "Broadcast" in get_query_plan(
        lookup_join(unskewed_df, labels.filter("key <> 'hot'"), "key")
    )
    assert "Broadcast" not in get_query_plan(lookup_join(unskewed_df, labels, "key"))


@pytest.mark.parametrize("by", [[], ["key"]])
def test_number_rows_matches_row_number_when_groups_span_partitions(
    skewed, configure, by
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    order_by = [desc_nulls_last("value"), "id"]
    numbered_df = number_rows(skewed, order_by, by)
    assert len(numbered_df.inputFiles()) == 4
    window = Window.partitionBy(*by).orderBy(*order_by)
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        skewed.withColumn("rank", row_number().over(window))
    )


def test_assign_dense_ids_handles_empty_input(skewed):
    assert (
        collect_sorted_rows(assign_dense_ids(skewed.filter("id < 0"), ["id"], "number"))
        == []
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_query_plan(
        top_n_per_group(skewed, ["key"], ["id"], 3)
    )


def test_top_n_handles_large_n(spark):
    numbers_df = spark.range(2500).withColumn("odd", col("id") % 2)
    expected = [(i, i % 2, i // 2 + 1) for i in range(2200)]
    assert (
        sorted(collect_sorted_rows(top_n_per_group(numbers_df, ["odd"], ["id"], 1100)))
        == expected
    )
