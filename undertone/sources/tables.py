"""Helpers for creating small DataFrames and repartitioning file-backed ones."""

import math
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from undertone.sources.files import FileSystem

# Parquet reads are split by row group, so a file under this size may be read by a single task.
ROW_GROUP_BYTES = 128 << 20

# Minimum on-disk size of text that justifies a separate task.
MIN_REPARTITION_BYTES = 128 << 10

# Sorting postings takes about 15 times the text's on-disk size, so limit each task's input to this size.
TARGET_PARTITION_BYTES = 16 << 20


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a DataFrame read from a few small files so expensive per-row work can use idle cores."""
    spark = df.sparkSession
    files = df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if 2 * len(files) > cores:
        return df
    input_bytes = sum(
        FileSystem(spark, file).size(file) for file in map(unquote, files)
    )
    partitions = min(cores, input_bytes // MIN_REPARTITION_BYTES)
    return (
        df.repartition(partitions, key)
        if partitions > 2 * max(len(files), input_bytes // ROW_GROUP_BYTES)
        else df
    )


def repartition_by_size(df: DataFrame, key: str) -> DataFrame:
    """Like ``repartition_for_parallelism``, but also limit partition size for work that buffers whole partitions."""
    spark = df.sparkSession
    files = df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    input_bytes = sum(
        FileSystem(spark, file).size(file) for file in map(unquote, files)
    )
    tasks_per_core = math.ceil(input_bytes / TARGET_PARTITION_BYTES / cores)
    return (
        df.repartition(tasks_per_core * cores, key)
        if tasks_per_core > 1
        else repartition_for_parallelism(df, key)
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
