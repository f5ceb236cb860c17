"""Corpus preprocessing pipeline: language and toxicity filters, line and SimHash deduplication, sequence packing.

Each stage has the signature ``stage(spark, docs, sf_dir)`` and consumes the full output of the previous stage. All
but the last preserve the columns of ``docs``. Both classifiers are trained on the tables in ``sf_dir``, which are
documented in ``undertone.llm.queries``. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from undertone.llm.columns import columns_except
from undertone.llm.language import identify_languages, is_identified
from undertone.llm.line_dedup import remove_repeated_lines
from undertone.llm.queries import (
    train_language_model,
    build_packing_plan,
    train_toxicity_model,
)
from undertone.llm.simhash import drop_near_duplicates
from undertone.llm.toxicity import score_toxicity
from undertone.sources.scratch import scratch_scope
from undertone.sources.tables import repartition_for_parallelism


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or do not confidently match a labelled language."""
    identified_df = identify_languages(
        _nest_passthrough_columns(docs), train_language_model(spark, sf_dir)
    )
    return _restore_columns(identified_df.filter(is_identified()), docs)


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null and empty texts are retained."""
    scored_df = score_toxicity(
        _nest_passthrough_columns(docs), train_toxicity_model(spark, sf_dir)
    )
    return _restore_columns(scored_df.filter("predicted = 0"), docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars``. A duplicate of an earlier document ends up with empty text."""
    deduplicated_df = _restore_columns(
        remove_repeated_lines(_nest_passthrough_columns(docs)), docs
    )
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document per SimHash group. All empty and null texts form one group."""
    return drop_near_duplicates(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2,048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", filter_known_languages),
    ("toxicity", filter_toxic_documents),
    ("line_dedup", deduplicate_lines),
    ("simhash_dedup", drop_near_copies),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared folder for the next stage to read."""
    docs = repartition_for_parallelism(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id"
    )
    with scratch_scope() as materialize_output:
        for _, stage in STAGES[:-1]:
            with scratch_scope() as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize_output(STAGES[-1][1](spark, docs, sf_dir))


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so that an operator's output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct(*columns_except(docs, ["text"])).alias("aside")
    )


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(
        [
            (col("text") if name == "text" else df.aside[name]).alias(name)
            for name in docs.columns
        ]
    )
