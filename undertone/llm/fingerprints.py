"""Document fingerprinting with bottom-k sketches, using only built-in Spark SQL functions.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's word shingles (Broder 1997). It is a
uniform sample that is consistent across documents, so it can estimate their overlap and their distinct shingle
counts. With fewer than ``k`` shingles, the sketch contains all of them and the results are exact.

Text is lowercased and split on whitespace. Text shorter than a shingle is treated as a single shingle. Null, empty
or blank text produces an empty sketch, and a null sketch is treated as empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from undertone.llm.columns import let, named, text_or_empty

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def fingerprint_documents(
    documents: DataFrame,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add ``sketch`` and ``distinct_shingles`` columns to every row, including duplicates, without a shuffle."""
    sketched_df = documents.withColumn(
        "sketch", sketch(text_or_empty(text), k, shingle_words)
    )
    return sketched_df.withColumn(
        "distinct_shingles", distinct_shingles(col("sketch"), k)
    )


def merge_sketches_by_group(
    sketches: DataFrame, by: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in each group, such as the pages of a site, and return ``(*by, sketch)``.

    Each task keeps only ``k`` distinct hashes per group before the shuffle (Spark does this for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so groups can be any size. Null keys form their own group.
    """
    hashes = sketches.select(
        struct(*map(named, by)).alias("key"), explode_outer("sketch").alias("hash")
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    bottom_k_df = hashes.withColumn("place", rank).filter(col("place") <= k)
    return (
        bottom_k_df.groupBy("key")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of ``text`` as ``array<bigint>``."""
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "a sketch needs two hashes or more, and a shingle one word or more"
        )

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        return when(
            size(words) > 0,
            transform(starts, lambda pos: xxhash64(F.slice(words, pos, shingle_words))),
        )

    words = array_remove(split(lower(text), r"(?U)\s+"), "")
    return _bottom_k(_coalesce_empty(let(words, hash_shingles)), k)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets.

    When merging chunks of a single text, the chunks must overlap by ``shingle_words - 1`` words.
    """
    return _bottom_k(concat(_coalesce_empty(left), _coalesce_empty(right)), k)


def resemblance(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Two empty sketches have similarity 1."""
    left = _coalesce_empty(left)
    right = _coalesce_empty(right)
    return _overlap_fraction(array_union(left, right), left, right, k)


def containment(query: Column, reference: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of ``query`` shingles that also occur in ``reference``. An empty query gives 1.

    The result is null if ``query`` is so much smaller that none of its hashes is in the range ``reference`` sampled.
    """
    query = _coalesce_empty(query)
    reference = _coalesce_empty(reference)
    return _overlap_fraction(query, query, reference, k)


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error near ``1 / sqrt(k)`` (Beyer et al. 2007)."""
    hashes = _coalesce_empty(hashes)
    sampled_fraction = (
        get(hashes, k - 1).cast("decimal(21, 0)") + (2**63 - 1) + 2
    ).cast("double") / 2.0**64
    return coalesce((k - 1) / sampled_fraction, size(hashes).cast("double"))


def sketch_to_hex(hashes: Column) -> Column:
    """Format a sketch as a string of 16 hexadecimal digits per hash."""
    return array_join(
        transform(_coalesce_empty(hashes), lambda value: lpad(F.hex(value), 16, "0")),
        "",
    )


def _overlap_fraction(hashes: Column, left: Column, right: Column, k: int) -> Column:
    """Return the fraction of ``hashes`` present in both sketches, within the hash range that both fully cover."""
    max_hash = least(get(left, k - 1), get(right, k - 1), lit(2**63 - 1))
    sample_size = let(
        max_hash, lambda cutoff: size(F.filter(hashes, lambda value: value <= cutoff))
    )
    return when(size(hashes) == 0, 1.0).otherwise(
        try_divide(size(array_intersect(left, right)), sample_size)
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _coalesce_empty(hashes: Column) -> Column:
    return coalesce(hashes, array().cast("array<bigint>"))
