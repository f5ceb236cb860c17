import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_rows_equal, get_query_plan, rows
from tests.llm.samples import EDGE_CASE_TEXTS
from undertone.llm import fingerprints
from undertone.llm.fingerprints import (
    containment,
    distinct_shingles,
    merge,
    resemblance,
    sketch,
)
from undertone.sources.tables import create_small_table


def words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def compare_text_pairs(spark, pairs: list[tuple], k: int = 128) -> list[tuple]:
    texts = create_small_table(spark, pairs, "a string, b string")
    sketches = texts.select(
        sketch(col("a"), k).alias("a"), sketch(col("b"), k).alias("b")
    )
    a, b = col("a"), col("b")
    estimates = sketches.select(
        resemblance(a, b, k), containment(a, b, k), distinct_shingles(a, k)
    )
    return list(map(tuple, estimates.collect()))


def test_estimates_are_exact_for_small_texts(spark):
    cases = {
        (words(0, 14), words(5, 24)): (5 / 20, 5 / 10, 10),
        ("One  two\u00a0THREE\n", "one two three"): (1, 1, 1),
        ("ab c", "a bc"): (0, 0, 1),
        ("a b c d e " * 50_000, "a b c d e"): (1 / 5, 1 / 5, 5),
        (None, " "): (1, 1, 0),
        ("", "word"): (0, 1, 0),
        ("word", None): (0, 0, 1),
    }
    assert compare_text_pairs(spark, list(cases)) == list(cases.values())


def test_estimates_are_within_tolerance_for_large_texts(spark):
    ((jaccard_similarity, containment_ratio, shingle_count),) = compare_text_pairs(
        spark, [(words(0, 20_004), words(5_000, 40_004))], k=1024
    )
    assert (jaccard_similarity, containment_ratio) == pytest.approx(
        (15 / 40, 15 / 20), abs=0.05
    )
    assert shingle_count == pytest.approx(20_000, rel=0.1)


def test_containment_is_null_outside_sampled_hash_range(spark):
    assert (
        compare_text_pairs(spark, [(words(0, 5), words(0, 20_000))], k=2)[0][1] is None
    )


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    chunks = [
        (None, words(start, start + 104)) for start in range(0, 1000, 100)
    ] * 3 + [(1, None), (1, "")]
    sketches = fingerprints.fingerprint_documents(
        create_small_table(spark, chunks, "hash int, text string")
    )
    merged_halves = merge(sketch(lit(words(0, 504))), sketch(lit(words(500, 1004))))
    full_sketch, merged_sketch = (
        spark.range(1).select(sketch(lit(words(0, 1004))), merged_halves).first()
    )
    assert len(full_sketch) == 128 and merged_sketch == full_sketch
    assert_rows_equal(
        fingerprints.merge_sketches_by_group(sketches, ["hash"]),
        [(None, full_sketch), (1, [])],
    )
    assert "WindowGroupLimit" in get_query_plan(
        fingerprints.merge_sketches_by_group(sketches, ["hash"])
    )


def test_sketches_edge_cases_and_duplicates_without_udfs_or_shuffle(spark, tmp_path):
    create_small_table(
        spark, [(text, 0) for text in EDGE_CASE_TEXTS * 2], "text string, sketch int"
    ).write.parquet(f"{tmp_path}/t")
    sketches = fingerprints.fingerprint_documents(spark.read.parquet(f"{tmp_path}/t"))
    assert not any(
        operator in get_query_plan(sketches)
        for operator in ("Python", "Arrow", "Exchange")
    )
    actual = rows(
        sketches.withColumn("digits", fingerprints.sketch_to_hex(col("sketch")))
    )
    assert len(actual) == 2 * len(EDGE_CASE_TEXTS) and len(
        {(row["text"], row["digits"]) for row in actual}
    ) == len(EDGE_CASE_TEXTS)
    assert all(len(row["digits"]) == 16 * row["distinct_shingles"] for row in actual)
    assert (
        fingerprints.merge_sketches_by_group(sketches.limit(0), ["text"]).count() == 0
    )
