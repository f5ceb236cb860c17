import random
import time

import duckdb
import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    open_database,
    get_query_plan,
)
from tests.llm.samples import DOCUMENTS_SCHEMA
from undertone.llm import queries
from undertone.llm.line_dedup import remove_repeated_lines
from undertone.llm.queries_sql import TEXTS_WITHOUT_REPEATED_LINES
from undertone.sources.tables import create_small_table


def make_mutated_documents(length_limit: int) -> list[tuple[int, str]]:
    """Generate documents from random lines over a small alphabet and copies mutated by up to three edits."""
    rng = random.Random(length_limit)
    lines = ["".join(rng.choices("abé", k=length)) for length in range(1, length_limit)]
    for _ in range(900):
        line = rng.choice(lines)
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(line))
            line = (
                line[:position]
                + rng.choice(["", *"abé🙂"])
                + line[position + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    return [
        (start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]


@pytest.mark.parametrize(("max_edits", "longest"), [(0, 20), (1, 70), (2, 12)])
def test_line_dedup_matches_brute_force(spark, max_edits, longest):
    documents = make_mutated_documents(longest)
    # DuckDB computes Levenshtein distance in bytes, so map multibyte characters to ASCII.
    lines = [
        line.translate(str.maketrans("é🙂", "cd"))
        for _, text in documents
        for line in text.split("\n")
    ]
    near_duplicates = duckdb.execute(
        """WITH numbered AS (SELECT unnest($1) AS line, generate_subscripts($1, 1) - 1 AS place)
           SELECT b.place FROM numbered a, numbered b
           WHERE a.place < b.place AND '' NOT IN (a.line, b.line) AND levenshtein(a.line, b.line) <= $2""",
        [lines, max_edits],
    )
    removed_positions = {position for (position,) in near_duplicates.fetchall()}
    expected = []
    for start, text in documents:
        retained_lines = [
            line
            for position, line in enumerate(text.split("\n"), start)
            if position not in removed_positions
        ]
        expected.append(
            (
                start,
                "\n".join(retained_lines),
                text.count("\n") + 1,
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    assert 100 < len(removed_positions) < len(lines) - 20
    assert_rows_equal(
        remove_repeated_lines(
            create_small_table(spark, documents, DOCUMENTS_SCHEMA).repartition(3),
            max_edits,
        ),
        expected,
    )


def test_handles_nulls_blank_lines_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (3, "a shared line\n\n \nits own line\nits own line\n", "x", 1),
        (1, "a shared line!\n \nhands", "y", 2),
        (1, "a shared line!\n \nhands", "y", 2),
        (2, "hnads\nno id here", "z", 3),
        (None, "no id here", None, None),
        (4, None, "w", 4),
        (5, "", "v", 5),
    ]
    deduplicated = remove_repeated_lines(
        create_small_table(
            spark, rows, f"{DOCUMENTS_SCHEMA}, document string, N_LINES int"
        )
    )
    assert deduplicated.columns == [
        "doc_id",
        "text",
        "document",
        "n_lines",
        "n_removed",
    ]
    expected = [
        (3, "\n \nits own line\n", "x", 6, 2),
        *[(1, "a shared line!\n \nhands", "y", 3, 0)] * 2,
        (2, "hnads", "z", 2, 1),
        (None, "no id here", None, 1, 0),
        (4, None, "w", 0, 0),
        (5, "", "v", 1, 0),
    ]
    assert_rows_equal(deduplicated, expected)


def test_handles_very_long_lines_and_many_near_duplicates(spark):
    long_line = "".join(random.Random(0).choices("abcdefgh ", k=200_000))
    near_duplicates = [f"visitor {chr(0x4E00 + i)} was here" for i in range(3000)]
    rows = list(
        enumerate(
            [
                long_line,
                long_line[:150_000] + long_line[150_001:],
                f"x{long_line}x",
                *near_duplicates,
            ]
        )
    )
    deduplicated = remove_repeated_lines(
        create_small_table(spark, rows, DOCUMENTS_SCHEMA)
    )
    assert_rows_equal(
        deduplicated.filter("n_removed = 0").select("doc_id"), [(0,), (2,), (3,)]
    )


def test_deduplicates_multimillion_character_lines_within_time_limit(spark):
    long_line = "".join(random.Random(1).choices("abcdefé🙂 ", k=3_000_000))
    rows = list(
        enumerate(
            [
                long_line,
                long_line[:2_000_000] + long_line[2_000_001:],
                f"{long_line}x",
                f"x{long_line[1:-1]}y",
            ]
        )
    )
    start_time = time.monotonic()
    deduplicated = remove_repeated_lines(
        create_small_table(spark, rows, DOCUMENTS_SCHEMA)
    )
    assert_rows_equal(
        deduplicated.select("doc_id", "n_removed"), [(0, 0), (1, 1), (2, 1), (3, 0)]
    )
    assert time.monotonic() - start_time < 60


def test_corpus_dedup_matches_reference_sql_without_udfs_or_cartesian_product(
    spark, tables
):
    deduplicated = queries.deduplicate_lines(spark, str(tables))
    assert not any(
        operator in get_query_plan(deduplicated)
        for operator in ("Python", "Arrow", "Cartesian")
    )
    assert_matches_sql(
        deduplicated, open_database(tables), TEXTS_WITHOUT_REPEATED_LINES
    )
