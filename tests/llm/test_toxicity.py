import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import get_query_plan, rows
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from undertone.llm import queries
from undertone.llm.segments import find_maximal_segments
from undertone.llm.toxicity import (
    WORD_PATTERN,
    ExtremeValueDistribution,
    fit_toxicity,
    score_toxicity,
    split_words,
)
from undertone.sources.tables import create_small_table

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Made-up words used as placeholders for toxic terms.
INSULTS = ["grobble", "snarfle", "blerg"]


def make_filler_text(seed: int, num_words: int) -> str:
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(400), k=num_words)
    )


def brute_force_maximal_segments(scores: list[int], lo: int, hi: int) -> list[tuple]:
    """Find the shortest maximum-sum segment in scores[lo:hi] and, if its sum is positive, recurse on both sides."""
    spans = [
        (start, stop) for start in range(lo, hi) for stop in range(start + 1, hi + 1)
    ]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if (total := sum(scores[start:stop])) <= 0:
        return []
    before = brute_force_maximal_segments(scores, lo, start)
    after = brute_force_maximal_segments(scores, stop, hi)
    return [*before, (start, stop, total), *after]


@given(scores=st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(
        np.array(scores, float)
    ) == brute_force_maximal_segments(scores, 0, len(scores))


@given(texts=st.lists(st.text(), min_size=1))
def test_tokenization_matches_word_pattern(texts):
    words, offsets = split_words(pa.array(texts))
    assert [
        words[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])
    ] == [*map(WORD_PATTERN.findall, texts)]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_filler_text(i, 60) + f" {INSULTS[i % 3]}" * (i % 5 == 0)
        for i in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    # Add many near-duplicates of one toxic document that repeats a benign word.
    texts += [
        f"{make_filler_text(-1, 300)} blerg {'teapot ' * 50} w{i}" for i in range(200)
    ]
    labels += [(doc_id, 1) for doc_id in range(400, 600)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
        (9999, 1),
    ]
    documents = create_small_table(
        spark,
        [*enumerate(texts), (None, "w1"), (2, None), (0, texts[0])],
        DOCUMENTS_SCHEMA,
    )
    return fit_toxicity(documents, create_small_table(spark, labels, LABELS_SCHEMA))


def test_locates_all_toxic_passages_in_long_text(spark, model):
    text = f"é🙂 {make_filler_text(1, 3000)} Grobble, w7 snarfles {make_filler_text(2, 3000)} BLERG blerg."
    (scored,) = rows(
        score_toxicity(create_small_table(spark, [(1, text)], DOCUMENTS_SCHEMA), model)
    )
    passages = [
        text[passage["start"] : passage["stop"]] for passage in scored["passages"]
    ]
    assert passages == ["Grobble, w7 snarfles", "BLERG blerg"]
    assert scored["predicted"] == 1 and scored["p_value"] == min(
        passage["p_value"] for passage in scored["passages"]
    )


def test_same_passage_is_less_significant_in_longer_text(spark, model):
    documents = create_small_table(
        spark,
        [
            (num_words, f"{make_filler_text(3, num_words)} blerg")
            for num_words in (10, 1000)
        ],
        DOCUMENTS_SCHEMA,
    )
    short_doc, long_doc = sorted(
        rows(score_toxicity(documents, model)), key=lambda row: row["doc_id"]
    )
    assert (
        short_doc["p_value"] < long_doc["p_value"]
        and short_doc["score"] > long_doc["score"]
    )


def test_benign_edge_case_and_duplicate_rows_score_low(spark, model):
    texts = [*EDGE_CASE_TEXTS, make_filler_text(4, 500), "teapot teapot teapot"] * 2
    scored = score_toxicity(
        create_small_table(
            spark, [(text, "old") for text in texts], "text string, SCORE string"
        ),
        model,
    )
    assert scored.columns == [
        "text",
        "score",
        "predicted",
        "p_value",
        "passages",
    ] and "Exchange" not in get_query_plan(scored)
    assert [(row["predicted"], row["passages"]) for row in rows(scored)] == [
        (0, [])
    ] * len(texts)
    assert all(0 < row["score"] < 0.1 for row in rows(scored))


def test_weak_segments_accumulate_evidence_with_calibrated_false_positive_rate():
    distribution = ExtremeValueDistribution(rate=0.002, decay=0.7)
    rng = np.random.default_rng(0)
    evidence = [
        distribution.evidence(scores, 1000)
        for scores in ([], [1.0], [4.0], [4.0] * 2, [4.0] * 5, [5000.0])
    ]
    assert (
        distribution.p_value(4.0, 1000) > 0.05
        and evidence[0] == 0
        and evidence == sorted(set(evidence))
    )
    null_model_evidence = [
        distribution.evidence(rng.exponential(1 / 0.7, rng.poisson(2)).tolist(), 1000)
        for _ in range(20_000)
    ]
    assert 0.005 < np.mean(np.expm1(null_model_evidence) > -np.log(0.01)) < 0.02


def test_learns_rare_toxic_term_alongside_common_term(spark):
    suffixes = [" blerg"] * 100 + [" snarfle"] * 4 + [""] * 300
    documents = create_small_table(
        spark,
        [
            (doc_id, make_filler_text(doc_id, 60) + suffix)
            for doc_id, suffix in enumerate(suffixes)
        ],
        DOCUMENTS_SCHEMA,
    )
    labels = create_small_table(
        spark,
        [(doc_id, int(bool(suffix))) for doc_id, suffix in enumerate(suffixes)],
        LABELS_SCHEMA,
    )
    unseen_documents = create_small_table(
        spark,
        [(1, f"snarfle {make_filler_text(-2, 60)}"), (2, make_filler_text(-2, 60))],
        DOCUMENTS_SCHEMA,
    )
    scored = rows(score_toxicity(unseen_documents, fit_toxicity(documents, labels)))
    assert sorted((row["doc_id"], row["predicted"]) for row in scored) == [
        (1, 1),
        (2, 0),
    ]


def test_model_trained_on_single_class_finds_no_passages(spark):
    documents = create_small_table(spark, [(1, "blerg"), (2, "w1")], DOCUMENTS_SCHEMA)
    scored = rows(
        score_toxicity(
            documents,
            fit_toxicity(documents, create_small_table(spark, [(2, 0)], LABELS_SCHEMA)),
        )
    )
    assert [(row["predicted"], row["passages"]) for row in scored] == [(0, [])] * 2


def test_held_out_precision_and_recall(spark, large_tables):
    labels = spark.read.parquet(f"{large_tables}/labels.parquet")
    held_out_rows = rows(
        queries.detect_toxic_passages(spark, large_tables)
        .join(labels, "doc_id")
        .filter("held_out")
    )
    assert len(held_out_rows) > 500 and all(
        crc32(b"%d" % row["doc_id"]) % 5 == 0 for row in held_out_rows
    )
    assert np.mean([row["predicted"] for row in held_out_rows if row["toxic"]]) > 0.9
    assert np.mean([row["toxic"] for row in held_out_rows if row["predicted"]]) > 0.9
