import random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.helpers import assert_rows_equal, get_query_plan, rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS
from undertone.llm import automata, queries
from undertone.llm.language import fit_languages, identify_languages, is_identified
from undertone.sources.tables import create_small_table

LABELLED_SCHEMA = "lang string, text string"
SENTENCES = [
    (
        "en",
        "The weather is fine today, and the children are playing in the garden with their friends.",
    ),
    (
        "de",
        "Das Wetter ist heute schön, und die Kinder spielen mit ihren Freunden im Garten.",
    ),
    ("el", "Ο καιρός είναι καλός σήμερα και τα παιδιά παίζουν στον κήπο."),
]


def brute_force_phrase_starts(reference: bytes, text: bytes) -> list[int]:
    starts = []
    for offset in range(len(text)):
        if not starts or text[starts[-1] : offset + 1] not in reference:
            starts.append(offset)
    return starts


@settings(deadline=None, max_examples=300)
@given(
    reference=st.text("abc", min_size=1, max_size=60),
    text=st.text("abcd", min_size=1),
    lanes=st.integers(1, 9),
)
@example(reference="aaa", text="a" * 5000, lanes=7)
@example(reference="abcabca", text="cab" * 700 + "d" + "abc" * 500, lanes=8192)
def test_phrases_are_longest_matches(reference, text, lanes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(automata, "LANES", lanes)
        start_mask = automata.SuffixAutomaton(reference.encode()).phrase_starts(
            np.frombuffer(text.encode(), np.uint8)
        )
    assert np.flatnonzero(start_mask).tolist() == brute_force_phrase_starts(
        reference.encode(), text.encode()
    )


def test_prediction_uses_full_text_and_handles_edge_cases(spark):
    model = fit_languages(
        create_small_table(
            spark,
            SENTENCES * 3 + [(None, "abc"), ("xx", None), ("xx", "1 2")],
            LABELLED_SCHEMA,
        )
    )
    assert list(model.automata) == ["de", "el", "en"]
    cases = [
        ("THE CHILDREN PLAY", "en", True),
        ("τα παιδιά", "el", True),
        ("the garden " * 2000 + "die kinder spielen " * 20_000, "de", True),
        *((text, "und", False) for text in [None, "", "12345 !!!", "🙂"] * 2),
    ]
    documents = create_small_table(
        spark, [(text, "old") for text, _, _ in cases], "text string, score string"
    )
    predictions = identify_languages(documents, model)
    assert "Exchange" not in get_query_plan(predictions)
    assert_rows_equal(predictions.select("text", "lang_pred", is_identified()), cases)
    unseen_language_row = identify_languages(
        create_small_table(spark, [("日本語のテキストです",)], "text string"), model
    ).first()
    assert (
        unseen_language_row.lang_pred in model.automata
        and unseen_language_row.score < 0.01
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    labelled = create_small_table(
        spark, [("nn", SENTENCES[0][1]), ("nb", SENTENCES[0][1])], LABELLED_SCHEMA
    )
    for model, expected in [
        (fit_languages(labelled), ("nb", 0.5)),
        (fit_languages(labelled.limit(0)), ("und", 0.0)),
    ]:
        assert_rows_equal(
            identify_languages(labelled, model).select("lang_pred", "score"),
            [expected] * 2,
        )


def test_foreign_boilerplate_in_training_data_does_not_bias_predictions(spark):
    def sample_words(language: str, seed: int, num_words: int) -> str:
        vocabulary = dict(SENTENCES)[language].replace(".", "").split()
        return " ".join(random.Random(seed).choices(vocabulary, k=num_words))

    footer = sample_words("en", 1000, 30)
    labelled = [("en", sample_words("en", seed, 8)) for seed in range(40)]
    labelled += [
        ("de", f"{sample_words('de', seed, 8)}\n{footer}") for seed in range(40)
    ]
    cases = [(f"the garden\n{footer}", "en"), (sample_words("de", 2000, 5), "de")]
    documents = create_small_table(spark, [case[:1] for case in cases], "text string")
    predictions = identify_languages(
        documents, fit_languages(create_small_table(spark, labelled, LABELLED_SCHEMA))
    )
    assert_rows_equal(predictions.select("text", "lang_pred"), cases)


def test_predicts_majority_language_for_mixed_documents(spark):
    english, greek = (dict(SENTENCES)[language] + " " for language in ("en", "el"))
    cases = [
        (english * 5 + greek * 9 + english * 5, "en"),
        (english * 2 + greek * 9 + english * 2, "el"),
    ]
    documents = create_small_table(spark, [case[:1] for case in cases], "text string")
    predictions = identify_languages(
        documents, fit_languages(create_small_table(spark, SENTENCES, LABELLED_SCHEMA))
    )
    assert_rows_equal(
        predictions.filter(is_identified()).select("text", "lang_pred"), cases
    )


def test_predictions_are_independent_of_partitioning(spark, corpus):
    model = queries.train_language_model(spark, corpus)
    documents = create_small_table(
        spark, enumerate(EDGE_CASE_TEXTS), "doc_id int, text string"
    )
    baseline, repartitioned = (
        identify_languages(df, model).drop("text")
        for df in (documents, documents.repartition(5))
    )
    assert collect_sorted_rows(baseline) == collect_sorted_rows(repartitioned)
    assert all(0 <= row["score"] <= 1 for row in rows(baseline))


def test_held_out_accuracy(spark, large_tables):
    labels = spark.read.parquet(f"{large_tables}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_rows = rows(
        queries.language_id(spark, large_tables)
        .join(labels, "doc_id")
        .filter(col("held_out"))
    )
    assert len(held_out_rows) > 2000 and all(
        crc32(b"%d" % row["doc_id"]) % 4 == 2 for row in held_out_rows
    )
    assert np.mean([row["lang"] == row["lang_pred"] for row in held_out_rows]) > 0.995
