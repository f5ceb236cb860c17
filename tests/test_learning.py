import numpy as np
import pytest
from tests.helpers import collect_by_key, collect_sorted_rows
from tests.memos import make_corpus, words
from undertone import Analyzer, build_index, fit_model
from undertone.operators.themes import (
    classify,
    cluster_documents,
    load_classifier,
    save_classifier,
    train_classifier,
)
from undertone.operators.topics import fit_topics, topic_terms


def make_labels(spark, labels: dict[int, str | None]):
    return make_corpus(spark, labels).toDF("doc_id", "label")


def test_cluster_count_is_capped_by_distinct_vector_count(spark, tmp_path):
    texts = dict(enumerate(["ant"] * 40 + ["bee", "bee", "cat", None]))
    model = fit_model(
        build_index(make_corpus(spark, texts), Analyzer(), tmp_path / "index"),
        5,
        tmp_path / "model",
    )
    clusters = collect_by_key(cluster_documents(model, 20), "cluster_id")
    assert [row["doc_id"] for row in clusters.pop(None)] == [43]
    assert sorted(clusters) == [0, 1, 2] and sorted(map(len, clusters.values())) == [
        1,
        2,
        40,
    ]


def test_saved_classifier_labels_unseen_documents(spark, memo_model, memos, tmp_path):
    labels = make_labels(
        spark, {0: "people", 1: "people", 6: "graphs", 7: "graphs", 8: None}
    )
    for training_labels in (make_labels(spark, {0: "replaced"}), labels):
        save_classifier(spark, train_classifier(memo_model, training_labels), tmp_path)
    predictions = classify(
        memo_model, load_classifier(spark, tmp_path), memos.select("doc_id")
    )
    assert [label for _, label in collect_sorted_rows(predictions)] == [
        "people"
    ] * 5 + ["graphs"] * 4


@pytest.mark.parametrize("label", ["only", "", None])
def test_classifier_handles_single_class_or_no_labels(spark, memo_model, memos, label):
    classifier = train_classifier(memo_model, make_labels(spark, {0: label}))
    assert {
        predicted
        for _, predicted in collect_sorted_rows(
            classify(memo_model, classifier, memos.select("doc_id"))
        )
    } == {label}


def test_topics_separate_disjoint_vocabularies(spark, tmp_path):
    texts = dict(enumerate(["ant bee bee", "bee ant", "oak elm", "elm elm oak"] * 5))
    index = build_index(
        make_corpus(spark, texts), Analyzer(stop_words=()), tmp_path / "index"
    )
    topics = collect_by_key(
        topic_terms(fit_topics(index, 2, tmp_path / "topics"), top=2), "topic"
    )
    assert sorted([row["term"] for row in terms] for terms in topics.values()) == [
        ["bee", "ant"],
        ["elm", "oak"],
    ]
