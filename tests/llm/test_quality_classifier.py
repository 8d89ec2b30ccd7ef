"""Test the quality classifier on held-out data."""

import numpy as np
import pytest

from roadloom.llm.quality_classifier import (
    QualityModel,
    TrainingConfig,
    train_quality_model,
)
from roadloom.llm.queries import quality_scores
from roadloom.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    collect_ordered,
    generate_text,
)

FAST_TRAINING_CONFIG = TrainingConfig(epochs=1, bucket_bits=14)


def made_up_text(number: int) -> str:
    """Generate normal prose for odd numbers and low-quality text, with each word tripled, for even numbers."""
    return (
        generate_text(number, 60)
        if number % 2
        else " ".join(
            word for word in generate_text(number, 20).split() for _ in range(3)
        )
    )


@pytest.fixture(scope="module")
def examples(spark):
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (None, 1),
        (1, None),
        (3, 7),
        (1, 1),
        (10**6, 0),
    ]
    return documents(spark, [*map(made_up_text, range(198)), None, ""]), frame(
        spark, "labels", labels
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples, FAST_TRAINING_CONFIG)


def test_classifies_held_out_documents_of_both_classes(spark, samples):
    corpus_dir = str(samples / "sf0.01")
    scored_df = (
        quality_scores(spark, corpus_dir)
        .filter("held_out")
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        scored_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.95 and positive_rate_by_label[0] <= 0.1


def test_detects_word_repetition_in_unseen_texts(spark, model):
    scores = collect_ordered(
        model.score(documents(spark, map(made_up_text, range(1000, 1100)))), "score"
    )
    assert [round(score) for score in scores] == [0, 1] * 50


def test_scores_are_probabilities_and_long_texts_are_not_truncated(spark, model):
    prefix = generate_text("start", 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        prefix,
        f"{prefix} {' '.join(map(made_up_text, range(0, 4000, 2)))}",
    ]
    scores = collect_ordered(model.score(documents(spark, texts)), "score")
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    assert scores[-2] > 0.5 > scores[-1]


def test_training_is_independent_of_partitioning(examples, model):
    retrained = train_quality_model(
        *(df.repartition(7) for df in examples), FAST_TRAINING_CONFIG
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    assert np.array_equal(loaded.embeddings, model.embeddings) and np.array_equal(
        loaded.output, model.output
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, ["some text", None])
    assert collect_ordered(
        train_quality_model(docs, frame(spark, "labels", [])).score(docs), "score"
    ) == [0.5, 0.5]
