"""Tests for gradient-boosted trees, their array representation, and the text quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from shelfshift.llm import boosting, quality
from shelfshift.llm.quality import (
    FEATURE_NAMES,
    fit_quality,
    keep_good,
    score_quality,
    extract_text_features,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def labelled_text(number):
    """Return prose for even numbers and synthetic low-quality text for odd numbers."""
    words = generate_text(number, 30 + number % 50).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * 30),
        words[0],
    ]
    return low_quality_texts[number // 2 % 4] if number % 2 else " ".join(words) + "."


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [(doc_id, labelled_text(doc_id)) for doc_id in range(400)])
    return fit_quality(
        docs,
        spark.createDataFrame([(n, 1 - n % 2) for n in range(400)], LABELS_SCHEMA),
        max_examples=200,
    )


def test_boosting_learns_interaction_and_vectorized_inference_matches_tree_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] + rows[:, 2] > 0.5)).astype(float)
    forest = boosting.fit(rows[:2500], labels[:2500])
    scores = forest.probabilities(rows[2500:])
    assert ((scores > 0.5) == labels[2500:]).mean() > 0.92

    for row, score in zip(rows[2500:2520], scores):
        margin = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_splits_match_exhaustive_search_and_break_ties_by_first_feature():
    rng = np.random.default_rng(3)
    rows = rng.integers(20, size=(600, 3)).astype(float)[:, [0, 1, 1, 2]]
    labels = (rows[:, 1] + rows[:, 3] / 2 + rng.normal(0, 3, 600) > 14).astype(float)
    forest = boosting.fit(rows, labels, boosting.BoostSettings(trees=2, depth=2))
    assert 1 in forest.features and 2 not in forest.features

    margins = np.full(len(rows), forest.base)
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        predicted, nodes = 1 / (1 + np.exp(-margins)), [np.arange(len(rows))]

        def compute_newton_step(indices):
            return (labels - predicted)[indices].sum() / (
                (predicted * (1 - predicted))[indices].sum() + 1
            )

        def split_node(indices, feature, threshold):
            return (
                indices[rows[indices, feature] <= threshold],
                indices[rows[indices, feature] > threshold],
            )

        def compute_gain(*split):
            return sum(
                compute_newton_step(child) * (labels - predicted)[child].sum()
                for child in split_node(*split)
            )

        for indices, *chosen_split in zip(nodes, features, thresholds):
            best_gain = max(
                compute_gain(indices, feature, value)
                for feature in range(4)
                for value in range(20)
            )
            assert compute_gain(indices, *chosen_split) == pytest.approx(best_gain)
            nodes += split_node(indices, *chosen_split)
        for indices, leaf in zip(nodes[3:], leaves):
            assert leaf == pytest.approx(0.2 * compute_newton_step(indices))
            margins[indices] += leaf


def test_text_features_match_hand_computed_values():
    actual = dict(
        zip(
            FEATURE_NAMES,
            extract_text_features(pa.array(["x", "Go on\nGo on\nstop 42!"]))[1],
        )
    )
    expected = dict(
        bytes=20,
        words=6,
        upper_share=0.1,
        digit_share=0.1,
        exclamation_share=0.05,
        mean_line_bytes=6,
    )
    expected |= dict(
        mean_word_bytes=2.5,
        distinct_word_share=4 / 6,
        top_word_share=2 / 6,
        top_pair_share=2 / 5,
    )
    expected |= dict(
        distinct_pair_share=4 / 5, distinct_line_share=2 / 3, top_line_share=2 / 3
    )
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_text_features_are_independent_of_batching():
    unbatched = [
        extract_text_features(pa.array([text], pa.string()))[0]
        for text in EDGE_CASE_TEXTS
    ]
    assert np.array_equal(extract_text_features(pa.array(EDGE_CASE_TEXTS)), unbatched)
    assert not np.any(unbatched[:2])


def test_classifies_unseen_documents(spark, model):
    unseen_docs = documents(
        spark, [(doc_id, labelled_text(doc_id)) for doc_id in range(1000, 1200)]
    )
    assert {row.doc_id for row in keep_good(unseen_docs, model, 0.3).collect()} == set(
        range(1000, 1200, 2)
    )


def test_model_save_and_load_preserves_scores(spark, model, tmp_path):
    quality.save_model(spark, model, str(tmp_path / "model"))
    loaded_model = quality.load_model(spark, str(tmp_path / "model"))
    features = extract_text_features(
        pa.array([*EDGE_CASE_TEXTS, *map(labelled_text, range(500, 560))])
    )
    assert np.array_equal(
        loaded_model.probabilities(features), model.probabilities(features)
    )


def test_scores_all_edge_case_texts(spark, model):
    docs = documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]]
    )
    scores = [row.score for row in score_quality(docs, model).collect()]
    assert len(scores) == len(EDGE_CASE_TEXTS) + 1
    assert all(0 <= score <= 1 for score in scores)


def test_training_ignores_invalid_and_duplicate_labels(spark):
    rows = [(doc_id, labelled_text(doc_id)) for doc_id in range(40)]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(30)]
    baseline_model = fit_quality(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    noisy_labels = [(None, 1), (31, None), (32, 7), (999, 0), *labels[:5]]
    noisy_docs = documents(spark, [*rows[::-1], *rows[:9], (None, "text")])
    noisy_model = fit_quality(
        noisy_docs, spark.createDataFrame(noisy_labels + labels, LABELS_SCHEMA)
    )
    assert np.array_equal(baseline_model.leaves, noisy_model.leaves)


def test_scores_default_to_one_half_without_training_examples(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    scored_df = score_quality(
        docs, fit_quality(docs, spark.createDataFrame([], LABELS_SCHEMA))
    )
    assert {row.score for row in scored_df.collect()} == {0.5}
