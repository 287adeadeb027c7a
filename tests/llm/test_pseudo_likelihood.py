"""Test that the window network uses bidirectional context and that its scores separate fluent from shuffled text."""

import math
import random

import numpy as np
import pytest

from factloom.llm import jobs
from factloom.llm.pseudo_likelihood import score_documents, train_masked_model
from factloom.llm.window_network import MASKED, Batch, WindowNetwork
from tests.comparing import collect_rows, read_table_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents

NETWORK = WindowNetwork(n_inputs=7, n_classes=5, radius=2, n_features=3, n_hidden=4)


def generate_grammatical_text(seed: int) -> str:
    """Generate synthetic sentences in which each article and verb agrees with the noun between them."""
    sentences = [
        ("der", "hund", "bellt."),
        ("die", "katze", "ruht."),
        ("das", "pferd", "rennt."),
        ("den", "see", "sieht."),
    ]
    return " ".join(
        word
        for sentence in random.Random(seed).choices(sentences, k=100)
        for word in sentence
    )


def random_weights() -> np.ndarray:
    return np.random.default_rng(1).normal(
        size=len(NETWORK.initial_weights(np.full(5, 0.2)))
    )


def test_job_scores_every_token_and_separates_low_quality_documents(spark, warehouse):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(warehouse, "documents")
    }
    scores = {
        row["doc_id"]: row
        for row in jobs.document_likelihoods(spark, warehouse).toArrow().to_pylist()
    }
    assert {key: row["n_tokens"] for key, row in scores.items()} == {
        key: len(t.split()) for key, t in texts.items()
    }
    assert np.mean([row["context_gain"] > 0 for row in scores.values()]) > 0.8

    labels = [
        row for row in read_table_rows(warehouse, "labels") if texts[row["doc_id"]]
    ]
    bad, good = (
        np.log(
            [
                scores[row["doc_id"]]["perplexity"]
                for row in labels
                if row["quality"] == q
            ]
        )
        for q in (0, 1)
    )
    # Low-quality documents fall in both tails: noise has higher perplexity than prose, and separator lines lower.
    assert (
        np.mean(
            np.greater.outer(abs(bad - np.median(good)), abs(good - np.median(good)))
        )
        > 0.65
    )


def test_held_out_fluent_text_has_lower_perplexity_than_shuffled_text(spark):
    model = train_masked_model(
        documents(
            spark, [(seed, generate_grammatical_text(seed)) for seed in range(3000)]
        ),
        epochs=2,
    )
    texts = [generate_grammatical_text(-seed) for seed in range(5000, 5020)]
    shuffled_texts = [
        " ".join(random.Random(0).sample(text.split(), 300)) for text in texts
    ]
    scores = sorted(
        collect_rows(model.score(documents(spark, enumerate(texts + shuffled_texts))))
    )
    perplexities = [perplexity for *_, perplexity, _ in scores]
    assert max(perplexities[:20]) < 1.2 and min(perplexities[20:]) > 12

    single_doc_scores = collect_rows(model.score(documents(spark, [(7, texts[7])])))
    assert single_doc_scores == [pytest.approx(scores[7], rel=1e-3, abs=1e-3)]


def test_likelihood_is_proportional_to_word_count_in_large_vocabulary(spark):
    counts = {f"w{i}en": i % 4 for i in range(20_000)}
    common_text = " ".join(f"common{i}" for i in range(40))
    texts = [
        *[common_text] * 9,
        *(
            " ".join(word for word, n in counts.items() if n > threshold)
            for threshold in range(3)
        ),
    ]
    model = train_masked_model(documents(spark, enumerate(texts)))

    # The words share a suffix and are scored without context, so only their counts distinguish them.
    scores = sorted(
        collect_rows(
            model.score(documents(spark, enumerate(counts))).select(
                "doc_id", "log_likelihood"
            )
        )
    )
    likelihoods = np.exp([log_likelihood for _, log_likelihood in scores])
    np.testing.assert_allclose(
        likelihoods / likelihoods[1], [n or 0.5 for n in counts.values()], rtol=1e-4
    )


def test_singleton_word_counts_do_not_collide_with_other_words(spark):
    common_text = " ".join(f"common{i}" for i in range(40))
    docs_df = documents(
        spark, [*[(-1, common_text)] * 9, *((i, f"w{i * 7919}en") for i in range(5000))]
    )
    log_likelihoods = collect_rows(
        score_documents(docs_df).filter("doc_id >= 0").select("log_likelihood")
    )
    assert len(log_likelihoods) == 5000 and np.ptp(log_likelihoods) < 1e-4


def test_edge_case_rows(spark):
    actual = collect_rows(score_documents(documents(spark, EDGE_CASE_ROWS)))
    assert [row[:2] for row in actual] == [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert [row[2:] for row in actual[:3]] == [(0.0, None, 0.0)] * 3
    assert all(
        total < 0 and math.isclose(perplexity, math.exp(-total / n))
        for _, n, total, perplexity, _ in actual[3:]
    )


def test_prediction_uses_bidirectional_context_and_ignores_target_token():
    def predict_distribution(window: list[int]) -> np.ndarray:
        batches = (
            Batch(np.array(window), np.array([class_id])) for class_id in range(5)
        )
        return np.exp(
            [NETWORK.log_probabilities(random_weights(), batch)[0] for batch in batches]
        )

    baseline = predict_distribution([0, 1, 2, 3, 4])
    assert baseline.sum() == pytest.approx(1)
    changed = [
        not np.allclose(
            predict_distribution([*range(pos), 6, *range(pos + 1, 5)]), baseline
        )
        for pos in range(5)
    ]
    assert changed == [True, True, False, True, True]


def test_gradient_matches_finite_differences():
    batch = Batch(
        np.array([0, 1, 2, 3, 1, 1, 6, 5, 4, 0]), np.array([1, 0, MASKED, 4, 2, 2])
    )
    weights = random_weights()

    def loss(params: np.ndarray) -> float:
        return -NETWORK.log_probabilities(params, batch).mean()

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        NETWORK.gradient(weights, batch), numerical_gradient, atol=1e-6
    )
