"""Tests for the window network's numerics and for masked model training on a synthetic grammar."""

import math
import random

import numpy as np
import pytest

from stationlake.llm import queries
from stationlake.llm.pseudo_likelihood import (
    read_model,
    score_documents,
    train_masked_model,
    write_model,
)
from stationlake.llm.window_network import (
    BOUNDARY_TOKEN,
    CONTEXT_RADIUS,
    VOCAB_SIZE,
    Network,
    initialize_weights,
)
from tests.llm import brute_force
from tests.llm.corpora import count_row_occurrences, documents, generate_text

WEIGHTS = initialize_weights(np.arange(VOCAB_SIZE)[::-1], seed=1)
NETWORK = Network(WEIGHTS)


def test_masked_token_probabilities_sum_to_one():
    contexts = np.tile([5, 900, 0, 70, 3], (VOCAB_SIZE, 1))
    contexts[:, 2] = np.arange(VOCAB_SIZE)
    log_probs = NETWORK.log_probabilities(
        contexts.ravel(), np.arange(0, contexts.size + 1, 5)
    )
    assert np.exp(log_probs[2::5]).sum() == pytest.approx(1, abs=1e-4)


def test_context_does_not_cross_document_boundaries():
    tokens = np.random.default_rng(2).integers(0, VOCAB_SIZE, 5000)
    batch_log_probs = NETWORK.log_probabilities(tokens, np.array([0, 1, 1, 5000]))
    assert batch_log_probs[1:] == pytest.approx(
        NETWORK.log_probabilities(tokens[1:], np.array([0, 4999])), abs=1e-4
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    weights = WEIGHTS.astype(float)
    tokens = rng.integers(0, VOCAB_SIZE, 64)
    gradient = Network(weights).gradient(
        np.pad(tokens, CONTEXT_RADIUS, constant_values=BOUNDARY_TOKEN)[None]
    )
    for _ in range(5):
        step = rng.normal(0, 1e-3, len(weights))
        perturbed_weights = (weights + step, weights - step)
        log_probs_plus, log_probs_minus = (
            Network(w).log_probabilities(tokens, np.array([0, 64]))
            for w in perturbed_weights
        )
        assert (log_probs_minus - log_probs_plus).sum() / 2 == pytest.approx(
            gradient @ step, abs=5e-5
        )


def test_held_out_text_is_predicted_from_bidirectional_context(spark):
    rng = random.Random(4)

    def generate_word_pairs():
        return " ".join(f"left{i} right{i}" for i in rng.choices(range(20), k=250))

    model = train_masked_model(
        documents(spark, [(doc_id, generate_word_pairs()) for doc_id in range(1000)])
    )
    held_out = generate_word_pairs()
    shuffled = " ".join(rng.sample(held_out.split(), 500))
    scored_df = score_documents(
        documents(spark, enumerate([held_out, shuffled, "unheard words"])), model
    )
    held_out_ppl, shuffled_ppl, oov_ppl = (
        row.pseudo_perplexity for row in sorted(scored_df.collect())
    )
    # A unidirectional model could not reach a perplexity below sqrt(20).
    assert held_out_ppl < 1.5 and shuffled_ppl > 40 and 40 < oov_ppl < math.inf


def test_scores_every_word_of_every_row(spark, corpus):
    rows = queries.masked_likelihood_scores(spark, corpus.folder).collect()
    assert [row[:2] for row in rows] == [
        (doc_id, len(brute_force.words(text))) for doc_id, text in corpus.documents
    ]
    for row in rows:
        assert (
            -math.inf < row.pseudo_log_likelihood < 0
            if row.n_tokens
            else row[2:] == (0, None)
        )


def test_out_of_vocabulary_words_are_scored_by_word_count(spark, tmp_path):
    frequent_text = " ".join(f"w{i}" for i in range(VOCAB_SIZE))
    # These words share a suffix and length, so the network cannot distinguish them.
    rare_text = "aaxyz " * 8 + "bbxyz " * 2 + "ccxyz"
    trained_model = train_masked_model(
        documents(spark, enumerate([frequent_text] * 9 + [rare_text])), rounds=1
    )
    write_model(spark, trained_model, str(tmp_path / "model"))
    eval_rows = [
        (1, "aaxyz AAxyz"),
        (2, "aaxyz bbxyz"),
        (2, "aaxyz bbxyz"),
        (2, "ccxyz ddxyz"),
        (None, "bbxyz ccxyz"),
    ]
    for model in (trained_model, read_model(spark, str(tmp_path / "model"))):
        scores = sorted(
            row.pseudo_log_likelihood
            for row in score_documents(documents(spark, eval_rows), model).collect()
        )
        assert np.exp(np.subtract(scores, scores[0])) == pytest.approx(
            [1, 2, 16, 16, 64], rel=1e-4
        )
        assert model.word_counts.count() == VOCAB_SIZE + 3


def test_model_trained_on_empty_input_can_score_documents(spark):
    model = train_masked_model(documents(spark, []), rounds=1)
    assert (
        score_documents(documents(spark, [(1, "a")]), model)
        .first()
        .pseudo_log_likelihood
        < 0
    )


def test_reloaded_model_produces_same_scores(spark, tmp_path):
    model = train_masked_model(documents(spark, [(1, generate_text(1, 200))]), rounds=1)
    write_model(spark, model, str(tmp_path / "model"))
    docs_df = documents(
        spark, [(1, generate_text(1, 50)), (2, generate_text(2, 50)), (3, None)]
    )
    assert count_row_occurrences(
        score_documents(docs_df, read_model(spark, str(tmp_path / "model")))
    ) == count_row_occurrences(score_documents(docs_df, model))
