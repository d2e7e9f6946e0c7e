import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headrace.llm import jobs
from headrace.llm.lm_scoring import score_documents, tokenize, train_language_model
from headrace.llm.window_network import (
    CELLS,
    WindowNetwork,
    init_weights,
    build_padded_stream,
)


def tokens_of(text):
    return re.findall(
        rb"[0-9a-z\x80-\xff]+|[^\x00-\x200-9a-z\x80-\xff]+",
        (text or "").encode().lower(),
    )


def generate_phrases(rng, count):
    """Generate synthetic word pairs, so each word is determined by its left or right neighbor."""
    return " ".join(f"open{n} close{n}" for n in rng.choices(range(30), k=count))


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(13)
    return WindowNetwork(
        rng.normal(0, 0.3, len(init_weights())), rng.integers(1, 99, CELLS)
    )


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(14)
    return [*(generate_phrases(rng, 500) for _ in range(400)), None, ""]


@pytest.fixture(scope="module")
def model(documents, training_texts):
    return train_language_model(
        documents([(None, text) for text in training_texts]).coalesce(2), rounds=2
    )


@pytest.fixture(scope="module")
def wordy_texts():
    """Return synthetic texts that exceed the model's vocabulary size, with three words rarer than all the others."""
    return [
        *[" ".join(f"word{n}" for n in range(70_000))] * 4,
        "thrice twice once thrice",
        "thrice twice",
    ]


@pytest.fixture(scope="module")
def wordy_model(documents, wordy_texts):
    return train_language_model(documents([*enumerate(wordy_texts)]).coalesce(2))


@settings(deadline=None)
@given(st.lists(st.text(" \n\0aZé9.,$😀"), min_size=1, max_size=5))
def test_tokenize_splits_into_word_and_symbol_tokens(texts):
    tokens, offsets = tokenize(pa.array([text.encode() for text in texts]))
    assert [
        tokens[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == [*map(tokens_of, texts)]


def test_masked_token_probabilities_sum_to_one(network):
    cells = np.array([[7, 900, masked_cell, 4000, 33] for masked_cell in range(CELLS)])
    stream, positions = build_padded_stream(cells.ravel(), np.arange(CELLS + 1) * 5)
    assert np.exp(
        network.log_probabilities(stream)[positions[2::5]]
    ).sum() == pytest.approx(1, abs=1e-4)


def test_gradient_matches_finite_differences(network):
    stream, positions = build_padded_stream(
        np.array([5, 80, 5, 3000, 17, 5, 9]), np.array([0, 4, 7])
    )
    gradient, step = network.gradient(stream), 0.01
    for index in np.random.default_rng(15).choice(np.flatnonzero(gradient), 150):
        losses = []
        for delta in (step, -2 * step, step):
            network.weights[index] += delta
            losses.append(-network.log_probabilities(stream)[positions].sum())
        assert gradient[index] == pytest.approx(
            (losses[0] - losses[1]) / (2 * step), abs=2e-3
        )


def test_token_counts_cover_full_corpus(model, training_texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    assert dict(zip(model.tokens.to_pylist(), model.cell_counts[model.cells])) == counts


def test_predicts_unseen_fluent_text_from_bidirectional_context(documents, model):
    rng = random.Random(16)
    fluent_text = generate_phrases(rng, 300)
    docs_df = documents(
        [
            (1, fluent_text),
            (2, " ".join(rng.sample(fluent_text.split(), 600))),
            (3, "never seen at all " * 100),
        ]
    )
    fluent_ppl, shuffled_ppl, oov_ppl = (
        row.pseudo_perplexity for row in score_documents(docs_df, model).collect()
    )
    # A unidirectional model would have 30 candidates for every other word, giving a perplexity of sqrt(30).
    assert fluent_ppl < 2 < math.sqrt(30) and 60 < shuffled_ppl < oov_ppl
    untrained_model = replace(model, weights=init_weights())
    assert score_documents(
        docs_df, untrained_model
    ).first().pseudo_perplexity == pytest.approx(60, rel=0.02)


def test_oov_token_probabilities_are_proportional_to_counts_in_same_context(
    documents, wordy_model
):
    words = ["thrice", "twice", "once", "never"]
    assert not {word.encode() for word in words} & set(wordy_model.tokens.to_pylist())
    docs_df = documents([(n, f"word1 {word} word2") for n, word in enumerate(words)])
    scores = np.array(
        [
            row.pseudo_log_likelihood
            for row in sorted(score_documents(docs_df, wordy_model).collect())
        ]
    )
    assert scores - scores[-1] == pytest.approx(np.log([3, 2, 1, 1]), abs=1e-4)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_untrained_scores_match_unigram_log_likelihood(
    documents, setting, wordy_model, wordy_texts, broadcast_bytes
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    counts = Counter(token for text in wordy_texts for token in tokens_of(text))
    total = counts.total() + 1
    assert len(counts) > len(wordy_model.tokens)
    duplicate_rows = [
        (None, "thrice word1 thrice never"),
        (0, "twice"),
        (0, "word1"),
        (None, None),
        (None, ""),
    ] * 2
    rows = [*enumerate(wordy_texts), *duplicate_rows]
    scored_rows = score_documents(
        documents(rows), replace(wordy_model, weights=init_weights())
    ).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        log_probs = [
            math.log(counts.get(token, 1) / total) for token in tokens_of(row.text)
        ]
        assert row.n_tokens == len(log_probs)
        assert row.pseudo_log_likelihood == pytest.approx(sum(log_probs), rel=1e-6)


def test_handles_edge_case_rows(documents, model):
    text = "open1 close1 "
    rows = [
        (1, None),
        (2, " "),
        (None, text),
        (None, text),
        *((n, text * n * 100_000) for n in (1, 2)),
    ]
    null, blank, first, second, long, longer = (
        score_documents(documents(rows), model).drop("text").collect()
    )
    assert null[-3:] == blank[-3:] == (0, 0, None)
    assert first.pseudo_log_likelihood == pytest.approx(
        second.pseudo_log_likelihood, rel=1e-4
    )
    assert longer.n_tokens == 400_000
    assert longer.pseudo_log_likelihood == pytest.approx(
        2 * long.pseudo_log_likelihood, rel=1e-2
    )


def test_model_trained_on_empty_corpus_can_score(documents):
    empty_model = train_language_model(documents([]), rounds=1)
    assert not score_documents(documents([]), empty_model).collect()
    assert score_documents(
        documents([(1, "a b")]), empty_model
    ).first().pseudo_perplexity == pytest.approx(1, rel=1e-3)


def test_job_scores_every_token(spark, corpus_dir, corpus):
    rows = {
        row.doc_id: row
        for row in jobs.language_model_scoring(spark, corpus_dir).collect()
    }
    for document in corpus:
        assert rows[document["doc_id"]].n_tokens == len(tokens_of(document["text"]))
        assert 1 < rows[document["doc_id"]].pseudo_perplexity < 1e6
