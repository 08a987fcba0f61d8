"""Tests for the masked language model: numerical correctness, scores against a reference, and model quality."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tillroll.llm.pseudo_likelihood import (
    N_SUFFIX_CLASSES,
    fit_masked_model,
    score_documents,
    tokenise,
)
from tillroll.llm.window_network import (
    N_CLASSES,
    PAD_CLASS,
    NetworkShape,
    WindowNetwork,
)


def random_sentence_tokens(seed: int, n_sentences: int = 8) -> list[str]:
    rng = random.Random(seed)
    slots = [
        "The A One",
        "red old shy tall",
        "fox hen owl cat",
        "sees meets fears",
        "him her us them",
        ". !",
    ]
    return [rng.choice(slot.split()) for _ in range(n_sentences) for slot in slots]


CORPUS = [" ".join(random_sentence_tokens(seed)) for seed in range(600)] + [
    random_text(seed, 200) for seed in range(12)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_masked_model(
        documents(spark, enumerate(CORPUS)).repartition(3),
        batch_tokens=64,
        n_frequent=100,
    )


@pytest.fixture
def network() -> WindowNetwork:
    untrained = WindowNetwork.untrained(NetworkShape(), np.ones(N_CLASSES), seed=1)
    return WindowNetwork(
        untrained.shape,
        np.random.default_rng(2).normal(0, 0.3, len(untrained.parameters)),
    )


def test_context_is_bidirectional_and_excludes_target_token_and_other_documents(
    network,
):
    contexts = network.contexts(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]))
    expected = [[None, None, 2, 3], [None, 1, 3, None], [1, 2, None, None], [None] * 4]
    assert [
        [None if value == PAD_CLASS else value for value in row]
        for row in contexts.tolist()
    ] == expected


def test_class_probabilities_sum_to_one(network):
    contexts = np.tile([5, PAD_CLASS, 900, 5], (N_CLASSES, 1))
    assert np.exp(
        network.log_probabilities(contexts, np.arange(N_CLASSES)[::-1])
    ).sum() == pytest.approx(1)


def test_layer_gradients_match_finite_differences(network):
    rng = np.random.default_rng(3)
    contexts = rng.integers(PAD_CLASS - 9, PAD_CLASS + 1, (50, 4))
    classes = rng.integers(0, N_CLASSES, 50)
    gradient = network.gradient(contexts, classes)
    for name, shape in network.shape.layers.items():
        perturbation = np.zeros_like(gradient)
        network.shape.views(perturbation)[name][:] = rng.normal(0, 1e-6, shape)
        plus, minus = (
            WindowNetwork(network.shape, network.parameters + sign * perturbation)
            for sign in (1, -1)
        )
        loss_delta = (
            minus.log_probabilities(contexts, classes)
            - plus.log_probabilities(contexts, classes)
        ).mean() / 2
        assert gradient @ perturbation == pytest.approx(loss_delta, rel=1e-4), name


def test_scores_match_per_token_reference_using_full_corpus_counts(spark, model):
    token_counts = Counter(token for text in CORPUS for token in text.split())
    assert (
        model.token_counts.count()
        == len(token_counts)
        > 5 * len(model.vocabulary.frequent)
    )

    def get_token_class(token: str) -> int:
        return int(model.vocabulary.look_up(tokenise(pa.array([token]))[0])[0][0])

    class_counts = Counter(dict.fromkeys(range(N_SUFFIX_CLASSES), 1))
    for token, count in token_counts.items():
        class_counts[get_token_class(token)] += count

    texts = [CORPUS[0], CORPUS[-1], "The unheard-of fox..."]
    for row in score_documents(documents(spark, enumerate(texts)), model).collect():
        tokens = re.findall(r"\w+|[^\w\s]+", texts[row.doc_id])
        padded = [PAD_CLASS] * 2 + [*map(get_token_class, tokens)] + [PAD_CLASS] * 2
        expected = 0
        for i, token in enumerate(tokens):
            target_class = padded[i + 2]
            context = padded[i : i + 2] + padded[i + 3 : i + 5]
            expected += model.network.log_probabilities(
                np.array([context]), np.array([target_class])
            )[0]
            expected += math.log(
                max(token_counts[token], 1) / class_counts[target_class]
            )
        assert row[1:] == pytest.approx(
            (len(tokens), expected, math.exp(-expected / len(tokens))), rel=1e-4
        )


def test_held_out_sentences_have_much_lower_perplexity_than_shuffled_tokens(
    spark, model
):
    held_out = [random_sentence_tokens(seed) for seed in range(1000, 1030)]
    shuffled = [random.Random(0).sample(tokens, len(tokens)) for tokens in held_out]
    rows = sorted(
        score_documents(
            documents(spark, enumerate(map(" ".join, held_out + shuffled))), model
        ).collect()
    )
    # A perfect model of the grammar would score 3.2, and a unigram model about 20.
    assert max(row.pseudo_perplexity for row in rows[:30]) < 4.5
    assert min(row.pseudo_perplexity for row in rows[30:]) > 20


def test_scores_every_edge_case_row(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    rows = score_documents(docs, fit_masked_model(docs)).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == Counter(
        (doc_id, len((text or "").split())) for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(
        row.pseudo_perplexity > 1 if row.n_tokens else row[2:] == (0, None)
        for row in rows
    )


def test_empty_input_returns_no_scores_and_a_usable_model(spark):
    empty_df = documents(spark, [])
    untrained = fit_masked_model(empty_df)
    assert score_documents(empty_df, untrained).isEmpty()
    assert score_documents(documents(spark, [(1, "a b")]), untrained).first()[
        3
    ] == pytest.approx(N_SUFFIX_CLASSES, rel=1e-4)
