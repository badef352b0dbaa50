"""Test the hidden Markov language model against token-by-token reference implementations."""

import math
import random
from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
import xxhash

from starfit.llm.hmm import HiddenMarkovModel, HmmSettings
from tests.llm.corpora import (
    lower_ascii,
    make_edge_case_documents,
    records,
    run_concurrently,
    create_partitioned_df,
    tokenize_words,
)

SETTINGS = HmmSettings(
    n_states=3, n_iterations=4, max_own_symbols=45, n_classes=16, max_broadcast=100
)
END = " end"


def make_bilingual_docs(doc_ids: range) -> list[tuple]:
    """Generate documents that each use only one of two synthetic vocabularies."""
    return [
        (
            n,
            " ".join(
                "Xy"[n % 2] + str(k) for k in random.Random(n).choices(range(12), k=90)
            ),
            "a",
        )
        for n in doc_ids
    ]


TRAINING_DOCS = make_bilingual_docs(range(60)) + [
    doc for doc in make_edge_case_documents() if doc[0] != 1000
]
UNSEEN_DOCS = make_bilingual_docs(range(100, 110))
SCORING_DOCS = UNSEEN_DOCS + make_edge_case_documents()


def tokenize(text: str | None) -> list[str]:
    return [*tokenize_words(lower_ascii(text)), END]


TOKEN_COUNTS = Counter(
    token for _, text, _ in TRAINING_DOCS for token in tokenize(text)
)
WORDS_BY_FREQUENCY = sorted(
    TOKEN_COUNTS.keys() - {END}, key=lambda word: (-TOKEN_COUNTS[word], word)
)
TOP_WORDS = WORDS_BY_FREQUENCY[:45]
BOUNDS = (0, 45, 50, 10_000)


def symbol(token: str) -> int:
    if token == END or token in TOP_WORDS:
        return 0 if token == END else 17 + TOP_WORDS.index(token)
    return 1 + xxhash.xxh64_intdigest(token[-3:].encode(), 42) % 16


SMOOTHED_SYMBOL_COUNTS = Counter(
    [*range(1, 17), *map(symbol, [*TOKEN_COUNTS.elements(), *TOKEN_COUNTS])]
)


@pytest.fixture(scope="module")
def results(spark):
    def train_and_score(
        training_docs: list, settings: HmmSettings, scoring_docs: list
    ) -> tuple[HiddenMarkovModel, list[dict]]:
        model = HiddenMarkovModel.train(
            create_partitioned_df(spark, training_docs), settings
        )
        return model, records(
            model.score(
                create_partitioned_df(spark, scoring_docs).selectExpr(
                    "*", "'old' AS score"
                )
            )
        )

    return run_concurrently(
        spark,
        usual=lambda: train_and_score(TRAINING_DOCS, SETTINGS, SCORING_DOCS),
        one_step=lambda: train_and_score(
            TRAINING_DOCS, replace(SETTINGS, n_iterations=1), []
        ),
        **{
            str(bound): partial(
                train_and_score,
                TRAINING_DOCS[::-1],
                replace(SETTINGS, max_broadcast=bound),
                SCORING_DOCS,
            )
            for bound in BOUNDS
        },
        untrained=lambda: train_and_score(
            [], replace(SETTINGS, n_iterations=1), UNSEEN_DOCS[:1]
        ),
        empty=lambda: train_and_score(
            TRAINING_DOCS, replace(SETTINGS, n_iterations=0), []
        ),
    )


def test_counts_and_base_scores_match_unigram_reference(results):
    model, scored = results["usual"]
    assert (model.n_tokens, model.n_distinct, len(scored)) == (
        TOKEN_COUNTS.total(),
        len(TOKEN_COUNTS),
        len(SCORING_DOCS),
    )
    for record in scored:
        counts = [TOKEN_COUNTS[token] for token in tokenize(record["text"])]
        base_score = sum(
            math.log10((count + 1) / (TOKEN_COUNTS.total() + len(TOKEN_COUNTS) + 1))
            for count in counts
        )
        assert (record["n_tokens"], record["n_known"]) == (
            len(counts),
            sum(map(bool, counts)),
        )
        assert record["base_score"] == pytest.approx(base_score)


def test_scores_match_log_space_forward_algorithm(results):
    model, scored = results["usual"]
    start, transition, emission = (
        np.log(matrix) for matrix in vars(model.matrices).values()
    )
    for record in scored:
        log_prior = start
        for token in tokenize(record["text"]):
            log_alpha = (
                log_prior
                + emission[symbol(token)]
                + math.log(
                    (TOKEN_COUNTS[token] + 1) / SMOOTHED_SYMBOL_COUNTS[symbol(token)]
                )
            )
            log_prior = np.logaddexp.reduce(log_alpha[:, None] + transition)
        assert record["score"] == pytest.approx(
            np.logaddexp.reduce(log_alpha) / math.log(10)
        )


def test_likelihood_increases_each_iteration_and_distributions_are_normalized(results):
    model = results["usual"][0]
    assert (
        len(model.log_likelihoods) == 4 and (np.diff(model.log_likelihoods) > 0).all()
    )
    sums = [
        model.matrices.start.sum(),
        *model.matrices.transition.sum(axis=1),
        *model.matrices.emission.sum(axis=0),
    ]
    assert sums == pytest.approx([1] * 7)


def test_outperforms_unigram_model_on_unseen_bilingual_docs(results):
    unseen = [
        record for record in results["usual"][1] if record["doc_id"] in range(100, 110)
    ]
    assert (
        min(
            (record["score"] - record["base_score"]) / record["n_tokens"]
            for record in unseen
        )
        > 0.2
    )


@pytest.mark.parametrize("bound", BOUNDS)
def test_scores_are_independent_of_row_order_and_broadcast_limit(results, bound):
    assert (
        TOKEN_COUNTS[WORDS_BY_FREQUENCY[44]] == TOKEN_COUNTS[WORDS_BY_FREQUENCY[50]]
    ), "equally common words must straddle the bounds"
    expected, actual = (
        sorted(record["score"] for record in results[name][1])
        for name in ("usual", str(bound))
    )
    assert expected == pytest.approx(actual, rel=1e-9)
    alphabet = results[str(bound)][0].alphabet
    assert alphabet.frequent.value["word"].to_pylist()[: alphabet.n_own] == TOP_WORDS


def test_single_iteration_matches_reference_baum_welch_step(results):
    initial = results["empty"][0].matrices
    updated = results["one_step"][0].matrices
    starts = np.zeros(3)
    transitions = np.zeros((3, 3))
    emissions = np.zeros((len(SMOOTHED_SYMBOL_COUNTS), 3))
    for _, text, _ in TRAINING_DOCS:
        symbols = [symbol(token) for token in tokenize(text)]
        forward, backward = [initial.start * initial.emission[symbols[0]]], [np.ones(3)]
        for forward_symbol, backward_symbol in zip(symbols[1:], symbols[:0:-1]):
            forward.append(
                forward[-1]
                / forward[-1].sum()
                @ initial.transition
                * initial.emission[forward_symbol]
            )
            backward.insert(
                0,
                initial.transition
                @ (initial.emission[backward_symbol] * backward[0] / backward[0].sum()),
            )
        posteriors = [
            alpha * beta / (alpha @ beta) for alpha, beta in zip(forward, backward)
        ]
        starts += posteriors[0]
        np.add.at(emissions, symbols, posteriors)
        for alpha, next_symbol, beta in zip(forward, symbols[1:], backward[1:]):
            joint = (
                np.outer(alpha, initial.emission[next_symbol] * beta)
                * initial.transition
            )
            transitions += joint / joint.sum()
    symbol_counts = np.array(
        [
            SMOOTHED_SYMBOL_COUNTS[symbol_id]
            for symbol_id in range(len(SMOOTHED_SYMBOL_COUNTS))
        ]
    )
    starts = starts + 0.1
    transitions = transitions + 0.1
    emissions = emissions + 0.1 * symbol_counts[:, None] / symbol_counts.mean()
    assert updated.start == pytest.approx(starts / starts.sum())
    assert updated.transition == pytest.approx(
        transitions / transitions.sum(axis=1, keepdims=True)
    )
    assert updated.emission == pytest.approx(emissions / emissions.sum(axis=0))


def test_empty_tables(results):
    (record,) = results["untrained"][1]
    assert (record["n_known"], record["base_score"]) == (0, 0)
    assert record["score"] == pytest.approx(-91 * math.log10(17))
    assert results["empty"][1] == []
