"""Tests for the CRF line classifier, evaluated on held-out documents. The junk text is synthetic."""

import math
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from starfit.llm import line_crf
from starfit.llm.line_crf import LineCrf, fit_line_crf
from starfit.llm.line_features import Lines
from starfit.llm.minimize import ConvergenceWarning, minimize
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_prose,
    records,
    run_concurrently,
    create_partitioned_df,
    tokenize_words,
)

LABELS_SCHEMA = "doc_id long, quality int"
CORRUPTIONS = (
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:5] for _ in range(20)),
)


def make_labelled_docs(ids: range) -> list[tuple]:
    """Return (doc_id, text, true quality) rows with every third document corrupted."""
    texts = {doc_id: generate_prose(doc_id, 15 + doc_id * 37 % 200) for doc_id in ids}
    return [
        (n, text if n % 3 else CORRUPTIONS[n % len(CORRUPTIONS)](text), int(n % 3 > 0))
        for n, text in texts.items()
    ]


@pytest.fixture(scope="module")
def models(spark):
    training_rows = make_labelled_docs(range(300))
    docs = [
        (doc_id, text, "a") for doc_id, text, _ in training_rows
    ] + make_edge_case_documents()
    labels = [
        (doc_id, quality ^ (doc_id % 41 == 0)) for doc_id, _, quality in training_rows
    ]
    labels += [(1000, 1), (-5, 1), (-4, 0), (1003, 1), (1003, 1)]
    invalid_labels = [(None, 0), (1, None), (2, 7), (1002, 0), (1002, 1), (99_999, 0)]

    def fit(docs: list, labels: list, *sample_limit: int):
        return fit_line_crf(
            create_partitioned_df(spark, docs),
            create_partitioned_df(spark, labels, LABELS_SCHEMA),
            *sample_limit,
        )

    return run_concurrently(
        spark,
        usual=lambda: fit(docs, labels),
        untidy=lambda: fit(docs[::-1], invalid_labels + labels),
        bounded=lambda: fit(docs, labels, 120),
        no_labels=lambda: fit(docs, []),
        no_documents=lambda: fit([], labels),
    )


@pytest.mark.parametrize("name", ["usual", "bounded"])
def test_classifies_held_out_documents_despite_label_noise(spark, models, name):
    holdout_df = create_partitioned_df(
        spark,
        make_labelled_docs(range(2000, 2200)),
        "doc_id long, text string, quality int",
    )
    assert (
        np.mean(
            [
                record["predicted"] == record["quality"]
                for record in records(models[name].score(holdout_df))
            ]
        )
        > 0.97
    )


def test_mixed_document_lines_are_classified_and_weighted_by_length(spark, models):
    good_lines = generate_prose("good", 400).split("\n")
    junk_lines = CORRUPTIONS[0](generate_prose("bad", 150)).split("\n")
    (record,) = records(
        models["usual"].score(
            create_partitioned_df(
                spark, [(1, "\n \n".join(good_lines + junk_lines), "a")]
            )
        )
    )
    assert (
        min(record["line_scores"][: len(good_lines) - 2]) > 0.9
        and max(record["line_scores"][len(good_lines) + 2 :]) < 0.1
    )
    assert record["good_share"] == pytest.approx(
        np.average(
            record["line_scores"], weights=list(map(len, good_lines + junk_lines))
        )
    )


def predict_junk_lines(spark, model: LineCrf, is_junk: list[bool]) -> np.ndarray:
    """Return per-line junk predictions for 100 generated documents with junk at the positions set in `is_junk`."""

    def make_line(doc_id: int, line_index: int) -> str:
        clean_line = " ".join(
            generate_prose(f"{doc_id} {line_index}", 8 + 5 * line_index).split()
        )
        return (
            CORRUPTIONS[doc_id % len(CORRUPTIONS)](clean_line)
            if is_junk[line_index]
            else clean_line
        )

    docs = [
        (doc_id, "\n".join(make_line(doc_id, i) for i in range(len(is_junk))), "a")
        for doc_id in range(100)
    ]
    return (
        np.array(
            [
                record["line_scores"]
                for record in records(model.score(create_partitioned_df(spark, docs)))
            ]
        )
        < 0.5
    )


def test_classifies_alternating_junk_and_clean_lines(spark, models):
    is_junk = [True, False] * 5
    assert (
        predict_junk_lines(spark, models["usual"], is_junk) == is_junk
    ).mean() >= 0.85


def test_detects_isolated_junk_line_without_flagging_neighbors(spark, models):
    junk_rates = predict_junk_lines(
        spark, models["usual"], [i == 5 for i in range(11)]
    ).mean(axis=0)
    assert junk_rates[5] >= 0.8 and np.delete(junk_rates, 5).max() <= 0.05


def reference_features(text: str) -> list[list[float]]:
    lines = [line.strip() for line in text.split("\n") if line.strip()]
    words = tokenize_words(text)
    ngrams = [tuple(words[start : start + 4]) for start in range(len(words) - 3)]
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for offset in range(4)
    }
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        ".,;:?'\"()-",
        "!",
        "|/\\_",
        "#$%&*+<=>@[]^`{}~",
    )
    rows, word_offset = [], 0
    for line, line_words in ((line, tokenize_words(line)) for line in lines):
        word_lengths, positions = [len(word.encode()) for word in line_words], range(
            word_offset, word_offset := word_offset + len(line_words)
        )
        char_features = [
            math.sqrt(sum(map(char_class.count, line)) / len(line.encode()))
            for char_class in char_classes
        ]
        counts = (
            sum(length <= 3 for length in word_lengths),
            sum(a == b for a, b in pairwise(line_words)),
            len(repeated_positions & set(positions)),
        )
        boundary_flags = (line[0] in string.ascii_uppercase, line[-1] in ".?!")
        rows.append(
            [
                *char_features,
                *(n / len(line_words) for n in counts),
                math.log10(len(line_words)),
                math.log(np.mean(word_lengths)),
                *boundary_flags,
            ]
        )
    return rows


def brute_force_label_probabilities(model: LineCrf, text: str) -> dict[tuple, float]:
    """Return the probability of every possible sequence of line labels."""
    rows = reference_features(text)
    context_windows = zip(rows, rows[:1] + rows[:-1], rows[1:] + rows[-1:])
    emission_scores = [
        model.weights @ [1, *current, *previous, *following]
        for current, previous, following in context_windows
    ]
    weights = {
        path: math.exp(
            np.dot(path, emission_scores)
            + sum(model.transition[state_pair] for state_pair in pairwise(path))
        )
        for path in product((0, 1), repeat=len(rows))
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


MIXED_TEXTS = [
    "Éa b, c d 12!\n\n  x | y | y y # \nso Éa b, c d so\nEnd?",
    "One",
    "a a a a a a\nWhy (not).\n$5",
]
RANDOM_PARAMETERS = np.random.default_rng(0).normal(size=44)


def test_line_scores_match_brute_force_marginals(spark):
    model = LineCrf(
        RANDOM_PARAMETERS[:40], RANDOM_PARAMETERS[40:].reshape(2, 2), (-1.0, 3.0)
    )
    for record in records(
        model.score(
            create_partitioned_df(spark, [(1, text, "a") for text in MIXED_TEXTS])
        )
    ):
        probabilities = brute_force_label_probabilities(model, record["text"])
        marginals = np.average(
            list(probabilities), axis=0, weights=list(probabilities.values())
        )
        good_share = np.average(
            marginals,
            weights=[len(line.strip()) for line in record["text"].split("\n") if line],
        )
        assert record["line_scores"] == pytest.approx(marginals)
        assert (record["good_share"], record["score"]) == pytest.approx(
            (good_share, 1 / (1 + math.exp(1 - 3 * good_share)))
        )


def test_loss_and_gradient_match_brute_force():
    labels = [(1, 0, 1, 1), (0,), (0, 1, 0)]
    label_given_state = np.array([[0.9, 0.1], [0.3, 0.7]])

    def brute_force_loss(parameters: np.ndarray) -> float:
        model = LineCrf(parameters[:40], parameters[40:].reshape(2, 2))
        value = 0.5 * parameters @ parameters / 2
        for text, observed in zip(MIXED_TEXTS, labels):
            probabilities = brute_force_label_probabilities(model, text)
            value -= math.log(
                sum(
                    prob * label_given_state[path, observed].prod()
                    for path, prob in probabilities.items()
                )
            )
        return value

    loss = line_crf._CrfLoss(
        Lines.of(pa.array(MIXED_TEXTS)), np.concatenate(labels), (0.1, 0.3), 0.5
    )
    value, gradient = loss(RANDOM_PARAMETERS)
    numerical_gradient = [
        (brute_force_loss(RANDOM_PARAMETERS + 1e-6 * axis) - value) / 1e-6
        for axis in np.eye(44)
    ]
    assert value == pytest.approx(brute_force_loss(RANDOM_PARAMETERS))
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_minimize_warns_when_max_steps_is_reached():
    with pytest.warns(ConvergenceWarning):
        minimize(
            lambda point: (point @ point, 2 * point), np.full(2, 50.0), max_steps=3
        )


def test_edge_case_rows_are_scored_from_text_only(spark, models):
    scored = records(
        models["usual"].score(
            create_partitioned_df(spark, make_edge_case_documents()).selectExpr(
                "*", "'old' AS score"
            )
        )
    )
    assert len(scored) == len(make_edge_case_documents())
    assert all(
        0 <= record["score"] <= 1 and record["predicted"] == (record["score"] >= 0.7)
        for record in scored
    )
    assert {
        record["score"] for record in scored if not tokenize_words(record["text"])
    } == {0}
    assert len(
        {(record["text"], round(record["score"], 9)) for record in scored}
    ) == len({r["text"] for r in scored})


def test_row_order_and_invalid_labels_do_not_change_model(models):
    assert models["untidy"].weights == pytest.approx(models["usual"].weights)


@pytest.mark.parametrize("name", ["no_labels", "no_documents"])
def test_empty_training_set_gives_neutral_score(spark, models, name):
    (record,) = records(
        models[name].score(
            create_partitioned_df(spark, [(1, generate_prose(1, 50), "a")])
        )
    )
    assert record["score"] == pytest.approx(0.5)


def test_empty_input_returns_no_rows(spark, models):
    assert records(models["usual"].score(create_partitioned_df(spark, []))) == []
