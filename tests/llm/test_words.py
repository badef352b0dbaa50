"""Tests for the executor-side array helpers against plain Python references."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starfit.llm.chains import PackedSequences
from starfit.llm.components import reduce_to_star_edges
from starfit.llm.vocabulary import WordIndex
from starfit.llm.words import Words, text_slices, window_hashes, word_hashes
from tests.llm.corpora import tokenize_words

TEXTS = st.lists(st.text("ab é\n\t\x0b\x00\x1c\u00a0", max_size=40), max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_splits_on_ascii_whitespace_only(texts):
    words = Words.split(pa.array(["skipped", *texts])[1:])
    assert words.values.to_pylist() == [
        word for text in texts for word in tokenize_words(text)
    ]
    assert words.counts().tolist() == [len(tokenize_words(text)) for text in texts]


@given(TEXTS, st.integers(1, 50))
@settings(deadline=None)
def test_slices_cover_batch_and_exceed_byte_limit_by_at_most_one_text(texts, max_bytes):
    chunks = [
        texts[text_slice]
        for text_slice in text_slices(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1]).encode()) < max_bytes for chunk in chunks)


def test_word_hashes_match_only_for_equal_words_of_any_length():
    words = [
        "a" * length + suffix for length in range(40) for suffix in ("a", "b", "\x00")
    ]
    forward = word_hashes(pa.array(words))
    backward = word_hashes(pa.array(words[::-1]))
    assert len(set(forward.tolist())) == len(words)
    assert forward.tolist() == backward.tolist()[::-1]


@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 13))
@settings(deadline=None)
def test_window_hashes_match_only_for_equal_windows(words, size):
    hashes = window_hashes(word_hashes(pa.array(words, pa.string())), size).tolist()
    windows = [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_word_index_finds_only_indexed_words():
    assert WordIndex(pa.chunked_array([["b"], ["a"]])).find(
        pa.array(["a", "c", "b"])
    ).tolist() == [1, -1, 0]
    assert WordIndex(pa.chunked_array([], pa.string())).find(
        pa.array(["a"])
    ).tolist() == [-1]


def test_star_edges_link_each_node_to_its_component_minimum():
    left = np.array([9, 7, 5, 3, 20, 9])
    right = np.array([7, 5, 3, -1, 21, 5])
    assert dict(
        zip(*(side.tolist() for side in reduce_to_star_edges(left, right)))
    ) == {3: -1, 5: -1, 7: -1, 9: -1, 21: 20}


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    start = rng.random(3)
    transition = rng.random((3, 3))
    weights = rng.random((lengths.sum(), 3))
    sequences = PackedSequences(lengths)
    actual = sequences.posterior(start, transition, weights[sequences.sources])

    expected_states = np.zeros_like(weights)
    expected_transitions = np.zeros((3, 3))
    totals = np.ones(len(lengths))
    for seq_index in np.flatnonzero(lengths):
        positions = lengths[:seq_index].sum() + np.arange(lengths[seq_index])
        paths = [
            np.array(path)
            for path in itertools.product(range(3), repeat=len(positions))
        ]
        path_weights = [
            start[p[0]]
            * transition[p[:-1], p[1:]].prod()
            * weights[positions, p].prod()
            for p in paths
        ]
        totals[seq_index] = sum(path_weights)
        for path, path_weight in zip(paths, path_weights):
            expected_states[positions, path] += path_weight / totals[seq_index]
            np.add.at(
                expected_transitions,
                (path[:-1], path[1:]),
                path_weight / totals[seq_index],
            )

    assert actual.log_totals == pytest.approx(np.log(totals))
    assert actual.states == pytest.approx(expected_states[sequences.sources])
    assert actual.transitions == pytest.approx(expected_transitions)


def test_long_sequence_does_not_underflow():
    log_total = PackedSequences(np.array([20_000])).log_totals(
        np.full(2, 0.5), np.full((2, 2), 0.5), np.full((20_000, 2), 1e-6)
    )
    assert log_total == pytest.approx([20_000 * np.log(1e-6)])


def test_scaling_preserves_posterior_of_long_sequences():
    rng = np.random.default_rng(1)
    lengths = np.array([7, 8, 9, 16, 17, 30])
    start = rng.random(3)
    transition = rng.random((3, 3))
    weights = rng.random((lengths.sum(), 3)) / 1000
    sequences = PackedSequences(lengths)
    actual = sequences.posterior(start, transition, weights[sequences.sources])

    expected_states = []
    expected_transitions = np.zeros((3, 3))
    for seq_weights in np.split(weights, lengths.cumsum()[:-1]):
        forward = [start * seq_weights[0]]
        backward = [np.ones(3)]
        for forward_weights, backward_weights in zip(
            seq_weights[1:], seq_weights[:0:-1]
        ):
            forward.append(forward[-1] @ transition * forward_weights)
            backward.insert(0, transition @ (backward_weights * backward[0]))
        forward, backward = np.array(forward), np.array(backward) / forward[-1].sum()
        expected_states.append(forward * backward)
        expected_transitions += transition * (
            forward[:-1].T @ (seq_weights * backward)[1:]
        )
    assert actual.states == pytest.approx(np.vstack(expected_states)[sequences.sources])
    assert actual.transitions == pytest.approx(expected_transitions)
