"""Tests for periodic run detection against a brute-force search over all lags. The repetitive texts are synthetic."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from starfit.llm import periodic_runs
from starfit.llm.periodic_runs import RunRule, collapse_runs
from starfit.llm.queries import describe_runs
from starfit.llm.words import Words
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_records_equal,
    make_edge_case_documents,
    records,
    sha256,
    generate_words,
    create_partitioned_df,
    tokenize_words,
)
from tests.support import physical_plan

SUMMARY_COLUMNS = (
    "doc_id n_runs start length period exponent_milli runs_sha256 collapsed_sha256"
)


def brute_force_runs(
    words: list[str], min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for lag in range(1, len(words) // min_repeats + 1):
        starts, ends = (
            np.flatnonzero(np.diff(np.pad(codes[lag:] == codes[:-lag], 1)))
            .reshape(-1, 2)
            .T
        )
        long_enough = ends + lag - starts >= max(min_words, min_repeats * lag)
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            period_by_span.setdefault((start, end + lag - start), lag)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words: list[str], runs: list[tuple]) -> list[str]:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_positions]


def reference_summary(doc_id: int | None, words: list[str]) -> tuple:
    runs = brute_force_runs(words)
    top_run = min(
        runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    summary = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    return (
        doc_id,
        len(runs),
        *summary,
        sha256(serialized_runs),
        sha256(" ".join(reference_collapse_runs(words, runs))),
    )


def fibonacci_word(n_steps: int) -> str:
    previous, word = "a", "ab"
    for _ in range(n_steps):
        previous, word = word, word + previous
    return word


def nested_loops(seed: int) -> list[str]:
    rng, words = random.Random(seed), []
    while len(words) < 250:
        unit = (
            rng.choices("abc", k=rng.randint(0, 6))
            + words
            + rng.choices("abc", k=rng.randint(1, 6))
        )
        words = unit * rng.randint(1, 5) + unit[: rng.randrange(len(unit))]
    return words


def make_periodic_words(period: int, length: int) -> list[str]:
    return [f"w{i % period}" for i in range(length)]


EDGE_PERIODS = (1, 7, 8, 9, 16, 17, 34, 35, 70, 71, 900)
TEXTS = [
    *(
        make_periodic_words(period, max(24, 3 * period) - n_missing)
        for period in EDGE_PERIODS
        for n_missing in (0, 1)
    ),
    [
        "before",
        *make_periodic_words(2, 30),
        "between",
        *make_periodic_words(3, 45),
        *make_periodic_words(2, 30),
    ],
    list(("a" * 40 + "b") * 4),
    list(fibonacci_word(14)),
    generate_words(1, 100) * 2,
    *map(nested_loops, range(120)),
]
DOCS = make_edge_case_documents() + [
    (doc_id, " ".join(words), "a") for doc_id, words in enumerate(TEXTS)
]


@pytest.mark.parametrize(
    "rule", [RunRule(), RunRule(1, 3), RunRule(100, 3), RunRule(6, 5)], ids=str
)
def test_runs_and_collapsed_text_match_brute_force(spark, rule):
    actual = records(
        collapse_runs(
            create_partitioned_df(spark, DOCS).selectExpr(
                "*", "0 AS runs", "0 AS n_removed"
            ),
            rule,
        )
    )
    assert_records_equal(actual, "doc_id text source", DOCS)
    for record in actual:
        words = tokenize_words(record["text"])
        runs = brute_force_runs(words, rule.min_words, rule.min_repeats)
        assert [tuple(run.values()) for run in record["runs"]] == runs
        assert tokenize_words(record["clean_text"]) == reference_collapse_runs(
            words, runs
        )
        assert record["n_removed"] == len(words) - len(
            reference_collapse_runs(words, runs)
        )
        assert runs or record["clean_text"] == record["text"]


def test_describe_runs_reports_first_run_with_highest_exponent(spark):
    expected = [
        reference_summary(doc_id, tokenize_words(text)) for doc_id, text, _ in DOCS
    ]
    assert_records_equal(
        describe_runs(create_partitioned_df(spark, DOCS)).toArrow().to_pylist(),
        SUMMARY_COLUMNS,
        expected,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    (record,) = records(
        collapse_runs(
            create_partitioned_df(
                spark, [(1, "So:\n" + "go\ton " * 12 + "\nThe  end.", "a")]
            )
        )
    )
    assert record["clean_text"] == "So:\ngo\ton The  end."


def test_long_run_has_at_most_one_seed_per_word_and_is_extended_once(monkeypatch):
    words = Words.split(pa.array(["ha ho " * 100_000]))
    calls = []
    original_extend = periodic_runs._extend
    monkeypatch.setattr(
        periodic_runs,
        "_extend",
        lambda *args: calls.append(1) or original_extend(*args),
    )
    assert periodic_runs._find_runs(words, RunRule()).to_pylist() == [
        [{"start": 0, "length": 200_000, "period": 2}]
    ]
    assert len(calls) == 1
    assert (
        len(list(periodic_runs._find_seeds(words, np.arange(200_000) % 2, RunRule())))
        < 200_000
    )


def test_texts_are_searched_once_and_not_shuffled(table):
    plan = physical_plan(
        describe_runs(table([(1, "x", "a")], DOCS_SCHEMA)).where("n_runs > 0")
    )
    assert plan.count("find_runs(") == 1 and "Exchange" not in plan


def test_empty_input_returns_no_rows(spark):
    assert records(collapse_runs(create_partitioned_df(spark, []))) == []


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError):
        RunRule(min_repeats=2)
