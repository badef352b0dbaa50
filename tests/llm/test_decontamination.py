"""Test the prefix-filtered join against a brute-force sliding-window comparison of every probe and document."""

import math
import re

import pytest

from starfit.llm import decontamination
from starfit.llm.decontamination import MatchRule, find_contamination
from tests.llm.corpora import (
    assert_records_equal,
    lower_ascii,
    make_edge_case_documents,
    generate_prose,
    records,
    run_concurrently,
    generate_words,
    create_partitioned_df,
)

QUESTION = generate_words("question", 30)
BENCHMARK = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[10:] + generate_words("answer", 5))),
    (3, "SOLO"),
    (4, "Straße\u00a0nbsp, 東京"),
    (5, "one two three four five six"),
    (6, "ha " * 20),
    (None, generate_prose("nameless", 60)),
    (7, None),
    (8, " ... "),
]
DOCS = [
    *make_edge_case_documents(),
    (1, ", ".join(QUESTION[:13]).title().replace("É", "é").replace("Ñ", "ñ"), "a"),
    (2, " ".join(QUESTION[:12]), "a"),
    (3, " ".join(generate_words(3, 247) + QUESTION[12:25]), "a"),
    (4, " ".join(QUESTION[12:25] + generate_words(4, 248)), "a"),
    (5, " ".join(QUESTION[:6] + ["changed"] + QUESTION[7:13]), "a"),
    (6, " ".join(QUESTION[:13][::-1]), "a"),
    (
        7,
        "two three four five six; one two three four five six one two three four five",
        "a",
    ),
]


def reference_contamination(text: str | None, rule: MatchRule) -> tuple:
    def extract_words(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(raw_text))

    words = extract_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, extract_words(item_text))
        for item_id, item_text in BENCHMARK
        if extract_words(item_text)
    ):
        for probe in {
            tuple(item_words[i : i + rule.window])
            for i in range(max(len(item_words) - rule.window + 1, 1))
        }:
            width, probe_words = min(rule.shingle, len(probe)), set(probe)
            offsets = range(len(probe) - width + 1)
            candidate_starts = {
                i - j
                for i, word in enumerate(words)
                if word in probe_words
                for j in range(len(probe))
                if probe[j] == word
            }
            for start in (
                start
                for start in candidate_starts
                if 0 <= start <= len(words) - len(probe)
            ):
                window = tuple(words[start : start + len(probe)])
                n_matching = sum(
                    probe[i : i + width] == window[i : i + width] for i in offsets
                )
                if n_matching >= math.ceil(rule.containment * len(offsets)):
                    hit_positions.update(range(start, start + len(probe)))
                    item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def check(actual: list[dict], docs: list[tuple], rule: MatchRule) -> None:
    for record in actual:
        record["hit"] = [
            position
            for span in record["hit_spans"]
            for position in range(span["start"], span["end"])
        ]
        assert record["n_hit"] == len(record["hit"])
    assert_records_equal(
        actual,
        "doc_id n_words hit item_ids contaminated",
        [(doc[0], *reference_contamination(doc[1], rule)) for doc in docs],
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_partitioned_df(spark, BENCHMARK, "item_id long, text string")


@pytest.fixture(scope="module")
def results(spark, benchmark):
    docs = create_partitioned_df(spark, DOCS).selectExpr(
        "*", "'old' AS n_words", "'old' AS n_hit"
    )
    return run_concurrently(
        spark,
        exact=lambda: records(find_contamination(docs, benchmark)),
        loose=lambda: records(
            find_contamination(docs, benchmark, MatchRule(containment=0.7))
        ),
        no_items=lambda: records(find_contamination(docs, benchmark.limit(0))),
        empty=lambda: records(
            find_contamination(create_partitioned_df(spark, []), benchmark)
        ),
    )


def test_exact_matching_agrees_with_sliding_window_reference(results):
    check(results["exact"], DOCS, MatchRule())
    is_contaminated = {
        record["doc_id"]: record["contaminated"] for record in results["exact"]
    }
    assert [is_contaminated[doc_id] for doc_id in range(1, 8)] == [
        True,
        False,
        True,
        False,
        False,
        False,
        True,
    ]


def test_fuzzy_matching_finds_matches_with_a_substituted_word(results):
    check(results["loose"], DOCS, MatchRule(containment=0.7))
    assert [
        record["n_hit"] for record in results["loose"] if record["doc_id"] == 5
    ] == [13]


def test_result_is_unchanged_when_benchmark_exceeds_prefilter_size_limit(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BYTES", 8)
    check(
        records(find_contamination(create_partitioned_df(spark, DOCS[-7:]), benchmark)),
        DOCS[-7:],
        MatchRule(),
    )


def test_prompt_shared_by_many_items_is_verified_once(spark, table, monkeypatch):
    prompt = " ".join(generate_words("prompt", 15))
    original_verify = decontamination._verified
    candidate_counts = []
    monkeypatch.setattr(
        decontamination,
        "_verified",
        lambda df: candidate_counts.append(df.count()) or original_verify(df),
    )
    docs = create_partitioned_df(
        spark,
        [
            (doc_id, f"{generate_prose(doc_id, 30)} {prompt} end", "a")
            for doc_id in range(50)
        ],
    )
    for n_items in (100, 400):
        items = table(
            [
                (item_id, f"{prompt} q{item_id} a{item_id}")
                for item_id in range(n_items)
            ],
            "item_id long, text string",
        )
        assert_records_equal(
            records(find_contamination(docs, items)),
            "n_hit item_ids",
            [(15, list(range(n_items)))] * 50,
        )
    assert candidate_counts == [3 * 50] * 2


def test_empty_tables(results):
    assert_records_equal(
        results["no_items"], "n_hit item_ids contaminated", [(0, [], False)] * len(DOCS)
    )
    assert results["empty"] == []


def test_rejects_shingle_larger_than_window():
    with pytest.raises(ValueError):
        MatchRule(window=2, shingle=3)
