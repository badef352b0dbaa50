"""Tests for per-document quality rules and per-host boilerplate line removal."""

import random
import re
from collections import Counter

import pytest

from starfit.llm.line_frequency import LineThresholds, remove_frequent_lines
from starfit.llm.packing import BLOCK_BYTES
from starfit.llm.text_rules import apply_text_rules
from tests.llm.corpora import (
    assert_records_equal,
    make_edge_case_documents,
    records,
    run_concurrently,
    generate_words,
    create_partitioned_df,
    tokenize_words,
)
from tests.support import physical_plan

CONTENT_LINE = (
    "A line of its own that is a good deal longer than all of the boilerplate around it"
)
# Each case is (doc_id, text, host, expected removed line indices, expected depleted flag).
CASES = [
    (1, f"Page 1 of 20\n{CONTENT_LINE} a\n\n---", "shop", [0], False),
    (2, f"{CONTENT_LINE} b\n  PAGE 17, of 300!\n\n---", "shop", [1], False),
    (3, "page 2 of 2\nShort\npage 2 of 2\n\n---", "shop", [0, 2], True),
    (4, "Page 5 of 6", "shop", [0], True),
    (5, "Page 1 of 20", "blog", [], False),
    (6, "Twice\nTwice\nTwice\nTwice", "shop", [], False),
    *[(7, "Twice", "shop", [], False)] * 3,
    (8, f"Hello\n{CONTENT_LINE} c", None, [0], False),
    (8, f"{CONTENT_LINE} d\nHello", None, [1], False),
    (None, "Hello", None, [0], True),
    (None, "Hello", "blog", [], False),
    (9, None, "shop", [], False),
    (10, "", "shop", [], False),
    (
        11,
        "\n".join(["Page 3 of 4", CONTENT_LINE] * 3000),
        "shop",
        list(range(0, 6000, 2)),
        False,
    ),
]


@pytest.fixture(scope="module")
def results(spark):
    docs_df = create_partitioned_df(spark, [case[:3] for case in CASES])
    banner_docs = [
        (doc_id, "Banner" if doc_id < 3 else "ab"[doc_id % 2] * doc_id, "small")
        for doc_id in range(5)
    ]
    banner_docs += [
        (doc_id, "Banner" if doc_id < 103 else "c" * doc_id, "large")
        for doc_id in range(100, 130)
    ]
    return run_concurrently(
        spark,
        measured=lambda: records(
            apply_text_rules(
                create_partitioned_df(spark, make_edge_case_documents()).selectExpr(
                    "*", "'' AS n_words"
                )
            )
        ),
        by_count=lambda: records(
            remove_frequent_lines(
                docs_df.selectExpr("*", "0 AS removed_lines"),
                limits=LineThresholds(2, max_host_share=1),
            )
        ),
        by_share=lambda: records(
            remove_frequent_lines(
                create_partitioned_df(spark, banner_docs),
                limits=LineThresholds(50, 0.5, 3),
            )
        ),
        empty=lambda: records(
            apply_text_rules(remove_frequent_lines(create_partitioned_df(spark, [])))
        ),
    )


def reference_quality_metrics(text: str | None) -> tuple:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(windows)
    n_repeated = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_text_rules_match_reference(results):
    expected = [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text, _ in make_edge_case_documents()
    ]
    columns = (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
    )
    assert_records_equal(results["measured"], columns, expected)


def test_removes_lines_above_per_host_document_frequency_threshold(results):
    assert_records_equal(
        results["by_count"], "doc_id text source removed_lines depleted", CASES
    )


def test_remaining_lines_are_unchanged(results):
    for record in results["by_count"]:
        removed, lines = set(record["removed_lines"]), (record["text"] or "").split(
            "\n"
        )
        assert record["clean_text"] == "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )


def test_share_threshold_is_relative_to_host_size(results):
    assert sorted(
        record["doc_id"] for record in results["by_share"] if record["depleted"]
    ) == [0, 1, 2]


@pytest.mark.parametrize("block_bytes", [500, BLOCK_BYTES])
def test_removed_lines_match_reference(spark, block_bytes):
    def normalize_lines(text: str | None) -> list[str]:
        lines = (text or "").lower().split("\n")
        return [
            re.sub("[0-9]+", "0", " ".join(re.findall(r"[^\W_]+", line)))
            for line in lines
        ]

    rng = random.Random(0)
    line_pool = [
        f"{word} {n}{'!' * n}" for word in generate_words("lines", 60) for n in (1, 22)
    ]
    texts = (
        "\n".join(rng.choices(line_pool, [1 / (rank + 1) for rank in range(120)], k=5))
        for _ in range(400)
    )
    docs = [
        (n // 2, text.upper() if n % 7 else text, rng.choice("aaab"))
        for n, text in enumerate(texts)
    ]
    docs += make_edge_case_documents()
    line_counts = Counter(
        (host, line)
        for _, text, host in set(docs)
        for line in set(normalize_lines(text)) - {""}
    )
    host_sizes = Counter(
        host for _, text, host in set(docs) if any(normalize_lines(text))
    )
    frequent_lines = {
        key
        for key, n in line_counts.items()
        if n > 20 or (n >= 4 and n > 0.1 * host_sizes[key[0]])
    }
    expected = [
        (
            *doc,
            [
                n
                for n, line in enumerate(normalize_lines(doc[1]))
                if (doc[2], line) in frequent_lines
            ],
        )
        for doc in docs
    ]
    actual = records(
        remove_frequent_lines(
            create_partitioned_df(spark, docs),
            limits=LineThresholds(20, 0.1, 4),
            block_bytes=block_bytes,
        )
    )
    assert_records_equal(actual, "doc_id text source removed_lines", expected)


def test_documents_join_removed_lines_without_shuffle(spark):
    docs_df = create_partitioned_df(
        spark, [case[:3] for case in CASES], "doc_id long, text string, Site string"
    )
    plan = physical_plan(remove_frequent_lines(docs_df, host="Site"))
    assert "Join" in plan and "Exchange" not in plan


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []
