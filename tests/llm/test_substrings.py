"""Tests for level-wise substring deduplication against a dict-based reference that indexes every window."""

import datetime
import random
import re

import numpy as np
import pytest

from starfit.llm import substrings, tables
from starfit.llm.exchange import Exchange
from starfit.llm.substrings import remove_repeated_passages, window_lengths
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

SOURCE_WORDS = generate_words("source", 120)
DOCS = [
    *make_edge_case_documents(),
    (1, " ".join(SOURCE_WORDS), "a"),
    (2, f" Kept\tas is.\n\n{'  '.join(SOURCE_WORDS[10:60])}\nAnd  this.\n", "a"),
    (3, " ".join(["49", *SOURCE_WORDS[10:59], "words"]), "a"),
    (4, " ".join([*SOURCE_WORDS[:55], "break", *SOURCE_WORDS[56:]]), "a"),
    (5, " ".join(SOURCE_WORDS[60:] + SOURCE_WORDS[:60]), "a"),
    (6, " ".join([*SOURCE_WORDS[30:55], "break", *SOURCE_WORDS[56:80]]), "a"),
    (1005, "ha " * 60, "a"),
]
# With a two-word vocabulary, short windows repeat frequently and long windows only occasionally.
RANDOM_DOCS = [
    (n // 2, " ".join(random.Random(n).choices("ab", k=n % 45)), "a")
    for n in range(120)
]


def reference_substring_dedup(docs: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(text: str | None) -> list[tuple]:
        words = tokenize_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text, _ in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: -doc[0]
    ):
        min_id_by_ngram.update(dict.fromkeys(get_ngrams(text), doc_id))

    def deduplicate(doc_id: int | None, text: str | None) -> tuple:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        return (
            doc_id,
            sorted(removed),
            [word for i, word in enumerate(tokenize_words(text)) if i not in removed],
        )

    return [deduplicate(doc_id, text) for doc_id, text, _ in docs]


@pytest.fixture(scope="module")
def results(spark):
    def run_dedup(rows: list[tuple], *args: int) -> list[dict]:
        return records(
            remove_repeated_passages(
                create_partitioned_df(spark, rows).selectExpr(
                    "*", "0 AS removed_spans"
                ),
                *args,
            )
        )

    return run_concurrently(
        spark,
        usual=lambda: run_dedup(DOCS),
        tiny_blocks=lambda: run_dedup(DOCS, 50, 10, 1),
        noise=lambda: run_dedup(RANDOM_DOCS, 11, 2, 300),
        two_hops=lambda: run_dedup(DOCS, 50, 10, 1, 1),
        noise_in_two_hops=lambda: run_dedup(RANDOM_DOCS, 11, 6, 300, 1),
        single_words=lambda: run_dedup(RANDOM_DOCS[:9], 1),
        empty=lambda: run_dedup([]),
    )


@pytest.mark.parametrize(
    "name, docs, window",
    [
        *((name, DOCS, 50) for name in ("usual", "tiny_blocks", "two_hops")),
        *((name, RANDOM_DOCS, 11) for name in ("noise", "noise_in_two_hops")),
        ("single_words", RANDOM_DOCS[:9], 1),
    ],
)
def test_removed_words_match_reference(results, name, docs, window):
    for record in results[name]:
        record["removed"] = [
            i
            for span in record["removed_spans"]
            for i in range(span["start"], span["end"])
        ]
        record["kept"] = tokenize_words(record["clean_text"])
        assert record["n_removed"] == len(record["removed"])
    assert_records_equal(
        results[name], "doc_id removed kept", reference_substring_dedup(docs, window)
    )


def test_preserves_whitespace_in_remaining_text(results):
    texts = {record["doc_id"]: record["clean_text"] for record in results["usual"]}
    assert [texts[doc_id] for doc_id in (2, 4, 5, 6, -5)] == [
        " Kept\tas is.\n\nAnd  this.\n",
        "break ",
        "",
        "",
        None,
    ]
    assert all(
        record["clean_text"] == record["text"]
        for record in results["usual"]
        if not record["n_removed"]
    )


def test_window_length_doubles_until_no_candidates_remain(spark, monkeypatch):
    assert window_lengths(50, 10) == [13, 25, 50]
    lengths, original_narrow = [], substrings._narrow
    monkeypatch.setattr(
        substrings,
        "_narrow",
        lambda df, level: lengths.append(level.length) or original_narrow(df, level),
    )
    remove_repeated_passages(
        create_partitioned_df(
            spark,
            [
                (doc_id, " ".join(generate_words(doc_id, 80)), "a")
                for doc_id in range(5)
            ],
        )
    )
    assert lengths == [13]


def test_shuffles_only_hashes_and_match_results(spark, monkeypatch):
    def materialize_spy(df, *args):
        plans.append(physical_plan(df))
        return original_materialize(df, *args)

    plans = []
    original_materialize = tables.materialize_bucketed
    monkeypatch.setattr(tables, "materialize_bucketed", materialize_spy)
    docs_df = spark.range(9, numPartitions=3).selectExpr(
        "id AS doc_id", f"'{' '.join(SOURCE_WORDS)}' AS text"
    )
    plans.append(physical_plan(remove_repeated_passages(docs_df)))
    shuffle_keys = [re.findall(r"Exchange .*?(\w+)#", plan) for plan in plans]
    assert shuffle_keys == [[], *[["block", "group"], []] * 3, []]


def test_exchange_packs_hashes_into_few_batches_for_any_bucket_count():
    hashes = np.sort(
        np.random.default_rng(0).integers(2**64, size=600_000, dtype=np.uint64)
    )
    for n_buckets in (200, 170_000, 17_000_000):
        exchange = Exchange.among(n_buckets, hashes.dtype)
        assert exchange.n_ranges * exchange.n_lanes >= n_buckets
        assert len(exchange.parcels(0, hashes, hashes)) < len(hashes) / 100


def test_preserves_passthrough_columns_of_any_type(spark):
    extra_columns = {
        "at": datetime.datetime(2001, 2, 3),
        "tags": {"a": [1.5, None]},
        "pair": (b"x", None),
        "day": None,
    }
    schema = "DOC_ID int, Text string, at timestamp, tags map<string, array<double>>, pair struct<a: binary, b: int>"
    docs_df = spark.createDataFrame(
        [(1, "one", *extra_columns.values())], f"{schema}, day date"
    )
    assert (
        remove_repeated_passages(docs_df).select(docs_df.columns).collect()
        == docs_df.collect()
    )


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []
