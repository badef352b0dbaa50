"""Tests for SimHash fingerprints, near-duplicate edges and connected components against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starfit.llm.components import connected_components
from starfit.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpora import (
    assert_records_equal,
    lower_ascii,
    make_edge_case_documents,
    records,
    run_concurrently,
    generate_words,
    create_partitioned_df,
    tokenize_words,
)

ORIGINAL_WORDS = generate_words("original", 600)
DOCS = [
    *make_edge_case_documents(),
    *(
        (n, " ".join(generate_words("drift", n) + ORIGINAL_WORDS[n:]), "c")
        for n in range(0, 120, 3)
    ),
    (500, "Two WORDS", "c"),
    (501, "two\n\twords ", "c"),
]


def reference_simhash(text: str | None) -> int:
    words = tokenize_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hash_counts = Counter(
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles
    )
    return sum(
        (2 * sum(n for h, n in hash_counts.items() if h >> bit & 1) > len(shingles))
        << bit
        for bit in range(64)
    )


def groups(nodes, edges) -> set[frozenset]:
    group_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in group_by_node[left]:
            merged = group_by_node[left] | group_by_node[right]
            group_by_node.update(dict.fromkeys(merged, merged))
    return set(group_by_node.values())


def reference_near_duplicate_groups(fingerprints: set[int]) -> set[frozenset]:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= 4
    )
    return groups(fingerprints, edges)


def make_clustered_fingerprints() -> list[int]:
    """Generate one dense cluster and many pairs on either side of the Hamming distance threshold."""
    rng = random.Random(0)

    def random_bit_mask(n_bits: int, width: int = 64) -> int:
        return sum(1 << bit for bit in rng.sample(range(width), n_bits))

    centers = [rng.getrandbits(64) for _ in range(150)]
    values = {
        *centers,
        *(center ^ random_bit_mask(rng.randint(3, 5)) for center in centers),
    }
    values |= {
        centers[0] ^ random_bit_mask(rng.randint(1, 7), width=24) for _ in range(300)
    }
    return np.array(sorted(values), np.uint64).view(np.int64).tolist()


@pytest.fixture(scope="module")
def results(spark, table):
    docs_df = create_partitioned_df(spark, DOCS).selectExpr("*", "'old' AS fingerprint")
    fingerprints_df = table(zip(make_clustered_fingerprints()), "fingerprint long")
    edges_df = table(
        [*zip(range(12), range(1, 13)), (40, 30), (50, 40), (30, 50), (60, 60)],
        "left long, right long",
    )
    return run_concurrently(
        spark,
        grouped=lambda: records(group_near_duplicates(docs_df)),
        kept=lambda: records(drop_near_duplicates(docs_df)),
        empty=lambda: records(drop_near_duplicates(create_partitioned_df(spark, []))),
        five_blocks=lambda: find_near_duplicate_edges(
            fingerprints_df, 4, n_blocks=5
        ).collect(),
        eight_blocks=lambda: find_near_duplicate_edges(
            fingerprints_df, 4, n_blocks=8
        ).collect(),
        small_pieces=lambda: find_near_duplicate_edges(
            fingerprints_df, 4, piece_size=16
        ).collect(),
        chain=lambda: dict(connected_components(edges_df).collect()),
        chain_in_pieces=lambda: dict(
            connected_components(
                edges_df.repartition(6, "left"), edges_per_task=3
            ).collect()
        ),
    )


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text, _ in DOCS]
    group_by_fingerprint = {
        value: group
        for group in reference_near_duplicate_groups(set(fingerprints))
        for value in group
    }

    def min_doc_id(group: frozenset) -> int | None:
        return min(
            (
                doc[0]
                for doc, value in zip(DOCS, fingerprints)
                if value in group and doc[0] is not None
            ),
            default=None,
        )

    return [
        (
            doc[0],
            value,
            min_doc_id(group_by_fingerprint[value]),
            group_by_fingerprint[value],
        )
        for doc, value in zip(DOCS, fingerprints)
    ]


def test_fingerprints_and_components_match_all_pairs_reference(results, expected):
    actual = [
        record | {"fingerprint": record["fingerprint"] % 2**64}
        for record in results["grouped"]
    ]
    assert_records_equal(
        actual, "doc_id fingerprint component_id", [row[:3] for row in expected]
    )
    assert any(
        (left ^ right).bit_count() > 4
        for *_, group in expected
        for left, right in combinations(group, 2)
    )


def test_keeps_exactly_one_unchanged_row_per_component(results, expected):
    min_id_by_group = {group: min_id for _, _, min_id, group in expected}
    assert_records_equal(
        results["kept"],
        "doc_id fingerprint",
        [(min_id, "old") for min_id in min_id_by_group.values()],
    )
    assert all(
        (record["doc_id"], record["text"], record["source"]) in DOCS
        for record in results["kept"]
    )


def test_keeps_one_copy_of_duplicated_representative_row(spark):
    docs = [(1, "the same again", "a")] * 40 + [
        (2, "the same again", "a"),
        (3, "something else entirely", "a"),
    ]
    assert_records_equal(
        records(drop_near_duplicates(create_partitioned_df(spark, docs))),
        "doc_id",
        [(1,), (3,)],
    )


@pytest.mark.parametrize("layout", ["five_blocks", "eight_blocks", "small_pieces"])
def test_connectivity_is_independent_of_blocking_parameters(results, layout):
    assert groups(
        make_clustered_fingerprints(), results[layout]
    ) == reference_near_duplicate_groups(set(make_clustered_fingerprints()))


def test_dense_cluster_is_not_expanded_into_all_pairs(results):
    assert len(results["five_blocks"]) < 4 * len(make_clustered_fingerprints())


@pytest.mark.parametrize("layout", ["chain", "chain_in_pieces"])
def test_connected_components_handles_long_chains(results, layout):
    assert results[layout] == dict.fromkeys(range(13), 0) | {30: 30, 40: 30, 50: 30}


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []
