"""Tests for the Feistel permutation and the shard assignment built on it."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col

from starfit.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpora import (
    assert_records_equal,
    make_edge_case_documents,
    records,
    run_concurrently,
    create_partitioned_df,
)
from tests.support import physical_plan

DOCS = [
    *make_edge_case_documents(),
    *((doc_id, f"text {doc_id % 50}", "c") for doc_id in range(300)),
    *[(7, "again", "c")] * 150,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("shards")


@pytest.fixture(scope="module")
def results(spark, folder):
    docs_df = create_partitioned_df(spark, DOCS).selectExpr(
        "*", "'old' AS slot", "'old' AS row_number"
    )
    return run_concurrently(
        spark,
        written=lambda: records(write_shards(docs_df, f"{folder}/full", 8)),
        stored_otherwise=lambda: records(
            assign_shards(
                create_partitioned_df(spark, DOCS[::-1]).repartition(5, "text"), 8
            )
        ),
        other_seed=lambda: records(assign_shards(docs_df, 8, seed=1)),
        one=lambda: records(assign_shards(create_partitioned_df(spark, DOCS[:1]), 8)),
        empty=lambda: records(
            write_shards(create_partitioned_df(spark, []), f"{folder}/empty", 8)
        ),
    )


@pytest.mark.parametrize("n_rows", [1, 2, 5, 64, 65, 1000])
def test_permutation_is_bijective_and_invertible(spark, n_rows):
    permutation = Permutation(n_rows, seed=3)
    permuted_df = spark.range(n_rows, numPartitions=1).withColumn(
        "position", permutation.position(col("id"))
    )
    actual = (
        permuted_df.withColumn("back", permutation.row_number(col("position")))
        .toArrow()
        .to_pydict()
    )
    assert sorted(actual["position"]) == actual["id"] == actual["back"]
    assert not any(
        keyword in physical_plan(permuted_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_permutation_supports_row_counts_beyond_32_bits(spark):
    permutation = Permutation(10**13 + 7)
    permuted_df = spark.range(10**13, 10**13 + 7).withColumn(
        "position", permutation.position(col("id"))
    )
    assert (
        permuted_df.where(permutation.row_number(col("position")) == col("id")).count()
        == 7
    )


def test_slots_are_unique_and_shard_sizes_differ_by_at_most_one(results):
    assert_records_equal(results["written"], "doc_id text source", DOCS)
    assert_records_equal(
        results["written"],
        "shard slot",
        [(position % 8, position // 8) for position in range(len(DOCS))],
    )


def reference_shuffle_position(index: int, n_rows: int, seed: int) -> int:
    n_bits = (n_rows - 1).bit_length()
    half_masks = [2 ** (n_bits // 2) - 1, 2**n_bits - 2 ** (n_bits // 2)]
    for round_index in range(8):
        round_hash = 42
        for value, n_bytes in (
            (seed, 8),
            (round_index, 4),
            (index & half_masks[round_index % 2], 8),
        ):
            round_hash = xxhash.xxh64_intdigest(
                value.to_bytes(n_bytes, "little"), round_hash
            )
        index ^= round_hash & half_masks[1 - round_index % 2]
    return index if index < n_rows else reference_shuffle_position(index, n_rows, seed)


@pytest.mark.parametrize("name, seed", [("written", 0), ("other_seed", 1)])
def test_shard_and_slot_match_reference_feistel_permutation(results, name, seed):
    def sort_key(doc: tuple) -> tuple:
        content_hash = int.from_bytes(
            xxhash.xxh64_digest((doc[1] or "").encode(), 42), "big", signed=True
        )
        return doc[0] is not None, doc[0], content_hash

    assignments = (
        divmod(reference_shuffle_position(index, len(DOCS), seed), 8)
        for index in range(len(DOCS))
    )
    expected = [
        (*doc[:2], *assignment)
        for doc, assignment in zip(sorted(DOCS, key=sort_key), assignments)
    ]
    assert_records_equal(results[name], "doc_id text slot shard", expected)


def test_shuffle_depends_on_seed_but_not_input_order_or_partitioning(results):
    def get_assignments(rows: list[dict]) -> set[tuple]:
        return {
            (record["doc_id"], record["text"], record["shard"], record["slot"])
            for record in rows
        }

    assert get_assignments(results["written"]) == get_assignments(
        results["stored_otherwise"]
    )
    assert (
        len(
            get_assignments(results["written"]) & get_assignments(results["other_seed"])
        )
        < len(DOCS) / 4
    )


def test_slots_are_uncorrelated_with_row_numbers(results):
    row_numbers, slots = (
        [record[column] for record in results["written"]]
        for column in ("row_number", "slot")
    )
    assert abs(np.corrcoef(row_numbers, slots)[0, 1]) < 0.15


def test_shard_files_are_sorted_by_slot(results, folder):
    for shard in range(8):
        files = sorted(folder.glob(f"full/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.read_table(file, columns=["slot"])["slot"].to_pylist()
        ]
        assert slots == list(range(len(DOCS[shard::8])))


def test_handles_single_row_and_empty_input(results):
    assert_records_equal(results["one"], "shard slot", [(0, 0)])
    assert results["empty"] == []
