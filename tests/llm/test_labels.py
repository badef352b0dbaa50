"""Tests for bounded sampling of labelled documents, checked against a full sort by hash."""

import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from starfit.llm.labels import labelled_sample, prefilter_lowest_hashes
from tests.llm.corpora import create_partitioned_df


def sort_by_hash(ids: range) -> list[int]:
    def signed_hash(doc_id: int) -> int:
        return int.from_bytes(
            xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), 42), "big", signed=True
        )

    return sorted(ids, key=signed_hash)


@pytest.mark.parametrize("n_rows", [1, 300, 20_000, 50_000])
def test_prefilter_keeps_lowest_hashes_with_bounded_oversampling(spark, n_rows):
    candidate_ids = {
        row.id
        for row in prefilter_lowest_hashes(
            spark.range(20_000), xxhash64("id"), n_rows
        ).collect()
    }
    assert candidate_ids == set(sort_by_hash(range(20_000))[: len(candidate_ids)])
    assert min(n_rows, 20_000) <= len(candidate_ids) <= 2.3 * n_rows + 10


def test_samples_labelled_documents_with_lowest_hashes(spark):
    docs_df = create_partitioned_df(
        spark,
        [(doc_id, f"text {doc_id}", "a") for doc_id in range(300)]
        + [(None, "nameless", "a")],
    )
    labels_df = create_partitioned_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(100, 400)] + [(None, 1)],
        "doc_id long, toxic int",
    )
    with labelled_sample(docs_df, labels_df, "toxic", 25) as sample_df:
        actual = sorted(map(tuple, sample_df.collect()))
    assert actual == [
        (doc_id, f"text {doc_id}", doc_id % 2)
        for doc_id in sorted(sort_by_hash(range(100, 300))[:25])
    ]
