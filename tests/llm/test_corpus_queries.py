"""Tests for the built-in corpus queries on the smallest realistic dataset."""

import html
import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starfit.concurrency import map_concurrently
from starfit.llm import queries
from starfit.llm.pieces import PieceModel
from starfit.llm.tables import SCHEMAS, read_table
from starfit.queries import get_query_sql
from tests.llm.corpora import assert_records_equal, lower_ascii, sha256, tokenize_words
from tests.llm.test_simhash import reference_near_duplicate_groups, reference_simhash
from tests.support import assert_tables_equal, run_queries_concurrently

WITH_SQL = (
    "line_quality_rules",
    "url_verdicts",
    "benchmark_overlap",
    "repeated_passages",
)
MODEL_QUERIES = ("language_model_scores", "quality_scores", "toxicity_scores")
OTHER_QUERIES = ("simhash_groups", "piece_round_trip", "shuffled_shards", "main_text")


@pytest.fixture(scope="module")
def results(spark, standard):
    return run_queries_concurrently(
        spark,
        {
            name: getattr(queries, name)
            for name in WITH_SQL + MODEL_QUERIES + OTHER_QUERIES
        },
        standard,
    )


@pytest.fixture(scope="module")
def column(standard):
    """Return a function that reads a table column into a dict keyed by the table's ID column."""

    def read_column(table: str, name: str) -> dict:
        arrow_table = pq.read_table(f"{standard}/{table}.parquet")
        return dict(
            zip(arrow_table.column(0).to_pylist(), arrow_table[name].to_pylist())
        )

    return read_column


def is_held_out(doc_id: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == 2


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, standard, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{standard}/{table}.parquet'"
            )
        assert_tables_equal(
            results[name],
            pa.table(connection.sql(get_query_sql(getattr(queries, name)))),
        )


def test_shards_contain_each_document_exactly_once(results, column):
    actual = results["shuffled_shards"].to_pylist()
    texts = column("documents", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_records_equal(actual, "doc_id size text_crc32 law grown_shard", expected)
    assert_records_equal(
        actual, "shard slot", [(index % 8, index // 8) for index in range(len(texts))]
    )


def test_round_trip_digests_match_reference_tokenizer(spark, results, column):
    texts = column("documents", "text")
    tokenizer = PieceModel.load(spark).processor()
    encoded = {doc_id: tokenizer.encode(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in encoded.items()
    ]
    assert_records_equal(
        results["piece_round_trip"].to_pylist(),
        "doc_id n_tokens ids_sha256 decoded_sha256",
        expected,
    )


def test_simhash_groups_match_all_pairs_comparison(results, column):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in column("documents", "text").items()
    }
    group_by_fingerprint = {
        value: group
        for group in reference_near_duplicate_groups(set(fingerprints.values()))
        for value in group
    }
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in group_by_fingerprint[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert_records_equal(
        results["simhash_groups"].to_pylist(),
        "doc_id fingerprint component_id",
        expected,
    )


def test_quality_is_predicted_for_held_out_documents(results, column):
    actual = results["quality_scores"].to_pylist()
    labels = column("labels", "quality")
    assert_records_equal(
        actual,
        "doc_id held_out",
        [(doc_id, is_held_out(doc_id, 4)) for doc_id in column("documents", "text")],
    )
    test_records = [
        record for record in actual if record["held_out"] and record["doc_id"] in labels
    ]
    assert (
        np.mean(
            [record["predicted"] == labels[record["doc_id"]] for record in test_records]
        )
        >= 0.9
    )
    assert {record["predicted"] for record in actual if record["held_out"]} == {0, 1}


def test_every_document_has_a_toxicity_probability(results, column):
    actual = results["toxicity_scores"].to_pylist()
    assert_records_equal(
        actual,
        "doc_id held_out",
        [(doc_id, is_held_out(doc_id, 4)) for doc_id in column("documents", "text")],
    )
    assert all(
        0 <= record["score"] <= 1 and record["predicted"] == (record["score"] >= 0.3)
        for record in actual
    )


def test_toxicity_is_predicted_for_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = read_table(spark, data_dir, "labels")
    test_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    accuracy, recall = test_df.selectExpr(
        "avg(INT(predicted = toxic))", "avg(IF(toxic = 1, predicted, NULL))"
    ).first()
    assert accuracy >= 0.95 and recall >= 0.8


def test_held_out_labels_do_not_leak_into_training(spark, standard, tmp_path):
    def flip_held_out_labels(row: dict) -> dict:
        return row | {
            name: row[name] ^ is_held_out(row["doc_id"], 4)
            for name in ("quality", "toxic")
        }

    def fit_model_params(data_dir: str) -> list[float]:
        quality = queries.train_quality_model(spark, data_dir)
        toxicity = queries.train_toxicity_model(spark, data_dir)
        return [*quality.weights, toxicity.intercept, toxicity.slope, toxicity.law.rate]

    labels = pq.read_table(f"{standard}/labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(
            [*map(flip_held_out_labels, labels.to_pylist())], labels.schema
        ),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{standard}/documents.parquet"), tmp_path / "documents.parquet"
    )
    original_params, flipped_params = map_concurrently(
        spark, fit_model_params, [standard, str(tmp_path)]
    )
    assert original_params == flipped_params


def test_main_text_matches_article_element(results, column):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<h1>|<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, block_texts))

    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in column("pages", "html").items()
    ]
    assert_records_equal(
        results["main_text"].to_pylist(), "page_id text n_chars", expected
    )


def test_language_model_trains_without_held_out_fold_and_beats_baseline_on_it(
    results, column
):
    actual = results["language_model_scores"].to_pylist()
    tokens = {
        doc_id: [*tokenize_words(lower_ascii(text)), None]
        for doc_id, text in column("documents", "text").items()
    }
    counts = Counter(
        token
        for doc_id in tokens
        if not is_held_out(doc_id, 7)
        for token in tokens[doc_id]
    )
    expected = [
        (
            doc_id,
            is_held_out(doc_id, 7),
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        for doc_id, doc_tokens in tokens.items()
    ]
    assert_records_equal(
        actual, "doc_id held_out n_tokens n_known train_tokens", expected
    )
    assert (
        sum(
            record["score"] - record["base_score"]
            for record in actual
            if record["held_out"]
        )
        > 0
    )
