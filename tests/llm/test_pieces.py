"""Tests for encoding via the chunk lookup table, checked against SentencePiece run on whole texts."""

import random

import pytest
from pyspark.sql.functions import col

from starfit.llm.pieces import PieceModel, count_chunks, decode, encode, encode_chunks
from starfit.llm.queries import tokenize_round_trip as digest_round_trip
from tests.llm.corpora import (
    assert_records_equal,
    make_edge_case_documents,
    records,
    sha256,
    run_concurrently,
    create_partitioned_df,
)
from tests.support import physical_plan

# Spaces, markers and line breaks, combined at random to exercise every kind of chunk boundary.
_TEXT_FRAGMENTS = [
    *"  ▁\n\taé😀ﬁ\ufffd",
    "  ",
    " " * 19,
    "\r\n",
    ";\r",
    "the",
    "<s>",
    "<0x41>",
]
DOCS = [
    *make_edge_case_documents(),
    *(
        (
            doc_id,
            "".join(random.Random(doc_id).choices(_TEXT_FRAGMENTS, k=doc_id % 25)),
            "c",
        )
        for doc_id in range(400)
    ),
]


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel.load(spark)


@pytest.fixture(scope="module")
def results(spark, model):
    def round_trip(rows: list[tuple], *broadcast_limit: int, **kwargs) -> list[dict]:
        encoded_df = encode(
            create_partitioned_df(spark, rows).selectExpr("*", "'old' AS ids"),
            model,
            *broadcast_limit,
            **kwargs
        )
        return records(encoded_df.withColumn("decoded", decode(col("ids"), model)))

    return run_concurrently(
        spark,
        usual=lambda: round_trip(DOCS),
        few_broadcast=lambda: round_trip(DOCS, 20),
        none_broadcast=lambda: round_trip(DOCS, 0),
        in_one_step=lambda: records(
            encode(
                create_partitioned_df(spark, DOCS).selectExpr("*", "0 AS decoded"),
                model,
                decoding=True,
            )
        ),
        tiny_blocks=lambda: round_trip(DOCS, 20, block_bytes=40),
        without_text=lambda: round_trip(DOCS, keep_text=False),
        wordless=lambda: round_trip([(1, None, "a"), (2, "", "a")]),
        digests=lambda: digest_round_trip(create_partitioned_df(spark, DOCS), model)
        .toArrow()
        .to_pylist(),
        empty=lambda: round_trip([]),
    )


@pytest.mark.parametrize(
    "route",
    [
        "usual",
        "few_broadcast",
        "none_broadcast",
        "in_one_step",
        "tiny_blocks",
        "without_text",
    ],
)
def test_ids_and_decoded_text_match_sentencepiece(results, model, route):
    processor = model.processor()
    encoded = [(doc_id, processor.encode(text or "")) for doc_id, text, _ in DOCS]
    assert_records_equal(
        results[route],
        "doc_id ids decoded",
        [(doc_id, ids, processor.decode(ids)) for doc_id, ids in encoded],
    )


def test_decode_restores_text_except_literal_space_markers(results):
    assert all(
        record["decoded"] == (record["text"] or "").replace("▁", " ")
        for record in results["usual"]
    )


def test_digest_is_sha256_of_comma_separated_ids(results, model):
    processor = model.processor()
    expected = [
        (doc_id, sha256(",".join(map(str, processor.encode(text or "")))))
        for doc_id, text, _ in DOCS
    ]
    assert_records_equal(results["digests"], "doc_id ids_sha256", expected)


def test_keep_text_false_drops_text_column(results):
    assert set(results["usual"][0]) - set(results["without_text"][0]) == {"text"}


def test_corpus_without_chunks_encodes_to_empty_ids(results):
    assert_records_equal(
        results["wordless"], "doc_id text ids", [(1, None, []), (2, "", [])]
    )


def test_ids_are_joined_to_documents_without_shuffle(spark, model):
    plan = physical_plan(encode(create_partitioned_df(spark, DOCS[-20:]), model))
    assert "Join" in plan and "Exchange" not in plan


def test_chunk_table_has_one_row_per_distinct_chunk(spark, model):
    docs_df = create_partitioned_df(spark, [(1, "to be  to\nbe ", "a"), (2, "be", "a")])
    chunk_rows = (
        encode_chunks(count_chunks(docs_df, model), model).toArrow().to_pylist()
    )
    assert [record["ids"] for record in chunk_rows if record["n"] == 2] == [
        model.processor().encode("be")
    ]
    assert_records_equal(
        chunk_rows,
        "word n",
        [("▁to", 1), ("▁be", 2), ("▁▁to", 1), ("\nbe", 1), ("▁", 1)],
    )


def test_null_and_empty_ids_decode_to_empty_string(table, model):
    ids_df = table(
        [(None,), ([],), ([None, *model.processor().encode("kept")],)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(decode(col("ids"), model)).collect()] == [
        "",
        "",
        "kept",
    ]


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []
