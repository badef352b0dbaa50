"""End-to-end tests for the corpus pipeline on synthetic documents with injected defects."""

import os
from pathlib import Path

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from starfit.llm.pieces import DEFAULT_MODEL, PieceModel
from starfit.llm.tables import SCHEMAS
from starfit.sources.snapshots import open_latest_snapshot
from tests.llm.corpora import (
    assert_records_equal,
    make_edge_case_documents,
    generate_prose,
    run_concurrently,
    create_partitioned_df,
    tokenize_words,
)

PASSAGE = generate_prose("passage", 60)
QUESTION = generate_prose("question", 30)
CLEAN_TEXTS = {doc_id: generate_prose(doc_id, 150) for doc_id in range(40)} | {
    40: f"{generate_prose(40, 150)}\n{PASSAGE}",
    41: generate_prose(41, 3000),
}
JUNK_TEXTS = {
    doc_id: generate_prose(doc_id, 80).replace(" ", "$$$ ") for doc_id in range(50, 65)
}
INJECTED_TEXTS = {
    70: CLEAN_TEXTS[3],
    71: f"{CLEAN_TEXTS[41]} Postscript.",
    72: f"{generate_prose(72, 150)}\n{PASSAGE}",
    73: PASSAGE,
    74: f"{generate_prose(74, 150)}\n{QUESTION}",
}
STAGE_NAMES = [name for name, _ in STAGES]


def to_document_rows(rows) -> list[tuple]:
    return [
        (doc_id, text, None, "a", text and len(text) or None)
        for doc_id, text, *_ in rows
    ]


TABLES = {
    "documents": to_document_rows((CLEAN_TEXTS | JUNK_TEXTS | INJECTED_TEXTS).items()),
    "labels": [
        (doc_id, int(doc_id in CLEAN_TEXTS), 0)
        for doc_id in CLEAN_TEXTS | JUNK_TEXTS
        if doc_id % 5
    ],
    "benchmark": [(1, QUESTION)],
}
UPPERCASE_TEXTS = {
    doc_id: generate_prose(doc_id, 80).upper() for doc_id in range(80, 100)
}
# Per table: the rows appended between runs, and the number of leading stages that do not depend on that table.
INCREMENTAL_INPUTS = {
    "documents": (
        to_document_rows(
            [
                (100, generate_prose(100, 150)),
                (101, CLEAN_TEXTS[5]),
                *UPPERCASE_TEXTS.items(),
            ]
        ),
        0,
    ),
    "benchmark": ([(2, CLEAN_TEXTS[7])], 3),
    "labels": ([(doc_id, 0, 0) for doc_id in UPPERCASE_TEXTS], 0),
}


@pytest.fixture(scope="module")
def write_tables(table, tmp_path_factory):
    def write(tables: dict[str, list], folder: str | None = None) -> str:
        folder = folder or str(tmp_path_factory.mktemp("corpus"))
        for name, rows in tables.items():
            table(rows, SCHEMAS[name]).coalesce(2).write.parquet(
                f"{folder}/{name}.parquet", mode="append"
            )
        return folder

    return write


@pytest.fixture(scope="module")
def folder(write_tables) -> str:
    return write_tables(TABLES)


def versions(spark, folder: str) -> list[str]:
    return [
        open_latest_snapshot(spark, f"{folder}/out/{name}").version
        for name in STAGE_NAMES
    ]


@pytest.fixture(scope="module")
def results(spark, folder, write_tables):
    def make_stage_runner(stage, rows: list[tuple]):
        docs_df = create_partitioned_df(
            spark, to_document_rows(rows), SCHEMAS["documents"]
        )
        conflicting_columns_df = docs_df.selectExpr(
            "*", "0 AS predicted", "0 AS clean_text", "0 AS contaminated", "0 AS ids"
        )
        return lambda: stage(spark, conflicting_columns_df, folder).toArrow()

    def run_pipeline(input_dir: str) -> list[dict]:
        return (
            corpus_pipeline.run(spark, input_dir, f"{input_dir}/out")
            .toArrow()
            .sort_by("doc_id")
            .to_pylist()
        )

    def run_incrementally() -> list[tuple[list[dict], list[str]]]:
        batches = [
            {},
            *({name: rows} for name, (rows, _) in INCREMENTAL_INPUTS.items()),
        ]
        return [
            (
                run_pipeline(write_tables(batch, incremental_dir)),
                versions(spark, incremental_dir),
            )
            for batch in batches
        ]

    incremental_dir = write_tables(TABLES)
    full_refresh_dir = write_tables(
        {name: TABLES[name] + INCREMENTAL_INPUTS[name][0] for name in TABLES}
    )
    edge_case_dir = write_tables(
        TABLES
        | {
            "documents": TABLES["documents"]
            + to_document_rows(make_edge_case_documents())
        }
    )
    empty_dir = write_tables(dict.fromkeys(TABLES, []))
    return run_concurrently(
        spark,
        reruns=run_incrementally,
        fresh=lambda: run_pipeline(full_refresh_dir),
        whole=lambda: run_pipeline(folder),
        odd=lambda: run_pipeline(edge_case_dir),
        empty=lambda: run_pipeline(empty_dir),
        **{
            f"odd {name}": make_stage_runner(stage, make_edge_case_documents())
            for name, stage in STAGES
        },
        **{f"empty {name}": make_stage_runner(stage, []) for name, stage in STAGES},
    )


def test_each_stage_drops_only_expected_documents(spark, folder, results):
    input_ids = set(CLEAN_TEXTS | JUNK_TEXTS | INJECTED_TEXTS)
    for name, dropped_ids in zip(
        STAGE_NAMES, [set(JUNK_TEXTS), {70, 71}, {73}, {74}, set()]
    ):
        output_ids = {
            row.doc_id
            for row in open_latest_snapshot(spark, f"{folder}/out/{name}")
            .table("documents")
            .collect()
        }
        assert input_ids - output_ids == dropped_ids, name
        input_ids = output_ids


def test_token_ids_match_cleaned_texts(spark, results):
    texts = CLEAN_TEXTS | {72: f"{generate_prose(72, 150)}\n"}
    processor = PieceModel.load(spark).processor()
    assert_records_equal(
        results["whole"],
        "doc_id ids",
        [(doc_id, processor.encode(text)) for doc_id, text in texts.items()],
    )


def test_rerun_skips_completed_stages(spark, folder, results, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in STAGE_NAMES]
    )
    assert corpus_pipeline.run(spark, folder, f"{folder}/out").count() == len(
        results["whole"]
    )


def test_rerun_recomputes_only_stages_downstream_of_changed_table(results):
    runs = results["reruns"]
    changed_ids = [{100, *UPPERCASE_TEXTS}, {7}, set(UPPERCASE_TEXTS)]
    for (old_rows, old_versions), (new_rows, new_versions), (_, n_reused), ids in zip(
        runs, runs[1:], INCREMENTAL_INPUTS.values(), changed_ids
    ):
        assert [old == new for old, new in zip(old_versions, new_versions)] == [
            i < n_reused for i in range(5)
        ]
        assert {record["doc_id"] for record in old_rows} ^ {
            record["doc_id"] for record in new_rows
        } == ids
    assert runs[-1][0] == results["fresh"]


def test_changed_tokenizer_file_recomputes_only_encoding_stage(
    spark, folder, results, tmp_path, monkeypatch
):
    # Append an empty section so the file changes but the model stays the same.
    (tmp_path / DEFAULT_MODEL).write_bytes(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes() + b"\x22\x00"
    )
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    corpus_pipeline.run(spark, folder, f"{folder}/out")
    assert versions(spark, folder) == ["v000001"] * 4 + ["v000002"]


def test_pipeline_handles_empty_and_edge_case_tables(results):
    assert results["empty"] == []
    baseline_ids = {record["doc_id"] for record in results["whole"]}
    assert [
        record for record in results["odd"] if record["doc_id"] in baseline_ids
    ] == results["whole"]
    assert 1000 in {record["doc_id"] for record in results["odd"]} and all(
        record["ids"] for record in results["odd"]
    )


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_empty_input_returns_no_rows_with_same_columns(results, name):
    assert results[f"empty {name}"].num_rows == 0
    assert results[f"empty {name}"].column_names == results[f"odd {name}"].column_names
    assert name == STAGE_NAMES[-1] or results[f"odd {name}"].column_names == list(
        DOCUMENT_COLUMNS
    )


def test_each_stage_handles_edge_case_rows(results):
    quality, simhash, substrings, benchmark, pieces = (
        results[f"odd {name}"].to_pylist() for name in STAGE_NAMES
    )
    assert all(tokenize_words(record["text"]) for record in quality) and 1000 in {
        record["doc_id"] for record in quality
    }
    assert [
        record["doc_id"] for record in simhash if not tokenize_words(record["text"])
    ] == [-5]
    assert len({record["text"] for record in simhash}) == len(simhash)
    tail = f"{generate_prose('tail', 20)}\n"
    expected = to_document_rows(
        (doc_id, tail if doc_id == 1004 else text)
        for doc_id, text, _ in make_edge_case_documents()
    )
    assert_records_equal(substrings, " ".join(DOCUMENT_COLUMNS), expected)
    assert_records_equal(
        benchmark,
        " ".join(DOCUMENT_COLUMNS),
        to_document_rows(make_edge_case_documents()),
    )
    assert sorted(bool(record["ids"]) for record in pieces) == sorted(
        bool(doc[1]) for doc in make_edge_case_documents()
    )
