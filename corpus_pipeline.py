"""From raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

Each stage is a function of ``(spark, docs, sf_dir)``. It processes the full output of the previous stage and reads the
labels and the benchmark from the directory ``sf_dir``. Every stage except the last returns the ``documents`` schema.
Null, empty and duplicate rows are handled by the stage's operator, and an empty input produces an empty output. Extra
input columns are dropped, so they cannot cause name collisions.

Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from starfit.llm.decontamination import find_contamination
from starfit.llm.expressions import WORD_PATTERN
from starfit.llm.pieces import PieceModel, model_digest
from starfit.llm.queries import train_quality_model, tokenize_round_trip
from starfit.llm.simhash import drop_near_duplicates
from starfit.llm.substrings import remove_repeated_passages
from starfit.llm.tables import read_table
from starfit.session import get_session
from starfit.sources.exports import fingerprint
from starfit.sources.scratch import create_scratch_folder, scratch_scope
from starfit.sources.snapshots import find_finished, publish_snapshot

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line quality classifier, including those with no words."""
    return (
        train_quality_model(spark, sf_dir)
        .score(docs)
        .where("predicted = 1")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that lose all their words."""
    has_removals = col("n_removed") > 0
    n_chars = when(has_removals, length("clean_text").cast("long")).otherwise(
        col("n_chars")
    )
    deduped = remove_repeated_passages(docs).where(
        ~has_removals | col("clean_text").rlike(WORD_PATTERN)
    )
    return deduped.withColumns({"text": col("clean_text"), "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the benchmark is 5% or more."""
    flagged = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged.where("NOT contaminated").select(*DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ``ids``, with digests of the ids and of the decoded text."""
    return tokenize_round_trip(docs, PieceModel.load(spark))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the last stage.

    Each stage is published as Parquet under ``output_dir`` (a scratch directory by default) and read back by the next.
    A rerun into the same directory reuses a completed stage only if all of its inputs are unchanged: the files of the
    tables it reads, the tokenizer, and the output of the previous stage.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    upstream = fingerprint(spark, f"{sf_dir}/documents.parquet")
    docs = read_table(spark, sf_dir, "documents")
    side_input_fingerprints = {
        "quality_classifier": fingerprint(spark, f"{sf_dir}/labels.parquet"),
        "benchmark_decontamination": fingerprint(spark, f"{sf_dir}/benchmark.parquet"),
        "sentencepiece_encoding": model_digest(),
    }
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        lineage = [upstream, side_input_fingerprints.get(name)]
        if not (snapshot := find_finished(spark, stage_dir, lineage)):
            with scratch_scope(spark):
                snapshot = publish_snapshot(
                    spark,
                    stage_dir,
                    {"documents": stage(spark, docs, sf_dir)},
                    {"made_from": lineage},
                )
        docs = snapshot.table("documents")
        upstream = [snapshot.version, *lineage]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="the folder that gets a subfolder for each stage"
    )
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.tables, arguments.output)
