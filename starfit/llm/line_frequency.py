"""Remove boilerplate lines that appear in many documents from the same host.

Only line hashes are counted and joined. The texts stay in their packed blocks, and the line numbers to remove are
joined back to those blocks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count_distinct,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from starfit.llm.expressions import let
from starfit.llm.packing import BLOCK_BYTES, collect_by_block, pack_documents
from starfit.llm.tables import row_key, store, text_or_empty
from starfit.operators.joins import lookup_join
from starfit.sources.scratch import release_materialized


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing a line as boilerplate and for flagging a document as depleted.

    A line is removed if it appears in more than ``max_documents`` documents from its host. On a small host it is also
    removed if it appears in more than ``max_host_share`` of the documents, and in at least ``min_documents``. A
    document is depleted if less than ``min_kept_share`` of its characters remain.
    """

    max_documents: int = 50
    max_host_share: float = 0.05
    min_documents: int = 4
    min_kept_share: float = 0.5


def remove_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    limits: LineThresholds = LineThresholds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove lines that are too frequent on each document's host, which is read from the column named by ``host``.

    Lines are compared after :func:`normalized_line`, and lines with no letters or digits are always kept. Adds
    ``removed_lines`` (zero-based line numbers), ``clean_text`` (the remaining lines, unchanged) and ``depleted``.

    A document counts once per line, even if the line or the whole row is duplicated. Rows with a null or equal
    ``doc_id`` are distinct documents if their texts differ. Null hosts are grouped as one host. A document with no
    lines removed, such as an empty or null one, is not depleted. Existing columns with the added names are
    overwritten, and empty input produces empty output.

    :param block_bytes: the amount of text that one task holds at a time. Does not affect the result.
    """
    packed = pack_documents(docs, block_bytes)
    addressed_df = packed.addressed(doc_id="doc_id", text="text", host=host)
    exploded_df = addressed_df.select(
        *("block", "place", row_key(addressed_df, "host"), col("host").cast("string")),
        posexplode(
            transform(split(text_or_empty(addressed_df), "\n"), normalized_line)
        ).alias("number", "line"),
    )
    line_hashes = store(
        exploded_df.where("line != ''").withColumn("line", xxhash64("line"))
    )
    frequent_lines = _find_frequent_lines(line_hashes, limits)
    matched_lines = lookup_join(line_hashes, frequent_lines, ["host", "line"]).where(
        "n_documents IS NOT NULL"
    )
    removed_by_block = collect_by_block(
        matched_lines.withColumnRenamed("number", "removed_lines"), "removed_lines"
    )
    release_materialized(line_hashes, frequent_lines)

    annotated_df = packed.unpack(removed_by_block)
    text = text_or_empty(annotated_df)
    line_numbers = annotated_df["removed_lines"]
    cleaned_df = annotated_df.withColumns(
        {
            "removed_lines": coalesce(line_numbers, array()),
            "clean_text": when(line_numbers.isNull(), text).otherwise(
                _remove_lines(text, line_numbers)
            ),
        }
    )
    return cleaned_df.withColumn(
        "depleted", length("clean_text") < limits.min_kept_share * length(text)
    )


def normalized_line(line: Column) -> Column:
    """Lowercase the line, replace each number with 0, and collapse each run of spaces and punctuation to one space."""
    letters_and_digits = regexp_replace(lower(line), r"[^\p{L}\p{M}\p{N}]+", " ")
    return trim(regexp_replace(letters_and_digits, "[0-9]+", "0"))


def _find_frequent_lines(line_hashes: DataFrame, limits: LineThresholds) -> DataFrame:
    # A distinct count first groups by document as well, which avoids skew from very common lines or hosts.
    host_counts = store(
        line_hashes.groupBy("host").agg(count_distinct("row").alias("n_on_host"))
    )
    line_counts = line_hashes.groupBy("host", "line").agg(
        count_distinct("row").alias("n_documents")
    )
    n_documents = col("n_documents")
    candidates = store(
        line_counts.where(
            n_documents >= min(limits.min_documents, limits.max_documents + 1)
        )
    )
    is_frequent = (n_documents > limits.max_documents) | (
        n_documents > limits.max_host_share * col("n_on_host")
    )
    frequent_lines = store(
        lookup_join(candidates, host_counts, ["host"])
        .where(is_frequent)
        .drop("n_on_host")
    )
    release_materialized(host_counts, candidates)
    return frequent_lines


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return array_join(let(split(text, "\n"), filter_lines), "\n")
