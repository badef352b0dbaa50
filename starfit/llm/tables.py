"""Helpers for reading corpus tables, materializing intermediate results, and joining results back to their rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from starfit.operators.joins import with_join_hint
from starfit.operators.partitions import get_shuffle_partitions
from starfit.sources.scratch import materialize, materialize_bucketed

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
ROW_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"

_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be several megabytes, so the writer checks buffer sizes every few rows and keeps row groups small.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table in the shared directory and return a DataFrame that reads it.

    Downstream stages recover from this table after an executor loss, so upstream shuffle files are deleted
    immediately. Shuffle disk usage in a multi-step job is then that of its largest step, not the sum of all steps.
    """
    with _shuffle_cleanup(df.sparkSession):
        return materialize(df, options=_WRITE_OPTIONS)


def store_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`store`, with one bucket per shuffle partition, so such tables join on ``key`` without a shuffle."""
    with _shuffle_cleanup(df.sparkSession):
        return materialize_bucketed(df, key, get_shuffle_partitions(df), _WRITE_OPTIONS)


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(docs["text"], lit("")).alias("text")


def row_key(docs: DataFrame, *extra_cols: str) -> Column:
    """Build the ``row`` key column: a struct of the document id and a hash of the text and any ``extra_cols``.

    Unlike the id alone, this key is never null and distinguishes different rows with null or duplicate ids.
    """
    content_hash = xxhash64(text_or_empty(docs), *(docs[name] for name in extra_cols))
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"), content_hash.alias("content")
    ).alias("row")


def join_on_row_key(
    docs: DataFrame, results: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left join ``results`` to ``docs``, matching the ``row`` column of ``results`` to each document's key.

    ``results`` grows with the corpus and is never broadcast. It must be a materialized table, because its size
    determines whether a shuffled hash join can be used to avoid sorting the texts. The join key is computed before
    the shuffle, so the text is shuffled only if a downstream step reads it.
    """
    result_cols = [name for name in results.columns if name != "row"]
    key_col = unused_column_name(docs, results)
    keyed_docs = docs.withColumn(key_col, row_key(docs) if key is None else key).drop(
        *result_cols
    )
    return keyed_docs.join(
        with_join_hint(results.withColumnRenamed("row", key_col)), key_col, "left"
    ).drop(key_col)


def unused_column_name(*tables: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``tables``."""
    used_names = {name.lower() for table in tables for name in table.columns}
    return next(name for i in count() if (name := f"key_{i}") not in used_names)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(_DELETE_SHUFFLES) == "true":
        yield
        return
    spark.conf.set(_DELETE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DELETE_SHUFFLES, "false")
