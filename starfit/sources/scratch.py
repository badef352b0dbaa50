"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

Every model term depends on all earlier ones, so a fully lazy plan would double with each stage. Writing a
stage to shared storage cuts the lineage in a way that survives the loss of executors. Parquet is used in
place of ``DataFrame.checkpoint`` because later steps then read only the columns they need, and because the
planner learns the table's real size before it chooses a join strategy.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from starfit.session import get_shared_dir
from starfit.sources import files

# Scratch tables are scanned in full, so statistics would go unused. Dictionary encoding only helps string columns.
_WRITE_OPTIONS = {
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
    "parquet.enable.dictionary": False,
}
# Write options for numeric tables with about as many rows as the ratings table.
COMPACT = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
# The default of spark.sql.sources.bucketing.maxBuckets.
_MOST_BUCKETS = 100_000
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_folders_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _create_scratch_subfolder(spark: SparkSession) -> str:
    folder = f"{get_shared_dir(spark)}/starfit-{uuid.uuid4().hex}"
    files.create_folder(spark, folder, temporary=True)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the enclosing :func:`scratch_scope`, or the application, exits."""
    if not (scope_folder := _current_scope.get()):
        return _create_scratch_subfolder(spark)
    folder = f"{scope_folder}/{uuid.uuid4().hex}"
    files.create_folder(spark, folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so that they do not accumulate in long-running jobs."""
    folder = _create_scratch_subfolder(spark)
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        files.remove_created_folder(spark, folder)


def materialize(
    rows: DataFrame, partition_by: str | None = None, options: Mapping | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads it.

    :param partition_by: the column to partition by, so that filters on it benefit from partition pruning.
    :param options: additional options for the Parquet writer.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession), partition_by, options)


def materialize_bucketed(
    rows: DataFrame, key: str, n_buckets: int, options: Mapping | None = None
) -> DataFrame:
    """Like :func:`materialize`, but bucketed by ``key`` so that joins and aggregations on it do not shuffle the table.

    Bucketing metadata requires a catalog, so the table is registered just long enough to plan the scan.
    """
    spark = rows.sparkSession
    table_name = f"starfit_{uuid.uuid4().hex}"
    folder = create_scratch_folder(spark)
    writer = rows.write.options(**{**_WRITE_OPTIONS, **(options or {})})
    writer.bucketBy(min(n_buckets, _MOST_BUCKETS), key).saveAsTable(
        table_name, "parquet", path=f"{folder}/rows"
    )
    try:
        materialized_df = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
    _folders_by_df[materialized_df] = folder
    return materialized_df


def release_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize` or :func:`materialize_bucketed`. They must not be read afterwards."""
    for df in tables:
        files.remove_created_folder(df.sparkSession, _folders_by_df.pop(df))


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a ``(spark, ...)`` function to materialize its result and delete its intermediate scratch tables.

    Use this when the result is much smaller than those tables, which a lazy result would still depend on.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        result_folder = create_scratch_folder(spark)
        with scratch_scope(spark):
            result_df = job(spark, *args, **kwargs)
            return (
                result_df if result_df.isLocal() else _store(result_df, result_folder)
            )

    return wrapper


def _store(
    rows: DataFrame,
    folder: str,
    partition_by: str | None = None,
    options: Mapping | None = None,
) -> DataFrame:
    schema = rows.schema
    string_columns = (
        field.name for field in schema if isinstance(field.dataType, StringType)
    )
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": True for name in string_columns
    }
    writer = rows.write.options(
        **{**_WRITE_OPTIONS, **dictionary_options, **(options or {})}
    )
    writer.parquet(f"{folder}/rows", partitionBy=partition_by)
    materialized_df = rows.sparkSession.read.schema(schema).parquet(f"{folder}/rows")
    _folders_by_df[materialized_df] = folder
    return materialized_df
