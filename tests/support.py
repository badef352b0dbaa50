"""Test helpers for comparing tables and running the reference SQL in DuckDB."""

import contextlib
import datetime
import io
import math
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starfit.concurrency import map_concurrently
from starfit.operators.sessions import SESSION_GAP_SECONDS
from starfit.queries import Query
from starfit.sources.tables import SCHEMAS

_SQL_TIMEOUT_SECONDS = 180


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        timeout_timer = threading.Timer(_SQL_TIMEOUT_SECONDS, connection.interrupt)
        timeout_timer.start()
        try:
            return pa.table(connection.sql(statement))
        finally:
            timeout_timer.cancel()


def run_queries_concurrently(
    spark: SparkSession, queries: Mapping[str, Query], data_dir: str
) -> dict[str, pa.Table]:
    """Return each query's result, keyed by name. The Spark jobs are small, so they run concurrently."""
    return dict(
        zip(
            queries,
            map_concurrently(
                spark, lambda query: query(spark, data_dir).toArrow(), queries.values()
            ),
        )
    )


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return a table's rows in deterministic order, with timestamps converted to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_rows(
    table: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that a table has exactly the expected rows, in any order, comparing floats within ``tolerance``."""
    actual = to_sorted_rows(table)
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, column types and rows."""

    def normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0].removeprefix("large_"))
            for field in table.schema
        ]

    assert normalize_schema(actual) == normalize_schema(
        expected
    ), f"{normalize_schema(actual)} != {normalize_schema(expected)}"
    assert_rows(actual, to_sorted_rows(expected))


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()


def count_shuffled_rows(spark: SparkSession, build_df: Callable[[], DataFrame]) -> int:
    """Count the shuffle records written while building a DataFrame and collecting its result."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_records_by_stage() -> dict[int, int]:
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        jobs = (
            tracker.getJobInfo(job_id)
            for job_id in jvm_context.statusTracker().getJobIdsForTag(tag)
        )
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        return {
            stage_id: jvm_context.statusStore()
            .lastStageAttempt(stage_id)
            .shuffleWriteRecords()
            for stage_id in stage_ids
        }

    spark.sparkContext.addJobTag(tag := uuid.uuid4().hex)
    try:
        build_df().toArrow()
    finally:
        spark.sparkContext.removeJobTag(tag)
    return sum(get_shuffle_records_by_stage().values())


def reference_sessions(ratings: Iterable[tuple]) -> list[tuple]:
    """Sessionize ratings in plain Python, returning (user, start time, end time, count, mean rating) per session."""
    sessions = []
    for user, ts, rating in sorted(
        (user, ts, rating) for user, _, rating, ts in ratings
    ):
        if (
            not sessions
            or sessions[-1][0] != user
            or ts - sessions[-1][1][-1] > SESSION_GAP_SECONDS
        ):
            sessions.append((user, [], []))
        sessions[-1][1].append(ts)
        sessions[-1][2].append(rating)
    return [
        (user, times[0], times[-1], len(values), sum(values) / len(values))
        for user, times, values in sessions
    ]


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by the non-float fields first, so that floating-point error cannot reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_fields = [repr(value) for value in row if not isinstance(value, float)]
        return exact_fields, [
            math.inf if math.isnan(value) else round(value, 6)
            for value in row
            if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
