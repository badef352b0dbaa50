"""Size estimates and partitioning helpers for distributing work that would otherwise run in a single task."""

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 1 << 20
_RANGE_CHUNK_SIZE = 4096


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for ``df``; for a materialized table it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing is to be broadcast."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within :func:`get_broadcast_threshold`."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df)


def is_deterministic(df: DataFrame) -> bool:
    """Return whether the plan of ``df`` has no random or partition-dependent expressions, such as a join salt."""
    return df._jdf.queryExecution().analyzed().deterministic()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_block_count(df: DataFrame, n_rows: int, rows_per_block: int) -> int:
    """Return how many blocks of about ``rows_per_block`` hold ``n_rows``, rounded so no core idles in the last wave."""
    n_cores = min(
        get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    return n_cores * max(round(n_rows / rows_per_block / n_cores), 1)


def repartition_by_key(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the estimated ``n_rows`` to bound the rows per task."""
    n_tasks = n_rows // ROWS_PER_TASK + 1
    n_default_tasks = min(
        get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_tasks, key)
        if n_tasks > n_default_tasks
        else df.repartition(key)
    )


def explode_range(df: DataFrame, end: Column, output_col: str) -> DataFrame:
    """Repeat each row with ``output_col`` running from 1 to ``end``, inclusive.

    Ranges are first split into chunks and repartitioned, so a very large range neither builds a huge array nor
    creates a straggler task.
    """
    chunks = (
        df.withColumn("_last", end.cast("long"))
        .where("_last >= 1")
        .selectExpr(
            "*", f"explode(sequence(1L, _last, {_RANGE_CHUNK_SIZE}L)) AS _first"
        )
    )
    return (
        chunks.repartition(get_shuffle_partitions(df), *chunks.columns)
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {_RANGE_CHUNK_SIZE - 1}, _last))) AS {output_col}",
        )
        .drop("_first", "_last")
    )
