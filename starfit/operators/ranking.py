"""Top-k selection and full rankings that avoid sorting an entire table or group in a single task.

An ``Order`` is a sequence of ascending sort keys that together must leave no ties between distinct rows.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from starfit.functions.scores import ticks
from starfit.operators.joins import lookup_join, measured
from starfit.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID in the bits above.
_OFFSET_BITS = 33


def order_by_score_desc(score_col: str, *tie_breakers: str) -> Order:
    """Return sort keys that order by ``score_col`` descending, to nine decimal places, then by ``tie_breakers``."""
    return [-ticks(col(score_col)), *tie_breakers]


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their 1-based rank as ``place``. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*order).limit(k)
    entry = struct(struct(*order).alias("key"), struct(*df.columns).alias("row"))
    return (
        top_df.agg(sort_array(collect_list(entry)).alias("entries"))
        .selectExpr("posexplode(entries) AS (offset, entry)")
        .selectExpr("offset + 1 AS place", "entry.row.*")
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their 1-based rank as ``place``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).where(f"place <= {k}")


def rank_all(df: DataFrame, order: Order, rank_col: str) -> DataFrame:
    """Add each row's 1-based global rank as ``rank_col``, using a range-partitioned sort."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_slot", monotonically_increasing_id())
    )
    partition_id_sql = f"CAST(shiftright(_slot, {_OFFSET_BITS}) AS INT)"
    row_counts = dict(sorted_df.groupBy(expr(partition_id_sql)).count().collect())
    start_ranks = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    start_rank_sql = (
        f"array({', '.join(f'{rank}L' for rank in start_ranks)})[{partition_id_sql}]"
    )
    return sorted_df.selectExpr(
        *df.columns, f"{start_rank_sql} + _slot % {1 << _OFFSET_BITS} AS {rank_col}"
    )


def rank_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, rank_col: str
) -> DataFrame:
    """Add each row's 1-based rank within its group as ``rank_col``. Large groups are sorted across many tasks."""
    ranked_df = rank_all(df, [*group_cols, *order], "_position")
    start_ranks = measured(
        ranked_df.groupBy(*group_cols).agg(F.min("_position").alias("_start"))
    )
    return lookup_join(ranked_df, start_ranks, group_cols).selectExpr(
        *df.columns, f"_position - _start + 1 AS {rank_col}"
    )
