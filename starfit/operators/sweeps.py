"""Hyperparameter sweeps that compute held-out error for an entire grid in a single pass.

Each sweep returns a validation curve: one row per candidate with ``grid_index``, ``candidate``, ``rmse`` and
``is_best``. The number of Spark jobs does not depend on the size of the grid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starfit.functions.scores import rms_from_sum_squares
from starfit.operators.loess import Loess
from starfit.operators.moments import held_out_sse_sql
from starfit.operators.partitions import repartition_by_key
from starfit.operators.skew import KeySample
from starfit.operators.windows import window_moments
from starfit.sources.scratch import COMPACT, materialize

# RMSE differences this small are floating-point summation noise. Ties go to the earlier candidate.
TIE_TOLERANCE = 1e-12


def shrinkage_curve(df: DataFrame, grid: Sequence[float]) -> DataFrame:
    """Evaluate the effect ``total / (n + candidate)`` on rows with a ``residual`` and their key's aggregates."""
    return _curve(_compute_shrinkage_errors(df, grid), grid)


def window_curve(residuals: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Evaluate the mean residual per time bucket for each bucket size in ``widths``, given in seconds."""
    errors_df = window_moments(residuals, widths).selectExpr(
        "grid_index",
        "held_n",
        f"{held_out_sse_sql('IF(n = 0, 0D, total / n)')} AS squares",
    )
    return _curve(errors_df, widths)


def span_curve(
    count_moments: DataFrame, smoother: Loess, spans: Sequence[float]
) -> DataFrame:
    """Evaluate the LOESS-smoothed residual per count ``x`` for each span in ``spans``."""
    fits_df = smoother.at_points(spans).join(count_moments, "x")
    return _curve(
        fits_df.selectExpr(
            "grid_index", "held_n", f"{held_out_sse_sql('fitted')} AS squares"
        ),
        spans,
    )


def shared_shrinkage_curve(df: DataFrame, grid: Sequence[float]) -> DataFrame:
    """Evaluate item and then user effects with a shared shrinkage parameter. Rows must include their item's aggregates.

    Each candidate produces different residuals for the user stage. These are aggregated as one column per candidate,
    so the ratings are never exploded. Rows are repartitioned by user while still narrow, so each task only holds the
    wide aggregates for its own users. Hot users skip this repartition and are pre-aggregated in place.
    """
    df = materialize(df, options=COMPACT)
    hot_users = KeySample(df).hot_keys("user_id")
    regular_users_df = repartition_by_key(
        df.where(~hot_users.is_hot()), "user_id", df.count()
    )
    errors_df = _compute_shrinkage_errors(df, grid).unionByName(
        _user_gains(regular_users_df, grid)
    )
    if hot_users:
        errors_df = errors_df.unionByName(
            _user_gains(df.where(hot_users.is_hot()), grid)
        )
    return _curve(errors_df, grid)


def _user_gains(df: DataFrame, grid: Sequence[float]) -> DataFrame:
    """Compute the change in held-out squared error (``squares``) from each user's effect, per candidate."""
    sums_sql = ", ".join(
        f"sum(residual - total / (greatest(n, 1) + {_sql_literal(value)}))"
        for value in grid
    )
    split_sums_df = df.groupBy("user_id", "held_out").agg(
        count("*").alias("count"), expr(f"array({sums_sql}) AS sums")
    )
    users_df = (
        split_sums_df.groupBy("user_id")
        .agg(expr("map_from_entries(collect_list((held_out, (count, sums)))) AS side"))
        .where("size(side) = 2")
        .selectExpr("side[false] AS fitted", "side[true] AS held")
    )
    sse_delta_expr = "effect * (held.count * effect - 2 * held.sums[grid_index])"
    return (
        _explode_grid(users_df, grid)
        .selectExpr(
            "grid_index",
            "held",
            "fitted.sums[grid_index] / (fitted.count + candidate) AS effect",
        )
        .selectExpr("grid_index", "0L AS held_n", f"{sse_delta_expr} AS squares")
    )


def _compute_shrinkage_errors(df: DataFrame, grid: Sequence[float]) -> DataFrame:
    """Compute held-out squared errors, pre-aggregating by ``n`` since keys with equal ``n`` shrink by one factor."""
    sums_by_count_df = (
        df.where("held_out")
        .groupBy("n")
        .agg(
            expr("count(*) AS held_n"),
            expr("sum(residual * residual) AS held_squares"),
            expr("sum(total * residual) AS agreement"),
            expr("sum(total * total) AS size"),
        )
    )
    return (
        _explode_grid(sums_by_count_df, grid)
        .selectExpr("*", "IF(n = 0, 0D, 1 / (n + candidate)) AS factor")
        .selectExpr(
            "grid_index",
            "held_n",
            "held_squares - factor * (2 * agreement - factor * size) AS squares",
        )
    )


def _sql_literal(value: float) -> str:
    return f"{value}L" if isinstance(value, int) else f"{value!r}D"


def _explode_grid(df: DataFrame, grid: Sequence[float]) -> DataFrame:
    return df.selectExpr(
        "*",
        f"posexplode(array({', '.join(map(_sql_literal, grid))})) AS (grid_index, candidate)",
    )


def _curve(errors_df: DataFrame, grid: Sequence[float]) -> DataFrame:
    """Compute RMSE per ``grid_index`` and flag the best candidate, defaulting to the first if no rows are held out."""
    scores_df = (
        errors_df.groupBy("grid_index")
        .agg(rms_from_sum_squares(F.sum("squares"), F.sum("held_n")).alias("rmse"))
        .selectExpr(
            "map_from_entries(collect_list((grid_index, rmse))) AS scores",
            "min(rmse) AS lowest",
        )
    )
    best_index_expr = f"coalesce(array_min(map_keys(map_filter(scores, (_, rmse) -> rmse <= lowest + {TIE_TOLERANCE}))), 0)"
    return _explode_grid(scores_df, grid).selectExpr(
        "grid_index",
        "candidate",
        "scores[grid_index] AS rmse",
        f"grid_index = {best_index_expr} AS is_best",
    )
