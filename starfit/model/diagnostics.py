"""Diagnostic tables and trend curves for the remaining effects of time and popularity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from starfit.model.fit import ModelFit
from starfit.model.parameters import DEFAULT_PARAMETERS
from starfit.operators.splines import N_CURVE_POINTS, fit_spline_trend
from starfit.operators.windows import window_means


def split_window_means(ratings: DataFrame) -> DataFrame:
    """Return the mean rating per eight-minute window and ``split_name``: validation if ``held_out``, else train."""
    return window_means(
        ratings.selectExpr("*", "IF(held_out, 'validation', 'train') AS split_name"),
        "split_name",
    )


def time_trend(means: DataFrame) -> DataFrame:
    """Fit the long-term trend of :func:`split_window_means`, with ``x`` in epoch seconds."""
    points = means.selectExpr(
        "split_name", "unix_seconds(window_start) AS x", "avg_rating AS y"
    )
    return fit_spline_trend(points, by="split_name")


def popularity_trend(items: DataFrame) -> DataFrame:
    """Fit the trend of the items' ``avg_rating`` against their rating count ``n``."""
    return fit_spline_trend(items.selectExpr("n AS x", "avg_rating AS y"))


def residual_by_stage(fit: ModelFit) -> DataFrame:
    """Return each item's ``n`` and ``avg_residual`` after each ``stage``: mean, item, user and user_genre."""
    by_item = fit.residuals("user_genre").where("NOT held_out").groupBy("item_id")
    means = by_item.agg(
        count("*").alias("n"),
        expr("avg(residual + b_user_genre + b_genre + b_user + b_item) AS mean"),
        expr("avg(residual + b_user_genre + b_genre + b_user) AS item"),
        expr("avg(residual + b_user_genre + b_genre) AS user"),
        expr("avg(residual) AS user_genre"),
    )
    by_stage = means.unpivot(["item_id", "n"], None, "stage", "avg_residual")
    return by_stage.select("stage", "item_id", "n", "avg_residual")


def stage_trend(item_residuals: DataFrame) -> DataFrame:
    """Fit the trend of the mean residual against ``n`` for each stage of :func:`residual_by_stage`."""
    return fit_spline_trend(
        item_residuals.selectExpr("stage", "n AS x", "avg_residual AS y"), by="stage"
    )


def residual_by_popularity(fit: ModelFit) -> DataFrame:
    """Return ``n_items`` and the mean residual ``avg_bias`` after the first five terms, per item rating count ``n``."""
    return fit.count_moments.where("n > 0").selectExpr(
        "x AS n", "n DIV x AS n_items", "total / n AS avg_bias"
    )


def popularity_curve(
    fit: ModelFit, span: float = DEFAULT_PARAMETERS["loess_span"]
) -> DataFrame:
    """Return :func:`residual_by_popularity` smoothed at evenly spaced counts, with standard errors."""
    return fit.popularity_smoother.curve(span, N_CURVE_POINTS)
