"""The two baselines that any model must beat: predicting at random and predicting the global mean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starfit.functions.scores import rms_from_sum_squares
from starfit.operators.histograms import count_by
from starfit.operators.partitions import explode_range
from starfit.sources.tables import RATING_COLUMNS, RATING_SCALE, RATING_STEP


def mean_baseline(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Return one row with both set sizes, the mean train rating ``mu`` and the validation ``rmse`` of predicting it."""
    train_stats = train.selectExpr("struct(count(*) AS n, avg(rating) AS mu)").scalar()
    validation_stats = validation.selectExpr(
        "count(*) AS n_validation",
        "avg(rating) AS mean",
        "stddev_pop(rating) AS spread",
    )
    return validation_stats.withColumn("fitted", train_stats).selectExpr(
        "fitted.n AS n_train",
        "n_validation",
        "fitted.mu",
        "hypot(spread, mean - fitted.mu) AS rmse",
    )


def random_baseline(validation: DataFrame, seed: int = 1) -> DataFrame:
    """Evaluate predictions drawn uniformly at random from the rating scale.

    Returns one row per scale value, in ``half_stars``, with the number of times ``n`` it was predicted. Every row
    also has ``n_validation``, the ``rmse`` of the predictions, and the ``expected_rmse`` over all possible draws.
    """
    # Number duplicate ratings so that each gets an independent prediction while the draw stays deterministic.
    rows = explode_range(count_by(validation, *RATING_COLUMNS), col("n"), "copy")
    prediction_expr = f"INT(pmod(xxhash64({seed}, {', '.join(RATING_COLUMNS)}, copy), {len(RATING_SCALE)}) + 1) AS half_stars"
    scale_squared_errors_expr = " + ".join(
        f"pow({value}D - rating, 2)" for value in RATING_SCALE
    )
    by_prediction = (
        rows.selectExpr("rating", prediction_expr)
        .groupBy("half_stars")
        .agg(
            count("*").alias("n"),
            expr(f"sum(pow(half_stars * {RATING_STEP}D - rating, 2)) AS squares"),
            expr(
                f"sum({scale_squared_errors_expr}) / {len(RATING_SCALE)} AS expected_squares"
            ),
        )
    )
    overall = by_prediction.agg(
        expr("map_from_entries(collect_list((half_stars, n))) AS counts"),
        expr("coalesce(sum(n), 0) AS n_validation"),
        rms_from_sum_squares(F.sum("expected_squares"), F.sum("n")).alias(
            "expected_rmse"
        ),
        rms_from_sum_squares(F.sum("squares"), F.sum("n")).alias("rmse"),
    )
    return overall.selectExpr(
        "*", f"explode(sequence(1, {len(RATING_SCALE)})) AS half_stars"
    ).selectExpr(
        "half_stars",
        "coalesce(counts[half_stars], 0) AS n",
        "n_validation",
        "expected_rmse",
        "rmse",
    )
