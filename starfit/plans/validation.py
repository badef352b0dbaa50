"""Measure score reliability with seed stability checks, k-fold cross-validation and yearly backtests.

The fits within each evaluation are independent and are submitted concurrently.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starfit.concurrency import map_concurrently
from starfit.functions.hashing import seeded_randint
from starfit.functions.scores import rms_from_sum_squares
from starfit.functions.times import utc_year
from starfit.model.evaluation import held_out_error
from starfit.model.fit import ModelFit
from starfit.model.parameters import DEFAULT_PARAMETERS, GRIDS
from starfit.model.yearly import sum_by_year
from starfit.operators.joins import lookup_join, measured
from starfit.operators.moments import shrunk_mean, held_out_sse_sql
from starfit.operators.skew import KeySample
from starfit.operators.splits import DEFAULT_SEED, validation_split
from starfit.sources.literal import create_literal_df
from starfit.sources.scratch import COMPACT, materialize, scratch_scope
from starfit.sources.tables import RATING_COLUMNS


def evaluate_seed_stability(
    dev: DataFrame, movies: DataFrame, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Split and tune once per seed, then score each split with its own parameters and with the first seed's."""
    spark, first_seed = dev.sparkSession, seeds[0]

    def tune_for_seed(seed: int) -> tuple[ModelFit, float | None]:
        fit = ModelFit(validation_split(dev, seed).rows, movies, presets={})
        return fit, fit.tuned_rmse("loess_span")

    with scratch_scope(spark):
        fits, tuned_rmses = zip(*map_concurrently(spark, tune_for_seed, seeds))
        reference_params = fits[0].parameters
        reference_rmses = map_concurrently(
            spark,
            lambda fit: held_out_error(ModelFit(fit.ratings, movies, reference_params)),
            fits[1:],
        )
        rows = [
            (seed, seed, *fit.parameters.values(), rmse)
            for seed, fit, rmse in zip(seeds, fits, tuned_rmses)
        ]
    rows += [
        (seed, first_seed, *reference_params.values(), rmse)
        for seed, rmse in zip(seeds[1:], reference_rmses)
    ]
    param_schema = ", ".join(
        f"{name} {'bigint' if name == 'time_window' else 'double'}" for name in GRIDS
    )
    return create_literal_df(
        spark, rows, f"seed int, params_from int, {param_schema}, rmse double"
    )


def cross_validate(
    dev: DataFrame,
    movies: DataFrame,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
    parameters: Mapping[str, float] = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Return the RMSE per ``fold`` of the full model fitted on the other folds.

    Cold-start rows are counted but not scored.
    """
    spark = dev.sparkSession

    def score_fold(fold: int) -> tuple:
        with scratch_scope(spark):
            fit = ModelFit(_hold_out_fold(flagged_ratings, fold), movies, parameters)
            return (
                fold,
                fit.totals.n,
                *counts_by_fold.get(fold, (0, 0)),
                held_out_error(fit),
            )

    with scratch_scope(spark):
        fold_col = seeded_randint(f"fold:{seed}", n_folds)
        flagged_ratings, counts_by_fold = _with_warm_flag(
            dev.select(*RATING_COLUMNS), fold_col
        )
        scores = map_concurrently(spark, score_fold, range(1, n_folds + 1))
    return create_literal_df(
        spark,
        scores,
        "fold int, n_train bigint, n_scored bigint, n_cold bigint, rmse double",
    )


def backtest(
    ratings: DataFrame,
    movies: DataFrame,
    parameters: Mapping[str, float] = DEFAULT_PARAMETERS,
) -> DataFrame:
    """For each ``rating_year`` after the first, return the RMSEs of models fitted on all earlier years.

    The time and popularity terms are excluded because they do not generalize to a future year. Item totals are
    pre-aggregated by year, and each fit sums only its training years. The remaining terms of all fits then share a
    single shuffle of the ratings; see :mod:`starfit.model.yearly`.
    """
    spark, scores = ratings.sparkSession, []

    def fit_item_effects(year: int) -> ModelFit:
        history_by_item = yearly_item_sums.where(f"part < {year}").groupBy("item_id")
        item_sums = history_by_item.agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        fit = ModelFit(
            partitioned_ratings.where(f"part < {year}"),
            presets=parameters,
            item_sums=item_sums,
        )
        fit.sums("item")
        return fit

    def score_year(year: int) -> tuple:
        rmses = _next_errors(fits[year], yearly_genre_sums.where(f"part = {year}"))
        return (
            year,
            fits[year].totals.n,
            n_scored[year],
            counts_by_year[year] - n_scored[year],
            *rmses,
        )

    with scratch_scope(spark):
        ratings_with_year = ratings.select(
            *RATING_COLUMNS, utc_year(col("ts")).alias("part")
        )
        partitioned_ratings = materialize(
            ratings_with_year, partition_by="part", options=COMPACT
        )
        sums = partitioned_ratings.groupBy("part", "item_id").agg(
            count("*").alias("n"), F.sum("rating").alias("total")
        )
        yearly_item_sums = materialize(sums, partition_by="part")
        counts_by_year = dict(yearly_item_sums.groupBy("part").sum("n").collect())
        if test_years := sorted(counts_by_year)[1:]:
            fits = dict(
                zip(test_years, map_concurrently(spark, fit_item_effects, test_years))
            )
            yearly_genre_sums = sum_by_year(partitioned_ratings, movies, fits)
            n_scored = dict(
                yearly_genre_sums.groupBy("part")
                .agg(expr("BIGINT(sum(held_n))"))
                .collect()
            )
            scores = map_concurrently(spark, score_year, test_years)
    return create_literal_df(
        spark,
        scores,
        "rating_year int, n_train bigint, n_scored bigint, n_cold bigint, "
        "rmse_mean double, rmse_baseline double, rmse_personalized double",
    )


def _next_errors(fit: ModelFit, genres: DataFrame) -> Row:
    """Compute the RMSE of the global mean, the three-term baseline and the four-term personalized model.

    ``genres`` holds one year of :func:`sum_by_year` output.
    """
    sse_exprs = (
        col("star_squares") - fit.mu * (2 * col("stars") - col("held_n") * fit.mu),
        expr(held_out_sse_sql("effect")),
        expr("own_squares - effect * (2 * own_total - effect * own_size)"),
    )
    rmse_exprs = (
        rms_from_sum_squares(F.sum(sse), F.sum("held_n")) for sse in sse_exprs
    )
    return genres.withColumn("effect", shrunk_mean(0)).agg(*rmse_exprs).first()


def _hold_out_fold(flagged_ratings: DataFrame, fold: int) -> DataFrame:
    """Flag one fold's warm rows as ``held_out``. Its cold-start rows are excluded from both fitting and scoring."""
    return flagged_ratings.where(f"part != {fold} OR warm").selectExpr(
        "*", f"part = {fold} AS held_out"
    )


def _with_warm_flag(
    ratings: DataFrame, fold_col: Column
) -> tuple[DataFrame, dict[int, tuple[int, int]]]:
    """Add the fold number as ``part`` and a ``warm`` flag, and count the warm and cold-start rows per fold.

    A row is cold-start if its user or item appears in no other fold. The flag is computed once and shared by all fits.
    """
    ratings_with_fold = ratings.withColumn("part", fold_col)
    flagged_ratings = ratings_with_fold
    key_sample = KeySample(ratings)
    for key in ("user_id", "item_id"):
        cold_flags = ratings_with_fold.groupBy(key).agg(
            expr(f"min(part) = max(part) AS {key}_cold")
        )
        flagged_ratings = lookup_join(
            flagged_ratings,
            measured(cold_flags.where(f"{key}_cold")),
            [key],
            key_sample,
        )
    flagged_ratings = flagged_ratings.selectExpr(
        *ratings_with_fold.columns,
        "user_id_cold IS NULL AND item_id_cold IS NULL AS warm",
    )
    flagged_ratings = materialize(flagged_ratings, partition_by="part", options=COMPACT)
    fold_counts = (
        flagged_ratings.groupBy("part")
        .agg(expr("count_if(warm)"), expr("count_if(NOT warm)"))
        .collect()
    )
    return flagged_ratings, {
        fold: (n_warm, n_cold) for fold, n_warm, n_cold in fold_counts
    }
