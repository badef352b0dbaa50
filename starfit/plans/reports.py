"""Build and publish the data exploration and model reports, each as a single snapshot."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starfit.concurrency import run_concurrently
from starfit.functions.times import in_period
from starfit.model import diagnostics
from starfit.model.fit import ModelFit
from starfit.model.rankings import FAN_GENRES, top_users_by_genre, top_items
from starfit.model.rating_model import FittedTerms
from starfit.model.recommend import Recommender
from starfit.operators import histograms, summaries
from starfit.operators.joins import semi_join_prefilter
from starfit.operators.splits import DEFAULT_SEED, stack
from starfit.plans.tuning import TuningRun, parameter_table, score_table
from starfit.sources.literal import create_literal_df
from starfit.sources.scratch import materialize, scratch_scope
from starfit.sources.snapshots import Snapshot, publish_snapshot
from starfit.sources.tables import RATING_COLUMNS


def write_exploration_report(
    dev: DataFrame, movies: DataFrame, output: str
) -> Snapshot:
    """Publish descriptive statistics for a development set."""
    with scratch_scope(dev.sparkSession):
        return publish_snapshot(
            dev.sparkSession,
            output,
            _build_exploration_tables(dev.select(*RATING_COLUMNS), movies),
        )


def _build_exploration_tables(
    dev: DataFrame, movies: DataFrame
) -> dict[str, DataFrame]:
    before_half_stars = in_period(col("ts"), end=histograms.HALF_STAR_START)
    return {
        "summary": summaries.dataset_summary(dev, movies),
        "first_and_last": summaries.first_and_last(dev, movies),
        "rating": histograms.rating_histogram(dev),
        "rating_before": histograms.rating_histogram(dev.where(before_half_stars)),
        "rating_from": histograms.rating_histogram(dev.where(~before_half_stars)),
        "item_popularity": histograms.activity_histogram(dev, "item_id"),
        "user_activity": histograms.activity_histogram(dev, "user_id"),
        "day": summaries.ratings_per_day(dev),
        "top_genres": summaries.top_genre_combinations(dev, movies),
        "genre": summaries.genre_vocabulary(dev, movies),
    }


def exploration_overview(report: Snapshot) -> DataFrame:
    """Union an exploration report's counts into one table with columns ``section_name``, ``label`` and ``n``."""
    histogram_names = (
        "rating",
        "rating_before",
        "rating_from",
        "item_popularity",
        "user_activity",
    )
    columns_by_table = {name: ("bin_index", "n") for name in histogram_names}
    columns_by_table |= {
        "day": ("rating_day", "n"),
        "top_genres": ("genres", "n"),
        "genre": ("genre", "n_items"),
    }
    sections = {
        name: report.table(name).selectExpr(
            f"STRING({label_col}) AS label", f"{count_col} AS n"
        )
        for name, (label_col, count_col) in columns_by_table.items()
    }
    return stack("section_name", **sections).select("section_name", "label", "n")


def write_model_report(
    fit: ModelFit, output: str, seed: int = DEFAULT_SEED
) -> Snapshot:
    """Publish rankings, tuning curves, parameters, scores and diagnostics for a fit on ``seed``'s validation split."""
    spark = fit.ratings.sparkSession
    model_tables, trend_tables = run_concurrently(
        spark,
        lambda: _build_model_tables(fit, seed),
        lambda: _build_raw_trend_tables(fit),
    )
    return publish_snapshot(spark, output, model_tables | trend_tables, {"seed": seed})


def write_run_report(run: TuningRun, output: str) -> Snapshot:
    """Publish a completed run's parameters and the model report's four top-ten rankings computed with them."""
    spark = run.movies.sparkSession
    with scratch_scope(spark):
        fit = run.saved_fit()
        tables = {
            "parameters": parameter_table(fit, run.seed),
            **_build_top_ten_tables(fit, run.model()),
        }
        return publish_snapshot(spark, output, tables, {"seed": run.seed})


def _build_top_ten_tables(fit: ModelFit, model: FittedTerms) -> dict[str, DataFrame]:
    return {
        "items_raw": top_items(fit, fit.movies, regularized=False),
        "items_regularized": top_items(fit, fit.movies, regularized=True),
        **{
            f"{genres.lower()}_fans": top_users_by_genre(model, [genres])
            for genres in FAN_GENRES
        },
    }


def _build_model_tables(fit: ModelFit, seed: int) -> dict[str, DataFrame]:
    residuals = materialize(diagnostics.residual_by_stage(fit))
    return {
        **{f"curve_{name}": fit.tune(name).curve for name in fit.tuned_names},
        "parameters": parameter_table(fit, seed),
        "scores": score_table(fit),
        **_build_top_ten_tables(fit, fit),
        "residual_by_stage": residuals,
        "residual_stage_trend": diagnostics.stage_trend(residuals),
        "residual_by_popularity": diagnostics.residual_by_popularity(fit),
        "residual_popularity_curve": diagnostics.popularity_curve(fit),
    }


def _build_raw_trend_tables(fit: ModelFit) -> dict[str, DataFrame]:
    window_means = materialize(diagnostics.split_window_means(fit.ratings))
    item_profile = materialize(
        summaries.item_profile(fit.ratings.where("NOT held_out"), fit.movies)
    )
    return {
        "window_means": window_means,
        "window_mean_trend": diagnostics.time_trend(window_means),
        "item_profile": item_profile,
        "rating_popularity_trend": diagnostics.popularity_trend(item_profile),
    }


def model_overview(report: Snapshot) -> DataFrame:
    """Union a model report's four top-ten rankings into one table."""
    rankings = {
        name: report.table(name).selectExpr(
            "place", "item_id AS entity_id", "title", "effect"
        )
        for name in ("items_raw", "items_regularized")
    }
    for name in (f"{genres.lower()}_fans" for genres in FAN_GENRES):
        rankings[name] = report.table(name).selectExpr(
            "place", "user_id AS entity_id", "STRING(NULL) AS title", "effect"
        )
    return stack("section_name", **rankings).select(
        "section_name", "place", "entity_id", "title", "effect"
    )


def recommend_for_top_fans(
    model: FittedTerms, movies: DataFrame, genres: Sequence[str] = FAN_GENRES
) -> DataFrame:
    """Recommend ten items to the top user of each genre combination, with and without the user-genre effect."""
    top_fans = materialize(
        top_users_by_genre(model, genres, k=1).select(
            col("genres").alias("fan_of"), "user_id"
        )
    )
    columns = (
        "fan_of",
        "model_name",
        "place",
        "user_id",
        "item_id",
        "title",
        "prediction",
    )
    return (
        recommend_for_users(model, movies, top_fans)
        .join(top_fans, "user_id")
        .select(*columns)
    )


def recommend_for_users(
    model: FittedTerms,
    movies: DataFrame,
    users: int | Iterable[int] | DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return each requested user's top ``k`` items for both ``model_name`` values, 'baseline' and 'personalized'.

    Already rated items are not excluded. An unknown user gets one row with ``model_name`` 'unknown' and ``place`` 0.

    :param users: an ID, an iterable of IDs, or a DataFrame of any size with a ``user_id`` column. Duplicates and
        nulls are ignored.
    """
    if not isinstance(users, DataFrame):
        user_ids = users if isinstance(users, Iterable) else [users]
        users = create_literal_df(movies.sparkSession, zip(user_ids), "user_id bigint")
    requested_users = materialize(users.select("user_id").dropna().distinct())
    recommender = Recommender(model, movies, requested_users, k)
    recommendations = stack(
        "model_name",
        baseline=recommender.baseline(),
        personalized=recommender.personalized(),
    )
    unknown_users = requested_users.join(
        semi_join_prefilter(model.effects("user"), requested_users, ["user_id"]),
        "user_id",
        "left_anti",
    )
    placeholder_rows = unknown_users.selectExpr(
        "user_id", "'unknown' AS model_name", "0 AS place"
    )
    return placeholder_rows.unionByName(recommendations, allowMissingColumns=True)


def publish_recommendations(
    model: FittedTerms,
    movies: DataFrame,
    rated_items: DataFrame,
    output: str,
    k: int = 10,
) -> Snapshot:
    """Publish a ``recommendations`` table with each user's top ``k`` items, excluding their ``rated_items``."""
    recommendations = Recommender(model, movies, k=k).personalized(exclude=rated_items)
    return publish_snapshot(
        movies.sparkSession, output, {"recommendations": recommendations}
    )
