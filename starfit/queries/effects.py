"""Queries for the individual effects and predictions of the model fitted on all ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starfit.functions.times import bucket_start
from starfit.model.fit import ModelFit
from starfit.model.parameters import DEFAULT_PARAMETERS, LAMBDAS
from starfit.model.rankings import compare_shrinkage
from starfit.model.rating_model import RatingModel, Scorer
from starfit.operators.joins import with_known_flags
from starfit.queries import sql
from starfit.sources.scratch import (
    releases_scratch,
    create_scratch_folder,
    scratch_scope,
)
from starfit.sources.tables import read_movies, read_table, read_valid_ratings

FITTED_CTES = f"{sql.USABLE_CTE}, {sql.model('usable')}"


def fit_on_all_ratings(
    spark: SparkSession, data_dir: str, last_term: str = "popularity"
) -> ModelFit:
    """Fit the model on all valid ratings with the default parameters. Other queries build on this fit."""
    return ModelFit(
        read_valid_ratings(spark, data_dir),
        read_movies(spark, data_dir),
        last_term=last_term,
    )


def item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's raw and regularized bias relative to the global mean."""
    fit = fit_on_all_ratings(spark, data_dir, last_term="item")
    return compare_shrinkage(
        fit, "item", effect_raw=0, effect=fit.parameter("item_lambda")
    )


ITEM_EFFECT_SQL = f"""
WITH {FITTED_CTES}
SELECT DISTINCT item_id, item_n AS n, item_total AS residual_sum, item_total / item_n AS effect_raw, b_item AS effect
FROM after_item"""


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's raw and regularized bias after removing item effects."""
    fit = fit_on_all_ratings(spark, data_dir, last_term="user")
    return compare_shrinkage(
        fit, "user", effect_raw=0, effect=fit.parameter("user_lambda")
    ).drop("residual_sum")


USER_EFFECT_SQL = f"""
WITH {FITTED_CTES} SELECT DISTINCT user_id, user_n AS n, user_total / user_n AS effect_raw, b_user AS effect
FROM after_user"""


def genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre combination's bias after item and user effects, raw (as the model uses it) and regularized."""
    fit = fit_on_all_ratings(spark, data_dir, last_term="genre")
    return compare_shrinkage(fit, "genre", effect=0, effect_shrunk=max(LAMBDAS)).drop(
        "residual_sum"
    )


GENRE_EFFECT_SQL = f"""
WITH {FITTED_CTES}
SELECT DISTINCT genres, genre_n AS n, b_genre AS effect, genre_total / (genre_n + 10) AS effect_shrunk
FROM after_genre"""


def user_genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's raw and regularized bias for every genre combination they have rated."""
    fit = fit_on_all_ratings(spark, data_dir)
    effects = compare_shrinkage(
        fit, "user_genre", effect_raw=0, effect=fit.parameter("user_genre_lambda")
    )
    return effects.drop("residual_sum")


USER_GENRE_EFFECT_SQL = f"""
WITH {FITTED_CTES}
SELECT DISTINCT user_id, genres, user_genre_n AS n, user_genre_total / user_genre_n AS effect_raw,
       b_user_genre AS effect
FROM after_user_genre"""


@releases_scratch
def time_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bias shared by all ratings in each 32-minute window."""
    start_col = bucket_start(
        col("time_bucket"), DEFAULT_PARAMETERS["time_window"]
    ).alias("bucket_start")
    return (
        fit_on_all_ratings(spark, data_dir)
        .effects("time")
        .select("time_bucket", start_col, "n", "effect")
    )


TIME_EFFECT_SQL = f"""
WITH {FITTED_CTES}
SELECT DISTINCT time_bucket, {sql.to_timestamp("time_bucket * 1920")} AS bucket_start, time_n AS n, b_time AS effect
FROM after_time"""


@releases_scratch
def popularity_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's sixth term: for each item, the smoothed residual of items with the same rating count."""
    return fit_on_all_ratings(spark, data_dir).effects("popularity")


POPULARITY_EFFECT_SQL = f"""
WITH {FITTED_CTES} SELECT DISTINCT item_id, item_n AS n, b_popularity AS effect FROM after_popularity"""


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the full model, and return all reloaded coefficients as one table."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        fit_on_all_ratings(spark, data_dir).model().save(folder)
    return RatingModel.load(spark, folder).as_table()


MODEL_ROUNDTRIP_SQL = f"""
WITH {FITTED_CTES}
SELECT 'mu' AS term, NULL::BIGINT AS user_id, NULL::BIGINT AS item_id, NULL::VARCHAR AS genres,
       NULL::BIGINT AS time_bucket, count(*) AS n, favg(rating) AS effect FROM usable
UNION SELECT 'item', NULL, item_id, NULL, NULL, item_n, b_item FROM after_popularity
UNION SELECT 'user', user_id, NULL, NULL, NULL, user_n, b_user FROM after_popularity
UNION SELECT 'genre', NULL, NULL, genres, NULL, genre_n, b_genre FROM after_popularity
UNION SELECT 'user_genre', user_id, NULL, genres, NULL, user_genre_n, b_user_genre FROM after_popularity
UNION SELECT 'time', NULL, NULL, NULL, time_bucket, time_n, b_time FROM after_popularity
UNION SELECT 'popularity', NULL, item_id, NULL, NULL, item_n, b_popularity FROM after_popularity"""


@releases_scratch
def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model's prediction and per-term breakdown for every scoring request."""
    scorer = Scorer(fit_on_all_ratings(spark, data_dir), read_movies(spark, data_dir))
    predictions = scorer.predict(read_table(spark, data_dir, "score_requests"))
    return predictions.drop("user_id", "item_id", "ts").withColumnRenamed(
        "b_popularity", "b_pop"
    )


PREDICT_RATINGS_SQL = f"""
WITH {sql.USABLE_CTE}, {sql.model("usable", "score_requests")}
SELECT request_id, b_item, b_user, b_genre, b_user_genre, b_time, b_popularity AS b_pop, {sql.PREDICTION} AS prediction
FROM after_popularity WHERE held_out"""


def cold_start_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that the model cannot score because the user or item has no ratings."""
    requests = read_table(spark, data_dir, "score_requests").drop("ts")
    return with_known_flags(requests, read_valid_ratings(spark, data_dir)).where(
        "NOT (user_known AND item_known)"
    )


COLD_START_REQUESTS_SQL = f"""
WITH {sql.USABLE_CTE}
FROM (SELECT request_id, user_id, item_id, coalesce(user_id IN (SELECT user_id FROM usable), false) AS user_known,
             coalesce(item_id IN (SELECT item_id FROM usable), false) AS item_known
      FROM score_requests)
WHERE NOT (user_known AND item_known)"""
