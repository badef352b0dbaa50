"""Queries for model serving, retraining and promotion."""

from pyspark.sql import DataFrame, SparkSession

from starfit.model.fit import ModelFit
from starfit.model.rating_model import RatingModel, Scorer
from starfit.plans import promotion, reports
from starfit.plans.tuning import TuningRun
from starfit.queries import sql
from starfit.queries.recommendations import GENRE_AFFINITY, top_ten_sql
from starfit.queries.splits import dev_and_holdout, train_and_validation
from starfit.sources.scratch import create_scratch_folder, scratch_scope
from starfit.sources.tables import read_movies, read_table, read_valid_ratings

_SEED = 3
_PRESETS = {
    "item_lambda": 2,
    "user_lambda": 4.75,
    "genre_lambda": 10,
    "time_window": 1920,
    "loess_span": 0.1,
}


def serve_preset_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a tuning run with a non-default seed and five presets, then reload it to report and score requests."""
    output_dir = output or create_scratch_folder(spark)
    with scratch_scope(spark):
        run = TuningRun(spark, output_dir)
        run.split(
            dev_and_holdout(spark, data_dir).kept, read_movies(spark, data_dir), _SEED
        )
        run.finish(run.sweep(_PRESETS))

    saved_run = TuningRun(spark, output_dir)
    reports.write_run_report(saved_run, f"{output_dir}/report")
    model = saved_run.model()
    predictions = Scorer(model, saved_run.movies).predict(
        read_table(spark, data_dir, "score_requests")
    )
    param_exprs = (
        f"{model.parameter(name)!r}D AS {name}"
        for name in ("item_lambda", "user_genre_lambda")
    )
    return predictions.selectExpr(
        "request_id",
        "user_id",
        "item_id",
        "prediction",
        f"{saved_run.seed} AS seed",
        *param_exprs,
    )


SERVE_PRESET_RUN_SQL = f"""
WITH {sql.TWO_WAY_SPLIT_CTES}, {sql.validation_split_ctes(_SEED)},
ledger AS MATERIALIZED (WITH {sql.model("train", "validation", _PRESETS)} {sql.parameter_ledger(_SEED, _PRESETS)}),
{sql.model("train", "score_requests", sql.presets_from_table("ledger"))}
SELECT request_id, user_id, item_id, {sql.PREDICTION} AS prediction, {_SEED} AS seed,
       {sql.presets_from_table("ledger")["item_lambda"]} AS item_lambda,
       {sql.presets_from_table("ledger")["user_genre_lambda"]} AS user_genre_lambda
FROM after_popularity WHERE held_out"""


def recommend_named_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return baseline and personalized top-ten lists for the users in the scoring requests.

    The model is fitted on the training set, saved, and reloaded to generate the recommendations.
    """
    model_dir = output or create_scratch_folder(spark)
    movies = read_movies(spark, data_dir)
    with scratch_scope(spark):
        ModelFit(train_and_validation(spark, data_dir).kept, movies).model().save(
            model_dir
        )
    requests = read_table(spark, data_dir, "score_requests")
    return reports.recommend_for_users(
        RatingModel.load(spark, model_dir), movies, requests
    )


_IS_REQUESTED_USER = "user_id IN (SELECT user_id FROM score_requests)"
RECOMMEND_NAMED_USERS_SQL = f"""
WITH {sql.THREE_WAY_SPLIT_CTES}, {sql.model("train")}
SELECT user_id, 'baseline' AS model_name, place, item_id, title, prediction FROM ({top_ten_sql("0", _IS_REQUESTED_USER)})
UNION ALL SELECT user_id, 'personalized', place, item_id, title, prediction FROM ({top_ten_sql(GENRE_AFFINITY, _IS_REQUESTED_USER)})
UNION ALL SELECT DISTINCT user_id, 'unknown', 0, NULL::BIGINT, NULL::VARCHAR, NULL::DOUBLE
          FROM score_requests ANTI JOIN train USING (user_id) WHERE user_id IS NOT NULL"""


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain with the feed, evaluate the current and retrained models on its latest 10%, and publish the better."""
    store = promotion.ModelStore(spark, output or create_scratch_folder(spark))
    history = read_valid_ratings(spark, data_dir)
    feed = read_table(spark, data_dir, "rating_feed")
    return promotion.retrain_and_promote(
        store, history, feed, read_movies(spark, data_dir)
    )


def _test_errors_sql(model_name: str, train_table: str) -> str:
    return f"""(WITH {sql.model(train_table, "test")}
    SELECT '{model_name}' AS model_name, message_id, residual FROM after_popularity WHERE held_out)"""


RETRAIN_AND_PROMOTE_SQL = f"""
WITH {sql.USABLE_CTE},
messages AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY logged_at DESC, message_id DESC) <= ceil(count(*) OVER () / 10) AS is_test
    FROM (SELECT DISTINCT * FROM rating_feed WHERE {sql.IS_USABLE})),
test AS (FROM messages WHERE is_test),
together AS (FROM usable UNION ALL SELECT user_id, item_id, rating, ts FROM messages WHERE NOT is_test),
errors AS (
    SELECT *, count(residual) OVER (PARTITION BY message_id) = 2 AS compared
    FROM ({_test_errors_sql("current", "usable")} UNION ALL {_test_errors_sql("retrained", "together")})),
scores AS (
    SELECT model_name, n_train, count(message_id) - count(residual) AS n_cold,
           count(*) FILTER (compared) AS n_compared, sqrt(avg(residual * residual) FILTER (compared)) AS rmse
    FROM (SELECT 'current' AS model_name, count(*) AS n_train FROM usable
          UNION ALL SELECT 'retrained', count(*) FROM together)
    LEFT JOIN errors USING (model_name) GROUP BY ALL)
SELECT *, coalesce(sum(if(model_name = 'current', rmse, -rmse)) OVER () > 1e-9, false) = (model_name = 'retrained')
          AS is_published
FROM scores"""
