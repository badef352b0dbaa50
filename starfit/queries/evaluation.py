"""Model evaluation queries on held-out ratings."""

from pyspark.sql import DataFrame, SparkSession

from starfit.functions.scores import number
from starfit.model import baselines, evaluation
from starfit.model.fit import ModelFit
from starfit.model.hit_rate import compute_ranking_metrics
from starfit.model.rating_model import TERM_KEYS, terms_up_to
from starfit.model.significance import compute_effect_significance
from starfit.plans import validation
from starfit.plans.tuning import score_table
from starfit.queries import sql
from starfit.queries.recommendations import GENRE_AFFINITY, top_ten_sql
from starfit.queries.splits import dev_and_holdout, train_and_validation
from starfit.queries.tuning import VALIDATED_CTES, fit_on_train
from starfit.sources.scratch import releases_scratch
from starfit.sources.tables import read_movies, read_valid_ratings

_DEV_FIT_CTES = f"{sql.TWO_WAY_SPLIT_CTES}, {sql.model('dev', 'holdout')}"


def fit_on_dev(spark: SparkSession, data_dir: str) -> ModelFit:
    """Fit the model on the development set with default parameters, for evaluation on the holdout set."""
    return ModelFit(dev_and_holdout(spark, data_dir).rows, read_movies(spark, data_dir))


@releases_scratch
def baseline_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error of a baseline that predicts random ratings."""
    return baselines.random_baseline(train_and_validation(spark, data_dir).held_out)


@releases_scratch
def baseline_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error of a baseline that always predicts the mean training rating."""
    split = train_and_validation(spark, data_dir)
    return baselines.mean_baseline(split.kept, split.held_out)


BASELINE_MEAN_SQL = f"""
WITH {sql.THREE_WAY_SPLIT_CTES}
SELECT n_train, (SELECT count(*) FROM validation) AS n_validation, mu,
       (SELECT sqrt(avg(pow(rating - mu, 2))) FROM validation) AS rmse
FROM (SELECT count(*) AS n_train, avg(rating) AS mu FROM train)"""


@releases_scratch
def rmse_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation RMSE of the eleven model variants, from the random baseline to the full model."""
    return score_table(fit_on_train(spark, data_dir))


RMSE_LADDER_SQL = f"WITH {VALIDATED_CTES} {sql.SCORE_TABLE}"


@releases_scratch
def validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validation rating with its six effects, prediction and residual, for row-level error analysis."""
    return evaluation.held_out_predictions(fit_on_train(spark, data_dir))


VALIDATION_PREDICTIONS_SQL = f"""
WITH {VALIDATED_CTES}
SELECT user_id, item_id, rating, ts, b_item, b_user, b_genre, b_user_genre, b_time, b_popularity,
       mu + b_item + b_user + b_genre + b_user_genre + b_time + b_popularity AS prediction, residual
FROM after_popularity WHERE held_out"""


@releases_scratch
def effect_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each of the six effects significantly reduces validation error, and so is worth keeping."""
    return compute_effect_significance(fit_on_train(spark, data_dir))


def _gains_sql(step: int, term: str) -> str:
    residual_sql = " - ".join(
        ["rating - mu", *(f"b_{included_term}" for included_term in terms_up_to(term))]
    )
    return f"""SELECT {step} AS step, user_id, pow({residual_sql} + b_{term}, 2) - pow({residual_sql}, 2) AS gain
    FROM after_popularity WHERE held_out"""


EFFECT_SIGNIFICANCE_SQL = f"""
WITH {VALIDATED_CTES},
gains AS ({" UNION ALL ".join(_gains_sql(step, term) for step, term in enumerate(TERM_KEYS, 1))}),
users AS (
    SELECT step, user_id, min(mean) AS mean, count(*) AS n, sum(gain - mean) AS excess
    FROM (SELECT *, avg(gain) OVER (PARTITION BY step) AS mean FROM gains) GROUP BY ALL),
measured AS (
    SELECT step, term, coalesce(sum(n), 0)::BIGINT AS n_validation, count(user_id) AS n_users, min(mean) AS mean_gain,
           sqrt(sum(excess * excess) * n_users / nullif(n_users - 1, 0)) / n_validation AS se
    FROM (VALUES {", ".join(map(str, enumerate(TERM_KEYS, 1)))}) AS terms(step, term) LEFT JOIN users USING (step)
    GROUP BY step, term)
SELECT *, CASE WHEN mean_gain > 1.96 * se + 1e-9 THEN 'helps' WHEN -mean_gain > 1.96 * se + 1e-9 THEN 'hurts'
               ELSE 'unclear' END AS verdict
FROM measured"""


@releases_scratch
def final_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of the full model, refitted on the whole development set with frozen parameters."""
    fit = fit_on_dev(spark, data_dir)
    metrics = evaluation.held_out_errors(fit, [evaluation.FULL_MODEL]).withColumn(
        "mu", number(fit.mu)
    )
    return metrics.selectExpr(
        f"{fit.totals.n}L AS n_dev",
        "n AS n_holdout",
        "mu",
        f"{evaluation.FULL_MODEL} AS rmse",
    )


FINAL_HOLDOUT_RMSE_SQL = f"""
WITH {_DEV_FIT_CTES}
SELECT count(*) AS n_dev, (SELECT count(*) FROM holdout) AS n_holdout, avg(rating) AS mu,
       ({sql.FULL_MODEL_RMSE}) AS rmse
FROM dev"""


@releases_scratch
def holdout_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down holdout error by item popularity and user activity to show where the model underperforms."""
    return evaluation.error_by_segment(fit_on_dev(spark, data_dir))


HOLDOUT_ERROR_BY_SEGMENT_SQL = f"""
WITH {_DEV_FIT_CTES}
SELECT length(item_n::VARCHAR)::INTEGER AS item_digits, length(user_n::VARCHAR)::INTEGER AS user_digits, count(*) AS n,
       avg(-residual) AS mean_error, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
       count(*) FILTER (round(rating - residual, 9) NOT BETWEEN 0.5 AND 5) AS n_off_scale
FROM after_popularity WHERE held_out GROUP BY ALL"""


@releases_scratch
def rating_order_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise ranking accuracy per user on the holdout set. Order matters more than exact ratings."""
    return evaluation.order_accuracy(fit_on_dev(spark, data_dir))


RATING_ORDER_ACCURACY_SQL = f"""
WITH {_DEV_FIT_CTES},
scored AS (
    SELECT user_id, rating, round(b_item + b_genre, 9) AS baseline,
           round(b_item + b_genre + b_user_genre, 9) AS personalized
    FROM after_user_genre WHERE held_out)
SELECT user_id, count(*) AS n_pairs, count(*) FILTER (high.baseline > low.baseline) AS baseline_right,
       count(*) FILTER (high.personalized > low.personalized) AS personalized_right
FROM scored AS high JOIN scored AS low USING (user_id) WHERE high.rating > low.rating GROUP BY ALL"""


@releases_scratch
def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout precision, recall and NDCG at 10 over the full catalog, compared with a popularity baseline."""
    split = dev_and_holdout(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return compute_ranking_metrics(
        ModelFit(split.kept, movies), movies, split.kept, split.held_out
    )


_IS_CANDIDATE = """user_id IN (SELECT user_id FROM liked)
    AND NOT EXISTS (FROM dev AS rated(rater, rated_item) WHERE rater = user_id AND rated_item = item_id)"""
RECOMMENDATION_HIT_RATE_SQL = f"""
WITH {sql.TWO_WAY_SPLIT_CTES}, {sql.model("dev")},
liked AS MATERIALIZED (SELECT user_id, item_id FROM holdout WHERE rating >= 4 EXCEPT SELECT user_id, item_id FROM dev),
lists AS (
    SELECT 'baseline' AS model_name, user_id, place, item_id FROM ({top_ten_sql("0", _IS_CANDIDATE)})
    UNION ALL SELECT 'personalized', user_id, place, item_id FROM ({top_ten_sql(GENRE_AFFINITY, _IS_CANDIDATE)})
    UNION ALL
    SELECT 'most_rated', user_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) AS place, item_id
    FROM (SELECT DISTINCT user_id FROM liked), (SELECT item_id, count(*) AS n FROM dev GROUP BY ALL)
    WHERE {_IS_CANDIDATE} QUALIFY place <= 10),
models AS (SELECT unnest(['most_rated', 'baseline', 'personalized']) AS model_name),
judged AS (
    SELECT model_name, user_id, count(place) AS hits, count(*) AS n_liked, coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM (FROM liked, models) LEFT JOIN lists USING (model_name, user_id, item_id) GROUP BY ALL)
SELECT model_name, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       avg(hits / 10) AS precision_at_10, avg(hits / n_liked) AS recall_at_10,
       avg(gain / list_sum([1 / log2(place + 2) FOR place IN range(least(10, n_liked))])) AS ndcg_at_10
FROM models LEFT JOIN judged USING (model_name) GROUP BY ALL"""


@releases_scratch
def kfold_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the full model on the development set and return the RMSE per fold."""
    return validation.cross_validate(
        dev_and_holdout(spark, data_dir).kept, read_movies(spark, data_dir)
    )


def _fold_score_sql(fold: int) -> str:
    return f"""(
    WITH {sql.model(f"folded WHERE fold != {fold}", f"folded WHERE fold = {fold}")}
    SELECT {fold} AS fold, count(*) FILTER (NOT held_out) AS n_train, count(residual) FILTER (held_out) AS n_scored,
           count(*) - n_train - n_scored AS n_cold, sqrt(avg(residual * residual) FILTER (held_out)) AS rmse
    FROM after_popularity)"""


KFOLD_CROSS_VALIDATION_SQL = f"""
WITH {sql.TWO_WAY_SPLIT_CTES}, folded AS MATERIALIZED (SELECT *, 1 + ('0x' || {sql.digest("fold:1")}[:8])::BIGINT % 5 AS fold
    FROM dev)
{" UNION ALL ".join(map(_fold_score_sql, range(1, 6)))}"""


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, scoring each year with a model fitted on all earlier years."""
    return validation.backtest(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def _past_effect_sql(residual: str, keys: str, shrinkage: float) -> str:
    window_clause = f"FILTER (past) OVER (PARTITION BY rating_year, {keys})"
    return f"sum({residual}) {window_clause} / (count(*) {window_clause} + {shrinkage})"


TEMPORAL_BACKTEST_SQL = f"""
WITH {sql.USABLE_CTE},
dated AS (SELECT *, year({sql.to_timestamp("ts")})::INTEGER AS own_year FROM usable LEFT JOIN movies USING (item_id)),
runs AS (
    SELECT *, own_year < rating_year AS past
    FROM dated JOIN (SELECT DISTINCT own_year AS rating_year FROM dated) ON own_year <= rating_year),
first AS (SELECT *, rating - avg(rating) FILTER (past) OVER (PARTITION BY rating_year) AS after_mean FROM runs),
second AS (SELECT *, after_mean - {_past_effect_sql("after_mean", "item_id", 2.5)} AS after_item FROM first),
third AS (SELECT *, after_item - {_past_effect_sql("after_item", "user_id", 5)} AS after_user FROM second),
fourth AS (SELECT *, after_user - {_past_effect_sql("after_user", "genres", 0)} AS after_genre FROM third),
fifth AS (
    SELECT *, after_genre - coalesce({_past_effect_sql("after_genre", "user_id, genres", 8)}, 0) AS after_user_genre,
           NOT past AND after_user IS NOT NULL AS scored
    FROM fourth)
SELECT rating_year, count(*) FILTER (past) AS n_train, count(*) FILTER (scored) AS n_scored,
       count(*) FILTER (NOT past AND NOT scored) AS n_cold,
       sqrt(avg(pow(after_mean, 2)) FILTER (scored)) AS rmse_mean,
       sqrt(avg(pow(after_genre, 2)) FILTER (scored)) AS rmse_baseline,
       sqrt(avg(pow(after_user_genre, 2)) FILTER (scored)) AS rmse_personalized
FROM fifth GROUP BY rating_year HAVING n_train > 0"""
