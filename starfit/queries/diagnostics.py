"""Diagnostic queries for time and popularity effects in the ratings and the model residuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from starfit.model import diagnostics
from starfit.model.parameters import SPANS, TIME_WINDOWS
from starfit.model.time_sources import attribute_time_effect
from starfit.operators.loess import Loess
from starfit.operators.summaries import item_means
from starfit.operators.windows import window_agreement
from starfit.queries import sql
from starfit.queries.effects import FITTED_CTES, fit_on_all_ratings
from starfit.queries.splits import train_and_validation
from starfit.queries.tuning import VALIDATED_CTES, fit_on_train
from starfit.sources.scratch import releases_scratch
from starfit.sources.tables import read_valid_ratings

_WIDTHS_UP_TO_A_WEEK = (*TIME_WINDOWS, 604_800)


@releases_scratch
def window_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per eight-minute window, separately for the train and validation sets."""
    return diagnostics.split_window_means(train_and_validation(spark, data_dir).rows)


_TRAIN_AND_VALIDATION = "(SELECT *, 'train' AS split_name FROM train UNION ALL SELECT *, 'validation' FROM validation)"
WINDOW_MEAN_RATING_SQL = f"""
WITH {sql.THREE_WAY_SPLIT_CTES}
SELECT split_name, {sql.to_timestamp("floor(ts / 480) * 480")} AS window_start, count(*) AS n, avg(rating) AS avg_rating
FROM {_TRAIN_AND_VALIDATION} GROUP BY ALL"""


@releases_scratch
def window_mean_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely train and validation mean ratings correlate at each window width."""
    return window_agreement(
        train_and_validation(spark, data_dir).rows, _WIDTHS_UP_TO_A_WEEK
    )


WINDOW_MEAN_AGREEMENT_SQL = f"""
WITH {sql.THREE_WAY_SPLIT_CTES},
scored AS (
    SELECT candidate, floor(ts / candidate) AS bucket, rating,
           avg(rating) FILTER (split_name = 'train') OVER (PARTITION BY candidate, floor(ts / candidate)) AS train_mean
    FROM {_TRAIN_AND_VALIDATION}, {sql.grid(_WIDTHS_UP_TO_A_WEEK)} QUALIFY split_name = 'validation'),
shared AS (
    SELECT candidate, bucket, train_mean, avg(rating) AS own_mean FROM scored WHERE train_mean IS NOT NULL
    GROUP BY ALL),
agreement AS (
    SELECT candidate, count(*) AS n,
           if(min(train_mean) < max(train_mean) AND min(own_mean) < max(own_mean), corr(train_mean, own_mean), NULL)
               AS correlation
    FROM shared GROUP BY ALL),
errors AS (
    SELECT candidate, sqrt(avg(pow(rating - coalesce(train_mean, (SELECT avg(rating) FROM train)), 2))) AS rmse
    FROM scored GROUP BY ALL)
SELECT candidate AS width, coalesce(n, 0) AS n_windows, correlation, rmse
FROM {sql.grid(_WIDTHS_UP_TO_A_WEEK)} LEFT JOIN agreement USING (candidate) LEFT JOIN errors USING (candidate)"""


@releases_scratch
def time_effect_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the time effect estimated from a user's own session, from other users and from earlier ratings only."""
    return attribute_time_effect(fit_on_train(spark, data_dir))


TIME_EFFECT_ATTRIBUTION_SQL = f"""
WITH {VALIDATED_CTES},
sources AS (SELECT unnest(['none', 'all', 'same_user', 'other_users', 'earlier']) AS source_name),
asked AS MATERIALIZED (SELECT *, row_number() OVER () AS number FROM bucketed WHERE held_out),
scored AS (
    SELECT source_name, number, asked.residual, avg(given.residual) FILTER (CASE source_name
               WHEN 'all' THEN true WHEN 'earlier' THEN given.ts < asked.ts
               WHEN 'same_user' THEN given.user_id = asked.user_id
               WHEN 'other_users' THEN given.user_id != asked.user_id END) AS term
    FROM asked LEFT JOIN (FROM bucketed WHERE NOT held_out) AS given USING (time_bucket), sources GROUP BY ALL)
SELECT source_name, count(number) AS n_validation, count(term) AS n_covered,
       sqrt(avg(pow(residual - coalesce(term, 0), 2))) AS rmse
FROM sources LEFT JOIN scored USING (source_name) GROUP BY ALL"""


@releases_scratch
def rating_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-term trend of eight-minute mean ratings for train and validation, with standard errors."""
    return diagnostics.time_trend(window_mean_rating(spark, data_dir))


def rating_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend of item mean rating against rating count, with standard errors."""
    return diagnostics.popularity_trend(item_means(read_valid_ratings(spark, data_dir)))


def loess_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit LOESS curves of mean rating against item rating count at ten spans."""
    item_stats = item_means(read_valid_ratings(spark, data_dir))
    points = item_stats.groupBy(col("n").alias("x")).agg(avg("avg_rating").alias("y"))
    return (
        Loess(points).at_points(SPANS).select("grid_index", "x", "span", "y", "fitted")
    )


_ALL_SPANS = f"SELECT candidate AS span FROM {sql.grid(SPANS)}"
LOESS_FIT_SQL = f"""
WITH {sql.USABLE_CTE},
points AS (
    SELECT x, avg(rating) AS y FROM (SELECT rating, count(*) OVER (PARTITION BY item_id) AS x FROM usable)
    GROUP BY ALL)
SELECT CAST(span * 10 - 1 AS INTEGER) AS grid_index, target AS x, span, max(y) FILTER (weights.x = target) AS y,
       sum(weight * weights.y) AS fitted
FROM ({sql.loess_weights("FROM points", "SELECT x AS target FROM points", _ALL_SPANS)}) AS weights
GROUP BY span, target"""


@releases_scratch
def residual_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's mean residual after each of four model stages, to trace the source of popularity bias."""
    return diagnostics.residual_by_stage(fit_on_all_ratings(spark, data_dir))


RESIDUAL_BY_STAGE_SQL = f"WITH {FITTED_CTES} " + " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, item_id, count(*) AS n, avg(residual) AS avg_residual "
    f"FROM after_{stage} GROUP BY item_id"
    for stage in ("mean", "item", "user", "user_genre")
)


def residual_stage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend of item mean residual against rating count after each of the four stages."""
    return diagnostics.stage_trend(residual_by_stage(spark, data_dir))


@releases_scratch
def residual_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean residual after the first five effects, grouped by item rating count."""
    return diagnostics.residual_by_popularity(fit_on_all_ratings(spark, data_dir))


RESIDUAL_BY_POPULARITY_SQL = f"""
WITH {FITTED_CTES} SELECT item_n AS n, count(DISTINCT item_id) AS n_items, avg(residual) AS avg_bias FROM after_time
GROUP BY ALL"""


@releases_scratch
def residual_popularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth :func:`residual_by_popularity` over the full range of rating counts, with standard errors."""
    return diagnostics.popularity_curve(fit_on_all_ratings(spark, data_dir))


_DEFAULT_SPAN = "SELECT 0.1::DOUBLE AS span"
RESIDUAL_POPULARITY_CURVE_SQL = f"""
WITH {FITTED_CTES},
targets AS (
    SELECT step::INTEGER AS point_index, min(x) + step * (max(x) - min(x)) / 79 AS target
    FROM count_points, range(80) AS steps(step) GROUP BY step),
own AS (
    SELECT sum(((x = target)::DOUBLE - weight) * y) AS error, sum(pow((x = target)::DOUBLE - weight, 2)) AS freedom
    FROM ({sql.loess_weights("FROM count_points", "SELECT x AS target FROM count_points", _DEFAULT_SPAN)})
    GROUP BY target),
noise AS (SELECT if(sum(freedom) < 1e-6, NULL, sum(error * error) / sum(freedom)) AS variance FROM own)
SELECT point_index, target AS x, sum(weight * y) AS fitted, sqrt(sum(weight * weight) * (FROM noise)) AS se
FROM ({sql.loess_weights("FROM count_points", "FROM targets", _DEFAULT_SPAN)}) JOIN targets USING (target)
GROUP BY point_index, target"""
