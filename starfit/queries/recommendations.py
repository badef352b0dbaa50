"""Queries for item and user rankings and per-user top-ten recommendations."""

from pyspark.sql import DataFrame, SparkSession

from starfit.model import rankings
from starfit.model.fit import ModelFit
from starfit.model.recommend import Recommender, score_catalog
from starfit.plans.reports import publish_recommendations
from starfit.queries.effects import FITTED_CTES, fit_on_all_ratings
from starfit.sources.scratch import (
    releases_scratch,
    create_scratch_folder,
    scratch_scope,
)
from starfit.sources.tables import read_movies, read_valid_ratings


def top_items_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten items with the largest unregularized effect. These tend to have few ratings."""
    fit = ModelFit(read_valid_ratings(spark, data_dir))
    return rankings.top_items(fit, read_movies(spark, data_dir), regularized=False)


def top_items_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items after regularization, which shrinks effects estimated from few ratings."""
    fit = ModelFit(read_valid_ratings(spark, data_dir))
    return rankings.top_items(fit, read_movies(spark, data_dir), regularized=True)


_TOP_ITEMS_TEMPLATE = """
SELECT CAST(row_number() OVER (ORDER BY round(exact, 9) DESC, item_id) AS INTEGER) AS place, item_id, title, n,
       round_even(exact, {places}) AS effect
FROM (SELECT DISTINCT item_id, title, item_n AS n, {effect} AS exact FROM after_item WHERE NOT held_out)
QUALIFY place <= 10"""
TOP_RAW_ITEMS_SELECT = _TOP_ITEMS_TEMPLATE.format(
    effect="item_total / item_n", places=2
)
TOP_REGULARIZED_ITEMS_SELECT = _TOP_ITEMS_TEMPLATE.format(effect="b_item", places=3)
TOP_ITEMS_RAW_SQL = f"WITH {FITTED_CTES} {TOP_RAW_ITEMS_SELECT}"
TOP_ITEMS_REGULARIZED_SQL = f"WITH {FITTED_CTES} {TOP_REGULARIZED_ITEMS_SELECT}"


def shrinkage_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's overall rank before and after shrinkage."""
    return rankings.rank_shift(ModelFit(read_valid_ratings(spark, data_dir)))


SHRINKAGE_RANK_SHIFT_SQL = f"""
WITH {FITTED_CTES}
SELECT item_id, item_n AS n, row_number() OVER (ORDER BY round(item_total / item_n, 9) DESC, item_id) AS place_raw,
       row_number() OVER (ORDER BY round(b_item, 9) DESC, item_id) AS place_regularized,
       place_raw - place_regularized AS places_gained
FROM (SELECT DISTINCT item_id, item_n, item_total, b_item FROM after_item)"""


@releases_scratch
def top_genre_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the highest genre affinity for each of drama and comedy."""
    return rankings.top_users_by_genre(fit_on_all_ratings(spark, data_dir))


TOP_FANS_SELECT = """
SELECT genres, CAST(row_number() OVER (PARTITION BY genres ORDER BY round(effect, 9) DESC, user_id) AS INTEGER)
       AS place,
       user_id, n, effect
FROM (SELECT DISTINCT genres, user_id, user_genre_n AS n, b_user_genre AS effect FROM after_user_genre
    WHERE NOT held_out)
WHERE genres IN ('Drama', 'Comedy') QUALIFY place <= 10"""
TOP_GENRE_FANS_SQL = f"WITH {FITTED_CTES} {TOP_FANS_SELECT}"

GENRE_AFFINITY = "coalesce(b_user_genre, 0)"
_USER_ITEM_CROSS_JOIN = """
(FROM (SELECT DISTINCT user_id, mu + b_user AS level FROM after_user),
      (SELECT DISTINCT item_id, title, genres, b_item + b_genre AS merit FROM after_genre))
LEFT JOIN (SELECT DISTINCT user_id AS fan, genres AS liked, b_user_genre FROM after_user_genre)
       ON fan = user_id AND liked IS NOT DISTINCT FROM genres"""


@releases_scratch
def fan_catalog_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full catalog for the top drama fan and top comedy fan, with and without genre affinity."""
    fit = fit_on_all_ratings(spark, data_dir)
    return score_catalog(
        fit,
        fit.movies,
        [row.user_id for row in rankings.top_users_by_genre(fit, k=1).collect()],
    )


FAN_CATALOG_SCORES_SQL = f"""
WITH {FITTED_CTES}
SELECT user_id, item_id, title, genres, level + merit AS baseline, baseline + {GENRE_AFFINITY} AS personalized
FROM {_USER_ITEM_CROSS_JOIN} WHERE user_id IN (SELECT user_id FROM ({TOP_FANS_SELECT}) WHERE place = 1)"""


def top_ten_sql(affinity: str, condition: str = "true") -> str:
    """Build SQL that scores the user-item pairs matching ``condition`` and keeps each user's top ten."""
    return f"""
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(merit + {affinity}, 9) DESC, item_id) AS INTEGER)
           AS place,
       item_id, title, level + merit + {affinity} AS prediction
FROM {_USER_ITEM_CROSS_JOIN} WHERE {condition} QUALIFY place <= 10"""


def recommend_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per user from the item, user and genre effects only. All users get the same items."""
    return Recommender(
        fit_on_all_ratings(spark, data_dir, last_term="genre"),
        read_movies(spark, data_dir),
    ).baseline()


RECOMMEND_BASELINE_SQL = f"WITH {FITTED_CTES} {top_ten_sql('0')}"


def recommend_personalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per user, personalized by the user's affinity for each genre combination."""
    return Recommender(
        fit_on_all_ratings(spark, data_dir), read_movies(spark, data_dir)
    ).personalized()


RECOMMEND_PERSONALIZED_SQL = f"WITH {FITTED_CTES} {top_ten_sql(GENRE_AFFINITY)}"


def recommend_unrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back each user's top ten personalized recommendations, excluding items they have rated."""
    ratings = read_valid_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    with scratch_scope(spark):
        return publish_recommendations(
            ModelFit(ratings, movies), movies, ratings, output_dir
        ).table("recommendations")


_IS_UNRATED = "NOT EXISTS (FROM usable AS rated(rater, rated_item) WHERE rater = user_id AND rated_item = item_id)"
RECOMMEND_UNRATED_SQL = f"WITH {FITTED_CTES} {top_ten_sql(GENRE_AFFINITY, _IS_UNRATED)}"


@releases_scratch
def personalization_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between users' baseline and personalized top-ten recommendations."""
    return Recommender(
        fit_on_all_ratings(spark, data_dir), read_movies(spark, data_dir)
    ).overlap()


PERSONALIZATION_OVERLAP_SQL = f"""
WITH {FITTED_CTES}, own AS MATERIALIZED ({top_ten_sql(GENRE_AFFINITY)}), common AS MATERIALIZED ({top_ten_sql("0")}),
compared AS (
    SELECT count(common.place)::INTEGER AS n_shared, bool_and(common.place IS NOT DISTINCT FROM own.place) AS identical
    FROM own LEFT JOIN common USING (user_id, item_id) GROUP BY user_id)
SELECT n_shared, count(*) AS n_users, count(*) FILTER (identical) AS n_identical FROM compared GROUP BY ALL"""


@releases_scratch
def recommendation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users each item is recommended to, as a measure of catalog coverage."""
    return Recommender(
        fit_on_all_ratings(spark, data_dir), read_movies(spark, data_dir)
    ).reach()


RECOMMENDATION_REACH_SQL = f"""
SELECT item_id, title, count(*) AS n_users, count(*) FILTER (place = 1) AS n_first, avg(place) AS avg_place
FROM ({RECOMMEND_PERSONALIZED_SQL}) GROUP BY ALL"""
