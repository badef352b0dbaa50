"""Report queries, each built from the development set only."""

from pyspark.sql import DataFrame, SparkSession

from starfit.model.fit import ModelFit
from starfit.plans import reports
from starfit.queries import exploration, sql
from starfit.queries.recommendations import (
    TOP_RAW_ITEMS_SELECT,
    TOP_REGULARIZED_ITEMS_SELECT,
    TOP_FANS_SELECT,
    GENRE_AFFINITY,
    top_ten_sql,
)
from starfit.queries.splits import dev_and_holdout, train_and_validation
from starfit.queries.tuning import TUNED_CTES, tune_on_train
from starfit.sources.scratch import (
    releases_scratch,
    create_scratch_folder,
    scratch_scope,
)
from starfit.sources.tables import read_movies


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration tables and read back their counts."""
    output_dir = create_scratch_folder(spark)
    with scratch_scope(spark):
        dev = dev_and_holdout(spark, data_dir).kept
        movies = read_movies(spark, data_dir)
        return reports.exploration_overview(
            reports.write_exploration_report(dev, movies, output_dir)
        )


EXPLORATION_REPORT_SQL = f"""
WITH {sql.TWO_WAY_SPLIT_CTES}
FROM (
    WITH ratings AS (FROM dev)
    SELECT 'rating' AS section_name, bin_index::VARCHAR AS label, n FROM ({exploration.RATING_HISTOGRAM_SQL})
    UNION ALL SELECT 'rating_' || era, bin_index::VARCHAR, n FROM ({exploration.RATING_HISTOGRAM_BY_ERA_SQL})
    UNION ALL SELECT 'item_popularity', bin_index::VARCHAR, n FROM ({exploration.ITEM_POPULARITY_HISTOGRAM_SQL})
    UNION ALL SELECT 'user_activity', bin_index::VARCHAR, n FROM ({exploration.USER_ACTIVITY_HISTOGRAM_SQL})
    UNION ALL SELECT 'day', rating_day::VARCHAR, n FROM ({exploration.RATINGS_PER_DAY_SQL})
    UNION ALL SELECT 'top_genres', genres, n FROM ({exploration.TOP_GENRE_COMBINATIONS_SQL})
    UNION ALL SELECT 'genre', genre, n_items FROM ({exploration.GENRE_VOCABULARY_SQL}))"""


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the model, write its rankings and diagnostics, and read back its four top-ten lists."""
    output_dir = create_scratch_folder(spark)
    with scratch_scope(spark):
        return reports.model_overview(
            reports.write_model_report(tune_on_train(spark, data_dir), output_dir)
        )


MODEL_REPORT_SQL = f"""
WITH {TUNED_CTES}
SELECT 'items_raw' AS section_name, place, item_id AS entity_id, title, effect FROM ({TOP_RAW_ITEMS_SELECT})
UNION ALL SELECT 'items_regularized', place, item_id, title, effect FROM ({TOP_REGULARIZED_ITEMS_SELECT})
UNION ALL SELECT lower(genres) || '_fans', place, user_id, NULL, effect FROM ({TOP_FANS_SELECT})"""


@releases_scratch
def fan_recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline and personalized top-ten lists for the training set's top drama fan and top comedy fan."""
    movies = read_movies(spark, data_dir)
    return reports.recommend_for_top_fans(
        ModelFit(train_and_validation(spark, data_dir).kept, movies), movies
    )


_IS_FAN = "user_id IN (SELECT user_id FROM fans)"
FAN_RECOMMENDATION_REPORT_SQL = f"""
WITH {sql.THREE_WAY_SPLIT_CTES}, {sql.model("train")}, fans
    AS (SELECT genres AS fan_of, user_id FROM ({TOP_FANS_SELECT}) WHERE place = 1)
SELECT fan_of, model_name, place, user_id, item_id, title, prediction
FROM fans JOIN (SELECT *, 'baseline' AS model_name FROM ({top_ten_sql("0", _IS_FAN)})
                UNION ALL SELECT *, 'personalized' FROM ({top_ten_sql(GENRE_AFFINITY, _IS_FAN)})) USING (user_id)"""
