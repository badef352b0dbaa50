"""Deterministic samples and splits of the ratings."""

from pyspark.sql import DataFrame, SparkSession

from starfit.operators import sampling, summaries
from starfit.operators.splits import (
    HOLDOUT_ONE_IN,
    HOLDOUT_SALT,
    Split,
    holdout_split,
    nested_splits,
    stack,
    train_validation_holdout_split,
)
from starfit.plans.datasets import publish_three_way_split
from starfit.queries.sql import THREE_WAY_SPLIT_CTES, TWO_WAY_SPLIT_CTES
from starfit.sources.scratch import releases_scratch, create_scratch_folder
from starfit.sources.tables import RATING_COLUMNS, read_valid_ratings


def dev_and_holdout(spark: SparkSession, data_dir: str) -> Split:
    """Return the outer (dev/holdout) split of the standard ratings table, shared by other queries."""
    return holdout_split(read_valid_ratings(spark, data_dir))


def train_and_validation(spark: SparkSession, data_dir: str) -> Split:
    """Return the inner (train/validation) split with the default seed, shared by other queries."""
    return nested_splits(read_valid_ratings(spark, data_dir))[0]


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each rating is in a deterministic 10% sample stratified by rating value."""
    return sampling.stratified_sample(
        read_valid_ratings(spark, data_dir), HOLDOUT_ONE_IN, HOLDOUT_SALT
    )


STRATIFIED_SAMPLE_SQL = f"WITH {TWO_WAY_SPLIT_CTES} FROM holdout_sample"


def warm_start_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating 'dev' or 'holdout'. ``returned`` flags sampled rows moved back to dev to avoid cold starts."""
    split = dev_and_holdout(spark, data_dir)
    unsampled = split.unsampled.selectExpr(
        "*", "'dev' AS split_name", "false AS returned"
    )
    return unsampled.union(
        split.sampled.selectExpr(
            *RATING_COLUMNS, "IF(held_out, 'holdout', 'dev')", "NOT held_out"
        )
    )


WARM_START_SPLIT_SQL = f"""
WITH {TWO_WAY_SPLIT_CTES}
SELECT user_id, item_id, rating, ts, if(drawn, 'holdout', 'dev') AS split_name, sampled AND NOT drawn AS returned
FROM holdout_draw"""


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train, validation and holdout sets, and read back every rating with its ``split_name``."""
    published = publish_three_way_split(
        read_valid_ratings(spark, data_dir), create_scratch_folder(spark)
    )
    return stack(
        "split_name", **{name: published.table(name) for name in published.schemas}
    )


THREE_WAY_SPLIT_SQL = f"""
WITH {THREE_WAY_SPLIT_CTES}
SELECT *, 'train' AS split_name FROM train
UNION ALL SELECT *, 'validation' FROM validation
UNION ALL SELECT *, 'holdout' FROM holdout"""


@releases_scratch
def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each split's size, density and mean rating. Ratings per item indicate how much shrinkage matters."""
    labeled_ratings = stack(
        "split_name",
        **train_validation_holdout_split(read_valid_ratings(spark, data_dir)),
    )
    return summaries.summarize_splits(labeled_ratings, "split_name")


SPLIT_SUMMARY_SQL = f"""
SELECT split_name, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       n_ratings / n_items AS ratings_per_item, avg(rating) AS avg_rating
FROM ({THREE_WAY_SPLIT_SQL}) GROUP BY split_name"""
