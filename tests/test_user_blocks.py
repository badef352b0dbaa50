"""Tests for fitting the user terms in blocks partitioned by user."""

import pytest
from pyspark import TaskContext
from pyspark.sql.types import StructType

from starfit.model import user_sums
from starfit.model.fit import ModelFit
from starfit.operators import skew
from starfit.operators.user_blocks import map_user_blocks
from starfit.sources.scratch import materialize
from tests.support import assert_rows, to_sorted_rows, count_shuffled_rows

N_RATINGS = 12_000


@pytest.fixture(scope="module")
def ratings(spark):
    columns = (
        "id DIV 40 AS user_id",
        "id % 61 AS item_id",
        "pmod(hash(id), 10) / 2 + 0.5D AS rating",
        "id AS ts",
    )
    return materialize(spark.range(N_RATINGS, numPartitions=2).selectExpr(*columns))


@pytest.fixture(scope="module")
def movies(catalog):
    return catalog({item: ("Drama", "", None)[item % 3] for item in range(60)})


def test_user_terms_avoid_per_rating_shuffle(
    spark, ratings, movies, without_broadcasts
):
    assert (
        count_shuffled_rows(spark, lambda: ModelFit(ratings, movies).effects("user"))
        < N_RATINGS / 10
    )


def test_map_user_blocks_keeps_rows_with_unmatched_items(table):
    ratings_df = table(
        [(user, user) for user in (None, *range(20))], "user_id bigint, item_id bigint"
    )
    items_df = table([(3, "Drama")], "item_id bigint, genres string")
    schema = StructType.fromDDL("item_id bigint, user_id bigint, genres string")
    result_df = map_user_blocks(ratings_df, 21, items_df, lambda block: block, schema)
    assert_rows(result_df, to_sorted_rows(ratings_df.join(items_df, "item_id", "left")))


def test_user_exceeding_block_size_is_hot_even_with_few_partitions(
    ratings, monkeypatch
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(user_sums, "ROWS_PER_BLOCK", 200)
    skewed_df = ratings.selectExpr("greatest(user_id, 9) AS user_id")
    assert not skew.KeySample(skewed_df).hot_keys("user_id")
    assert_rows(
        skewed_df.where(
            user_sums.find_hot_users(skew.KeySample(skewed_df), N_RATINGS).is_hot()
        ).distinct(),
        [(9,)],
    )


def test_fit_through_genre_term_avoids_per_rating_shuffle(
    spark, ratings, movies, without_broadcasts
):
    assert (
        count_shuffled_rows(
            spark, lambda: ModelFit(ratings, movies, last_term="genre").effects("genre")
        )
        < N_RATINGS / 10
    )


def test_arrow_batch_byte_limit_is_overridden_only_for_fit_tasks(
    spark, ratings, movies, monkeypatch
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_rows_with_sums = user_sums._rows_with_sums

    def checked_rows_with_sums(block, residuals):
        assert TaskContext.get().getLocalProperty(config_key) == str(2**31 - 1)
        return original_rows_with_sums(block, residuals)

    monkeypatch.setattr(user_sums, "_rows_with_sums", checked_rows_with_sums)
    assert ModelFit(ratings, movies).effects("user").count() == N_RATINGS / 40
    assert spark.sparkContext.getLocalProperty(config_key) is None
