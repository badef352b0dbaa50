"""Tests for the shuffle volume of expensive jobs when their tables are too large to broadcast."""

import re

import pytest
from starfit.model import recommend
from starfit.model.fit import ModelFit
from starfit.model.rating_model import RatingModel
from starfit.operators import skew, user_blocks
from starfit.operators.joins import semi_join_prefilter, bloom_prefilter
from starfit.operators.windows import window_moments
from starfit.plans import validation
from starfit.plans.tuning import TuningRun
from starfit.queries import evaluation
from starfit.sources import scratch
from starfit.sources.scratch import materialize
from starfit.streaming.incremental import create_running_totals_table
from tests.support import (
    assert_rows,
    assert_tables_equal,
    physical_plan,
    to_sorted_rows,
    count_shuffled_rows,
    run_sql,
)

N_RATINGS = 12_000


@pytest.fixture(scope="module")
def ratings(spark):
    """Return ratings from 300 users who each rate 40 of 60 items, spread over twelve years."""
    columns = (
        "id DIV 40 AS user_id",
        "(id % 40 + id DIV 40) % 60 AS item_id",
        "pmod(hash(id), 10) / 2 + 0.5D AS rating",
        "pmod(hash(id, 1), 12) * 32000000L AS ts",
    )
    return materialize(spark.range(N_RATINGS, numPartitions=2).selectExpr(*columns))


@pytest.fixture(scope="module")
def movies(catalog):
    return catalog({item: ("Drama", "Comedy", None)[item % 3] for item in range(60)})


@pytest.fixture(scope="module")
def fit(ratings, movies):
    fit = ModelFit(ratings, movies)
    fit.effects("user_genre")
    return fit


@pytest.fixture
def small_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2048"})


def test_backtest_shares_one_ratings_shuffle_across_years(
    spark, ratings, movies, without_broadcasts
):
    assert (
        count_shuffled_rows(spark, lambda: validation.backtest(ratings, movies))
        < 3 * N_RATINGS
    )


def test_backtest_matches_reference_sql_with_hot_users(spark, awkward, monkeypatch):
    monkeypatch.setattr(
        user_blocks, "_FEWEST_USERS_PER_BLOCK", user_blocks.ROWS_PER_BLOCK // 8
    )
    actual = evaluation.temporal_backtest(spark, awkward).toArrow()
    assert_tables_equal(actual, run_sql(evaluation.TEMPORAL_BACKTEST_SQL, awkward))


def test_window_sweep_avoids_per_timestamp_shuffle(spark):
    residuals_df = spark.range(N_RATINGS).selectExpr(
        "id * 100 AS ts", "id % 9 = 0 AS held_out", "id % 5 - 2D AS residual"
    )
    assert (
        count_shuffled_rows(spark, lambda: window_moments(residuals_df, [60, 3600]))
        < N_RATINGS / 100
    )


def test_personalized_recommendations_do_not_shuffle_candidates(spark, fit, movies):
    recommender = recommend.Recommender(fit, movies).prepare()
    assert (
        count_shuffled_rows(spark, recommender.personalized)
        <= 300 + fit.effects("user_genre").count()
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(
    spark, small_broadcasts
):
    users_df = spark.range(-1, N_RATINGS).selectExpr("nullif(id, -1) AS user_id")
    keys_df = spark.range(-20, N_RATINGS, 20).selectExpr(
        "INT(nullif(id, -20)) AS user_id"
    )
    retained_ids = {
        user_id
        for (user_id,) in bloom_prefilter(users_df, keys_df, ["user_id"]).collect()
    }
    assert (
        retained_ids >= {None, *range(0, N_RATINGS, 20)}
        and len(retained_ids) < N_RATINGS / 10
    )


def test_fit_with_hot_user_does_not_join_all_ratings_twice(
    spark, ratings, movies, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    skewed_df = ratings.selectExpr(
        "greatest(user_id, 60) AS user_id",
        "greatest(item_id, 20) AS item_id",
        "rating",
        "ts",
    )
    assert (
        count_shuffled_rows(spark, lambda: ModelFit(skewed_df, movies).effects("user"))
        < 2.2 * N_RATINGS
    )


def test_shared_lambda_sweep_shuffles_by_user_once_before_widening_rows(ratings):
    plan = physical_plan(
        ModelFit(ratings.selectExpr("*", "ts = 0 AS held_out")).shared_lambda_curve(
            [0.0, 2.0]
        )
    )
    assert re.findall(r"Exchange hashpartitioning\(user_id.*?\), (\w+)", plan) == [
        "REPARTITION_BY_COL"
    ]


def test_shared_lambda_sweep_is_unchanged_by_skew_handling(ratings, monkeypatch):
    skewed_df = ratings.selectExpr(
        "greatest(user_id, 60) AS user_id",
        "item_id",
        "rating",
        "ts",
        "ts = 0 AS held_out",
    )
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 0.0)
    expected = to_sorted_rows(ModelFit(skewed_df).shared_lambda_curve([0.0, 2.0]))
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    assert_rows(ModelFit(skewed_df).shared_lambda_curve([0.0, 2.0]), expected)


def test_top_k_unrated_shuffles_only_ratings_of_top_ranked_items(spark):
    items_df = spark.range(4000).toDF("item_id")
    users_df = spark.range(30).toDF("user_id")
    rated_df = spark.range(N_RATINGS).selectExpr(
        "id DIV 400 AS user_id", "id % 400 * 10 AS item_id"
    )
    assert (
        count_shuffled_rows(
            spark,
            lambda: recommend.top_k_unrated(
                items_df, ["item_id"], users_df, rated_df, 3
            ),
        )
        < N_RATINGS
    )


def test_top_k_unrated_handles_users_with_many_rated_items(spark):
    items_df = spark.range(400).toDF("item_id")
    users_df = spark.range(254, 261).toDF("user_id")
    rated_df = users_df.selectExpr(
        "user_id", "explode(sequence(0L, user_id - 1)) AS item_id"
    )
    result_df = recommend.top_k_unrated(
        items_df, ["item_id"], users_df, rated_df, 3
    ).select("user_id", "place", "item_id")
    assert_rows(
        result_df,
        [
            (user, rank, user + rank - 1)
            for user in range(254, 261)
            for rank in (1, 2, 3)
        ],
    )


def test_semi_join_prefilter_prunes_model_table_when_requests_are_too_large_to_broadcast(
    spark, small_broadcasts
):
    model_df = spark.range(N_RATINGS).toDF("user_id")
    requests_df = spark.range(0, N_RATINGS, 20).toDF("user_id")
    retained_ids = {
        user_id
        for (user_id,) in semi_join_prefilter(
            model_df, requests_df, ["user_id"]
        ).collect()
    }
    assert (
        retained_ids >= set(range(0, N_RATINGS, 20))
        and len(retained_ids) < N_RATINGS / 10
    )


def test_tuning_stopped_after_user_term_does_not_materialize_ratings(
    spark, ratings, movies, tmp_path, monkeypatch
):
    run = TuningRun(spark, str(tmp_path))
    materialized_dfs = []
    original_store = scratch._store
    run.split(ratings, movies)
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda *args: materialized_dfs.append(original_store(*args))
        or materialized_dfs[-1],
    )
    partial_sweep = run.sweep(stop_after="user_lambda")
    assert max(df.count() for df in materialized_dfs) == 300
    assert_rows(
        partial_sweep.tune("user_lambda").curve,
        to_sorted_rows(partial_sweep.curve("user_lambda")),
    )


def test_batch_too_large_to_broadcast_does_not_shuffle_stored_table(
    spark, tmp_path, small_broadcasts
):
    totals_table = create_running_totals_table(
        spark, str(tmp_path), "key bigint, n bigint", ["key"]
    )
    totals_table.start_from(
        spark.range(N_RATINGS).selectExpr("xxhash64(id) AS key", "1L AS n")
    )
    batch_df = spark.range(0, N_RATINGS, 20).selectExpr(
        "xxhash64(id) AS key", "1L AS n"
    )
    assert (
        count_shuffled_rows(
            spark, lambda: totals_table.add_batch(0, batch_df) or batch_df
        )
        < N_RATINGS / 2
    )
    assert_rows(
        totals_table.read().groupBy("n").count(), [(1, N_RATINGS - 600), (2, 600)]
    )


def test_fit_through_genre_term_shuffles_ratings_at_most_twice(
    spark, ratings, movies, without_broadcasts
):
    assert (
        count_shuffled_rows(
            spark, lambda: ModelFit(ratings, movies, last_term="genre").effects("genre")
        )
        < 2.2 * N_RATINGS
    )


def test_partial_fits_match_full_fit_with_hot_users(ratings, movies, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    skewed_df = ratings.selectExpr(
        "greatest(user_id, 60) AS user_id",
        "item_id",
        "rating",
        "ts",
        "ts = 0 AS held_out",
    )
    partial_fit = ModelFit(skewed_df, movies, last_term="genre")
    full_fit = ModelFit(skewed_df, movies)
    for term in ("user", "genre"):
        assert_rows(partial_fit.effects(term), to_sorted_rows(full_fit.effects(term)))
    expected_cells_df = (
        full_fit.residuals("user")
        .where("NOT held_out")
        .groupBy("user_id", "item_id")
        .avg("residual")
    )
    assert_rows(ModelFit(skewed_df).cells(), to_sorted_rows(expected_cells_df))


def test_recommendations_for_requested_users_shuffle_fewer_rows_than_they_return(
    spark, fit, movies
):
    recommender = recommend.Recommender(
        fit, movies, spark.range(100).toDF("user_id")
    ).prepare()
    assert count_shuffled_rows(spark, recommender.personalized) < 100 * 10


def test_genre_term_adds_no_ratings_shuffle_after_user_term(
    spark, ratings, movies, without_broadcasts
):
    partial_fit = ModelFit(ratings, movies, last_term="genre")
    partial_fit.sums("user")
    assert count_shuffled_rows(spark, lambda: partial_fit.sums("genre")) < 100


def test_user_list_too_large_to_broadcast_does_not_shuffle_all_user_genre_effects(
    spark, catalog, configure
):
    columns = (
        "id DIV 30 AS user_id",
        "id % 30 AS item_id",
        "pmod(hash(id), 10) / 2 + 0.5D AS rating",
        "0L AS ts",
    )
    movies = catalog({item: f"Genre {item}" for item in range(30)})
    fit = ModelFit(spark.range(60_000, numPartitions=2).selectExpr(*columns), movies)
    effects_by_term = {
        term: materialize(fit.effects(term))
        for term in ("item", "user", "genre", "user_genre")
    }
    requested_users_df = spark.range(-100_000, 2000, 20).toDF("user_id")
    recommender = recommend.Recommender(
        RatingModel(fit.mu, 60_000, {}, effects_by_term), movies, requested_users_df
    ).prepare()
    rows_with_broadcast = to_sorted_rows(recommender.personalized())
    configure({"spark.sql.autoBroadcastJoinThreshold": "30000"})
    assert count_shuffled_rows(spark, recommender.personalized) < 60_000 / 2
    assert_rows(recommender.personalized(), rows_with_broadcast)


def test_time_bucket_shuffle_projects_one_residual_per_rating(
    ratings, movies, without_broadcasts, monkeypatch
):
    fit = ModelFit(ratings, movies)
    fit.sums("time")
    monkeypatch.setattr("starfit.model.fit.materialize", physical_plan)
    shuffled_columns = re.search(
        r"Exchange hashpartitioning\(time_bucket.*\n.*Project \[(.*)", fit.count_moments
    )[1]
    assert "residual#" in shuffled_columns and "AS b_user_genre" not in shuffled_columns
