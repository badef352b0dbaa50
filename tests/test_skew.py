"""Tests that the code paths for large, skewed tables return the same results as the default paths."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from starfit.model.user_sums import sum_by_user
from starfit.operators import skew
from starfit.queries import all_queries, get_query_sql
from tests.support import (
    assert_rows,
    assert_tables_equal,
    run_queries_concurrently,
    run_sql,
)

ROWS_SCHEMA = (
    "user_id bigint, genres string, ts bigint, held_out boolean, residual double"
)
JOIN_QUERIES = (
    "enrich_ratings",
    "item_count_window",
    "user_sessions",
    "cold_start_requests",
    "predict_ratings",
    "validation_predictions",
    "recommend_unrated",
)


@pytest.fixture
def whole_sample(monkeypatch):
    """Sample every row, because a 1% sample detects no hot keys in a small table."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)


def test_only_keys_exceeding_half_an_average_partition_are_hot(spark, configure):
    configure({"spark.sql.shuffle.partitions": "20"})
    df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 = 1 THEN -2 ELSE id END AS key"
    )
    hot_keys = skew.KeySample(df).hot_keys("key")
    splits_by_key = dict(
        df.where(hot_keys.is_hot())
        .select("key", hot_keys.n_pieces())
        .distinct()
        .collect()
    )
    assert splits_by_key.keys() == {-1, -2}
    assert splits_by_key[-1] > 20 > splits_by_key[-2] > 1


def test_sum_by_user_aggregates_hot_users_across_partitions(table, whole_sample):
    rng = random.Random(4)
    users = [7] * 200 + [8] * 100 + [rng.randrange(20, 90) for _ in range(300)]
    rows = [
        (
            user,
            rng.choice(["a", "", None]),
            rng.randrange(3),
            rng.random() < 0.3,
            rng.random(),
        )
        for user in users
    ]
    sums = defaultdict(lambda: (0, 0.0))
    for user, genres, _, held_out, residual in rows:
        for key in (user, (user, genres)):
            sums[key] = (
                sums[key] if held_out else (sums[key][0] + 1, sums[key][1] + residual)
            )

    df = table(rows, ROWS_SCHEMA).repartition(4)
    actual = sum_by_user(df, skew.KeySample(df).hot_keys("user_id"))

    assert_rows(
        actual.ratings, [(*row[:4], *sums[row[0]], *sums[row[:2]]) for row in rows]
    )
    assert_rows(
        actual.pairs,
        {(user, *sums[user], genres, *sums[user, genres]) for user, genres, *_ in rows},
    )
    assert_rows(actual.users, {(user, *sums[user]) for user in users})
    assert (
        actual.ratings.where("user_id = 7")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_queries_match_reference_sql_without_broadcasts(
    spark, awkward, without_broadcasts, whole_sample
):
    queries = {name: all_queries()[name] for name in JOIN_QUERIES}
    for name, result in run_queries_concurrently(spark, queries, awkward).items():
        assert_tables_equal(result, run_sql(get_query_sql(queries[name]), awkward))
