import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from starfit.operators import joins
from starfit.operators.joins import with_join_hint, lookup_join, with_known_flags
from starfit.operators.partitions import estimate_size_bytes, explode_range
from starfit.sources.scratch import materialize
from tests.support import assert_rows, physical_plan


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_lookup_join_is_null_safe_for_string_keys_but_not_ids(
    table, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    df = table(
        [(1, "a"), (1, None), (1, ""), (None, "a"), (2, "a")] * 2,
        "user_id bigint, genres string",
    )
    effects_df = table(
        [(1, "a", 1), (1, None, 2), (None, "a", 3)],
        "user_id bigint, genres string, effect int",
    )
    expected = [
        (1, "a", 1),
        (1, None, 2),
        (1, "", None),
        (None, "a", None),
        (2, "a", None),
    ] * 2
    assert_rows(lookup_join(df, effects_df, ["user_id", "genres"]), expected)


@pytest.mark.parametrize(
    "hot_key", ["7", "-1", "NULL"], ids=["listed", "unlisted", "null"]
)
def test_lookup_join_distributes_hot_key_and_keeps_duplicates(
    spark, without_broadcasts, configure, hot_key
):
    configure({"spark.sql.shuffle.partitions": "16"})
    df = spark.range(0, 60_000, numPartitions=16).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id % 1000) AS item_id"
    )
    joined_df = lookup_join(
        df,
        spark.range(1000).selectExpr("id AS item_id", "id * 2 AS twice"),
        ["item_id"],
    )

    assert largest_task_share(joined_df) < 0.2
    expected_df = df.selectExpr(
        "item_id", "IF(item_id >= 0, item_id * 2, NULL) AS twice"
    )
    assert_rows(
        joined_df.groupBy(*joined_df.columns).count(),
        expected_df.groupBy(*expected_df.columns).count().collect(),
    )


def test_small_batch_does_not_shuffle_large_lookup_table(spark, table, configure):
    lookup_df = materialize(
        spark.range(50_000).selectExpr("id AS user_id", "id / 2 AS effect")
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                estimate_size_bytes(lookup_df) // 10
            )
        }
    )
    joined_df = lookup_join(
        table([(4,), (4,), (-1,)], "user_id bigint"), lookup_df, ["user_id"]
    )
    assert "LeftSemi, BuildRight" in physical_plan(joined_df)
    assert_rows(joined_df, [(4, 2.0), (4, 2.0), (-1, None)])


def test_known_flags_check_users_and_items_independently(table):
    history_df = table([(1, 10, 3.0, 0), (2, 20, 3.0, 0)])
    pairs_df = table([(1, 20), (3, 10), (1, None)], "user_id bigint, item_id bigint")
    assert_rows(
        with_known_flags(pairs_df, history_df),
        [(1, 20, True, True), (3, 10, False, True), (1, None, True, False)],
    )


def test_explode_range_splits_long_range_across_partitions_without_gaps(table):
    exploded_df = explode_range(
        table([(200_000,), (2,), (0,), (None,)], "n bigint"), col("n"), "step"
    )
    summary_df = exploded_df.groupBy("n").agg(
        count("*"), count_distinct("step"), F.min("step"), F.max("step")
    )
    assert_rows(summary_df, [(200_000, 200_000, 200_000, 1, 200_000), (2, 2, 2, 1, 2)])
    assert largest_task_share(exploded_df) < 0.5


@pytest.mark.parametrize(
    "share, join", [(1 << 20, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_join_hint_uses_shuffled_hash_join_only_for_small_partitions(
    spark, monkeypatch, share, join
):
    monkeypatch.setattr(joins, "_LARGEST_HASHED_SHARE", share)
    assert join in physical_plan(
        spark.range(100).join(with_join_hint(spark.range(100)), "id", "left")
    )
