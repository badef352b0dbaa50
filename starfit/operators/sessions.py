"""Sessionization: group each user's ratings into sessions separated by an inactivity gap.

A *span* is a partial session: ``user_id``, ``first_ts``, ``last_ts``, and the count ``n`` and ``total`` of its
ratings. Spans can be merged in any order, which lets batch and streaming jobs share this code.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, posexplode, sequence, when

from starfit.functions.times import time_bucket
from starfit.operators.joins import lookup_join, measured
from starfit.operators.skew import KeySample

SESSION_GAP_SECONDS = 1920
_GAPS_PER_TIME_CHUNK = 1024


def build_rating_spans(
    ratings: DataFrame, pause: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Build one span per user and tumbling window of ``pause`` seconds, which is too short to contain a session gap."""
    return (
        ratings.groupBy("user_id", time_bucket(col("ts"), pause).alias("slot"))
        .agg(
            *map(
                expr,
                (
                    "min(ts) AS first_ts",
                    "max(ts) AS last_ts",
                    "count(*) AS n",
                    "sum(rating) AS total",
                ),
            )
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, pause: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge spans that overlap, or are at most ``pause`` seconds apart, into complete sessions.

    Each user's timeline is split into chunks of a few weeks that are merged independently. Only spans near a chunk
    boundary are then merged in a single task, so hot users do not cause skew.
    """
    chunk_secs = pause * _GAPS_PER_TIME_CHUNK
    premerged_df = _merge_spans(
        _split_spans(spans, chunk_secs), time_bucket(col("first_ts"), chunk_secs), pause
    )
    start = time_bucket(col("first_ts") - pause, chunk_secs)
    end = time_bucket(col("last_ts") + pause, chunk_secs)
    return _merge_spans(premerged_df, when(start == end, start), pause)


def _split_spans(spans: DataFrame, chunk_secs: int) -> DataFrame:
    """Split each span into one row per time chunk it covers. Only the first row keeps ``n`` and ``total``."""
    chunk_ids = sequence(
        time_bucket(col("first_ts"), chunk_secs),
        time_bucket(col("last_ts"), chunk_secs),
    )
    return spans.select(
        "*", posexplode(chunk_ids).alias("piece", "stretch")
    ).selectExpr(
        "user_id",
        f"greatest(first_ts, stretch * {chunk_secs}) AS first_ts",
        f"least(last_ts, (stretch + 1) * {chunk_secs} - 1) AS last_ts",
        "IF(piece = 0, n, 0) AS n",
        "IF(piece = 0, total, 0) AS total",
    )


def _merge_spans(spans: DataFrame, chunk_id: Column, pause: int) -> DataFrame:
    window = Window.partitionBy("user_id", "stretch").orderBy("first_ts")
    is_new_session = (
        col("first_ts")
        - F.max("last_ts").over(window.rowsBetween(Window.unboundedPreceding, -1))
        > pause
    )
    agg_exprs = (
        "min(first_ts) AS first_ts",
        "max(last_ts) AS last_ts",
        "sum(n) AS n",
        "sum(total) AS total",
    )
    return (
        spans.withColumn("stretch", chunk_id)
        .withColumn("opens", is_new_session)
        .withColumn("sitting", count_if("opens").over(window))
        .groupBy("user_id", "stretch", "sitting")
        .agg(*map(expr, agg_exprs))
        .drop("stretch", "sitting")
    )


def summarize_sessions(spans: DataFrame) -> DataFrame:
    """Replace the ``total`` of each merged span with its ``avg_rating``."""
    return spans.selectExpr(
        "user_id", "first_ts", "last_ts", "n", "total / n AS avg_rating"
    )


def user_sessions(ratings: DataFrame, pause: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return every session with its ``mood``: the session's mean rating minus the user's overall mean rating."""
    sessions = summarize_sessions(
        merge_spans(build_rating_spans(ratings, pause), pause)
    )
    user_means = measured(ratings.groupBy("user_id").agg(avg("rating").alias("usual")))
    joined_df = lookup_join(sessions, user_means, ["user_id"], KeySample(ratings))
    return joined_df.selectExpr(*sessions.columns, "avg_rating - usual AS mood")
