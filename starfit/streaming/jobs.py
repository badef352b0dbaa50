"""Structured Streaming jobs.

Each job owns a folder containing its ``table`` and ``checkpoint``. ``start`` starts or resumes the job, and ``read``
returns the table as of the last committed batch. Results are independent of message order and micro-batch
boundaries. Late ratings are always included, so windows are never finalized.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from starfit.functions.scores import rms_from_sum_squares
from starfit.functions.times import SECONDS_PER_DAY, nearest_day, utc_date
from starfit.model.fold_in import FoldIn
from starfit.model.parameters import DEFAULT_PARAMETERS
from starfit.model.rating_model import RatingModel, Scorer
from starfit.model.recommend import Recommender
from starfit.operators.joins import lookup_join, bloom_prefilter
from starfit.operators.sessions import (
    summarize_sessions,
    merge_spans,
    build_rating_spans,
)
from starfit.operators.windows import window_start
from starfit.sources import exports
from starfit.sources.scratch import COMPACT, materialize
from starfit.sources.tables import RATING_COLUMNS, RATINGS_SCHEMA, is_valid_rating
from starfit.streaming.feeds import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_incremental_query,
    deduplicate_feed,
)
from starfit.streaming.incremental import IncrementalTable, create_running_totals_table


class IncrementalTableJob(ABC):
    """Base class for jobs that maintain an incremental table. The default input is the deduplicated rating feed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = self._open_table(spark, f"{folder}/table")
        self._checkpoint = f"{folder}/checkpoint"

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start processing ``stream_df``, resuming from the checkpoint if one exists."""
        return start_incremental_query(
            self._admit(stream_df), self.table, self._rows_of, self._checkpoint, trigger
        )

    def read(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""
        return self.table.read()

    def _admit(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_feed(stream_df)

    @abstractmethod
    def _open_table(self, spark: SparkSession, folder: str) -> IncrementalTable:
        """Open the job's output table."""

    @abstractmethod
    def _rows_of(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Transform a micro-batch into the rows to merge into the table."""


class DailyCounts(IncrementalTableJob):
    """Count all messages (``n``) and those logged over a day after their event time (``n_late``) per ``rating_day``."""

    def _open_table(self, spark: SparkSession, folder: str) -> IncrementalTable:
        return create_running_totals_table(
            spark, folder, "rating_day date, n bigint, n_late bigint", ["rating_day"]
        )

    def _rows_of(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        late_flag = expr(
            f"BIGINT(logged_at > timestamp_seconds(ts + {SECONDS_PER_DAY})) AS n_late"
        )
        return batch_df.select(
            nearest_day(col("ts")).alias("rating_day"), expr("1L AS n"), late_flag
        )


class WindowMeans(IncrementalTableJob):
    """Compute the message count ``n`` and ``avg_rating`` for each eight-minute window."""

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "window_start", "n", "total / n AS avg_rating"
        )

    def _open_table(self, spark: SparkSession, folder: str) -> IncrementalTable:
        return create_running_totals_table(
            spark,
            folder,
            "window_start timestamp, n bigint, total double",
            ["window_start"],
        )

    def _rows_of(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.select(window_start(), expr("1L AS n"), expr("rating AS total"))


class ItemEffects(IncrementalTableJob):
    """Compute regularized item effects over historical and streamed ratings; ``n_new`` counts the streamed ones.

    The table stores counts and sums. Effects are computed at read time because every message changes the global
    mean, and therefore the effect of every item.
    """

    def start_from(self, history_df: DataFrame) -> None:
        """Bootstrap from valid historical ratings. Only the first call for a folder has any effect."""
        self.table.start_from(
            history_df.selectExpr(
                "item_id", "1L AS n", "0L AS n_new", "rating AS total"
            )
        )

    def read(self, item_lambda: float = DEFAULT_PARAMETERS["item_lambda"]) -> DataFrame:
        totals_df = self.table.read()
        mu = totals_df.selectExpr("sum(total) / sum(n)").scalar()
        effect = (col("total") - col("n") * mu) / (col("n") + item_lambda)
        return totals_df.select("item_id", "n", "n_new", effect.alias("effect"))

    def _open_table(self, spark: SparkSession, folder: str) -> IncrementalTable:
        return create_running_totals_table(
            spark,
            folder,
            "item_id bigint, n bigint, n_new bigint, total double",
            ["item_id"],
        )

    def _rows_of(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.selectExpr(
            "item_id", "1L AS n", "1L AS n_new", "rating AS total"
        )


class UserSessions(IncrementalTableJob):
    """Sessionize each user's ratings. A late message may extend a session or merge two sessions."""

    def read(self) -> DataFrame:
        return summarize_sessions(self.table.read())

    def _open_table(self, spark: SparkSession, folder: str) -> IncrementalTable:
        schema = (
            "user_id bigint, first_ts bigint, last_ts bigint, n bigint, total double"
        )
        return IncrementalTable(spark, folder, schema, ["user_id"], merge_spans)

    def _rows_of(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return build_rating_spans(batch_df)


class CurrentRatings(IncrementalTableJob):
    """Upsert the latest rating per user and item, with an ``outcome`` of 'kept', 'updated' or 'inserted'.

    The row with the greatest ``ts`` is retained. Ties prefer messages over historical rows, then the later message,
    then the higher rating. Taking a maximum is idempotent under redelivery, so no deduplication state is needed.
    """

    def start_from(self, history_df: DataFrame) -> None:
        """Bootstrap from valid historical ratings. Only the first call for a folder has any effect."""
        self.table.start_from(
            history_df.selectExpr(
                *RATING_COLUMNS, "BIGINT(NULL) AS message_id", "'kept' AS outcome"
            )
        )

    def _admit(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(is_valid_rating())

    def _open_table(self, spark: SparkSession, folder: str) -> IncrementalTable:
        def get_latest_ratings(df: DataFrame) -> DataFrame:
            latest = expr("max((ts, message_id, rating)) AS winner")
            merged_df = df.groupBy("user_id", "item_id").agg(
                latest, expr("any(outcome != 'inserted') AS in_history")
            )
            outcome = "CASE WHEN message_id IS NULL THEN 'kept' WHEN in_history THEN 'updated' ELSE 'inserted' END"
            return merged_df.select("*", "winner.*").selectExpr(
                *RATING_COLUMNS, "message_id", f"{outcome} AS outcome"
            )

        schema = f"{RATINGS_SCHEMA}, message_id bigint, outcome string"
        return IncrementalTable(
            spark, folder, schema, ["user_id", "item_id"], get_latest_ratings
        )

    def _rows_of(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.selectExpr(
            *RATING_COLUMNS, "message_id", "'inserted' AS outcome"
        )


class Predictions(IncrementalTableJob):
    """Score a stream of prediction requests with a frozen model."""

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        super().__init__(spark, folder)
        self._scorer = scorer

    def _admit(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def _open_table(self, spark: SparkSession, folder: str) -> IncrementalTable:
        return IncrementalTable(
            spark,
            folder,
            "request_id bigint, user_id bigint, item_id bigint, prediction double",
        )

    def _rows_of(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self._scorer.predict(batch_df).select(
            "request_id", "user_id", "item_id", "prediction"
        )


class DailyErrors(IncrementalTableJob):
    """Track a frozen model's prediction error and cold-start count on incoming ratings per ``logged_day``."""

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        super().__init__(spark, folder)
        self._scorer = scorer

    def read(self) -> DataFrame:
        mean_error = expr("try_divide(errors, n_scored) AS mean_error")
        rmse = rms_from_sum_squares(col("squares"), col("n_scored")).alias("rmse")
        return self.table.read().select(
            "logged_day", "n_scored", "n_cold", mean_error, rmse
        )

    def _open_table(self, spark: SparkSession, folder: str) -> IncrementalTable:
        schema = "logged_day date, n_scored bigint, n_cold bigint, errors double, squares double"
        return create_running_totals_table(spark, folder, schema, ["logged_day"])

    def _rows_of(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Materialize the batch: scoring may scan its input more than once, and each scan would rerun deduplication.
        logged_day = utc_date(unix_seconds("logged_at"))
        scored_df = self._scorer.predict(materialize(batch_df)).withColumn(
            "logged_day", logged_day
        )
        return scored_df.selectExpr(
            "logged_day",
            "BIGINT(prediction IS NOT NULL) AS n_scored",
            "BIGINT(prediction IS NULL) AS n_cold",
            "coalesce(prediction - rating, 0) AS errors",
            "coalesce(pow(prediction - rating, 2), 0) AS squares",
        )


class Recommendations(IncrementalTableJob):
    """Maintain the top ``k`` unrated items for each user with a streamed rating of an item known to a frozen model.

    Each batch refits its users by fold-in from their historical and streamed ratings, then replaces their
    recommendations. ``is_newcomer`` flags users with no history. Shared model parameters never change, so the
    catalog is ranked only once and users outside the batch are unaffected.

    Ratings are stored in a second table, ``ratings``, which commits each batch before the recommendations do. If the
    job fails between the two commits, the batch is replayed and only the recommendations are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: RatingModel,
        movies: DataFrame,
        k: int = 10,
    ):
        super().__init__(spark, folder)
        schema = (
            "user_id bigint, item_id bigint, n bigint, total double, in_history boolean"
        )
        self._ratings = IncrementalTable(spark, f"{folder}/ratings", schema)
        self._fold_in = FoldIn(model, movies)
        self._recommender = Recommender(model, movies, k=k).prepare()

    def start_from(self, history_df: DataFrame) -> None:
        """Bootstrap from valid historical ratings. Only the first call for a folder has any effect."""
        self._ratings.start_from(
            _aggregate_by_user_and_item(history_df).withColumn("in_history", lit(True))
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr("user_id", "inline(items)", "is_newcomer")

    def _open_table(self, spark: SparkSession, folder: str) -> IncrementalTable:
        # Store one row per user so that a shorter or empty list fully replaces the previous one.
        # The latest list is the one with the highest rating count.
        def get_latest_recommendations(df: DataFrame) -> DataFrame:
            latest = expr("max_by((n, is_newcomer, items), n) AS latest")
            return df.groupBy("user_id").agg(latest).select("user_id", "latest.*")

        items_field = (
            "items array<struct<place: int, item_id: bigint, prediction: double>>"
        )
        schema = f"user_id bigint, n bigint, is_newcomer boolean, {items_field}"
        return IncrementalTable(
            spark, folder, schema, ["user_id"], get_latest_recommendations
        )

    def _rows_of(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        totals_df = self._fold_in.of_known_items(
            materialize(_aggregate_by_user_and_item(batch_df))
        )
        self._ratings.add_batch(
            batch_id,
            totals_df.selectExpr(
                "user_id", "item_id", "n", "total", "false AS in_history"
            ),
        )
        active_users_df = materialize(
            totals_df.selectExpr("user_id", "true AS is_active").distinct()
        )
        prefiltered_df = bloom_prefilter(
            self._ratings.read(), active_users_df, ["user_id"]
        )
        ratings_df = materialize(
            lookup_join(prefiltered_df, active_users_df, ["user_id"]).where(
                "is_active"
            ),
            options=COMPACT,
        )

        top_k_df = self._recommender.with_users_of(
            self._fold_in.refit(ratings_df)
        ).personalized(exclude=ratings_df)
        items_df = top_k_df.groupBy("user_id").agg(
            expr("sort_array(collect_list((place, item_id, prediction))) AS items")
        )
        users_df = ratings_df.groupBy("user_id").agg(
            F.sum("n").alias("n"), expr("NOT any(in_history) AS is_newcomer")
        )
        return users_df.join(items_df, "user_id", "left")


def _aggregate_by_user_and_item(ratings_df: DataFrame) -> DataFrame:
    return ratings_df.groupBy("user_id", "item_id").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )


class RatingsLoader:
    """Ingest ratings files exactly once, routing valid lines to a typed table and invalid lines to quarantine."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = f"{folder}/table"
        self._checkpoint = f"{folder}/checkpoint"

    def start(
        self, lines_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start ingesting a stream of ``file_name`` and ``raw_line``, resuming from the checkpoint if one exists."""
        writer = (
            exports.route_rating_lines(lines_df)
            .writeStream.partitionBy("output")
            .trigger(**trigger)
        )
        return writer.start(self._table, "parquet", checkpointLocation=self._checkpoint)

    def read(self) -> DataFrame:
        """Return the valid ratings ingested so far, with their source file names."""
        return exports.select_valid_ratings(self._routed())

    def read_quarantine(self) -> DataFrame:
        """Return the raw lines quarantined so far, with their source file names."""
        return exports.select_quarantined_lines(self._routed())

    def _routed(self) -> DataFrame:
        schema = f"file_name string, raw_line string, {RATINGS_SCHEMA}, output string"
        return self._spark.read.schema(schema).parquet(self._table)
