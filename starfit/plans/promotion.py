"""Retrain on newly arrived ratings and promote the new model only if it outperforms the current one.

Model store layout::

    models/      all saved models, one version each
    published/   pointer to the active model version
    comparison/  evaluation results from the latest retraining
"""

from pyspark.sql import DataFrame, SparkSession

from starfit.concurrency import map_concurrently
from starfit.model.fit import ModelFit
from starfit.model.rating_model import RatingModel, Scorer
from starfit.operators.ranking import rank_all
from starfit.sources.literal import create_literal_df
from starfit.sources.scratch import COMPACT, materialize, scratch_scope
from starfit.sources.snapshots import (
    Snapshot,
    find_finished,
    find_latest_snapshot,
    open_latest_snapshot,
    open_snapshot,
    publish_snapshot,
)
from starfit.sources.tables import RATING_COLUMNS, is_valid_rating

TEST_ONE_IN = 10
# A smaller improvement could be floating-point summation noise.
MIN_RMSE_IMPROVEMENT = 1e-9

_COMPARISON_SCHEMA = "model_name string, n_train bigint, n_cold bigint, n_compared bigint, rmse double, is_published boolean"


class ModelStore:
    """Versioned model registry with one published model. Publishing writes a single small file, so it is atomic."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self.folder = spark, folder

    def save(self, model: RatingModel) -> Snapshot:
        """Save a model as a new version without changing the published model."""
        return model.save(f"{self.folder}/models")

    def promote(self, model_snapshot: Snapshot) -> None:
        """Publish a version returned by :meth:`save`. Promote an earlier version to roll back."""
        publish_snapshot(
            self._spark,
            f"{self.folder}/published",
            {},
            {"version": model_snapshot.version},
        )

    def last_promotion(self) -> str | None:
        """Return the unique ID of the latest promotion, or ``None`` if no model has been promoted."""
        pointer = find_latest_snapshot(self._spark, f"{self.folder}/published")
        return pointer and pointer.version

    def published(self) -> RatingModel:
        """Load the most recently promoted model."""
        version = open_latest_snapshot(self._spark, f"{self.folder}/published").info[
            "version"
        ]
        return RatingModel.of(
            open_snapshot(self._spark, f"{self.folder}/models/{version}")
        )


def retrain_and_promote(
    store: ModelStore, history: DataFrame, feed: DataFrame, movies: DataFrame
) -> DataFrame:
    """Retrain with the feed, promote the 'retrained' model if it beats 'current', and return the saved comparison.

    An empty store is bootstrapped with a model trained on ``history``, the valid ratings that precede the feed. The
    newest 10% of the valid, deduplicated messages form the test set and are excluded from training. The retrained
    model reuses the current model's parameters. ``rmse`` covers the ``n_compared`` test messages that both models can
    predict, so neither benefits from skipping its ``n_cold`` cold-start messages.

    This function is idempotent. If the three inputs contain the same rows as in the last comparison, that comparison
    is returned and nothing is written, except to complete a promotion left pending by an interrupted run.
    """
    spark = history.sparkSession
    folder = f"{store.folder}/comparison"
    input_checksums = map_concurrently(
        spark, _checksum, [history.select(*RATING_COLUMNS), feed, movies]
    )
    if not (comparison_snapshot := find_finished(spark, folder, input_checksums)):
        with scratch_scope(spark):
            if not store.last_promotion():
                store.promote(store.save(ModelFit(history, movies).model()))
        model_snapshot, comparison_df, is_better = _retrain_and_compare(
            store, history, feed, movies
        )
        metadata = {
            "made_from": input_checksums,
            "retrained": model_snapshot.version,
            "replaces": is_better and store.last_promotion(),
        }
        comparison_snapshot = publish_snapshot(
            spark, folder, {"comparison": comparison_df}, metadata
        )
    if comparison_snapshot.info["replaces"] == store.last_promotion():
        store.promote(
            open_snapshot(
                spark, f"{store.folder}/models/{comparison_snapshot.info['retrained']}"
            )
        )
    return comparison_snapshot.table("comparison")


def _checksum(rows: DataFrame) -> str:
    """Return a checksum of all rows, including duplicates, that is independent of row order and file layout."""
    return rows.selectExpr(
        "concat_ws(' ', count(*), sum(CAST(xxhash64(*) AS DECIMAL(28, 0))))"
    ).first()[0]


def _retrain_and_compare(
    store: ModelStore, history: DataFrame, feed: DataFrame, movies: DataFrame
) -> tuple[Snapshot, DataFrame, bool]:
    """Retrain and return the new model's snapshot, its comparison with the current model, and whether it is better."""
    with scratch_scope(history.sparkSession):
        current_model, (feed_train_df, test_df) = (
            store.published(),
            _split_feed_by_arrival(feed),
        )
        train_df = history.select(*RATING_COLUMNS).union(
            feed_train_df.select(*RATING_COLUMNS)
        )
        model_snapshot = store.save(
            ModelFit(train_df, movies, current_model.parameters).model()
        )
        models = {"current": current_model, "retrained": RatingModel.of(model_snapshot)}
        metrics = _compare_models(models, movies, test_df)

    is_better = (
        metrics["n_compared"] > 0
        and metrics["retrained_rmse"] < metrics["current_rmse"] - MIN_RMSE_IMPROVEMENT
    )
    winner = "retrained" if is_better else "current"
    rows = [
        (
            name,
            model.n,
            metrics[f"{name}_cold"],
            metrics["n_compared"],
            metrics[f"{name}_rmse"],
            name == winner,
        )
        for name, model in models.items()
    ]
    return (
        model_snapshot,
        create_literal_df(history.sparkSession, rows, _COMPARISON_SCHEMA),
        is_better,
    )


def _split_feed_by_arrival(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    messages_df = rank_all(
        feed.where(is_valid_rating()).distinct(), ["logged_at", "message_id"], "arrival"
    )
    n_train = messages_df.count() * (TEST_ONE_IN - 1) // TEST_ONE_IN
    # Materialize the test set so the planner knows it is small and scoring avoids shuffling the full model tables.
    test_df = materialize(
        messages_df.where(f"arrival > {n_train}").select("arrival", *RATING_COLUMNS),
        options=COMPACT,
    )
    return messages_df.where(f"arrival <= {n_train}"), test_df


def _compare_models(
    models: dict[str, RatingModel], movies: DataFrame, test_df: DataFrame
) -> dict:
    def compute_errors(name: str) -> DataFrame:
        return (
            Scorer(models[name], movies)
            .predict(test_df)
            .selectExpr("arrival", f"prediction - rating AS {name}")
        )

    current_errors_df, retrained_errors_df = map_concurrently(
        test_df.sparkSession, compute_errors, models
    )
    both_predicted = "current IS NOT NULL AND retrained IS NOT NULL"
    metric_exprs = [
        f"count_if({both_predicted}) AS n_compared",
        *(f"count_if({name} IS NULL) AS {name}_cold" for name in models),
        *(
            f"sqrt(avg(pow({name}, 2)) FILTER (WHERE {both_predicted})) AS {name}_rmse"
            for name in models
        ),
    ]
    return (
        current_errors_df.join(retrained_errors_df, "arrival")
        .selectExpr(*metric_exprs)
        .first()
        .asDict()
    )
