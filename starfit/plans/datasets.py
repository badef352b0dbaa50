"""Build the datasets used for training and reporting from raw exports."""

from pyspark.sql import DataFrame, SparkSession

from starfit.concurrency import run_concurrently
from starfit.operators.joins import with_catalog
from starfit.operators.splits import (
    DEFAULT_SEED,
    holdout_split,
    train_validation_holdout_split,
)
from starfit.sources import exports
from starfit.sources.scratch import scratch_scope
from starfit.sources.snapshots import Snapshot, find_finished, publish_snapshot


def prepare_dataset(
    spark: SparkSession, ratings_source: str, movies_source: str, output_path: str
) -> Snapshot:
    """Load both text exports and publish ``movies``, plus ``dev`` and ``holdout`` enriched with titles and genres.

    The loaded tables and their quarantined records are also stored under ``output_path``. Steps whose input is
    unchanged since an earlier run reuse that run's output.
    """
    ratings_snapshot, movies_snapshot = run_concurrently(
        spark,
        lambda: exports.load_ratings(spark, ratings_source, f"{output_path}/ratings"),
        lambda: exports.load_movies(spark, movies_source, f"{output_path}/movies"),
    )
    input_versions = [ratings_snapshot.version, movies_snapshot.version]
    if existing_snapshot := find_finished(
        spark, f"{output_path}/dataset", input_versions
    ):
        return existing_snapshot

    movies = movies_snapshot.table("movies").drop("n_lines")
    with scratch_scope(spark):
        split = holdout_split(
            exports.select_valid_ratings(ratings_snapshot.table("lines"))
        )
        tables = {
            "dev": with_catalog(split.kept, movies),
            "holdout": with_catalog(split.held_out, movies),
        }
        return publish_snapshot(
            spark,
            f"{output_path}/dataset",
            tables | {"movies": movies},
            {"made_from": input_versions},
        )


def publish_three_way_split(
    ratings: DataFrame, output_path: str, seed: int = DEFAULT_SEED
) -> Snapshot:
    """Publish ``train``, ``validation`` and ``holdout`` as separate tables that can be read independently."""
    with scratch_scope(ratings.sparkSession):
        return publish_snapshot(
            ratings.sparkSession,
            output_path,
            train_validation_holdout_split(ratings, seed),
            {"seed": seed},
        )
