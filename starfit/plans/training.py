"""End-to-end training pipeline, from raw text exports to a final model evaluated on the holdout set."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starfit.concurrency import run_concurrently
from starfit.model.evaluation import held_out_error
from starfit.model.fit import ModelFit
from starfit.model.parameters import validate_parameters
from starfit.model.rating_model import RatingModel
from starfit.operators.splits import DEFAULT_SEED, union_with_held_out_flag
from starfit.plans.datasets import prepare_dataset
from starfit.plans.tuning import TuningRun, run_summary
from starfit.sources.literal import create_literal_df
from starfit.sources.scratch import scratch_scope
from starfit.sources.snapshots import (
    Snapshot,
    find_finished,
    find_latest_snapshot,
    open_finished,
)


def train_and_evaluate(
    spark: SparkSession,
    ratings_source: str,
    movies_source: str,
    output: str,
    seed: int = DEFAULT_SEED,
    presets: Mapping[str, float] | None = None,
) -> DataFrame:
    """Load, split, tune and fit, saving all results under ``output``, and return the run summary.

    Only the default run (default seed, no presets) is refitted on the full development set and evaluated on the
    holdout set. Experiments never see the holdout score, so it cannot leak into model selection. Rerunning on the
    same input skips all completed stages, including the holdout evaluation.

    The default run writes ``final_model`` in addition to the folders of :func:`prepare_dataset` and :class:`TuningRun`.
    """
    presets = validate_parameters(presets or {})
    dataset = prepare_dataset(spark, ratings_source, movies_source, output)
    run = TuningRun(spark, output)
    run.split(
        dataset.table("dev"), dataset.table("movies"), seed, source=dataset.version
    )
    with scratch_scope(spark):
        fit = run.sweep(presets)
        tasks = [lambda: run.finish(fit)]
        if _is_default_run(run):
            tasks.append(
                lambda: _refit_and_score(
                    dataset, fit.parameters, f"{output}/final_model"
                )
            )
        return run_summary(*run_concurrently(spark, *tasks))


def load_run(
    spark: SparkSession, folder: str, model_type: str | None = None
) -> tuple[RatingModel, DataFrame]:
    """Load the model and movie catalog of a completed run.

    :param model_type: 'final' or 'train'. If omitted, uses 'final' for the default run and 'train' for an experiment.
    :raises FileNotFoundError: if the model is missing or stale (saved by a run with different input or settings).
    """
    run = TuningRun(spark, folder)
    dataset = find_latest_snapshot(spark, f"{folder}/dataset")
    if dataset and dataset.version != run.source:
        raise FileNotFoundError(
            f"the models in {folder} are stale: its dataset has changed since they were trained"
        )
    model = run.model()
    if model_type == "final" or (model_type is None and _is_default_run(run)):
        model = RatingModel.of(
            open_finished(
                spark,
                f"{folder}/final_model",
                _build_provenance(run.source, model.parameters),
            )
        )
    return model, run.movies


def _is_default_run(run: TuningRun) -> bool:
    return not run.presets and run.seed == DEFAULT_SEED


def _build_provenance(dataset_version: str, parameters: dict[str, float]) -> dict:
    return {"dataset": dataset_version} | parameters


def _refit_and_score(
    dataset: Snapshot, parameters: dict[str, float], folder: str
) -> DataFrame:
    """Refit the model on the development set, save it with its holdout ``rmse``, and return that score."""
    provenance = _build_provenance(dataset.version, parameters)
    model_snapshot = find_finished(dataset.spark, folder, provenance)
    if model_snapshot is None:
        ratings = union_with_held_out_flag(
            dataset.table("dev"), dataset.table("holdout")
        )
        final_fit = ModelFit(ratings, dataset.table("movies"), parameters)
        model_snapshot = final_fit.model().save(
            folder, made_from=provenance, holdout_rmse=held_out_error(final_fit)
        )
    return create_literal_df(
        dataset.spark, [(model_snapshot.info["holdout_rmse"],)], "rmse double"
    )
