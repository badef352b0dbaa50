"""Hyperparameter tuning with checkpoints, so an interrupted run resumes without repeating completed stages.

Parameters are tuned greedily in model order, each with the earlier ones fixed. This module never receives the
holdout set. Run folder layout::

    split/               train set, validation set and movie catalog
    presets/             fixed parameters that are not tuned
    sweeps/<parameter>/  tuning curve and selected value
    ledgers/             parameters and validation scores
    train_model/         model fitted on the train set
"""

from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround

from starfit.model.evaluation import error_ladder
from starfit.model.fit import ModelFit
from starfit.model.parameters import GRIDS, validate_parameters
from starfit.model.rating_model import RatingModel
from starfit.operators.splits import (
    DEFAULT_SEED,
    union_with_held_out_flag,
    stack,
    validation_split,
)
from starfit.sources.literal import create_literal_df
from starfit.sources.scratch import scratch_scope
from starfit.sources.snapshots import (
    Snapshot,
    find_finished,
    find_latest_snapshot,
    open_finished,
    open_latest_snapshot,
    publish_snapshot,
)

SCORE_DECIMALS = 5


def parameter_table(fit: ModelFit, seed: int) -> DataFrame:
    """Return ``step``, ``param_name``, ``param_value`` and tuning ``rmse`` for the seed and the six parameters."""
    rows = [
        ("seed", seed, None),
        *((name, fit.parameter(name), fit.tuned_rmse(name)) for name in GRIDS),
    ]
    numbered_rows = [
        (step, name, float(value), rmse)
        for step, (name, value, rmse) in enumerate(rows, start=1)
    ]
    schema = "step int, param_name string, param_value double, rmse double"
    return create_literal_df(fit.ratings.sparkSession, numbered_rows, schema)


def union_tuning_curves(fit: ModelFit) -> DataFrame:
    """Union the tuning curves of all six sweeps into one table, labeled by ``param_name``."""
    curves = stack("param_name", **{name: fit.tune(name).curve for name in GRIDS})
    return curves.selectExpr(
        "param_name", "grid_index", "DOUBLE(candidate) AS candidate", "rmse", "is_best"
    )


def score_table(fit: ModelFit) -> DataFrame:
    """Return the held-out RMSE of all eleven model variants, rounded for display."""
    return error_ladder(fit).withColumn("rmse", bround("rmse", SCORE_DECIMALS))


def run_summary(results: Snapshot, holdout_score: DataFrame | None = None) -> DataFrame:
    """Union a run's parameters, validation scores and optional ``holdout_score`` into one table.

    The output columns are ``section_name``, ``step``, ``label`` and ``amount``.
    """
    sections = [
        results.table("parameters").selectExpr(
            "'parameter'", "step", "param_name", "param_value"
        ),
        results.table("scores").selectExpr(
            "'validation'", "step", "model_name", "rmse"
        ),
        *(
            []
            if holdout_score is None
            else [holdout_score.selectExpr("'holdout'", "1", "'final'", "rmse")]
        ),
    ]
    return reduce(DataFrame.union, sections).toDF(
        "section_name", "step", "label", "amount"
    )


class TuningRun:
    """A single attempt of the tuning run in ``folder``. All state from earlier attempts is read from checkpoints."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._stages = {"seed": f"{folder}/split"} | {
            name: f"{folder}/sweeps/{name}" for name in GRIDS
        }
        checkpoints = (
            find_latest_snapshot(spark, stage_path)
            for stage_path in self._stages.values()
        )
        self.attempt = 1 + max(
            (checkpoint.info["attempt"] for checkpoint in checkpoints if checkpoint),
            default=0,
        )

    @property
    def seed(self) -> int:
        """The seed of the saved split."""
        return open_latest_snapshot(self._spark, self._stages["seed"]).info["value"]

    @property
    def source(self) -> Any:
        """The identifier of the saved split's input data."""
        return open_latest_snapshot(self._spark, self._stages["seed"]).info[
            "made_from"
        ]["source"]

    @property
    def movies(self) -> DataFrame:
        """The movie catalog saved with the split."""
        return open_latest_snapshot(self._spark, self._stages["seed"]).table("movies")

    @property
    def presets(self) -> dict[str, float]:
        """The presets used by the most recent :meth:`sweep`."""
        snapshot = find_latest_snapshot(self._spark, f"{self._folder}/presets")
        return snapshot.info if snapshot else {}

    def split(
        self,
        dev: DataFrame,
        movies: DataFrame,
        seed: int = DEFAULT_SEED,
        source: Any = None,
    ) -> None:
        """Split ``dev`` into train and validation sets and save both.

        ``source`` is any JSON value that identifies the input. A saved split with the same source and seed is
        reused. Without a source, the split is always recomputed, which invalidates the saved sweeps.
        """
        provenance = {"source": source, "seed": seed}
        if source is not None and find_finished(
            self._spark, self._stages["seed"], provenance
        ):
            return
        with scratch_scope(self._spark):
            splits = validation_split(dev, seed)
            tables = {
                "train": splits.kept,
                "validation": splits.held_out,
                "movies": movies,
            }
            self._save("seed", tables, provenance, value=seed)

    def sweep(
        self, presets: Mapping[str, float] | None = None, stop_after: str | None = None
    ) -> ModelFit:
        """Tune each parameter that is neither preset nor checkpointed, and return the fit on the saved split."""
        if (presets := validate_parameters(presets or {})) != self.presets:
            publish_snapshot(self._spark, f"{self._folder}/presets", {}, presets)
        return self._fit(may_sweep=True, stop_after=stop_after)

    def saved_fit(self) -> ModelFit:
        """Restore the fit from saved presets and tuned values. Raises ``FileNotFoundError`` if a sweep is missing."""
        return self._fit(may_sweep=False)

    def write_ledgers(self, fit: ModelFit) -> Snapshot:
        """Publish the ``parameters`` and validation ``scores`` tables for the fit returned by :meth:`sweep`."""
        if existing_snapshot := find_finished(
            self._spark, f"{self._folder}/ledgers", self._settings()
        ):
            return existing_snapshot
        tables = {
            "parameters": parameter_table(fit, self.seed),
            "scores": score_table(fit),
        }
        return publish_snapshot(
            self._spark,
            f"{self._folder}/ledgers",
            tables,
            {"made_from": self._settings()},
        )

    def finish(self, fit: ModelFit) -> Snapshot:
        """Save the model, parameters and scores of the fit from :meth:`sweep`, and return the ``ledgers`` snapshot."""
        results = self.write_ledgers(fit)
        if not find_finished(
            self._spark, f"{self._folder}/train_model", self._settings()
        ):
            fit.model().save(f"{self._folder}/train_model", made_from=self._settings())
        return results

    def model(self) -> RatingModel:
        """Load the model saved by :meth:`finish`, rejecting a stale one from a different split or presets."""
        return RatingModel.of(
            open_finished(self._spark, f"{self._folder}/train_model", self._settings())
        )

    def progress(self) -> DataFrame:
        """List each checkpoint's ``step``, parameter name and value, originating ``attempt`` and ``n_candidates``."""
        rows = []
        for step, (name, stage_path) in enumerate(self._stages.items(), start=1):
            if checkpoint := find_latest_snapshot(self._spark, stage_path):
                n_candidates = (
                    0 if name == "seed" else checkpoint.table("curve").count()
                )
                rows.append(
                    (
                        step,
                        name,
                        float(checkpoint.info["value"]),
                        checkpoint.info["attempt"],
                        n_candidates,
                    )
                )
        schema = "step int, param_name string, param_value double, attempt int, n_candidates bigint"
        return create_literal_df(self._spark, rows, schema)

    def _settings(self) -> dict[str, Any]:
        """Return the inputs that fully determine the tuned parameters, and therefore the scores and the model."""
        return {
            "split": open_latest_snapshot(self._spark, self._stages["seed"]).version,
            "presets": self.presets,
        }

    def _fit(self, may_sweep: bool, stop_after: str | None = None) -> ModelFit:
        split = open_latest_snapshot(self._spark, self._stages["seed"])
        fit = ModelFit(
            union_with_held_out_flag(split.table("train"), split.table("validation")),
            self.movies,
            self.presets,
        )
        # When stopping this early, skip materializing the ratings that only the later terms are fitted on.
        last_term = {"user_lambda": "user", "genre_lambda": "genre"}.get(stop_after)
        sweep_fit = (
            ModelFit(fit.ratings, fit.movies, self.presets, last_term=last_term)
            if last_term
            else fit
        )
        provenance = {"split": split.version}
        load_checkpoint = find_finished if may_sweep else open_finished
        for name in GRIDS:
            if name in fit.tuned_names:
                if checkpoint := load_checkpoint(
                    self._spark, self._stages[name], provenance
                ):
                    sweep_fit.restore(name, checkpoint.table("curve"))
                else:
                    self._save(
                        name,
                        {"curve": sweep_fit.tune(name).curve},
                        provenance,
                        value=sweep_fit.parameter(name),
                    )
                if sweep_fit is not fit:
                    fit.restore(name, sweep_fit.tune(name).curve)
            if name == stop_after:
                break
            provenance = provenance | {name: fit.parameter(name)}
        return fit

    def _save(
        self,
        stage_name: str,
        tables: Mapping[str, DataFrame],
        provenance: Any,
        value: float,
    ) -> None:
        metadata = {"made_from": provenance, "value": value, "attempt": self.attempt}
        publish_snapshot(self._spark, self._stages[stage_name], tables, metadata)
