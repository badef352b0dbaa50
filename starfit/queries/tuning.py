"""Hyperparameter tuning queries, which fit on the training set and score on the validation set."""

from pyspark.sql import DataFrame, SparkSession

from starfit.model.fit import ModelFit
from starfit.model.parameters import DEFAULT_PARAMETERS, GRIDS, LAMBDAS
from starfit.operators.splits import DEFAULT_SEED
from starfit.plans import validation
from starfit.plans.tuning import (
    TuningRun,
    union_tuning_curves,
    parameter_table,
    run_summary,
)
from starfit.queries import sql
from starfit.queries.splits import dev_and_holdout, train_and_validation
from starfit.sources.scratch import (
    releases_scratch,
    create_scratch_folder,
    scratch_scope,
)
from starfit.sources.tables import read_movies

VALIDATED_CTES = f"{sql.THREE_WAY_SPLIT_CTES}, {sql.model('train', 'validation')}"
TUNED_CTES = (
    f"{sql.THREE_WAY_SPLIT_CTES}, {sql.model('train', 'validation', presets={})}"
)

_EXPERIMENT_SEED = 2
_EXPERIMENT_PRESETS = {
    name: DEFAULT_PARAMETERS[name]
    for name in ("item_lambda", "user_genre_lambda", "time_window")
}


def fit_on_train(
    spark: SparkSession, data_dir: str, last_term: str = "popularity"
) -> ModelFit:
    """Fit on the training set with default parameters and score on the validation set. Used by other queries."""
    return ModelFit(
        train_and_validation(spark, data_dir).rows,
        read_movies(spark, data_dir),
        last_term=last_term,
    )


def tune_on_train(spark: SparkSession, data_dir: str) -> ModelFit:
    """Fit on the training set, tuning all parameters on the validation set. Used by other queries."""
    return ModelFit(
        train_and_validation(spark, data_dir).rows,
        read_movies(spark, data_dir),
        presets={},
    )


@releases_scratch
def tune_item_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE for 41 regularization strengths of the item effect."""
    return fit_on_train(spark, data_dir, last_term="item").curve("item_lambda")


TUNE_ITEM_LAMBDA_SQL = f"WITH {VALIDATED_CTES} FROM item_lambda_curve"


@releases_scratch
def tune_user_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE for 41 regularization strengths of the user effect."""
    return fit_on_train(spark, data_dir, last_term="user").curve("user_lambda")


TUNE_USER_LAMBDA_SQL = f"WITH {VALIDATED_CTES} FROM user_lambda_curve"


@releases_scratch
def tune_genre_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE for 41 lambdas, to check whether regularizing the genre effect would help."""
    return fit_on_train(spark, data_dir, last_term="genre").curve("genre_lambda")


TUNE_GENRE_LAMBDA_SQL = f"WITH {VALIDATED_CTES} FROM genre_lambda_curve"


@releases_scratch
def tune_user_genre_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE for 41 regularization strengths of the user-genre effect."""
    return fit_on_train(spark, data_dir).curve("user_genre_lambda")


TUNE_USER_GENRE_LAMBDA_SQL = f"WITH {VALIDATED_CTES} FROM user_genre_lambda_curve"


@releases_scratch
def tune_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE for 26 time bucket widths."""
    return fit_on_train(spark, data_dir).curve("time_window")


TUNE_TIME_WINDOW_SQL = f"WITH {VALIDATED_CTES} FROM time_window_curve"


@releases_scratch
def tune_loess_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE for ten LOESS spans used to smooth the popularity effect."""
    return fit_on_train(spark, data_dir).curve("loess_span")


TUNE_LOESS_SPAN_SQL = f"WITH {VALIDATED_CTES} FROM loess_span_curve"


@releases_scratch
def tune_shared_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE curve of a simpler model that uses one lambda for both item and user effects."""
    return fit_on_train(spark, data_dir, last_term="user").shared_lambda_curve(LAMBDAS)


_SHARED_LAMBDA_ERRORS = f"""
    SELECT grid_index, rest - sum(rest) FILTER (NOT held_out) OVER own / (count_if(NOT held_out) OVER own + candidate)
           AS error
    FROM (SELECT *, residual - item_total / (item_n + candidate) AS rest FROM item_keys, {sql.grid(LAMBDAS)})
    WINDOW own AS (PARTITION BY candidate, user_id) QUALIFY held_out"""
TUNE_SHARED_LAMBDA_SQL = (
    f"WITH {VALIDATED_CTES} {sql.curve(_SHARED_LAMBDA_ERRORS, LAMBDAS)}"
)


@releases_scratch
def tuned_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all six parameters, tuned greedily one stage at a time."""
    return parameter_table(tune_on_train(spark, data_dir), DEFAULT_SEED)


TUNED_PARAMETERS_SQL = f"WITH {TUNED_CTES} {sql.parameter_ledger(DEFAULT_SEED, {})}"


@releases_scratch
def tuning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE of all 200 candidates in the greedy search, to show how sharp or flat each optimum is."""
    return union_tuning_curves(tune_on_train(spark, data_dir))


_CURVES = ", ".join(
    f"""(SELECT list(struct_pack(param_name := '{name}', grid_index, candidate := candidate::DOUBLE, rmse, is_best))
         FROM {name}_curve)"""
    for name in GRIDS
)
TUNING_CURVES_SQL = (
    f"WITH {TUNED_CTES} SELECT unnest(flatten([{_CURVES}]), recursive := true)"
)


def preset_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an experiment with a different seed and three presets, tuning the rest without using the holdout set."""
    run = TuningRun(spark, create_scratch_folder(spark))
    with scratch_scope(spark):
        run.split(
            dev_and_holdout(spark, data_dir).kept,
            read_movies(spark, data_dir),
            _EXPERIMENT_SEED,
        )
        return run_summary(run.write_ledgers(run.sweep(_EXPERIMENT_PRESETS)))


PRESET_RUN_SQL = f"""
WITH {sql.TWO_WAY_SPLIT_CTES}, {sql.validation_split_ctes(_EXPERIMENT_SEED)}, {sql.model("train", "validation", _EXPERIMENT_PRESETS)}
{sql.run_summary(_EXPERIMENT_SEED, _EXPERIMENT_PRESETS)}"""


def resume_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a tuning run after the user stage, then resume it in a second attempt that shares only its folder."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        initial_run = TuningRun(spark, folder)
        initial_run.split(
            dev_and_holdout(spark, data_dir).kept, read_movies(spark, data_dir)
        )
        initial_run.sweep(stop_after="user_lambda")
    with scratch_scope(spark):
        resumed_run = TuningRun(spark, folder)
        resumed_run.sweep()
        return resumed_run.progress()


RESUME_TUNING_SQL = f"""
WITH {TUNED_CTES}
SELECT step, param_name, param_value, if(step <= 3, 1, 2) AS attempt, [0, 41, 41, 41, 41, 26,
       10][step]::BIGINT AS n_candidates
FROM ({sql.parameter_ledger(DEFAULT_SEED, {})})"""


@releases_scratch
def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the tuned parameters and the validation RMSE vary across three split seeds."""
    return validation.evaluate_seed_stability(
        dev_and_holdout(spark, data_dir).kept, read_movies(spark, data_dir)
    )


def _seed_parameters_cte(seed: int) -> str:
    tuned_ctes = f"{sql.validation_split_ctes(seed)}, {sql.model('train', 'validation', presets={})}"
    return f"ledger_{seed} AS MATERIALIZED (WITH {tuned_ctes} {sql.parameter_ledger(seed, {})})"


def _seed_score_sql(seed: int, params_from: int) -> str:
    presets = sql.presets_from_table(f"ledger_{params_from}")
    columns = (
        f"{presets[name]}::{'BIGINT' if name == 'time_window' else 'DOUBLE'} AS {name}"
        for name in GRIDS
    )
    rmse_sql = f"WITH {sql.validation_split_ctes(seed)}, {sql.model('train', 'validation', presets)} {sql.FULL_MODEL_RMSE}"
    return f"SELECT {seed} AS seed, {params_from} AS params_from, {', '.join(columns)}, ({rmse_sql}) AS rmse"


SEED_STABILITY_SQL = f"""
WITH {sql.TWO_WAY_SPLIT_CTES}, {", ".join(map(_seed_parameters_cte, (1, 2, 3)))}
{" UNION ALL ".join(map(_seed_score_sql, (1, 2, 3, 2, 3), (1, 2, 3, 1, 1)))}"""
