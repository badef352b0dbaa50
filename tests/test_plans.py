"""End-to-end tests of what each pipeline saves, skips and withholds, run through the CLI where possible."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from starfit.cli import main
from starfit.functions.scores import rmse
from starfit.model.fit import ModelFit
from starfit.model.parameters import GRIDS
from starfit.model.rating_model import RatingModel, Scorer
from starfit.plans.training import load_run, train_and_evaluate
from starfit.plans.tuning import TuningRun
from starfit.sources.snapshots import MANIFEST, open_latest_snapshot
from starfit.sources.tables import (
    FEED_SCHEMA,
    REQUESTS_SCHEMA,
    read_movies,
    read_valid_ratings,
)
from tests.small_tables import make_feed_message, write_parquet
from tests.support import assert_rows


@pytest.fixture(scope="module")
def sources(standard, tmp_path_factory) -> list[str]:
    """Write the ratings and movies as raw text exports and return their directories."""
    export_dirs = []
    for name in ("rating_lines", "movie_lines"):
        lines = pq.read_table(f"{standard}/{name}.parquet")["raw_line"].to_pylist()
        export_dirs.append(tmp_path_factory.mktemp(name))
        (export_dirs[-1] / "export.dat").write_text("\n".join(lines), encoding="utf-8")
    return list(map(str, export_dirs))


@pytest.fixture(scope="module")
def run(spark, sources, tmp_path_factory) -> Path:
    """Complete a training run without presets and return its directory."""
    run_dir = tmp_path_factory.mktemp("run")
    main(["train", *sources, str(run_dir)])
    return run_dir


@pytest.fixture
def swept(monkeypatch) -> list[str]:
    """Record the names of the hyperparameters swept during the test."""
    names, original_curve = [], ModelFit.curve
    monkeypatch.setattr(
        ModelFit,
        "curve",
        lambda fit, name: names.append(name) or original_curve(fit, name),
    )
    return names


def test_saved_models_reproduce_saved_scores(spark, run):
    dataset = open_latest_snapshot(spark, f"{run}/dataset")

    def compute_rmse(model_name: str, ratings_df) -> float:
        predictions_df = Scorer(
            RatingModel.load(spark, f"{run}/{model_name}"), dataset.table("movies")
        ).predict(ratings_df)
        return predictions_df.agg(rmse(col("prediction"), col("rating"))).first()[0]

    final_info = open_latest_snapshot(spark, f"{run}/final_model").info
    assert final_info["n"] == dataset.table("dev").count()
    assert compute_rmse("final_model", dataset.table("holdout")) == pytest.approx(
        final_info["holdout_rmse"]
    )
    score_row = (
        open_latest_snapshot(spark, f"{run}/ledgers")
        .table("scores")
        .where("step = 11")
        .first()
    )
    assert (
        round(
            compute_rmse(
                "train_model",
                open_latest_snapshot(spark, f"{run}/split").table("validation"),
            ),
            5,
        )
        == score_row.rmse
    )
    for name, grid in GRIDS.items():
        assert open_latest_snapshot(spark, f"{run}/sweeps/{name}").table(
            "curve"
        ).count() == len(grid)


def test_restarting_completed_run_writes_nothing(spark, sources, run, swept):
    paths_before = set(run.rglob("*"))
    summary_df = train_and_evaluate(spark, *sources, str(run))
    assert_rows(
        summary_df.groupBy("section_name").count(),
        [("parameter", 7), ("validation", 11), ("holdout", 1)],
    )
    assert swept == [] and set(run.rglob("*")) == paths_before


def test_experiment_skips_preset_sweeps_and_holdout_and_can_be_served(
    spark, sources, run, tmp_path, swept
):
    # The experiment reuses the directory of a run without presets, and must not serve that run's final model.
    run_dir = str(shutil.copytree(run, tmp_path / "run"))
    output_dir = str(tmp_path / "output")
    presets = {
        "item_lambda": 50,
        "genre_lambda": 1,
        "user_genre_lambda": 3,
        "time_window": 777,
        "loess_span": 0.5,
    }
    summary = train_and_evaluate(spark, *sources, run_dir, presets=presets).collect()
    assert {row.section_name for row in summary} == {"parameter", "validation"}
    assert presets.items() <= {row.label: row.amount for row in summary}.items()
    assert open_latest_snapshot(spark, f"{run_dir}/final_model").version == "v000001"

    main(["diagnose", run_dir, output_dir])
    reported_params = (
        open_latest_snapshot(spark, output_dir).table("parameters").collect()
    )
    assert (
        presets.items()
        <= {row.param_name: row.param_value for row in reported_params}.items()
    )
    assert swept == ["user_lambda"]

    model, movies_df = load_run(spark, run_dir)
    user, item, _, ts = (
        open_latest_snapshot(spark, f"{run_dir}/split").table("train").first()
    )
    assert presets.items() <= model.parameters.items()
    write_parquet(tmp_path / "requests.parquet", [(1, user, item, ts)], REQUESTS_SCHEMA)
    main(["predict", run_dir, f"{tmp_path}/requests.parquet", output_dir])
    expected_df = Scorer(model, movies_df).predict(
        spark.read.parquet(f"{tmp_path}/requests.parquet")
    )
    assert_rows(
        open_latest_snapshot(spark, output_dir).table("predictions"),
        expected_df.collect(),
    )

    main(
        [
            "recommend",
            run_dir,
            output_dir,
            "-k",
            "2",
            "--users",
            str(user),
            str(user),
            "-1",
        ]
    )
    counts_df = (
        open_latest_snapshot(spark, output_dir)
        .table("recommendations")
        .groupBy("user_id", "model_name")
        .count()
    )
    assert_rows(
        counts_df,
        [(user, "baseline", 2), (user, "personalized", 2), (-1, "unknown", 1)],
    )
    with pytest.raises(SystemExit, match="stale"):
        main(["recommend", run_dir, output_dir, "--model", "final"])


def test_load_run_rejects_stale_models_after_dataset_changes(spark, run, tmp_path):
    run_dir = shutil.copytree(run, tmp_path / "run")
    assert (
        load_run(spark, str(run_dir))[0].n
        == open_latest_snapshot(spark, f"{run}/final_model").info["n"]
    )
    shutil.copytree(run_dir / "dataset" / "v000001", run_dir / "dataset" / "v000002")
    with pytest.raises(FileNotFoundError, match="stale"):
        load_run(spark, str(run_dir))


def test_incomplete_and_stale_sweeps_are_rerun(spark, standard, tmp_path, swept):
    first_run = TuningRun(spark, str(tmp_path))
    first_run.split(read_valid_ratings(spark, standard), read_movies(spark, standard))
    first_run.sweep(stop_after="user_lambda")
    param_values = [row.param_value for row in first_run.progress().collect()]
    (tmp_path / "sweeps" / "user_lambda" / "v000001" / MANIFEST).unlink()

    second_run = TuningRun(spark, str(tmp_path))
    second_run.sweep(stop_after="user_lambda")
    assert swept == ["item_lambda", "user_lambda", "user_lambda"]
    assert_rows(
        second_run.progress().select("step", "attempt", "param_value"),
        zip([1, 2, 3], [1, 1, 2], param_values),
    )

    TuningRun(spark, str(tmp_path)).sweep({"item_lambda": 50}, stop_after="user_lambda")
    assert swept[3:] == ["user_lambda"]


@pytest.mark.parametrize("command, n_tables", [("explore", 10), ("diagnose", 20)])
def test_report_tables_are_not_empty(spark, run, tmp_path, command, n_tables):
    main([command, str(run), str(tmp_path)])
    report = open_latest_snapshot(spark, str(tmp_path))
    assert len(report.schemas) == n_tables
    assert all(
        pq.read_table(f"{report.path}/{name}").num_rows for name in report.schemas
    )


def test_recommendations_exclude_already_rated_items(spark, run, tmp_path):
    main(["recommend", str(run), str(tmp_path), "-k", "3"])
    recommendations_df = open_latest_snapshot(spark, str(tmp_path)).table(
        "recommendations"
    )
    dataset = open_latest_snapshot(spark, f"{run}/dataset")
    rated_df = dataset.table("dev").union(dataset.table("holdout"))
    assert (
        recommendations_df.count() == 3 * rated_df.select("user_id").distinct().count()
    )
    assert recommendations_df.join(rated_df, ["user_id", "item_id"]).isEmpty()


def test_batch_and_streaming_predictions_match(spark, run, tmp_path):
    user, item, _, ts, *_ = (
        open_latest_snapshot(spark, f"{run}/dataset").table("holdout").first()
    )
    write_parquet(
        tmp_path / "inbox" / "0.parquet",
        [(1, user, item, ts), (2, -1, item, ts)],
        REQUESTS_SCHEMA,
    )
    main(["predict", str(run), f"{tmp_path}/inbox", f"{tmp_path}/batch"])
    main(
        [
            "stream",
            "predictions",
            f"{tmp_path}/inbox",
            f"{tmp_path}/stream",
            "--run",
            str(run),
        ]
    )

    batch_df = (
        open_latest_snapshot(spark, f"{tmp_path}/batch")
        .table("predictions")
        .select("request_id", "prediction")
    )
    assert batch_df.dropna().count() == 1
    assert_rows(
        open_latest_snapshot(spark, f"{tmp_path}/stream/table")
        .table("rows")
        .select(*batch_df.columns),
        batch_df.collect(),
    )


def test_stream_recommends_ten_unrated_items_to_new_user(spark, run, tmp_path):
    item = (
        open_latest_snapshot(spark, f"{run}/dataset").table("holdout").first().item_id
    )
    write_parquet(
        tmp_path / "inbox" / "0.parquet",
        [make_feed_message(1, -1, item, 5.0, 0)],
        FEED_SCHEMA,
    )
    main(
        [
            "stream",
            "recommendations",
            f"{tmp_path}/inbox",
            f"{tmp_path}/stream",
            "--run",
            str(run),
        ]
    )
    (user_row,) = (
        open_latest_snapshot(spark, f"{tmp_path}/stream/table").table("rows").collect()
    )
    assert (
        user_row.is_newcomer
        and len({entry.item_id for entry in user_row["items"]} - {item}) == 10
    )


def test_cli_runs_query_by_name(spark, standard, capsys):
    main(["query", "rating_histogram", standard])
    assert "bin_index" in capsys.readouterr().out


def test_prediction_stream_requires_run_option(capsys):
    with pytest.raises(SystemExit):
        main(["stream", "predictions", "inbox", "output"])
    assert "--run is required" in capsys.readouterr().err


def test_missing_run_or_invalid_preset_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="holds no completely written output"):
        main(["diagnose", str(tmp_path), "output"])
    with pytest.raises(SystemExit, match="loess_span must be"):
        main(["train", "ratings", "movies", str(tmp_path), "--loess-span", "2"])
