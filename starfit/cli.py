"""The command line. Every path can be on any file system that Spark can reach."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starfit.model.parameters import DEFAULT_PARAMETERS
from starfit.model.rating_model import Scorer
from starfit.operators.splits import DEFAULT_SEED
from starfit.plans import reports
from starfit.plans.datasets import prepare_dataset
from starfit.plans.training import load_run, train_and_evaluate
from starfit.plans.tuning import TuningRun
from starfit.queries import all_queries
from starfit.queries.collaborative import blend_models
from starfit.queries.serving import retrain_and_promote
from starfit.session import get_session
from starfit.sources.snapshots import (
    RETAINED_VERSIONS,
    Snapshot,
    open_latest_snapshot,
    publish_snapshot,
    find_expired_versions,
)
from starfit.sources.tables import RATINGS_SCHEMA, REQUESTS_SCHEMA, is_valid_rating
from starfit.streaming import feeds, jobs

_MAX_DISPLAY_ROWS = 50
_STREAMING_JOBS = {
    "load-ratings": (jobs.RatingsLoader, feeds.watch_lines),
    "current-ratings": (jobs.CurrentRatings, feeds.watch_feed),
    "daily-counts": (jobs.DailyCounts, feeds.watch_feed),
    "window-means": (jobs.WindowMeans, feeds.watch_feed),
    "item-effects": (jobs.ItemEffects, feeds.watch_feed),
    "user-sessions": (jobs.UserSessions, feeds.watch_feed),
    "predictions": (jobs.Predictions, feeds.watch_requests),
    "daily-errors": (jobs.DailyErrors, feeds.watch_feed),
    "recommendations": (jobs.Recommendations, feeds.watch_feed),
}
_STREAMS_WITH_SCORER = ("predictions", "daily-errors")
_STREAMS_WITH_MODEL = (*_STREAMS_WITH_SCORER, "recommendations")
_STREAMS_WITH_HISTORY = ("current-ratings", "item-effects", "recommendations")


def _prepare(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    """Load the text exports and store the development and holdout sets."""
    return prepare_dataset(spark, args.ratings, args.movies, args.run)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Prepare, tune and fit. With the default seed and no presets, also refit and score the holdout."""
    presets = {
        name: getattr(args, name)
        for name in DEFAULT_PARAMETERS
        if getattr(args, name) is not None
    }
    return train_and_evaluate(
        spark, args.ratings, args.movies, args.run, args.seed, presets
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    """Write the exploration report of a run's development set."""
    dataset = open_latest_snapshot(spark, f"{args.run}/dataset")
    return reports.write_exploration_report(
        dataset.table("dev"), dataset.table("movies"), args.output
    )


def _diagnose(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    """Write the model report of a run, under its saved split, presets and choices."""
    run = TuningRun(spark, args.run)
    return reports.write_model_report(run.saved_fit(), args.output, run.seed)


def _predict(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    """Answer a Parquet table of scoring requests with a run's model."""
    requests = spark.read.schema(REQUESTS_SCHEMA).parquet(args.requests)
    answers = Scorer(*load_run(spark, args.run, args.model)).predict(requests)
    return publish_snapshot(spark, args.output, {"predictions": answers})


def _recommend(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    """Write every user's best unrated items under a run's model, or two lists of all items for each named user."""
    model, movies = load_run(spark, args.run, args.model)
    if args.users or args.users_table:
        lists = reports.recommend_for_users(
            model, movies, args.users or spark.read.parquet(args.users_table), args.k
        )
        return publish_snapshot(spark, args.output, {"recommendations": lists})
    dataset = open_latest_snapshot(spark, f"{args.run}/dataset")
    rated = dataset.table("dev").unionByName(dataset.table("holdout"))
    return reports.publish_recommendations(model, movies, rated, args.output, args.k)


def _retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain on the history and the feed, and publish the new model in the store if it beats the current one."""
    return retrain_and_promote(spark, args.data_dir, args.store)


def _blend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Blend the effects model, the taste factors and the neighbors, and show the errors of each and of the blend."""
    blend_models(spark, args.data_dir, args.output)
    return open_latest_snapshot(spark, f"{args.output}/holdout").table("errors")


def _unused(spark: SparkSession, args: argparse.Namespace) -> list[str]:
    """List the versions of an output folder that a retention job may delete."""
    return find_expired_versions(spark, args.folder, args.keep)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job over the files in an inbox, resuming where it last stopped."""
    job_class, watch = _STREAMING_JOBS[args.job]
    saved = load_run(spark, args.run, args.model) if args.run else ()
    job = job_class(
        spark,
        args.output,
        *([Scorer(*saved)] if args.job in _STREAMS_WITH_SCORER else saved),
    )
    if args.history:
        job.start_from(
            spark.read.schema(RATINGS_SCHEMA)
            .parquet(args.history)
            .where(is_valid_rating())
        )
    trigger = (
        {"processingTime": args.every} if args.every else feeds.AVAILABLE_NOW_TRIGGER
    )
    job.start(
        watch(spark, args.inbox, args.files_per_batch), trigger
    ).awaitTermination()
    return job.read()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | Snapshot:
    """Run a ready-made query on a folder of the standard tables."""
    result = all_queries()[args.name](spark, args.data_dir)
    return (
        publish_snapshot(spark, args.output, {args.name: result})
        if args.output
        else result
    )


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="starfit", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    folders = {
        "ratings": "folder of ratings text files",
        "movies": "folder of catalog text files",
        "run": "folder with a run's sets, sweeps and models",
        "requests": "Parquet table of scoring requests",
        "inbox": "folder in which files arrive",
        "data_dir": "folder with ratings.parquet, movies.parquet and so on",
        "store": "folder with the saved models and a note of the published one",
        "folder": "folder with numbered versions",
        "output": "folder to publish the result in",
    }
    choices = {"job": list(_STREAMING_JOBS), "name": sorted(all_queries())}

    def command(action: Callable, *positionals: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for name in positionals:
            meaning = folders.get(name, "one of %(choices)s")
            sub.add_argument(
                name, metavar=name, choices=choices.get(name), help=meaning
            )
        return sub

    command(_prepare, "ratings", "movies", "run")
    train = command(_train, "ratings", "movies", "run")
    train.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of the validation split"
    )
    for name in DEFAULT_PARAMETERS:
        train.add_argument(
            f"--{name.replace('_', '-')}",
            type=float,
            help="use this value and skip its sweep",
        )
    command(_explore, "run", "output")
    command(_diagnose, "run", "output")
    predict = command(_predict, "run", "requests", "output")
    recommend = command(_recommend, "run", "output")
    recommend.add_argument("-k", type=int, default=10, help="items per user")
    named = recommend.add_mutually_exclusive_group()
    named.add_argument(
        "--users",
        type=int,
        nargs="+",
        metavar="ID",
        help="recommend to these users only",
    )
    named.add_argument(
        "--users-table",
        help="recommend only to the users in this Parquet table's user_id",
    )
    command(_retrain, "data_dir", "store")
    command(_blend, "data_dir", "output")
    command(_unused, "folder").add_argument(
        "--keep", type=int, default=RETAINED_VERSIONS, help="versions to keep readable"
    )
    command(_query, "name", "data_dir").add_argument("--output", help=folders["output"])
    stream = command(_stream, "job", "inbox", "output")
    stream.add_argument(
        "--run", help=f"run whose model {', '.join(_STREAMS_WITH_MODEL)} use"
    )
    stream.add_argument(
        "--history",
        help=f"Parquet ratings that {', '.join(_STREAMS_WITH_HISTORY)} start from",
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', rather than catch up once",
    )
    stream.add_argument("--files-per-batch", type=int, default=feeds.FILES_PER_BATCH)
    for scoring in (predict, recommend, stream):
        scoring.add_argument(
            "--model",
            choices=["final", "train"],
            help="by default final, and train in an experiment",
        )

    args = parser.parse_args(argv)
    if args.action is _stream:
        if bool(args.run) != (args.job in _STREAMS_WITH_MODEL):
            stream.error(
                f"--run is required for {', '.join(_STREAMS_WITH_MODEL)}, and only for them"
            )
        if args.history and args.job not in _STREAMS_WITH_HISTORY:
            stream.error(f"--history is only for {', '.join(_STREAMS_WITH_HISTORY)}")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show the head of its table or say where its output is."""
    args = _parse_args(argv)
    try:
        result = args.action(get_session(), args)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"starfit: {error}") from error
    if isinstance(result, Snapshot):
        print(f"{', '.join(result.schemas)}: {result.path}")
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    else:
        for line in result:
            print(line)
