"""Prepare, train and publish load forecasts, or run any single job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime, timedelta

import pandas as pd
from pyspark.sql import SparkSession

from loadloom.jobs import STREAM_JOBS, all_jobs
from loadloom.models.history import model_history, restore_models
from loadloom.models.store import Recipe, open_model_store
from loadloom.models.training import Execution
from loadloom.plans.current import current_loads
from loadloom.plans.features.audit import audit_csv_folder
from loadloom.plans.features.build import FeatureStore, prepare_features
from loadloom.plans.features.dataset import Dataset
from loadloom.plans.features.release import release_checked_features
from loadloom.plans.forecast.accuracy import score_forecast_csv
from loadloom.plans.forecast.end_to_end import forecast_end_to_end, forecast_from_store
from loadloom.plans.forecast.from_folder import (
    forecast_from_csv_folder,
    train_from_csv_folder,
)
from loadloom.plans.forecast.predict import FORECAST_FILE, publish_forecast
from loadloom.plans.forecast.revisions import compare_forecast_csvs
from loadloom.plans.ingest.open_data import PublishedFiles, import_open_data
from loadloom.plans.training.networks import train_from_features
from loadloom.plans.training.rollback import ROLLBACK_TOLERANCE, roll_back_models
from loadloom.session import create_session
from loadloom.sources.forecast_csv import Template
from loadloom.sources.inputs import Inputs, read_settings
from loadloom.sources.scratch import scratch_scope
from loadloom.sources.table import Table
from loadloom.streaming.loads import LoadFileIngest


def _build_training_config(options: argparse.Namespace) -> Recipe:
    return Recipe(
        tuple(options.hidden), options.rate, epochs=options.epochs, seed=options.seed
    )


def _build_execution_config(options: argparse.Namespace) -> Execution:
    return Execution(
        options.save_every, options.progress, options.shards, options.teams
    )


def _open_feature_store(
    spark: SparkSession, options: argparse.Namespace
) -> FeatureStore:
    return FeatureStore(spark, options.output, read_settings(spark, options.data))


def _open_model_store(spark: SparkSession, options: argparse.Namespace) -> Table:
    return open_model_store(spark, f"{options.output}/models")


def _instant(text: str) -> datetime:
    return pd.to_datetime(text, utc=True).to_pydatetime()


def _parse_param_value(default, text: str):
    """Parse a command-line value into the type of the parameter's default."""
    match default:
        case Recipe() | Execution():
            return replace(default, **json.loads(text))
        case datetime():
            return _instant(text)
        case date():
            return date.fromisoformat(text)
        case timedelta():
            return pd.Timedelta(text).to_pytimedelta()
        case tuple():
            return tuple(
                _parse_param_value(default[0], json.dumps(element))
                for element in json.loads(text)
            )
    return type(default)(text)


def get_job_defaults(job: Callable) -> dict:
    """Return the job parameters that `--set` can override, with their defaults."""
    parameters = inspect.signature(job).parameters
    return {
        name: parameters[name].default
        for name in parameters
        if name not in ("spark", "data_dir", "output_dir")
    }


def parse_job_arguments(job: Callable, assignments: Sequence[str]) -> dict:
    """Parse `name=value` strings into keyword arguments for a job."""
    defaults = get_job_defaults(job)
    overrides = dict(assignment.partition("=")[::2] for assignment in assignments)
    unknown = sorted(set(overrides) - set(defaults))
    if unknown:
        raise ValueError(
            f"{job.__name__} has no parameters {unknown}; it takes {list(defaults)}"
        )
    return {
        name: _parse_param_value(defaults[name], text)
        for name, text in overrides.items()
    }


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """convert the published open data files into a folder of input tables"""
    path_overrides = {
        field.name: path
        for field in fields(PublishedFiles)
        if (path := getattr(options, field.name))
    }
    inputs = import_open_data(
        spark,
        PublishedFiles.within(spark, options.published, **path_overrides),
        options.data,
    )
    print(inputs.settings.to_json())


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """build and store the features of every series"""
    prepare_features(Inputs(spark, options.data), options.output).manifest.read().show()


def _release(spark: SparkSession, options: argparse.Namespace) -> None:
    """like prepare, but exit with an error and keep the stored features if the new ones fail validation"""
    thresholds = parse_job_arguments(release_checked_features, options.set)
    report = release_checked_features(spark, options.data, options.output, **thresholds)
    report.show(truncate=False)
    if not report.first()["released"]:
        raise SystemExit("the new features were not released")


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """fit and store one model per series on the stored features"""
    config = _build_training_config(options)
    execution = _build_execution_config(options)
    if options.csv:
        cutoff = read_settings(spark, options.data).cutoff
        skip_bad_lines = options.skip_bad_lines
        models = train_from_csv_folder(
            spark,
            options.csv,
            options.output,
            config,
            cutoff,
            execution,
            skip_bad_lines,
        )
    else:
        models = train_from_features(
            _open_feature_store(spark, options), options.output, config, execution
        )
    models.select("series", "n_train", "n_holdout", "holdout_mse").show(truncate=False)


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """write the forecast file from the stored features and models"""
    inputs = Inputs(spark, options.data)
    template = (
        Template.read(spark, *options.template)
        if options.template
        else Template.of_inputs(inputs)
    )
    if options.csv:
        cutoff = inputs.settings.cutoff
        skip_bad_lines = options.skip_bad_lines
        forecast = forecast_from_csv_folder(
            spark, options.csv, options.output, cutoff, skip_bad_lines
        )
    else:
        forecast = forecast_from_store(
            _open_feature_store(spark, options), options.output
        )
    print(publish_forecast(template, forecast, options.output, options.file))


def _forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """prepare, train and predict, skipping stages whose output already exists"""
    forecast_end_to_end(
        spark,
        options.data,
        options.output,
        _build_training_config(options),
        _build_execution_config(options),
    )
    print(f"{options.output}/{FORECAST_FILE}")


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """score a wide forecast file against the actual loads available so far"""
    loads = current_loads(Inputs(spark, options.data))
    score_forecast_csv(
        spark, options.file, loads, options.output, options.date_column
    ).show(truncate=False)


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    """show the differences between two wide forecast files"""
    compare_forecast_csvs(
        spark, options.old, options.new, options.output, options.date_column
    ).show(truncate=False)


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """list the malformed lines in a folder of feature CSVs"""
    audit_csv_folder(spark, options.csv, options.output).show(truncate=False)


def _models(spark: SparkSession, options: argparse.Namespace) -> None:
    """list every version of every stored model"""
    history = Table(spark, f"{options.output}/model_history").overwrite(
        model_history(_open_model_store(spark, options))
    )
    history.orderBy("series", "version").show(truncate=False)


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """restore the models as of an earlier run and batch"""
    restored = restore_models(
        _open_model_store(spark, options), options.run, options.batch, options.series
    )
    restored.select("series", "saved_at", "holdout_mse").show(truncate=False)


def _rollback(spark: SparkSession, options: argparse.Namespace) -> None:
    """score every model version on the stored features, and restore those that outperform the current one"""
    dataset = Dataset.of(_open_feature_store(spark, options).read())
    roll_back_models(dataset, options.output, options.since, options.tolerance).show(
        truncate=False
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """run one job and store its result under results/<job>"""
    job = all_jobs()[options.job]
    job_kwargs = parse_job_arguments(job, options.set)
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = options.output
    Table(spark, f"{options.output}/results/{options.job}").overwrite(
        job(spark, options.data, **job_kwargs)
    ).show()


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """update a streaming job's tables as files arrive in a folder"""
    job = STREAM_JOBS[options.job](Inputs(spark, options.data), options.output)
    start_stream = job.watch_csv if isinstance(job, LoadFileIngest) else job.watch
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    start_stream(options.inbox, **trigger).awaitTermination()


def _list_jobs() -> None:
    for name, job in all_jobs().items():
        parameters = "".join(f" [{parameter}]" for parameter in get_job_defaults(job))
        print(f"{name}: {job.__doc__.splitlines()[0]}{parameters}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadloom", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser(
        "jobs", help="list the jobs that `run` accepts, and their parameters"
    ).set_defaults(action=None)

    def add_command(
        action: Callable, needs_data: bool = True, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        command.set_defaults(action=action)
        if needs_data:
            command.add_argument("--data", required=True, help="folder of input tables")
        if needs_output:
            command.add_argument(
                "--output", required=True, help="folder for everything that is written"
            )
        return command

    import_command = add_command(_import, needs_output=False)
    import_command.add_argument(
        "--published",
        default=".",
        metavar="FOLDER",
        help="holds weather.parquet, history.csv, ...",
    )
    for field in fields(PublishedFiles):
        import_command.add_argument(
            f"--{field.name}", metavar="FILE", help="if it lies elsewhere"
        )

    _, train, predict, forecast, run, watch = map(
        add_command, (_prepare, _train, _predict, _forecast, _run, _watch)
    )
    for command in (train, predict):
        command.add_argument(
            "--csv",
            metavar="FOLDER",
            help="take the features from one CSV per series instead",
        )
        command.add_argument(
            "--skip-bad-lines",
            action="store_true",
            help="with --csv, list them instead of stopping",
        )
    predict.add_argument(
        "--file",
        default=FORECAST_FILE,
        metavar="NAME",
        help="compressed if it ends in .gz or .bz2",
    )
    predict.add_argument(
        "--template",
        nargs=2,
        metavar=("FILE", "DATE_COLUMN"),
        help="a CSV to fill a copy of",
    )
    for command in (train, forecast):
        command.add_argument(
            "--hidden", type=int, nargs="+", default=Recipe.hidden, metavar="WIDTH"
        )
        command.add_argument("--rate", type=float, default=Recipe.rate)
        command.add_argument("--epochs", type=int, default=Recipe.epochs)
        command.add_argument("--seed", type=int, default=Recipe.seed)
        command.add_argument(
            "--save-every", type=int, default=Execution.save_every, metavar="EPOCHS"
        )
        command.add_argument(
            "--progress",
            metavar="FOLDER",
            help="keeps saved epochs for a run that is started again",
        )
        command.add_argument(
            "--shards",
            type=int,
            default=Execution.shards,
            help="tasks that train a series together",
        )
        command.add_argument(
            "--teams",
            type=int,
            default=Execution.teams,
            help="sharded series to train at once",
        )

    score = add_command(_score)
    score.add_argument(
        "file", metavar="FILE", help="a CSV with one pred_<series> column per series"
    )
    compare = add_command(_compare, needs_data=False)
    compare.add_argument("old", metavar="OLD_FILE")
    compare.add_argument("new", metavar="NEW_FILE")
    for command in (score, compare):
        command.add_argument("--date-column", default="date_text", metavar="TITLE")
    add_command(_audit, needs_data=False).add_argument("csv", metavar="FOLDER")

    add_command(_models, needs_data=False)
    restore = add_command(_restore, needs_data=False)
    rollback = add_command(_rollback)
    restore.add_argument("run", type=int, metavar="RUN")
    restore.add_argument("batch", type=int, metavar="BATCH")
    restore.add_argument(
        "--series",
        nargs="+",
        metavar="NAME",
        help="only these; by default the whole store",
    )
    rollback.add_argument(
        "--since",
        type=_instant,
        metavar="INSTANT",
        help="score only the history from then on",
    )
    rollback.add_argument(
        "--tolerance",
        type=float,
        default=ROLLBACK_TOLERANCE,
        help="the share by which a model may be worse",
    )

    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    for command in (run, add_command(_release)):
        command.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a parameter of the job",
        )

    watch.add_argument("job", choices=STREAM_JOBS, metavar="JOB")
    watch.add_argument(
        "--inbox",
        required=True,
        help="folder of arriving Parquet files, or CSV for load files",
    )
    watch.add_argument(
        "--every",
        metavar="INTERVAL",
        help='such as "5 minutes"; without it, catch up and stop',
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.action is None:
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = create_session(options.master)
    with scratch_scope(spark):
        options.action(spark, options)
