"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from fleetcast.operators.horizon import SEASON_FACTORS, season_factors
from fleetcast.plans import (
    ablation,
    blending,
    device_series,
    finishing,
    hour_profile,
    monthly_model,
    preparation,
    staged_training,
    type_models,
    validation,
)
from fleetcast.plans.outcome import JobPaths, log
from fleetcast.queries.catalogue import QUERIES
from fleetcast.queries.sizes import FULL_SIZE, PREVIEW, ModelSizes
from fleetcast.session import create_session
from fleetcast.settings import (
    ENSEMBLE_TREE_SETTINGS,
    HORIZON,
    MONTHLY_TREE_SETTINGS,
    SERIES_MODEL,
    TYPE_TREE_SETTINGS,
    Horizon,
)
from fleetcast.sources import tables
from fleetcast.sources.sinks import (
    check_replaceable,
    validate_output_paths,
    write_table,
)
from fleetcast.streaming import aggregates, scoring
from fleetcast.streaming.ingest import FileIngest
from fleetcast.streaming.job import StreamJob
from fleetcast.streaming.latest_features import LatestFeatures

Settings = TypeVar("Settings")
# Registers a subcommand given its name, description, handler and positional path arguments.
AddCommand = Callable[..., ArgumentParser]

_OPTION_HELP = {
    "trees": "trees per model",
    "rate": "share of the error that one tree may correct",
    "leaves": "about how many leaves a tree has",
    "depth": "greatest depth of a tree",
    "min_leaf_rows": "fewest training rows in a leaf",
    "feature_share": "share of the features that a split chooses from",
    "loss": "'squared' or 'absolute'",
    "bins": "candidate thresholds per feature",
    "seed": "seed of every model that --seeds does not cover",
    "changepoint_prior": "how freely the trend may bend",
    "seasonality_prior": "how strong the weekly pattern may be",
    "regressor_prior": "how strong a regressor's effect may be",
    "changepoints": "most places at which the trend may bend",
    "changepoint_range": "leading share of the history in which it may bend",
    "min_days": "training days that a device needs for a model",
    "may_august": "factor for May to August",
    "september_october": "factor for September and October",
}
_SEARCH_PARAMS = ("trees", "rates", "leaves", "losses")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    spark = spark or create_session(
        args.master, dict(item.split("=", 1) for item in args.conf)
    )
    args.action(spark, args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="fleetcast", description="Energy forecasts for heat pumps."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, description: str, handler: Callable, *path_args: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=description,
            description=description,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        command.set_defaults(action=handler)
        for path_arg in path_args:
            command.add_argument(path_arg)
        return command

    _add_forecast_commands(add_command)
    _add_validation_commands(add_command)
    _add_postprocessing_commands(add_command)
    _add_preparation_commands(add_command)
    _add_streaming_commands(add_command)
    _add_query_command(add_command)
    return parser


def _add_forecast_commands(add_command: AddCommand) -> None:
    def add_forecast_command(
        name: str, description: str, handler: Callable
    ) -> ArgumentParser:
        return _add_horizon_args(
            _add_output_args(
                add_command(name, description, handler, "source", "output")
            )
        )

    add_forecast_command(
        "hour-profile", "forecast from each device's usual day", _run_hour_profile
    )

    command = add_forecast_command(
        "monthly-model", "forecast from five-minute readings", _run_monthly_model
    )
    command.add_argument("--devices", required=True, help="the device registry")
    _add_settings_args(command, MONTHLY_TREE_SETTINGS)

    for name, description, model_config in (
        (
            "type-model",
            "forecast with one hourly model per type",
            type_models.TYPE_MODEL_CONFIG,
        ),
        (
            "ensemble",
            "forecast with several absolute-loss models per type",
            type_models.ENSEMBLE_CONFIG,
        ),
    ):
        command = _add_settings_args(
            add_forecast_command(name, description, _run_type_models),
            model_config.trees,
        )
        command.add_argument("--devices", help="the device registry, for coordinates")
        command.add_argument(
            "--store", help="keep models here, so that a stopped run can go on"
        )
        command.add_argument(
            "--seeds",
            type=int,
            nargs="+",
            default=model_config.seeds,
            help="one scoring model for each",
        )
        command.set_defaults(recipe=model_config)

    for name, description, extended in (
        ("series", "forecast with one daily model per device", False),
        ("series-plus", "the same with two further regressors", True),
    ):
        command = _add_settings_args(
            add_forecast_command(name, description, _run_series), SERIES_MODEL
        )
        command.set_defaults(extended=extended)

    command = _add_tree_count_arg(
        add_forecast_command("blend", "forecast with the best mix of three", _run_blend)
    )
    command.add_argument("--raw", required=True, help="the five-minute readings")
    command.add_argument("--devices", required=True, help="the device registry")


def _add_validation_commands(add_command: AddCommand) -> None:
    def add_validation_command(
        name: str, description: str, evaluate: Callable, *inputs: str
    ) -> ArgumentParser:
        command = add_command(name, description, _run_validation, *inputs, "output")
        command.set_defaults(measure=evaluate, inputs=inputs)
        return command

    def add_devices_arg(command: ArgumentParser) -> ArgumentParser:
        command.add_argument("--devices", help="the device registry, for coordinates")
        return command

    command = add_validation_command(
        "backtest",
        "score training months from earlier ones",
        _evaluate_backtest,
        "source",
    )
    _add_horizon_args(
        _add_settings_args(command, TYPE_TREE_SETTINGS), validation.LAST_TRAINING_MONTHS
    )

    command = add_validation_command(
        "error-curve",
        "follow the error as trees are added",
        _evaluate_error_curve,
        "source",
    )
    command.add_argument(
        "--every", type=int, default=1, help="trees between two points"
    )
    _add_settings_args(command, TYPE_TREE_SETTINGS)

    command = add_devices_arg(
        add_validation_command(
            "search", "try combinations of settings", _search_hyperparameters, "source"
        )
    )
    for name in _SEARCH_PARAMS:
        values = getattr(FULL_SIZE.search, name)
        command.add_argument(
            f"--{name}",
            type=type(values[0]),
            nargs="+",
            default=values,
            help="values to try",
        )

    command = add_validation_command(
        "compare",
        "rank the six forecasts",
        _compare_methods,
        "source",
        "raw",
        "devices",
    )
    _add_horizon_args(_add_tree_count_arg(command))

    command = add_validation_command(
        "ablation", "leave out groups of features in turn", _evaluate_ablation, "source"
    )
    _add_horizon_args(
        _add_settings_args(add_devices_arg(command), ENSEMBLE_TREE_SETTINGS)
    )

    command = add_validation_command(
        "monthly-holdout",
        "check the monthly model",
        _evaluate_holdout,
        "raw",
        "devices",
    )
    _add_settings_args(command, MONTHLY_TREE_SETTINGS)

    command = add_validation_command(
        "train-stages",
        "grow models in stored stages",
        _train_in_stages,
        "source",
        "store",
    )
    command.add_argument(
        "--stages", type=int, default=staged_training.STAGES, help="equal stages"
    )
    command.add_argument(
        "--stop-after", type=int, help="leave later stages for another run"
    )
    _add_settings_args(command, TYPE_TREE_SETTINGS)


def _add_postprocessing_commands(add_command: AddCommand) -> None:
    command = _add_output_args(
        add_command("rescale", "rescale a forecast", _run_rescale, "source", "output")
    )
    _add_options(command, SEASON_FACTORS)
    for name, description, handler, inputs in (
        ("complete", "fill the gaps of a draft", _run_complete, ("source", "readings")),
        (
            "publish",
            "write a draft's horizon as ordered CSV",
            _run_publish,
            ("source",),
        ),
    ):
        _add_horizon_args(
            _add_output_args(add_command(name, description, handler, *inputs, "output"))
        )


def _add_preparation_commands(add_command: AddCommand) -> None:
    def add_preparation_command(
        name: str, description: str, run_job: Callable, *path_args: str
    ) -> None:
        add_command(
            name,
            description,
            lambda spark, args: run_job(spark, *map(vars(args).get, path_args)),
            *path_args,
        )

    add_preparation_command(
        "ingest",
        "load CSV deliveries",
        preparation.ingest,
        "source",
        "table",
        "quarantine",
    )
    add_preparation_command(
        "upsert", "merge readings into a table", preparation.upsert, "source", "table"
    )
    add_preparation_command(
        "compact", "drop a merged table's superseded rows", preparation.compact, "table"
    )
    add_preparation_command(
        "export",
        "write a merged table as plain Parquet",
        preparation.export,
        "table",
        "output",
    )
    add_preparation_command(
        "split",
        "store readings by split",
        preparation.split,
        "source",
        "store",
        "set_aside",
    )
    hourly_path_args = ("raw", "devices", "sites", "weather", "output")
    add_preparation_command(
        "hourly",
        "make the hourly table with weather",
        preparation.make_hourly,
        *hourly_path_args,
    )
    description = "merge deliveries and five-minute readings; split and export them"
    add_preparation_command(
        "assemble", description, preparation.assemble, "files", *hourly_path_args
    )


def _add_streaming_commands(add_command: AddCommand) -> None:
    def add_streaming_command(
        name: str, job_class: type[StreamJob], job_factory: Callable | None = None
    ) -> ArgumentParser:
        command = add_command(
            f"stream-{name}",
            _docstring_summary(job_class),
            _run_stream,
            "inbox",
            "path",
        )
        mode_group = command.add_mutually_exclusive_group()
        mode_group.add_argument(
            "--every", help="keep running, with a batch per '1 hour' or the like"
        )
        mode_group.add_argument(
            "--export", help="after catching up, write the result here as Parquet"
        )
        command.add_argument(
            "--files-per-batch", type=int, help="read at most this many at once"
        )
        command.set_defaults(
            build=job_factory or (lambda spark, args: job_class(spark, args.path))
        )
        return command

    add_streaming_command("ingest", FileIngest)
    add_streaming_command("hourly", aggregates.HourlyRollup)
    add_streaming_command("daily", aggregates.DailyPanel)
    add_streaming_command("stats", aggregates.DeviceStats)
    add_streaming_command("features", LatestFeatures)
    command = _add_horizon_args(
        add_streaming_command(
            "tracking", aggregates.ForecastTracking, _build_tracking_job
        )
    )
    command.add_argument("forecast")
    command = _add_horizon_args(
        add_streaming_command("forecast", scoring.ModelForecast, _build_scoring_job)
    )
    command.add_argument("scorer")
    command = add_command(
        "train-scorer",
        "store models for stream-forecast",
        _run_train_scorer,
        "source",
        "scorer",
    )
    _add_settings_args(command, TYPE_TREE_SETTINGS)


def _add_query_command(add_command: AddCommand) -> None:
    command = add_command(
        "query", "run a ready-made query on a folder of tables", _run_query
    )
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those below"
    )
    command.add_argument("data_dir")
    command.add_argument(
        "--output", help="write the result to this new folder, as Parquet"
    )
    command.add_argument(
        "--full-size", action="store_true", help="fit models as in production"
    )
    _add_tree_count_arg(command)
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {_docstring_summary(query)}" for name, query in QUERIES.items()
    )


def _docstring_summary(obj: object) -> str:
    return obj.__doc__.splitlines()[0]


def _add_output_args(command: ArgumentParser) -> ArgumentParser:
    command.add_argument("--reports", help="also write the reports to this folder")
    command.add_argument(
        "--single-file", action="store_true", help="write one CSV part"
    )
    return command


def _add_tree_count_arg(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--trees", type=int, help="trees in every model, instead of its own"
    )
    return command


def _add_horizon_args(
    command: ArgumentParser, default: Horizon = HORIZON
) -> ArgumentParser:
    command.add_argument("--year", type=int, default=default.year, help="forecast year")
    command.add_argument(
        "--months", type=int, nargs="+", default=default.months, help="forecast months"
    )
    return command


def _add_settings_args(command: ArgumentParser, defaults: object) -> ArgumentParser:
    return _add_options(command, asdict(defaults))


def _add_options(command: ArgumentParser, defaults: dict) -> ArgumentParser:
    for name, value in defaults.items():
        flag = f"--{name.replace('_', '-')}"
        command.add_argument(
            flag, type=type(value), default=value, help=_OPTION_HELP[name]
        )
    return command


def _paths_from_args(args: Namespace) -> JobPaths:
    devices_path = getattr(args, "devices", None)
    return JobPaths(
        args.source, args.output, devices_path, args.reports, args.single_file
    )


def _horizon(args: Namespace) -> Horizon:
    return Horizon(args.year, tuple(args.months))


def _settings_from_args(args: Namespace, defaults: Settings) -> Settings:
    return replace(defaults, **{name: getattr(args, name) for name in asdict(defaults)})


def _model_sizes_from_args(args: Namespace, defaults: ModelSizes) -> ModelSizes:
    return defaults.with_trees(args.trees) if args.trees else defaults


def _load_readings_and_devices(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame | None]:
    devices_df = tables.read_devices(spark, args.devices, required=False)
    return tables.read_telemetry(spark, args.source), devices_df


def _run_hour_profile(spark: SparkSession, args: Namespace) -> None:
    hour_profile.run(spark, _paths_from_args(args), _horizon(args))


def _run_monthly_model(spark: SparkSession, args: Namespace) -> None:
    monthly_model.run(
        spark,
        _paths_from_args(args),
        _horizon(args),
        _settings_from_args(args, MONTHLY_TREE_SETTINGS),
    )


def _run_type_models(spark: SparkSession, args: Namespace) -> None:
    model_config = replace(
        args.recipe,
        trees=_settings_from_args(args, args.recipe.trees),
        seeds=tuple(args.seeds),
    )
    type_models.run(
        spark, _paths_from_args(args), _horizon(args), model_config, args.store
    )


def _run_series(spark: SparkSession, args: Namespace) -> None:
    settings = _settings_from_args(args, SERIES_MODEL)
    device_series.run(
        spark, _paths_from_args(args), _horizon(args), settings, args.extended
    )


def _run_blend(spark: SparkSession, args: Namespace) -> None:
    sizes = _model_sizes_from_args(args, FULL_SIZE)
    blending.run(
        spark,
        _paths_from_args(args),
        args.raw,
        _horizon(args),
        sizes.ensemble,
        sizes.monthly,
    )


def _run_validation(spark: SparkSession, args: Namespace) -> None:
    validate_output_paths(
        spark, [args.output], map(vars(args).get, {*args.inputs, "devices"})
    )
    check_replaceable(spark, args.output)
    write_table(args.measure(spark, args), args.output)


def _evaluate_backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    model_config = type_models.TYPE_MODEL_CONFIG.with_trees(
        _settings_from_args(args, TYPE_TREE_SETTINGS)
    )
    readings_df = tables.read_telemetry(spark, args.source)
    return validation.backtest(readings_df, model_config, months=_horizon(args))


def _evaluate_error_curve(spark: SparkSession, args: Namespace) -> DataFrame:
    model_config = type_models.TYPE_MODEL_CONFIG.with_trees(
        _settings_from_args(args, TYPE_TREE_SETTINGS)
    )
    tree_counts = range(args.trees, 0, -args.every)
    return validation.error_curve(
        tables.read_telemetry(spark, args.source), model_config, None, tree_counts
    )


def _search_hyperparameters(spark: SparkSession, args: Namespace) -> DataFrame:
    search_space = validation.SearchSpace(
        **{name: getattr(args, name) for name in _SEARCH_PARAMS}
    )
    readings_df, devices_df = _load_readings_and_devices(spark, args)
    return validation.search_hyperparameters(
        readings_df, search_space, devices=devices_df
    )


def _compare_methods(spark: SparkSession, args: Namespace) -> DataFrame:
    sizes = _model_sizes_from_args(args, FULL_SIZE)
    return validation.compare_methods(
        tables.read_telemetry(spark, args.source),
        tables.read_raw_telemetry(spark, args.raw),
        tables.read_devices(spark, args.devices),
        _horizon(args),
        sizes.monthly,
        sizes.type_model,
        sizes.ensemble,
    )


def _evaluate_ablation(spark: SparkSession, args: Namespace) -> DataFrame:
    tree_settings = _settings_from_args(args, ENSEMBLE_TREE_SETTINGS)
    return ablation.leave_out_groups(
        *_load_readings_and_devices(spark, args), tree_settings, _horizon(args)
    )


def _evaluate_holdout(spark: SparkSession, args: Namespace) -> DataFrame:
    raw_df = tables.read_raw_telemetry(spark, args.raw)
    devices_df = tables.read_devices(spark, args.devices)
    return monthly_model.holdout(
        raw_df, devices_df, _settings_from_args(args, MONTHLY_TREE_SETTINGS)
    )


def _train_in_stages(spark: SparkSession, args: Namespace) -> DataFrame:
    readings_df = tables.read_telemetry(spark, args.source)
    tree_settings = _settings_from_args(args, TYPE_TREE_SETTINGS)
    return staged_training.train_in_stages(
        args.store, readings_df, tree_settings, args.stages, args.stop_after
    ).progress()


def _run_rescale(spark: SparkSession, args: Namespace) -> None:
    factors = season_factors(
        {season: getattr(args, season) for season in SEASON_FACTORS}
    )
    finishing.rescale(spark, _paths_from_args(args), factors)


def _run_complete(spark: SparkSession, args: Namespace) -> None:
    finishing.fill_gaps(spark, _paths_from_args(args), args.readings, _horizon(args))


def _run_publish(spark: SparkSession, args: Namespace) -> None:
    finishing.publish(spark, _paths_from_args(args), _horizon(args))


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    validate_output_paths(spark, [args.export], [args.inbox, args.path])
    job = args.build(spark, args)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(job.watch(args.inbox, args.files_per_batch), **trigger).awaitTermination()
    if args.export:
        write_table(job.result(), args.export)


def _build_tracking_job(spark: SparkSession, args: Namespace) -> StreamJob:
    forecast_df = tables.read_forecast(spark, args.forecast)
    return aggregates.ForecastTracking(spark, args.path, forecast_df, _horizon(args))


def _build_scoring_job(spark: SparkSession, args: Namespace) -> StreamJob:
    return scoring.ModelForecast(spark, args.path, args.scorer, _horizon(args))


def _run_train_scorer(spark: SparkSession, args: Namespace) -> None:
    readings_df = tables.read_telemetry(spark, args.source)
    scoring.train_scorer(
        readings_df, args.scorer, _settings_from_args(args, TYPE_TREE_SETTINGS)
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    query = QUERIES[args.name]
    sizes = _model_sizes_from_args(args, FULL_SIZE if args.full_size else PREVIEW)
    query_kwargs = (
        {"sizes": sizes} if "sizes" in inspect.signature(query).parameters else {}
    )
    result_df = query(spark, args.data_dir, **query_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
