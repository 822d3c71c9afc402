"""Command-line interface: ``python -m tillcast <command> --help``.

Each command's options are generated from its job's parameters, with config dataclasses expanded into their fields.
"""

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tillcast.errors import InvalidInputError, TillcastError
from tillcast.models.lstm import LSTM
from tillcast.models.network import Network
from tillcast.models.transformer import TRANSFORMER
from tillcast.operators.features import FeatureSet
from tillcast.plans import (
    comparison,
    incremental,
    networks,
    outlook,
    preparation,
    regression,
    scoring,
    selection,
    splitting,
)
from tillcast.plans.result import JobResult
from tillcast.queries import available_reports
from tillcast.session import build_session
from tillcast.sources.tables import write_table
from tillcast.streaming import jobs as streaming

NETWORKS = {network.name: network for network in (LSTM, TRANSFORMER)}


def run_report(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> JobResult:
    """Run a built-in report on a directory of the standard tables, and write the result if an output is given."""
    reports = available_reports()
    if name not in reports:
        raise InvalidInputError(
            f"There is no report {name}. Choose from: {', '.join(sorted(reports))}"
        )
    report_df = reports[name](spark, data_dir)
    return JobResult(write_table(report_df, output) if output else report_df, {})


COMMANDS: dict[str, Callable[..., JobResult]] = {
    "preview-exports": preparation.preview_exports,
    "load-exports": preparation.load_exports,
    "prepare-daily": preparation.prepare_daily_series,
    "prepare-fragments": preparation.prepare_fragments,
    "export-files": preparation.export_fragment_files,
    "validate-files": splitting.validate_fragment_files,
    "split-files": splitting.split_fragment_files,
    "extend-split": splitting.extend_split_assignment,
    "read-splits": splitting.read_split_folders,
    "build-dataset": splitting.build_split_dataset,
    "train-lasso": regression.train_lasso,
    "lasso-from-sales": regression.lasso_from_sales,
    "train-additive": regression.train_additive,
    "forecast-additive": regression.forecast_additive,
    "train-network": networks.train_network,
    "evaluate-network": networks.evaluate_network,
    "compare-models": comparison.compare_models,
    "search-features": selection.search_features,
    "search-shapes": selection.search_shapes,
    "retrain-lasso": selection.retrain_lasso,
    "forecast-from-sales": outlook.forecast_from_sales,
    "score-linear": scoring.score_linear,
    "score-network": scoring.score_network,
    "forecast-linear": scoring.forecast_linear,
    "merge-daily": incremental.merge_daily_sales,
    "refresh-fragments": incremental.refresh_fragments,
    "refresh-features": incremental.refresh_features,
    "upsert-forecasts": incremental.upsert_forecasts,
    "stream-exports": streaming.ingest_exports,
    "stream-daily": streaming.track_daily_sales,
    "stream-eligibility": streaming.track_eligibility,
    "stream-fragments": streaming.track_fragments,
    "stream-next-day": streaming.track_next_day_forecasts,
    "stream-errors": streaming.track_forecast_errors,
    "report": run_report,
}


def network(text: str) -> Network:
    """``lstm`` or ``transformer``, optionally with other dimensions, as in ``transformer:lookback=14,layers=3``."""
    name, _, overrides = text.partition(":")
    dimensions = dict(entry.split("=") for entry in overrides.split(",") if entry)
    if (
        name not in NETWORKS
        or not dimensions.keys() <= NETWORKS[name].dimensions.keys()
    ):
        choices = "; ".join(
            f"{model.name} with {', '.join(model.dimensions)}"
            for model in NETWORKS.values()
        )
        raise argparse.ArgumentTypeError(f"choose from: {choices}")
    return NETWORKS[name].build(
        **{dimension: int(size) for dimension, size in dimensions.items()}
    )


def named_network(text: str) -> tuple[str, Network]:
    """A name and a network, as in ``deep=transformer:lookback=14,layers=3``."""
    name, spec = text.split("=", 1)
    return name, network(spec)


def named_features(text: str) -> tuple[str, FeatureSet]:
    """A named feature set in the form ``name=lags/means``, e.g. ``short=1,7/7``."""
    name, spec = text.split("=")
    lags, means = (
        tuple(int(size) for size in sizes.split(",") if size)
        for sizes in spec.split("/")
    )
    return name, FeatureSet(lags, means)


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters exposed as CLI options: all except the SparkSession."""
    parameters = inspect.signature(function).parameters.values()
    return [p for p in parameters if p.annotation is not SparkSession]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        flag = "--" + parameter.name.replace("_", "-")
        arg_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        if arg_type is Network:
            option_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                flag, type=network, help=_get_help_text(network), **option_kwargs
            )
        elif typing.get_origin(parameter.annotation) is Mapping:
            converter = {Network: named_network, FeatureSet: named_features}[
                typing.get_args(parameter.annotation)[1]
            ]
            parser.add_argument(
                flag,
                type=converter,
                nargs="+",
                default=parameter.default,
                help=_get_help_text(converter),
            )
        elif typing.get_origin(parameter.annotation) is tuple:
            parser.add_argument(
                flag,
                type=arg_type,
                nargs="*",
                default=parameter.default,
                help="default: %(default)s",
            )
        elif dataclasses.is_dataclass(arg_type):
            _add_options(
                parser.add_argument_group(
                    parameter.name.replace("_", " "), _get_help_text(arg_type)
                ),
                arg_type,
            )
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        else:
            converter = datetime.fromisoformat if arg_type is datetime else arg_type
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_kwargs(function: Callable, options: argparse.Namespace) -> dict:
    def resolve_value(parameter: inspect.Parameter):
        if container_type := {tuple: tuple, Mapping: dict}.get(
            typing.get_origin(parameter.annotation)
        ):
            return container_type(getattr(options, parameter.name))
        if (
            dataclasses.is_dataclass(parameter.annotation)
            and parameter.annotation is not Network
        ):
            return parameter.annotation(**_build_kwargs(parameter.annotation, options))
        return getattr(options, parameter.name)

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_cli_parameters(function)
    }


def _get_help_text(obj: Callable) -> str:
    return inspect.getdoc(obj).replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Prepare, forecast and score daily sales on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_help_text(job).splitlines()[0],
            description=_get_help_text(job),
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default: 20)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, then print the first rows of its result and its report."""
    parser = build_parser()
    options = parser.parse_args(argv)
    job = COMMANDS[options.command]
    try:
        job_kwargs = _build_kwargs(job, options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    try:
        result = job(build_session(f"tillcast {options.command}"), **job_kwargs)
    except TillcastError as error:
        parser.exit(1, f"tillcast: {error}\n")
    if options.show:
        result.table.show(options.show, truncate=40)
    if result.report:
        print(json.dumps(result.report, indent=2, default=str, ensure_ascii=False))
    return 0
