"""The ``riskframe`` CLI, with one subcommand per job."""

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import InputError
from riskframe.jobs import (
    evaluation,
    exploration,
    ingestion,
    preparation,
    scoring,
    training,
)
from riskframe.locations import size_in_bytes
from riskframe.ml.recipes import UPLOAD_MODELS
from riskframe.ml.requests import PaymentRequest
from riskframe.ml.search import FALSE_ALARM_BUDGET
from riskframe.plans.catalogue import discover_queries
from riskframe.runtime import get_session, tune_shuffle_partitions
from riskframe.schema import (
    DEFAULT_THRESHOLD,
    MONEY_COLUMNS,
    PAYMENT_TYPES,
    PROBABILITY,
    TYPE,
)
from riskframe.sources.demo import DEMO_ROWS
from riskframe.streaming import jobs as streams
from riskframe.streaming import monitors
from riskframe.streaming.tables import StreamingJob

PREVIEW_ROWS = 100
EXIT_INVALID_INPUT = 2

PATH_ARG_HELP = {
    "source": "location of the input",
    "output": "folder to write the results under",
    "model": "location of a saved model",
    "preprocessor": "location of a saved preprocessor",
    "scorecards": "location of the scorecard table",
    "training": "location of the labelled upload",
    "trained": "output folder of train-upload",
    "log": "location of the payment log",
}

AddCommand = Callable[..., ArgumentParser]


def _get_job_description(job: Callable) -> str:
    return inspect.getdoc(job).replace("``", "'")


def _run_score_request(
    spark: SparkSession, trained: str, model: str | None, **payment: str | float
) -> DataFrame:
    """Score a single payment with a model from train-upload, defaulting to the best one."""
    return scoring.score_request(spark, trained, PaymentRequest(**payment), model)


def _run_query(spark: SparkSession, name: str, source: str) -> DataFrame:
    """Run a named query on a directory of tables and show its result."""
    return discover_queries()[name](spark, source)


def _add_data_commands(add: AddCommand) -> None:
    demo = add("demo", ingestion.write_demo_upload, "output")
    demo.add_argument("--rows", type=int, default=DEMO_ROWS)
    add("load-log", ingestion.load_exports, "source", "output")
    add("load-csv-log", ingestion.load_csv_log, "source", "output")
    for name, job in {
        "load-uploads": ingestion.load_upload_files,
        "inspect": ingestion.inspect_files,
    }.items():
        add(name, job, "source", "output").add_argument(
            "--purpose", choices=("train", "predict"), default="train"
        )
    add("features", preparation.build_feature_table, "source", "output")
    add("fit-preprocessor", preparation.build_preprocessor, "source", "output")
    add(
        "preprocess", preparation.apply_preprocessor, "source", "preprocessor", "output"
    )
    add("explore", exploration.explore_log, "source", "output")
    query = add("query", _run_query)
    query.epilog = "\n".join(
        f"{name}\n    {_get_job_description(query_fn)}"
        for name, query_fn in discover_queries().items()
    )
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    query.add_argument("source", help="folder that holds the tables")


def _add_model_commands(add: AddCommand) -> None:
    add("train", training.compare_classifiers, "source", "output")
    add("train-boosted", training.compare_boosted_models, "source", "output")
    add("train-oversampled", training.train_oversampled_tree, "source", "output")
    train_upload = add("train-upload", training.rank_upload_models)
    train_upload.add_argument("source", nargs="?", help=PATH_ARG_HELP["training"])
    train_upload.add_argument("output", help=PATH_ARG_HELP["output"])
    train_upload.add_argument(
        "--demo",
        action="store_true",
        help="without a source, train on invented payments",
    )
    search = add("search", training.search_for_better_model, "source", "output")
    search.add_argument(
        "--false-alarm-budget", type=float, default=FALSE_ALARM_BUDGET, metavar="SHARE"
    )
    evaluate = add("evaluate", evaluation.evaluate_scores, "source", "output")
    evaluate.add_argument(
        "--column",
        default=PROBABILITY,
        help="the column that holds the fraud probability",
    )
    evaluate.add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD)


def _add_scoring_commands(add: AddCommand) -> None:
    add("score", scoring.score_with_saved_model, "source", "model", "output")
    add(
        "score-by-card",
        scoring.score_with_newest_scorecard,
        "source",
        "scorecards",
        "output",
    )
    add("export-model", scoring.export_saved_model, "model", "output")
    train_and_score = add(
        "train-and-score", scoring.train_and_score, "training", "source", "output"
    )
    request = add("request", _run_score_request, "trained")
    request.add_argument(TYPE, help=", ".join(PAYMENT_TYPES))
    for name in MONEY_COLUMNS:
        request.add_argument(name, type=float)
    for command in (train_and_score, request):
        command.add_argument(
            "--model", choices=UPLOAD_MODELS, help="use this model instead of the best"
        )


def _add_stream_commands(add: AddCommand) -> None:
    commands = (
        add("stream-log", streams.export_loader, "source", "output"),
        add("stream-score", streams.model_scorer, "source", "model", "output"),
        add(
            "stream-score-by-card",
            streams.scorecard_scorer,
            "source",
            "scorecards",
            "output",
        ),
        add(
            "stream-train-and-score",
            streams.trained_model_scorer,
            "source",
            "log",
            "output",
        ),
        add("monitor-hours", monitors.hourly_rate_monitor, "source", "output"),
        add("monitor-sliding", monitors.sliding_rate_monitor, "source", "output"),
        add("monitor-types", monitors.type_totals_monitor, "source", "output"),
        add(
            "monitor-alerts",
            monitors.alert_quality_monitor,
            "source",
            "scorecards",
            "output",
        ),
        add("monitor-arrivals", monitors.arrival_rate_monitor, "source", "output"),
    )
    for command in commands:
        command.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running at an interval such as '5 minutes'",
        )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand's argument names match the parameter names of its job."""
    parser = ArgumentParser(
        prog="riskframe",
        description="Fraud analytics for payment logs on Apache Spark.",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=PREVIEW_ROWS,
        metavar="ROWS",
        help="how many rows to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, *path_args: str) -> ArgumentParser:
        description = _get_job_description(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        for path_arg in path_args:
            command.add_argument(path_arg, help=PATH_ARG_HELP[path_arg])
        return command

    for register_commands in (
        _add_data_commands,
        _add_model_commands,
        _add_scoring_commands,
        _add_stream_commands,
    ):
        register_commands(add_command)
    return parser


def _run_job(
    spark: SparkSession, job: Callable, every: str | None = None, **job_kwargs: Any
) -> DataFrame:
    if job_kwargs.get("source"):
        tune_shuffle_partitions(spark, size_in_bytes(spark, job_kwargs["source"]))
    result = job(spark, **job_kwargs)
    if isinstance(result, StreamingJob):
        result.start(every).awaitTermination()
        return result.table()
    return result


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print the first rows of its result and return the exit code."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    spark = get_session(args.pop("master"), dict(args.pop("conf")))
    preview_rows = args.pop("show")
    try:
        result = _run_job(spark, **args)
    except InputError as error:
        print(f"riskframe: {error}", file=sys.stderr)
        return EXIT_INVALID_INPUT
    if preview_rows:
        result.show(preview_rows, truncate=40)
    return 0
