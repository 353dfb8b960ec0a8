"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aislewise.audits.findings import FAIL
from aislewise.errors import InputError
from aislewise.models.purchase_model import LEARNERS, Learner
from aislewise.plans import audits, event_log, late_deliveries, training, user_tables
from aislewise.plans.backtest import backtest
from aislewise.plans.comparison import compare_models, tune_models
from aislewise.plans.evaluation import evaluate_predictions
from aislewise.plans.exploration import explore
from aislewise.plans.selection import select_features
from aislewise.plans.study import run_study
from aislewise.preparation.feature_sets import TRAINING_STAGES
from aislewise.queries.catalog import all_queries
from aislewise.session import build_session
from aislewise.sources.tables import write_table
from aislewise.streaming.jobs import STREAM_JOBS

Result = DataFrame | Mapping[str, DataFrame] | None

_PATH_HELP = {
    "exports": "CSV export files, plain or gzip",
    "log": "the raw event log",
    "delivery": "the delivered events",
    "events": "the cleaned events",
    "profile": "the user profile table",
    "behavior": "the user behaviour table",
    "users": "any table with one row per user",
    "predictions": "a table with the columns actual and pred_score",
    "store": "the folder of the stored table",
    "inbox": "the folder into which Parquet files of raw events arrive",
    "output": "where to write",
}
_LEARNER_HELP = "linear (the default), boosted or network, with any settings: network,epochs=8,learning_rate=0.002"


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query over a directory of Parquet tables."""
    result = all_queries()[name](spark, data_dir)
    return write_table(result, output) if output else result


def run_stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    output: str,
    every: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run a streaming job until all available files are processed, or indefinitely if given a trigger interval."""
    STREAM_JOBS[name].start(
        spark, inbox, output, every, state_partitions=partitions
    ).awaitTermination()
    return STREAM_JOBS[name].read(spark, output)


def _parse_learner(text: str) -> Learner:
    """Parse a learner name and optional numeric hyperparameters, e.g. `boosted,trees=100,learning_rate=0.1`."""
    name, *settings = text.split(",")
    if name not in LEARNERS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(LEARNERS)}")
    try:
        return LEARNERS[name](
            **{key: json.loads(value) for key, value in map(_parse_setting, settings)}
        )
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"the settings and their defaults are {LEARNERS[name]()}"
        ) from error


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand's argument names match its job's parameter names."""
    parser = argparse.ArgumentParser(
        prog="aislewise",
        description="A table's path is Parquet if it ends in .parquet, else CSV with a header.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print of each result",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job: Callable[..., Result], *path_args: str
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_HELP[path_arg])
        return subparser

    add_command("ingest", event_log.ingest_exports, "exports", "output")
    clean_cmd = add_command("clean", event_log.clean_log, "log", "output")
    clean_cmd.add_argument(
        "--strict", action="store_true", help="stop on a time that does not parse"
    )
    clean_cmd.add_argument(
        "--rare-share",
        type=float,
        help="the share of rows below which a category value is rare",
    )
    add_command("profile", user_tables.build_profile, "log", "output")
    add_command("behavior", user_tables.build_behavior, "events", "output")

    for audit_cmd in (
        add_command("audit-events", audits.audit_events, "events", "output"),
        add_command("audit-profile", audits.audit_profile, "profile", "output"),
    ):
        audit_cmd.add_argument(
            "--detailed", action="store_true", help="also write the descriptive tables"
        )
    audit_merge_cmd = add_command(
        "audit-merge", audits.audit_merge, "profile", "behavior", "output"
    )
    audit_merge_cmd.add_argument("--key", help="the column to merge on")

    add_command("explore", explore, "events", "profile", "behavior", "output")
    split_cmd = add_command("split", user_tables.split_profile, "profile", "output")
    split_cmd.add_argument(
        "--drop",
        nargs="*",
        metavar="COLUMN",
        help="the columns to remove, where present",
    )
    split_cmd.add_argument("--test-share", type=float)
    split_cmd.add_argument("--seed", type=int)
    split_cmd.add_argument(
        "--stratify",
        action=argparse.BooleanOptionalAction,
        help="keep the class ratio on both sides",
    )
    add_command("cap", user_tables.cap_features, "profile", "behavior", "output")
    add_command(
        "standardize", user_tables.standardize_features, "profile", "behavior", "output"
    )
    add_command("select-features", select_features, "profile", "behavior", "output")

    train_cmd = add_command("train", training.train_model, "profile", "output")
    train_cmd.add_argument("--behavior", help=_PATH_HELP["behavior"])
    train_cmd.add_argument("--stage", choices=TRAINING_STAGES)
    train_cmd.add_argument(
        "--inputs",
        nargs="+",
        metavar="COLUMN",
        help="the columns to learn from, if not the stage's",
    )
    train_cmd.add_argument(
        "--threshold",
        type=float,
        help="the score from which a user is predicted to buy",
    )
    train_cmd.add_argument(
        "--with-features",
        action="store_true",
        help="write the features beside the predictions",
    )
    for model_cmd in (
        train_cmd,
        add_command("score", training.score_log, "profile", "log", "output"),
    ):
        model_cmd.add_argument(
            "--learner", type=_parse_learner, default="linear", help=_LEARNER_HELP
        )
        model_cmd.add_argument(
            "--retrain", action="store_true", help="train even if a model is saved"
        )
    by_type_cmd = add_command(
        "train-by-type", training.train_by_type, "users", "output"
    )
    by_type_cmd.add_argument("--label", help="the 0/1 column to predict")
    by_type_cmd.add_argument(
        "--exclude",
        nargs="*",
        metavar="COLUMN",
        help="the columns to leave out, where present",
    )
    by_type_cmd.add_argument(
        "--categorical",
        action=argparse.BooleanOptionalAction,
        help="use the categorical columns",
    )
    by_type_cmd.add_argument(
        "--learners",
        type=_parse_learner,
        nargs="+",
        metavar="LEARNER",
        help="all three by default",
    )
    add_command("compare", compare_models, "profile", "behavior", "output")
    add_command("tune", tune_models, "profile", "behavior", "output")
    evaluate_cmd = add_command(
        "evaluate", evaluate_predictions, "predictions", "output"
    )
    evaluate_cmd.add_argument(
        "--by", nargs="*", metavar="COLUMN", help="the columns that tell runs apart"
    )
    backtest_cmd = add_command("backtest", backtest, "log", "output")
    backtest_cmd.add_argument(
        "cutoffs", type=date.fromisoformat, nargs="+", help="UTC days, as in 2025-05-11"
    )
    backtest_cmd.add_argument(
        "--window-days", type=int, help="how far ahead to predict"
    )
    backtest_cmd.add_argument("--learner", type=_parse_learner, help=_LEARNER_HELP)
    study_cmd = add_command("study", run_study, "log", "output")
    study_cmd.add_argument(
        "--rebuild", action="store_true", help="redo finished stages too"
    )

    merge_events_cmd = add_command(
        "merge-events", late_deliveries.merge_delivery, "delivery", "store"
    )
    merge_events_cmd.add_argument("--origin", help="the tag for the inserted events")
    add_command("store-profiles", late_deliveries.create_profile_store, "log", "store")
    add_command(
        "refresh-profiles", late_deliveries.refresh_profiles, "log", "delivery", "store"
    )

    stream_cmd = add_command("stream", run_stream)
    stream_cmd.add_argument("name", choices=STREAM_JOBS)
    for path_arg in ("inbox", "output"):
        stream_cmd.add_argument(path_arg, help=_PATH_HELP[path_arg])
    stream_cmd.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every, say, '1 minute'",
    )
    stream_cmd.add_argument(
        "--partitions",
        type=int,
        help="the partitions of the state, which the first start fixes",
    )

    query_cmd = add_command("query", run_query)
    query_cmd.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_cmd.add_argument(
        "data_dir", help="the folder that holds the tables as <name>.parquet"
    )
    query_cmd.add_argument("--output", help=_PATH_HELP["output"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its results. Return exit code 1 if the input is invalid or an audit check fails."""
    arguments = vars(build_parser().parse_args(argv))
    job, master, spark_conf, num_rows = (
        arguments.pop(name) for name in ("job", "master", "conf", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("aislewise").setLevel(logging.INFO)

    try:
        result = job(build_session(master, dict(spark_conf or ())), **arguments)
    except (InputError, FileExistsError) as error:
        logging.error("%s", error)
        return 1
    tables = {"result": result} if isinstance(result, DataFrame) else result or {}
    for name, table in tables.items() if num_rows else ():
        print(name)
        table.show(num_rows, truncate=60)
    has_failed = (
        "findings" in tables
        and not tables["findings"].filter(f"status = '{FAIL}'").isEmpty()
    )
    return int(has_failed)
