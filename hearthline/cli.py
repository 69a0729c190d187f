"""Command-line interface with subcommands for batch jobs, models, streaming and data loading."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hearthline.jobs import JOBS
from hearthline.models.features import FEATURES
from hearthline.plans.evaluation import SCORES_SCHEMA, evaluate_scores
from hearthline.plans.event_files import load_event_files
from hearthline.plans.events import export_event_households
from hearthline.plans.households import STAYS_SCHEMA, extract_household_stays
from hearthline.plans.modelling_file import load_modelling_csv
from hearthline.plans.occupancy import EXTRACT_DATE
from hearthline.plans.training import BOOSTED_MODELS, run_model
from hearthline.session import build_session
from hearthline.sources.files import read_json
from hearthline.sources.outputs import Outputs
from hearthline.sources.tables import read_parquet
from hearthline.sources.versions import resolve_current_path
from hearthline.streaming import ledger
from hearthline.streaming.events import describe_event_households
from hearthline.streaming.runner import read_stream
from hearthline.streaming.scoring import score_stream

LEDGER_STREAMS = {
    "ingest": ledger.ingest_ledger,
    "latest-balances": ledger.track_latest_balances,
    "weekly-totals": ledger.track_weekly_totals,
    "long-term-alerts": ledger.track_long_term_alerts,
}


def _docstring_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_job_options(job: Callable[..., DataFrame]) -> dict[str, Any]:
    return {
        name: default
        for name, default in (job.__kwdefaults__ or {}).items()
        if name != "output_dir"
    }


def parse_options(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, Any]:
    """Parse ``name=value`` pairs into job keyword arguments, choosing the parser from each default's type."""
    defaults, options = _get_job_options(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{job.__name__} has no option {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        type_ = type(defaults[name])
        parse = (
            type_.fromisoformat
            if issubclass(type_, date)
            else type_ if type_ in (str, Decimal) else json.loads
        )
        options[name] = parse(raw_value)
    return options


def _read_stays(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, resolve_current_path(spark, path), STAYS_SCHEMA)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a batch job on a directory of source tables and write the result under the job's name."""
    job = JOBS[args.job]
    options = parse_options(job, args.option)
    if "output_dir" in (job.__kwdefaults__ or {}):
        options["output_dir"] = args.output
    writer = Outputs(spark, args.output, args.job)
    result = (writer.export if args.csv else writer.table)(
        args.job, job(spark, args.source, **options)
    )
    if args.view:
        writer.view(f"{args.job}_table" if args.csv else args.job, args.view)
    print(writer.current(args.job))
    return result


def _model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a boosted model on a modelling file (CSV or Parquet), or score the file with a saved model."""
    features = [name for name in FEATURES if name not in args.without]
    options = {"model": args.model, "features": features, "most_rows": args.most_rows}
    return run_model(
        spark, args.input, args.output, args.model_path, args.mode, **options
    )


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the evaluation report and curves for the test split of saved scores, such as a model job's output."""
    scores = read_parquet(
        spark, resolve_current_path(spark, args.scores), SCORES_SCHEMA
    )
    return evaluate_scores(scores, Outputs(spark, args.output, "evaluate"))


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract household stays from a database. The connection file holds Spark's JDBC options as JSON."""
    jdbc_options = read_json(spark, args.connection_file)
    return extract_household_stays(
        spark,
        jdbc_options,
        args.table,
        output_dir=args.output,
        connections=args.connections,
    )


def _load_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the monthly and weekly arrears event CSVs, enriching them with household data if stays are provided."""
    events = load_event_files(spark, args.monthly, args.weekly, output_dir=args.output)
    if args.stays is None:
        return events
    writer = Outputs(
        spark, f"{args.output}/households", "arrears_event_household_table"
    )
    return export_event_households(
        events, _read_stays(spark, args.stays), writer, args.as_of
    )


def _load_modelling(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate a modelling CSV against its schema and write the valid rows as Parquet."""
    valid_df = load_modelling_csv(spark, args.input, output_dir=args.output)
    return Outputs(spark, args.output).table("modelling_rows", valid_df)


def _stream_ledger(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a table from ledger files in a landing directory."""
    stream = read_stream(spark, args.landing, "rent_ledger", args.files_per_batch)
    return LEDGER_STREAMS[args.job](
        stream, output_dir=args.output, interval=args.interval
    )


def _stream_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream arrears events from a landing directory and enrich them with household data."""
    stream = read_stream(spark, args.landing, "arrears_events", args.files_per_batch)
    stays = _read_stays(spark, args.stays)
    return describe_event_households(
        stream, stays, output_dir=args.output, interval=args.interval, as_of=args.as_of
    )


def _stream_scores(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream modelling rows from a landing directory and score them with a saved model."""
    stream = read_stream(spark, args.landing, "modelling_table", args.files_per_batch)
    return score_stream(
        stream, args.model_path, output_dir=args.output, interval=args.interval
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthline", description="Rent-arrears analytics on Spark."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser(
        "jobs", help="List the batch jobs and their options."
    ).set_defaults(action=None)

    def add_command(
        name: str,
        action: Callable[..., DataFrame],
        *arguments: str,
        **choices: Sequence[str],
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name,
            help=_docstring_summary(action),
            description=_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument, choices=choices.get(argument))
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="N",
            help="print the first N rows of the result",
        )
        return subparser

    run = add_command("run", _run, "job", "source", "output", job=list(JOBS))
    run.add_argument(
        "-o",
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set a job option",
    )
    run.add_argument("--csv", action="store_true", help="export the result as CSV too")
    run.add_argument(
        "--view", metavar="NAME", help="point a lasting view of this name at the result"
    )
    model = add_command(
        "model",
        _model,
        "input",
        "output",
        "model_path",
        "mode",
        mode=["train", "prediction"],
    )
    model.add_argument("--model", choices=BOOSTED_MODELS, default="wide_boosting")
    model.add_argument(
        "--without",
        nargs="+",
        choices=FEATURES,
        default=[],
        metavar="FEATURE",
        help="drop features",
    )
    model.add_argument(
        "--most-rows",
        type=int,
        metavar="N",
        help="fit the trees on a sample of N rows, not on all",
    )
    add_command("evaluate", _evaluate, "scores", "output")
    extract = add_command("extract", _extract, "connection_file", "table", "output")
    extract.add_argument("--connections", type=int, default=8)
    load_events = add_command(
        "load-events", _load_events, "monthly", "weekly", "output"
    )
    load_events.add_argument("--stays", help="stored household stays")
    add_command("load-modelling", _load_modelling, "input", "output")
    stream_ledger = add_command(
        "stream-ledger",
        _stream_ledger,
        "job",
        "landing",
        "output",
        job=list(LEDGER_STREAMS),
    )
    stream_events = add_command(
        "stream-events", _stream_events, "landing", "stays", "output"
    )
    stream_scores = add_command(
        "stream-scores", _stream_scores, "landing", "model_path", "output"
    )
    for subparser in (stream_ledger, stream_events, stream_scores):
        subparser.add_argument("--files-per-batch", type=int)
        subparser.add_argument(
            "--interval",
            help='keep running, looking for files this often, such as "10 minutes"',
        )
    for subparser in (load_events, stream_events):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=EXTRACT_DATE,
            help="end of open stays",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, job in JOBS.items():
            print(
                f"{name}\n    {_docstring_summary(job)}\n    options: {', '.join(_get_job_options(job)) or 'none'}"
            )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hearthline").setLevel(logging.INFO)
    result = args.action(build_session(), args)
    if args.show:
        result.show(args.show, truncate=False)
