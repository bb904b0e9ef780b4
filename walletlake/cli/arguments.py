"""Argument parsing for the CLI subcommands."""

from __future__ import annotations

import uuid
from argparse import ArgumentParser
from collections.abc import Mapping
from datetime import date, datetime, timezone

from walletlake.cli.commands import COMMANDS, STREAM_JOBS
from walletlake.plans.periods import CALENDAR_END, CALENDAR_START
from walletlake.plans.publishing import PREFIX
from walletlake.plans.staging.load import SCHEMA
from walletlake.queries import all_queries

Parsers = Mapping[str, ArgumentParser]


def build_parser() -> ArgumentParser:
    """Build the argument parser, which stores the selected subcommand's handler in ``action``."""
    parser = ArgumentParser(
        prog="walletlake",
        description="Run the warehouse's jobs. The exit status is 1 if a file, a load or a data test failed.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler in COMMANDS:
        command = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument("folder", help="the root folder of the lake")
        command.set_defaults(action=handler)
    for add_arguments in (
        _add_sources,
        _add_dates,
        _add_targets,
        _add_streaming,
        _add_reading,
    ):
        add_arguments(subparsers.choices)
    return parser


def _today() -> str:
    return datetime.now(timezone.utc).date().isoformat()


def _instant(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def _add_date_option(command: ArgumentParser, name: str, help_text: str) -> None:
    command.add_argument(
        name,
        type=date.fromisoformat,
        default=_today(),
        help=f"{help_text} (default: today)",
    )


def _add_sources(commands: Parsers) -> None:
    for command in (commands["ingest"], commands["run"]):
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--csv", help="a folder with transactions.csv, customers.csv and so on"
        )
        source.add_argument(
            "--file",
            nargs=2,
            action="append",
            metavar=("DATASET", "PATH"),
            help="one CSV file; repeatable",
        )
        source.add_argument(
            "--landing", help="a Parquet table with one delivered file per row"
        )
        command.add_argument(
            "--batch-id", default=str(uuid.uuid4()), help="repeat it to resume a batch"
        )
        _add_date_option(command, "--delivery-date", "the day the CSV files came")


def _add_dates(commands: Parsers) -> None:
    for name in ("silver", "run", "stream", "rollback", "profile"):
        _add_date_option(commands[name], "--run-date", "the latest valid birth date")
    for command in (commands["gold"], commands["run"]):
        command.add_argument(
            "--snapshot-at",
            type=_instant,
            help="when new customer versions start; back-date a first load (default: now)",
        )
        command.add_argument(
            "--calendar",
            type=date.fromisoformat,
            nargs=2,
            metavar=("FIRST", "LAST"),
            default=(CALENDAR_START, CALENDAR_END),
            help="the range of the date dimension",
        )
    commands["query"].add_argument(
        "--period",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        default=(None, None),
        help="the days that reports cover (default: the first quarter of 2026)",
    )
    commands["query"].add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the day of the report (default: just after the period)",
    )
    commands["refresh"].add_argument(
        "--loaded-through",
        type=date.fromisoformat,
        required=True,
        help="the last delivery day that the fact holds in full; an earlier one does no harm",
    )


def _add_targets(commands: Parsers) -> None:
    commands["silver"].add_argument(
        "--incremental", action="store_true", help="merge only new transactions"
    )
    for name in ("stage", "export", "run"):
        commands[name].add_argument(
            "--schema", default=SCHEMA, help="the schema of the staging tables"
        )
    commands["export"].add_argument(
        "--gold-schema", help="also export the star schema, into this schema"
    )
    commands["rollback"].add_argument(
        "batch_ids", nargs="+", metavar="BATCH_ID", help="a batch to withdraw"
    )
    commands["publish"].add_argument(
        "--prefix", default=PREFIX, help="how the names of the schemas begin"
    )


def _add_streaming(commands: Parsers) -> None:
    stream = commands["stream"]
    stream.add_argument("job", choices=list(STREAM_JOBS), help="what to keep current")
    stream.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    stream.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    stream.add_argument("--most-bytes", type=int, help="how much to read per increment")


def _add_reading(commands: Parsers) -> None:
    commands["query"].add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    commands["sql"].add_argument("statement", help="the statement, in quotes")
    for name in ("profile", "query", "sql"):
        commands[name].add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    commands["folders"].add_argument(
        "--unused", action="store_true", help="list what may be deleted"
    )
