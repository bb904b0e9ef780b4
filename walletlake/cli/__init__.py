"""Command-line interface: ``walletlake COMMAND LAKE [options]``."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from walletlake.cli.arguments import build_parser
from walletlake.cli.commands import MUTATING_COMMANDS
from walletlake.plans.lake import Lake
from walletlake.plans.publishing import republish
from walletlake.runtime import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("walletlake").setLevel(logging.INFO)
    lake = Lake.at(spark or build_session(), arguments.folder)
    try:
        exit_code = arguments.action(lake, arguments)
    except FileNotFoundError as error:
        raise SystemExit(f"{error}. Run the earlier stages first.") from error
    if arguments.action in MUTATING_COMMANDS:
        republish(lake)
    return exit_code
