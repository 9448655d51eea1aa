"""Command-line interface with one subcommand per job. `python -m jamgauge --help` lists them."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from jamgauge.cli.arguments import OPTIONS, Run
from jamgauge.cli.commands import COMMANDS
from jamgauge.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "jamgauge", description="Road-congestion analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options, optional_options, name_choices in COMMANDS:
        command_name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            command_name, help=summary, description=summary
        )
        subparser.set_defaults(action=handler)
        if name_choices:
            subparser.add_argument(
                "name",
                choices=name_choices,
                metavar="NAME",
                help=", ".join(name_choices),
            )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        for option in optional_options:
            subparser.add_argument(
                f"--{option}", **OPTIONS[option] | {"required": False}
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("jamgauge").setLevel(logging.INFO)
    args.action(
        Run(SparkSession.getActiveSession() or build_session(args.master), args)
    )
