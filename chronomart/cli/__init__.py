"""Command-line interface with one subcommand per scheduled or manually run job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronomart.cli import customers, orders, streams, tables
from chronomart.cli.commands import OPTIONS, CommandContext
from chronomart.operators.constraints import ConstraintViolation
from chronomart.plans.customers.mart import StaleMartError


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="chronomart", description="Build and maintain the warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (orders, customers, streams, tables):
        for name, (handler, options) in module.command.registered.items():
            subparser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            subparser.set_defaults(handler=handler)
            for option in options:
                subparser.add_argument(option, **OPTIONS[option])
    return parser
