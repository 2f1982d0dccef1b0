"""Build CLI options from each command's signature and dispatch to the requested command."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from typing import Any, get_type_hints

from pyspark.sql import DataFrame

from tallyhouse.cli.commands import COMMANDS
from tallyhouse.session import build_session
from tallyhouse.sources.text import Paths

_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    datetime: {"type": datetime.fromisoformat},
    Paths: {"nargs": "+", "metavar": "PATH"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Collection[str]: {"nargs": "*"},
}


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add an option for each parameter after the session. Those without a default are required."""
    type_hints = get_type_hints(command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        kwargs = dict(_ARGPARSE_KWARGS_BY_TYPE[type_hints[parameter.name]])
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        else:
            kwargs["default"] = parameter.default
            kwargs["help"] = (
                f"default: {parameter.default}" if parameter.default else None
            )
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows of a job's result to print (default: 20)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        doc = inspect.getdoc(command).replace("``", "")
        _add_options(
            subparsers.add_parser(name, help=doc.split("\n")[0], description=doc),
            command,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a failed job exits with a non-zero status."""
    options = vars(build_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    rows_to_show = options.pop("show")
    result = command(build_session(options.pop("master")), **options)
    if isinstance(result, DataFrame) and rows_to_show:
        result.show(rows_to_show, truncate=False)
