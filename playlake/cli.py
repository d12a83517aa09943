"""Command-line interface. Arguments and options are derived from the function signatures in ``commands``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from playlake.commands import COMMANDS, UsageError
from playlake.errors import UnfinishedChangeError, VerificationError
from playlake.session import build_session

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, 1 if a data check failed, or 2 for a usage error."""
    parsed_args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playlake").setLevel(logging.INFO)
    try:
        result = _invoke_command(parsed_args["command"], parsed_args)
    except (VerificationError, UnfinishedChangeError, UsageError) as error:
        print(f"playlake: {error}", file=sys.stderr)
        return 2 if isinstance(error, UsageError) else 1

    if isinstance(result, DataFrame) and parsed_args["output"]:
        result.write.parquet(parsed_args["output"])
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    elif isinstance(result, str):
        print(result)
    elif result is not None:
        print(json.dumps(result, indent=2, default=dataclasses.asdict))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playlake", description="Build, maintain and query a music service's lake."
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        for parameter in _get_command_parameters(command):
            _add_argument(subparser, parameter)
        if inspect.signature(command).return_annotation == DataFrame.__name__:
            subparser.add_argument(
                "--output",
                help="write all rows to this new Parquet folder instead of showing some",
            )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    if parameter.kind is not parameter.KEYWORD_ONLY:
        is_variadic = parameter.kind is parameter.VAR_POSITIONAL
        parser.add_argument(
            name, metavar=name.upper(), nargs="*" if is_variadic else None
        )
        return
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if isinstance(default, bool)
        else {"type": type(default)}
    )
    parser.add_argument(
        f"--{_to_kebab_case(name)}",
        default=default,
        help=f"default: {default!r}",
        **kwargs,
    )


def _invoke_command(command: Callable, parsed_args: dict) -> object:
    args = (
        [build_session(dict(parsed_args["conf"]))]
        if "spark" in inspect.signature(command).parameters
        else []
    )
    kwargs = {}
    for parameter in _get_command_parameters(command):
        value = parsed_args[parameter.name]
        if parameter.kind is parameter.KEYWORD_ONLY:
            kwargs[parameter.name] = value
        else:
            args += value if parameter.kind is parameter.VAR_POSITIONAL else [value]
    return command(*args, **kwargs)


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the Spark session."""
    return [
        parameter
        for name, parameter in inspect.signature(command).parameters.items()
        if name != "spark"
    ]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
