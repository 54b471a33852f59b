"""Command-line interface with one subcommand per ``Commands`` method and one option per ``Settings`` field."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path

from tapweave.commands import Commands
from tapweave.session import start_session
from tapweave.settings import CHOICES, DEFAULT_CLASSES, Settings

log = logging.getLogger("tapweave")


def _build_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--classes",
        type=Path,
        metavar="FILE",
        help="class names, one per line, in label order",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    for field in fields(Settings):
        if isinstance(field.default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = (
                {"choices": CHOICES[field.name]}
                if field.name in CHOICES
                else {"type": int, "metavar": "N"}
            )
        if isinstance(field.default, tuple):
            kwargs["nargs"] = "*"
        flag = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            flag, default=field.default, help=field.metadata["help"], **kwargs
        )
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapweave", fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    options_parser = _build_options_parser()
    for name, method in vars(Commands).items():
        if name.startswith("_") or not inspect.isfunction(method):
            continue
        doc = method.__doc__
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=doc, description=doc, parents=[options_parser]
        )
        subparser.set_defaults(run=method)
        for param in list(inspect.signature(method).parameters.values())[1:]:
            if param.default is param.empty:
                subparser.add_argument(param.name)
            else:
                subparser.add_argument(
                    param.name,
                    nargs="?",
                    default=param.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 0 on success, 1 for an invalid path or value and 2 for a usage error."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    handler, class_file, conf = (args.pop(name) for name in ("run", "classes", "conf"))
    try:
        settings = Settings(
            **{field.name: args.pop(field.name) for field in fields(Settings)}
        )
        class_names = (
            list(filter(None, class_file.read_text("utf-8").splitlines()))
            if class_file
            else DEFAULT_CLASSES
        )
        spark = start_session(dict(setting.split("=", 1) for setting in conf))
        handler(Commands(spark, settings, class_names), **args)
    except (OSError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
