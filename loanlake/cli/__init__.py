"""Command-line interface. Subcommands are defined as functions in :mod:`loanlake.cli.commands`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from loanlake.cli import commands
from loanlake.cli.inputs import Inputs
from loanlake.cli.options import OPTIONS


def _add_command(subparsers, command: Callable[..., None]) -> None:
    """Add a function as a subcommand. Parameters without a default become required options."""
    description = inspect.getdoc(command)
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            **OPTIONS[name],
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "loanlake", description="Jobs and queries on loan statements."
    )
    parser.add_argument(
        "--storage-options",
        metavar="FILE",
        help="JSON file of Hadoop settings for the locations, such as object-store credentials",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.COMMANDS:
        _add_command(subparsers, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanlake").setLevel(logging.INFO)
    options.pop("command")(Inputs(options.pop("storage_options")), **options)
