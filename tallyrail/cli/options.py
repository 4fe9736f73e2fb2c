"""A command is a function of the session whose other parameters become its options.

Each of those is declared as ``Annotated[type, "help text"]``. One without a default is required.
"""

import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Annotated, Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from tallyrail.sources.files import Location, write_parquet

MAX_DISPLAY_ROWS = 50

ErrorTablePath = Annotated[str, "error table for refused input, created if missing"]
WarehousePath = Annotated[str, "warehouse table, created if missing"]
PaymentsPath = Annotated[str, "warehouse table, or Parquet files of payments"]
CellsPath = Annotated[str, "cell store, or Parquet files of cells"]
TargetStorePath = Annotated[str, "cell store, created if missing"]
NewStorePath = Annotated[str, "new cell store to write; the input is left as it is"]
StateDir = Annotated[
    str, "folder for the job's checkpoint and state; the same one resumes the job"
]
PollInterval = Annotated[
    float | None, "keep running and look for input this often, instead of ending"
]
CurrentTime = Annotated[
    datetime | None, "the present in ISO 8601, UTC unless it says otherwise"
]
OutputPath = Annotated[
    str | None, "new Parquet folder for the result; else its first rows are shown"
]


def add_command(commands: Any, command: Callable[..., None]) -> None:
    """Add a function to the subcommands of an argument parser."""
    text = inspect.getdoc(command)
    parser = commands.add_parser(
        command.__name__.replace("_", "-"), help=text.splitlines()[0], description=text
    )
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        kind, help_text = get_args(parameter.annotation)
        is_required = parameter.default is parameter.empty
        if not is_required and parameter.default not in (None, ()):
            help_text += " (default: %(default)s)"
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=is_required,
            default=parameter.default,
            help=help_text,
            **_get_argparse_kwargs(kind),
        )


def _get_argparse_kwargs(kind: Any) -> dict[str, Any]:
    """How the parser reads a value of some type."""
    origin, parts = get_origin(kind), get_args(kind)
    if origin is UnionType:
        return _get_argparse_kwargs(parts[0])
    if origin is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(parts[0])}
    if origin is Literal:
        return {"choices": parts}
    return {"type": kind.fromisoformat if kind in (date, datetime) else kind}


def write_or_show(result: DataFrame, output: str | None = None) -> None:
    """Write a whole result, or show the start of it."""
    if output:
        write_parquet(result, Location(result.sparkSession, output))
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
