"""Subcommand registration and shared command-line arguments."""

from argparse import Namespace
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.soccer.names import Names
from tallyhouse.sources import schemas
from tallyhouse.sources.files import read_input, read_numbered

Argument = tuple[str, dict]
Job = Callable[[SparkSession, Namespace], DataFrame | None]


def argument(name: str, help_text: str, **kwargs) -> Argument:
    """Build a spec for ``ArgumentParser.add_argument``, showing a truthy default in the help."""
    suffix = " (default: %(default)s)" if kwargs.get("default") else ""
    return name, {"help": help_text + suffix, **kwargs}


def flag(name: str, help_text: str) -> Argument:
    """Build a spec for a boolean flag."""
    return argument(name, help_text, action="store_true")


FORMAT_ARG = argument(
    "--format",
    "of the input",
    choices=["parquet", "csv", "json", "orc"],
    default="parquet",
)
NUMBER_LINES_ARG = flag(
    "--number-lines", "the input lacks line_no: take it from the files' order"
)
NAMES_ARG = argument(
    "names", "the countries, leagues and teams: stacked, or three paths", nargs="+"
)
OUTPUT_ARGS = (
    argument("--output", "write the whole result to this new folder, as Parquet"),
    argument("--show", "without --output, print this many rows", type=int, default=40),
)


class Commands:
    """Registry of subcommands. Each uses its function's name, and its docstring as help text."""

    def __init__(self) -> None:
        self._arguments: dict[Job, tuple[Argument, ...]] = {}

    def job(self, *arguments: Argument) -> Callable[[Job], Job]:
        """Register a subcommand. Jobs that return a DataFrame must include ``OUTPUT_ARGS``."""

        def register(job_fn: Job) -> Job:
            self._arguments[job_fn] = arguments
            return job_fn

        return register

    def add_to(self, subparsers) -> None:
        """Add the registered subcommands to the result of ``ArgumentParser.add_subparsers``."""
        for job_fn, arguments in self._arguments.items():
            name = job_fn.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=job_fn.__doc__, description=job_fn.__doc__
            )
            parser.set_defaults(run=job_fn)
            for arg_name, kwargs in arguments:
                parser.add_argument(arg_name, **kwargs)


def read(
    spark: SparkSession, args: Namespace, path: str, schema: str, **csv_options
) -> DataFrame:
    """Read an input according to ``FORMAT_ARG`` and, if the job has it, ``NUMBER_LINES_ARG``."""
    reader = read_numbered if getattr(args, "number_lines", False) else read_input
    return reader(spark, path, schema, args.format, **csv_options)


def map_input_paths(
    paths: Sequence[str], input_names: Collection[str]
) -> dict[str, str]:
    """Map input names to paths by position, exiting if the counts differ."""
    if len(paths) != len(input_names):
        raise SystemExit(
            f"give one stacked table, or a path for each of: {', '.join(input_names)}"
        )
    return dict(zip(input_names, paths))


def read_names(spark: SparkSession, args: Namespace) -> Names:
    """Read the country, league and team lookup tables from the ``NAMES_ARG`` paths."""
    if len(args.names) == 1:
        return Names.from_stacked(
            read(spark, args, args.names[0], schemas.SOCCER_NAMES)
        )
    file_schemas = schemas.SOCCER_NAME_FILES
    paths = map_input_paths(args.names, file_schemas)
    return Names.from_tables(
        *(read(spark, args, paths[name], file_schemas[name]) for name in file_schemas)
    )
