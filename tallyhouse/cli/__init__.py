"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import logging
from collections.abc import Sequence

from tallyhouse.cli import analyses, loads, streams
from tallyhouse.cli.arguments import Commands
from tallyhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by the command-line arguments."""
    run_command(
        "tallyhouse", [analyses.commands, loads.commands, streams.commands], argv
    )


def run_command(
    program: str, groups: Sequence[Commands], argv: Sequence[str] | None
) -> None:
    """Parse ``argv`` and run the selected subcommand. Diagnostic reports are logged."""
    parser = argparse.ArgumentParser(prog=program, description="Run a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for commands in groups:
        commands.add_to(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result_df = args.run(build_session(), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
