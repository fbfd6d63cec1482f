"""Command-line interface: ``python -m lotline <job> <source> [<destination>]``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lotline.catalog import JOBS, JOBS_BY_CATEGORY
from lotline.errors import InputError
from lotline.session import build_session
from lotline.sources.tables import InputFiles
from lotline.workspace import staging_scope


def _format_job_list() -> str:
    lines = []
    for category, jobs in JOBS_BY_CATEGORY.items():
        lines.append(f"\n{category}:")
        lines += [
            f"  {job.__name__:33}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
    return "\n".join(lines).replace("``", "")


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got '{text}'")
    return name, value


def _option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON (``7``, ``false``) or else as a string."""
    name, value = _assignment(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate command-line arguments, exiting with an error message if invalid."""
    parser = argparse.ArgumentParser(
        prog="lotline",
        description="Run a job on the tables in a folder.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    repeatable = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("source", help="folder of the input tables")
    parser.add_argument("destination", nargs="?", help="folder for what the job stores")
    parser.add_argument(
        "--result", metavar="FOLDER", help="write the returned rows as Parquet"
    )
    parser.add_argument(
        "--option", type=_option, help="an option of the job", **repeatable
    )
    parser.add_argument(
        "--conf", type=_assignment, help="a Spark setting", **repeatable
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    inputs = parser.add_argument_group("how the inputs are written")
    inputs.add_argument(
        "--input", type=_assignment, help="an input's own path", **repeatable
    )
    inputs.add_argument(
        "--number-rows", action="store_true", help="the listings have no id"
    )
    inputs.add_argument(
        "--date-format", metavar="PATTERN", help="of sale dates, as MM/dd/yyyy"
    )
    inputs.add_argument(
        "--multi-line", action="store_true", help="CSV fields hold line breaks"
    )
    inputs.add_argument(
        "--quarantine", metavar="FOLDER", help="set malformed records aside here"
    )
    args = parser.parse_args(argv)

    signature = inspect.signature(JOBS[args.job])
    try:
        signature.bind_partial(**dict(args.option))
    except TypeError as error:
        parser.error(f"{args.job} {error}")
    requires_destination = "destination" in signature.parameters
    if requires_destination and not args.destination:
        parser.error(f"{args.job} needs a destination")
    if args.destination and not requires_destination:
        parser.error(f"{args.job} stores nothing; use --result to keep its rows")
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the job, write or show its result, and return the exit code."""
    options = dict(args.option)
    if args.destination:
        options["destination"] = args.destination
    try:
        source = InputFiles(
            args.source,
            dict(args.input),
            args.number_rows,
            args.date_format,
            args.multi_line,
            args.quarantine,
        )
        with staging_scope(spark):
            result_df = JOBS[args.job](spark, source, **options)
            if args.result:
                result_df.write.parquet(args.result)
            else:
                result_df.show(truncate=40)
    except InputError as error:
        print(f"lotline: {error}", file=sys.stderr)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """The console entry point."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lotline").setLevel(logging.INFO)
    with build_session(args.local, dict(args.conf)) as spark:
        return run(spark, args)
