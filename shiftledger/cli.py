"""Command-line interface: `python -m shiftledger JOB SOURCE [options]`.

Each job's options are derived from its function signature.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any, get_type_hints

from shiftledger.catalog import JOBS
from shiftledger.model.context import RUN_DATE, RUN_TIME
from shiftledger.session import build_session
from shiftledger.sources import Output


def _optional_parser(parse: Callable[[str], Any]) -> Callable[[str], Any]:
    return lambda text: None if text == "none" else parse(text)


_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    str: {"type": str},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    int | None: {"type": _optional_parser(int)},
    str | None: {"type": _optional_parser(str)},
    Output: {"type": str},
    Sequence[str]: {"nargs": "*"},
}


def build_parser() -> ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = ArgumentParser(
        prog="shiftledger", description="Staffing and billing jobs for Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(JOBS.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "source", help="an export, or the output folder of an earlier job"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            # Require the run date/time: falling back to the fixed default could rebill an old period.
            is_run_time = parameter.default in (RUN_DATE, RUN_TIME)
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=parameter.default,
                required=is_run_time,
                help="such as %(default)s" if is_run_time else "default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[type_hints[parameter.name]],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show the first rows of its result or save the full result as Parquet."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shiftledger").setLevel(logging.INFO)
    job_name = options.pop("job")
    save_path = options.pop("save")
    result_df = JOBS[job_name](build_session(f"shiftledger {job_name}"), **options)
    if save_path is None:
        result_df.show(truncate=False)
    else:
        result_df.write.parquet(save_path)
