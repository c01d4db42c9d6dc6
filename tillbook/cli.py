"""Run a single job. Spark configuration comes from spark-submit or spark-defaults.conf."""

from __future__ import annotations

import argparse
import inspect
import re
import sys
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone
from typing import get_type_hints

from pyspark.errors import AnalysisException

from tillbook.jobs import JOBS, Job
from tillbook.runtime import JobError, build_session


def int_or_none(text: str) -> int | None:
    """Parse an option value as an integer, or return None for ``none`` (case-insensitive)."""
    return None if text.lower() == "none" else int(text)


_ARGUMENT_TYPES = {
    str: {"type": str},
    str | None: {"type": str},
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int_or_none},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "*"},
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job named on the command line, then print its result or write it as Parquet."""
    parser = build_parser(datetime.now(timezone.utc), jobs)
    options = vars(parser.parse_args(argv))
    job_name, result_dir, n_rows = (
        options.pop(name) for name in ("job", "result_dir", "show")
    )
    try:
        result = jobs[job_name](build_session(), **options)
    except (JobError, ValueError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog} {job_name}: {error}\n")
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(n_rows, truncate=60)
    if "store_dir" in options and not options["store_dir"]:
        print("This was a trial. Give --store-dir to change a store.", file=sys.stderr)


def build_parser(
    now: datetime, jobs: Mapping[str, Job] = JOBS
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = re.sub(r":\w+:`~?|`", "", inspect.getdoc(job))
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_parameters(subparser, job, clock={"now": now, "as_of": now.date()})
        subparser.add_argument(
            "--result-dir", help="write the whole result here, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise print this many rows"
        )
    return parser


def _add_parameters(
    subparser: argparse.ArgumentParser, job: Job, clock: dict[str, date]
) -> None:
    hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        type_kwargs = _ARGUMENT_TYPES[hints[parameter.name]]
        option = "--" + parameter.name.replace("_", "-")
        if parameter.kind is not parameter.KEYWORD_ONLY:
            subparser.add_argument(
                parameter.name, help="a folder of tables or a store", **type_kwargs
            )
        elif parameter.default is parameter.empty:
            subparser.add_argument(option, required=True, **type_kwargs)
        else:
            default = clock.get(parameter.name, parameter.default)
            subparser.add_argument(
                option, default=default, help="default: %(default)s", **type_kwargs
            )
