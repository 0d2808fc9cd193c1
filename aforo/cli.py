"""Command-line interface: ``python -m aforo JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from aforo.catalog import JOBS, Job
from aforo.session import open_session
from aforo.sources.sinks import WRITERS
from aforo.streaming.arrivals import ChangedSourceError
from aforo.warehouse.gates import LoadRefused


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    data_dir = options.pop("data_dir")
    path = options.pop("save")
    file_format = options.pop("format")
    num_rows = options.pop("show")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("aforo").setLevel(logging.INFO)
    try:
        result = job(open_session(), data_dir, **options)
    except (LoadRefused, ChangedSourceError, FileNotFoundError) as error:
        raise SystemExit(f"{job.__name__}: {error}") from error
    if path:
        WRITERS[file_format](result, path)
    else:
        result.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job-specific parameter."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="folder with the job's inputs")
    common.add_argument(
        "--save", metavar="PATH", help="write the whole result to this new folder"
    )
    common.add_argument(
        "--format", choices=WRITERS, default="parquet", help="format of --save"
    )
    common.add_argument(
        "--show", type=int, default=40, metavar="N", help="rows to print otherwise"
    )

    parser = argparse.ArgumentParser(
        prog="aforo", description="Run one job of the water warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=docstring.splitlines()[0],
            description=docstring,
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if isinstance(default, tuple):
            parser.add_argument(flag, default=default, type=type(default[0]), nargs="+")
        elif isinstance(default, bool):
            parser.add_argument(
                flag, default=default, action=argparse.BooleanOptionalAction
            )
        else:
            arg_type = str if default is None else type(default)
            parser.add_argument(flag, default=default, type=arg_type)
