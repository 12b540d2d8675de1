"""Run any job from the command line. A job's keyword arguments are its options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from martwright.jobs import JOBS
from martwright.session import build_session
from martwright.sources.catalog import publish_table
from martwright.sources.files import write_files
from martwright.warehouse import Warehouse

Jobs = Mapping[str, Callable[..., DataFrame]]

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.add_argument(
            "--data-dir", required=True, help="the folder of the raw tables"
        )
        command.add_argument("--output", help="write the result to this Parquet folder")
        command.add_argument(
            "--publish",
            metavar="NAMESPACE.TABLE",
            help="publish the result as this catalog table",
        )
        command.add_argument(
            "--save-mode",
            default="errorifexists",
            help="Spark's save mode for either of the two",
        )
        if "warehouse_dir" in inspect.signature(job).parameters:
            register_help = (
                "afterwards, make these tables of the warehouse views of the catalog"
            )
            command.add_argument(
                "--register", nargs="+", metavar="LAYER.TABLE", help=register_help
            )
        command.add_argument(
            "--preview-rows",
            type=int,
            default=20,
            help="rows to show if the result is not kept",
        )
        _add_job_options(command, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, output_path, target_table = map(options.pop, ("job", "output", "publish"))
    save_mode = options.pop("save_mode")
    preview_rows = options.pop("preview_rows")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    tables_to_register = options.pop("register", None) or []
    if tables_to_register and not options["warehouse_dir"]:
        raise SystemExit("--register needs --warehouse-dir")
    result_df = jobs[job_name](build_session(), **options)
    for table_name in tables_to_register:
        Warehouse(result_df.sparkSession, options["warehouse_dir"]).register(table_name)
    if output_path:
        write_files(result_df, output_path, mode=save_mode)
    if target_table:
        publish_table(result_df, target_table, save_mode)
    if not output_path and not target_table:
        result_df.show(preview_rows, truncate=40)


def _add_job_options(
    command: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is parameter.empty:
            continue
        flag = f"--{name.replace('_', '-')}"
        hint = hints[name]
        arg_type = next(iter(typing.get_args(hint)), hint)
        if arg_type is bool:
            command.add_argument(flag, action="store_true")
        elif arg_type in _PARSERS and typing.get_origin(hint) is not Mapping:
            is_list = typing.get_origin(hint) is Sequence
            display_default = (
                " ".join(map(str, parameter.default)) if is_list else parameter.default
            )
            command.add_argument(
                flag,
                type=_PARSERS[arg_type],
                nargs="*" if is_list else None,
                default=parameter.default,
                help=f"default: {display_default}" if display_default else None,
            )
