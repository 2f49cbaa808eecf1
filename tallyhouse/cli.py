"""Command-line interface with one subcommand per job and per maintenance routine.

Arguments are derived from each function's signature: required parameters become positional arguments
and the rest become options.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import routines
from tallyhouse.jobs.index import discover_jobs
from tallyhouse.jobs.nightly import run_nightly
from tallyhouse.session import build_session
from tallyhouse.sources.formats import FORMATS, build_file_writer
from tallyhouse.sources.retention import superseded_paths
from tallyhouse.sources.warehouse import run_statement


def _run_sql(
    spark: SparkSession, data_dir: str, statement: str, bind: Sequence[str] = ()
) -> DataFrame:
    """Run a SQL statement on the raw tables, with --bind name=value for each :name parameter."""
    return run_statement(
        spark, data_dir, statement, dict(pair.split("=", 1) for pair in bind)
    )


COMMANDS = {
    "nightly": run_nightly,
    "load": routines.load_delivery,
    "merge": routines.merge_corrections,
    "refile": routines.refile_table,
    "backfill": routines.backfill_summary,
    "compact": routines.compact_table,
    "sweep": routines.sweep_database,
    "follow": routines.follow_inbox,
    "superseded": superseded_paths,
    "sql": _run_sql,
}


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] | None = None
) -> None:
    """Run a subcommand and show, explain or write its result. ``commands`` defaults to the warehouse commands."""
    args = _build_parser(commands or COMMANDS | discover_jobs()).parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        result = args.function(
            spark,
            **{
                name: getattr(args, name) for name in _get_cli_parameters(args.function)
            },
        )
        if isinstance(result, DataFrame):
            _output_result(result, args)
        elif result:
            print(*result, sep="\n")
    except (AnalysisException, OSError, ValueError) as error:
        sys.exit(f"tallyhouse: {str(error).splitlines()[0]}")


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.explain:
        result_df.explain("formatted")
    elif args.output:
        build_file_writer(result_df, args.output_format).save(args.output)
    else:
        result_df.show(args.show)


def _build_parser(commands: Mapping[str, Callable]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    common_parser.add_argument(
        "--output", metavar="FOLDER", help="write the whole result to this new folder"
    )
    common_parser.add_argument("--output-format", choices=FORMATS, default="parquet")
    common_parser.add_argument(
        "--explain",
        action="store_true",
        help="print the plan of the result instead of its rows",
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Reports on tables, and their upkeep."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in commands.items():
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
        subparser.set_defaults(function=function)
        for parameter, (default, argument_kwargs) in _get_cli_parameters(
            function
        ).items():
            if default is inspect.Parameter.empty:
                subparser.add_argument(parameter, **argument_kwargs)
            else:
                option = f"--{parameter.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    default=default,
                    help="default: %(default)r",
                    **argument_kwargs,
                )
    return parser


def _get_cli_parameters(function: Callable) -> dict[str, tuple[object, dict]]:
    """Return the default value and ``add_argument`` kwargs for each parameter whose type the CLI supports."""
    cli_parameters = {}
    for name, parameter in inspect.signature(
        function, eval_str=True
    ).parameters.items():
        param_type = parameter.annotation
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if typing.get_origin(param_type) is Sequence:
            cli_parameters[name] = parameter.default, {
                "type": typing.get_args(param_type)[0],
                "nargs": "+",
            }
        elif param_type is bool:
            cli_parameters[name] = parameter.default, {
                "action": argparse.BooleanOptionalAction
            }
        elif param_type in (str, int, float, Decimal):
            cli_parameters[name] = parameter.default, {"type": param_type}
    return cli_parameters
