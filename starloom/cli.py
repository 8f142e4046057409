"""Command-line interface: one subcommand per job, plus utilities for an existing store."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import (
    customers,
    forecast,
    logistics,
    sales,
    summary,
    supply,
    versions,
)
from starloom.analytics import queries as analytics_queries
from starloom.operators.frames import create_literal_df
from starloom.plans import (
    backfill,
    catalog,
    external,
    history,
    incremental,
    key_map,
    marts,
    rebuild,
    refresh,
    reports,
    staging,
    validation,
    warehouse,
)
from starloom.quality import queries as quality_queries
from starloom.session import build_session
from starloom.sources.store import Store
from starloom.streaming import queries as streaming_queries
from starloom.warehouse import queries as warehouse_queries
from starloom.warehouse.dictionary import LAYER_DESCRIPTIONS
from starloom.warehouse.model import WAREHOUSE
from starloom.warehouse.star import StoredStar


def _discover_functions(
    leading_params: Sequence[str], *modules: ModuleType
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose signatures start with ``leading_params``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[: len(leading_params)]
        == list(leading_params)
    }


_JOB_MODULES = (
    rebuild,
    refresh,
    staging,
    external,
    warehouse,
    validation,
    marts,
    history,
    backfill,
    key_map,
    incremental,
    reports,
    catalog,
    streaming_queries,
    warehouse_queries,
    quality_queries,
    analytics_queries,
)
JOBS = _discover_functions(("spark", "source_dir"), *_JOB_MODULES)
ANALYSES = _discover_functions(
    ("star",), sales, customers, supply, logistics, versions, forecast, summary
)


def analyse(
    spark: SparkSession, analysis: str, store: str, layer: str = WAREHOUSE
) -> DataFrame:
    """Run an analysis on a stored warehouse or mart instead of on the sources."""
    return ANALYSES[analysis](StoredStar(Store(spark, store), layer))


def sql(spark: SparkSession, store: str, statement: str) -> DataFrame:
    """Run SQL on the stored tables, using qualified names such as dw.fato_vendas."""
    catalog.register_views(Store(spark, store))
    return spark.sql(statement)


def tables(spark: SparkSession, store: str) -> DataFrame:
    """List the published tables and reports with the folders that hold them."""
    return catalog.list_tables(Store(spark, store))


def show(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Read one published table, such as quarantine.fato_vendas or validation.warehouse."""
    return Store(spark, store).read(table)


def unused(spark: SparkSession, store: str) -> DataFrame:
    """List the folders that no published table uses; they may be deleted while no job runs."""
    return create_literal_df(
        spark, zip(Store(spark, store).unused_folders()), "folder string"
    )


COMMANDS = JOBS | {tool.__name__: tool for tool in (analyse, sql, tables, show, unused)}

# Maps each command parameter to its CLI argument name and argparse options.
_ARGUMENTS = {
    "source_dir": (
        "source_dir",
        {"help": "folder with one <table>.parquet per source table"},
    ),
    "store": ("store", {"help": "root folder of the stored tables"}),
    "analysis": (
        "analysis",
        {"choices": list(ANALYSES), "metavar": "name", "help": "%(choices)s"},
    ),
    "statement": ("statement", {"help": "a Spark SQL query"}),
    "table": ("table", {"help": "<layer>.<table>"}),
    "store_dir": (
        "--store",
        {"help": "root folder of the stored tables; a trial run without"},
    ),
    "report_dir": (
        "--reports",
        {"help": "folder for the reports; by default the store"},
    ),
    "municipality_files": (
        "--municipalities",
        {"help": "delimited files to load instead"},
    ),
    "bulletin_files": ("--bulletins", {"help": "delimited files to load instead"}),
    "layer": (
        "--layer",
        {"choices": list(LAYER_DESCRIPTIONS), "help": "the warehouse or a mart"},
    ),
    "effective": (
        "--effective",
        {"type": date.fromisoformat, "help": "first day of new versions"},
    ),
    "first_day": (
        "--first-day",
        {"type": date.fromisoformat, "help": "start of the calendar"},
    ),
    "last_day": (
        "--last-day",
        {"type": date.fromisoformat, "help": "end of the calendar"},
    ),
    "members": (
        "--member",
        {
            "type": history.Member.parse,
            "action": "append",
            "help": "e.g. product:RETAIL:17",
        },
    ),
    "add_new_members": (
        "--add-new",
        {"action": "store_true", "help": "also add unknown members"},
    ),
    "last_month": ("--last-month", {"help": "last month to load, as YYYY-MM"}),
    "run_id": (
        "--run-id",
        {"help": "name of this run; give it again to resume after a stop"},
    ),
    "every": (
        "--every",
        {"help": "keep running and look for files this often, e.g. '5 minutes'"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Sales warehouse jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        short_help = description.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=short_help, description=description
        )
        for parameter in list(inspect.signature(function).parameters)[1:]:
            flag, options = _ARGUMENTS[parameter]
            if flag.startswith("--"):
                options = {**options, "dest": parameter, "default": argparse.SUPPRESS}
            subparser.add_argument(flag, **options)
        subparser.add_argument(
            "--output", help="write the result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows to print without --output"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    command, output_dir, num_rows = (
        arguments.pop(name) for name in ("command", "output", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    result_df = COMMANDS[command](
        SparkSession.getActiveSession() or build_session(), **arguments
    )
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(num_rows, truncate=False)
