"""Command-line interface: load a warehouse from CSV files, place an order, or run a named query."""

import datetime as dt
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.revenue import control_totals
from tillhouse.etl.loading import rebuild_warehouse
from tillhouse.intake.checks import BatchRejectedError
from tillhouse.intake.orders import place_order
from tillhouse.intake.records import IncompleteBatchError
from tillhouse.plans.registry import discover_queries
from tillhouse.schemas import OPERATIONAL_TABLES, SALES_FACT
from tillhouse.session import build_session
from tillhouse.sources.deliveries import get_dialect, read_delivery
from tillhouse.sources.warehouse import (
    Batch,
    TableNotFoundError,
    BatchConflictError,
    Warehouse,
)

# Parsers that convert option strings to query arguments, keyed by parameter type annotation.
_PARSERS = {
    int: int,
    int | None: int,
    str: str,
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then write its result to `--output` or show its first rows."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if not options.namespace and (options.location or not options.folder):
        parser.error(
            "--namespace is required with --location, and when no folder is given"
        )
    logging.basicConfig()
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    # A named warehouse must persist across runs, which requires a metastore.
    catalog_conf = (
        {"spark.sql.catalogImplementation": "hive"} if options.namespace else {}
    )
    spark = SparkSession.getActiveSession() or build_session(catalog_conf)
    warehouse = (
        Warehouse(spark, options.namespace, options.location)
        if options.namespace
        else None
    )
    try:
        result = options.run(spark, warehouse, options)
    except (
        BatchRejectedError,
        TableNotFoundError,
        IncompleteBatchError,
        BatchConflictError,
    ) as error:
        parser.exit(1, f"{error}\n")
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse")
    commands = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str, summary: str, handler: Callable[..., DataFrame]
    ) -> ArgumentParser:
        command = commands.add_parser(
            name, help=summary.splitlines()[0], description=summary
        )
        command.set_defaults(run=handler, folder=None)
        command.add_argument("--namespace", help="the warehouse to work in")
        command.add_argument("--location", help="where a new namespace keeps its files")
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=30, help="rows to show without --output"
        )
        return command

    load_parser = add_command("load_files", _load_files.__doc__, _load_files)
    for table in OPERATIONAL_TABLES:
        load_parser.add_argument(
            _to_option_flag(table.name),
            required=True,
            help="a CSV file, folder or glob",
        )

    order_parser = add_command("place_order", _place_order.__doc__, _place_order)
    order_parser.add_argument("product_id")
    order_parser.add_argument("quantity", type=int)
    order_parser.add_argument(
        "--ticket", type=int, required=True, help="a rising number, used once"
    )
    order_parser.add_argument(
        "--now", type=_PARSERS[dt.datetime], help="default: the present"
    )

    for name, query in discover_queries().items():
        command = add_command(name, query.__doc__, partial(_run_query, query))
        command.add_argument(
            "folder", nargs="?", help="Parquet tables; default: the warehouse"
        )
        for parameter in _get_cli_parameters(query):
            command.add_argument(
                _to_option_flag(parameter.name),
                type=_PARSERS[parameter.annotation],
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def _to_option_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_cli_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(query).parameters.values()
        if p.annotation in _PARSERS
    ]


def _run_query(
    query: Callable[..., DataFrame],
    spark: SparkSession,
    warehouse: Warehouse | None,
    options: Namespace,
) -> DataFrame:
    arguments = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_cli_parameters(query)
    }
    if "warehouse" in inspect.signature(query).parameters:
        arguments["warehouse"] = warehouse
    return query(spark, options.folder or warehouse, **arguments)


def _load_files(
    spark: SparkSession, warehouse: Warehouse, options: Namespace
) -> DataFrame:
    """Rebuild tables, fact and marts from CSV files on storage; return monthly totals."""
    deliveries = {
        table: read_delivery(spark, getattr(options, table.name), get_dialect(table))
        for table in OPERATIONAL_TABLES
    }
    rebuild_warehouse(warehouse, deliveries)
    return control_totals(warehouse.read(SALES_FACT))


def _place_order(
    _: SparkSession, warehouse: Warehouse, options: Namespace
) -> DataFrame:
    """Add a one-line order with the next free ids. Repeating a ticket adds nothing."""
    batch = Batch("counter", options.ticket)
    return place_order(
        warehouse, options.product_id, options.quantity, batch, options.now
    )
