"""Command-line interface. Exit status 1 means a load was rejected and its table is unchanged."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from headsign.catalog import all_queries
from headsign.model import rules
from headsign.model.feeds import LINES, STOPS
from headsign.model.tables import BRONZE_CALLS, LAYER_TABLES
from headsign.operators.constraints import ConstraintViolationError
from headsign.plans import backfill, cycle, daily, exchange, repair, retention
from headsign.session import build_session, temporary_stages
from headsign.sources.database import Database
from headsign.sources.folder import DataFolder
from headsign.sources.landing import LAYOUTS, LandingZone
from headsign.sources.responses import parse_latest_poll
from headsign.sources.warehouse import Warehouse
from headsign.streaming.layers import stream_star
from headsign.streaming.sinks import StreamConfig

logger = logging.getLogger("headsign")

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]
EXIT_REJECTED = 1


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_stages():
            return args.run(spark, args) or 0
    except ConstraintViolationError as error:
        logger.error("%s", error)
        return EXIT_REJECTED


def adopt(spark: SparkSession, args: Arguments) -> None:
    """Bootstrap a new warehouse's bronze layer from a data folder's history without copying it."""
    DataFolder(spark, args.data).adopt_into(_warehouse(spark, args))


def run_cycle(spark: SparkSession, args: Arguments) -> int:
    """Ingest landed polls and run the latest through all ten jobs, or run only the named jobs."""
    results = cycle.run_cycle(
        _warehouse(spark, args),
        _landing(spark, args),
        args.job or cycle.JOBS,
        newest_poll_only=args.newest_only,
        null_is_newest=not args.skip_untimed,
    )
    return EXIT_REJECTED if any(result.violations for result in results) else 0


def run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill silver and the star schema from the full bronze history, preserving existing ids."""
    warehouse = _warehouse(spark, args)
    if not args.daily:
        logger.info("%d facts added", backfill.backfill_star(warehouse).changed)
        return
    backfill.backfill_stops_and_lines(warehouse)
    for progress in daily.write_days(warehouse):
        logger.info("%s: %s loaded, %d days left", *progress)


def run_stream(spark: SparkSession, args: Arguments) -> None:
    """Stream responses from the landing zone into all three layers."""
    stream_config = StreamConfig(args.progress, args.interval)
    warehouse = _warehouse(spark, args)
    landing = _landing(spark, args)
    stream_star(warehouse, landing, stream_config, args.files_per_batch)


def run_repair(spark: SparkSession, args: Arguments) -> None:
    """Promote late, skipped and newly landed polls, and add missing facts to the star schema."""
    warehouse = _warehouse(spark, args)
    landing = _landing(spark, args)
    logger.info("%d facts caught up", repair.catch_up(warehouse, landing).changed)
    logger.info(
        "%d facts recovered", repair.recover_orphan_calls(warehouse, landing).count()
    )


def run_expire(spark: SparkSession, args: Arguments) -> None:
    """Archive old facts, plus unreferenced stops and lines absent from the latest landed polls."""
    landing = _landing(spark, args)
    snapshots = [
        parse_latest_poll(landing.read(feed), feed).records for feed in (STOPS, LINES)
    ]
    if any(snapshot.isEmpty() for snapshot in snapshots):
        raise ValueError(
            f"{landing.root} must hold a poll of the stops and one of the lines."
        )
    actions = retention.expire_history(
        _warehouse(spark, args), args.keep_from, *snapshots
    )
    actions.groupBy("dimension", "action").count().orderBy("dimension", "action").show()


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact each table's loads into one and print the obsolete folders."""
    warehouse = _warehouse(spark, args)
    for table in (warehouse[spec] for spec in LAYER_TABLES):
        if table.load_count() >= args.min_loads:
            table.compact()
        for folder in table.obsolete_folders():
            print(folder)


def status(spark: SparkSession, args: Arguments) -> None:
    """Show the size of each of the ten tables."""
    _warehouse(spark, args).table_sizes().show(truncate=False)


def import_calls(spark: SparkSession, args: Arguments) -> None:
    """Append the latest poll from a JDBC calls table to bronze."""
    database = _database(spark, args)
    bronze = _warehouse(spark, args)[BRONZE_CALLS]
    batch = exchange.import_latest_calls(database, args.table, args.camel_case)
    load = bronze.deliver(
        bronze.unseen(batch, rules.POLL_ORDER), rules.silver_id_order()
    )
    logger.info("%d calls imported", load.changed)


def export_star(spark: SparkSession, args: Arguments) -> None:
    """Export the dimensions and new facts to a relational database."""
    row_counts = exchange.export_star(_warehouse(spark, args), _database(spark, args))
    for table, count in row_counts.items():
        logger.info("%s: %d rows sent", table, count)


def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a query against a data folder and write the result to Parquet or show the first rows."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    layers = argparse.ArgumentParser(add_help=False)
    layers.add_argument(
        "--warehouse", required=True, help="folder that holds the three layers"
    )
    for layer in ("bronze", "silver", "gold"):
        layers.add_argument(
            f"--{layer}", help=f"another location for the {layer} layer"
        )

    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument("--landing", required=True, help="folder of landed responses")
    landing.add_argument("--layout", choices=LAYOUTS, default=LAYOUTS[0])

    database = argparse.ArgumentParser(add_help=False)
    database.add_argument("--url", required=True, help="JDBC URL")
    database.add_argument(
        "--properties", type=Path, help="JSON file with the user and password"
    )
    database.add_argument("--connections", type=int, default=Database.connections)

    data = argparse.ArgumentParser(add_help=False)
    data.add_argument("--data", required=True, help="data folder")

    parser = argparse.ArgumentParser(prog="headsign", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name,
            parents=parents,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        cmd.set_defaults(run=handler)
        return cmd

    add_command("adopt", adopt, layers, data)

    cmd = add_command("cycle", run_cycle, layers, landing)
    cmd.add_argument(
        "--job", action="append", choices=cycle.JOBS, help="may be repeated"
    )
    cmd.add_argument(
        "--newest-only", action="store_true", help="do not store older polls"
    )
    cmd.add_argument(
        "--skip-untimed", action="store_true", help="ignore rows with no poll time"
    )

    cmd = add_command("backfill", run_backfill, layers)
    cmd.add_argument(
        "--daily", action="store_true", help="publish day by day, and resume"
    )

    cmd = add_command("stream", run_stream, layers, landing)
    cmd.add_argument(
        "--progress", required=True, help="folder for the streams' checkpoints"
    )
    cmd.add_argument("--interval", help="keep running, and look for data this often")
    cmd.add_argument("--files-per-batch", type=int)

    add_command("repair", run_repair, layers, landing)

    cmd = add_command("expire", run_expire, layers, landing)
    cmd.add_argument(
        "--keep-from", required=True, type=date.fromisoformat, help="first day kept"
    )

    cmd = add_command("compact", compact, layers)
    cmd.add_argument(
        "--min-loads", type=int, default=2, help="leave tables with fewer loads"
    )

    add_command("status", status, layers)

    cmd = add_command("import", import_calls, layers, database)
    cmd.add_argument("--table", default=BRONZE_CALLS.name)
    cmd.add_argument(
        "--camel-case", action="store_true", help="columns are named like StopCode"
    )

    add_command("export", export_star, layers, database)

    queries = all_queries()
    cmd = add_command("query", run_query, data)
    cmd.add_argument("name", choices=queries, metavar="NAME")
    cmd.add_argument("--output", help="new folder for the result, as Parquet")
    cmd.epilog = "\n".join(
        f"{name:28}{inspect.getdoc(query)}" for name, query in queries.items()
    )
    return parser


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    defaults = Warehouse.under(spark, args.warehouse)
    return Warehouse(
        spark,
        args.bronze or defaults.bronze,
        args.silver or defaults.silver,
        args.gold or defaults.gold,
    )


def _landing(spark: SparkSession, args: Arguments) -> LandingZone:
    return LandingZone(spark, args.landing, args.layout)


def _database(spark: SparkSession, args: Arguments) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(spark, args.url, properties, args.connections)
