"""Command-line interface."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cohortmill.functions.dates import REPORT_ZONE, SOURCE_ZONE
from cohortmill.jobs import snapshots
from cohortmill.jobs.database_queries import DatabaseQueryFailed, query_databases
from cohortmill.jobs.exports import ExportTable
from cohortmill.jobs.landing import land_tables, landing_report
from cohortmill.plans.stamp import RunContext
from cohortmill.reports import discover_reports
from cohortmill.schemas import SCHEMAS, SchemaMismatchError
from cohortmill.session import build_session
from cohortmill.sinks.compaction import compact
from cohortmill.sinks.lake import Lake, TableConflictError
from cohortmill.sources.arrivals import TableRewrittenError
from cohortmill.sources.lake_sql import LakeQueryError, stage_query
from cohortmill.sources.settings import load_sources
from cohortmill.sources.tables import ParquetFolder, Source, UnknownSourceError
from cohortmill.storage import exists

log = logging.getLogger(__name__)

EXIT_ERROR = 1
EXIT_SNAPSHOT_SKIPPED = 3

HANDLED_ERRORS = (
    DatabaseQueryFailed,
    LakeQueryError,
    SchemaMismatchError,
    TableConflictError,
    TableRewrittenError,
    UnknownSourceError,
)

Command = Callable[[argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cohortmill").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        return args.command(args) or 0
    except HANDLED_ERRORS as exc:
        log.error("%s", exc)
        return EXIT_ERROR


def _cmd_daily(args: argparse.Namespace) -> int:
    """Publish the token and adoption snapshots for a run date."""
    published = snapshots.publish_daily(
        args.source, _build_lake(args), _build_run(args), args.tables
    )
    return 0 if len(published) == len(args.tables) else EXIT_SNAPSHOT_SKIPPED


def _cmd_clients(args: argparse.Namespace) -> None:
    """Publish the per-client properties for a run date."""
    snapshots.publish_clients(args.source, _build_lake(args), _build_run(args))


def _cmd_backfill(args: argparse.Namespace) -> None:
    """Backfill token snapshots for every date covered by the change feed."""
    lake = _build_lake(args)
    snapshots.token_snapshot_backfill(lake.spark, args.source, lake)


def _cmd_land(args: argparse.Namespace) -> None:
    """Copy the eight source tables into a folder of Parquet extracts."""
    spark = build_session(args.master)
    land_tables(spark, args.source, args.target, resume=args.resume)
    landing_report(spark, args.target).show()


def _cmd_load_exports(args: argparse.Namespace) -> None:
    """Load new CSV exports from a folder into a single typed table."""
    ExportTable(build_session(args.master), args.target).load_folder(args.files)


def _cmd_sql(args: argparse.Namespace) -> None:
    """Run a SQL query against the lake tables and stage the result as CSV."""
    lake = _build_lake(args)
    snapshots.register_snapshot_tables(lake)
    if args.extracts:
        folder = ParquetFolder(args.extracts)
        tables = [
            name
            for name in SCHEMAS
            if exists(lake.spark, folder.current(lake.spark, name))
        ]
        lake.register_extracts(args.extracts, *tables)
    _write_or_show(
        stage_query(lake.spark, args.text, lake.database, args.staging), args.output
    )


def _cmd_query(args: argparse.Namespace) -> None:
    """Push SQL queries down to the source databases and combine the results."""
    result = query_databases(
        build_session(args.master), args.sources, args.on, args.combine
    )
    _write_or_show(result, args.output)


def _cmd_compact(args: argparse.Namespace) -> None:
    """Compact the partitions of a lake table that have too many files."""
    lake = _build_lake(args)
    snapshots.register_snapshot_tables(lake)
    compact(lake, args.table, args.rows_per_file)


def _cmd_run(args: argparse.Namespace) -> None:
    """Run a report, job or stream by name."""
    report = discover_reports()[args.name]
    params = inspect.signature(report).parameters
    if args.target and "target" not in params:
        raise SystemExit(
            f"{args.name} keeps no tables of its own; use --output for its result"
        )
    date_args = args.run_date, args.source_tz, args.report_tz
    if date_args != (None, SOURCE_ZONE, REPORT_ZONE) and "run" not in params:
        raise SystemExit(f"{args.name} takes no run date or time zone")
    all_options = {"target": args.target, "run": _build_run(args)}
    options = {name: value for name, value in all_options.items() if name in params}
    _write_or_show(
        report(build_session(args.master), args.source, **options), args.output
    )


def _cmd_list(_: argparse.Namespace) -> None:
    """List the reports, jobs and streams available to `run`, with descriptions."""
    for name, report in discover_reports().items():
        print(f"{name:32}{inspect.getdoc(report).splitlines()[0]}")


def _build_lake(args: argparse.Namespace) -> Lake:
    return Lake(build_session(args.master), args.lake, args.database)


def _build_run(args: argparse.Namespace) -> RunContext:
    return RunContext(args.run_date, args.source_tz, args.report_tz)


def _source(text: str) -> Source:
    return load_sources(text) if text.endswith(".json") else text


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortmill")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    source, lake, run, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source.add_argument(
        "--source",
        type=_source,
        required=True,
        help="folder of extracts, or .json of sources",
    )
    lake.add_argument("--lake", required=True, help="folder of the published tables")
    lake.add_argument(
        "--database", required=True, help="catalog database of the published tables"
    )
    run.add_argument("--run-date", type=dt.date.fromisoformat, help="default: today")
    run.add_argument("--source-tz", default=SOURCE_ZONE)
    run.add_argument("--report-tz", default=REPORT_ZONE)
    output.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_arg = add_command("daily", _cmd_daily, source, lake, run)
    add_arg(
        "--tables",
        nargs="+",
        choices=snapshots.DAILY_TABLES,
        default=snapshots.DAILY_TABLES,
    )
    add_command("clients", _cmd_clients, source, lake, run)
    add_command("backfill", _cmd_backfill, source, lake)

    add_arg = add_command("land", _cmd_land, source)
    add_arg("--target", required=True, help="folder for the extracts")
    add_arg(
        "--resume",
        action="store_true",
        help="keep the tables that are complete already",
    )

    add_arg = add_command("load-exports", _cmd_load_exports)
    add_arg("--files", required=True, help="folder of CSV files")
    add_arg("--target", required=True, help="folder of the table")

    add_arg = add_command("sql", _cmd_sql, lake, output)
    add_arg("text", help="a Spark SQL query")
    add_arg("--staging", required=True, help="folder for staged results")
    add_arg("--extracts", help="folder of extracts to register in the database first")

    add_arg = add_command("query", _cmd_query, output)
    add_arg("--sources", type=load_sources, required=True, help=".json of sources")
    add_arg("--on", nargs=2, action="append", required=True, metavar=("SOURCE", "SQL"))
    add_arg("--combine", help="Spark SQL over the results, each named after its source")

    add_arg = add_command("compact", _cmd_compact, lake)
    add_arg("table", help="a partitioned table of the lake")
    add_arg("--rows-per-file", type=int, default=5_000_000)

    add_arg = add_command("run", _cmd_run, source, run, output)
    add_arg(
        "name",
        choices=list(discover_reports()),
        metavar="NAME",
        help="see the list command",
    )
    add_arg(
        "--target", help="folder in which a job or stream keeps its tables between runs"
    )
    add_command("list", _cmd_list)
    return parser
