"""Command-line interface. Run ``python -m tidings --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidings.analytics.overview import totals_by
from tidings.ingest import load, unpack
from tidings.ingest.audit import count_lines_by_file
from tidings.ingest.export import export_events
from tidings.ingest.sync import sync_folder
from tidings.plans.registry import PLANS
from tidings.session import build_session
from tidings.sources.raw_files import scan_folder
from tidings.storage.lookup import lookup_events
from tidings.storage.saved_table import SavedTable
from tidings.tables.timing import benchmark_statements


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "plans":
        for name, plan in PLANS.items():
            print(f"{name:30}{inspect.getdoc(plan).splitlines()[0]}")
        return
    if options.command == "run" and options.output and not _writes_files(options.plan):
        parser.error(
            f"{options.plan} writes no files of its own; use --save to keep its result"
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tidings").setLevel(logging.INFO)
    try:
        result_df = options.action(
            build_session(f"tidings {options.command}", options.master), options
        )
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"tidings: {error}\n")
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=60)


def _writes_files(plan_name: str) -> bool:
    return "output" in inspect.signature(PLANS[plan_name]).parameters


def _run_unpack(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    folder = unpack.unpack_archives(spark, options.archive_folder, options.raw_folder)
    return unpack.unpack_report(spark, folder).orderBy("period")


def _run_convert(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    table = load.convert_to_parquet(
        spark, options.raw_folder, options.table, options.nested, False, options.lookups
    )
    return totals_by(table.read(), ["eventyear"]).orderBy("eventyear")


def _run_sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return sync_folder(spark, options.raw_folder, options.table).changes


def _run_lookup(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return lookup_events(spark, options.table, options.ids)


def _run_versions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    table = SavedTable(spark, options.table)
    if options.restore is not None:
        table.restore(options.restore)
    current_version = table.version()
    version_rows = [
        (version, version == current_version) for version in table.versions()
    ]
    return spark.createDataFrame(version_rows, "version int, is_current boolean")


def _run_export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    export = export_events(SavedTable(spark, options.table).read(), options.folder)
    return count_lines_by_file(scan_folder(spark, export.raw_folder)).orderBy(
        "file_name"
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    # Caching only helps when the table is queried more than once.
    load.load_year_table(
        spark,
        options.raw_folder.rstrip("/") + "/",
        *options.years,
        cache=options.repeat is not None,
        nested=options.nested,
        allow_missing_years=options.allow_missing_years,
        archive_names=options.archive_names,
    )
    if options.repeat is None:
        return spark.sql(options.statement)
    return benchmark_statements(spark, {"statement": options.statement}, options.repeat)


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return PLANS[options.plan](
        spark,
        options.data_dir,
        **({"output": options.output} if options.output else {}),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidings", description="Load and analyse archives of world events."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of printing it",
        )
        command.set_defaults(action=handler)
        return command

    command = add_command(
        "unpack", _run_unpack, "unpack new zip archives into gzip text by period"
    )
    command.add_argument("archive_folder")
    command.add_argument("raw_folder")

    command = add_command(
        "convert", _run_convert, "convert a raw folder to a Parquet table by year"
    )
    command.add_argument("raw_folder")
    command.add_argument("table")
    command.add_argument(
        "--nested", action="store_true", help="save actors and places as structs"
    )
    command.add_argument(
        "--lookups",
        action="store_true",
        help="lay the table out for lookups by event id",
    )

    command = add_command(
        "sync",
        _run_sync,
        "make a Parquet table equal to a raw folder whose files come, change and go",
    )
    command.add_argument("raw_folder")
    command.add_argument("table")

    command = add_command(
        "lookup", _run_lookup, "fetch events from a saved table by their ids"
    )
    command.add_argument("table")
    command.add_argument("ids", type=int, nargs="+", metavar="id")

    command = add_command(
        "versions", _run_versions, "list the versions of a saved table"
    )
    command.add_argument("table")
    command.add_argument(
        "--restore",
        type=int,
        metavar="VERSION",
        help="first make this version the current one",
    )

    command = add_command(
        "export", _run_export, "write a saved table back out as gzip text by period"
    )
    command.add_argument("table")
    command.add_argument("folder")

    command = add_command(
        "sql",
        _run_sql,
        "load a range of years as the table 'events' and run a statement on it",
    )
    command.add_argument("raw_folder")
    command.add_argument("statement")
    command.add_argument(
        "--years", type=int, nargs=2, required=True, metavar=("START", "END")
    )
    command.add_argument(
        "--nested", action="store_true", help="load actors and places as structs"
    )
    command.add_argument(
        "--allow-missing-years", action="store_true", help="accept years without files"
    )
    command.add_argument(
        "--archive-names",
        action="store_true",
        help="call eventday and eventyear Day and Year",
    )
    command.add_argument(
        "--repeat",
        type=int,
        metavar="TIMES",
        help="cache the table and time the statement",
    )

    command = add_command("run", _run_plan, "run a ready-made plan over a data folder")
    command.add_argument("plan", choices=PLANS, metavar="plan")
    command.add_argument("data_dir")
    command.add_argument(
        "--output", metavar="FOLDER", help="where the plan writes its own files"
    )

    subparsers.add_parser("plans", help="list the ready-made plans")
    return parser


if __name__ == "__main__":
    main()
