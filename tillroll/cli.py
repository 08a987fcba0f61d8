"""Load, audit and analyse retail sales on Spark."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalogue import QUERY_MODULES, discover_queries
from tillroll.plans import publishing
from tillroll.plans.analysis import analyse_sales
from tillroll.plans.loads import load_warehouse
from tillroll.plans.retention import expire_superseded_data
from tillroll.plans.undo import roll_back_duplicate_loads
from tillroll.quality import files, layers
from tillroll.session import build_session
from tillroll.sources.csv_lines import read_lines
from tillroll.sources.holiday_files import (
    cached_holidays,
    read_holiday_file,
    read_response_files,
)
from tillroll.sources.sales_files import Delivery
from tillroll.sources.scratch import clear_scratch, write_and_read
from tillroll.streaming.loads import start_ingestion
from tillroll.streaming.runner import journal_path
from tillroll.warehouse.landing import read_receipts
from tillroll.warehouse.store import Warehouse

MAX_DISPLAY_ROWS = 50
MAX_COLUMN_WIDTH = 100
# The exit status of a command that ran to its end but found rejected files or broken constraints.
EXIT_CODE_FINDINGS = 3

Command = Callable[[SparkSession, argparse.Namespace], int]


def load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Land a folder of sales files and bring the warehouse up to date. Run it again to resume after a failure."""
    receipts = load_warehouse(
        spark,
        args.sales,
        args.holidays,
        *args.namespaces,
        location=args.location,
        incremental=args.incremental,
    )
    return _report(receipts.filter("status = 'rejected'").select("file_id", "reasons"))


def watch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Land each sales file that appears in an inbox, once. Follow it with a load to bring the layers up to date."""
    warehouse = Warehouse.named(spark, *args.namespaces, args.location).create()
    start_ingestion(
        args.inbox, warehouse.raw, args.checkpoint, args.every
    ).awaitTermination()
    _show(
        read_receipts(spark, journal_path(args.checkpoint)).orderBy(
            "loaded_at", "file_id", ascending=False
        )
    )
    return 0


def audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the stored warehouse's keys and required columns, and reconcile its layers."""
    warehouse = Warehouse.named(spark, *args.namespaces, args.location).create()
    tables = warehouse.read(layers.AUDITED_TABLES)
    broken = layers.check_constraints(spark, tables).filter(
        "bad_keys + orphan_cells + null_cells > 0"
    )
    unequal = layers.reconcile(warehouse.raw.read(), tables).filter(
        "raw_rows != item_rows OR raw_rows != fact_rows OR item_total != fact_total"
    )
    return max(_report(broken), _report(unequal))


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Say why sales files would be rejected, and store all findings in a new folder as files, headers and lines."""
    lines = read_lines(spark, args.sales)
    rejected = Delivery.from_folder(spark, args.sales).verdicts().filter("NOT is_sound")
    findings = [
        write_and_read(
            rejected.select("file_id", "reasons", "bad_lines", "first_bad_line"),
            f"{args.output}/files",
        ),
        write_and_read(
            files.check_headers(lines).filter("NOT header_ok"), f"{args.output}/headers"
        ),
        files.quarantine(lines, f"{args.output}/lines"),
    ]
    return max(map(_report, findings))


def undo(spark: SparkSession, args: argparse.Namespace) -> int:
    """Take loads that ran twice back out of the raw table and both layers. Run it again to resume after a failure."""
    warehouse = Warehouse.named(spark, *args.namespaces, args.location).create()
    print(
        f"{roll_back_duplicate_loads(warehouse, read_holiday_file(spark, args.holidays)).count()} rows removed"
    )
    return 0


def publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Bring a SQL database in step with the raw table and the star, as DATABASE_USER with DATABASE_PASSWORD."""
    login = {
        name: value
        for name in ("user", "password")
        if (value := os.environ.get(f"DATABASE_{name.upper()}"))
    }
    database = Database(args.url, login)
    publishing.publish(
        Warehouse.named(spark, *args.namespaces, args.location).create(), database
    )
    _show(publishing.published_totals(spark, database))
    return 0


def expired(spark: SparkSession, args: argparse.Namespace) -> int:
    """List, one per line, the folders of replaced content whose grace period is over and that you may delete."""
    for folder in expire_superseded_data(
        spark, *args.namespaces, timedelta(hours=args.grace_hours), args.location
    ):
        if not folder.deleted:
            print(folder.path)
    return 0


def analyse(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the profiles and reports of a folder of sales files to a new folder."""
    _show(
        analyse_sales(spark, args.sales, args.holidays, args.output).filter(
            "report IN ('overall', 'day_type')"
        )
    )
    return 0


def holidays(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show a holiday file, after filling it from saved JSON answers if it is absent."""
    _show(cached_holidays(spark, args.file, read_response_files(spark, args.responses)))
    return 0


def query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a ready-made query on a folder of Parquet datasets, and show or store its result."""
    result = discover_queries(*QUERY_MODULES)[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands. A command's docstring is its help text."""
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    options = {
        "sales": dict(required=True, help="folder of sales CSV files"),
        "holidays": dict(help="holiday CSV file with the columns name and date"),
        "namespaces": dict(
            nargs=2,
            default=["sales_normalised", "sales_star"],
            metavar=("NORMALISED", "STAR"),
        ),
        "location": dict(
            help="folder for namespaces that the catalog does not know yet"
        ),
        "incremental": dict(
            action="store_true",
            help="add the new rows instead of rebuilding the layers",
        ),
        "inbox": dict(required=True, help="folder that sales CSV files are moved into"),
        "checkpoint": dict(
            required=True, help="folder that remembers which files have been seen"
        ),
        "every": dict(help="keep running and look this often, such as '5 minutes'"),
        "output": dict(required=True, help="new folder for the result"),
        "file": dict(required=True, help="holiday CSV file"),
        "responses": dict(
            required=True, help="saved answers of the holiday service, one per file"
        ),
        "url": dict(required=True, help="JDBC address of the database"),
        "grace-hours": dict(
            type=float,
            default=24 * 7,
            help="how long readers may go on using replaced content",
        ),
        "data": dict(required=True, help="folder of Parquet datasets"),
    }

    def add(command: Command, *names: str, **settings) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            **settings,
        )
        sub.set_defaults(command=command)
        for name in names:
            sub.add_argument(f"--{name}", **options[name])
        return sub

    loading = add(load, "holidays", "namespaces", "location", "incremental")
    loading.add_argument(
        "--sales",
        help="folder of sales CSV files; without it, the layers only catch up",
    )
    add(watch, "inbox", "checkpoint", "every", "namespaces", "location")
    add(audit, "namespaces", "location")
    add(check, "sales", "output")
    add(undo, "holidays", "namespaces", "location")
    add(publish, "url", "namespaces", "location")
    add(expired, "grace-hours", "namespaces", "location")
    add(analyse, "sales", "holidays", "output")
    add(holidays, "file", "responses")
    known = discover_queries(*QUERY_MODULES)
    listing = "\n".join(
        f"  {name:28}{inspect.getdoc(each).splitlines()[0]}"
        for name, each in known.items()
    )
    queries = add(
        query,
        "data",
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    queries.add_argument("name", choices=known, metavar="name")
    queries.add_argument("--output", help="new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, clear its working space, and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        return args.command(spark, args)
    finally:
        clear_scratch(spark)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=MAX_COLUMN_WIDTH)


def _report(findings: DataFrame) -> int:
    if findings.isEmpty():
        return 0
    _show(findings)
    return EXIT_CODE_FINDINGS
