"""Command-line interface. See ``python -m pricebook --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pricebook.book import Pricebook, RunStopped
from pricebook.jobs import all_jobs, job_options, parse_options
from pricebook.layouts import OFFER_SHEET
from pricebook.operators.admission import ENTRY_COLUMNS
from pricebook.plans.database.changes import database_table, stamp_in_place
from pricebook.plans.ingest.loader import TARGETS, LoadResult
from pricebook.schemas import HOME_PROVINCE
from pricebook.session import build_session
from pricebook.sources.database import URL_SETTING, Database
from pricebook.sources.tables import JobTables

_LOADERS = {
    "load-history": Pricebook.load_history,
    "load-catalog": Pricebook.load_catalog,
    "load-offers": Pricebook.load_offers,
    "load-legacy-offers": Pricebook.load_legacy_offers,
}


def _docstring_summary(func) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    tables_parser = argparse.ArgumentParser(add_help=False)
    tables_parser.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="where the stored tables are kept",
    )
    load_parser = argparse.ArgumentParser(add_help=False, parents=[tables_parser])
    load_parser.add_argument(
        "--run-id",
        type=int,
        help="names the run; repeat it, with the same files, to restart",
    )
    load_parser.add_argument(
        "--province",
        default=HOME_PROVINCE,
        help="region code to write (default: %(default)s)",
    )
    load_parser.add_argument(
        "--offer-item-header",
        metavar="TEXT",
        help="header of the offer sheets' item column",
    )
    load_parser.add_argument(
        "--pass-over-failures",
        action="store_true",
        help="go on after a missing or bad file",
    )
    load_parser.set_defaults(action=_load)

    parser = argparse.ArgumentParser(
        prog="pricebook", description="Wholesale price lists and offers on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, load_fn in _LOADERS.items():
        command_parser = commands.add_parser(
            name, parents=[load_parser], help=_docstring_summary(load_fn)
        )
        command_parser.add_argument(
            "files", nargs="+", help=".xlsx files, in load order"
        )
        command_parser.add_argument(
            "--into",
            metavar="TABLE",
            help=f"load into this table of the database in {URL_SETTING}",
        )

    refresh_parser = commands.add_parser(
        "refresh", parents=[load_parser], help=_docstring_summary(Pricebook.refresh)
    )
    refresh_parser.add_argument(
        "--prices",
        nargs="+",
        default=[],
        metavar="FILE",
        help="price lists, in load order",
    )
    refresh_parser.add_argument(
        "--offers",
        nargs="+",
        default=[],
        metavar="FILE",
        help="offer sheets, in load order",
    )

    apply_parser = commands.add_parser(
        "apply-offers",
        parents=[tables_parser],
        help=_docstring_summary(Pricebook.apply_offers),
    )
    apply_parser.set_defaults(action=_apply_offers)

    publish_parser = commands.add_parser(
        "publish",
        parents=[tables_parser],
        help=f"Copy a table to the database in {URL_SETTING}.",
    )
    publish_parser.add_argument("table", choices=TARGETS)
    publish_parser.add_argument(
        "name", help="the database table whose rows are replaced"
    )
    publish_parser.set_defaults(action=_publish)

    db_apply_parser = commands.add_parser(
        "stamp-in-database", help=f"Stamp a catalog in the database in {URL_SETTING}."
    )
    db_apply_parser.add_argument(
        "catalog", help="the database table whose savings are refreshed"
    )
    db_apply_parser.add_argument(
        "offers", help="the database table that holds the offers"
    )
    db_apply_parser.set_defaults(action=_apply_offers_in_database)

    commands.add_parser(
        "jobs", help="List the jobs that 'run' knows, with their options."
    )
    run_parser = commands.add_parser(
        "run", parents=[tables_parser], help="Run a job and store its result."
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument("data_dir", help="folder with the input tables")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="an option of the job",
    )
    run_parser.set_defaults(action=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a run stopped at a missing or invalid file."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in all_jobs().items():
            print(
                f"{name:28} {_docstring_summary(job)}",
                *[f"[{option}]" for option in job_options(job)],
            )
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("pricebook").setLevel(logging.INFO)
    return args.action(build_session(), args) or 0


def _apply_offers(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        f"{Pricebook(spark, args.tables).apply_offers()} catalog rows are covered by an offer"
    )


def _get_session_database(spark: SparkSession) -> Database:
    if not spark.conf.get(URL_SETTING, None):
        raise SystemExit(f"Name the database in the Spark setting {URL_SETTING}.")
    return Database.of_session(spark)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    row_count = Pricebook(spark, args.tables).publish(
        args.table, _get_session_database(spark), args.name
    )
    print(f"{args.name} now holds {row_count} rows")


def _apply_offers_in_database(spark: SparkSession, args: argparse.Namespace) -> None:
    database = _get_session_database(spark)
    catalog = database_table(spark, "price_catalog", database, args.catalog)
    matched_count = stamp_in_place(
        catalog, database_table(spark, "offers", database, args.offers).read()
    )
    print(f"{matched_count} catalog rows are covered by an offer")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = all_jobs()[args.job]
    try:
        options = parse_options(job, args.set)
    except ValueError as error:
        raise SystemExit(str(error)) from error
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = args.tables
    result_df = job(spark, args.data_dir, **options)
    JobTables(spark, args.data_dir, args.tables).publish(
        f"results/{args.job}", result_df, {"rows": F.count("*")}
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    book = Pricebook(
        spark,
        args.tables,
        province=args.province,
        offer_sheet=OFFER_SHEET.with_headers(
            {"cspcid": args.offer_item_header} if args.offer_item_header else {}
        ),
        pass_over_failures=args.pass_over_failures,
    )
    try:
        if args.command == "refresh":
            _print_report(book, book.refresh(args.prices, args.offers, args.run_id))
        elif args.into:
            table = args.command.removeprefix("load-").replace("-", "_")
            _print_report(
                book,
                book.load_in_database(
                    table, args.files, _get_session_database(spark), args.into
                ),
            )
        else:
            _print_report(book, _LOADERS[args.command](book, args.files, args.run_id))
    except RunStopped as error:
        _print_report(book, error.result)
        print(f"Stopped at {error}", file=sys.stderr)
        return 1
    return 0


def _print_report(book: Pricebook, result: LoadResult) -> None:
    """Print one status line per input file."""
    report_df = result.report
    if "inserted" not in report_df.columns:
        offer_files_df = book.loaded_files(
            "legacy_offers" if "legacy_offers" in result.written else "offers"
        )
        report_df = report_df.join(
            offer_files_df.drop("rows_loaded"), list(ENTRY_COLUMNS), "left"
        )
    for row in report_df.orderBy("load_id").collect():
        upsert_summary = (
            ""
            if row.inserted is None
            else f", {row.inserted} inserted, {row.updated} updated"
        )
        print(
            f"run {row.run_id}, {row.file_path}: {row.status}, {row.rows_loaded} rows{upsert_summary}"
        )
