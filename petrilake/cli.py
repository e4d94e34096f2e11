"""Load surveillance exports into a lakehouse, and report on them."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from petrilake.audits.files import build_file_inventory
from petrilake.catalogue import QUERIES
from petrilake.plans.gold import load_gold
from petrilake.plans.history import CoverageHistory
from petrilake.plans.incremental import load_year
from petrilake.plans.integrity import IntegrityError
from petrilake.plans.refresh import Lakehouse
from petrilake.plans.silver import load_silver, override_file_patterns
from petrilake.plans.totals import control_totals
from petrilake.policy import DEFAULT_WINDOW, ReportingWindow
from petrilake.reports.pages import PAGES
from petrilake.reports.releases import yearly_summary
from petrilake.reports.requests import (
    MEASURES,
    SLICERS,
    TOTALS,
    ReportRequest,
    evaluate,
)
from petrilake.reports.selections import SLICER_COLUMNS, create_selection
from petrilake.schemas import GOLD, SILVER
from petrilake.session import start_session
from petrilake.sources.inbox import read_inbox_stream
from petrilake.sources.landing import LandingFolder, restore_folder
from petrilake.sources.tables import Layer
from petrilake.streaming import deliveries
from petrilake.streaming.job import StreamJob
from petrilake.streaming.lakehouse import LiveLakehouse

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_INGEST_JOBS = {
    "coverage": deliveries.CoverageIngest,
    "history": deliveries.SignalHistory,
    "readiness": deliveries.ReadinessScores,
    "triggers": deliveries.RefreshTriggers,
}


def _run_silver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cleanse a landing folder into six silver tables."""
    tables = override_file_patterns(dict(args.pattern))
    silver = load_silver(
        spark, args.landing, args.silver, tables, by_header=args.by_header
    )
    return control_totals(silver, SILVER)


def _gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build five dimension tables and five fact tables from the silver layer."""
    window = ReportingWindow(*args.years)
    return control_totals(load_gold(spark, args.silver, args.gold, window), GOLD)


def _run_load_year(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite one year of data in an existing star schema."""
    gold = Layer(spark, args.gold)
    load_year(Layer(spark, args.silver), gold, args.year)
    return yearly_summary(gold).orderBy("report_year")


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild silver and gold from a landing folder, and publish them as a release."""
    tables = override_file_patterns(dict(args.pattern))
    lakehouse = Lakehouse(
        spark,
        args.lakehouse,
        tables,
        args.verify,
        args.screen,
        args.by_header,
        args.catalog,
    )
    refresh = lakehouse.refresh_if_changed if args.if_changed else lakehouse.refresh
    gold = refresh(args.landing, ReportingWindow(*args.years))
    return yearly_summary(gold).orderBy("report_year")


def _parse_filters(args: argparse.Namespace) -> dict[str, list[str | int]]:
    filters = defaultdict(list)
    for slicer, member in args.filter:
        filters[slicer].append(int(member) if slicer == "year" else member)
    return filters


def _run_page(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute a full dashboard page from a published release."""
    slicer_columns = {
        name: SLICER_COLUMNS.get(slicer, name) for name, slicer in SLICERS.items()
    }
    slicer_columns["year"] = "report_years"
    selection = create_selection(
        spark, **{slicer_columns.get(k, k): v for k, v in _parse_filters(args).items()}
    )
    page_df = PAGES[args.page](
        Lakehouse(spark, args.lakehouse).gold(args.release), selection
    )
    return (page_df if args.save else page_df.orderBy(page_df.columns)).drop(
        "selection_id"
    )


def _run_as_of(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a snapshot of the coverage history as of a UTC timestamp."""
    return CoverageHistory(spark, args.history).as_of(args.moment)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate measures on a published release."""
    request = ReportRequest(
        args.measures, args.by, _parse_filters(args), args.totals, args.all_members
    )
    report_df = evaluate(Lakehouse(spark, args.lakehouse).gold(args.release), request)
    return report_df if args.save else report_df.orderBy(report_df.columns)


def _run_pack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Pack a landing folder into the landing_lines table used by the audits."""
    tables = Layer(spark, args.tables)
    LandingFolder(spark, args.landing).pack(tables.path("landing_lines"))
    return control_totals(tables, ["landing_lines"])


def _run_restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore files from the landing_lines table into an empty landing folder."""
    restore_folder(Layer(spark, args.tables).read("landing_lines"), args.landing)
    return build_file_inventory(LandingFolder(spark, args.landing).numbered_lines())


def _run_streaming_job(job: StreamJob, args: argparse.Namespace) -> DataFrame:
    stream = read_inbox_stream(job.spark, args.inbox)
    if args.every is None:
        return job.catch_up(stream)
    job.follow(stream, args.every).awaitTermination()
    return job.read()


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job to ingest new files from an inbox."""
    return _run_streaming_job(_INGEST_JOBS[args.job](spark, args.location), args)


def _run_live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a landing folder to the catalog, and refresh silver and gold from an inbox."""
    window = ReportingWindow(*args.years)
    job = LiveLakehouse(
        spark, args.lakehouse, args.landing, args.catalog, window, args.verify
    )
    return _run_streaming_job(job, args)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of tables."""
    if args.query not in QUERIES:
        raise ValueError(f"unknown query {args.query!r}; see petrilake list")
    query = QUERIES[args.query]
    if args.output is None:
        return query(spark, args.tables)
    if "output" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{args.query} keeps no tables of its own; store its result with --save"
        )
    return query(spark, args.tables, output=args.output)


def _described(name: str | None) -> str:
    if name:
        return inspect.getdoc(QUERIES[name])
    return "\n".join(
        f"{query:32}{_described(query).splitlines()[0]}" for query in QUERIES
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="petrilake", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    listing = subparsers.add_parser(
        "list", help="List the ready-made queries, or describe one."
    )
    listing.add_argument("query", nargs="?", choices=QUERIES, metavar="query")
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet table"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print without --save"
        )
        return subparser

    silver = add_command("silver", _run_silver, "landing", "silver")
    gold = add_command("gold", _gold, "silver", "gold")
    refresh = add_command("refresh", _run_refresh, "landing", "lakehouse")
    live = add_command("live", _run_live, "landing", "inbox", "lakehouse")
    refresh.add_argument(
        "--screen", action="store_true", help="keep impossible rows out of gold"
    )
    refresh.add_argument(
        "--if-changed", action="store_true", help="skip an unchanged folder"
    )
    for subparser in (refresh, live):
        subparser.add_argument(
            "--verify", action="store_true", help="check gold before publishing"
        )
        subparser.add_argument(
            "--catalog",
            required=subparser is live,
            help="register as CATALOG_silver and _gold",
        )
    for subparser in (silver, refresh):
        subparser.add_argument(
            "--pattern", metavar="TABLE=FILE_NAME", **key_value_kwargs
        )
        subparser.add_argument(
            "--by-header", action="store_true", help="read cells by heading"
        )
    for subparser in (gold, refresh, live):
        window = (DEFAULT_WINDOW.first, DEFAULT_WINDOW.last)
        subparser.add_argument(
            "--years", type=int, nargs=2, default=window, metavar="YEAR"
        )

    report = add_command("report", _run_report, "lakehouse")
    report.add_argument("--measures", nargs="+", required=True, choices=MEASURES)
    report.add_argument("--by", nargs="+", default=[], choices=["year", *SLICERS])
    report.add_argument("--totals", default="none", choices=TOTALS)
    report.add_argument(
        "--all-members", action="store_true", help="list blank rows too"
    )
    page = add_command("page", _run_page, "lakehouse")
    page.add_argument("page", choices=PAGES)
    for subparser in (report, page):
        subparser.add_argument("--filter", metavar="SLICER=MEMBER", **key_value_kwargs)
        subparser.add_argument(
            "--release", type=int, help="an earlier release, numbered from 1"
        )

    ingest = add_command("ingest", _run_ingest, "inbox", "location")
    ingest.add_argument("--job", default="coverage", choices=_INGEST_JOBS)
    for subparser in (ingest, live):
        subparser.add_argument(
            "--every", help="keep running, a batch per interval, e.g. '1 minute'"
        )

    add_command("as-of", _run_as_of, "history", "moment")
    add_command("load-year", _run_load_year, "silver", "gold").add_argument(
        "year", type=int
    )
    add_command("pack", _run_pack, "landing", "tables")
    add_command("restore", _run_restore, "tables", "landing")
    run = add_command("run", _run, "query", "tables")
    run.add_argument("--output", help="where a job keeps its tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.name == "list":
        print(_described(args.query))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("petrilake").setLevel(logging.INFO)
    try:
        result_df = args.command(start_session(), args)
    except (FileExistsError, FileNotFoundError, IntegrityError, ValueError) as error:
        print(f"petrilake: {error}", file=sys.stderr)
        return 1
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)
    return 0
