"""Command-line interface for refreshing published tables, running jobs and saving their output."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from rooftally.indicators.definitions import INDICATORS_BY_NAME
from rooftally.plans.consolidate import consolidate
from rooftally.plans.dashboards import DashboardTables, refresh_every_dashboard
from rooftally.plans.export import as_sheet_rows, export_csv
from rooftally.plans.publish import PublishedTables
from rooftally.plans.refresh import Refresher
from rooftally.registry import discover_jobs
from rooftally.session import build_session
from rooftally.sources.extracts import Area, get_release_range
from rooftally.sources.tables import Tables


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    for name in ("place", "widen"):
        if getattr(options, name, None) and not options.county:
            parser.error(f"--{name} needs --county")
    for name in ("sheets", "stepwise"):
        if getattr(options, name, None) and not options.live:
            parser.error(f"--{name} needs --live")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rooftally").setLevel(logging.INFO)
    options.action(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rooftally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    update_commands = {
        "refresh": "merge one release into the published tables",
        "catch-up": "merge every stored release into the published tables",
        "backfill": "replace the published tables with the five releases up to one",
    }
    for name, help_text in update_commands.items():
        update_cmd = subparsers.add_parser(name, help=help_text)
        update_cmd.set_defaults(action=_update)
        update_cmd.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        update_cmd.add_argument(
            "--tables", required=True, help="folder with the published tables"
        )
        if name == "catch-up":
            update_cmd.add_argument(
                "--stepwise", action="store_true", help="publish each release"
            )
        else:
            update_cmd.add_argument(
                "--release", required=True, type=int, help="such as 2019"
            )
        update_cmd.add_argument(
            "--live", action="store_true", help="publish instead of previewing"
        )
        update_cmd.add_argument(
            "--only",
            nargs="+",
            choices=INDICATORS_BY_NAME,
            metavar="INDICATOR",
            help="default: all fourteen",
        )
        update_cmd.add_argument(
            "--county", help="five-digit state and county code; default: all"
        )
        update_cmd.add_argument(
            "--place", action="append", help="start of a place name; repeatable"
        )
        update_cmd.add_argument(
            "--widen",
            action="store_true",
            help="add the places to those that the tables cover",
        )
        update_cmd.add_argument(
            "--anchored-names",
            action="store_true",
            help="shorten names only at their end",
        )

    dashboards_cmd = subparsers.add_parser(
        "dashboards", help="merge one release into every local dashboard"
    )
    dashboards_cmd.set_defaults(action=_refresh_dashboards)
    dashboards_cmd.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    dashboards_cmd.add_argument(
        "--tables", required=True, help="folder with the dashboards' published rows"
    )
    dashboards_cmd.add_argument(
        "--release", required=True, type=int, help="such as 2019"
    )
    dashboards_cmd.add_argument(
        "--live", action="store_true", help="publish instead of previewing"
    )
    dashboards_cmd.add_argument(
        "--sheets", help="new folder for the published rows as spreadsheet tabs"
    )

    consolidate_cmd = subparsers.add_parser(
        "consolidate", help="unite spreadsheet and central history"
    )
    consolidate_cmd.set_defaults(action=_consolidate)
    consolidate_cmd.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    consolidate_cmd.add_argument(
        "--tables", required=True, help="folder with the published tables"
    )
    consolidate_cmd.add_argument(
        "--live", action="store_true", help="publish instead of previewing"
    )
    consolidate_cmd.add_argument(
        "--show",
        nargs="+",
        choices=INDICATORS_BY_NAME,
        metavar="INDICATOR",
        help="tables to look at",
    )

    export_cmd = subparsers.add_parser(
        "export", help="write the published tables as ordered CSV"
    )
    export_cmd.set_defaults(action=_export)
    export_cmd.add_argument(
        "--tables", required=True, help="folder with the published tables"
    )
    export_cmd.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )

    run_cmd = subparsers.add_parser("run", help="run one job")
    run_cmd.set_defaults(action=_run)
    run_cmd.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_cmd.add_argument("--data", required=True, help="folder with the input tables")
    run_cmd.add_argument(
        "--output", help="new Parquet folder for the result; default: show some rows"
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(action=_list_jobs)
    return parser


def _update(options: argparse.Namespace) -> None:
    spark = build_session()
    target = PublishedTables(spark, options.tables)
    refresher = Refresher(
        Tables(spark, options.data),
        target,
        [
            spec
            for name, spec in INDICATORS_BY_NAME.items()
            if name in (options.only or INDICATORS_BY_NAME)
        ],
        _resolve_area(options, target),
        options.anchored_names,
        widen=options.widen,
    )
    preview = not options.live
    if options.command == "refresh":
        result = refresher.refresh(options.release, preview=preview)
    elif options.command == "backfill":
        result = refresher.backfill(get_release_range(options.release), preview=preview)
    elif options.stepwise:
        refresher.catch_up_by_release().show(1000, truncate=False)
    else:
        result = refresher.catch_up(preview=preview)
    if preview:
        result.changes().show(truncate=False)
        for name in options.only or ():
            result.table(INDICATORS_BY_NAME[name]).show(truncate=False)


def _resolve_area(options: argparse.Namespace, target: PublishedTables) -> Area | None:
    if not options.county:
        return None
    existing_area = target.area() if options.widen else None
    place_prefixes = [
        *(existing_area.place_prefixes if existing_area else ()),
        *(options.place or ()),
    ]
    return Area(options.county[:2], options.county[2:], place_prefixes)


def _refresh_dashboards(options: argparse.Namespace) -> None:
    source = Tables(build_session(), options.data)
    target = DashboardTables(source.spark, options.tables)
    result = refresh_every_dashboard(
        source, target, options.release, preview=not options.live
    )
    result.groupBy("indicator").count().orderBy("indicator").show(truncate=False)
    if options.sheets:
        as_sheet_rows(target.history(), source.read("sheet_rows")).write.parquet(
            options.sheets
        )


def _consolidate(options: argparse.Namespace) -> None:
    source = Tables(build_session(), options.data)
    target = PublishedTables(source.spark, options.tables)
    result = consolidate(source, target, preview=not options.live)
    result.changes().show(truncate=False)
    for name in options.show or ():
        result.table(INDICATORS_BY_NAME[name]).show(truncate=False)


def _export(options: argparse.Namespace) -> None:
    published = PublishedTables(build_session(), options.tables)
    indicators = [
        indicator
        for indicator in INDICATORS_BY_NAME.values()
        if published.has(indicator)
    ]
    if not indicators:
        raise SystemExit(f"Nothing has been published in {options.tables}")
    export_csv(published.history(indicators), options.output, indicators)


def _run(options: argparse.Namespace) -> None:
    result = discover_jobs()[options.job](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
