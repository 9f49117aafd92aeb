"""Command-line interface: `python -m amberline COMMAND --input FOLDER --state FOLDER`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import get_args

from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from amberline.functions import times
from amberline.operators import catalog
from amberline.operators.summary import execution_totals
from amberline.plans import (
    archive,
    days,
    maintenance,
    named_run,
    quality_run,
    replay,
    reruns,
)
from amberline.plans.quality_run import RunOptions
from amberline.plans.reconciliation import run_daily_reconciliation, run_invariant_audit
from amberline.queries import (
    audits,
    data_checks,
    learning,
    reports,
    rules,
    runs,
    streams,
    upkeep,
)
from amberline.session import build_session
from amberline.sources import schemas
from amberline.sources.json_records import read_result_records
from amberline.sources.monitored import (
    BANK_TABLES,
    monitored_session,
    named_session,
    get_table_paths,
)
from amberline.sources.named import NamedStore
from amberline.sources.store import Store
from amberline.sources.tables import Table
from amberline.streaming import refreshes
from amberline.streaming.postings import UNMATCHED_POSTINGS
from amberline.streaming.results import RED_ALERTS, SCHEMA_HEALTH

QUERIES = {
    name: function
    for module in (runs, rules, upkeep, audits, reports, data_checks, streams, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

MONITOR_TABLES = {
    table.name: table
    for table in (*vars(schemas).values(), *archive.ARCHIVES.values())
    if isinstance(table, Table)
}

# Exit code for an audit that completed with failed checks, to distinguish it from a crash.
EXIT_CHECKS_FAILED = 3

Command = Callable[[Store, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not (args.input or args.database):
        parser.error("give --input, --database or both")
    if args.database and not args.state:
        parser.error("--database needs --state")
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", stream=sys.stderr
    )
    logging.getLogger("amberline").setLevel(logging.INFO)
    # Rule SQL failures are already logged on one line; PySpark would repeat each with a stack trace.
    PySparkLogger.getLogger("SQLQueryContextLogger").disabled = True
    return args.command(_open_store(args), args) or 0


def _open_store(args: argparse.Namespace) -> Store:
    if not args.database:
        return Store(build_session(), args.input, args.state)
    history_tables = [table.name for table in schemas.HISTORIES]
    tables = (
        history_tables
        if args.input
        else [*named_run.INTERNAL_TABLES, schemas.REFRESH_EVENTS.name]
    )
    qualified_names = named_run.qualify_table_names(args.database, tables)
    return NamedStore(build_session(), qualified_names, args.state, args.input).open()


def _open_monitored(store: Store, args: argparse.Namespace) -> SparkSession:
    if args.monitor_catalog:
        return store.spark
    if not args.input:
        return named_session(
            store.spark, named_run.qualify_table_names(args.database, args.monitor)
        )
    return monitored_session(store.spark, store.input_dir, args.monitor)


def _run_options(args: argparse.Namespace) -> RunOptions:
    make_options = partial(RunOptions, time_limit=args.time_limit)
    if args.monitor_catalog:
        return make_options()
    if not args.input:
        return make_options(
            names=named_run.qualify_table_names(args.database, args.monitor)
        )
    return make_options(get_table_paths(args.input, args.monitor))


def _start(
    job: Callable[..., DataFrame], store: Store, args: argparse.Namespace
) -> DataFrame:
    return job(
        store, partial(_open_monitored, store, args), args.date, _run_options(args)
    )


def _run(store: Store, args: argparse.Namespace) -> None:
    """Check tables that were refreshed today and are still pending. Intended to run hourly."""
    if not args.input:
        store.rewrite(schemas.RULES, catalog.normalize)
    execution_totals(_start(quality_run.scheduled_run, store, args)).show()


def _run_all(store: Store, args: argparse.Namespace) -> None:
    """Run all active rules, pending or not. Intended to run after each incremental load."""
    _start(reruns.check_all_rules, store, args).groupBy(
        "result_rag", "error_code"
    ).count().show()


def _retry(store: Store, args: argparse.Namespace) -> None:
    """Retry rules that failed today on processed tables and recompute those tables' health."""
    _start(reruns.retry_failed, store, args).groupBy(
        "result_rag", "error_code"
    ).count().show()


def _watch(store: Store, args: argparse.Namespace) -> None:
    """Check each table as soon as its refresh event arrives."""
    events_df = store.stream_input(schemas.REFRESH_EVENTS, streams.FILES_PER_BATCH)
    session_factory = partial(_open_monitored, store, args)
    watch_args = (
        events_df,
        store,
        session_factory,
        args.date,
        args.every,
        _run_options(args),
    )
    if args.every:
        refreshes.run_watch_loop(*watch_args)
    else:
        refreshes.start_day_watch(*watch_args).awaitTermination()


def _operate(store: Store, args: argparse.Namespace) -> None:
    """Run the daily cycle continuously: open each day, check its refreshed tables and close it."""
    session_factory = partial(_open_monitored, store, args)
    checks_df = days.operate(
        store, session_factory, args.date, args.until, options=_run_options(args)
    )
    checks_df.groupBy("snapshot_date").count().orderBy("snapshot_date").show()


def _close_day(store: Store, args: argparse.Namespace) -> None:
    """Reset the processed flags for the next day and register tables that now have rules."""
    days.start_new_day(store, args.date).groupBy("merge_action").count().show()


def _reconcile(store: Store, args: argparse.Namespace) -> int:
    """Run the six daily reconciliation checks."""
    results_df = run_daily_reconciliation(store.snapshot(), args.date)
    return _report_check_results(
        results_df, "is_match", "{left_count} against {right_count}"
    )


def _audit(store: Store, args: argparse.Namespace) -> int:
    """Validate all stored history against the fourteen grade invariants."""
    results_df = run_invariant_audit(store.snapshot())
    return _report_check_results(results_df, "passed", "{violations} violations")


def _replay(store: Store, args: argparse.Namespace) -> None:
    """Backfill all active rules over a past date range, overwriting the results for that range."""
    results_df = replay.replay(
        store, _open_monitored(store, args), args.first_date, args.last_date
    )
    results_df.groupBy("snapshot_date").count().orderBy("snapshot_date").show()


def _load(store: Store, args: argparse.Namespace) -> None:
    """Atomically append result records from JSON Lines files to the history."""
    maintenance.load_results(
        store, read_result_records(store.spark, args.records)
    ).show()


def _consolidate(store: Store, args: argparse.Namespace) -> None:
    """Compact the directories written by runs and streams. Intended to run weekly or monthly."""
    maintenance.compact_tables(store)
    with store.change() as transaction:
        for update_log in (
            refreshes.DAILY_REFRESHES,
            UNMATCHED_POSTINGS,
            SCHEMA_HEALTH,
            RED_ALERTS,
        ):
            update_log.compact(transaction)


def _query(store: Store, args: argparse.Namespace) -> None:
    """Run any job or report by name, and show or write its rows."""
    options = {
        param.name: getattr(args, param.name)
        for param in _get_keyword_only_params(args.function)
    }
    if args.state:
        options["state_dir"] = args.state
    result_df = args.function(store.spark, args.input, **options)
    store.published()
    _show_or_write(result_df, args)


def _export(store: Store, args: argparse.Namespace) -> None:
    """Show or write the current contents of one of the monitor's internal tables."""
    df = store.read(MONITOR_TABLES[args.table])
    _show_or_write(df.filter(args.where) if args.where else df, args)


def _show_or_write(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        df.show(args.show, truncate=False)


def _report_check_results(
    results_df: DataFrame, passed_col: str, details_template: str
) -> int:
    rows = results_df.collect()
    for row in rows:
        label = "pass" if row[passed_col] else "FAIL"
        print(f"{label}  {row.check_name}: {details_template.format(**row.asDict())}")
    return 0 if all(row[passed_col] for row in rows) else EXIT_CHECKS_FAILED


def _get_keyword_only_params(function: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(function).parameters.values()
    return [param for param in params if param.kind is param.KEYWORD_ONLY]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "amberline", description="A data-quality monitor on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *, writes_state: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _add_input_args(subparser, required=False)
        _add_state_args(subparser, required=writes_state)
        return subparser

    run = add_command("run", _run)
    watch = add_command("watch", _watch)
    close_day = add_command("close-day", _close_day)
    reconcile = add_command("reconcile", _reconcile, writes_state=False)
    add_command("audit", _audit, writes_state=False)
    operate = add_command("operate", _operate)
    replay_parser = add_command("replay", _replay)
    run_all = add_command("run-all", _run_all)
    retry = add_command("retry", _retry)
    add_command("load", _load).add_argument(
        "records", help="a JSON lines file, or a folder of them"
    )
    add_command("consolidate", _consolidate)
    export = add_command("export", _export, writes_state=False)
    export.add_argument("table", choices=MONITOR_TABLES)
    export.add_argument("--where", help="a SQL condition that the rows must meet")
    _add_output_args(export)

    today = times.utc_today()
    for subparser in (run, run_all, retry, watch, operate, close_day, reconcile):
        subparser.add_argument(
            "--date",
            type=date.fromisoformat,
            default=today,
            help="default: today in UTC",
        )
    for subparser in (run, run_all, retry, watch, operate):
        _add_monitor_args(subparser)
        subparser.add_argument(
            "--time-limit",
            type=float,
            metavar="SECONDS",
            help="for rules without their own; 'inf' stops none, but times each on its own",
        )
    _add_monitor_args(replay_parser)
    watch.add_argument(
        "--every", help="keep running, and look for notices this often: '1 minute'"
    )
    operate.add_argument(
        "--until", type=date.fromisoformat, help="the last day; default: none"
    )
    replay_parser.add_argument("first_date", type=date.fromisoformat)
    replay_parser.add_argument("last_date", type=date.fromisoformat)
    _add_query_subparsers(
        subparsers.add_parser("query", help=_query.__doc__, description=_query.__doc__)
    )
    return parser


def _add_input_args(parser: argparse.ArgumentParser, *, required: bool = True) -> None:
    parser.add_argument(
        "--input", required=required, help="the folder of input tables; only read"
    )
    parser.add_argument(
        "--database",
        help="the database in which SQL finds the histories; without --input, all tables are there",
    )


def _add_state_args(parser: argparse.ArgumentParser, *, required: bool) -> None:
    parser.add_argument(
        "--state", required=required, help="the folder of the monitor's own state"
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="write all rows to this new folder")
    parser.add_argument(
        "--format", choices=["parquet", "json", "csv"], default="parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def _add_monitor_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--monitor",
        nargs="+",
        default=list(BANK_TABLES),
        metavar="TABLE",
        help="the tables of the input folder that rule SQL may read",
    )
    group.add_argument(
        "--monitor-catalog",
        action="store_true",
        help="let rule SQL read the tables of Spark's own catalog instead",
    )


def _add_query_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(command=_query, function=function, state=None)
        _add_input_args(subparser)
        if "state_dir" in inspect.signature(function).parameters:
            _add_state_args(subparser, required=False)
        for param in _get_keyword_only_params(function):
            _add_option(subparser, param)
        _add_output_args(subparser)


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    param_type, *_ = get_args(param.annotation) or [param.annotation]
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    default = (
        times.utc_today() if param.name in ("run_date", "last_date") else param.default
    )
    parse = date.fromisoformat if param_type is date else param_type
    parser.add_argument(flag, type=parse, default=default, help="default: %(default)s")
