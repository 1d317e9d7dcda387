"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from tallymill.functions.dates import DateRange
from tallymill.functions.ledger import APP_ID_COL
from tallymill.functions.money import cast_amounts_to_double
from tallymill.operators.settlement import PayerAccount
from tallymill.plans.cycle import backfill_and_publish_week
from tallymill.plans.daily import INPUT_TABLES, DailyJob
from tallymill.plans.loading import IncrementalLedger
from tallymill.plans.restatement import restate
from tallymill.plans.weekly import (
    DailyResults,
    ReportPublisher,
    IncompleteWeekError,
    run_weekly_report,
)
from tallymill.policy import DEFAULT_POLICY, Policy
from tallymill.queries.catalog import Query, get_all_queries
from tallymill.session import build_session
from tallymill.sources.documents import write_csv
from tallymill.sources.inputs import Inputs
from tallymill.sources.loads import TARGET_FILE_BYTES
from tallymill.sources.warehouse import Warehouse

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    try:
        options.run(options)
    except (ValueError, FileNotFoundError, IncompleteWeekError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Options], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(
        name: str, handler: Callable[[Options], None], *date_args: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.set_defaults(allow_gap=False)
        for date_arg in date_args:
            subparser.add_argument(
                date_arg, type=date.fromisoformat, help="as YYYY-MM-DD"
            )
        subparser.add_argument("--inputs", required=True, help="folder of input tables")
        subparser.add_argument(
            "--warehouse", required=True, help="folder of the daily tables"
        )
        subparser.add_argument(
            "--ledger", help="path of the transfers, if not among the inputs"
        )
        subparser.add_argument(
            "--policy", help="TOML file that overrides rules of the programme"
        )
        return subparser

    add_job("import-history", _run_import_history)
    for daily_parser in (
        add_job("daily", _run_daily, "date"),
        add_job("backfill", _run_backfill, "first", "last"),
    ):
        daily_parser.add_argument(
            "--allow-gap",
            action="store_true",
            help="run even if the previous date isn't booked",
        )
    add_job("restate", _run_restate, "first", "last").add_argument(
        "--copy",
        required=True,
        help="folder for the restated warehouse and the adjustments",
    )
    weekly_parser = add_job("weekly", _run_weekly, "date")
    weekly_parser.add_argument(
        "--reports", required=True, help="folder to publish under"
    )
    weekly_parser.add_argument(
        "--sequence",
        required=True,
        type=int,
        help="the treasury's latest sequence number",
    )
    weekly_parser.add_argument(
        "--envelopes", action="store_true", help="also write transaction files"
    )
    weekly_parser.add_argument(
        "--address", help="the treasury's network address, for those files"
    )
    source_group = weekly_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--imported",
        action="store_true",
        help="report a week from before the warehouse, measured from the ledger",
    )
    source_group.add_argument(
        "--backfill-from",
        type=date.fromisoformat,
        metavar="DATE",
        help="first compute the unfinished dates from this one through the end of the week",
    )

    load_parser = add_command("load", _run_load)
    compact_parser = add_command("compact", _run_compact)
    for store_parser in (load_parser, compact_parser):
        store_parser.add_argument(
            "--store", required=True, help="folder of the stored ledger"
        )
    load_parser.add_argument("--inputs", required=True, help="folder of input tables")
    compact_parser.add_argument(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="target size of merged files",
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see `list`"
    )
    query_parser.add_argument("--inputs", required=True, help="folder of input tables")
    query_parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a setting shown by `list`, such as a date or the `root` folder for its tables",
    )
    add_command("list", _list_queries)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_job(options: Options, warehouse_root: str | None = None) -> DailyJob:
    policy = Policy.from_toml(options.policy) if options.policy else DEFAULT_POLICY
    spark = _get_spark_session()
    path_overrides = {"transfers": options.ledger} if options.ledger else {}
    inputs = Inputs(spark, options.inputs, **path_overrides)
    return DailyJob(
        inputs, Warehouse(spark, warehouse_root or options.warehouse, policy), policy
    )


def _build_validated_job(options: Options, start_date: date) -> DailyJob:
    job = _build_job(options)
    job.policy.require_before_horizon(start_date)
    job.inputs.check(*INPUT_TABLES)
    if not options.allow_gap:
        job.require_no_gap(start_date)
    return job


def _run_import_history(options: Options) -> None:
    """Initialize a warehouse from historical payouts."""
    job = _build_job(options)
    job.inputs.check("payout_history")
    job.warehouse.import_payouts(job.inputs.payout_history)


def _run_daily(options: Options) -> None:
    """Compute or recompute one date."""
    _build_validated_job(options, options.date).run_day(options.date)


def _run_backfill(options: Options) -> None:
    """Backfill a date range in order, resuming from the first incomplete date."""
    _build_validated_job(options, options.first).backfill(
        DateRange(options.first, options.last)
    )


def _run_restate(options: Options) -> None:
    """Recompute booked dates in a copy of the warehouse and write per-app adjustments."""
    warehouse = _build_job(options).warehouse
    warehouse.require_closed_before(options.last + timedelta(days=1))
    booked_df = warehouse.payouts.read()
    adjustments_df = restate(
        _build_job(options, options.copy),
        booked_df,
        DateRange(options.first, options.last),
    )
    write_csv(
        cast_amounts_to_double(adjustments_df),
        f"{options.copy}/adjustments",
        order=APP_ID_COL,
    )


def _run_weekly(options: Options) -> None:
    """Publish the report and payments for the week that began three weeks before the given date."""
    job = _build_job(options)
    publisher = ReportPublisher(
        job.inputs.spark, options.reports, options.date, job.policy, options.envelopes
    )
    account = PayerAccount(
        job.policy.treasury_wallet, options.sequence, options.address
    )
    if options.backfill_from:
        start_date = options.backfill_from
        backfill_and_publish_week(
            _build_validated_job(options, start_date), start_date, publisher, account
        )
        return
    if options.imported:
        daily_results = DailyResults.from_ledger(job.inputs, publisher.week, job.policy)
    else:
        daily_results = DailyResults.from_warehouse(job.warehouse, publisher.week)
    run_weekly_report(job.inputs, daily_results, publisher, account)


def _run_load(options: Options) -> None:
    """Load full days of incoming transfers into the stored ledger, unless already loaded."""
    inputs = Inputs(_get_spark_session(), options.inputs)
    inputs.check("transfers")
    IncrementalLedger(inputs.spark, options.store).load(inputs.transfers)


def _run_compact(options: Options) -> None:
    """Compact each fragmented date partition of the stored ledger."""
    compacted_dates = IncrementalLedger(_get_spark_session(), options.store).compact(
        options.file_mb << 20
    )
    print(f"merged {len(compacted_dates)} dates")


def _get_param_parsers(query: Query) -> dict[str, Callable[[str], object]]:
    """Map each query parameter that can be set from the command line to its string parser."""
    parsers_by_type = {"date": date.fromisoformat, "int": int, "str | None": str}
    parameters = inspect.signature(query).parameters.values()
    return {
        p.name: parsers_by_type[p.annotation]
        for p in parameters
        if p.annotation in parsers_by_type
    }


def _run_query(options: Options) -> None:
    """Run a predefined query."""
    query = get_all_queries()[options.name]
    param_parsers = _get_param_parsers(query)
    kwargs = {}
    for key, _, raw_value in (setting.partition("=") for setting in options.set):
        if key not in param_parsers:
            raise ValueError(f"{options.name} has no setting {key}")
        kwargs[key] = param_parsers[key](raw_value)
    result_df = query(_get_spark_session(), options.inputs, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_queries(_: Options) -> None:
    """List the predefined queries and their parameters."""
    for name, query in get_all_queries().items():
        print(f"{name}({', '.join(_get_param_parsers(query))}): {query.__doc__}")
