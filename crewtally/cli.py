"""Run the bonus scheme's jobs and reports on Spark."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from typing import get_args

from crewtally.models.accrual import forecast_payouts
from crewtally.operators.daily import sort_newest_first
from crewtally.periods import Fortnight
from crewtally.plans.daily_run import TableUpdate, run_day
from crewtally.plans.daily_table import DailyBonusTable
from crewtally.plans.delivery import Gateway
from crewtally.plans.fortnight_close import (
    payouts_table,
    reconcile_payouts,
    store_charges,
    store_payouts,
    store_penalty_ledger,
)
from crewtally.plans.payroll import Payroll
from crewtally.plans.ticket_feed import ingest_feed
from crewtally.plans.transport import http_transport
from crewtally.policy import DEFAULT_POLICY, CollectiveGoals, Policy
from crewtally.queries.index import QUERIES, parse_parameters
from crewtally.session import build_session
from crewtally.sources.housekeeping import (
    open_table,
    register_table,
    list_superseded_paths,
)
from crewtally.sources.inputs import Sources
from crewtally.streaming.index import STREAMS

TOKEN_ENV_VAR = "CREWTALLY_GATEWAY_TOKEN"


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crewtally").setLevel(logging.INFO)
    options.run(options)


def _rebuild(options: argparse.Namespace) -> None:
    """Rebuild the stored daily bonus table."""
    sources = _load_sources(options)
    catalog_name = options.register_as
    daily_table = DailyBonusTable(
        sources, options.warehouse, options.policy, catalog_name=catalog_name
    )
    if options.incremental:
        daily_table.catch_up()
    else:
        daily_table.rebuild()


def _show(options: argparse.Namespace) -> None:
    """Show stored daily bonus rows, newest date first."""
    daily_table = DailyBonusTable(_load_sources(options), options.warehouse)
    sort_newest_first(daily_table.read(options.first, options.last)).show(options.rows)


def _daily_run(options: argparse.Namespace) -> None:
    """Build a day's messages and preview them; send them only with --send-to."""
    gateway = None
    if options.send_to:
        gateway = Gateway(
            http_transport(options.send_to, lambda: os.environ[TOKEN_ENV_VAR])
        )
    run_day(
        _load_sources(options),
        options.warehouse,
        datetime.now(UTC),
        lag_days=options.lag_days,
        date_override=options.date,
        preview=options.preview,
        send=gateway is not None,
        gateway=gateway,
        concurrency=options.concurrency,
        retry_failed=options.retry_failed,
        daily_table=options.daily_table,
        basis=options.basis,
        write_outbox=options.outbox,
        policy=options.policy,
    ).show()


def _settle(options: argparse.Namespace) -> None:
    """Close fortnights from the stored daily table: write their penalty ledger and payouts."""
    sources = _load_sources(options)
    warehouse = options.warehouse
    fortnights = options.fortnight
    date_range = (min(fortnights).first, max(fortnights).last) if fortnights else ()
    daily_bonus = DailyBonusTable(sources, warehouse).read(*date_range)
    goals = CollectiveGoals(options.min_sla_share, options.min_recovery_rate)
    if options.review:
        corrections = reconcile_payouts(
            daily_bonus, sources, warehouse, goals, fortnights, options.policy
        )
        corrections.write.parquet(options.review)
        return
    store_penalty_ledger(daily_bonus, sources, warehouse, fortnights, options.policy)
    payouts = store_payouts(
        daily_bonus, sources, warehouse, goals, fortnights, options.policy
    )
    payouts.read().groupBy("fortnight").sum("gross", "payout").orderBy(
        "fortnight"
    ).show()


def _payroll(options: argparse.Namespace) -> None:
    """Close months from the stored payouts: write the payroll export and withheld pay."""
    sources = _load_sources(options)
    payroll = Payroll(sources.spark, options.warehouse)
    payouts = payouts_table(sources.spark, options.warehouse).read()
    payroll.close(payouts, sources.employees, options.month, options.policy)
    payroll.read().groupBy("month", "status").sum("amount").orderBy(
        "month", "status"
    ).show()


def _allocate_costs(options: argparse.Namespace) -> None:
    """Allocate the stored payouts to the branches whose tickets earned them."""
    sources = _load_sources(options)
    warehouse = options.warehouse
    payouts = payouts_table(sources.spark, warehouse).read()
    charges = store_charges(
        payouts, sources, warehouse, options.fortnight, options.policy
    )
    charges.read().groupBy("fortnight").sum("charge").orderBy("fortnight").show()


def _accrue(options: argparse.Namespace) -> None:
    """Forecast a fortnight's final cost from the data available as of a date within it."""
    goals = CollectiveGoals(options.min_sla_share, options.min_recovery_rate)
    forecast = forecast_payouts(
        _load_sources(options), options.date, goals, options.policy
    )
    forecast.groupBy("fortnight").sum("payout_so_far", "forecast_payout").show()


def _register(options: argparse.Namespace) -> None:
    """Register a stored table in the catalog, where it stays readable during writes."""
    register_table(open_table(build_session(), options.table), options.name)


def _list_superseded_files(options: argparse.Namespace) -> None:
    """List the files and folders that a stored table no longer needs. Nothing is removed."""
    for path in list_superseded_paths(open_table(build_session(), options.table)):
        print(path)


def _ingest_feed(options: argparse.Namespace) -> None:
    """Archive the feed's new messages, and merge them into the stored tickets."""
    ingest_feed(_load_sources(options), options.warehouse, options.batches)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job: at an interval with --every, or else until it has caught up."""
    job = STREAMS[options.name](
        _load_sources(options), options.warehouse, options.policy
    )
    job.start(options.every).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    """Run a predefined query, and show its first rows or write the full result to a new folder."""
    try:
        parameters = parse_parameters(options.name, options.set)
    except ValueError as error:
        raise SystemExit(f"crewtally query: {error}") from error
    result = QUERIES[options.name](build_session(), options.data, **parameters)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list_queries(options: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name:28} {query.__doc__.splitlines()[0]}")


def _load_sources(options: argparse.Namespace) -> Sources:
    if options.database:
        return Sources.in_catalog(build_session(), options.database)
    return Sources.in_folder(build_session(), options.data)


def _load_policy(path: str) -> Policy:
    try:
        return Policy.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crewtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    tables_parser = argparse.ArgumentParser(add_help=False)
    input_group = tables_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--data", help="folder of the input tables, as <name>.parquet"
    )
    input_group.add_argument("--database", help="catalog database of the input tables")
    tables_parser.add_argument(
        "--warehouse", required=True, help="folder of the output tables"
    )
    tables_parser.add_argument(
        "--policy",
        type=_load_policy,
        default=DEFAULT_POLICY,
        help="JSON file of changed rules",
    )

    goals_parser = argparse.ArgumentParser(add_help=False)
    goals_parser.add_argument("--min-sla-share", type=float, required=True)
    goals_parser.add_argument("--min-recovery-rate", type=float, required=True)

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command("rebuild", _rebuild, tables_parser)
    add_arg(
        "--incremental", action="store_true", help="only the dates whose inputs changed"
    )
    add_arg(
        "--register-as",
        metavar="TABLE",
        help="a catalog name to keep it readable under",
    )

    add_arg = add_command("show", _show, tables_parser)
    add_arg(
        "first",
        type=date.fromisoformat,
        help="the first business date, or the only one",
    )
    add_arg("last", type=date.fromisoformat, nargs="?", help="the last business date")
    add_arg("--rows", type=int, default=20)

    add_arg = add_command("daily-run", _daily_run, tables_parser)
    add_arg(
        "--date", help="report on this date (yyyy-MM-dd) instead of today minus the lag"
    )
    add_arg("--lag-days", type=int, default=2)
    add_arg("--preview", type=int, default=3, help="how many messages to log")
    add_arg(
        "--basis", choices=("net", "gross"), default="net", help="what penalties take"
    )
    add_arg(
        "--daily-table",
        choices=get_args(TableUpdate),
        default="rebuild",
        help="rebuild it, refresh only the fortnight to date, or use the stored one as it stands",
    )
    add_arg(
        "--outbox",
        action="store_true",
        help="also write the messages as JSON documents",
    )
    add_arg(
        "--send-to", metavar="URL", help=f"the gateway; executors need ${TOKEN_ENV_VAR}"
    )
    add_arg(
        "--concurrency", type=int, default=5, help="how many messages to send at a time"
    )
    add_arg(
        "--retry-failed",
        action="store_true",
        help="also send what failed in earlier runs",
    )

    add_arg = add_command("settle", _settle, tables_parser, goals_parser)
    add_arg(
        "--fortnight",
        type=Fortnight.parse,
        action="append",
        help="as 2025-08-Q1; default all",
    )
    add_arg(
        "--review",
        metavar="FOLDER",
        help="only write what would change, to this new folder",
    )

    add_arg = add_command("payroll", _payroll, tables_parser)
    add_arg("--month", action="append", help="as 2025-08; default all")

    add_arg = add_command("charge", _allocate_costs, tables_parser)
    add_arg(
        "--fortnight",
        type=Fortnight.parse,
        action="append",
        help="as 2025-08-Q1; default all",
    )

    add_arg = add_command("accrue", _accrue, tables_parser, goals_parser)
    add_arg(
        "date", type=date.fromisoformat, help="the last date whose rows count as known"
    )

    add_arg = add_command("register", _register)
    add_arg("table", metavar="FOLDER", help="such as <warehouse>/payroll")
    add_arg("name", help="such as bonus.payroll")

    add_arg = add_command("superseded", _list_superseded_files)
    add_arg("table", metavar="FOLDER", help="such as <warehouse>/daily_bonus")

    add_arg = add_command("feed", _ingest_feed, tables_parser)
    add_arg(
        "--batches", type=int, default=1, help="how many merges to spread the feed over"
    )

    add_arg = add_command("stream", _stream, tables_parser)
    add_arg("name", choices=sorted(STREAMS))
    add_arg("--every", metavar="INTERVAL", help="such as '5 minutes'")

    add_arg = add_command("query", _query)
    add_arg(
        "name", choices=sorted(QUERIES), metavar="NAME", help="see the list command"
    )
    add_arg(
        "--data", required=True, help="folder of the input tables, as <name>.parquet"
    )
    add_arg(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a query's parameter",
    )
    add_arg("--output", help="a folder that does not exist yet")

    add_command("list", _list_queries)
    return parser
