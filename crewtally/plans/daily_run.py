"""Entry point for the daily pipeline, from raw tables to message delivery."""

import logging
from datetime import date, datetime
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.operators.notifications import (
    DEFAULT_CHANNEL,
    EVENT_COLUMNS,
    event_preview,
    notification_events,
)
from crewtally.operators.penalties import Basis, penalty_summary
from crewtally.periods import choose_report_date
from crewtally.plans.daily_report import DailyReport
from crewtally.plans.daily_table import DailyBonusTable
from crewtally.plans.delivery import WAVE_SIZE, Delivery, Gateway, summarise_delivery
from crewtally.plans.outbox import Outbox
from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.sources.inputs import Sources
from crewtally.sources.scratch import materialize

logger = logging.getLogger(__name__)

TableUpdate = Literal["rebuild", "refresh", "stored"]


def run_day(
    sources: Sources,
    warehouse: str,
    now: datetime,
    *,
    lag_days: int = 2,
    date_override: str | None = None,
    preview: int = 3,
    write_outbox: bool = False,
    send: bool = False,
    gateway: Gateway | None = None,
    concurrency: int = 5,
    retry_failed: bool = False,
    merge_copies: bool = False,
    wave_size: int = WAVE_SIZE,
    max_waves: int | None = None,
    daily_table: TableUpdate = "rebuild",
    basis: Basis = "net",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Update the daily table, build one date's messages, log a preview, and optionally send them.

    The report date is ``date_override`` if valid, otherwise the local date at ``now`` minus
    ``lag_days``. ``daily_table`` selects whether to ``rebuild`` the table first, ``refresh`` only
    the dates that the messages depend on, or use the ``stored`` table as is.

    An error in any stage fails the run, and ``max_waves`` stops it early. A rerun sends only the
    pending events; resume from the ``stored`` table, or late-arriving tickets will trigger
    corrected messages. ``retry_failed`` also resends failed events, e.g. after a gateway outage.
    ``merge_copies`` deduplicates events on ``EVENT_COLUMNS`` so that each is sent once.

    Returns one row of counts. If the statement is empty, the run exits early and all counts are 0.
    """
    if send and gateway is None:
        raise ValueError("sending needs a gateway")
    if daily_table not in get_args(TableUpdate):
        raise ValueError(f"daily_table must be one of {get_args(TableUpdate)}")
    report_date = choose_report_date(now, lag_days, policy.time_zone, date_override)
    logger.info("Reporting on %s", report_date)

    daily = DailyBonusTable(sources, warehouse, policy)
    report = DailyReport(daily, report_date, basis)
    if daily_table == "rebuild":
        daily.rebuild()
    elif daily_table == "refresh":
        daily.refresh(report.fortnight_to_date)

    empty_df = sources.spark.range(0).selectExpr("id AS worker_id", "false AS ok")
    losses = materialize(penalty_summary(report.ledger()))
    # Before deduplication, there is one event per statement row.
    statement = events = materialize(notification_events(report.statement(), losses))
    if statement.isEmpty():
        logger.warning("Nobody has a bonus row to be told about for %s", report_date)
        return summarise_run(
            report_date, statement, losses=empty_df, events=empty_df, results=empty_df
        )

    if merge_copies:
        events = materialize(
            events.groupBy(*EVENT_COLUMNS).agg(
                *alias_columns(full_name="min(full_name)")
            )
        )
    for event in event_preview(events, preview).collect():
        logger.info("Preview: %s", event.asDict())
    if write_outbox:
        channel = gateway.channel if gateway else DEFAULT_CHANNEL
        Outbox(sources.spark, warehouse, report_date, channel).write(events, now)
    if not send:
        return summarise_run(report_date, statement, losses, events, results=empty_df)

    delivery = Delivery(sources.spark, warehouse, report_date)
    if retry_failed:
        delivery.reopen_failures()
    send_options = {
        "concurrency": concurrency,
        "wave_size": wave_size,
        "max_waves": max_waves,
    }
    delivery.run(events, gateway, now, send=True, **send_options)
    results = delivery.results_of(events, gateway.channel)
    return summarise_run(report_date, statement, losses, events, results)


def summarise_run(
    report_date: date,
    statement: DataFrame,
    losses: DataFrame,
    events: DataFrame,
    results: DataFrame,
) -> DataFrame:
    """Return a single row with the output counts of each pipeline stage."""
    counts = alias_columns(
        report_date=F.lit(report_date),
        statement_rows=statement.selectExpr("count(*)").scalar(),
        penalised_workers=losses.selectExpr("count(DISTINCT worker_id)").scalar(),
        events_built=events.selectExpr("count(*)").scalar(),
    )
    return summarise_delivery(results).select(*counts, "*")
