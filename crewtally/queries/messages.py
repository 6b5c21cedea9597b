"""Queries for the daily statement, its notifications and their delivery.

When ``warehouse`` is given, its daily bonus table is read as is and never rebuilt.
Simulated deliveries always write to a new folder, because their results would make a real run
skip those messages.
"""

import math
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from crewtally.operators import notifications, statements
from crewtally.operators.penalties import Basis
from crewtally.plans.daily_report import DailyReport
from crewtally.plans.daily_run import run_day
from crewtally.plans.daily_table import DailyBonusTable
from crewtally.plans.delivery import Delivery, Gateway
from crewtally.plans.outbox import Outbox
from crewtally.policy import Policy
from crewtally.queries.common import (
    cast_decimals_to_double,
    open_sources,
    resolve_output_folder,
    get_or_build_daily_table,
    load_daily_report,
)
from crewtally.queries.defaults import (
    EVENT_TIME,
    FIRST_LOAD_END,
    REPORT_DATE,
    RUN_START,
    TARGET_POLICIES,
)
from crewtally.sources.scratch import materialize, new_scratch_path

_RUN_COUNTS = ["report_date", "statement_rows", "penalised_workers", "events_built"]


def eligible_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active field staff, who are eligible for bonus notifications."""
    return statements.filter_eligible_employees(open_sources(spark, data_dir).employees)


def daily_statement(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Return one day's bonus rows for active field staff.

    Rows include time clock flags, contact details and display text.
    """
    daily_table = get_or_build_daily_table(
        open_sources(spark, data_dir), warehouse, [report_date]
    )
    statement = DailyReport(daily_table, report_date).statement()
    return statements.sort_statement(cast_decimals_to_double(statement))


def notification_events(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    basis: Basis = "net",
    warehouse: str | None = None,
) -> DataFrame:
    """Return the payload of each worker's daily notification."""
    report = load_daily_report(
        open_sources(spark, data_dir), report_date, warehouse, basis
    )
    return report.events().selectExpr(*notifications.EVENT_COLUMNS)


def event_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    size: int = 3,
    basis: Basis = "net",
    warehouse: str | None = None,
) -> DataFrame:
    """Return the first ``size`` events as a flat table for review before sending."""
    report = load_daily_report(
        open_sources(spark, data_dir), report_date, warehouse, basis
    )
    return notifications.event_preview(report.events(), size)


def rendered_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    template: str = notifications.DEFAULT_TEMPLATE,
    basis: Basis = "net",
    warehouse: str | None = None,
) -> DataFrame:
    """Render each message with the e-mail template, HTML-escaping its values."""
    report = load_daily_report(
        open_sources(spark, data_dir), report_date, warehouse, basis
    )
    return notifications.rendered_messages(report.events(), template)


def notification_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    event_time: datetime = EVENT_TIME,
    channel: notifications.Channel = notifications.DEFAULT_CHANNEL,
    basis: Basis = "net",
    warehouse: str | None = None,
) -> DataFrame:
    """Write the day's messages to the outbox in the gateway's format, and read them back."""
    report = load_daily_report(
        open_sources(spark, data_dir), report_date, warehouse, basis
    )
    outbox = Outbox(
        spark, resolve_output_folder(spark, warehouse), report_date, channel
    )
    outbox.write(report.events(), event_time)
    return outbox.read()


def notification_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    basis: Basis = "net",
    warehouse: str | None = None,
) -> DataFrame:
    """Simulate the day's delivery, including retries, using the gateway replies table."""
    sources = open_sources(spark, data_dir)
    results_folder = new_scratch_path(spark)
    events = load_daily_report(sources, report_date, warehouse, basis).events()
    delivery = Delivery(spark, results_folder, report_date)
    delivery.run(
        events, Gateway.rehearsal(sources.gateway_replies), EVENT_TIME, send=True
    )
    return delivery.results().drop("event_key", "body", "report_date")


def delivery_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    basis: Basis = "net",
    warehouse: str | None = None,
) -> DataFrame:
    """Simulate a restart: deliver half of the distinct events, resume to completion, then rerun."""
    sources = open_sources(spark, data_dir)
    results_folder = new_scratch_path(spark)
    events = load_daily_report(sources, report_date, warehouse, basis).events()
    events = materialize(events.selectExpr(*notifications.EVENT_COLUMNS).distinct())
    gateway = Gateway.rehearsal(sources.gateway_replies)
    half_count = max(math.ceil(events.count() / 2), 1)
    for limits in ({"wave_size": half_count, "max_waves": 1}, {}, {}):
        delivery = Delivery(spark, results_folder, report_date)
        delivery.run(events, gateway, EVENT_TIME, send=True, **limits)
    return delivery.results().select(
        "event_key", "employee_id", "worker_id", "ok", "attempts"
    )


def daily_run_dry(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = RUN_START,
    date_override: str | None = "2025-08-32",
    warehouse: str | None = None,
) -> DataFrame:
    """Run the daily pipeline without sending messages.

    The default ``date_override`` is invalid, so the date is derived from the reporting lag.
    """
    sources = open_sources(spark, data_dir)
    warehouse = resolve_output_folder(spark, warehouse)
    counts = run_day(sources, warehouse, now, date_override=date_override)
    return counts.select(*_RUN_COUNTS, "events_sent")


def daily_run_send(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = RUN_START,
    date_override: str | None = "2025-08-15",
) -> DataFrame:
    """Run the daily pipeline end to end, simulating delivery with the gateway replies table."""
    sources = open_sources(spark, data_dir)
    gateway = Gateway.rehearsal(sources.gateway_replies)
    counts = run_day(
        sources,
        new_scratch_path(spark),
        now,
        date_override=date_override,
        send=True,
        gateway=gateway,
    )
    return counts.select(*_RUN_COUNTS, "successes", "failures", "success_pct")


def daily_run_stored(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    basis: Basis = "gross",
    table_policy: Policy = TARGET_POLICIES["harder"],
    first_load_end: datetime = FIRST_LOAD_END,
    stop_after: int = 5,
) -> DataFrame:
    """Simulate a daily run from a stored table, interrupted and resumed after late tickets arrive.

    A separate job builds the table with ``table_policy``, which is not passed to either run.
    The first run stops after about ``stop_after`` messages.
    """
    latest_sources = open_sources(spark, data_dir)
    warehouse = new_scratch_path(spark)
    initial_sources = latest_sources.before_load(first_load_end)
    DailyBonusTable(initial_sources, warehouse, table_policy).rebuild()

    gateway = Gateway.rehearsal(latest_sources.gateway_replies)
    for sources, limits in (
        (initial_sources, {"wave_size": stop_after, "max_waves": 1}),
        (latest_sources, {}),
    ):
        run_day(
            sources,
            warehouse,
            EVENT_TIME,
            date_override=report_date.isoformat(),
            daily_table="stored",
            basis=basis,
            merge_copies=True,
            send=True,
            gateway=gateway,
            **limits,
        )
    loss_columns = ["lost_fortnight", "absence_loss_text", "lateness_loss_text"]
    message_columns = [
        "employee_id",
        "worker_id",
        "whole_points",
        "bonus_text",
        *loss_columns,
    ]
    return (
        Delivery(spark, warehouse, report_date)
        .as_sent()
        .select(*message_columns, "ok", "attempts")
    )
