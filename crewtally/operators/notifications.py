"""Build, serialise, preview and render the daily notifications sent to workers."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.functions.dates import fortnight_id
from crewtally.functions.text import render_template, money_text
from crewtally.operators.attendance import WORKER_FORTNIGHT

# Maps each gateway payload field to its source event column.
WIRE_FIELDS = {
    "data_abertura": "day_text",
    "filial": "branch",
    "modal": "vehicle",
    "motorista": "worker_name",
    "first_name": "first_name",
    "QtdServicos": "whole_points",
    "BonusTotal": "bonus_text",
    "Passou90km": "speeding_text",
    "ChegouAtrasado": "late_text",
    "LogoutAntecipado": "early_text",
    "PerdeuQuinzenaFalta": "lost_fortnight",
    "ValorPerdidoFalta": "absence_loss_text",
    "ValorPerdidoAtrasos": "lateness_loss_text",
    "deeplink": "deeplink",
}

EVENT_COLUMNS = ["employee_id", "worker_id", *WIRE_FIELDS.values()]

DEFAULT_TEMPLATE = (
    "<h1>Hello, {first_name}</h1>"
    "<p>{branch}, {day_text}: {whole_points} points, R$ {bonus_text}</p>"
    "<p>Speeding: {speeding_text}; late: {late_text}; left early: {early_text}</p>"
)


@dataclass(frozen=True)
class Channel:
    """Gateway routing identifiers for notification events."""

    event_name: str = "daily_bonus_email"
    application_source: str = "user-management"
    provider: str = "mail-gateway"


DEFAULT_CHANNEL = Channel()


def notification_events(statement: DataFrame, penalty_summary: DataFrame) -> DataFrame:
    """Build one event per statement row, with ``EVENT_COLUMNS`` and ``full_name`` as a sort key.

    The message shows the gross bonus and reports the fortnight's losses separately.
    """
    derived_columns = {
        "whole_points": F.col("points").cast("int"),
        "bonus_text": money_text("gross_bonus"),
        "lost_fortnight": F.expr("coalesce(lost_fortnight, false)"),
        "absence_loss_text": money_text("absence_loss"),
        "lateness_loss_text": money_text("lateness_loss"),
    }
    return (
        statement.withColumn("fortnight", fortnight_id("business_date"))
        .join(penalty_summary, WORKER_FORTNIGHT, "left")
        .withColumns(derived_columns)
        .selectExpr(*EVENT_COLUMNS, "full_name")
    )


def event_json(event_time: datetime, channel: Channel = DEFAULT_CHANNEL) -> Column:
    """Serialise an event to the gateway's JSON format, including null fields."""
    if event_time.tzinfo is None:
        raise ValueError("the event time needs a time zone")
    payload = F.struct(F.struct(*alias_columns(**WIRE_FIELDS)).alias("custom"))
    envelope = alias_columns(
        userIds="array(employee_id)",
        eventName=F.lit(channel.event_name),
        applicationSource=F.lit(channel.application_source),
        eventTime=F.lit(f"{event_time.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        eventData=F.struct(payload.alias(channel.event_name)),
        providers=F.array(F.lit(channel.provider)),
    )
    return F.to_json(F.struct(*envelope), {"ignoreNullFields": "false"})


def parse_event_fields(
    json_column: str, channel: Channel = DEFAULT_CHANNEL
) -> list[Column]:
    """Parse the payload of :func:`event_json` documents back into event columns."""
    field_types = {"whole_points": "int", "lost_fortnight": "boolean"}
    schema = ", ".join(
        f"{field} {field_types.get(name, 'string')}"
        for field, name in WIRE_FIELDS.items()
    )
    payload = F.get_json_object(
        json_column, f"$.eventData['{channel.event_name}'].custom"
    )
    return [
        F.from_json(payload, schema)[field].alias(name)
        for field, name in WIRE_FIELDS.items()
    ]


def event_key(channel: Channel = DEFAULT_CHANNEL) -> Column:
    """Hash an event's content, excluding the event time so the key is stable across runs."""
    content = F.expr(f"to_json(struct({', '.join(EVENT_COLUMNS)}))")
    return F.sha2(F.concat(F.lit(channel.event_name), content), 256)


def event_preview(events: DataFrame, limit: int = 3) -> DataFrame:
    """Preview the first ``limit`` events in statement order. Losses are null unless incurred."""
    sort_keys = [
        "full_name",
        "worker_id",
        "worker_name",
        "branch",
        "whole_points",
        "bonus_text",
    ]
    preview = F.struct(
        "worker_id",
        "worker_name",
        "first_name",
        "branch",
        "day_text",
        "whole_points",
        "bonus_text",
        "speeding_text",
        "late_text",
        "early_text",
        *alias_columns(
            absence_loss_text="if(lost_fortnight, absence_loss_text, NULL)",
            lateness_loss_text="nullif(lateness_loss_text, '0.00')",
        ),
    )
    sorted_events = F.sort_array(
        F.collect_list(F.struct(*sort_keys, preview.alias("shown")))
    )
    return (
        events.orderBy(*sort_keys)
        .limit(limit)
        .agg(sorted_events.alias("first"))
        .selectExpr("posexplode(first.shown) AS (index, event)")
        .selectExpr("index + 1 AS position", "event.*")
    )


def rendered_messages(events: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Render each event's e-mail. The template may reference any event column in braces."""
    return events.select(
        "employee_id", "worker_id", render_template(template).alias("html")
    )
