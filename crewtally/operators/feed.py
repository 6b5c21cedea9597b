"""Parse the raw ticket change feed into typed rows and upsert them into the stored tickets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.functions.dates import date_of, coalesce_to_midnight
from crewtally.functions.parsing import (
    parse_json_object,
    parse_lenient_flag,
    parse_local_timestamp,
    parse_json_integer,
)
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.schemas import TICKET_SCHEMA

_INTEGER_COLUMNS = ("worker_id", "service_group", "service_type", "status")
_FLAG_COLUMNS = ("swap_done", "pickup_done")
_STRING_COLUMNS = ("branch", "vehicle")

# Producers mix JSON types, so each field is read as a string and then coerced to ``TICKET_SCHEMA``.
PAYLOAD_SCHEMA = ", ".join(
    f"{name}: string" for name in TICKET_SCHEMA if name != "service_id"
)

# These columns order a ticket's changes; higher values are newer.
VERSION_COLUMNS = ["changed_at", "feed_seq"]


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse each message into typed ticket columns, or a ``reject_reason`` and raw ``payload``.

    A message is rejected if it lacks a ticket ID, a JSON object or a parseable opening time. Other
    unparseable times default to 00:00 on the opening date; only a missing completion stays null.
    """
    raw = F.col("ticket")
    reject_reason = (
        F.when(F.col("service_id").isNull(), "no_id")
        .when(raw.isNull(), "bad_json")
        .when(F.col("opened_at").isNull(), "bad_date")
    )
    fields = {
        **{name: raw[name] for name in _STRING_COLUMNS},
        **{
            name: parse_json_integer(raw[name], "payload", name, TICKET_SCHEMA[name])
            for name in _INTEGER_COLUMNS
        },
        **{name: parse_lenient_flag(raw[name]) for name in _FLAG_COLUMNS},
        "opened_at": F.col("opened_at"),
        "dispatched_at": coalesce_to_midnight(
            parse_local_timestamp(raw["dispatched_at"]), "opened_at"
        ),
        "arrived_at": coalesce_to_midnight(
            parse_local_timestamp(raw["arrived_at"]), "opened_at"
        ),
        "completed_at": F.when(
            raw["completed_at"].isNotNull(),
            coalesce_to_midnight(
                parse_local_timestamp(raw["completed_at"]), "opened_at"
            ),
        ),
    }
    is_valid = F.col("reject_reason").isNull()
    return (
        feed.withColumn("ticket", parse_json_object("payload", PAYLOAD_SCHEMA))
        .withColumn("opened_at", parse_local_timestamp(raw["opened_at"]))
        .withColumn("reject_reason", reject_reason)
        .select(
            *VERSION_COLUMNS,
            "reject_reason",
            "service_id",
            *alias_columns(
                **{
                    name: F.when(is_valid, fields[name])
                    for name in TICKET_SCHEMA
                    if name in fields
                }
            ),
            F.when(~is_valid, F.col("payload")).alias("payload"),
        )
    )


def get_accepted_changes(parsed: DataFrame) -> DataFrame:
    """Return valid messages as full ticket rows with their version columns."""
    return parsed.filter("reject_reason IS NULL").selectExpr(
        *TICKET_SCHEMA, *VERSION_COLUMNS
    )


def get_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return rejected messages with their raw payload, reject reason and ``change_date``."""
    rejected = parsed.filter("reject_reason IS NOT NULL")
    change_date = date_of("changed_at").alias("change_date")
    return rejected.select(
        *VERSION_COLUMNS, "service_id", "reject_reason", "payload", change_date
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per ticket. Spark deduplicates each partition before the shuffle."""
    window = Window.partitionBy("service_id").orderBy(*map(F.desc, VERSION_COLUMNS))
    ranked = changes.withColumn("_age", F.row_number().over(window))
    return ranked.filter("_age = 1").drop("_age")


def tickets_changed_by(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the stored rows whose ``service_id`` appears in ``changes``."""
    # IDs are assigned in order, so a range filter lets the scan skip most files of a long history.
    min_id, max_id = changes.selectExpr("min(service_id)", "max(service_id)").first()
    in_range = tickets.filter(F.col("service_id").between(min_id, max_id))
    return lookup_join(in_range, changes, ["service_id"], "semi")


def apply_changes(
    tickets: DataFrame, latest: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Upsert tickets, replacing all rows of each changed ticket with its latest version.

    Both inputs have ``VERSION_COLUMNS``, which are null for rows the feed has never updated.
    A stored change newer than the incoming one is kept, so the upsert is idempotent and
    order-independent.

    The result is range-partitioned on ``by``, ready for a partitioned write. That is the only
    shuffle of full ticket rows: superseded rows are identified by key and dropped after it.
    """
    # Include the opening time to reduce skew from duplicate or null IDs.
    keys = [*by, "service_id", "opened_at"]
    unversioned = tickets.filter("feed_seq IS NULL")
    superseded_keys = lookup_join(
        unversioned.select(*keys), latest, ["service_id"], "semi"
    )
    upserts = get_latest_changes(
        tickets.filter("feed_seq IS NOT NULL").unionByName(latest)
    )
    tombstones = superseded_keys.withColumn("_mark", F.lit(True))
    return (
        unversioned.unionByName(upserts)
        .unionByName(tombstones, allowMissingColumns=True)
        .repartitionByRange(*keys)
        .withColumn("_replaced", F.max("_mark").over(Window.partitionBy(*keys)))
        .filter("feed_seq IS NOT NULL OR _replaced IS NULL")
        .drop("_mark", "_replaced")
    )
