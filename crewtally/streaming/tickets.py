"""Live views of tickets: a copy-free landing table, their latest state and the service level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns, sum_columns
from crewtally.functions.dates import date_of, start_of_hour
from crewtally.operators.branches import filter_branch_tickets, sla_aggregates
from crewtally.operators.feed import (
    VERSION_COLUMNS,
    get_accepted_changes,
    parse_messages,
    get_rejected_messages,
    tickets_changed_by,
)
from crewtally.sources.schemas import TICKET_SCHEMA
from crewtally.sources.scratch import materialize
from crewtally.sources.table import Table
from crewtally.streaming.job import StreamJob

_TRACKED_COLUMNS = ("worker_id", "status", "completed_at")


class TicketDedupStream(StreamJob):
    """Deduplicate incoming tickets so that their points are not double counted.

    Duplicates share the same ``opened_date``, so each ticket is checked against that partition only.
    """

    name = "live_distinct_tickets"
    partition_by = "opened_date"
    columns = tuple(TICKET_SCHEMA)

    def arrivals(self) -> DataFrame:
        tickets = self.stream("services").selectExpr(*TICKET_SCHEMA)
        return tickets.withColumn("opened_date", date_of("opened_at"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.current.append_unseen(batch_df.distinct(), self.columns)


class TicketStateStream(StreamJob):
    """Track each ticket's latest state and change count from the raw change feed."""

    name = "live_ticket_state"
    partition_by = "first_change_date"
    columns = (
        "service_id",
        "feed_seq",
        "changed_at",
        *_TRACKED_COLUMNS,
        "first_changed_at",
        "changes",
    )

    @property
    def quarantine(self) -> Table:
        """The table of rejected messages, each with its payload and rejection reason."""
        return self.table("quarantine", "change_date")

    def arrivals(self) -> DataFrame:
        return parse_messages(self.stream("ticket_feed"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = materialize(batch_df)
        self.quarantine.append_unseen(get_rejected_messages(parsed), ["feed_seq"])

        known_changes = self.table("known_changes", "change_date")
        key = ["service_id", "changed_at"]
        changes = (
            get_accepted_changes(parsed)
            .groupBy(*key, date_of("changed_at").alias("change_date"))
            .agg(F.max(F.struct(*VERSION_COLUMNS, *_TRACKED_COLUMNS)).alias("newest"))
        )
        changes = materialize(known_changes.mark_unseen(changes, key))
        # Record change keys only after counting them, so a retry still treats them as unseen.
        if not self.current.has_batch(batch_id):
            states = changes.selectExpr(
                "service_id",
                "newest.*",
                "changed_at AS first_changed_at",
                "change_date AS first_change_date",
                "bigint(unseen) AS changes",
            )
            self.current.merge(
                states, self._newest, tickets_changed_by, batch_id=batch_id
            )
        known_changes.append(changes.filter("unseen").select(*key, "change_date"))

    def _newest(self, existing: DataFrame, new: DataFrame) -> DataFrame:
        history_aggregates = {
            "first_changed_at": "min(first_changed_at)",
            "first_change_date": "min(first_change_date)",
            "changes": "sum(changes)",
        }
        return (
            existing.unionByName(new)
            .groupBy("service_id")
            .agg(
                *alias_columns(
                    newest=F.max(F.struct(*VERSION_COLUMNS, *_TRACKED_COLUMNS)),
                    **history_aggregates
                )
            )
            .select("service_id", "newest.*", *history_aggregates)
        )


class BranchSlaStream(StreamJob):
    """Each branch's service level over three-hour windows that start every hour."""

    name = "live_branch_sla"
    partition_by = "window_date"
    columns = ("branch", "window_start", "tickets", "within_sla", "sla_share")

    def arrivals(self) -> DataFrame:
        return filter_branch_tickets(self.stream("services"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.current.has_batch(batch_id):
            return
        # Pre-aggregate by hour so that only the counts are replicated across the three windows.
        counts = (
            batch_df.groupBy("branch", start_of_hour("completed_at").alias("hour"))
            .agg(*sla_aggregates(self.policy))
            .withColumn("window", F.window("hour", "3 hours", "1 hour"))
            .selectExpr(
                "branch", "window.start AS window_start", "tickets", "within_sla"
            )
            .withColumn("window_date", date_of("window_start"))
        )
        self.current.merge(counts, self._add_up, batch_id=batch_id)

    def _add_up(self, existing: DataFrame, counts: DataFrame) -> DataFrame:
        return (
            existing.drop("sla_share")
            .unionByName(counts)
            .groupBy("branch", "window_start", "window_date")
            .agg(*sum_columns("tickets", "within_sla"))
            .selectExpr("*", "within_sla / tickets AS sla_share")
        )
