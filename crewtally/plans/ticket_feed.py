"""Archive the ticket change feed and merge it into the tickets table."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewtally.functions.dates import date_of
from crewtally.operators.feed import (
    get_accepted_changes,
    apply_changes,
    get_latest_changes,
    parse_messages,
    get_rejected_messages,
    tickets_changed_by,
)
from crewtally.sources.inputs import Sources
from crewtally.sources.schemas import TICKET_SCHEMA
from crewtally.sources.scratch import materialize
from crewtally.sources.table import Table


class FeedArchive:
    """Deduplicated feed messages: parsed in ``ticket_changes``, or raw in ``feed_quarantine``."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.changes = Table(spark, warehouse, "ticket_changes", "change_date")
        self.quarantine = Table(spark, warehouse, "feed_quarantine", "change_date")

    def ingest(self, feed: DataFrame) -> None:
        """Append new messages. Invalid ones are quarantined and never fail the job."""
        self.ingest_parsed(materialize(parse_messages(feed)))

    def ingest_parsed(self, parsed: DataFrame) -> None:
        """Append parsed messages, deduplicating only against matching change date partitions."""
        changes = get_accepted_changes(parsed).withColumn(
            "change_date", date_of("changed_at")
        )
        self.changes.append_unseen(changes, ["feed_seq"])
        self.quarantine.append_unseen(get_rejected_messages(parsed), ["feed_seq"])

    def read(self) -> DataFrame:
        """Return one row per message. Rejected ones have only an ID and ``reject_reason``."""
        messages = self.changes.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return messages.selectExpr("feed_seq", "reject_reason", *TICKET_SCHEMA)


class TicketStore:
    """The ``<warehouse>/tickets`` table, partitioned by ``opened_date``.

    Each row stores the version of its last change, so merges are idempotent and batches may arrive
    out of order. A batch rewrites only the old and new partitions of the tickets it changes.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self.table = Table(spark, warehouse, "tickets", "opened_date", arranged=True)

    def load(self, services: DataFrame) -> None:
        """Overwrite the table with the given tickets, preserving duplicates."""
        null_version_cols = (
            "cast(NULL AS timestamp_ntz) AS changed_at",
            "bigint(NULL) AS feed_seq",
        )
        tickets = _with_opened_date(
            services.selectExpr(*TICKET_SCHEMA, *null_version_cols)
        )
        self.table.replace(tickets.hint("rebalance", "opened_date"))

    def apply(self, feed: DataFrame) -> None:
        """Merge a batch of raw messages, skipping rejected ones."""
        self.apply_parsed(parse_messages(feed))

    def apply_parsed(self, parsed: DataFrame) -> None:
        changes = _with_opened_date(get_latest_changes(get_accepted_changes(parsed)))
        merge_fn = partial(apply_changes, by=["opened_date"])
        self.table.merge(changes, merge_fn, touches=tickets_changed_by)

    def read(self) -> DataFrame:
        """Return each ticket with the ``feed_seq`` of its last applied change, if any."""
        return self.table.read().selectExpr(*TICKET_SCHEMA, "feed_seq")


def ingest_feed(sources: Sources, warehouse: str, merges_per_batch: int = 1) -> None:
    """Archive new feed files and merge them into the tickets table, bootstrapping it if missing.

    The ``<warehouse>/feed_progress`` checkpoint tracks processed files, so each message is parsed
    once. ``feed_seq`` cannot be a high-water mark because it is only monotonic within a ticket.
    """
    archive = FeedArchive(sources.spark, warehouse)
    store = TicketStore(sources.spark, warehouse)
    if not store.table.exists():
        store.load(sources.services)

    def process_batch(messages: DataFrame, _batch_id: int) -> None:
        parsed = materialize(parse_messages(messages))
        archive.ingest_parsed(parsed)
        for chunk in iter_feed_batches(parsed, merges_per_batch):
            store.apply_parsed(chunk)

    writer = sources.stream("ticket_feed").writeStream.foreachBatch(process_batch)
    writer.option("checkpointLocation", f"{warehouse}/feed_progress")
    writer.trigger(availableNow=True).start().awaitTermination()


def iter_feed_batches(feed: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Yield the feed as up to ``num_batches`` ascending, equal-width ``feed_seq`` ranges."""
    min_seq, max_seq = feed.selectExpr("min(feed_seq)", "max(feed_seq)").first()
    if min_seq is None:
        return
    step = (max_seq - min_seq) // num_batches + 1
    for start_seq in range(min_seq, max_seq + 1, step):
        yield feed.filter(
            F.col("feed_seq").between(start_seq, min(start_seq + step - 1, max_seq))
        )


def _with_opened_date(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("opened_date", date_of("opened_at"))
