"""Send a day's events and record the delivery result of each."""

import logging
import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crewtally.functions.columns import alias_columns, rounded_ratio
from crewtally.operators.notifications import (
    DEFAULT_CHANNEL,
    Channel,
    parse_event_fields,
    event_json,
    event_key,
)
from crewtally.plans import transport
from crewtally.plans.transport import (
    Message,
    Transport,
    scripted_transport,
    send_with_retries,
)
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize
from crewtally.sources.table import Table

logger = logging.getLogger(__name__)

cloudpickle.register_pickle_by_value(transport)

WAVE_SIZE = 20_000
# Each split scans the full input, so a large backlog is split recursively.
_MAX_SPLIT = 16

_RESULT_SCHEMA = pa.schema(
    {
        "event_key": pa.string(),
        "employee_id": pa.string(),
        "worker_id": pa.int64(),
        "ok": pa.bool_(),
        "attempts": pa.int32(),
        "last_status": pa.int32(),
        "last_error": pa.string(),
        "wait_s": pa.int32(),
        "body": pa.string(),
    }
)


@dataclass(frozen=True)
class Gateway:
    """Transport, routing and retry configuration for sending messages.

    Each sending task gets its own copy of ``transport``. Any exception it raises is treated as a
    network error, except ``PermissionError``, which fails the run. ``routes`` may provide one
    ``route`` string per ``employee_id``, which is joined to the messages for the transport to use.
    """

    transport: Transport
    routes: DataFrame | None = None
    channel: Channel = DEFAULT_CHANNEL
    max_attempts: int = 3
    backoff_s: int = 2
    pause: Callable[[int], None] | None = time.sleep

    @classmethod
    def rehearsal(cls, responses: DataFrame, max_attempts: int = 3) -> "Gateway":
        """Create a stub gateway that replays ``responses`` without network calls or sleeping."""
        entries = F.collect_set(F.struct("attempt", F.struct("http_status", "body")))
        responses_json = F.to_json(F.map_from_entries(entries))
        usable_responses = responses.where(F.col("attempt").between(1, max_attempts))
        routes = usable_responses.groupBy("employee_id").agg(
            *alias_columns(route=responses_json)
        )
        return cls(scripted_transport, routes, max_attempts=max_attempts, pause=None)


class Delivery:
    """Event delivery for one report date, recorded in ``<warehouse>/delivery_results``.

    Events are sent in batches (*waves*), and results are persisted after each. An event with a
    stored result, even a failure, is never resent, so an interruption repeats at most one wave.
    """

    def __init__(self, spark: SparkSession, warehouse: str, report_date: date):
        self.report_date = report_date
        self.table = Table(spark, warehouse, "delivery_results", "report_date")

    def run(
        self,
        events: DataFrame,
        gateway: Gateway,
        event_time: datetime,
        *,
        send: bool = False,
        concurrency: int = 5,
        wave_size: int = WAVE_SIZE,
        max_waves: int | None = None,
    ) -> None:
        """Send the events that have no result yet, at most ``concurrency`` at a time.

        This is a no-op unless ``send`` is true. ``max_waves`` stops the run early, leaving the
        remaining events for a later run.
        """
        if not send:
            logger.info("Sending is off; no event of %s was sent", self.report_date)
            return
        waves = _split_into_waves(self._pending(events, gateway, event_time), wave_size)
        for wave_number, wave in enumerate(islice(waves, max_waves), start=1):
            # The sending tasks persist their own results, so a later executor loss causes no resends.
            results = materialize(
                _send_messages(wave.repartition(concurrency), gateway)
            )
            self.table.append(
                results.withColumn("report_date", F.lit(self.report_date))
            )
            logger.info(
                "Stored the results of wave %d for %s", wave_number, self.report_date
            )

    def reopen_failures(self) -> None:
        """Delete the results of undelivered events, so that the next run retries them."""
        if self.table.exists():
            results = self.results()
            delivered_keys = results.where("ok").select("event_key").distinct()
            delivered_results = lookup_join(
                results, delivered_keys, ["event_key"], "semi"
            )
            self.table.replace(delivered_results, [self.report_date])

    def results(self) -> DataFrame:
        """Return the stored results, one per event sent. Reading them does not trigger a send."""
        return self.table.read([self.report_date])

    def as_sent(self, channel: Channel = DEFAULT_CHANNEL) -> DataFrame:
        """Return the stored results with parsed payload fields; empty if nothing was ever sent."""
        empty_df = self.table.spark.createDataFrame(_RESULT_SCHEMA.empty_table())
        results = (
            self.results().drop("report_date") if self.table.exists() else empty_df
        )
        return results.select("*", *parse_event_fields("body", channel))

    def results_of(
        self, events: DataFrame, channel: Channel = DEFAULT_CHANNEL
    ) -> DataFrame:
        """Return the stored results for ``events``, excluding messages with superseded content."""
        keys = events.select(event_key(channel).alias("event_key"))
        return self.results().join(keys, "event_key", "semi")

    def _pending(
        self, events: DataFrame, gateway: Gateway, event_time: datetime
    ) -> DataFrame:
        channel = gateway.channel
        pending = events.select(
            "employee_id",
            "worker_id",
            *alias_columns(
                event_key=event_key(channel), body=event_json(event_time, channel)
            ),
        )
        if self.table.exists():
            pending = pending.join(self.results(), "event_key", "anti")
        if gateway.routes is None:
            return pending.withColumn("route", F.lit(None).cast("string"))
        return lookup_join(pending, gateway.routes, ["employee_id"])


def summarise_delivery(results: DataFrame) -> DataFrame:
    """Return a single row with the sent, success and failure counts and the success percentage."""
    successes, sent = F.count_if("ok"), F.count("*")
    return results.agg(
        *alias_columns(
            events_sent=sent,
            successes=successes,
            failures=sent - successes,
            success_pct=rounded_ratio(successes * 100, sent, places=1),
        )
    )


def _split_into_waves(pending: DataFrame, wave_size: int) -> Iterator[DataFrame]:
    """Split events into equal-width key hash ranges, so that duplicates stay in the same wave."""
    hashed = materialize(pending.withColumn("place", F.xxhash64("event_key")))
    count, min_hash, max_hash = hashed.selectExpr(
        "count(*)", "min(place)", "max(place)"
    ).first()
    if count <= wave_size or min_hash == max_hash:
        yield hashed
        return
    num_waves = math.ceil(count / wave_size)
    span = max_hash - min_hash + 1
    num_splits = min(num_waves, _MAX_SPLIT)
    for index in range(num_splits):
        start = min_hash + span * index // num_splits
        stop = min_hash + span * (index + 1) // num_splits
        split = hashed.where(F.col("place").between(start, stop - 1))
        yield from (
            [split] if num_splits == num_waves else _split_into_waves(split, wave_size)
        )


def _send_messages(messages: DataFrame, gateway: Gateway) -> DataFrame:
    """Send each partition's messages sequentially and return one result row per message."""
    send_args = (
        gateway.transport,
        gateway.max_attempts,
        gateway.backoff_s,
        gateway.pause,
    )

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                message = Message(row["event_key"], row["body"], row["route"])
                row.update(send_with_retries(message, *send_args)._asdict())
            yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)

    return messages.mapInArrow(send_partition, from_arrow_schema(_RESULT_SCHEMA))
