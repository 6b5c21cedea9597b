"""Streaming jobs for driving behaviour: daily speeding flags, driving sessions and alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewtally.functions.columns import to_flag, alias_columns
from crewtally.functions.conduct import trip_speed
from crewtally.functions.dates import date_of, add_minutes, time_bucket
from crewtally.operators.speeding import (
    TRIP_DAY,
    filter_valid_trips,
    speeding_flag_columns,
)
from crewtally.sources.scratch import materialize
from crewtally.sources.table import Table
from crewtally.streaming.job import StreamJob


class SpeedFlagStream(StreamJob):
    """Track each worker's daily top speed and speeding flags, to allow same-day warnings."""

    name = "live_speed_flags"
    partition_by = "trip_date"
    columns = (
        *TRIP_DAY,
        "top_speed_kmh",
        "speeding",
        "severe_speeding",
        "first_speeding_at",
    )

    def arrivals(self) -> DataFrame:
        speeding_at = F.when(
            trip_speed() >= self.policy.speeding_kmh, F.col("started_at")
        )
        return filter_valid_trips(self.stream("telemetry")).select(
            *TRIP_DAY,
            *alias_columns(top_speed_kmh=trip_speed(), first_speeding_at=speeding_at),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Max and min are idempotent, so replaying a batch is safe.
        self.current.merge(
            self._per_day(batch_df),
            lambda existing, new: self._per_day(existing.unionByName(new)),
        )

    def _per_day(self, df: DataFrame) -> DataFrame:
        daily_speeds = df.groupBy(*TRIP_DAY).agg(
            *alias_columns(
                top_speed_kmh="max(top_speed_kmh)",
                first_speeding_at="min(first_speeding_at)",
            )
        )
        return daily_speeds.select(
            "*", *speeding_flag_columns(F.col("top_speed_kmh"), self.policy)
        )


class DrivingSessionStream(StreamJob):
    """Sessionize trips starting at most ``gap_minutes`` apart. A late trip can merge two sessions."""

    name = "live_driving_sessions"
    partition_by = "end_date"
    columns = ("worker_id", "first_trip_at", "last_trip_at", "trips", "top_speed_kmh")
    gap_minutes = 120

    def arrivals(self) -> DataFrame:
        return filter_valid_trips(self.stream("telemetry"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        known_trips = self.table("known_trips", "trip_date")
        key = [*TRIP_DAY, "started_at"]
        trips = batch_df.groupBy(*key).agg(F.max(trip_speed()).alias("top_speed_kmh"))
        trips = materialize(known_trips.mark_unseen(trips, key))
        # Record trip keys only after counting them, so a retry still treats them as unseen.
        if not self.current.has_batch(batch_id):
            self.current.merge(
                self._stretches(trips), self._stitch, self._near, batch_id=batch_id
            )
        known_trips.append(trips.filter("unseen").select(*key))

    def _stretches(self, trips: DataFrame) -> DataFrame:
        """Pre-aggregate trips into partial sessions, one per worker and ``gap_minutes`` bucket.

        A worker's trips in one bucket always share a session. This bounds the rows per worker by
        the time range rather than the trip count.
        """
        bucket = time_bucket("started_at", self.gap_minutes).alias("cell")
        aggregates = alias_columns(
            first_trip_at="min(started_at)",
            last_trip_at="max(started_at)",
            trips="count_if(unseen)",
            top_speed_kmh="max(top_speed_kmh)",
            end_date="max(trip_date)",
        )
        return trips.groupBy("worker_id", bucket).agg(*aggregates).drop("cell")

    def _near(self, sessions: DataFrame, partial_sessions: DataFrame) -> DataFrame:
        """Return existing sessions within ``gap_minutes`` of their worker's new trip time range."""
        time_ranges = partial_sessions.groupBy("worker_id").agg(
            add_minutes(F.min("first_trip_at"), -self.gap_minutes).alias("earliest"),
            add_minutes(F.max("last_trip_at"), self.gap_minutes).alias("latest"),
        )
        min_date = time_ranges.select(date_of(F.min("earliest"))).first()[0]
        return (
            sessions.filter(F.col("end_date") >= min_date)
            .join(time_ranges, "worker_id")
            .filter("last_trip_at >= earliest AND first_trip_at <= latest")
        )

    def _stitch(self, sessions: DataFrame, partial_sessions: DataFrame) -> DataFrame:
        worker_window = Window.partitionBy("worker_id").orderBy("first_trip_at")
        preceding_window = worker_window.rowsBetween(Window.unboundedPreceding, -1)
        previous_trip_at = F.max("last_trip_at").over(preceding_window)
        is_new_session = F.col("first_trip_at") > add_minutes(
            previous_trip_at, self.gap_minutes
        )
        aggregates = alias_columns(
            first_trip_at="min(first_trip_at)",
            last_trip_at="max(last_trip_at)",
            trips="sum(trips)",
            top_speed_kmh="max(top_speed_kmh)",
            end_date="max(end_date)",
        )
        return (
            sessions.unionByName(partial_sessions)
            .withColumn("after_break", to_flag(is_new_session))
            .withColumn("session", F.sum("after_break").over(worker_window))
            .groupBy("worker_id", "session")
            .agg(*aggregates)
            .drop("session")
        )


class SpeedingAlertStream(StreamJob):
    """Generate alerts for speeding en route to a ticket, whether trip or ticket is ingested first.

    A ticket's *leg* is the interval from dispatch to arrival, capped at ``max_leg_minutes``.
    Speeding trips and legs are deduplicated and stored, partitioned by start date. The range join
    uses time buckets of ``cell_minutes``, which avoids comparing a high-volume worker's trips with
    all of that worker's tickets.
    """

    name = "live_speeding_alerts"
    partition_by = "trip_date"
    columns = ("worker_id", "service_id", "started_at", "max_speed_kmh", "severe")
    max_leg_minutes = 120
    cell_minutes = 30

    def arrivals(self) -> DataFrame:
        """Stream trips and legs as time intervals. A trip has zero length and no ``service_id``."""
        trips = (
            filter_valid_trips(self.stream("telemetry"))
            .filter(trip_speed() >= self.policy.speeding_kmh)
            .select(
                "worker_id",
                "max_speed_kmh",
                *alias_columns(begins="started_at", ends="started_at"),
            )
        )
        leg_end = F.least(
            "arrived_at", add_minutes("dispatched_at", self.max_leg_minutes)
        )
        legs = (
            self.stream("services")
            .filter("worker_id IS NOT NULL AND service_id IS NOT NULL")
            .filter("dispatched_at < arrived_at")
            .select(
                "worker_id",
                "service_id",
                *alias_columns(begins="dispatched_at", ends=leg_end),
            )
        )
        intervals = trips.unionByName(legs, allowMissingColumns=True)
        return intervals.withColumn("begin_date", date_of("begins"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = self.table("evidence", "begin_date")
        new_intervals = materialize(
            state_table.unseen(batch_df.distinct(), batch_df.columns)
        )
        alerts = self._match(new_intervals, new_intervals)
        if state_table.exists():
            existing = self._within_reach(state_table, new_intervals)
            alerts = self._match(
                new_intervals, existing.unionByName(new_intervals)
            ).union(self._match(existing, new_intervals))
        # Update the state last, so a retry computes the same alerts and skips any already written.
        self.current.append_unseen(alerts.distinct(), self.columns)
        state_table.append(new_intervals)

    def _within_reach(self, state_table: Table, new_intervals: DataFrame) -> DataFrame:
        """Read only the state partitions that could contain a match for a new interval."""
        min_date = date_of(add_minutes("begins", -self.max_leg_minutes))
        dates = new_intervals.select(
            F.explode(F.sequence(min_date, date_of("ends"))).alias("begin_date")
        )
        return state_table.read(state_table.partitions_of(dates))

    def _match(self, trip_source: DataFrame, leg_source: DataFrame) -> DataFrame:
        start_bucket, end_bucket = (
            time_bucket(column, self.cell_minutes) for column in ("begins", "ends")
        )
        trips = trip_source.filter("service_id IS NULL").select(
            "worker_id",
            "max_speed_kmh",
            *alias_columns(
                started_at="begins", trip_date="begin_date", cell=start_bucket
            ),
        )
        legs = leg_source.filter("service_id IS NOT NULL").select(
            "worker_id",
            "service_id",
            "begins",
            "ends",
            F.explode(F.sequence(start_bucket, end_bucket)).alias("cell"),
        )
        return (
            trips.join(legs, ["worker_id", "cell"])
            .filter("started_at >= begins AND started_at < ends")
            .withColumn(
                "severe", F.col("max_speed_kmh") >= self.policy.severe_speeding_kmh
            )
            .select(*self.columns, "trip_date")
        )
