"""Streaming jobs for pay: the running daily bonus and the attendance standing that can void it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.operators.attendance import (
    DAY_BITMASK_COLUMNS,
    WORKER_FORTNIGHT,
    attendance_standing,
    merge_standings,
)
from crewtally.operators.tickets import exclude_workers, prune_roster
from crewtally.operators.worker_days import (
    BONUS_COLUMNS,
    WORKER_DAY,
    deduplicate_roster,
    merge_tallies,
    join_to_roster,
    price_worker_days,
    build_ticket_tallies,
    aggregate_worker_days,
)
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize
from crewtally.sources.table import Table
from crewtally.streaming.job import StreamJob


class WorkerBonusStream(StreamJob):
    """Incrementally update each worker's bonus rows as tickets arrive.

    Tickets are stored as pre-aggregated tallies. Each micro-batch recomputes only the workers and
    dates it can affect, using the same operators as the daily rebuild.
    """

    name = "live_worker_bonus"
    partition_by = "business_date"
    columns = tuple(BONUS_COLUMNS)

    def arrivals(self) -> DataFrame:
        return self.stream("services")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tally_table = self.table("tallies", "finish_date")
        tickets = exclude_workers(
            batch_df, self.sources.read_latest("excluded_workers")
        )
        new_tallies = materialize(
            merge_tallies(build_ticket_tallies(tickets, self.policy))
        )
        is_initial_load = not tally_table.exists()
        if not tally_table.has_batch(batch_id):
            tally_table.merge(
                new_tallies,
                lambda existing, new: merge_tallies(existing.unionByName(new)),
                batch_id=batch_id,
            )
        bonuses = (
            self._price(new_tallies)
            if is_initial_load
            else self._reprice(tally_table, new_tallies)
        )
        self.current.upsert(bonuses, ["worker_id"])

    def _reprice(self, tally_table: Table, new_tallies: DataFrame) -> DataFrame:
        """Recompute all bonus rows for the worker-days that ``new_tallies`` can affect."""
        # A ticket's business date is its finish date, or possibly the day before on a night shift.
        business_dates = (
            "explode(array(finish_date, date_sub(finish_date, int(before_cutoff))))"
        )
        affected_days = materialize(
            new_tallies.select(
                "worker_id", *alias_columns(business_date=business_dates)
            ).distinct()
        )
        finish_dates = "explode(array(business_date, date_add(business_date, 1)))"
        tally_keys = affected_days.select(
            "worker_id", *alias_columns(finish_date=finish_dates)
        )
        existing = tally_table.read(tally_table.partitions_of(tally_keys))
        bonuses = self._price(
            lookup_join(existing, tally_keys, tally_keys.columns, "semi")
        )
        return lookup_join(bonuses, affected_days, WORKER_DAY, "semi")

    def _price(self, tallies: DataFrame) -> DataFrame:
        shifts = prune_roster(self.sources.read_latest("shifts"), tallies)
        totals = aggregate_worker_days(
            join_to_roster(tallies, deduplicate_roster(shifts, tallies))
        )
        return price_worker_days(totals, self.policy).selectExpr(*self.columns)


class AttendanceStream(StreamJob):
    """Track each worker's workdays, absences and late days per fortnight as shift records arrive.

    Each fortnight is hash-partitioned by worker into ``shards`` partitions, so late-arriving
    records rewrite only their own shards. The shard count is fixed by the first write.
    """

    name = "live_attendance"
    partition_by = "part"
    columns = (*WORKER_FORTNIGHT, *DAY_BITMASK_COLUMNS, "standing")
    shards = 32

    def arrivals(self) -> DataFrame:
        return self.stream("shifts")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        num_shards = self.current.properties().get("shards", self.shards)
        partition_key = F.expr(
            f"concat(fortnight, '-', pmod(xxhash64(worker_id), {num_shards:d}))"
        )
        # Standings hold sets of dates, so merging is idempotent and replaying a batch is safe.
        self.current.merge(
            attendance_standing(batch_df).withColumn("part", partition_key),
            lambda existing, new: merge_standings(existing.unionByName(new)).withColumn(
                "part", partition_key
            ),
            shards=num_shards,
        )
