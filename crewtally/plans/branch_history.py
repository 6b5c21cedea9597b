"""SCD Type 2 history of each worker's rostered branch, since eligibility depends on the branch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewtally.functions.columns import to_flag, null_as_false, alias_columns
from crewtally.operators.attendance import filter_valid_shifts
from crewtally.sources.scratch import materialize
from crewtally.sources.table import Table

SPELL_COLUMNS = ["worker_id", "valid_from", "valid_to", "branch", "roster_days"]


class BranchHistory:
    """``<warehouse>/branch_history``: one row per *spell*, a worker's continuous time at a branch.

    Each spell stores its roster dates, so a late-arriving row can split it without re-reading the
    roster. Closed spells are partitioned by end month, and open spells by the month of their
    latest date and one of ``shards`` worker hash buckets. A batch therefore rewrites only the open
    partitions that contain its workers, and the months that its dates affect.
    """

    def __init__(self, spark: SparkSession, warehouse: str, shards: int = 8):
        self.table = Table(spark, warehouse, "branch_history", "part")
        self.shards = shards

    def merge(self, shifts: DataFrame) -> None:
        """Merge roster rows into the history. The merge is idempotent and order-independent."""
        daily_branches = _resolve_daily_branch(
            filter_valid_shifts(shifts).filter("branch IS NOT NULL")
        )
        updates = daily_branches.selectExpr(
            "worker_id", "branch", "array(shift_date) AS dates"
        )
        if not self.table.exists():
            self.table.replace(self._stored_form(updates))
            return
        updates = materialize(updates)
        # A date can affect its own spell, the one that ends the day before, and any later ones.
        lower_bounds = updates.groupBy("worker_id").agg(
            *alias_columns(since="date_sub(min(dates[0]), 1)")
        )
        start_month = lower_bounds.selectExpr(
            "date_format(min(since), 'yyyy-MM')"
        ).first()[0]
        if start_month is None:
            return

        def read_with_reopened_flag(partitions: set[str]) -> DataFrame:
            df = self.table.read(partitions).join(lower_bounds, "worker_id", "left")
            return df.withColumn(
                "reopened", null_as_false(F.expr("coalesce(valid_to, since) >= since"))
            )

        # Open partition names sort after all closed ones, so they are always included.
        candidate_partitions = {
            part for part in self.table.partitions() if part >= f"closed-{start_month}"
        }
        reopened = materialize(
            read_with_reopened_flag(candidate_partitions).filter("reopened")
        )
        spells = materialize(
            self._stored_form(reopened.select(*updates.columns).union(updates))
        )
        affected_partitions = self.table.partitions_of(
            reopened.select("part").union(spells.select("part"))
        )
        unchanged = (
            read_with_reopened_flag(affected_partitions)
            .filter("NOT reopened")
            .select(*spells.columns)
        )
        self.table.replace(unchanged.union(spells), affected_partitions)

    def read(self) -> DataFrame:
        """Return all spells. ``valid_to`` is the day before the next spell, or null if current."""
        return self.table.read().select(*SPELL_COLUMNS)

    def _stored_form(self, partial_spells: DataFrame) -> DataFrame:
        """Merge partial spells and add the ``part`` partition column."""
        month = "date_format(coalesce(valid_to, array_max(dates)), 'yyyy-MM')"
        shard = f"pmod(xxhash64(worker_id), {self.shards:d})"
        partition_expr = f"if(valid_to IS NULL, concat('open-', {month}, '-', {shard}), 'closed-' || {month})"
        return _merge_spells(partial_spells).withColumn("part", F.expr(partition_expr))


def _resolve_daily_branch(shifts: DataFrame) -> DataFrame:
    """Return one branch per worker and date, taking the first by name if there are several."""
    return shifts.groupBy("worker_id", "shift_date").agg(
        *alias_columns(branch="min(branch)")
    )


def _merge_spells(partial_spells: DataFrame) -> DataFrame:
    # Skew is bounded: a worker has at most one stored and one new entry per date.
    spells = partial_spells.repartition("worker_id")
    daily_branches = _resolve_daily_branch(
        spells.withColumn("shift_date", F.explode("dates"))
    )
    date_window = Window.partitionBy("worker_id").orderBy("shift_date")
    next_start = F.lead("valid_from").over(
        Window.partitionBy("worker_id").orderBy("valid_from")
    )
    return (
        daily_branches.withColumn(
            "moved", to_flag(F.col("branch") != F.lag("branch").over(date_window))
        )
        .withColumn("spell", F.sum("moved").over(date_window))
        .groupBy("worker_id", "spell", "branch")
        .agg(
            *alias_columns(
                valid_from="min(shift_date)",
                roster_days="count(*)",
                dates="sort_array(collect_list(shift_date))",
            )
        )
        .withColumn("valid_to", F.date_sub(next_start, 1))
        .select(*SPELL_COLUMNS, "dates")
    )
