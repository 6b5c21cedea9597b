"""Driving reports: speeding context, bonus lost to the speed rule, and unapproved drivers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally import codes
from crewtally.functions.columns import null_as_false, alias_columns
from crewtally.functions.conduct import duty_period, trip_speed
from crewtally.functions.dates import date_of, fortnight_id, minutes_between
from crewtally.functions.pay import is_car
from crewtally.operators.attendance import filter_workday_shifts
from crewtally.operators.speeding import (
    TRIP_DAY,
    filter_valid_trips,
    compute_top_speeds,
)
from crewtally.operators.statements import filter_eligible_employees, worker_key
from crewtally.operators.worker_days import WORKER_DAY
from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.skewsafe.joins import lookup_join
from crewtally.skewsafe.running import running_max


def off_shift_trips(
    telemetry: DataFrame, shifts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return worker-days with off-shift trips. Speeding off shift still forfeits the bonus."""
    on_duty = F.expr(
        "exists(periods, duty -> started_at >= duty.start AND started_at < duty.end)"
    )
    is_speeding = trip_speed() >= policy.speeding_kmh
    return (
        lookup_join(
            filter_valid_trips(telemetry).distinct(), _duty_periods(shifts), TRIP_DAY
        )
        .withColumn("off", ~null_as_false(on_duty))
        .groupBy(*TRIP_DAY)
        .agg(
            *alias_columns(
                trips="count(*)",
                off_shift="count_if(off)",
                off_shift_speeding=F.count_if(F.col("off") & is_speeding),
            )
        )
        .filter("off_shift > 0")
    )


def _duty_periods(shifts: DataFrame) -> DataFrame:
    """Collect each worker's duty periods overlapping each date, keeping the longest per start time."""
    start, end = duty_period()
    return (
        filter_workday_shifts(shifts)
        .select("worker_id", *alias_columns(start=start, end=end))
        .filter("start < end")
        .withColumn(
            "trip_date", F.explode(F.sequence(date_of("start"), date_of("end")))
        )
        .groupBy(*TRIP_DAY, "start")
        .agg(*alias_columns(end="max(end)"))
        .groupBy(*TRIP_DAY)
        .agg(*alias_columns(periods="collect_list(struct(start, end))"))
    )


def speeding_trip_tickets(
    telemetry: DataFrame, services: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """As-of join each speeding trip to the worker's last dispatched ticket, with no lookback limit."""
    trips = (
        filter_valid_trips(telemetry)
        .filter(trip_speed() >= policy.speeding_kmh)
        .groupBy(*TRIP_DAY, F.col("started_at").alias("at"))
        .agg(*alias_columns(max_speed_kmh="max(max_speed_kmh)"))
    )
    speeding_days = trips.selectExpr(*TRIP_DAY, "true AS speeding_day").distinct()
    dispatches = services.filter(
        "worker_id IS NOT NULL AND service_id IS NOT NULL AND dispatched_at IS NOT NULL"
    ).withColumn("trip_date", date_of("dispatched_at"))
    # On days with no speeding trip, only the last dispatch can match a later trip. The id is
    # bitwise inverted so that max() breaks timestamp ties in favour of the smallest id.
    candidates = (
        lookup_join(dispatches, speeding_days, TRIP_DAY)
        .groupBy(*TRIP_DAY, F.expr("if(speeding_day, dispatched_at, NULL)"))
        .agg(
            *alias_columns(
                dispatch="max(struct(dispatched_at, ~service_id AS inverted_id))"
            )
        )
        .selectExpr("worker_id", "dispatch.dispatched_at AS at", "dispatch")
    )
    timeline = trips.drop("trip_date").unionByName(candidates, allowMissingColumns=True)
    # Dispatch rows have a null speed, so they sort before trips with the same timestamp.
    matched = running_max(
        timeline, ["worker_id"], ["at", "max_speed_kmh"], last=F.col("dispatch")
    )
    return matched.filter("max_speed_kmh IS NOT NULL").select(
        "worker_id",
        F.col("at").alias("started_at"),
        "max_speed_kmh",
        *alias_columns(
            service_id="~last.inverted_id",
            dispatched_at="last.dispatched_at",
            minutes_since_dispatch=minutes_between("last.dispatched_at", "at"),
        ),
    )


def speed_rule_gap(
    bonus: DataFrame,
    telemetry: DataFrame,
    stated_limit_kmh: float = 90,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare bonus lost to speeding under the applied rule and under the rule stated to workers.

    The stated rule has a lower limit and no exemption for motorcycles.
    """
    speeds = compute_top_speeds(telemetry).withColumnRenamed(
        "trip_date", "business_date"
    )
    top_speed = F.col("top_speed_kmh")
    gross_bonus = F.col("gross_bonus")
    violates_applied_rule = is_car() & (top_speed >= policy.speeding_kmh)
    violates_stated_rule = top_speed > stated_limit_kmh
    return (
        bonus.join(speeds, WORKER_DAY, "left")
        .groupBy(fortnight_id("business_date").alias("fortnight"), "vehicle")
        .agg(
            *alias_columns(
                bonus_rows="count(*)",
                applied_rows=F.count_if(violates_applied_rule),
                stated_rows=F.count_if(violates_stated_rule),
                applied_loss=F.sum(
                    F.when(violates_applied_rule, gross_bonus).otherwise(0)
                ),
                stated_loss=F.sum(
                    F.when(violates_stated_rule, gross_bonus).otherwise(0)
                ),
            )
        )
    )


def unapproved_drivers(
    employees: DataFrame,
    submissions: DataFrame,
    telemetry: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return active field staff who have recorded trips but no approved licence document."""
    staff = (
        filter_eligible_employees(employees, policy)
        .select("employee_id", "worker_key")
        .dropna()
    )
    status = F.col("status")
    document_state = (
        F.when(F.bool_or(status == codes.APPROVED), codes.APPROVED)
        .when(F.bool_or(status == codes.PENDING), codes.PENDING)
        .when(F.count(status) > 0, "refused")
    )
    documents = submissions.groupBy("employee_id").agg(
        document_state.alias("document_state")
    )
    trip_stats = (
        filter_valid_trips(telemetry)
        .distinct()
        .groupBy("worker_id")
        .agg(*alias_columns(trips="count(*)", last_trip_at="max(started_at)"))
    )
    return (
        lookup_join(staff.distinct(), documents, ["employee_id"])
        .fillna({"document_state": "not_sent"})
        .filter(F.col("document_state") != codes.APPROVED)
        .join(trip_stats, worker_key() == F.col("worker_key"))
        .select("employee_id", "worker_id", "document_state", "trips", "last_trip_at")
    )
