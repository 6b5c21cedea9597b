"""Maintain the daily bonus table, which feeds statements and settlements."""

from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.functions.dates import date_of, timestamp_in_dates, timestamp_ntz_lit
from crewtally.operators.daily import get_affected_dates, daily_bonus
from crewtally.periods import days_between
from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.sources.catalog import validate_name
from crewtally.sources.digests import Digests, find_changed_dates, compute_daily_digests
from crewtally.sources.inputs import Sources
from crewtally.sources.table import StagedWrite, MissingTableError, Table

DESCRIPTION = (
    "Gross daily bonus of field workers, before speeding, attendance and branch deductions. "
    "Branches outside the scheme are included. Dates follow the local wall clock."
)
LABELS = {"area": "field_services", "grain": "worker_shift_day", "refresh": "daily"}

# The roster columns that the table depends on. Clock record corrections do not affect them.
_ROSTER_COLUMNS = (
    "worker_id",
    "shift_date",
    "branch",
    "worker_name",
    "start_s",
    "end_s",
)


class DailyBonusTable:
    """``<warehouse>/daily_bonus``, partitioned by business date.

    Its properties say what it was built from. Every write records the policy as ``rules``. A table
    that is kept incrementally also records the load time before which every ticket is included as
    ``loaded_up_to``, and the other inputs as ``digests``; after a plain rebuild both are null.
    ``refreshed`` lists the dates computed on their own since the last full build or catch-up.

    Once it has been written with a ``catalog_name``, other jobs can query it by that name, and
    every later write keeps the name current. They see one complete version at every moment.
    """

    def __init__(
        self,
        sources: Sources,
        warehouse: str,
        policy: Policy = DEFAULT_POLICY,
        description: str = DESCRIPTION,
        labels: Mapping[str, str] = LABELS,
        catalog_name: str | None = None,
    ):
        self.sources = sources
        self.policy = policy
        self.table = Table(
            sources.spark, warehouse, "daily_bonus", "business_date", arranged=True
        )
        self._about = {
            "description": description,
            "labels": dict(labels),
            "rules": repr(policy),
        }
        if catalog_name is not None:
            self._about["catalog_name"] = validate_name(catalog_name)

    def rebuild(self, incremental: bool = False) -> None:
        """Recompute and overwrite the whole table.

        With ``incremental``, an extra scan of the inputs records the state :meth:`catch_up` needs.
        """
        self.table.publish(self.prepare_rebuild(incremental))

    def prepare_rebuild(self, incremental: bool = False) -> StagedWrite:
        """Stage a :meth:`rebuild`, leaving the table unchanged until the write is published."""
        return self.table.prepare(
            self._build(),
            loaded_up_to=(
                _get_load_watermark(self.sources.services) if incremental else None
            ),
            digests=self._digests() if incremental else None,
            refreshed=[],
            **self._about,
        )

    def refresh(self, days: Collection[date]) -> None:
        """Recompute only the given business dates, whether or not any others are stored.

        Raises ``ValueError`` if the table was built with another policy, to avoid mixing pay rules.
        """
        properties = self.table.properties()
        if properties.get("rules", repr(self.policy)) != repr(self.policy):
            raise ValueError(
                f"only a rebuild can change the table's rules: {properties['rules']}"
            )
        refreshed_days = sorted({*properties.get("refreshed", ()), *map(str, days)})
        self.table.replace(
            self._build(days), days, refreshed=refreshed_days, **self._about
        )

    def catch_up(self) -> None:
        """Incrementally update the table to match a rebuild, recomputing only the affected dates.

        New tickets are detected by load time; the previous build's latest load is reprocessed in
        case it was incomplete. Late-arriving, updated and deleted trips and roster rows are
        detected by per-date digests. A policy or deny-list change can affect any date, so it
        triggers a full rebuild, as does a table that has no incremental state yet.
        """
        properties = self.table.properties()
        if properties.get("loaded_up_to") is None or properties["rules"] != repr(
            self.policy
        ):
            self.rebuild(incremental=True)
            return
        old_digests = properties.get("digests", {})
        new_digests = self._digests()
        if old_digests.get("excluded_workers") != new_digests["excluded_workers"]:
            self.rebuild(incremental=True)
            return
        roster_days = find_changed_dates(old_digests["shifts"], new_digests["shifts"])
        trip_days = find_changed_dates(
            old_digests["telemetry"], new_digests["telemetry"]
        )

        services = self.sources.services
        is_new = F.col("loaded_at") >= timestamp_ntz_lit(
            datetime.fromisoformat(properties["loaded_up_to"])
        )
        # A roster row also affects the pay of tickets that opened on its date and finished later.
        affected_tickets = services.filter(
            is_new | timestamp_in_dates("opened_at", roster_days)
        )
        ticket_days = {
            day
            for (day,) in get_affected_dates(affected_tickets, self.policy).collect()
        }
        refreshed_days = set(map(date.fromisoformat, properties["refreshed"]))
        if days := ticket_days | roster_days | trip_days | refreshed_days:
            self.table.replace(
                self._build(days),
                days,
                loaded_up_to=_get_load_watermark(services.filter(is_new))
                or properties["loaded_up_to"],
                digests=new_digests,
                refreshed=[],
                **self._about,
            )

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the whole table, the single date ``start``, or ``start`` to ``end`` inclusive.

        Raises for dates that were never computed, which would otherwise look like days without work.
        """
        days = None if start is None else days_between(start, end or start)
        properties = self.table.properties()
        if properties and "loaded_up_to" not in properties:
            stored_days = properties["refreshed"]
            if days is None or not set(map(str, days)) <= set(stored_days):
                raise MissingTableError(
                    f"the daily bonus table holds only {', '.join(stored_days)}"
                )
        return self.table.read(days)

    def _digests(self) -> dict[str, Digests]:
        sources = self.sources
        return compute_daily_digests(
            shifts=(sources.shifts.select(*_ROSTER_COLUMNS), F.col("shift_date")),
            telemetry=(sources.telemetry, date_of("started_at")),
            # The deny-list applies to all dates, so it uses a sentinel date.
            excluded_workers=(
                sources.excluded_workers,
                date_of(timestamp_ntz_lit(date.min)),
            ),
        )

    def _build(self, days: Collection[date] | None = None) -> DataFrame:
        sources = self.sources
        tables = (
            sources.services,
            sources.shifts,
            sources.telemetry,
            sources.excluded_workers,
        )
        return daily_bonus(*tables, self.policy, days)


def _get_load_watermark(services: DataFrame) -> str | None:
    return services.selectExpr("string(max(loaded_at))").first()[0]
