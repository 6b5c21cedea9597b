"""Calendar values that parameterise a job: the report date and the fortnight."""

import calendar
import logging
import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

logger = logging.getLogger(__name__)

LAST_DAY_OF_FIRST_HALF = 15
LONGEST_FORTNIGHT_DAYS = 16


@dataclass(frozen=True, order=True)
class Fortnight:
    """A pay period: days 1 to 15 of a month, or day 16 to month end."""

    first: date
    last: date

    @classmethod
    def of(cls, day: date) -> "Fortnight":
        """Return the fortnight that contains ``day``."""
        if day.day <= LAST_DAY_OF_FIRST_HALF:
            return cls(day.replace(day=1), day.replace(day=LAST_DAY_OF_FIRST_HALF))
        month_length = calendar.monthrange(day.year, day.month)[1]
        return cls(
            day.replace(day=LAST_DAY_OF_FIRST_HALF + 1), day.replace(day=month_length)
        )

    @classmethod
    def parse(cls, text: str) -> "Fortnight":
        """Parse a fortnight id such as ``2025-08-Q2``."""
        match = re.fullmatch(r"(\d{4})-(\d{2})-Q([12])", text)
        if not match:
            raise ValueError(f"{text!r} is not a fortnight id such as 2025-08-Q2")
        year, month, half = map(int, match.groups())
        return cls.of(date(year, month, 1 if half == 1 else LAST_DAY_OF_FIRST_HALF + 1))

    @property
    def id(self) -> str:
        return f"{self.first:%Y-%m}-Q{1 if self.first.day == 1 else 2}"


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def fortnight_to_date(day: date) -> list[date]:
    """Return all dates from the start of the fortnight to ``day``, inclusive."""
    return days_between(Fortnight.of(day).first, day)


def choose_report_date(
    now: datetime, lag_days: int, time_zone: str, override: str | None = None
) -> date:
    """Return the report date: ``override`` if valid, otherwise the local date minus the lag.

    An override that is not a valid ``yyyy-MM-dd`` date is ignored with a warning, so that a typo
    does not fail the daily run.
    """
    if now.tzinfo is None:
        raise ValueError("the start of a run needs a time zone")
    if override:
        try:
            return _parse_iso_date(override)
        except ValueError:
            logger.warning(
                "Ignoring the report date override %r: not a valid date", override
            )
    return now.astimezone(ZoneInfo(time_zone)).date() - timedelta(days=lag_days)


def _parse_iso_date(text: str) -> date:
    day = date.fromisoformat(text)
    if day.isoformat() != text:
        raise ValueError(f"{text!r} is not written as yyyy-MM-dd")
    return day
