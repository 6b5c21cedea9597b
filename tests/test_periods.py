from datetime import UTC, date, datetime

import pytest

from crewtally.periods import Fortnight, choose_report_date, days_between

NOW = datetime(2025, 8, 23, 1, 30, tzinfo=UTC)
TIME_ZONE = "America/Sao_Paulo"


@pytest.mark.parametrize(
    ("day", "name", "first", "last"),
    [
        (date(2024, 2, 15), "2024-02-Q1", 1, 15),
        (date(2024, 2, 16), "2024-02-Q2", 16, 29),
        (date(2025, 12, 31), "2025-12-Q2", 16, 31),
    ],
)
def test_fortnight_from_date(day, name, first, last):
    fortnight = Fortnight.of(day)
    assert (fortnight.id, fortnight.first.day, fortnight.last.day) == (
        name,
        first,
        last,
    )
    assert Fortnight.parse(name) == fortnight


@pytest.mark.parametrize("text", ["2025-08-Q3", "2025-13-Q1", "2025-8-Q1"])
def test_invalid_fortnight_ids_are_rejected(text):
    with pytest.raises(ValueError):
        Fortnight.parse(text)


def test_days_between_is_inclusive():
    assert [day.day for day in days_between(date(2025, 7, 30), date(2025, 8, 1))] == [
        30,
        31,
        1,
    ]


def test_report_lag_is_relative_to_local_date():
    assert choose_report_date(NOW, 2, TIME_ZONE) == date(2025, 8, 20)


def test_valid_override_takes_precedence():
    assert choose_report_date(NOW, 2, TIME_ZONE, "2025-08-15") == date(2025, 8, 15)


@pytest.mark.parametrize(
    "override", ["2025-08-32", "20250815", "15/08/2025", "2025-W33-5"]
)
def test_invalid_override_is_ignored_with_a_warning(override, caplog):
    assert choose_report_date(NOW, 2, TIME_ZONE, override) == date(2025, 8, 20)
    assert override in caplog.text


def test_naive_datetime_is_rejected():
    with pytest.raises(ValueError, match="time zone"):
        choose_report_date(NOW.replace(tzinfo=None), 2, TIME_ZONE)
