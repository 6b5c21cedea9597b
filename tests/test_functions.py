"""Edge case tests for the column expression helpers."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crewtally.functions import dates, text
from crewtally.functions.columns import rounded_ratio
from crewtally.functions.dates import timestamp_ntz_lit
from crewtally.periods import Fortnight, days_between
from tests.samples import at, aug


@pytest.fixture(scope="module")
def evaluate(spark):
    return lambda columns: list(spark.range(1).select(*columns).first())


def string_literal(value):
    return F.lit(value).cast("string")


def test_minutes_are_truncated_toward_zero(evaluate):
    start = timestamp_ntz_lit(at(1, "08:00:50"))
    end = timestamp_ntz_lit(at(1, "08:16:10"))
    durations = [dates.minutes_between(start, end), dates.minutes_between(end, start)]
    assert evaluate(durations) == [15, -15]


def test_timestamp_helpers_ignore_dst_in_session_time_zone(evaluate):
    before_gap, in_gap = (
        timestamp_ntz_lit(datetime(2024, 3, 10, hour, 30)) for hour in (1, 2)
    )
    assert evaluate(
        [
            dates.minutes_between(before_gap, in_gap),
            dates.start_of_hour(in_gap),
            dates.combine_date_time(before_gap, F.lit(4 * 3600)),
        ]
    ) == [60, datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 4)]


def test_fortnight_columns_match_python_implementation(spark):
    days = days_between(date(2023, 12, 1), date(2024, 3, 31))
    df = spark.range(1).select(
        F.explode(F.sequence(F.lit(days[0]), F.lit(days[-1]))).alias("d")
    )
    actual = df.select(dates.fortnight_id("d"), dates.fortnight_end("d")).collect()
    assert actual == [(Fortnight.of(day).id, Fortnight.of(day).last) for day in days]


def test_timestamp_in_dates_handles_ranges_gaps_and_empty_list(evaluate):
    timestamp = timestamp_ntz_lit(at(2, "23:59:59.999999"))
    date_lists = [[aug(1), aug(2)], [aug(1), aug(3)], [aug(2), aug(9)], []]
    assert evaluate(
        dates.timestamp_in_dates(timestamp, days) for days in date_lists
    ) == [True, False, True, False]


def test_time_buckets_are_fixed_width_and_aligned_to_midnight(evaluate):
    timestamps = [
        at(5, "00:00"),
        at(5, "00:29:59"),
        at(5, "00:30"),
        at(5, "23:59:59"),
        at(6, "00:00"),
    ]
    buckets = evaluate(
        dates.time_bucket(timestamp_ntz_lit(timestamp), 30) for timestamp in timestamps
    )
    assert [bucket - buckets[0] for bucket in buckets] == [0, 0, 1, 47, 48]


def test_ratios_round_half_away_from_zero(evaluate):
    cases = {
        (23, 40): 0.58,
        (1, 8): 0.13,
        (1, -8): -0.13,
        (4, 27): 0.15,
        (1, 0): None,
        (0, -1): 0,
    }
    actual = evaluate(rounded_ratio(F.lit(n), F.lit(float(d)), 2) for n, d in cases)
    assert actual == list(cases.values())
    assert math.copysign(1, actual[-1]) == 1


def test_title_case(evaluate):
    cases = {
        "ANA-MARIA DA SILVA": "Ana-Maria Da Silva",
        "ÉRICO J.ÁVILA": "Érico J.Ávila",
        "D'ÁVILA": "D'ávila",
        " A.  B- -C. ": " A.  B- -C. ",
        "": "",
        None: None,
    }
    assert evaluate(text.title_case(string_literal(name)) for name in cases) == list(
        cases.values()
    )


def test_first_name_is_not_trimmed(evaluate):
    cases = {"Ana Silva": "Ana", " Ana": "", "Ana": "Ana", None: None}
    assert evaluate(text.first_name(string_literal(name)) for name in cases) == list(
        cases.values()
    )


def test_money_has_two_decimals_and_no_thousands_separator(evaluate):
    amounts = [F.lit(Decimal("12345.5")), F.lit(0), F.lit(None)]
    assert evaluate(map(text.money_text, amounts)) == ["12345.50", "0.00", "0.00"]


def test_templates_escape_values_once_and_preserve_literal_braces(spark):
    df = spark.range(1).select(
        string_literal("<a&lt;'{b}\">").alias("a"), string_literal(None).alias("b")
    )
    html = df.select(text.render_template("p { x: 1 }<p>{a}|{b}|</p>")).first()[0]
    assert html == "p { x: 1 }<p>&lt;a&amp;lt;&#39;{b}&quot;&gt;||</p>"
