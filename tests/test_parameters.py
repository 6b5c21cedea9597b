"""Tests for parsing policy rules and query parameters from strings."""

import json
from dataclasses import asdict

import pytest

from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.queries.index import parse_parameters
from tests.samples import aug


def test_policy_round_trips_through_json():
    assert repr(Policy.from_json(json.dumps(asdict(DEFAULT_POLICY)))) == repr(
        DEFAULT_POLICY
    )


@pytest.mark.parametrize(
    ("rule", "value"),
    [
        ("excluded_managers", "Zorvan"),
        ("car_target", "7"),
        ("car_target", None),
        ("car_target", [7]),
        ("min_branch_staff", True),
        ("likely_swap_types", [5, "29"]),
        ("swap_tiers", [0.2, 2]),
        ("swap_tiers", [[0.2]]),
    ],
)
def test_rule_with_wrong_type_is_rejected(rule, value):
    with pytest.raises(ValueError, match=rule):
        Policy.from_json(json.dumps({rule: value}))


def test_query_parameters_are_cast_to_declared_types():
    settings = ["report_date=2025-08-21", "basis=gross", "warehouse=a=b"]
    expected = {"report_date": aug(21), "basis": "gross", "warehouse": "a=b"}
    assert parse_parameters("penalty_ledger", settings) == expected
    assert parse_parameters("event_preview", ["size=5"]) == {"size": 5}


@pytest.mark.parametrize(
    "setting", ["data_dir=x", "warehouse", "report_date=2025-08-32"]
)
def test_unknown_or_malformed_query_parameter_is_rejected(setting):
    with pytest.raises(ValueError):
        parse_parameters("penalty_ledger", [setting])
