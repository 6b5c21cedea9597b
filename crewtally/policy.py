"""Configurable business rules for the bonus scheme."""

import json
from dataclasses import dataclass
from typing import Any, NamedTuple, get_args, get_type_hints


class SwapTier(NamedTuple):
    """A bonus ``multiplier`` for car days with a swap ratio strictly less than ``below``."""

    below: float
    multiplier: float


@dataclass(frozen=True)
class Policy:
    """Bonus scheme thresholds, rates and lists. The defaults reflect the current rules."""

    # Points. A recovery of the half-point type earns 0.5; likely swaps count twice for motos.
    half_point_type: int = 85
    likely_swap_types: tuple[int, ...] = (5, 29, 35, 36, 53)
    # Night-shift work finished before this hour belongs to the previous business date.
    night_cutoff_hour: int = 10

    # Pay: daily point targets, the bonus for meeting the target and the rate per extra point.
    car_target: float = 6
    moto_target: float = 5
    target_bonus: float = 40
    extra_point_bonus: float = 15
    swap_tiers: tuple[SwapTier, ...] = (SwapTier(0.15, 2.5), SwapTier(0.30, 2))

    # Conduct.
    speeding_kmh: float = 96
    severe_speeding_kmh: float = 120
    clock_grace_minutes: int = 15

    # Branches.
    sla_minutes: int = 90
    min_branch_staff: int = 4
    # These managers' regions are excluded from the scheme.
    excluded_managers: tuple[str, ...] = ("Zorvan",)

    # Messages.
    field_roles: tuple[str, ...] = ("Auxiliar de rua", "Agente de Suporte de Rua")
    link_base: str = "https://example.com/"
    time_zone: str = "America/Sao_Paulo"

    @classmethod
    def from_json(cls, text: str) -> "Policy":
        """Build a policy from a JSON object of overrides to the defaults.

        Tiers are (upper bound, multiplier) pairs, e.g. ``{"swap_tiers": [[0.2, 2]]}``. Unknown keys
        and invalid types raise ``ValueError``, since either would silently produce incorrect pay.
        """
        field_types = get_type_hints(cls)
        overrides = dict(json.loads(text))
        if unknown_keys := overrides.keys() - field_types.keys():
            raise ValueError(f"unknown rules: {', '.join(sorted(unknown_keys))}")
        return cls(
            **{
                name: _coerce_value(field_types[name], value, name)
                for name, value in overrides.items()
            }
        )


@dataclass(frozen=True)
class CollectiveGoals:
    """Daily thresholds a branch must meet for its bonuses to be released. Bounds are inclusive.

    The scheme defines no defaults for the two goals, so callers must provide them.
    """

    min_sla_share: float
    min_recovery_rate: float
    max_recovery_rate: float = 1.0


DEFAULT_POLICY = Policy()


def _coerce_value(field_type: Any, value: Any, field_name: str) -> Any:
    """Validate a JSON value and coerce it to the policy field's declared type."""
    if type(value) is field_type or (field_type is float and type(value) is int):
        return value
    if isinstance(value, list) and field_type is SwapTier and len(value) == 2:
        return SwapTier(*(_coerce_value(float, item, field_name) for item in value))
    if isinstance(value, list) and get_args(field_type):
        return tuple(
            _coerce_value(get_args(field_type)[0], item, field_name) for item in value
        )
    raise ValueError(f"{json.dumps(value)} is not a valid value in {field_name}")
