"""Registry of built-in queries: every public function in the query modules, keyed by name."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from crewtally.operators.penalties import Basis
from crewtally.queries import (
    audits,
    bonus,
    costs,
    deductions,
    messages,
    modelling,
    operations,
    streams,
    upkeep,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        bonus,
        deductions,
        messages,
        upkeep,
        audits,
        costs,
        operations,
        streams,
        modelling,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# String parser for each supported parameter type annotation.
_PARAMETER_PARSERS = {
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    str: str,
    str | None: str,
    Basis: str,
}


def parse_parameters(query_name: str, raw_args: Iterable[str]) -> dict[str, Any]:
    """A query's keyword arguments from texts such as ``report_date=2025-08-21``."""
    parsers = {
        name: _PARAMETER_PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(QUERIES[query_name]).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
        and parameter.annotation in _PARAMETER_PARSERS
    }
    parameters = {}
    for arg in raw_args:
        name, separator, raw_value = arg.partition("=")
        if name not in parsers or not separator:
            usage = (
                ", ".join(f"{name}=..." for name in parsers) or "no parameters as text"
            )
            raise ValueError(f"cannot set {arg!r}: {query_name} takes {usage}")
        parameters[name] = parsers[name](raw_value)
    return parameters
