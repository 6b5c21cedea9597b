"""Test helpers for comparing results with each other and with DuckDB, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
from pyspark.sql import DataFrame

from crewtally.sources.schemas import SCHEMAS


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_order)


def get_input_files(df: DataFrame) -> set[Path]:
    """Return the local paths of the files that ``df`` reads."""
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance for summation order."""
    actual = sorted(actual, key=_order)
    expected = sorted(expected, key=_order)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"first difference:\n  found    {tuple(actual_row)}\n  expected {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, folder: str | Path) -> None:
    """Assert that ``df`` has the same columns and rows as ``query`` returns in DuckDB.

    The query must return at least one row, or the comparison would pass vacuously.
    """
    with connect_duckdb(folder) as connection:
        result = connection.sql(query)
        columns = result.columns
        expected = result.fetchall()
    assert expected, "the data gives this query no rows"
    assert df.columns == columns, f"found {df.columns}, expected {columns}"
    assert_same_rows(df.collect(), expected)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _order(row: Sequence) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    rounded_floats = [
        round(value, 6) + 0.0 if isinstance(value, float) else None for value in row
    ]
    return repr(non_floats), repr(rounded_floats)
