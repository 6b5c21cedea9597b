"""Helpers for inspecting shuffle columns and partitioning in ``explain`` output."""

import re
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def get_planned_shuffles(df: DataFrame) -> list[tuple[str, str]]:
    """Return the input columns and partitioning of each planned shuffle as strings."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan.getvalue()
    )


def count_column_shuffles(column: str, job: Callable[[], None]) -> int:
    """Run ``job`` and count the shuffles that include ``column`` in its single Parquet write."""
    original_parquet = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_parquet
    ) as mock_parquet:
        job()
    [call] = mock_parquet.call_args_list
    return sum(
        f"{column}#" in columns for columns, _ in get_planned_shuffles(call.args[0]._df)
    )
