"""Exact percentiles of integer values, computed from a histogram instead of a full sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns


def histogram_percentiles(
    histogram: DataFrame,
    by: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the total count and the requested nearest-rank percentiles for each group.

    ``histogram`` has one row per group and value, so the window processes only a group's distinct
    values, regardless of its original row count.
    """
    group_window = Window.partitionBy(*by)
    count_exprs = {
        "reached": F.sum(count_col).over(group_window.orderBy(value_col)),
        "total": F.sum(count_col).over(group_window),
    }
    percentile_exprs = {
        name: f"min(if(reached * 100 >= total * {percentile:d}, {value_col}, NULL))"
        for name, percentile in percentiles.items()
    }
    cumulative = histogram.withColumns(count_exprs)
    return cumulative.groupBy(*by).agg(
        F.sum(count_col).alias(count_col), *alias_columns(**percentile_exprs)
    )
