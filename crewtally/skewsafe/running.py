"""Running aggregates over groups of any size.

A window function sorts an entire group in one task, which fails for skewed keys such as a shared
login or a large branch. This module range-partitions the rows into roughly equal partitions,
regardless of key distribution. The window runs within each partition, and one partial aggregate
per group and partition carries the result into later partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


def running_sum(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add the running sum of each value within its group, including the current row."""
    return _running(
        df,
        by,
        order_by,
        values,
        F.sum,
        lambda local_sum, carry: local_sum + F.zeroifnull(carry),
    )


def running_max(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add each value's running maximum per group, including the current row and ignoring nulls."""
    return _running(df, by, order_by, values, F.max, F.greatest)


def _running(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both reads the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    partition_keys = [*by, _SLICE_COLUMN]
    carry_columns = {f"_carry_{name}": value for name, value in values.items()}
    # Both windows stay small: this one has one row per partition of a group, and the next one
    # covers a single partition.
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        partitioned.groupBy(*partition_keys)
        .agg(
            *alias_columns(
                **{name: aggregate(value) for name, value in carry_columns.items()}
            )
        )
        .withColumns(
            {name: aggregate(name).over(preceding_window) for name in carry_columns}
        )
        # Only groups that span a boundary have a carry, so fewer rows than partitions remain.
        .dropna(how="all", subset=list(carry_columns))
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    results = {
        name: combine(aggregate(value).over(running_window), F.col(f"_carry_{name}"))
        for name, value in values.items()
    }
    return (
        lookup_join(partitioned, F.broadcast(carry_df), partition_keys)
        .withColumns(results)
        .drop(_SLICE_COLUMN, *carry_columns)
    )
