"""Proportional allocation of integer amounts over groups of any size, preserving exact totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.skewsafe.joins import lookup_join
from crewtally.skewsafe.running import running_sum
from crewtally.sources.scratch import materialize


def allocate_proportionally(
    df: DataFrame,
    by: Sequence[str],
    amount_col: str,
    weight_col: str,
    ties: Sequence[Column | str],
) -> DataFrame:
    """Allocate each group's amount to its rows as ``share``, using the largest remainder method.

    Amounts and weights must be non-negative integers. Shares are proportional to the weights, or
    equal if all weights are 0, and are rounded down. Leftover units go one each to the rows with
    the largest remainders, with ``ties`` as the tie-breaker. All arithmetic is exact.
    """
    totals = df.groupBy(*by).agg(
        *alias_columns(_total=f"sum({weight_col})", _rows="count(*)")
    )
    quota_exprs = alias_columns(
        _divisor="if(_total = 0, _rows, _total)",
        _product=f"{amount_col}::decimal(19) * if(_total = 0, 1, {weight_col})::decimal(18)",
        _floor="_product DIV _divisor",
        _remainder="bigint(_product % _divisor)",
    )
    quotas = lookup_join(df, totals, by, "inner").select("*", *quota_exprs)
    quotas = materialize(quotas.select(*df.columns, "_floor", "_remainder"))
    unallocated = quotas.groupBy(*by).agg(
        *alias_columns(_spare=f"max({amount_col}) - sum(_floor)")
    )
    quotas = lookup_join(quotas, unallocated, by, "inner")
    # Most amounts divide evenly, so rank only the groups with leftover units.
    order_by = [F.desc("_remainder"), *ties]
    ranked = running_sum(quotas.filter("_spare > 0"), by, order_by, _nth=F.lit(1))
    adjusted = ranked.selectExpr(*df.columns, "_floor + int(_nth <= _spare) AS share")
    return adjusted.union(quotas.filter("_spare = 0").select(*df.columns, "_floor"))
