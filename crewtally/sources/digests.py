"""Per-date change detection for tables without a load timestamp."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns

# Maps each ISO date to a short digest of its rows, so the size depends only on the number of dates.
Digests = dict[str, str]


def compute_daily_digests(**tables: tuple[DataFrame, Column]) -> dict[str, Digests]:
    """Compute per-date digests for each named (DataFrame, date column) pair.

    Runs as one job without shuffling the source rows. A date's digest changes when a row is
    inserted, deleted, duplicated or updated, and is independent of row order and file layout.
    Rows with a null date are excluded.
    """
    digest_dfs = [
        df.filter(date_col.isNotNull())
        .groupBy(*alias_columns(source=F.lit(name), day=date_col))
        .agg(_build_digest_expr(df.columns).alias("digest"))
        .selectExpr("source", "string(day) AS day", "digest")
        for name, (df, date_col) in tables.items()
    ]
    digests_by_table = {name: {} for name in tables}
    for name, day, digest in reduce(DataFrame.unionByName, digest_dfs).collect():
        digests_by_table[name][day] = digest
    return digests_by_table


def find_changed_dates(
    before: Mapping[str, str], after: Mapping[str, str]
) -> set[date]:
    """Return the dates that were added, removed or changed between two sets of table digests."""
    return {date.fromisoformat(day) for day, _ in before.items() ^ after.items()}


def _build_digest_expr(columns: list[str]) -> Column:
    # Spark's hash skips nulls, so include null flags to detect a value moving to a null column.
    row_hash = F.hash(*columns, *map(F.isnull, columns))
    return F.concat_ws(":", F.count("*"), F.try_sum(row_hash))
