"""Joins for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.skewsafe.sizing import deal_if_large, is_large_input


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on the given columns using null-safe equality.

    Use this when ``df`` may be skewed on the join key. Spark splits a skewed join only if both
    sides come directly from a shuffle, but a plain join to an aggregate reuses the aggregate's
    partitioning. The null-safe keys differ from any grouping key, so ``lookup_df`` is shuffled for
    the join (or broadcast, if it is small enough) and the skewed partition can be split.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def lookup_join_by_id(
    df: DataFrame, lookup_df: DataFrame, on: str, size: float
) -> DataFrame:
    """Left join like :func:`lookup_join`, partitioned for an input of ``size`` bytes.

    IDs in ``lookup_df`` must be unique and non-null. Each task holds only its partition of them and
    streams ``df`` without sorting, so repeated IDs in ``df`` use no extra memory. Rows with a null
    ID cannot match and bypass the shuffle, which would put them all in one partition.
    """
    if not is_large_input(df.sparkSession, size):
        return lookup_join(df, lookup_df, [on])
    has_id = F.col(on).isNotNull()
    build_side = deal_if_large(lookup_df, [on], size).hint("shuffle_hash")
    joined = deal_if_large(df.filter(has_id), [on], size).join(build_side, on, "left")
    combined = joined.unionByName(df.filter(~has_id), allowMissingColumns=True)
    return combined.select(*df.columns, *lookup_df.drop(on).columns)
