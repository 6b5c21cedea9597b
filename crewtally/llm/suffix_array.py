"""Build a generalized suffix array and its longest common prefix (LCP) array with DataFrames.

The input has one row per symbol: ``doc_id``, ``position``, ``symbol`` (a long), ``remaining`` (the
length of the suffix starting there) and ``length`` (of the whole sequence). A document may contain
several sequences, each at consecutive positions. A suffix is identified by ``place``, a
(doc_id, position) struct that sorts by those fields in order.

Every table here grows with the input and is many times larger in memory than the Parquet size that
Spark uses to decide whether to broadcast it. All joins therefore use a sort-merge hint.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.skewsafe.joins import lookup_join
from crewtally.skewsafe.running import running_sum
from crewtally.sources.scratch import materialize_as_table, trigger_context_cleanup

# Longest power-of-two prefix length shared by two suffixes, from the last level with equal ranks.
_AGREEMENT = """
    shiftright(shiftleft(1, size(filter(zip_with(ranks, other_ranks, (a, b) -> a = b), x -> x))), 1)
"""


def rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Rank suffixes by prefix doubling and return ``place``, ``remaining`` and ``ranks``.

    ``ranks[k]`` orders the suffixes by their first 2^k symbols, and the array ends once that covers
    the whole suffix, so rank arrays sort in suffix order. A sequence is excluded from later
    iterations once all its suffixes are covered, which progressively shrinks the working set.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    base_columns = ["doc_id", "position", "remaining", "length"]
    suffixes = symbols.selectExpr(
        *base_columns, "symbol AS rank", "array(symbol) AS ranks"
    )
    completed = []
    prefix_length = 1
    max_length = symbols.agg(F.max("length")).first()[0] or 0
    while True:
        next_rank = F.when(
            F.col("remaining") > prefix_length,
            F.lead("rank", prefix_length).over(doc_window),
        )
        suffixes = _materialize_pass(suffixes.withColumn("following", next_rank))
        completed.append(suffixes.filter(F.col("length") <= prefix_length))
        if prefix_length >= max_length:
            break
        suffixes = suffixes.filter(F.col("length") > prefix_length)
        pairs = (
            suffixes.select("rank", "following").distinct().orderBy("rank", "following")
        )
        # Monotonic ids over sorted, distinct rows act as ranks with gaps and are stable on retry.
        ranked = pairs.withColumn("doubled", F.monotonically_increasing_id()).hint(
            "merge"
        )
        suffixes = lookup_join(
            suffixes, ranked, ["rank", "following"], "inner"
        ).selectExpr(
            *base_columns,
            "doubled AS rank",
            "if(following IS NULL, ranks, array_append(ranks, doubled)) AS ranks",
        )
        prefix_length *= 2
    output_exprs = ("struct(doc_id, position) AS place", "remaining", "ranks")
    return _materialize_pass(
        reduce(DataFrame.union, completed).selectExpr(*output_exprs)
    )


def build_suffix_array(suffixes: DataFrame) -> DataFrame:
    """Deduplicate :func:`rank_suffixes` output to the first ``place`` and add a sort ``index``."""
    distinct = suffixes.groupBy("ranks", "remaining").agg(F.min("place").alias("place"))
    return materialize_as_table(running_sum(distinct, [], ["ranks"], index=F.lit(1)))


def build_lcp_array(suffix_array: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return the nonzero LCP entries: ``index``, ``place``, its predecessor ``other`` and ``lcp``.

    Adjacent suffixes skip their longest common power-of-two prefix and are compared again from
    there. Skip lengths strictly decrease, so even the longest prefix takes only a few iterations.
    """
    predecessors = suffix_array.selectExpr(
        "index + 1 AS index",
        "place AS other",
        "ranks AS other_ranks",
        "remaining AS other_left",
    )
    pairs = suffix_array.join(predecessors.hint("merge"), "index").withColumns(
        {"most": F.least("remaining", "other_left"), "lcp": F.lit(0)}
    )
    can_extend = F.expr("skip > 1 AND lcp < most")
    completed = []
    while True:
        pairs = pairs.withColumn("skip", F.expr(_AGREEMENT)).filter("lcp + skip > 0")
        pairs = _materialize_pass(
            pairs.selectExpr(
                "index", "place", "other", "most", "skip", "lcp + skip AS lcp"
            )
        )
        completed.append(pairs.filter(~can_extend))
        pairs = pairs.filter(can_extend)
        if pairs.isEmpty():
            return reduce(DataFrame.union, completed).select(
                "index", "place", "other", "lcp"
            )
        for side, ranks_column in (("place", "ranks"), ("other", "other_ranks")):
            next_position = F.expr(
                f"struct({side}.doc_id AS doc_id, {side}.position + lcp AS position)"
            )
            rank_lookup = suffixes.selectExpr(
                "place AS onward", f"ranks AS {ranks_column}"
            )
            pairs = pairs.withColumn("onward", next_position).join(
                rank_lookup.hint("merge"), "onward"
            )


def find_repeat_occurrences(lcp_array: DataFrame, max_depth: int) -> DataFrame:
    """Return ``place`` and ``length`` for all but the first occurrence of each repeat.

    An LCP interval is a contiguous range of suffixes that share a prefix of some minimum length
    (its depth). It lists the occurrences of one repeat, whose length is the interval's minimum
    ``lcp``. Intervals are built for every depth up to ``max_depth``; repeat length is not limited.
    """
    depths = F.explode(F.sequence(F.lit(1), F.least("lcp", F.lit(max_depth))))
    numbered = running_sum(
        lcp_array.withColumn("depth", depths), ["depth"], ["index"], nth=F.lit(1)
    )
    # Gaps and islands: index minus row number is constant within a run of consecutive indexes.
    members = numbered.withColumn("stretch", F.col("index") - F.col("nth"))
    intervals = members.groupBy("depth", "stretch").agg(
        *alias_columns(original="min(least(place, other))", length="min(lcp)")
    )
    occurrences = lookup_join(
        members, intervals.hint("merge"), ["depth", "stretch"], "inner"
    ).selectExpr("explode(array(place, other)) AS place", "original", "length")
    return occurrences.filter("place <> original").drop("original")


def _materialize_pass(df: DataFrame) -> DataFrame:
    materialized = materialize_as_table(df)
    trigger_context_cleanup(df.sparkSession)
    return materialized
