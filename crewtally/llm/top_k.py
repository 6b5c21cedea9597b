"""Exact top-k inner product search over sparse or quantised vectors.

The corpus is partitioned into *shards* and the queries into *blocks*, both of bounded size, so
neither side is broadcast or held fully in memory. Each *tile* (a shard-block pair) indexes its
shard and runs its queries with MaxScore (:mod:`crewtally.llm.maxscore`). It returns the top matches
per query, which are then merged across shards. Vectors are hash-partitioned by id, so duplicate
vectors do not cause skew.

The cost is proportional to queries times vectors. MaxScore skips most postings for sparse vectors,
and about a third for dense ones.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.llm.maxscore import Shard
from crewtally.llm.support.arrays import sizes_to_offsets
from crewtally.llm.support.batches import MAX_TASKS
from crewtally.sources.scratch import materialize_as_table

# Overhead added to each vector's posting count, which also bounds the number of vectors per shard.
_VECTOR_WEIGHT = 8
_COPIES_PER_TASK = 8
_MAX_EXACT_DOUBLE = 2**52
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantise_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``terms``, a map from embedding index to ``floor(scale * x)``.

    Vectors that are null or have a null or non-finite component are dropped. Weights are clamped
    to the range of a long.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    entries = f"transform(embedding, (x, i) -> struct(i, floor({scale:d} * double(x))))"
    valid_df = vectors.select("vec_id", "embedding").filter(is_finite)
    return valid_df.selectExpr("vec_id", f"map_from_entries({entries}) AS terms")


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    part_postings: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, or all if there are fewer.

    Both inputs have ``vec_id`` and ``terms``, a map from integer terms to integer weights. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``; ties go to the smaller id. With
    ``exclude_self``, a query never matches the vector with the same id. ``part_postings`` is the
    target shard and block size in postings, and does not affect the result.

    Missing terms and null weights count as 0, so vectors may be empty or differ in length. Rows
    with a null id or null terms are dropped, and rows are deduplicated by id, keeping the greatest.
    Scores are exact, but clamped to the range of a long.
    """
    if min(k, part_postings) < 1:
        raise ValueError("k and part_postings must be at least 1")
    (corpus_df, n_shards), (queries_df, n_blocks) = (
        _prepare_vectors(df, part_postings) for df in (corpus, queries)
    )
    # Split queries further if cores would be idle. Splitting shards instead would weaken pruning.
    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(n_blocks, math.ceil(n_cores / n_shards))

    tiles_df = DataFrame.unionByName(
        _replicate_to_tiles(corpus_df, "shard", n_shards, "block", n_blocks).withColumn(
            "is_query", F.lit(False)
        ),
        _replicate_to_tiles(
            queries_df, "block", n_blocks, "shard", n_shards
        ).withColumn("is_query", F.lit(True)),
    )
    partitioned_df = _assign_tasks(
        tiles_df, f"shard * {n_blocks} + block", n_shards * n_blocks
    )
    matches_df = partitioned_df.groupBy("task", "shard", "block").applyInArrow(
        lambda tile: _search_tile(tile, k + exclude_self), _MATCH_SCHEMA
    )
    if exclude_self:
        matches_df = matches_df.filter("query_id <> vec_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = matches_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)


def _prepare_vectors(vectors: DataFrame, part_postings: int) -> tuple[DataFrame, int]:
    """Return ``terms`` and ``weights`` arrays deduplicated by id, and the partition count."""
    valid_df = vectors.select(F.col("vec_id").cast("long"), "terms").dropna()
    entries = "struct(map_keys(terms) AS terms, cast(map_values(terms) AS array<long>) AS weights)"
    deduped_df = valid_df.groupBy("vec_id").agg(
        *alias_columns(entries=f"max({entries})")
    )
    deduped_df = materialize_as_table(deduped_df.select("vec_id", "entries.*"))
    total_size = deduped_df.agg(F.sum(F.size("terms") + _VECTOR_WEIGHT)).first()[0] or 1
    return deduped_df, math.ceil(total_size / part_postings)


def _replicate_to_tiles(
    vectors: DataFrame, part_col: str, n_parts: int, other_col: str, n_other_parts: int
) -> DataFrame:
    """Assign each vector a partition id and replicate it for every partition of the other side."""
    vectors = vectors.withColumn(part_col, F.expr(f"pmod(xxhash64(vec_id), {n_parts})"))
    if n_other_parts > _COPIES_PER_TASK:
        # Spark sizes tasks by their input, so repartition before the explode to spread the work.
        n_salts = math.ceil(n_other_parts / _COPIES_PER_TASK)
        salted_key = f"{part_col} * {n_salts} + pmod(hash(vec_id), {n_salts})"
        vectors = _assign_tasks(vectors, salted_key, n_parts * n_salts).drop("task")
    return vectors.withColumn(
        other_col, F.expr(f"explode(sequence(0L, {n_other_parts - 1}))")
    )


def _assign_tasks(df: DataFrame, group_id_expr: str, n_groups: int) -> DataFrame:
    """Repartition groups by an explicit ``task`` id, as they are too slow to coalesce by size."""
    n_tasks = min(n_groups, MAX_TASKS)
    assigned_df = df.withColumn("task", F.expr(f"int(({group_id_expr}) % {n_tasks})"))
    return assigned_df.repartitionById(n_tasks, "task")


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` vectors in the tile's shard for each query in its block."""
    ids, offsets, terms, weights = _to_csr_arrays(
        tile.filter(pc.invert(tile["is_query"]))
    )
    query_ids, query_offsets, query_terms, query_weights = _to_csr_arrays(
        tile.filter(tile["is_query"])
    )
    bound_factors = (weights, query_weights, np.diff(query_offsets))
    score_bound = math.prod(
        np.abs(values.astype(float)).max(initial=1) for values in bound_factors
    )
    dtype = float if score_bound < _MAX_EXACT_DOUBLE else object
    shard = Shard(ids, offsets, terms, weights.astype(dtype))
    query_weights = query_weights.astype(dtype)

    matches = np.empty((2, len(query_ids), min(k, len(ids))), np.int64)
    for row, query_slice in enumerate(map(slice, query_offsets, query_offsets[1:])):
        matches[:, row] = shard.search(
            query_terms[query_slice], query_weights[query_slice], k
        )
    columns = [
        np.repeat(query_ids, matches.shape[2]),
        matches[0].ravel(),
        matches[1].ravel(),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _to_csr_arrays(vectors: pa.Table) -> tuple[np.ndarray, ...]:
    """Convert vectors to CSR arrays (ids, offsets, terms, weights), sorted by ascending id."""
    vectors = vectors.sort_by("vec_id")
    offsets = sizes_to_offsets(pc.list_value_length(vectors["terms"]).to_numpy())
    terms, weights = (pc.list_flatten(vectors[name]) for name in ("terms", "weights"))
    return (
        vectors["vec_id"].to_numpy(),
        offsets,
        terms.to_numpy(),
        weights.fill_null(0).to_numpy(),
    )
