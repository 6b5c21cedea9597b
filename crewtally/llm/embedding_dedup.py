"""Cluster near-duplicate embeddings with multi-pass random-projection LSH.

Each pass hashes every vector to a key of sign bits (:mod:`crewtally.llm.projections`) and sorts the
vectors by that key. Similar vectors tend to share a long prefix, so each is compared with a bounded
*window* of its neighbours in sort order. The result is the union of all passes' verified pairs.

Windows end only at prefix boundaries, and the prefix is long enough that unrelated vectors rarely
overflow a window. A *hot bucket* is a prefix that does overflow, as happens with truly similar
vectors. It is split into blocks and compared exhaustively, block against block. A pair is therefore
found whenever it shares a prefix in any pass.

A *tile* is a window or a pair of blocks. Each tile is prefiltered on compact sketches, so only
vectors with a candidate match are shuffled. Verification returns match counts and a spanning forest
instead of all pairs. Each pair is counted only in the first pass that compares it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.llm.projections import CYCLE, KEY_BITS, SKETCH_BYTES, Projections
from crewtally.llm.support.arrays import (
    to_binary_array,
    changes,
    to_list_array,
    label_components,
)
from crewtally.llm.support.batches import batch_udf
from crewtally.llm.support.words import text_bytes
from crewtally.skewsafe.components import connected_components
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize_as_table

CROWD_PIECE = 768
#: Approximate number of vectors sampled per label to fit its centre and prefix length.
SAMPLE_SIZE = 512

# Vectors are compared only within a *space*: the same label and dimensionality.
_SPACE_KEYS = ["label", "dimensions"]
_PREFIX_KEYS = ["pass", "space", "prefix"]
# A *group* is a window or a hot bucket, identified by one of its node ids.
_TILE_KEYS = ["pass", "group", "first", "second"]
_CANDIDATE_SCHEMA = (
    "pass int, group long, first long, second long, piece long, node long"
)

_IS_VALID_VECTOR = """
    label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))
    AND exists(embedding, x -> x <> 0)
"""


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    window: int = 128,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Link vectors with the same ``label`` and a cosine similarity of at least ``min_cosine``.

    For each input row, returns ``vec_id``, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether the row has
    that id). Similarity is computed in double precision, and no pair below the threshold is linked.
    A pair exactly at the threshold is missed with probability at most ``miss_rate``, at any scale.

    A vector is never linked if its label is null, or if it is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different lengths are never linked. Rows with a null id are
    kept, with a null component. Rows that share an id all use the greatest valid vector among them.
    """
    search = _build_validated_projections(min_cosine, window, miss_rate)
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    valid_df, distinct_df = _deduplicate_vectors(rows)
    edges = materialize_as_table(_compare_neighbours(distinct_df, search))
    match_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    results = distinct_df.select("node", "copies").join(match_counts, "node", "left")
    results = results.join(connected_components(edges), "node", "left")

    id_to_node = lookup_join(valid_df, distinct_df, ["vector"], "inner").select(
        "vec_id", "node"
    )
    return lookup_join(
        lookup_join(rows.select("vec_id"), id_to_node, ["vec_id"]), results, ["node"]
    ).selectExpr(
        "vec_id",
        "zeroifnull(copies - 1) + zeroifnull(partners) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
        "vec_id <=> component_id AS kept",
    )


def estimate_comparisons(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    window: int = 128,
    miss_rate: float = 1e-6,
) -> tuple[int, int]:
    """Estimate how many pairs :func:`find_near_duplicate_vectors` would prefilter.

    Returns the number of pairs in windows and the number in hot buckets.
    """
    assignments, hot_buckets = _assign_prefixes(
        _deduplicate_vectors(vectors)[1],
        _build_validated_projections(min_cosine, window, miss_rate),
    )
    totals = hot_buckets.selectExpr(
        "zeroifnull(sum(size))", "zeroifnull(sum(size * (size - 1) DIV 2))"
    )
    n_hot_rows, n_hot_pairs = totals.first()
    return (assignments.count() - n_hot_rows) * window // 2, n_hot_pairs


def _build_validated_projections(
    min_cosine: float, window: int, miss_rate: float
) -> Projections:
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1) or window < 1:
        raise ValueError(
            "min_cosine and miss_rate must lie between 0 and 1, and window above 0"
        )
    return Projections(min_cosine, window, miss_rate)


def _deduplicate_vectors(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one valid ``vector`` per id, and the distinct vectors with ``node`` and ``copies``."""
    valid_df = (
        rows.filter("vec_id IS NOT NULL").filter(_IS_VALID_VECTOR).groupBy("vec_id")
    )
    valid_df = valid_df.agg(*alias_columns(vector="max(struct(label, embedding))"))
    distinct_df = valid_df.groupBy("vector").agg(
        *alias_columns(node="min(vec_id)", copies="count(*)")
    )
    return valid_df, materialize_as_table(distinct_df)


def _compare_neighbours(distinct_df: DataFrame, search: Projections) -> DataFrame:
    """Return the new match count (``partners``) and a connected ``other`` per tile and ``node``."""
    assignments, hot_buckets = _assign_prefixes(distinct_df, search)
    sorted_df = lookup_join(
        assignments, hot_buckets, _PREFIX_KEYS, "left_anti"
    ).repartitionByRange(*_PREFIX_KEYS)
    sorted_df = sorted_df.sortWithinPartitions(*_PREFIX_KEYS, "key").drop("key")
    window_candidates = sorted_df.mapInArrow(
        partial(_filter_window_candidates, search), _CANDIDATE_SCHEMA
    )

    n_blocks_expr = f"ceil(size / {CROWD_PIECE})"
    hot_rows = lookup_join(assignments, hot_buckets, _PREFIX_KEYS, "inner").select(
        "*", *alias_columns(piece=f"pmod(xxhash64(node), {n_blocks_expr})")
    )
    tiles = hot_rows.withColumn(
        "other", F.expr(f"explode(sequence(0L, {n_blocks_expr} - 1))")
    ).select(
        "*",
        *alias_columns(first="least(piece, other)", second="greatest(piece, other)"),
    )
    tiles = tiles.select(*_TILE_KEYS, "piece", "node", "sketch").groupBy(_TILE_KEYS)
    hot_candidates = tiles.applyInArrow(
        lambda tile: _filter_tile_candidates(search, tile), _CANDIDATE_SCHEMA
    )

    candidates = materialize_as_table(window_candidates.union(hot_candidates))
    history = candidates.groupBy("node").agg(
        *alias_columns(history="collect_set(struct(pass, group))")
    )
    node_details = distinct_df.select("node", "copies", "vector.embedding").join(
        history, "node"
    )
    # Filtered tile sizes are skewed. Range partitioning balances rows per task; hashing would not.
    enriched_df = lookup_join(
        candidates, node_details, ["node"], "inner"
    ).repartitionByRange(*_TILE_KEYS)
    return enriched_df.groupBy(_TILE_KEYS).applyInArrow(
        lambda tile: _verify_candidates(search, tile),
        "node long, other long, partners long",
    )


def _assign_prefixes(
    distinct_df: DataFrame, search: Projections
) -> tuple[DataFrame, DataFrame]:
    """Return each node's ``key`` and ``prefix`` per pass, and the hot buckets."""
    nodes = distinct_df.selectExpr(
        "node", "vector.*", "size(vector.embedding) AS dimensions"
    )
    project_udf = batch_udf(
        partial(_project, search), "keys array<long>, sketch binary"
    )
    signs = project_udf(
        "embedding", F.expr("coalesce(centre, array_repeat(0D, dimensions))"), "bits"
    )
    projected_df = lookup_join(
        nodes, _compute_space_params(nodes, search), _SPACE_KEYS, "inner"
    ).withColumn("signs", signs)
    hashed_df = materialize_as_table(
        projected_df.select("node", "space", "bits", "signs.*")
    )

    shift_expr = f"{KEY_BITS} - int(bits + pass % {CYCLE} / {CYCLE})"
    assignments = hashed_df.selectExpr(
        "*", "posexplode(keys) AS (pass, key)"
    ).selectExpr(
        "pass",
        "space",
        f"shiftright(key, {shift_expr}) AS prefix",
        "key",
        "node",
        "sketch",
    )
    bucket_sizes = assignments.groupBy(_PREFIX_KEYS).agg(
        *alias_columns(size="count(*)", group="min(node)")
    )
    return assignments, materialize_as_table(
        bucket_sizes.filter(F.col("size") > search.window)
    )


def _compute_space_params(nodes: DataFrame, search: Projections) -> DataFrame:
    """Fit ``centre`` and prefix ``bits`` per space. Spaces no larger than a window need neither."""

    def fit_space(sample: pa.Table) -> pa.Table:
        vectors = _l2_normalize(sample.sort_by("node")["embedding"])
        centre, bits = search.fit(vectors, sample["size"][0].as_py())
        return pa.table(
            {"space": sample["space"][:1], "centre": [centre], "bits": [bits]}
        )

    spaces = nodes.groupBy(_SPACE_KEYS).agg(
        *alias_columns(space="min(node)", size="count(*)")
    )
    is_sampled = f"pmod(xxhash64(node), size) < {SAMPLE_SIZE} OR node = space"
    large_space_nodes = lookup_join(
        nodes, spaces.filter(F.col("size") > search.window), _SPACE_KEYS, "inner"
    )
    samples = (
        large_space_nodes.filter(is_sampled)
        .select("space", "size", "node", "embedding")
        .groupBy("space")
    )
    space_params = samples.applyInArrow(
        fit_space, "space long, centre array<double>, bits double"
    )
    return materialize_as_table(
        spaces.join(space_params, "space", "left").fillna({"bits": 0.0})
    )


def _project(
    search: Projections, embeddings: pa.ListArray, centres: pa.ListArray, bits: pa.Array
) -> pa.StructArray:
    """Compute the LSH keys and sketch of each vector."""
    lengths = embeddings.value_lengths().to_numpy()
    results = []
    for length in np.unique(lengths):
        mask = lengths == length
        vectors = _l2_normalize(embeddings.filter(mask))
        keys = search.keys(
            vectors - _to_matrix(centres.filter(mask)), bits.to_numpy()[mask]
        )
        sketches = SKETCH_BYTES * np.arange(len(vectors) + 1), search.sketches(vectors)
        columns = [to_list_array(*keys), to_binary_array(*sketches)]
        results.append(pa.StructArray.from_arrays(columns, ["keys", "sketch"]))
    return pa.concat_arrays(results).take(
        np.argsort(np.argsort(lengths, kind="stable"))
    )


def _filter_window_candidates(
    search: Projections, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter sorted prefix assignments to those with a candidate match in their window.

    A window contains all rows of the prefixes that start in the same range of ``window`` rows.
    """
    for rows, starts in _rebatch_by_prefix(batches):
        passes, spaces, nodes = (
            rows[name].to_numpy() for name in ("pass", "space", "node")
        )
        is_window_start = (
            changes(passes[starts])
            | changes(spaces[starts])
            | changes(starts // search.window)
        )
        bounds = np.append(starts[is_window_start], len(rows))
        sketches = _to_sketch_matrix(rows["sketch"])
        is_candidate = np.empty(len(rows), bool)
        for start, end in pairwise(bounds):
            pair_mask = search.may_be_close(sketches[start:end], sketches[start:end])
            is_candidate[start:end] = pair_mask.sum(axis=1) > 1
        block_columns = dict.fromkeys(
            ["first", "second", "piece"], np.zeros(len(rows), np.int64)
        )
        groups = np.repeat(nodes[bounds[:-1]], np.diff(bounds))
        yield pa.record_batch(
            {"pass": passes, "group": groups, **block_columns, "node": nodes}
        ).filter(is_candidate)


def _rebatch_by_prefix(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so no prefix spans two batches, and yield each with its prefix start offsets."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        starts = np.flatnonzero(
            np.any([changes(rows[name].to_numpy()) for name in _PREFIX_KEYS], 0)
        )
        if len(starts) > 1:
            yield rows[: starts[-1]], starts[:-1]
        carryover = [rows[starts[-1] :]]
    for rows in carryover:
        yield rows, np.zeros(1, np.int64)


def _filter_tile_candidates(search: Projections, tile: pa.Table) -> pa.Table:
    """Filter a hot bucket's tile to the rows with a candidate match on the opposite side."""
    sketches, (left, right) = _to_sketch_matrix(
        tile["sketch"].combine_chunks()
    ), _split_tile_sides(tile)
    pair_mask = search.may_be_close(sketches[left], sketches[right]) & (
        left[:, None] != right
    )
    candidate_rows = np.union1d(
        left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)]
    )
    return tile.drop_columns("sketch").take(candidate_rows)


def _verify_candidates(search: Projections, tile: pa.Table) -> pa.Table:
    """Link the tile's pairs that meet the cosine threshold and were not seen in an earlier pass."""
    vectors, (left, right) = _scale_vectors(tile["embedding"]), _split_tile_sides(tile)
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    is_unique_pair = (tile["first"][0] != tile["second"][0]) | (left[:, None] < right)
    rows, columns = np.nonzero((cosines >= search.min_cosine) & is_unique_pair)
    left, right = left[rows], right[columns]
    for group_ids in _previous_pass_group_ids(tile):
        is_new = group_ids[left] != group_ids[right]
        left, right = left[is_new], right[is_new]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)
    np.add.at(match_counts, left, copies[right])
    np.add.at(match_counts, right, copies[left])
    representatives = nodes[label_components(len(tile), left, right)]
    return pa.table(
        {"node": nodes, "other": representatives, "partners": match_counts}
    ).filter(match_counts > 0)


def _previous_pass_group_ids(tile: pa.Table) -> np.ndarray:
    """Return an id per earlier pass and row. Rows that shared a group in a pass get the same id."""
    history = tile["history"].combine_chunks()
    rows = np.repeat(np.arange(len(tile)), history.value_lengths().to_numpy())
    passes, groups = (field.to_numpy() for field in history.flatten().flatten())
    is_earlier = passes < tile["pass"][0].as_py()
    earlier_passes, pass_indices = np.unique(passes[is_earlier], return_inverse=True)
    group_ids = np.tile(~np.arange(len(tile)), (len(earlier_passes), 1))
    group_ids[pass_indices, rows[is_earlier]] = np.unique(
        groups[is_earlier], return_inverse=True
    )[1]
    return group_ids


def _split_tile_sides(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of the tile's first and second blocks, which may be the same block."""
    block_ids = tile["piece"].to_numpy()
    return [
        np.flatnonzero(block_ids == tile[side][0].as_py())
        for side in ("first", "second")
    ]


def _to_sketch_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(text_bytes(column)[0], np.int8).reshape(-1, SKETCH_BYTES)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _scale_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two so squaring cannot overflow."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _scale_vectors(embeddings)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
