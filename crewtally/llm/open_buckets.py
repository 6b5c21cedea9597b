"""Exact comparison of documents that share a bucket but were not connected through its hub.

An all-pairs comparison would be quadratic for a large group of pages generated from one template.
Two linear-time steps, neither of which introduces false negatives, resolve such groups first:

- prune documents that share too few shingles with other components to match any of them;
- compare the rest with the most representative document, which is the template if present.

The remaining components are compared block by block. These block pairs (*tiles*) have bounded size,
are distributed across the cluster, and emit only the links that merge two components.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.llm.support.arrays import concat_ranges, label_components
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize_as_table

BLOCK_WEIGHT = 1 << 18
# A document's weight is its shingle count plus this overhead, which also caps documents per block.
_DOCUMENT_WEIGHT = 256
_FINER_CUTS = 10


def find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return ``group``, ``doc_id`` and ``component`` for buckets that may contain missed links.

    Similar documents collide in many bands, so buckets are grouped by their smallest component id.
    """
    buckets = members.groupBy("bucket").agg(
        *alias_columns(group="min(component)", last="max(component)", size="count(*)")
    )
    unresolved_buckets = buckets.filter("group < last AND size > 2").select(
        "bucket", "group"
    )
    unresolved_members = lookup_join(members, unresolved_buckets, ["bucket"], "inner")
    return unresolved_members.select("group", "doc_id", "component").distinct()


def find_missed_links(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``node``, ``other``) links connecting components with similar documents in a group.

    ``groups`` has the columns of :func:`find_unresolved_groups` plus each document's ``shingles``.
    """
    groups = materialize_as_table(
        groups.withColumn("size", F.size("shingles").cast("long"))
    )
    candidates = materialize_as_table(_prune_by_upper_bound(groups, threshold))
    centres = candidates.groupBy("group").agg(
        *alias_columns(
            centre="min_by(struct(component, shingles), struct(1 - shared / size, doc_id))"
        )
    )
    intersection_size = F.size(F.array_intersect("shingles", "centre.shingles")).cast(
        "long"
    )
    centre_links = materialize_as_table(
        lookup_join(candidates, centres, ["group"], "inner")
        .filter("component <> centre.component")
        .filter(
            _meets_jaccard_threshold(
                intersection_size, F.col("size") + F.size("centre.shingles"), threshold
            )
        )
        .selectExpr("group", "component", "centre.component AS other")
        .distinct()
    )
    relabelled = lookup_join(
        candidates, centre_links, ["group", "component"]
    ).selectExpr(
        "group", "doc_id", "coalesce(other, component) AS component", "size", "shingles"
    )
    tiles = _assign_tiles(relabelled).groupBy("task", "group", "left", "right")
    tile_links = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, threshold), "node long, other long"
    )
    return tile_links.union(centre_links.select("component", "other"))


def _meets_jaccard_threshold(intersection_size, size_sum, threshold: Fraction):
    """Check the Jaccard threshold given two sets' intersection size and the sum of their sizes."""
    return (
        intersection_size * threshold.denominator
        >= (size_sum - intersection_size) * threshold.numerator
    )


def _prune_by_upper_bound(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep documents whose Jaccard upper bound, from ``shared`` shingles, meets the threshold."""
    exploded = groups.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shingle_stats = exploded.groupBy("group", "shingle").agg(
        *alias_columns(apart="min(component) < max(component)")
    )
    shared_shingles = lookup_join(
        exploded, shingle_stats.filter("apart"), ["group", "shingle"], "left_semi"
    )
    shared_counts = shared_shingles.groupBy("group", "doc_id").agg(
        F.count("*").alias("shared")
    )
    min_sizes = groups.groupBy("group").agg(F.min("size").alias("smallest"))
    rows = lookup_join(
        groups.join(shared_counts, ["group", "doc_id"]), min_sizes, ["group"], "inner"
    )
    best_match_size = F.greatest("shared", "smallest")
    return rows.filter(
        _meets_jaccard_threshold(
            F.col("shared"), F.col("size") + best_match_size, threshold
        )
    )


def _assign_tiles(rows: DataFrame) -> DataFrame:
    """Replicate each document to every tile (``left``, ``right``) that includes its block.

    A component exceeding ``BLOCK_WEIGHT`` forms its own *side*, whose blocks are not compared with
    each other. A group's smaller components share the null side. The tiles for each pair of sides
    are numbered and assigned round-robin to a ``task`` to avoid skew.
    """
    weight = F.sum(F.col("size") + _DOCUMENT_WEIGHT).alias("weight")
    side = F.when(F.col("weight") > BLOCK_WEIGHT, F.col("component"))
    components = rows.groupBy("group", "component").agg(weight).withColumn("side", side)
    # Split sides with few blocks further, into up to two tiles per shuffle partition.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_parts = math.isqrt(4 * n_partitions)
    n_blocks = F.sum("weight") / BLOCK_WEIGHT
    n_parts = F.ceil(
        F.greatest(n_blocks, F.least(n_blocks * _FINER_CUTS, F.lit(target_parts)))
    )
    sides = components.groupBy("group", "side").agg(
        *alias_columns(parts=n_parts, is_mixed="count(*) > 1")
    )
    layout = materialize_as_table(
        lookup_join(components, sides, ["group", "side"], "inner")
    )
    other_sides = layout.selectExpr(
        "group", "side AS other_side", "parts AS other_parts"
    ).distinct()

    doc_block = "struct(side, pmod(xxhash64(doc_id), parts) AS part, parts)"
    other_block = "struct(other_side AS side, other_part AS part, other_parts AS parts)"
    tile_columns = alias_columns(
        left=f"least({doc_block}, {other_block})",
        right=f"greatest({doc_block}, {other_block})",
        is_left=f"{doc_block} <= {other_block}",
        is_right=f"{doc_block} >= {other_block}",
    )
    tile_offset = "right.part * if(left.side <=> right.side, right.part + 1, 2 * left.parts) DIV 2"
    partition_id = f"int(pmod(hash(group, left.side, right.side) + {tile_offset} + left.part, {n_partitions}))"
    return (
        lookup_join(
            lookup_join(rows, layout, ["group", "component"], "inner"),
            other_sides,
            ["group"],
            "inner",
        )
        .filter("is_mixed OR NOT side <=> other_side")
        .withColumn("other_part", F.expr("explode(sequence(0L, other_parts - 1))"))
        .select("group", "component", "shingles", *tile_columns)
        .withColumn("task", F.expr(partition_id))
        .repartitionById(n_partitions, "task")
    )


def _compare_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Find links by intersecting each left set with all right sets using an inverted index."""
    component_ids, component_indices = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    shingle_sets = tile["shingles"].to_numpy()
    sizes = np.array(list(map(len, shingle_sets)))
    left_rows, right_rows = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    right_shingles = (
        tile["shingles"].take(right_rows).combine_chunks().flatten().to_numpy()
    )
    order = np.argsort(right_shingles)
    right_shingles, postings = (
        right_shingles[order],
        np.repeat(right_rows, sizes[right_rows])[order],
    )

    adjacency = np.zeros((len(component_ids), len(component_ids)), bool)
    for row in left_rows:
        starts, ends = (
            np.searchsorted(right_shingles, shingle_sets[row], side)
            for side in ("left", "right")
        )
        intersection_sizes = np.bincount(
            postings[concat_ranges(starts, ends - starts)], minlength=len(tile)
        )
        adjacency[
            component_indices[row],
            component_indices[
                _meets_jaccard_threshold(
                    intersection_sizes, sizes[row] + sizes, threshold
                )
            ],
        ] = True
    roots = component_ids[label_components(len(component_ids), *np.nonzero(adjacency))]
    return pa.table(
        {
            "node": component_ids[component_ids != roots],
            "other": roots[component_ids != roots],
        }
    )
