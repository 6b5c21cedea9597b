import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crewtally.llm import embedding_dedup, queries, sql
from crewtally.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    estimate_comparisons,
)
from crewtally.llm.projections import CYCLE, KEY_BITS, Projections
from tests.comparison import assert_same_rows
from tests.llm.texts import assert_agrees_with_sql, find_connected_components

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def clustered_dir(tmp_path_factory):
    """Write singleton vectors, exact duplicates, a dense cluster and near-threshold clusters."""
    rng = np.random.default_rng(0)
    clusters = [(1, 0)] * 300 + [(40, 0), (300, 0.03), (200, 0.15)] + [(4, 0.14)] * 60
    vectors = np.concatenate(
        [
            rng.normal(size=24) + noise * rng.normal(size=(n, 24))
            for n, noise in clusters
        ]
    )
    columns = {
        "vec_id": rng.permutation(len(vectors)),
        "embedding": list(vectors.astype(np.float32)),
        "label": rng.integers(2, size=len(vectors)),
    }
    output_dir = tmp_path_factory.mktemp("vectors")
    pq.write_table(pa.table(columns), output_dir / "embeddings.parquet")
    return output_dir


def test_query_matches_all_pairs_comparison(spark, clustered_dir):
    result_df = queries.near_duplicate_embeddings(spark, str(clustered_dir))
    assert_agrees_with_sql(
        result_df, sql.NEAR_DUPLICATE_EMBEDDINGS, clustered_dir, "embeddings"
    )


@pytest.mark.usefixtures("many_partitions")
def test_finds_all_matches_in_clusters_much_larger_than_window(
    spark, clustered_dir, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "CROWD_PIECE", 40)
    embeddings_df = queries.read_table(spark, str(clustered_dir), "embeddings")
    result_df = find_near_duplicate_vectors(embeddings_df, window=8)
    assert_agrees_with_sql(
        result_df, sql.NEAR_DUPLICATE_EMBEDDINGS, clustered_dir, "embeddings"
    )


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_towards(vectors, directions, cosines):
    """Rotate unit vectors towards ``directions``, to the given cosine similarity with the input."""
    orthogonal = normalize(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def make_clustered_vectors(count):
    """Generate vectors with cosine similarity of about 0.8, including 300 near-threshold pairs."""
    rng = np.random.default_rng(1)
    vectors = normalize(2 * rng.normal(size=64) + rng.normal(size=(count - 300, 64)))
    cosines = rng.uniform(0.979, 0.982, (300, 1))
    return np.concatenate(
        [vectors, rotate_towards(vectors[:300], rng.normal(size=(300, 64)), cosines)]
    )


def make_embeddings_df(spark, vectors):
    columns = {"vec_id": range(len(vectors)), "embedding": list(vectors)}
    return spark.createDataFrame(pa.table(columns)).withColumn("label", F.lit(0))


def test_finds_all_matches_among_vectors_with_shared_mean(spark):
    vectors = make_clustered_vectors(4_000)
    adjacency = vectors @ vectors.T >= 0.98
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in components.items()
    ]
    assert_same_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, vectors)).collect(),
        expected,
    )


def test_comparisons_grow_at_most_6x_for_4x_clustered_vectors(spark, record_property):
    small_estimate, large_estimate = (
        estimate_comparisons(make_embeddings_df(spark, make_clustered_vectors(n)))
        for n in (5_000, 20_000)
    )
    record_property("comparisons", (small_estimate, large_estimate))
    assert sum(large_estimate) <= 6 * sum(small_estimate)
    assert large_estimate[1] < 0.25 * sum(large_estimate)


@pytest.mark.parametrize("spread", [0.0, 0.02, 0.06, 1.0])
def test_false_negative_rate_at_threshold_is_bounded_across_spreads(spread):
    rng = np.random.default_rng(2)
    lsh = Projections(0.98, 128, 0.1)
    bits = 9.5
    missed = []
    # Each dimensionality uses a different set of random hyperplanes.
    for dimensions in range(40, 70):
        center = np.eye(dimensions)[0]
        vectors = normalize(center + spread * rng.normal(size=(20, dimensions)))
        neighbors = rotate_towards(
            vectors, center + 0.01 * rng.normal(size=vectors.shape), 0.98
        )
        candidate_mask = lsh.may_be_close(
            lsh.sketches(vectors), lsh.sketches(neighbors)
        )
        offsets, keys = lsh.keys(
            np.concatenate([vectors, neighbors]) - 0.7 * center, bits
        )
        key_lists = np.split(keys, offsets[1:-1])
        for a, b, is_candidate in zip(
            key_lists[:20], key_lists[20:], candidate_mask.diagonal(), strict=True
        ):
            passes = np.arange(min(len(a), len(b)))
            dropped_bits = KEY_BITS - (bits + passes % CYCLE / CYCLE).astype(int)
            missed.append(
                not is_candidate or ((a[passes] ^ b[passes]) >> dropped_bits).all()
            )
    assert np.mean(missed) < 0.13


def test_uses_max_vector_when_high_dimensional_vectors_share_id(spark):
    low, high = [0.5, -1.0] * 768, [1.0] * 1536
    rows = [
        (1, low, 0),
        (1, high, 0),
        (1, None, 0),
        (2, low, 0),
        (3, [*high[1:], 0.9], 0),
    ]
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), window=1
    )
    assert_same_rows(
        result_df.collect(), [*[(1, 1, 1, True)] * 3, (2, 0, 2, True), (3, 1, 1, False)]
    )


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    x_axis = [1.0, 0.0, 0.0, 0.0]
    at_threshold = [49.0, 9.0, 3.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors, 10)]
    rows += [
        (1, x_axis, 0),
        (2, at_threshold, 0),
        (2, at_threshold, 0),
        (3, x_axis, 1),
        (4, x_axis[:3], 0),
    ]
    rows += [
        (5, x_axis, None),
        (6, x_axis, None),
        (None, x_axis, 0),
        (7, [49.0, -9.0, -3.0, -3.1], 0),
    ]
    conflicting_columns = dict.fromkeys(
        ["node", "pass", "vector", "kept"], F.lit("extra")
    )
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumns(conflicting_columns)
    )
    singletons = [(n, 0, n, True) for n in [*range(10, 22), 3, 4, 5, 6, 7, None]]
    assert_same_rows(
        result_df.collect(), [(1, 1, 1, True), *[(2, 1, 1, False)] * 2, *singletons]
    )
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], EMBEDDING_SCHEMA)
        ).collect()
        == []
    )
