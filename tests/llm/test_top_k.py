import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crewtally.llm import maxscore, queries, sql
from crewtally.llm.maxscore import Shard
from crewtally.llm.support.arrays import sizes_to_offsets
from crewtally.llm.top_k import quantise_vectors, top_k
from tests.comparison import assert_same_rows
from tests.llm.texts import assert_agrees_with_sql

LONG_MAX = 2**63 - 1
VECTOR_STRATEGY = st.dictionaries(st.integers(-2, 5), st.integers(-3, 3))


def brute_force_top_k(
    query: dict, vectors: dict[int, dict], k: int
) -> list[tuple[int, int]]:
    """Score every vector by dot product and return the top k (id, score) pairs."""
    scores = {
        i: sum(w * v.get(term, 0) for term, w in query.items())
        for i, v in vectors.items()
    }
    return sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]


def flatten_vectors(vectors: list[dict], dtype: type) -> tuple[np.ndarray, np.ndarray]:
    terms = np.array([term for vector in vectors for term in vector], np.int64)
    return terms, np.array([w for vector in vectors for w in vector.values()], dtype)


def make_shard(vectors: list[dict], dtype: type = float) -> Shard:
    offsets = sizes_to_offsets(np.array(list(map(len, vectors)), int))
    return Shard(np.arange(len(vectors)), offsets, *flatten_vectors(vectors, dtype))


def make_sparse_vectors(count: int, seed: int) -> list[dict]:
    """Generate TF-IDF-like vectors with Zipf-distributed terms and higher weights for rare terms."""
    rng = np.random.default_rng(seed)
    term_samples = (rng.zipf(1.3, 30) % 2_000 for _ in range(count))
    return [
        {int(t): int(rng.integers(2, 4) * 4 * math.log(t + 1.5)) for t in terms}
        for terms in term_samples
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(VECTOR_STRATEGY, max_size=40),
    VECTOR_STRATEGY,
    st.integers(1, 4),
    st.sampled_from([float, object]),
)
def test_shard_search_matches_brute_force(vectors, query, k, dtype):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(maxscore, "_FIRST_SEGMENT", 2)
        patch.setattr(maxscore, "_SEGMENT_GROWTH", 2)
        actual = make_shard(vectors, dtype).search(*flatten_vectors([query], dtype), k)
    assert list(zip(*actual, strict=True)) == brute_force_top_k(
        query, dict(enumerate(vectors)), k
    )


def test_sparse_search_skips_most_postings():
    vectors = make_sparse_vectors(8_000, 0)
    query_vectors = make_sparse_vectors(10, 1)
    shard = make_shard(vectors)
    for query in query_vectors:
        actual = shard.search(*flatten_vectors([query], float), 5)
        assert list(zip(*actual, strict=True)) == brute_force_top_k(
            query, dict(enumerate(vectors)), 5
        )
    total_postings = sum(
        len(query.keys() & vector.keys())
        for query in query_vectors
        for vector in vectors
    )
    assert shard.postings_read < 0.25 * total_postings


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_merge_across_shards_and_blocks_is_exact_with_duplicate_vectors(
    spark, skip_own_id
):
    vectors = dict(enumerate(make_sparse_vectors(300, 2), -100))
    vectors |= dict.fromkeys(range(-99, 200, 3), vectors[0])
    corpus_df = spark.createDataFrame(
        vectors.items(), "vec_id long, terms map<long, long>"
    )
    result_df = top_k(
        corpus_df.filter("vec_id % 5 = 0"), corpus_df, 3, skip_own_id, part_postings=700
    )
    expected = []
    for query_id in range(-100, 200, 5):
        candidates = {
            i: v for i, v in vectors.items() if i != query_id or not skip_own_id
        }
        hits = brute_force_top_k(vectors[query_id], candidates, 3)
        expected += [(query_id, rank, *hit) for rank, hit in enumerate(hits, 1)]
    assert_same_rows(result_df.collect(), expected)
    assert "Join" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_cases(spark):
    invalid_embeddings = [None, [1.0, None], [math.nan], [1.0, -math.inf]]
    rows = [
        (0, [1.0, -0.001]),
        (1, []),
        (2, [0.0, 0.0]),
        (3, [0.5]),
        (4, [-1.0, 1.0, 9.0]),
    ]
    rows += [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (5, [0.25, 0.0]),
        (5, None),
        (None, [9.0, 0.0]),
    ]
    rows += [(6, [1 / 256] * 20_000), *enumerate(invalid_embeddings, 10)]
    conflicting_columns = dict.fromkeys(
        ["terms", "score", "rank", "shard", "x", "i"], F.lit("extra")
    )
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>"
    ).withColumns(conflicting_columns)
    vectors_df = quantise_vectors(embeddings_df)
    expected_hits = [(5, 65_536), (3, 32_768), (6, 255), (1, 0), (2, 0), (4, -65_792)]
    result_df = top_k(vectors_df.filter("vec_id % 10 = 0"), vectors_df, k=9)
    assert_same_rows(
        result_df.collect(),
        [(0, rank, *hit) for rank, hit in enumerate(expected_hits, 1)],
    )
    assert top_k(vectors_df, vectors_df.limit(0)).collect() == []
    assert top_k(vectors_df.limit(0), vectors_df).collect() == []


def test_scores_are_exact_beyond_double_precision_and_saturate_at_long_max(spark):
    weights = {0: 2**31, 1: 2**30, 2: 2**30, 3: 2**60, 4: 2**61}
    rows = [(i, {0: weight, 1: i or 1, 2: None}) for i, weight in weights.items()]
    corpus_df = spark.createDataFrame(rows, "vec_id long, terms map<int, long>")
    hits = [(3, LONG_MAX), (4, LONG_MAX), (2, 2**61 + 2), (1, 2**61 + 1)]
    expected = [(0, rank, *hit) for rank, hit in enumerate(hits, 1)]
    assert_same_rows(
        top_k(corpus_df.filter("vec_id = 0"), corpus_df).collect(), expected
    )


def test_query_matches_brute_force_sql(spark, data_dir):
    result_df = queries.nearest_embeddings(spark, str(data_dir / "sf0.1"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_agrees_with_sql(
        result_df, sql.NEAREST_EMBEDDINGS, data_dir / "sf0.1", "embeddings"
    )
