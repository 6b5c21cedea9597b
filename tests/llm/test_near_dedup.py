import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from crewtally.llm import hyperminhash, open_buckets, queries, sql
from crewtally.llm.near_dedup import find_near_duplicate_groups
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.llm.texts import (
    assert_agrees_with_sql,
    replace_words,
    make_random_words,
    find_connected_components,
)

GROUP_SCHEMA = "group long, doc_id long, component long, shingles array<long>"


def extract_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(shingle_sets, threshold):
    pairs = combinations(shingle_sets.items(), 2)
    edges = [
        (m, n) for (m, a), (n, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]
    return find_connected_components(shingle_sets, edges)


@pytest.mark.parametrize(("width", "similarity"), [(3, "0.85"), (5, "0.8")])
def test_groups_match_brute_force(documents, width, similarity):
    rng = random.Random(width)
    texts = []
    for seed, length in enumerate([8, 40, 60, 90, 150, 400]):
        words = make_random_words(seed, length)
        edits = (rng.sample(range(length), rng.randint(1, 4)) for _ in range(50))
        texts += [
            replace_words(words, positions, rng.randrange(3)) for positions in edits
        ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    shingle_sets = {doc_id: extract_shingles(text, width) for doc_id, text in rows}
    components = brute_force_components(shingle_sets, Fraction(similarity))
    actual = find_near_duplicate_groups(
        documents(rows), width, float(similarity)
    ).collect()
    assert_same_rows(
        actual,
        [
            (n, len(shingle_sets[n]), components[n], components[n] == n)
            for n in shingle_sets
        ],
    )


def test_handles_edge_cases_and_pair_at_exact_threshold(documents):
    long_words = make_random_words(1, 100_000)
    short_words = make_random_words(2, 22)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Hi there"),
        (5, "hi\tTHERE"),
        (6, "hi"),
    ]
    rows += [(7, "É"), (8, "é"), (None, "hi"), (5, "hi\tTHERE"), (6, None)]
    rows += [
        (10, " ".join(long_words)),
        (11, replace_words(long_words, range(0, 100_000, 90), "a")),
    ]
    rows += [
        (12, " ".join(short_words)),
        (13, " ".join(short_words[:19])),
        (14, " ".join(short_words[4:])),
    ]
    assert_same_rows(
        find_near_duplicate_groups(documents(rows), 3, 0.85).collect(),
        [
            *((n, 0, n, True) for n in (1, 2, 3, 6)),
            *((n, 1, n, True) for n in (4, 6, 7, 8, None)),
            *[(5, 1, 4, False)] * 2,
            (10, 99_998, 10, True),
            (11, 99_998, 10, False),
            (12, 20, 12, True),
            (13, 17, 12, False),
            (14, 16, 14, True),
        ],
    )
    assert find_near_duplicate_groups(documents([])).collect() == []


def test_multi_block_bucket_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(open_buckets, "BLOCK_WEIGHT", 3_000)
    rng = random.Random(0)
    shingle_sets = {n: set(rng.sample(range(26), 20)) for n in range(150)}
    shingle_sets |= {n: shingle_sets[0] for n in range(1, 30)}
    rows = [
        (0, n, n if n >= 30 else 0, sorted(shingles))
        for n, shingles in shingle_sets.items()
    ]
    edges_df = open_buckets.find_missed_links(
        spark.createDataFrame(rows, GROUP_SCHEMA), Fraction(4, 5)
    )
    components = find_connected_components(
        shingle_sets, [*collect_sorted_tuples(edges_df), *((0, n) for n in range(30))]
    )
    assert components == brute_force_components(shingle_sets, Fraction(4, 5))
    assert 1 < len(set(components.values())) < 100


def test_upper_bound_prunes_documents_sharing_only_a_template(spark):
    rows = [
        (0, n, n, [*range(70), *range(100 * n, 100 * n + 30)]) for n in range(1, 200)
    ]
    groups_df = spark.createDataFrame(rows, GROUP_SCHEMA).selectExpr(
        "*", "100L AS size"
    )
    assert open_buckets._prune_by_upper_bound(groups_df, Fraction(4, 5)).isEmpty()


@pytest.mark.parametrize("length", [30, 1_000, 20_000])
def test_estimates_and_band_collision_rate_track_jaccard_similarity(length):
    def build_registers(offset):
        texts = [
            " ".join(f"{n}w{i + offset}" for i in range(length)) for n in range(40)
        ]
        return hyperminhash.sketches(pa.array(texts), 1).field("registers")

    left = build_registers(0)
    right = build_registers(length // 10)
    estimates, _ = hyperminhash.estimate_similarity(left, right)
    assert estimates.mean() == pytest.approx(9 / 11, abs=0.02)
    assert (
        abs(hyperminhash.estimate_similarity(left, build_registers(length))[0].mean())
        < 0.001
    )
    keys = [
        hyperminhash.band_keys(registers, 4).values.to_numpy()
        for registers in (left, right)
    ]
    assert np.mean(keys[0] == keys[1]) == pytest.approx((9 / 11) ** 4, abs=0.05)


def test_query_matches_sql(spark, data_dir):
    result_df = queries.near_duplicate_documents(spark, str(data_dir / "sf0.01"))
    assert_agrees_with_sql(
        result_df, sql.NEAR_DUPLICATE_DOCUMENTS, data_dir / "sf0.01", "documents"
    )
