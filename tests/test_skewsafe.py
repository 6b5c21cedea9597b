"""Test the skew-safe utilities against brute-force results, with a hot key and many partitions."""

import random
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F

from crewtally.skewsafe.components import group_linked_nodes
from crewtally.skewsafe.joins import lookup_join
from crewtally.skewsafe.running import running_max, running_sum
from crewtally.skewsafe.shares import allocate_proportionally
from tests.comparison import assert_same_rows, collect_sorted_tuples


def test_lookup_join_is_null_safe(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 'a'), (NULL, 'b'), (0, 'c') AS t(key, name)"
    )
    lookup_df = spark.sql("SELECT * FROM VALUES (1, 10), (NULL, 20) AS t(key, value)")
    assert collect_sorted_tuples(lookup_join(df, lookup_df, ["key"])) == [
        (0, "c", None),
        (1, "a", 10),
        (None, "b", 20),
    ]
    assert collect_sorted_tuples(lookup_join(df, lookup_df, ["key"], "anti")) == [
        (0, "c")
    ]


def test_running_aggregates_accumulate_across_partitions(spark, many_partitions):
    rng = random.Random(3)
    keys = rng.choices([None, "hot", "a", "b"], weights=[30, 60, 9, 1], k=600)
    rows = [
        {
            "key": key,
            "at": at,
            "step": rng.randint(-5, 5),
            "rare": at if at % 190 == 9 else None,
        }
        for at, key in enumerate(keys)
    ]
    expected_sums, expected_maxima = [], []
    for key in set(keys):
        group = [row for row in rows if row["key"] == key]
        times = [row["at"] for row in group]
        expected_sums += zip(
            times, accumulate(row["step"] for row in group), strict=True
        )
        forward_filled = accumulate(
            (row["rare"] for row in group), lambda acc, x: x or acc
        )
        expected_maxima += zip(times, forward_filled, strict=True)

    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    sum_df = running_sum(df, ["key"], ["at"], value=F.col("step"))
    assert_same_rows(collect_sorted_tuples(sum_df, "at", "value"), expected_sums)
    max_df = running_max(df, ["key"], ["at"], value=F.col("rare"))
    assert_same_rows(collect_sorted_tuples(max_df, "at", "value"), expected_maxima)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 3000)
    memberships = [
        (nodes[n + offset], f"chain {n}") for n in range(999) for offset in (0, 1)
    ]
    memberships += [(node, "hub") for node in nodes[1000:2000]] * 2
    memberships += [
        (n, str(rng.randrange(900))) for n in rng.choices(nodes[2000:], k=900)
    ]

    components = {}
    for node, link in memberships:
        merged = components.get(node, {node}) | components.get(link, {link})
        components.update(dict.fromkeys(merged, merged))
    members = {
        node: [n for n in components[node] if isinstance(n, int)]
        for node, _ in memberships
    }
    expected = [
        (node, min(component))
        for node, component in members.items()
        if len(component) > 1
    ]

    df = spark.createDataFrame(memberships, "id long, shares string")
    assert_same_rows(
        group_linked_nodes(df, "id", "shares", "smallest").collect(), expected
    )


def test_proportional_allocation_matches_largest_remainder_method(
    spark, many_partitions
):
    rng, rows, expected = random.Random(0), [], []
    for group, size in enumerate([2_000, *range(1, 9), *range(1, 9)]):
        amount = rng.choice([0, 7, 1_234, 10**18 + 1]) if group else 10**18 + 1
        weights = [rng.choice([0, 1, 2, 10**12]) * (group < 12) for _ in range(size)]
        effective_weights = weights if any(weights) else [1] * size
        quotas = [
            divmod(amount * weight, sum(effective_weights))
            for weight in effective_weights
        ]
        unallocated = amount - sum(base_share for base_share, _ in quotas)
        rounded_up = set(
            sorted(range(size), key=lambda n: (-quotas[n][1], n))[:unallocated]
        )
        rows += [(group, n, amount, weight) for n, weight in enumerate(weights)]
        expected += [(group, n, quotas[n][0] + (n in rounded_up)) for n in range(size)]
    df = spark.createDataFrame(rows, "key long, n long, amount long, weight long")
    shares_df = allocate_proportionally(df, ["key"], "amount", "weight", ties=["n"])
    assert_same_rows(collect_sorted_tuples(shares_df, "key", "n", "share"), expected)
