import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crewtally.llm import queries
from crewtally.llm.sharding import assign_shards, build_slot_table, write_shards
from tests.comparison import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS


def reference_fill_slots(shards: list[int], num_slots: int) -> list[int]:
    """Build a Maglev lookup table by giving each shard its preferred free slot, round-robin."""
    preferences, table = {}, [None] * num_slots
    for shard in shards:
        digest = hashlib.sha256(str(shard).encode()).hexdigest()
        offset, stride = int(digest[:16], 16), 1 + int(digest[16:32], 16) % (
            num_slots - 1
        )
        slot_ranks = {
            slot: (slot - offset) * pow(stride, -1, num_slots) % num_slots
            for slot in range(num_slots)
        }
        preferences[shard] = sorted(slot_ranks, key=slot_ranks.get)
    for i in range(num_slots):
        shard = sorted(shards)[i % len(shards)]
        assigned_slot = preferences[shard][0]
        table[assigned_slot] = shard
        for free_slots in preferences.values():
            free_slots.remove(assigned_slot)
    return table


@pytest.mark.parametrize(
    ("shards", "slots"), [([3], 2), ([9, -1, 4], 101), ([*range(40)], 1009)]
)
def test_shard_assignment_matches_reference_table(documents, shards, slots):
    docs_df = documents((n, "") for n in range(-2_000, 2_000))
    table = reference_fill_slots(shards, slots)
    assert build_slot_table(shards, slots) == table
    hashes = docs_df.select("doc_id", F.xxhash64("doc_id")).collect()
    sharded_df = assign_shards(docs_df, shards, slots=slots)
    assert dict(collect_sorted_tuples(sharded_df, "doc_id", "shard")) == {
        n: table[h % slots] for n, h in hashes
    }


def test_slots_are_balanced_across_shards():
    slot_counts = Counter(build_slot_table(range(64)))
    assert len(slot_counts) == 64
    assert max(slot_counts.values()) - min(slot_counts.values()) == 1


def test_removing_shard_reassigns_few_other_slots():
    before = build_slot_table(range(64))
    after = build_slot_table(set(range(64)) - {17})
    num_reassigned = sum(
        old not in (new, 17) for old, new in zip(before, after, strict=True)
    )
    assert num_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"), [(range(3), 100), ([], 7), (range(8), 7), ([0], 1)]
)
def test_rejects_invalid_slot_table_arguments(shards, slots):
    with pytest.raises(ValueError, match="must be"):
        build_slot_table(shards, slots)


def test_assigns_edge_case_rows_without_shuffle(documents):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (3, "one"),
        (9, "x" * 10**6),
    ]
    docs_df = documents(rows).withColumns({"slot": F.lit("old"), "shard": F.lit("old")})
    sharded_df = assign_shards(docs_df, range(5), slots=101)
    assignments = collect_sorted_tuples(sharded_df, "doc_id", "slot", "shard")
    table = build_slot_table(range(5), 101)
    assert len(assignments) == len(rows)
    assert all(shard == table[slot] for _, slot, shard in assignments)
    assert len(set(assignments)) == len({doc_id for doc_id, _ in rows})
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_output_is_partitioned_by_shard(spark, documents, tmp_path):
    sharded_df = assign_shards(
        documents((n, f"text {n}") for n in range(200)), range(4), slots=101
    )
    write_shards(sharded_df, str(tmp_path / "full"))
    partition_df = spark.read.parquet(str(tmp_path / "full/shard=2"))
    assert collect_sorted_tuples(
        partition_df, "doc_id", "text"
    ) == collect_sorted_tuples(sharded_df.filter("shard = 2"), "doc_id", "text")


def test_query_returns_each_document_once(spark, data_dir, documents, tmp_path):
    result_df = queries.document_shards(spark, str(data_dir / "sf0.001"), shards=4)
    assert sorted(row.doc_id for row in result_df.collect()) == list(range(200))
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.document_shards(spark, str(tmp_path)).collect() == []
