"""Balanced, stable sharding with Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load
Balancer" (NSDI 2016). Each shard has its own permutation of the slots, and shards claim their next
free slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing
a shard moves few documents between the other shards. The table size is independent of the data, so
it is built at planning time and broadcast: assigning a document takes a single lookup.
"""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 1 << 20


def assign_shards(
    docs: DataFrame,
    shards: Iterable[int],
    key_columns: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    ``shards`` lists the shard ids, such as ``range(64)``. ``slots`` must be prime, ideally at least
    100 times the shard count. Assignment depends only on ``key_columns``: rows with equal keys
    share a shard, and null is treated as a regular key value.
    """
    slot = F.pmod(F.xxhash64(*key_columns), F.lit(slots)).cast("int")
    lookup = _build_lookup_table(docs.sparkSession, build_slot_table(shards, slots))
    with_slot = docs.drop("shard").withColumn("slot", slot)
    return with_slot.join(F.broadcast(lookup), with_slot.slot == lookup.slot).drop(
        lookup.slot
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by ``shard``.

    Spark coalesces small shards and splits large ones across tasks, so a hot key only adds files.
    """
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def build_slot_table(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard id assigned to each slot."""
    shard_ids = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % d == 0 for d in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}, not {slots}")
    if not 0 < len(shard_ids) <= slots:
        raise ValueError(f"there must be 1 to {slots} shards")
    preferences = {shard: _slot_permutation(shard, slots) for shard in shard_ids}
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(shard_ids), slots):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return the shard's slot preference order. ``slots`` is prime, so any stride visits each once."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8])
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))


def _build_lookup_table(spark: SparkSession, slot_to_shard: list[int]) -> DataFrame:
    # A single string literal keeps the plan small and avoids running Python on the executors.
    shard_array = F.from_json(F.lit(json.dumps(slot_to_shard)), "array<int>")
    return spark.range(1, numPartitions=1).select(
        F.posexplode(shard_array).alias("slot", "shard")
    )
