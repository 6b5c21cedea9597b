"""Detect benchmark items in training documents, including edited or truncated copies.

1. Select the items' rare n-grams as *seeds* (:mod:`crewtally.llm.leak_seeds`).
2. Scan the corpus against a Bloom filter of the seeds. Positions that pass are joined to the seeds
   on an exact match, as narrow numeric rows.
3. When enough of an item's seeds fall in one *zone* of a document, extract the passage around that
   zone and score it against the item by word-level local alignment.

The benchmark is never broadcast, and duplicate items are aligned only once. Zone widths are powers
of two, which keeps the passage count per document low regardless of how many items it contains.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.llm.alignment import MATCH, align
from crewtally.llm.leak_seeds import (
    DEFAULT_RULES,
    LeakRules,
    find_candidate_hits,
    select_rare_seeds,
)
from crewtally.llm.support.arrays import sizes_to_offsets, to_list_array, concat_ranges
from crewtally.llm.support.batches import batch_udf, document_text
from crewtally.llm.support.key_filter import bloom_prefilter, bloom_anti_join
from crewtally.llm.support.words import Words
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize_as_table

_ALIGNMENT_TYPE = pa.struct(
    {"score": pa.int64(), "start": pa.int64(), "end": pa.int64()}
)
_ITEMS_PER_SALT = 32
_ZONE_KEYS = ["doc_id", "width", "zone"]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Return the best alignment for each document and leaked item (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``similarity`` (1 for a full copy) and the leak's ``start`` and
    ``end`` as zero-based word offsets. Ties go to the earliest match. Case and punctuation are
    ignored. Items with fewer words than a seed, including null ones, never match. Rows with a null
    ``doc_id`` are skipped, and rows with the same ``doc_id`` count as one document.
    A null ``item_id`` is treated as a regular id.
    """
    hashed_items = _hash_benchmark(benchmark, rules)
    item_ids = hashed_items.select("item", "item_id").distinct()
    leaks = lookup_join(
        _find_best_leaks(docs, hashed_items, rules), item_ids, ["item"], "inner"
    )
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(_best())
        .select("doc_id", "item_id", "leak.*")
    )


def score_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` leaked and maximum ``similarity`` per row.

    Clean rows, including those without an id or text, have 0 items and a similarity of 0.
    Items with the same id and words count once. Duplicates with different ids are counted without
    being expanded into rows.
    """
    leaks = _find_best_leaks(docs, _hash_benchmark(benchmark, rules), rules).groupBy(
        "doc_id"
    )
    leak_stats = leaks.agg(
        *alias_columns(n_items="sum(copies)", similarity="max(leak.similarity)")
    )
    return lookup_join(docs.select("doc_id"), leak_stats, ["doc_id"]).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "zeroifnull(similarity) AS similarity",
    )


def remove_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Drop rows whose ``doc_id`` is reported by :func:`find_leaks`, preserving all columns."""
    leaks = _find_best_leaks(docs, _hash_benchmark(benchmark, rules), rules)
    return bloom_anti_join(docs, leaks.select("doc_id").distinct())


def _find_best_leaks(
    docs: DataFrame, hashed_items: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return the best ``leak`` per ``doc_id`` and distinct ``item``, with the item's ``copies``."""
    texts = docs.select(
        F.col("doc_id").cast("long"), document_text().alias("text")
    ).dropna()
    items = materialize_as_table(_deduplicate_items(hashed_items, rules))
    seeds = materialize_as_table(select_rare_seeds(items, texts, rules))
    candidates = materialize_as_table(
        _find_candidate_zones(find_candidate_hits(texts, seeds, rules), seeds)
    )
    passages = materialize_as_table(_extract_passages(texts, candidates))

    span_columns = alias_columns(
        begin="greatest(first - reach, 0)",
        stretch="slice(words, begin - greatest(zone - 1, 0) * width + 1, last + reach - begin)",
    )
    pairs = (
        candidates.join(passages, _ZONE_KEYS)
        .join(
            items.selectExpr("item", "copies", "words AS wanted", "reach", "needed"),
            "item",
        )
        .select("doc_id", "item", "copies", "wanted", "needed", *span_columns)
        # Alignment is expensive, so avoid skew from frequently leaked items or many-item passages.
        .repartition("doc_id", "item", "begin")
    )
    align_udf = batch_udf(_align_pairs, "score long, start long, end long")
    span_start = F.col("begin")
    aligned = pairs.withColumn("found", align_udf("wanted", "stretch", "needed"))
    leak = F.struct(
        (F.col("found.score") / (MATCH * F.size("wanted"))).alias("similarity"),
        (span_start + F.col("found.start")).alias("start"),
        (span_start + F.col("found.end")).alias("end"),
    )
    # Use explode instead of a filter, as predicate pushdown would run the alignment UDF twice.
    confirmed_leak = F.explode(
        F.when(F.col("found.score") >= F.col("needed"), F.array(leak))
    )
    leaks = aligned.select("doc_id", "item", "copies", confirmed_leak.alias("leak"))
    return leaks.groupBy("doc_id", "item", "copies").agg(_best())


def _best() -> Column:
    return F.expr(
        "min_by(leak, struct(-leak.similarity, leak.start, leak.end)) AS leak"
    )


def _hash_benchmark(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Return ``item_id``, hashed ``words`` and the ``item`` hash for rows long enough for a seed."""

    def hash_words(texts: pa.Array) -> pa.ListArray:
        words = Words.plain(texts)
        return to_list_array(words.bounds, words.hashes())

    words = batch_udf(hash_words, "array<long>")(document_text())
    hashed_items = materialize_as_table(
        benchmark.select("item_id", words.alias("words"))
    )
    return hashed_items.filter(F.size("words") >= rules.seed_words).withColumn(
        "item", F.xxhash64("words")
    )


def _deduplicate_items(hashed_items: DataFrame, rules: LeakRules) -> DataFrame:
    """Deduplicate items, counting their ``copies``.

    Also adds the minimum score (``needed``), search radius (``reach``) and zone ``width``.
    """
    items = (
        hashed_items.distinct()
        .groupBy("item", "words")
        .agg(*alias_columns(copies="count(*)"))
    )
    n_words = F.size("words")
    min_overlap = F.greatest(n_words * rules.min_share, F.lit(rules.min_words))
    min_score = MATCH * F.least(n_words, min_overlap, F.lit(rules.enough_words))
    width = "shiftleft(1L, length(bin(reach - 1)))"
    return items.select(
        "*", *alias_columns(needed=min_score, reach=2 * n_words, width=width)
    )


def _find_candidate_zones(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find zones that contain one decisive seed or two distinct seeds of an ``item``.

    ``first`` and ``last`` are the positions of the item's first and last hit in the zone.
    """
    zones = _join_hits_to_items(hits, seeds).withColumn(
        "zone", F.expr("place DIV width")
    )
    has_enough_seeds = "bool_or(is_decisive AND NOT is_wide) OR min(seed) < max(seed)"
    zone_aggs = alias_columns(
        first="min(place)", last="max(place)", enough=has_enough_seeds
    )
    return (
        zones.groupBy(*_ZONE_KEYS, "item")
        .agg(*zone_aggs)
        .filter("enough")
        .drop("enough")
    )


def _join_hits_to_items(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join each hit to every ``item`` that contains its ``seed``, using a salted join.

    Spark splits a join by input size, not output size. Each seed's items are therefore salted
    into small buckets, and each hit is replicated once per bucket.
    """
    salt_counts = seeds.groupBy("seed").agg(
        F.ceil(F.count("*") / _ITEMS_PER_SALT).alias("salts")
    )
    salted_seeds = lookup_join(seeds, salt_counts, ["seed"], "inner").withColumn(
        "salt", F.pmod("item", "salts")
    )
    salted_seeds = materialize_as_table(salted_seeds.drop("salts"))
    salted_hits = lookup_join(
        hits, salted_seeds.select("seed", "salt").distinct(), ["seed"], "inner"
    )
    return salted_hits.join(salted_seeds.hint("merge"), ["seed", "salt"])


def _extract_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the hashed ``words`` spanning each candidate zone and its two adjacent zones."""
    doc_zones = candidates.groupBy("doc_id").agg(
        *alias_columns(zones="collect_set(struct(width, zone))")
    )
    candidate_docs = lookup_join(
        bloom_prefilter(texts, candidates.select("doc_id")),
        doc_zones,
        ["doc_id"],
        "inner",
    )
    sliced = candidate_docs.withColumn(
        "cut", batch_udf(_slice_zones, "array<array<long>>")("text", "zones")
    )
    explode_expr = (
        "inline(arrays_zip(zones.width, zones.zone, cut)) AS (width, zone, words)"
    )
    return sliced.selectExpr("doc_id", explode_expr)


def _slice_zones(texts: pa.Array, zones: pa.ListArray) -> pa.ListArray:
    words = Words.plain(texts)
    zone_counts = zones.value_lengths().to_numpy()
    width, zone = (field.to_numpy() for field in zones.flatten().flatten())
    doc_offsets = np.repeat(words.bounds[:-1], zone_counts)
    doc_lengths = np.repeat(words.counts, zone_counts)
    starts, ends = (
        np.clip(boundary * width, 0, doc_lengths) for boundary in (zone - 1, zone + 2)
    )
    hashes = words.hashes()[concat_ranges(doc_offsets + starts, ends - starts)]
    passages = to_list_array(sizes_to_offsets(ends - starts), hashes)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(zone_counts).astype(np.int32), passages
    )


def _align_pairs(
    items: pa.ListArray, passages: pa.ListArray, needed: pa.Array
) -> pa.StructArray:
    """Align each pair, returning null if it shares too few words to reach the ``needed`` score."""
    alignments = []
    arrays = (
        column.to_numpy(zero_copy_only=False) for column in (items, passages, needed)
    )
    for item, passage, min_score in zip(*arrays, strict=True):
        overlap = sum(map(set(passage.tolist()).__contains__, item.tolist()))
        alignments.append(
            align(item, passage) if MATCH * overlap >= min_score else None
        )
    return pa.array(alignments, _ALIGNMENT_TYPE)
