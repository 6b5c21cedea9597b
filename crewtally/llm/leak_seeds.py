"""Select seed n-grams that identify benchmark items, and search a corpus for them.

An n-gram has one of four *shapes*: contiguous words, a skip-gram with one or two words skipped
before the last, or alternating words. A seed of any shape matches an n-gram of any shape, so a copy
retains some seeds even if every second word is substituted, or if one or two words are substituted,
deleted or inserted after every two. A hit on the *wide* shape, which skips two, counts only when a
second seed supports it.

An n-gram's rarity is estimated from the corpus frequencies of its words, not from its own
frequency, because an item that has leaked a million times must keep its seeds. The number of items
containing it is also ignored, because a shared passage leaks all of them. In every span of an item
long enough to be a leak, the rarest contiguous n-gram is a *decisive* seed, which needs no
supporting seed, so no verbatim leak is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.llm.alignment import MATCH
from crewtally.llm.support.batches import batch_udf, flat_map_texts
from crewtally.llm.support.key_filter import build_bloom_filter, may_contain
from crewtally.llm.support.words import Words, hash_ngrams
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize_as_table

_SEEDS_SCHEMA = "array<struct<seed: long, is_decisive: boolean>>"
_SEEDS_TYPE = pa.list_(pa.struct({"seed": pa.int64(), "is_decisive": pa.bool_()}))


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for seed selection and leak detection."""

    seed_words: int = 3
    #: Maximum probability, per corpus word, that a seed occurs by chance.
    max_seed_chance: float = 1e-7
    #: Maximum probability, per corpus word, for a seed to be decisive on rarity alone.
    max_decisive_chance: float = 1e-10
    #: Always select up to this many of an item's rarest n-grams of each shape.
    min_seeds: int = 4
    #: An alignment is a leak if it reaches the score of matching this fraction of the item's words.
    min_share: float = 0.5
    #: Lower bound on the word count required by ``min_share``, if the item is that long.
    min_words: int = 8
    #: Upper bound on the word count required by ``min_share``.
    enough_words: int = 13

    @property
    def shapes(self) -> list[list[int]]:
        """Word offsets from the n-gram's start for each shape, with the contiguous shape first."""
        contiguous = list(range(self.seed_words))
        alternating = [2 * offset for offset in contiguous]
        return [
            contiguous,
            [*contiguous[:-1], self.seed_words],
            alternating,
            self.wide_shape,
        ]

    @property
    def wide_shape(self) -> list[int]:
        return [*range(self.seed_words - 1), self.seed_words + 1]


DEFAULT_RULES = LeakRules()


def select_rare_seeds(items: DataFrame, docs: DataFrame, rules: LeakRules) -> DataFrame:
    """Return ``item``, ``width``, ``seed`` and ``is_decisive`` for each selected seed n-gram."""
    item_words = items.selectExpr("item", "posexplode(words) AS (place, word)")
    word_frequencies = lookup_join(
        item_words,
        _compute_word_frequencies(docs, build_bloom_filter(item_words, "word")),
        ["word"],
    )
    frequencies_expr = (
        "sort_array(collect_list(struct(place, zeroifnull(share) AS share))).share"
    )
    item_frequencies = word_frequencies.groupBy("item").agg(
        *alias_columns(shares=frequencies_expr)
    )
    seed_lists = batch_udf(partial(_build_seed_lists, rules), _SEEDS_SCHEMA)(
        "words", "shares", "needed"
    )
    seeds = items.join(item_frequencies, "item").select(
        "item", "width", F.inline(seed_lists)
    )
    return seeds.groupBy("item", "width", "seed").agg(
        *alias_columns(is_decisive="bool_or(is_decisive)")
    )


def find_candidate_hits(
    docs: DataFrame, seeds: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return ``doc_id``, ``place``, ``seed`` and ``is_wide`` for n-grams that may match a seed."""
    seed_filter = build_bloom_filter(seeds, "seed")

    def find_batch_hits(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        words = Words.plain(texts)
        hashes = words.hashes()
        remaining_words = words.remaining()
        hits = []
        for shape in rules.shapes:
            starts = np.flatnonzero(remaining_words > shape[-1])
            ngram_hashes = hash_ngrams(hashes, starts, shape).view(np.int64)
            hit_indices = may_contain(seed_filter, ngram_hashes)
            is_wide = np.full(len(hit_indices), shape == rules.wide_shape)
            hits.append([starts[hit_indices], ngram_hashes[hit_indices], is_wide])
        starts, ngram_hashes, is_wide = np.concatenate(hits, axis=1)
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        columns = [
            ids.take(rows),
            starts - words.bounds[rows],
            ngram_hashes,
            is_wide.astype(bool),
        ]
        return pa.record_batch(columns, ["doc_id", "place", "seed", "is_wide"])

    return flat_map_texts(
        docs, find_batch_hits, "doc_id long, place long, seed long, is_wide boolean"
    )


def _compute_word_frequencies(docs: DataFrame, word_filter: np.ndarray) -> DataFrame:
    """Return the relative corpus frequency (``share``) of each ``word`` in the Bloom filter."""

    def count_words(_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        hashes = Words.plain(texts).hashes().view(np.int64)
        words, counts = (
            field.to_numpy() for field in pa.array(hashes).value_counts().flatten()
        )
        hit_indices = may_contain(word_filter, words)
        # Count all other words under one sentinel key so that they contribute to the total.
        other_count = len(hashes) - counts[hit_indices].sum()
        columns = [
            np.append(words[hit_indices], 0),
            np.append(counts[hit_indices], other_count),
        ]
        return pa.record_batch(columns, ["word", "n"])

    partial_counts = flat_map_texts(docs, count_words, "word long, n long")
    counts = materialize_as_table(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    total = counts.agg(F.sum("n")).first()[0] or 1
    return counts.select("word", (F.col("n") / total).alias("share"))


def _build_seed_lists(rules: LeakRules, *columns: pa.Array) -> pa.ListArray:
    items = zip(
        *(column.to_numpy(zero_copy_only=False) for column in columns), strict=True
    )
    return pa.array(
        [list(_iter_item_seeds(rules, *item)) for item in items], _SEEDS_TYPE
    )


def _iter_item_seeds(
    rules: LeakRules, words: np.ndarray, frequencies: np.ndarray, min_score: float
) -> Iterator[tuple[int, bool]]:
    """Yield ``(seed, is_decisive)`` pairs for one benchmark item."""
    for shape in (shape for shape in rules.shapes if shape[-1] < len(words)):
        starts = np.arange(len(words) - shape[-1])
        probs = np.prod([frequencies[starts + offset] for offset in shape], axis=0)
        window_size = np.clip(math.ceil(min_score / MATCH) - shape[-1], 1, len(starts))
        min_offsets = sliding_window_view(probs, window_size).argmin(axis=1)
        is_window_min = np.isin(starts, min_offsets + starts[: len(min_offsets)])
        # Skip n-grams with a word that is absent from the corpus, since they can never match.
        lowest_probs = np.sort(probs[probs > 0])[: rules.min_seeds]
        is_rare = probs <= lowest_probs.max(initial=rules.max_seed_chance)
        seed_starts = np.flatnonzero((probs > 0) & (is_rare | is_window_min))

        is_contiguous = shape[-1] < len(shape)
        is_very_rare = (probs <= rules.max_decisive_chance) & (
            shape != rules.wide_shape
        )
        is_decisive = is_very_rare | (is_window_min & is_contiguous)
        seeds = hash_ngrams(words.view(np.uint64), seed_starts, shape).view(np.int64)
        yield from zip(seeds.tolist(), is_decisive[seed_starts].tolist(), strict=True)
