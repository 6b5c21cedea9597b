"""Sample documents that resemble a target corpus by importance resampling over hashed n-grams.

The method follows Xie et al., "Data Selection for Language Models via Importance Resampling"
(NeurIPS 2023). N-grams are counted per hash bucket in both the full corpus and the target, giving
each bucket a log ratio of its relative frequencies. A second pass over the corpus averages the log
ratios per document, adds Gumbel noise and selects the top scores.

Scoring shuffles no text. Only counts and log ratios, one value per bucket, are collected and sent
to executors. Log ratios, weights and scores are fixed-point integers (thousandths), so results do
not depend on summation order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns, sum_columns
from crewtally.llm.gram_table import NgramBatch, NgramTable, iter_ngram_batches
from crewtally.llm.support.arrays import sizes_to_offsets
from crewtally.llm.support.batches import batch_udf, document_text
from crewtally.llm.support.key_filter import bloom_semi_join
from crewtally.skewsafe.running import running_sum
from crewtally.sources.scratch import materialize_as_table

# The log ratios are sent to every executor, at eight bytes per bucket.
MAX_BUCKETS = 1 << 22
_SCALE = 1000
_WEIGHT_SCHEMA = "n_words long, n_features long, weight long"


@dataclass(frozen=True)
class HashedNgramFeatures:
    """N-gram features of 1 to ``longest`` words, hashed into buckets with CRC-32."""

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"longest must be at least 1, and buckets from 1 to {MAX_BUCKETS}"
            )

    def tables(self, texts: pa.Array) -> Iterator[tuple[NgramBatch, NgramTable]]:
        for batch in iter_ngram_batches((text.as_py() for text in texts), self.longest):
            yield batch, NgramTable(batch.grams, self.buckets)


UNIGRAMS_AND_BIGRAMS = HashedNgramFeatures()


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    features: HashedNgramFeatures = UNIGRAMS_AND_BIGRAMS,
) -> DataFrame:
    """Sample ``percent``% (rounded down) of the documents with at least ``min_words`` words.

    ``target`` needs only a ``text`` column. For each input row, returns ``doc_id``, ``n_features``,
    ``weight`` (the mean log ratio, rounded down), ``score`` (the weight plus noise derived from the
    seed and id) and ``rank`` (1-based, ties broken by smaller id; null if not sampled).

    Null or empty texts have no features and a weight of 0. Very long texts are processed in chunks.
    An empty target gives a uniform distribution over buckets. Every row counts as a document,
    including duplicates. Rows with a null id have a null score and are not eligible for sampling.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    log_ratios = bucket_log_ratios(
        bucket_counts(docs, features), bucket_counts(target, features)
    )
    weighted_df = importance_weights(docs, log_ratios, features)
    scored_df = materialize_as_table(
        weighted_df.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    )

    is_eligible = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    eligible_df = scored_df.filter(is_eligible)
    sample_size = percent * eligible_df.count() // 100
    ranked_df = running_sum(
        eligible_df, [], [F.desc("score"), "doc_id", "n_features"], nth=F.lit(1)
    )
    combined_df = ranked_df.unionByName(
        scored_df.filter(~is_eligible), allowMissingColumns=True
    )
    rank = F.when(F.col("nth") <= sample_size, F.col("nth")).alias("rank")
    return combined_df.select("doc_id", "n_features", "weight", "score", rank)


def select_sampled_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Filter ``docs`` to the ids selected by :func:`importance_sample`, keeping all columns."""
    sampled_ids = sample.filter("rank IS NOT NULL").select("doc_id")
    return bloom_semi_join(docs, materialize_as_table(sampled_ids))


def bucket_counts(
    docs: DataFrame, features: HashedNgramFeatures = UNIGRAMS_AND_BIGRAMS
) -> np.ndarray:
    """Count the features in each hash bucket across all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for _, table in features.tables(batch.column(0)):
                np.add.at(totals, table.buckets, table.counts)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = docs.select(_text_bytes()).mapInArrow(
        count_partition, "bucket long, n long"
    )
    bucket_totals = partial_counts.groupBy("bucket").agg(*sum_columns("n")).toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["n"].to_numpy()
    return counts


def bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-source log frequency ratio, with add-one smoothing."""
    source, target = source + 1, target + 1
    ratios = target * float(source.sum()) / (source * float(target.sum()))
    return np.array(
        [math.floor(_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def importance_weights(
    docs: DataFrame,
    gains: np.ndarray,
    features: HashedNgramFeatures = UNIGRAMS_AND_BIGRAMS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` per row, without a shuffle.

    ``gains`` holds the log ratio of each bucket, as returned by :func:`bucket_log_ratios`.
    """
    weight_udf = batch_udf(partial(_weigh, gains, features), _WEIGHT_SCHEMA)
    weighted_df = docs.select(
        F.col("doc_id").cast("long"), *alias_columns(found=weight_udf(_text_bytes()))
    )
    return weighted_df.select("doc_id", "found.*")


def _weigh(
    gains: np.ndarray, features: HashedNgramFeatures, texts: pa.Array
) -> pa.StructArray:
    totals = np.zeros((len(texts), 3), np.int64)
    for batch, table in features.tables(texts):
        log_ratio_sums = np.diff(
            sizes_to_offsets(table.gathered(gains))[sizes_to_offsets(batch.n_grams)]
        )
        np.add.at(
            totals,
            batch.rows,
            np.column_stack([batch.n_words, batch.n_grams, log_ratio_sums]),
        )
    n_words, n_features, log_ratio_sums = totals.T
    columns = [n_words, n_features, log_ratio_sums // np.maximum(n_features, 1)]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_features", "weight"])


def _text_bytes() -> Column:
    return document_text().cast("binary")


def _gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise in thousandths, derived from a hash of the seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_SCALE * F.ln(-F.ln(uniform)))
