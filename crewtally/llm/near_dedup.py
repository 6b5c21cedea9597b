"""Group near-duplicate documents using LSH banding over HyperMinHash sketches.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Sketches are split into bands, and documents with a matching band share a bucket.
3. Each member is paired only with its bucket's hub (smallest id), so the pair count is linear, not
   quadratic, in bucket size. Candidates that pass the sketch filter are verified on the full sets.
4. Buckets whose members are now all connected are resolved. Members of the remaining buckets are
   compared exactly (:mod:`crewtally.llm.open_buckets`), so no match within a bucket is missed.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.llm import hyperminhash
from crewtally.llm.open_buckets import find_missed_links, find_unresolved_groups
from crewtally.llm.support.batches import batch_udf, document_text
from crewtally.llm.support.key_filter import bloom_semi_join, bloom_anti_join
from crewtally.skewsafe.components import connected_components
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize_as_table

# A pair is verified unless its estimate is this many standard deviations below the threshold.
_ESTIMATE_MARGIN = 6


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Link and group documents whose shingle sets meet the Jaccard ``similarity`` threshold.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether this is that document) for each row. Every link is verified on
    the full shingle sets. A pair exactly at the threshold shares no band with probability
    ``miss_rate``; more similar pairs are missed far less often.

    Null text, or text without words, has no shingles and no links. Rows with a null id are excluded
    from matching and kept with a null component. If rows share an id, the one with the most
    shingles determines the result for all of them.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and similarity above 0 and at most 1"
        )
    texts = docs.select(F.col("doc_id").cast("long"), document_text().alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    sketch_fn = partial(hyperminhash.sketches, shingle_words=shingle_words)
    sketched = texts.withColumn(
        "sketch", batch_udf(sketch_fn, hyperminhash.SKETCH_SCHEMA)("text")
    )
    sketches = materialize_as_table(sketched.select("doc_id", "version", "sketch.*"))

    exact_groups = materialize_as_table(_group_exact_duplicates(sketches))
    canonical_keys = exact_groups.filter("doc_id = node").select("doc_id", "version")
    canonical_sketches = sketches.join(
        canonical_keys, canonical_keys.columns, "left_semi"
    )
    width = hyperminhash.band_width(similarity, miss_rate)
    members = materialize_as_table(_bucket_members(canonical_sketches, width))

    candidate_keys = materialize_as_table(
        canonical_keys.join(members, "doc_id", "left_semi")
    )
    candidate_docs = bloom_semi_join(texts, candidate_keys).distinct()
    candidate_docs = candidate_docs.join(
        bloom_semi_join(sketches, candidate_keys).distinct(), candidate_keys.columns
    )
    threshold = Fraction(similarity).limit_denominator(10**6)
    components = _find_components(
        members, materialize_as_table(candidate_docs), shingle_words, threshold
    )

    rows = lookup_join(
        sketches.select("doc_id", "n_shingles"),
        exact_groups.drop("version"),
        ["doc_id"],
    )
    return lookup_join(rows, components, ["node"]).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, node, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, preserving all input columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, similarity)
    return bloom_anti_join(docs, groups.filter("NOT kept").select("doc_id"))


def _group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each id to its selected ``version`` and ``node``, the smallest id with equal shingles."""
    by_doc_id = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy(
        "doc_id"
    )
    selected_versions = by_doc_id.agg(
        *alias_columns(row="max(struct(n_shingles, digest, version))")
    )
    selected_versions = selected_versions.select("doc_id", "row.digest", "row.version")
    canonical_ids = selected_versions.groupBy("digest").agg(
        F.min("doc_id").alias("node")
    )
    return lookup_join(selected_versions, canonical_ids, ["digest"], "inner").drop(
        "digest"
    )


def _bucket_members(sketches: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and ``hub`` (its smallest id) for non-singleton buckets."""
    band_keys = batch_udf(partial(hyperminhash.band_keys, width=width), "array<long>")
    banded = sketches.select(
        "doc_id", F.explode(band_keys("registers")).alias("bucket")
    )
    hubs = banded.groupBy("bucket").agg(
        *alias_columns(hub="min(doc_id)", last="max(doc_id)")
    )
    return lookup_join(
        banded, hubs.filter("hub < last").drop("last"), ["bucket"], "inner"
    )


def _find_components(
    members: DataFrame, docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``node`` and its connected ``component`` for every document that shares a bucket."""
    pairs = (
        members.filter("doc_id <> hub")
        .selectExpr("doc_id AS node", "hub AS other")
        .distinct()
    )
    candidate_pairs = _filter_pairs(
        pairs, docs, "registers", partial(_passes_sketch_filter, float(threshold))
    )
    # Materialize between the filters; running both in one task would occupy two Python workers.
    candidate_pairs = materialize_as_table(candidate_pairs)
    links = _filter_pairs(
        candidate_pairs,
        docs,
        "text",
        partial(_meets_jaccard_threshold, shingle_words, threshold),
    )
    initial_labels = docs.selectExpr("doc_id", "doc_id AS component")
    labels = materialize_as_table(_merged(initial_labels, links))

    shingle_fn = partial(hyperminhash.shingle_lists, shingle_words=shingle_words)
    groups = find_unresolved_groups(members.join(labels, "doc_id")).join(docs, "doc_id")
    shingles = batch_udf(shingle_fn, "array<long>")("text").alias("shingles")
    missed_links = find_missed_links(
        groups.select("group", "doc_id", "component", shingles), threshold
    )
    return _merged(labels, missed_links).withColumnRenamed("doc_id", "node")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge components connected by ``links`` and return each document's new ``component``."""
    previous_labels = labels.withColumnRenamed("component", "node")
    merged = lookup_join(previous_labels, connected_components(links), ["node"])
    return merged.selectExpr("doc_id", "coalesce(component, node) AS component")


def _filter_pairs(
    pairs: DataFrame, docs: DataFrame, column: str, predicate
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose ``column`` values satisfy ``predicate``."""
    for endpoint in ("other", "node"):
        values = docs.selectExpr(
            f"doc_id AS {endpoint}", f"{column} AS {endpoint}_value"
        )
        pairs = lookup_join(pairs, values, [endpoint], "inner")
    condition = batch_udf(predicate, "boolean")("node_value", "other_value")
    return pairs.filter(condition).select("node", "other")


def _passes_sketch_filter(
    similarity: float, left: pa.Array, right: pa.Array
) -> pa.Array:
    estimate, n_buckets = hyperminhash.estimate_similarity(left, right)
    margin = (
        _ESTIMATE_MARGIN * np.sqrt(similarity * (1 - similarity) / n_buckets)
        + 1 / n_buckets
    )
    return pa.array(estimate >= similarity - margin)


def _meets_jaccard_threshold(
    shingle_words: int, threshold: Fraction, left: pa.Array, right: pa.Array
) -> pa.Array:
    def is_similar(a: np.ndarray, b: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(a, b, assume_unique=True))
        return intersection_size >= threshold * (len(a) + len(b) - intersection_size)

    shingle_sets = (
        hyperminhash.shingle_sets(texts, shingle_words) for texts in (left, right)
    )
    return pa.array(list(map(is_similar, *shingle_sets)), pa.bool_())
