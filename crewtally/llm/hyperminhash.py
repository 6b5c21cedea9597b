"""Compute word shingles and HyperMinHash sketches for batches of texts.

The sketch follows Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017). Shingle hashes are
partitioned into buckets, and each bucket stores its minimum hash as a 16-bit floating-point number:
6 bits for the leading-zero count and 10 for the bits after the first set bit. 0 means empty.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crewtally.llm.support.arrays import (
    sizes_to_offsets,
    changes,
    to_list_array,
    mix_hash64,
    concat_ranges,
)
from crewtally.llm.support.words import Words, text_bytes, hash_windows

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
# The number of hash bits that a double can represent exactly.
_VALUE_BITS = 53

BUCKETS = 1 << _BUCKET_BITS
SKETCH_SCHEMA = "n_shingles long, digest binary, registers binary"


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    produces one shingle, and a text with no words produces none.
    """
    words = Words.split(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's only shingle does not overlap the next text.
    starts = words.bounds[:-1] + shingle_words * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.starts) + shingle_words * len(texts), np.uint64)
    padded_hashes[concat_ranges(starts, words.counts)] = words.hashes()
    shingles = hash_windows(padded_hashes, shingle_words)
    sizes = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(shingles[start : start + n])
        for start, n in zip(starts, sizes, strict=True)
    )
    return [hashes[changes(hashes)] for hashes in sorted_hashes]


def shingle_lists(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    hash_sets = shingle_sets(texts, shingle_words)
    return to_list_array(
        sizes_to_offsets(list(map(len, hash_sets))), np.concatenate(hash_sets)
    )


def sketches(texts: pa.Array, shingle_words: int) -> pa.StructArray:
    """Return the size, 128-bit digest and sketch registers of each text's shingle set."""
    hash_sets = shingle_sets(texts, shingle_words)
    sizes = np.array(list(map(len, hash_sets)))
    hashes = np.concatenate(hash_sets)
    buckets = (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
    flat_indices = np.repeat(np.arange(len(hash_sets)) * BUCKETS, sizes) + buckets
    is_bucket_min = changes(flat_indices)
    values = ((hashes[is_bucket_min] << _BUCKET_BITS) >> (64 - _VALUE_BITS)) | 1
    fraction, bit_length = np.frexp(values.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int64)
    registers = np.zeros((len(hash_sets), BUCKETS), "<u2")
    registers.flat[flat_indices[is_bucket_min]] = (
        _VALUE_BITS - bit_length + 1
    ) << _MANTISSA_BITS | mantissa
    digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in hash_sets]
    columns = [sizes, pa.array(digests), pa.array([row.tobytes() for row in registers])]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "registers"])


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the widest LSH band that misses pairs at ``similarity`` with at most ``miss_rate``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (w for w in widths if (1 - similarity**w) ** (BUCKETS // w) <= miss_rate),
        default=1,
    )


def band_keys(registers: pa.Array, width: int) -> pa.ListArray:
    """Hash each LSH band of ``width`` registers. The sketches must come from non-empty sets."""
    n_bands = BUCKETS // width
    bands = _densify(_to_register_matrix(registers))[:, : n_bands * width].reshape(
        -1, n_bands, width
    )
    keys = np.arange(n_bands, dtype=np.uint64) << 32
    for offset in range(width):
        keys = mix_hash64(keys + bands[:, :, offset])
    return to_list_array(np.arange(len(registers) + 1) * n_bands, keys.ravel())


def estimate_similarity(
    left: pa.Array, right: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's estimated Jaccard similarity and the number of buckets used.

    Different hashes can compress to the same register value, so the expected number of collisions
    for sets of these sizes is subtracted from the number of matching registers.
    """
    a = _to_register_matrix(left)
    b = _to_register_matrix(right)
    n_matching = ((a == b) & (a > 0)).sum(axis=1)
    n_occupied = ((a > 0) | (b > 0)).sum(axis=1)
    exponent_collisions = (_exponent_counts(a) * _exponent_counts(b))[:, 1:].sum(
        axis=1
    ) / BUCKETS
    return (n_matching - exponent_collisions / (1 << _MANTISSA_BITS)) / np.maximum(
        n_occupied, 1
    ), n_occupied


def _to_register_matrix(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(text_bytes(registers)[0], "<u2").reshape(-1, BUCKETS)


def _exponent_counts(registers: np.ndarray) -> np.ndarray:
    """Return a histogram of register exponents (leading-zero counts) for each sketch."""
    flat_indices = (registers >> _MANTISSA_BITS) + 64 * np.arange(len(registers))[
        :, None
    ]
    return np.bincount(flat_indices.ravel(), minlength=64 * len(registers)).reshape(
        -1, 64
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own random probe sequence.

    Otherwise all short texts would collide on their empty bands. See Shrivastava, "Optimal
    Densification for Fast and Accurate Minwise Hashing" (ICML 2017).
    """
    densified = registers.astype(np.uint64)
    rows, buckets = np.nonzero(registers == 0)
    probe_order = np.argsort(
        mix_hash64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, -1), axis=0
    )
    for source_buckets in probe_order:
        source_values = registers[rows, source_buckets[buckets]]
        densified[rows, buckets] = source_values | (source_buckets[buckets] + 1) << 16
        rows = rows[source_values == 0]
        buckets = buckets[source_values == 0]
    return densified
