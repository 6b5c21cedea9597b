"""Intern the word n-grams of a batch of texts in an open-addressing NumPy hash table.

An n-gram's key is the xxhash64 of its bytes. Collisions are resolved by linear probing, and an
occupied slot matches only if the bytes are equal too, so distinct n-grams are never merged. Each
slot stores a feature bucket and a count, so the bucket is computed once per distinct n-gram.
"""

import re
import string
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash

#: Flush a batch at this many n-grams so that its hash table fits in the CPU cache.
BATCH_GRAMS = 1 << 15

# Words are runs of ASCII letters (lowercased), digits and non-ASCII characters.
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_FOLD = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(0x100)
).lower()
# Long texts are chunked at word boundaries, so their n-grams need not all fit in memory.
_STRETCH = re.compile(rb".{1,65536}[^ ]*")
_EMPTY_SLOT = -1


class NgramBatch(NamedTuple):
    """Concatenated n-grams of text chunks, with each chunk's row index, word and n-gram counts."""

    grams: list[bytes]
    rows: np.ndarray
    n_words: np.ndarray
    n_grams: np.ndarray


def iter_ngram_batches(texts: Iterable[bytes], max_n: int) -> Iterator[NgramBatch]:
    """Yield batches of each text's n-grams of 1 to ``max_n`` words, joined by single spaces."""
    ngrams: list[bytes] = []
    chunk_stats = []
    for row, text in enumerate(texts):
        previous_words: list[bytes] = []
        for chunk in _STRETCH.finditer(text.translate(_FOLD)):
            words, chunk_start = chunk[0].split(), len(ngrams)
            ngrams += words
            for n in range(2, max_n + 1):
                context = previous_words[1 - n :] + words
                ngrams += map(
                    b" ".join,
                    zip(*(context[offset:] for offset in range(n)), strict=False),
                )
            previous_words = (previous_words + words[-max_n:])[-max_n:]
            chunk_stats.append((row, len(words), len(ngrams) - chunk_start))
            if len(ngrams) + len(chunk_stats) >= BATCH_GRAMS:
                yield NgramBatch(ngrams, *np.array(chunk_stats).T)
                ngrams, chunk_stats = [], []
    if chunk_stats:
        yield NgramBatch(ngrams, *np.array(chunk_stats).T)


class NgramTable:
    """Hash table of a batch's distinct n-grams. ``slots`` maps each occurrence to its slot.

    ``buckets`` and ``counts`` have one entry per slot. Empty slots have a count of 0.
    """

    def __init__(
        self,
        ngrams: list[bytes],
        n_buckets: int,
        key: Callable[[bytes], int] = xxhash.xxh64_intdigest,
    ):
        ngram_bytes = np.fromiter(ngrams, object, len(ngrams))
        keys = np.fromiter(map(key, ngrams), np.uint64, len(ngrams))
        capacity = 2 << len(ngrams).bit_length()
        # For each slot, the index of the occurrence that supplies its key and bytes.
        slot_owners = np.full(capacity, _EMPTY_SLOT, np.int32)
        self.slots = (keys & np.uint64(capacity - 1)).astype(np.intp)

        pending = np.arange(len(ngrams))
        while len(pending):
            slots = self.slots[pending]
            is_empty = slot_owners[slots] == _EMPTY_SLOT
            # If several occurrences write to a slot, one wins and the rest are compared with it.
            slot_owners[slots[is_empty]] = pending[is_empty]
            pending = pending[slot_owners[slots] != pending]
            owners = slot_owners[self.slots[pending]]
            is_match = keys[owners] == keys[pending]
            is_match[is_match] = (
                ngram_bytes[owners[is_match]] == ngram_bytes[pending[is_match]]
            )
            pending = pending[~is_match]
            self.slots[pending] = (self.slots[pending] + 1) & (capacity - 1)

        occupied = np.flatnonzero(slot_owners != _EMPTY_SLOT)
        checksums = np.fromiter(
            map(zlib.crc32, ngram_bytes[slot_owners[occupied]]),
            np.uint32,
            len(occupied),
        )
        self.buckets = np.zeros(capacity, np.intp)
        self.buckets[occupied] = checksums % n_buckets
        self.counts = np.bincount(self.slots, minlength=capacity)

    def gathered(self, bucket_values: np.ndarray) -> np.ndarray:
        """Look up the bucket value for each n-gram occurrence."""
        return bucket_values[self.buckets[self.slots]]
