"""Vectorised word tokenization and hashing that avoids creating a Python object per word."""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewtally.llm.support.arrays import mix_hash64, concat_ranges

WHITESPACE = " \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch, stored as word spans in a single buffer of newline-terminated texts."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Word offsets per text: text ``i`` contains words ``bounds[i]:bounds[i + 1]``.
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: str = WHITESPACE) -> "Words":
        """Split on ASCII ``separators``, which must include newline, without normalising."""
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        data, text_starts = text_bytes(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        boundaries = np.flatnonzero(np.diff(is_any_of(data, separators), prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @classmethod
    def plain(cls, texts: pa.Array, keep: str = "") -> "Words":
        """Tokenize into lowercase runs of letters, digits and the ASCII punctuation in ``keep``."""
        lowered = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
        )
        word_chars = set(string.ascii_letters + string.digits + keep)
        return cls.split(lowered, "".join(set(map(chr, range(128))) - word_chars))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once per word in that text."""
        return np.repeat(values, self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.per_word(self.bounds[1:]) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            content = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            return mix_hash64(mix_hash64(content) + bytes_left.view(np.uint64))

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        np.add.at(
            hashes,
            indices,
            hash_chunks(self.starts[indices] + offsets, lengths[indices] - offsets),
        )
        return hashes

    def distinct(self) -> tuple[list[str], np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = pa.array(self.hashes()).dictionary_encode()
        codes = encoded.indices.to_numpy()
        word_indices = np.empty(len(encoded.dictionary), np.int64)
        word_indices[codes] = np.arange(len(codes))
        spans = zip(
            self.starts[word_indices].tolist(),
            self.ends[word_indices].tolist(),
            strict=True,
        )
        return [self.data[start:end].decode() for start, end in spans], codes


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's start offset, plus the end offset."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def is_any_of(data: bytes, characters: str) -> np.ndarray:
    """Return a mask of the bytes that match one of the ASCII ``characters``."""
    return np.frombuffer(
        data.translate(bytes(chr(b) in characters for b in range(256))), bool
    )


def hash_windows(hashes: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """Hash the sliding window of ``length`` values at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    multiplier = _multiplier(seed)
    windows = hashes.copy()
    for offset in range(1, length):
        windows *= multiplier
        windows += padded[offset : offset + len(hashes)]
    return mix_hash64(windows)


def hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, offsets: Iterable[int], seed: int = 1
) -> np.ndarray:
    """Hash the values at ``offsets`` from each start. The offsets themselves are not hashed."""
    multiplier = _multiplier(seed)
    ngrams = np.zeros(len(starts), np.uint64)
    for offset in offsets:
        ngrams *= multiplier
        ngrams += hashes[offset:][starts]
    return mix_hash64(ngrams)


def _multiplier(seed: int) -> np.uint64:
    return mix_hash64(np.array([seed], np.uint64))[0] | np.uint64(1)
